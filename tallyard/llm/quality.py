"""An interpretable quality classifier whose predictions can be traced to its lookup tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.additive_model import AdditiveModel, BoostingConfig, fit
from tallyard.llm.rows import row_key, text_or_empty
from tallyard.llm.text_features import FEATURES, extract_text_features

MAX_TRAINING_ROWS = 50_000
ACCEPTANCE_THRESHOLD = 0.5


def train_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train on ``labels_df`` (``doc_id``, ``quality`` 0 or 1) joined to the document texts.

    At most ``max_rows`` labelled rows are sampled by a hash of the id, which bounds the size of
    both the label broadcast and the feature matrix. Null or invalid labels are ignored, and
    multiple labels for a document are averaged. With no labels, the model scores every
    document 0.5.
    """
    sampled_labels_df = (
        labels_df.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows = pa.FixedSizeListArray.from_arrays(
            extract_text_features(texts).ravel(), len(FEATURES)
        )
        return rows.cast(pa.list_(pa.float64()))

    sample = (
        docs_df.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select(row_key(), "label", extract_features(text_or_empty()).alias("features"))
        .distinct()
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_rows)
        .toArrow()
    )
    features = np.asarray(sample["features"].combine_chunks().flatten()).reshape(
        -1, len(FEATURES)
    )
    return fit(features, sample["label"].to_numpy(), config)


def score_documents(docs_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` label, which is 1 for scores of 0.5 or more.

    Only the text is scored, with null treated as empty. Existing columns with these two names are
    replaced.
    """
    predicted = (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    return docs_df.withColumn("score", _build_score_column(model)).withColumn(
        "predicted", predicted
    )


def drop_low_quality(docs_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Keep the rows that :func:`score_documents` classifies as good, with columns unchanged."""
    return docs_df.filter(_build_score_column(model) >= ACCEPTANCE_THRESHOLD)


def _build_score_column(model: AdditiveModel) -> Column:
    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return quality_score(text_or_empty())
