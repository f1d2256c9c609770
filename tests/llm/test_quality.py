"""Tests for the quality classifier, evaluated by held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyard.llm import quality, queries
from tallyard.llm.additive_model import BoostingConfig, fit
from tallyard.llm.text_features import FEATURES, extract_text_features
from tests.builders import make_df
from tests.comparison import to_sorted_rows
from tests.llm.corpora import make_docs_df, random_text, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, quality int"


def test_features_match_hand_computed_values():
    text_vector, empty_vector = extract_text_features(
        pa.array(["Go go GO!\nGo go GO!\n1 é $", ""])
    )
    features = dict(zip(FEATURES, text_vector))
    assert features["words"] == 9
    assert features["upper_case_share"] == 6 / 26
    assert features["non_ascii_share"] == 2 / 26
    assert features["symbol_share"] == features["digit_share"] == 1 / 26
    assert (features["distinct_word_share"], features["top_word_share"]) == (
        5 / 9,
        4 / 9,
    )
    assert features["distinct_line_share"] == features["sentence_line_share"] == 2 / 3
    assert not empty_vector.any()


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).normal(size=(6_000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def compute_accuracy(model) -> float:
        return np.mean((model.probabilities(features[4_000:]) >= 0.5) == labels[4_000:])

    pairwise_model = fit(features[:4_000], labels[:4_000], BoostingConfig(pairs=1))
    assert pairwise_model.terms[-1].features == (1, 3)
    assert compute_accuracy(pairwise_model) > 0.95
    assert (
        compute_accuracy(fit(features[:4_000], labels[:4_000], BoostingConfig(pairs=0)))
        < 0.6
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = queries.read_table(spark, sample_dir, "labels")
    scores = queries.quality_scores(spark, sample_dir)
    labeled_rows = scores.join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        for row in labeled_rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in labeled_rows
            if row.held_out and row.quality == label
        ]
        assert predictions.count(label) / len(predictions) >= 0.9

    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in labeled_rows if row.held_out]
    )
    flipped = labels.withColumn(
        "quality", F.col("quality").bitwiseXOR(is_held_out.cast("int"))
    )
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == to_sorted_rows(scores)


def test_handles_edge_case_rows_and_labels(spark, rng):
    clean = [(n, random_text(rng, 10 * n + 10)) for n in range(40)]
    spam = [(40 + n, "BUY!! NOW$$ " * (5 * n + 5)) for n in range(40)]
    long_spam = random_text(rng, 5_000) + " BUY!! NOW$$" * 200_000
    edge_cases = [(80, None), (81, ""), (None, clean[9][1]), (82, long_spam), clean[9]]
    docs = with_conflicting_columns(make_docs_df(spark, clean + spam + edge_cases))
    labels = [(n, int(n < 40)) for n in range(80)] + [
        (None, 0),
        (1, None),
        (2, 7),
        (3, 1),
        (99, 0),
    ]
    model = quality.train_classifier(
        docs, make_df(spark, labels, LABELS_SCHEMA), max_rows=60
    )

    scored_rows = quality.score_documents(docs, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == 85
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert scores[80] == scores[81] and scores[None] == scores[9] > 0.5 > scores[82]
    filtered_docs = quality.drop_low_quality(docs, model)
    assert filtered_docs.schema == docs.schema
    assert filtered_docs.count() == sum(row.predicted for row in scored_rows)


@pytest.mark.parametrize("labels, kept", [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_handles_missing_or_single_class_labels(spark, labels, kept):
    docs = make_docs_df(spark, [(1, "some text")])
    model = quality.train_classifier(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert quality.drop_low_quality(docs, model).count() == kept
    assert quality.score_documents(make_docs_df(spark, []), model).collect() == []
