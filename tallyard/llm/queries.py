"""Queries that run the corpus operators on a data directory's tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm import quality
from tallyard.llm.exact_dedup import find_exact_duplicates
from tallyard.llm.licenses import scan_licenses
from tallyard.llm.minhash import SimilarityConfig
from tallyard.llm.mixing import compute_sampling_probabilities
from tallyard.llm.near_dedup import find_near_duplicates
from tallyard.llm.neighbours import nearest_neighbours
from tallyard.llm.personal_data import RULE_KINDS, find_personal_data
from tallyard.llm.piece_model import load_model
from tallyard.llm.substring_dedup import remove_repeated_passages
from tallyard.llm.tokenizing import encode_documents
from tallyard.sources.files import require_locations
from tallyard.sources.tables import location


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``embeddings`` or ``conversations``."""
    path = location(data_dir, table)
    require_locations(spark, path)
    return spark.read.parquet(path)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document. One third is ``held_out`` of training for model evaluation."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = quality.train_classifier(
        docs_df, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = quality.score_documents(docs_df, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Find the ``k`` nearest embeddings to each one whose id is a multiple of ``query_stride``."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % query_stride == 0), k
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of rule-based PII spans, and a list of all spans, per document."""

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in RULE_KINDS),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% similarity of two-word shingles."""
    docs_df = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs_df, SimilarityConfig(shingle_words=2))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    cleaned_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    n_passages = F.size("passages").cast("long").alias("n_passages")
    return cleaned_df.select("doc_id", n_passages, "removed_chars", "passages", "text")


def tokenized_documents(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), load_model(model_file)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses whose notices appear in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and draw, downweighting large sources."""
    return compute_sampling_probabilities(read_table(spark, data_dir, "documents"))
