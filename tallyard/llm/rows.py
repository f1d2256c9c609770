"""Helpers for identifying corpus rows and joining operator results back to them.

Results affect few rows, so they are moved to the texts rather than the reverse. During these
joins the caller's columns are packed into one struct to avoid column name collisions.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.joins import lookup
from tallyard.scratch import checkpoint

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 1024**2


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def row_key() -> Column:
    """Build a key that distinguishes rows with duplicate or null ids by their text hash.

    The key is a struct, so joins on it are null-safe.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("key")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    A worker uses several times its batch size in memory. The setting is not restored, because
    results are evaluated lazily.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def compute_shard_count(spark: SparkSession, size: float, shard_size: int) -> int:
    """Return a count that caps shards at about ``shard_size``, at least one per shuffle partition."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(size / shard_size),
    )


def get_texts_by_id(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the distinct ``(doc_id, text)`` rows for the ids in the single-column ``ids_df``."""
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    distinct_ids_df = ids_df.toDF("doc_id").distinct()
    return lookup(
        texts_df, distinct_ids_df, ["doc_id"], "left_semi", few_match=True
    ).distinct()


def drop_duplicate_documents(docs_df: DataFrame, keep_flags_df: DataFrame) -> DataFrame:
    """Deduplicate ``docs_df`` using ``(key, kept)`` flags that cover at least every duplicated row.

    Kept rows with the same id and text are reduced to one.
    """
    duplicate_keys_df = checkpoint(
        keep_flags_df.groupBy("key")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1))
    )
    keyed_df = docs_df.select(row_key(), F.struct("*").alias("row"))
    unique_df = lookup(
        keyed_df, duplicate_keys_df.select("key"), ["key"], "left_anti", few_match=True
    )
    retained_keys_df = duplicate_keys_df.filter("kept").select("key")
    duplicates_df = lookup(
        keyed_df, retained_keys_df, ["key"], "left_semi", few_match=True
    )
    return unique_df.union(duplicates_df.dropDuplicates(["key"])).select("row.*")
