"""Cross-batch deduplication state for exactly-once processing of log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions import paths
from tallyard.functions.numbers import zero_if_null
from tallyard.scratch import checkpoint
from tallyard.sinks.stored_table import StoredTable

WORD_KEY = ("file_path", "word")
_SCHEMA = "file_path string, word long, mask long"


class SeenLines:
    """A bitmap of seen lines, persisted in a table because duplicates can be arbitrarily late."""

    def __init__(self, spark: SparkSession, location: str):
        shard = paths.application_shard(paths.application_id())
        self._table = StoredTable(spark, location, _SCHEMA, shard=shard)

    def record(self, version: int, bitmap_df: DataFrame) -> DataFrame:
        """Commit a batch's line bitmap and return it with ``seen``, a bitmask of duplicate lines.

        ``bitmap_df`` has one row per ``file_path`` and ``word``, with one ``mask`` bit per line.
        Only batches before ``version`` are checked for duplicates, so a batch is safe to replay.
        """
        bitmap_df = checkpoint(bitmap_df)
        self._table.commit(version, bitmap_df)
        if version == 0:
            return bitmap_df.withColumn("seen", F.lit(0).cast("long"))
        previous_df = self._table.read(
            before=version, matching=bitmap_df.select(*WORD_KEY)
        )
        seen_df = previous_df.groupBy(*WORD_KEY).agg(F.bit_or("mask").alias("seen"))
        duplicate_mask = zero_if_null("seen").bitwiseAND(F.col("mask"))
        return bitmap_df.join(seen_df, list(WORD_KEY), "left").withColumn(
            "seen", duplicate_mask
        )
