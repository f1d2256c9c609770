"""Streaming table of error bursts per application, used for alerting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.analyses.incidents import (
    ERROR_BITMAPS_SCHEMA,
    error_bursts,
    build_error_bitmaps,
)
from tallyard.filesystem import join
from tallyard.functions.paths import application_shard
from tallyard.operators.joins import lookup
from tallyard.scratch import checkpoint
from tallyard.sinks.stored_table import StoredTable
from tallyard.streaming.live_table import StreamingTable


class ErrorBursts(StreamingTable):
    """One row per error burst. A gap of more than ``max_gap_sec`` between errors ends a burst.

    Spark's session windows emit a burst only after the watermark closes it, then drop its late
    lines. This table emits bursts immediately, and a late line can extend one or merge two. Each
    micro-batch re-sessionizes only the affected time range of each application and replaces the
    stored bursts in that range.
    """

    schema = (
        "application_id string, burst_start timestamp, burst_end timestamp,"
        " num_errors long, num_files long"
    )
    key = ("application_id", "burst_start")

    def __init__(self, spark: SparkSession, folder: str, max_gap_sec: int = 60):
        super().__init__(spark, folder)
        self._max_gap_sec = max_gap_sec
        location = join(folder, "error_marks")
        self._marks = StoredTable(
            spark, location, ERROR_BITMAPS_SCHEMA, shard=self.shard()
        )

    def shard(self) -> Column:
        return application_shard()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bitmaps = checkpoint(build_error_bitmaps(batch, self._max_gap_sec))
        self._marks.commit(batch_id, bitmaps)
        affected_bursts = None
        if batch_id > 0:
            application_ids = bitmaps.select("application_id")
            existing_bursts = self.table.read(matching=application_ids).withColumns(
                {
                    "start": F.unix_seconds("burst_start"),
                    "end": F.unix_seconds("burst_end"),
                }
            )
            affected_bursts = checkpoint(
                _filter_near_intervals(existing_bursts, bitmaps, self._max_gap_sec)
            )
            intervals = bitmaps.unionByName(affected_bursts, allowMissingColumns=True)
            bitmaps = _filter_near_intervals(
                self._marks.read(matching=application_ids), intervals, 0
            )
        self.table.commit(
            batch_id, error_bursts(bitmaps, self._max_gap_sec), replaces=affected_bursts
        )


def _filter_near_intervals(
    df: DataFrame, intervals: DataFrame, margin_sec: int
) -> DataFrame:
    """Keep rows within ``margin_sec`` of the range spanned by their application's ``intervals``."""
    time_ranges = intervals.groupBy("application_id").agg(
        (F.min("start") - margin_sec).alias("since"),
        (F.max("end") + margin_sec).alias("until"),
    )
    # Filter on the range across all applications first, so the predicate is pushed down to the scan.
    since, until = time_ranges.agg(F.min("since"), F.max("until")).first()
    df = df.filter((F.col("end") >= since) & (F.col("start") <= until))
    return (
        lookup(df, time_ranges, ["application_id"])
        .filter((F.col("end") >= F.col("since")) & (F.col("start") <= F.col("until")))
        .drop("since", "until")
    )
