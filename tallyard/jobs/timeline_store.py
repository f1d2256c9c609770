"""A persisted application timeline, updated incrementally from log batches in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.analyses.parsing import (
    time_span_aggs,
    filter_timestamped_lines,
    with_application_id,
)
from tallyard.analyses.usage import with_id_parts
from tallyard.filesystem import join
from tallyard.functions.line_sets import line_bitmap, line_word_index
from tallyard.functions.paths import application_shard
from tallyard.jobs.usage import TIMELINE_SCHEMA
from tallyard.sinks.seen_lines import SeenLines
from tallyard.sinks.stored_table import StoredTable


class TimelineStore:
    """Stores each application's time span, line count and load count.

    ``timed_lines`` counts distinct timestamped lines, and ``num_loads`` counts the loads that
    contained any. The result always matches a full recompute over all merged loads, even when
    loads overlap.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{TIMELINE_SCHEMA}, timed_lines long, num_loads int"
        self._timeline = StoredTable(
            spark,
            join(folder, "timeline"),
            schema,
            ["application_id"],
            shard=application_shard(),
        )
        self._seen = SeenLines(spark, join(folder, "seen_lines"))

    def read(self) -> DataFrame:
        """Read the stored timeline."""
        return self._timeline.read()

    def merge(self, load_id: str, lines: DataFrame) -> bool:
        """Upsert only the applications in a load; return False if the load was already merged.

        The load ID and its rows are committed atomically, so an interrupted run is safe to retry.
        A load with no timestamped lines writes nothing, and its ID is not recorded.
        """
        if self._timeline.has_label(load_id):
            return False
        if filter_timestamped_lines(lines).isEmpty():
            return True
        version = self._timeline.next_version()
        line_bitmaps = (
            filter_timestamped_lines(lines)
            .groupBy("file_path", line_word_index())
            .agg(line_bitmap().alias("mask"), *time_span_aggs("timestamp", "timestamp"))
        )
        updates_df = with_application_id(
            self._seen.record(version, line_bitmaps)
        ).select(
            "application_id",
            "start_time",
            "end_time",
            (F.bit_count("mask") - F.bit_count("seen")).alias("timed_lines"),
        )
        existing_df = self._timeline.read(matching=updates_df.select("application_id"))
        merged_df = (
            updates_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy("application_id")
            .agg(
                *time_span_aggs(),
                F.sum("timed_lines").alias("timed_lines"),
                F.coalesce(F.max("num_loads") + 1, F.lit(1)).alias("num_loads"),
            )
        )
        self._timeline.commit(version, with_id_parts(merged_df), label=load_id)
        return True
