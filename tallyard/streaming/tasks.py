"""Streaming table of task start times, finish times and durations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.tasks import extract_run_boundaries, filter_started_runs
from tallyard.functions.paths import application_id, application_shard
from tallyard.scratch import checkpoint
from tallyard.streaming.live_table import StreamingTable


class TaskDurations(StreamingTable):
    """One row per started task, with its finish time and duration once known.

    The table is the only state. An out-of-order finish event is retained indefinitely until its
    start event arrives. Each micro-batch reads back only the tasks that it references.
    """

    schema = (
        "file_path string, tid long, stage long, start_time timestamp, finish_time timestamp,"
        " start_line long, finish_line long"
    )
    key = ("file_path", "tid")

    def shard(self) -> Column:
        return application_shard(application_id())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = checkpoint(extract_run_boundaries(batch))
        merged = (
            updates.unionByName(self.table.read(matching=updates.select(*self.key)))
            .groupBy(*self.key)
            .agg(
                F.min_by("stage", "start_line").alias("stage"),
                F.min_by("start_time", "start_line").alias("start_time"),
                F.min_by("finish_time", "finish_line").alias("finish_time"),
                F.min("start_line").alias("start_line"),
                F.min("finish_line").alias("finish_line"),
            )
        )
        self.table.commit(batch_id, merged)

    def read(self) -> DataFrame:
        return filter_started_runs(self.table.read())
