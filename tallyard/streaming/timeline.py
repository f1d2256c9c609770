"""Streaming table of each application's start time, latest activity and final status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.applications import UNKNOWN_OUTCOME
from tallyard.analyses.parsing import (
    condense_logs,
    time_span_aggs,
    with_application_id,
    with_cluster_id,
)
from tallyard.functions.messages import FINAL_STATUS
from tallyard.functions.paths import application_shard
from tallyard.scratch import checkpoint
from tallyard.streaming.live_table import StreamingTable


class AppTimeline(StreamingTable):
    """One row per application with a timestamped line. Paths with no ID are grouped under ``''``.

    The outcome comes from the last timestamped final status, ordered by path and line number
    rather than arrival, so that position is stored with it. Min and max aggregations are
    unaffected by duplicates, and the table is the only state needed.
    """

    schema = (
        "application_id string, start_time timestamp, end_time timestamp,"
        " status struct<file_path: string, line_no: long, outcome: string>"
    )
    key = ("application_id",)

    def shard(self) -> Column:
        return application_shard()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        outcome = FINAL_STATUS.field("outcome")
        status = F.struct("file_path", "line_no", outcome.alias("outcome"))
        summaries = condense_logs(batch, FINAL_STATUS).filter(
            F.col("start_time").isNotNull()
        )
        summaries = with_application_id(summaries).withColumn(
            "status", F.when(outcome.isNotNull(), status)
        )
        updates = checkpoint(_aggregate_by_application(summaries))
        existing_apps = self.table.read(matching=updates.select(*self.key))
        self.table.commit(
            batch_id, _aggregate_by_application(updates.unionByName(existing_apps))
        )

    def read(self) -> DataFrame:
        outcome = F.coalesce("status.outcome", F.lit(UNKNOWN_OUTCOME)).alias("outcome")
        return with_cluster_id(self.table.read()).select(
            "cluster_id", "application_id", "start_time", "end_time", outcome
        )


def _aggregate_by_application(df: DataFrame) -> DataFrame:
    return df.groupBy("application_id").agg(
        *time_span_aggs(), F.max("status").alias("status")
    )
