"""Streaming tables built from simple aggregations, with one state store entry per output row."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.analyses.parsing import (
    filter_timestamped_lines,
    with_application_id,
    with_cluster_id,
)
from tallyard.analyses.trips import DAILY_SCHEMA, DAY_KEY, compute_approx_daily_metrics
from tallyard.functions.lines import has_level, log_level
from tallyard.functions.times import utc_hour
from tallyard.sources.trips import MEASURE_COLUMNS, PICKUP_COLUMN, TRIP_COLUMNS
from tallyard.streaming.live_table import STATE_SETTINGS, StreamingTable

# Use few shuffle partitions for small state, since each opens a state store in every micro-batch.
_SMALL_STATE_SETTINGS = {**STATE_SETTINGS, "spark.sql.shuffle.partitions": "8"}


class HourlyLevelCounts(StreamingTable):
    """Line counts per cluster, log level and event-time hour. Lines are not deduplicated."""

    schema = "cluster_id string, hour_start timestamp, log_level string, count long"
    key = ("cluster_id", "hour_start", "log_level")
    settings = _SMALL_STATE_SETTINGS

    def transform(self, stream: DataFrame) -> DataFrame:
        lines = with_cluster_id(
            with_application_id(filter_timestamped_lines(stream.filter(has_level())))
        )
        hour_start = utc_hour("timestamp").alias("hour_start")
        return lines.groupBy(
            "cluster_id", hour_start, log_level().alias("log_level")
        ).count()


class DailyTripMetrics(StreamingTable):
    """Daily trip metrics for one year. A late-arriving trip updates the row for its pickup date."""

    input_schema = ", ".join(
        f"{name} {TRIP_COLUMNS[name]}" for name in (PICKUP_COLUMN, *MEASURE_COLUMNS)
    )
    schema = DAILY_SCHEMA
    key = DAY_KEY
    settings = _SMALL_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str, year: int):
        super().__init__(spark, folder)
        self._year = year

    def transform(self, stream: DataFrame) -> DataFrame:
        return compute_approx_daily_metrics(stream, self._year)
