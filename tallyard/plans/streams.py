"""Streaming queries. Each processes all available files and returns the resulting table.

Rerunning a query with the same ``output`` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.incidents import ERROR_BURSTS_SQL
from tallyard.plans.sql_terms import FINAL_STATUSES, LOGS, RUNS, TIMELINE
from tallyard.plans.trips import DAILY_TRIP_METRICS_SQL, YEAR
from tallyard.scratch import new_scratch_folder
from tallyard.sources.tables import location
from tallyard.streaming.aggregates import DailyTripMetrics, HourlyLevelCounts
from tallyard.streaming.bursts import ErrorBursts
from tallyard.streaming.ingest import ParsedLines
from tallyard.streaming.tasks import TaskDurations
from tallyard.streaming.timeline import AppTimeline


def stream_log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest log lines from an at-least-once source into a deduplicated table."""
    table = ParsedLines(spark, output or new_scratch_folder(spark, "stream"))
    return table.follow(location(data_dir, "container_logs"))


STREAM_LOG_INGEST_SQL = f"""
WITH {LOGS}
SELECT file_path, line_no, application_id, ts AS timestamp, log_level, value FROM log_lines
"""


def stream_level_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update hourly line counts by cluster and log level."""
    table = HourlyLevelCounts(spark, output or new_scratch_folder(spark, "stream"))
    return table.follow(location(data_dir, "container_logs"))


STREAM_LEVEL_COUNTS_SQL = f"""
WITH {LOGS}
SELECT cluster_id, date_trunc('hour', ts) AS hour_start, log_level, count(*) AS count
FROM log_rows WHERE ts IS NOT NULL AND log_level <> '' GROUP BY ALL
"""


def stream_app_timeline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each application's start time, latest activity and final status."""
    table = AppTimeline(spark, output or new_scratch_folder(spark, "stream"))
    return table.follow(location(data_dir, "container_logs"))


STREAM_APP_TIMELINE_SQL = f"""
WITH {LOGS}, {TIMELINE}, {FINAL_STATUSES}
SELECT cluster_id, application_id, start_time, end_time, coalesce(reported, 'UNKNOWN') AS outcome
FROM timeline LEFT JOIN (
    SELECT application_id, last(outcome ORDER BY file_path, line_no) AS reported
    FROM final_statuses WHERE ts IS NOT NULL GROUP BY application_id
) USING (application_id)
"""


def stream_task_durations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match task start and finish events as they arrive, retaining unfinished tasks."""
    table = TaskDurations(spark, output or new_scratch_folder(spark, "stream"))
    return table.follow(location(data_dir, "container_logs"))


STREAM_TASK_DURATIONS_SQL = f"""
WITH {LOGS}, {RUNS}
SELECT file_path, tid, stage, start_time, finish_time, duration_sec FROM started_runs
"""


def stream_error_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each application's errors into bursts as they arrive, for alerting."""
    table = ErrorBursts(spark, output or new_scratch_folder(spark, "stream"))
    return table.follow(location(data_dir, "container_logs"))


STREAM_ERROR_BURSTS_SQL = ERROR_BURSTS_SQL


def stream_daily_trip_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = YEAR
) -> DataFrame:
    """Incrementally update daily trip metrics from new files, including late-arriving trips."""
    table = DailyTripMetrics(spark, output or new_scratch_folder(spark, "stream"), year)
    return table.follow(location(data_dir, "taxi_trips"))


STREAM_DAILY_TRIP_METRICS_SQL = DAILY_TRIP_METRICS_SQL
