"""Queries for errors, stack traces and logging gaps."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.analyses import entries, incidents
from tallyard.plans.sql_terms import LOGS
from tallyard.sources.tables import container_logs

_ERRORS = """
errors AS (
    SELECT * FROM log_lines WHERE log_level = 'ERROR' AND ts IS NOT NULL AND application_id <> ''
)"""


def exception_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stack traces and affected applications by outer exception and root cause."""
    return entries.exception_root_causes(container_logs(spark, data_dir))


EXCEPTION_ROOT_CAUSES_SQL = f"""
WITH {LOGS},
marked AS (
    SELECT *, count(ts) OVER (PARTITION BY file_path ORDER BY line_no) AS nth,
        nullif(regexp_extract(
            value, '^(Caused by: )?([A-Za-z0-9_.$]+(Exception|Error))(:|$)', 2
        ), '') AS class
    FROM log_lines WHERE application_id <> ''
),
traces AS (
    SELECT application_id, min(ts) AS ts, arg_min(class, line_no) AS exception,
        arg_max(class, line_no) AS root_cause
    FROM marked WHERE nth > 0 GROUP BY application_id, file_path, nth HAVING count(class) > 0
)
SELECT exception, root_cause, count(*) AS num_entries,
    count(DISTINCT application_id) AS num_applications, min(ts) AS first_seen, max(ts) AS last_seen
FROM traces GROUP BY ALL
"""


def first_error_context(
    spark: SparkSession, data_dir: str, radius: int = 5
) -> DataFrame:
    """Return each application's earliest error with ``radius`` lines of context on each side."""
    return incidents.first_error_context(container_logs(spark, data_dir), radius)


FIRST_ERROR_CONTEXT_SQL = f"""
WITH {LOGS}, {_ERRORS},
first_errors AS (
    SELECT file_path, line_no AS error_line FROM errors
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ts, file_path, line_no) = 1
)
SELECT application_id, file_path, line_no, (line_no - error_line)::INTEGER AS distance, value
FROM log_lines JOIN first_errors USING (file_path) WHERE abs(line_no - error_line) <= 5
"""


def log_silences(
    spark: SparkSession, data_dir: str, min_gap_sec: int = 1800
) -> DataFrame:
    """Find gaps of at least ``min_gap_sec`` seconds in each container's log."""
    return incidents.log_silences(container_logs(spark, data_dir), min_gap_sec)


LOG_SILENCES_SQL = f"""
WITH {LOGS}
SELECT file_path, line_no, lead(line_no) OVER in_file AS next_line_no, ts AS silent_from,
    lead(ts) OVER in_file AS silent_until,
    date_diff('second', ts, lead(ts) OVER in_file) AS gap_sec, value AS last_line
FROM log_lines WHERE ts IS NOT NULL
WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no) QUALIFY gap_sec >= 1800
"""


def error_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a cluster's error count far exceeds its trailing 24-hour average."""
    return incidents.error_spike_hours(container_logs(spark, data_dir))


ERROR_SPIKE_HOURS_SQL = f"""
WITH {LOGS}, {_ERRORS},
hours AS (
    SELECT cluster_id, date_trunc('hour', ts) AS hour_start, count(*) AS error_lines,
        count(DISTINCT application_id) AS num_applications
    FROM errors GROUP BY ALL
)
SELECT cluster_id, hour_start, error_lines, recent / 24 AS baseline, num_applications
FROM (
    SELECT *, coalesce(sum(error_lines) OVER (
        PARTITION BY cluster_id ORDER BY hour_start
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
    ), 0) AS recent
    FROM hours
)
WHERE error_lines >= 5 AND 24 * error_lines > 3 * recent
"""


def error_bursts(
    spark: SparkSession, data_dir: str, max_gap_sec: int = 60
) -> DataFrame:
    """Sessionize each application's errors into bursts, splitting on gaps over ``max_gap_sec``."""
    error_bitmaps = incidents.build_error_bitmaps(
        container_logs(spark, data_dir), max_gap_sec
    )
    return incidents.error_bursts(error_bitmaps, max_gap_sec)


ERROR_BURSTS_SQL = f"""
WITH {LOGS}, {_ERRORS},
pauses AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY application_id ORDER BY ts), ts) AS gap
    FROM errors
)
SELECT application_id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS num_errors,
    count(DISTINCT file_path) AS num_files
FROM (
    SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY application_id ORDER BY ts) AS nth
    FROM pauses
)
GROUP BY application_id, nth
"""
