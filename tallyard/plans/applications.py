"""Queries on applications and their containers, outcomes and inputs."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.analyses import applications, inputs
from tallyard.plans.sql_terms import EXITS, FINAL_STATUSES, LOGS, SPLITS, TASK_EVENTS
from tallyard.sources.tables import container_logs


def container_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every container with its application, attempt, role, line count and lifetime."""
    return applications.build_container_inventory(container_logs(spark, data_dir))


CONTAINER_INVENTORY_SQL = f"""
WITH {LOGS}
SELECT container_id, 'application_' || part[2] || '_' || part[3] AS application_id,
    part[4] AS attempt, CASE part[5] WHEN '000001' THEN 'master' ELSE 'executor' END AS role,
    CASE WHEN length(part[2]) = 13 THEN epoch_ms(try_cast(part[2] AS BIGINT)) END
        AS cluster_started,
    count(*) AS num_lines, min(ts) AS start_time, max(ts) AS end_time,
    date_diff('second', min(ts), max(ts)) AS lifetime_sec
FROM (SELECT *, split(container_id, '_') AS part FROM log_lines WHERE container_id <> '')
GROUP BY container_id, part
"""


def app_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, containers, attempts, lines, warnings and errors per application."""
    return applications.compute_app_log_stats(container_logs(spark, data_dir))


APP_LOG_STATS_SQL = f"""
WITH {LOGS}
SELECT application_id, count(DISTINCT file_path) AS num_files,
    count(DISTINCT container_id) FILTER (container_id <> '') AS num_containers,
    count(DISTINCT split(container_id, '_')[4]) AS num_attempts,
    count(*) AS num_lines, count(*) FILTER (log_level <> '') AS levelled_lines,
    count(*) FILTER (log_level = 'WARN') AS warn_lines,
    count(*) FILTER (log_level = 'ERROR') AS error_lines,
    error_lines / greatest(levelled_lines, 1) AS error_share
FROM log_lines WHERE application_id <> '' GROUP BY application_id
"""


def app_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications, and those retried after a failure, per cluster and outcome."""
    return applications.compute_failure_rates(container_logs(spark, data_dir))


APP_FAILURE_RATES_SQL = f"""
WITH {LOGS}, {FINAL_STATUSES},
reports AS (
    SELECT application_id, list(outcome ORDER BY file_path DESC, line_no DESC) AS newest_first
    FROM final_statuses GROUP BY application_id
),
apps AS (
    SELECT cluster_id, coalesce(newest_first[1], 'UNKNOWN') AS outcome,
        list_contains(newest_first[2:], 'FAILED') AS retried
    FROM (SELECT DISTINCT cluster_id, application_id FROM log_rows WHERE application_id <> '')
    LEFT JOIN reports USING (application_id)
)
SELECT cluster_id, outcome, count(*) AS num_applications,
    count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS share,
    count(*) FILTER (retried) AS num_retried
FROM apps GROUP BY cluster_id, outcome
"""


def container_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the containers that exited abnormally, with their unfinished task counts."""
    return applications.find_container_failures(container_logs(spark, data_dir))


CONTAINER_FAILURES_SQL = f"""
WITH {LOGS}, {EXITS}, {TASK_EVENTS},
last_exits AS (
    SELECT exited, host, status, ts FROM exits
    QUALIFY row_number() OVER (PARTITION BY exited ORDER BY file_path DESC, line_no DESC) = 1
),
unfinished AS (
    SELECT container_id, tid FROM task_events WHERE kind = 'start'
    EXCEPT SELECT container_id, tid FROM task_events WHERE kind <> 'start'
)
SELECT exited AS container_id, host, status::INTEGER AS exit_status, ts AS exit_time,
    exited IN (SELECT log_rows.container_id FROM log_rows) AS has_log,
    (SELECT count(*) FROM unfinished WHERE unfinished.container_id = exited) AS open_tasks
FROM last_exits WHERE status <> 0
"""


def input_split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total bytes read with distinct bytes covered for each input file."""
    return inputs.compute_split_coverage(container_logs(spark, data_dir))


INPUT_SPLIT_COVERAGE_SQL = f"""
WITH {LOGS}, {SPLITS},
reads AS (SELECT * FROM splits WHERE application_id <> ''),
stretches AS (
    SELECT input_path, sum(sum(change)) OVER in_file AS readers, lead(byte) OVER in_file - byte AS n
    FROM (
        SELECT input_path, first_byte AS byte, 1 AS change FROM reads
        UNION ALL SELECT input_path, first_byte + num_bytes, -1 FROM reads
    )
    GROUP BY input_path, byte WINDOW in_file AS (PARTITION BY input_path ORDER BY byte)
),
coverage AS (
    SELECT input_path, coalesce(sum(n) FILTER (readers > 0), 0)::BIGINT AS distinct_bytes
    FROM stretches GROUP BY input_path
)
SELECT input_path, count(*) AS num_splits, count(DISTINCT application_id) AS num_applications,
    sum(num_bytes)::BIGINT AS bytes_read, distinct_bytes,
    sum(num_bytes) / nullif(distinct_bytes, 0) AS read_factor
FROM reads JOIN coverage USING (input_path) GROUP BY input_path, distinct_bytes
"""


def shared_input_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group applications that are connected through shared input files."""
    return inputs.shared_input_groups(container_logs(spark, data_dir))


SHARED_INPUT_GROUPS_SQL = f"""
WITH RECURSIVE {LOGS}, {SPLITS},
reads AS MATERIALIZED (
    SELECT DISTINCT application_id, input_path FROM splits WHERE application_id <> ''
),
spokes AS MATERIALIZED (
    SELECT DISTINCT application_id AS one, min(application_id) OVER (PARTITION BY input_path) AS hub
    FROM reads
),
links AS MATERIALIZED (SELECT one, hub AS other FROM spokes UNION SELECT hub, one FROM spokes),
reach(origin, application_id) AS (
    SELECT one, one FROM links GROUP BY one HAVING one <= min(other)
    UNION SELECT origin, other FROM reach JOIN links ON one = application_id
),
members AS (SELECT application_id, min(origin) AS group_id FROM reach GROUP BY application_id),
sizes AS (
    SELECT group_id, count(DISTINCT application_id) AS group_size,
        count(DISTINCT input_path) AS group_inputs
    FROM members JOIN reads USING (application_id) GROUP BY group_id
)
SELECT application_id, group_id, group_size, group_inputs FROM members JOIN sizes USING (group_id)
"""
