"""Queries for resource requests, utilization and worker nodes."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.analyses import nodes, resources, sizing, startup
from tallyard.plans.sql_terms import (
    CONFIGURATIONS,
    CONTAINER_ASKS,
    LAUNCHES,
    LOGS,
    REQUESTS,
    RUNS,
    TASK_EVENTS,
    TASK_STARTS,
    TIMELINE,
)
from tallyard.sources.tables import container_logs, worker_nodes

_FIRST_LAUNCHES = f"""{LAUNCHES},
first_launches AS (
    SELECT launched AS container_id, host, application_id AS owner
    FROM launches WHERE application_id <> ''
    QUALIFY row_number() OVER (PARTITION BY launched ORDER BY file_path, line_no) = 1
)"""


def resource_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requested executors, cores and memory, and launched executors, per application."""
    return resources.summarize_resource_requests(container_logs(spark, data_dir))


RESOURCE_REQUESTS_SQL = f"""
WITH {LOGS}, {CONFIGURATIONS}, {LAUNCHES}
SELECT application_id, executors, cores, memory_mb, executors * cores AS total_cores,
    executors * memory_mb AS total_memory_mb, num_requests, executors_requested,
    coalesce(containers, 0) AS executors_launched
FROM configurations
JOIN (
    SELECT application_id, count(*) AS num_requests, sum(executors)::BIGINT AS executors_requested
    FROM requests GROUP BY ALL
) USING (application_id)
LEFT JOIN (
    SELECT application_id, count(DISTINCT launched) AS containers FROM launches GROUP BY ALL
) USING (application_id)
"""


def resource_config_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and reserved core hours of each resource configuration per cluster."""
    return resources.summarize_config_usage(container_logs(spark, data_dir))


RESOURCE_CONFIG_PATTERNS_SQL = f"""
WITH {LOGS}, {TIMELINE}, {CONFIGURATIONS}
SELECT cluster_id, executors, cores, memory_mb, count(*) AS num_applications,
    count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS share,
    sum(executors::DOUBLE * cores * coalesce(app_sec, 0)) / 3600 AS core_hours
FROM configurations LEFT JOIN timeline USING (cluster_id, application_id)
GROUP BY cluster_id, executors, cores, memory_mb
"""


def container_size_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count YARN container requests by cluster and container size."""
    return resources.count_container_sizes(container_logs(spark, data_dir))


CONTAINER_SIZE_REQUESTS_SQL = f"""
WITH {LOGS}, {CONTAINER_ASKS}
SELECT cluster_id, memory_mb, cores, count(*) AS num_containers,
    count(DISTINCT application_id) AS num_applications,
    count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS share
FROM container_asks WHERE application_id <> '' GROUP BY cluster_id, memory_mb, cores
"""


def executor_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each executor's allocated core time spent running tasks."""
    return resources.executor_utilization(container_logs(spark, data_dir))


EXECUTOR_UTILIZATION_SQL = f"""
WITH {LOGS}, {RUNS}, {CONFIGURATIONS}
SELECT file_path, application_id, lifetime_sec, cores, coalesce(n, 0) AS num_runs,
    coalesce(seconds, 0)::BIGINT AS task_sec,
    task_sec / nullif(cores * lifetime_sec, 0) AS utilization
FROM (
    SELECT file_path, application_id, date_diff('second', min(ts), max(ts)) AS lifetime_sec
    FROM log_rows
    WHERE ts IS NOT NULL AND application_id <> '' AND split(container_id, '_')[5] <> '000001'
    GROUP BY ALL
)
LEFT JOIN configurations USING (application_id)
LEFT JOIN (
    SELECT file_path, count(*) AS n, sum(duration_sec) AS seconds FROM runs GROUP BY ALL
) USING (file_path)
"""


def executor_startup_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each executor's delays between request, launch, first log line and first task."""
    return startup.compute_startup_delays(container_logs(spark, data_dir))


EXECUTOR_STARTUP_DELAYS_SQL = f"""
WITH {LOGS}, {REQUESTS}, {LAUNCHES}, {TASK_STARTS},
placed AS (
    SELECT launched AS container_id, application_id, host, ts AS launch_time, file_path, line_no
    FROM launches WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY launched ORDER BY file_path, line_no) = 1
),
asked AS (SELECT file_path, line_no, ts AS request_time FROM requests WHERE ts IS NOT NULL),
booted AS (SELECT container_id, min(ts) AS boot_time FROM log_rows GROUP BY ALL),
working AS (SELECT container_id, min(ts) AS task_time FROM task_starts GROUP BY ALL)
SELECT container_id, application_id, host, launch_time,
    date_diff('second', request_time, launch_time) AS allocation_sec,
    date_diff('second', launch_time, boot_time) AS boot_sec,
    date_diff('second', boot_time, task_time) AS first_task_sec
FROM placed
ASOF LEFT JOIN asked ON placed.file_path = asked.file_path AND placed.line_no > asked.line_no
LEFT JOIN booted USING (container_id) LEFT JOIN working USING (container_id)
"""


def resource_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend executors, cores and memory per application, with usage metrics and reasons."""
    return sizing.recommend_resources(
        sizing.compute_observed_usage(container_logs(spark, data_dir))
    )


def node_container_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count containers per host, including idle hosts and hosts missing from the inventory."""
    logs = container_logs(spark, data_dir)
    return nodes.compute_container_distribution(logs, worker_nodes(spark, data_dir))


NODE_CONTAINER_DISTRIBUTION_SQL = f"""
WITH {LOGS}, {LAUNCHES},
placed AS (
    SELECT launched, host FROM launches
    QUALIFY row_number() OVER (PARTITION BY launched ORDER BY file_path, line_no) = 1
)
SELECT host, count(worker_nodes.host) > 0 AS in_inventory, rack, count(launched) AS num_containers,
    count(DISTINCT split(launched, '_')[2:3]) AS num_applications,
    num_containers / greatest((SELECT count(*) FROM placed), 1) AS share
FROM worker_nodes FULL JOIN placed USING (host) GROUP BY host, rack
"""


def node_peak_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent executor memory per host and its share of the host's capacity."""
    return nodes.compute_peak_memory(
        container_logs(spark, data_dir), worker_nodes(spark, data_dir)
    )


NODE_PEAK_MEMORY_SQL = f"""
WITH {LOGS}, {CONFIGURATIONS}, {_FIRST_LAUNCHES},
held AS (
    SELECT host, memory_mb, since, until
    FROM first_launches JOIN configurations ON owner = application_id
    JOIN (
        SELECT container_id, min(ts) AS since, max(ts) AS until
        FROM log_rows WHERE application_id <> '' GROUP BY ALL
    ) USING (container_id)
    WHERE until > since
),
levels AS (
    SELECT host, sum(change * memory_mb) OVER so_far AS mb, sum(change) OVER so_far AS containers
    FROM (
        SELECT host, memory_mb, since AS instant, 1 AS change FROM held
        UNION ALL SELECT host, memory_mb, until, -1 FROM held
    )
    WINDOW so_far AS (PARTITION BY host ORDER BY instant)
)
SELECT host, max(mb)::BIGINT AS peak_memory_mb, max(containers)::BIGINT AS peak_containers,
    CASE WHEN memory_mb > 0 THEN max(mb) / memory_mb END AS peak_share
FROM levels LEFT JOIN worker_nodes USING (host) GROUP BY host, memory_mb
"""


def slow_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's slowdown as the mean ratio of task duration to the stage median."""
    return nodes.slow_nodes(container_logs(spark, data_dir))


SLOW_NODES_SQL = f"""
WITH {LOGS}, {RUNS}, {_FIRST_LAUNCHES}
SELECT host, count(*) AS num_runs, count(DISTINCT application_id) AS num_applications,
    avg(duration_sec / median_sec) AS slowdown
FROM (
    SELECT *, median(duration_sec) OVER (PARTITION BY application_id, stage) AS median_sec FROM runs
)
JOIN first_launches USING (container_id) WHERE median_sec > 0 GROUP BY host
"""


def failure_prone_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host's task failures with the number expected from per-application rates."""
    return nodes.failure_prone_nodes(container_logs(spark, data_dir))


FAILURE_PRONE_NODES_SQL = f"""
WITH {LOGS}, {TASK_EVENTS}, {_FIRST_LAUNCHES},
tries AS (
    SELECT file_path, tid, application_id, container_id,
        bool_or(kind = 'finish') AS finished, bool_or(kind = 'failure') AS failed
    FROM task_events WHERE application_id <> '' GROUP BY ALL
)
SELECT host, count(*) AS num_tries, count(*) FILTER (failed AND NOT finished) AS num_failed,
    count(*) FILTER (NOT failed AND NOT finished) AS num_lost,
    count(DISTINCT application_id) AS num_applications, sum(rate) AS expected_failures,
    (num_failed + num_lost) / nullif(expected_failures, 0) AS failure_ratio
FROM (
    SELECT *, avg((NOT finished)::INTEGER) OVER (PARTITION BY application_id) AS rate
    FROM tries JOIN first_launches USING (container_id)
)
GROUP BY host
"""
