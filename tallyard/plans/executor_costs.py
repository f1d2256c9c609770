"""Queries for Python worker, storage memory, cache, broadcast and shuffle metrics."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.analyses import executor_costs
from tallyard.plans.sql_terms import (
    BROADCAST_READS,
    BROADCAST_STARTS,
    CACHE_HITS,
    CACHE_MISSES,
    CAPACITIES,
    LOGS,
    SHUFFLE_BLOCKS,
    SHUFFLE_FETCHES,
    SPILLS,
    STORED_BLOCKS,
    TASK_STARTS,
    TIMINGS,
)
from tallyard.sources.tables import container_logs


def python_worker_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each application's Python worker time into boot, initialisation and execution."""
    return executor_costs.python_worker_timings(container_logs(spark, data_dir))


PYTHON_WORKER_TIMINGS_SQL = f"""
WITH {LOGS}, {TIMINGS}
SELECT application_id, count(*) AS num_timings, avg(total) AS mean_total_ms,
    avg(boot) AS mean_boot_ms, avg(init) AS mean_init_ms, avg(finish) AS mean_finish_ms,
    list(total ORDER BY total)[(95 * count(*) + 99) // 100] AS p95_total_ms,
    coalesce(sum(boot + init) / nullif(sum(total), 0), 0) AS startup_share
FROM timings WHERE application_id <> '' GROUP BY application_id
"""


def memory_store_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize storage memory per container: capacity, bytes stored and minimum free memory."""
    return executor_costs.memory_store_usage(container_logs(spark, data_dir))


MEMORY_STORE_USAGE_SQL = f"""
WITH {LOGS}, {CAPACITIES}, {STORED_BLOCKS}
SELECT file_path, max(capacity) AS capacity_bytes, count(name) AS num_blocks,
    coalesce(sum(size) FILTER (starts_with(name, 'rdd_')), 0) AS rdd_bytes,
    coalesce(sum(size) FILTER (starts_with(name, 'broadcast_')), 0) AS broadcast_bytes,
    min(free) AS min_free_bytes, min(free) / nullif(max(capacity), 0) AS min_free_share
FROM (FROM capacities UNION ALL BY NAME FROM stored_blocks) GROUP BY file_path
"""


def cache_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cache hits, misses and recomputed blocks for each cached RDD."""
    return executor_costs.cache_efficiency(container_logs(spark, data_dir))


CACHE_EFFICIENCY_SQL = f"""
WITH {LOGS}, {CACHE_HITS}, {CACHE_MISSES}
SELECT application_id, rdd, count(DISTINCT block) AS num_blocks,
    count(*) FILTER (found = 'locally') AS local_hits,
    count(*) FILTER (found = 'remotely') AS remote_hits, count(*) FILTER (found IS NULL) AS misses,
    misses - count(DISTINCT block) FILTER (found IS NULL) AS recomputes,
    count(found) / count(*) AS hit_ratio
FROM (FROM cache_hits UNION ALL BY NAME FROM cache_misses)
WHERE application_id <> '' GROUP BY application_id, rdd
"""


def broadcast_read_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the read time and number of unfinished readers for each broadcast variable."""
    return executor_costs.broadcast_read_costs(container_logs(spark, data_dir))


BROADCAST_READ_COSTS_SQL = f"""
WITH {LOGS}, {BROADCAST_STARTS}, {BROADCAST_READS}
SELECT application_id, variable, count(DISTINCT file_path) AS num_readers,
    num_readers - count(DISTINCT file_path) FILTER (ms IS NOT NULL) AS num_unfinished,
    count(ms) AS num_reads, coalesce(sum(ms), 0)::BIGINT AS total_ms, max(ms) AS max_ms
FROM (FROM broadcast_starts UNION ALL BY NAME FROM broadcast_reads)
WHERE application_id <> '' GROUP BY application_id, variable
"""


def shuffle_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shuffle reads, remote fetch time and disk spills by stage."""
    return executor_costs.shuffle_costs(container_logs(spark, data_dir))


SHUFFLE_COSTS_SQL = f"""
WITH {LOGS}, {TASK_STARTS}, {SHUFFLE_BLOCKS}, {SHUFFLE_FETCHES}, {SPILLS},
costs AS (
    FROM shuffle_blocks UNION ALL BY NAME FROM shuffle_fetches UNION ALL BY NAME FROM spills
)
SELECT costs.application_id, coalesce(task_starts.stage, -1) AS stage,
    coalesce(sum(blocks), 0)::BIGINT AS num_blocks,
    coalesce(sum(filled), 0)::BIGINT AS filled_blocks,
    coalesce(sum(fetches), 0)::BIGINT AS remote_fetches, coalesce(sum(ms), 0)::BIGINT AS fetch_ms,
    count(size) AS num_spills, coalesce(sum(size), 0) AS spilled_bytes
FROM costs ASOF LEFT JOIN task_starts
    ON costs.file_path = task_starts.file_path AND costs.line_no > task_starts.line_no
WHERE costs.application_id <> '' GROUP BY ALL
"""
