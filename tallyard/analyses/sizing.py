"""Resource sizing recommendations based on each application's observed usage.

Memory per core is scaled by the strongest signal in the logs, reported as ``memory_reason``:

* ``out_of_memory``: a task ran out of memory, or YARN killed a container over its memory limit;
* ``spills``: shuffles spilled to disk;
* ``cache_full``: an executor's storage memory was nearly full;
* ``unused``: the application succeeded and storage memory usage was low on every executor;
* ``fits``: none of the above, so memory is unchanged.

Cores are based on observed parallelism: the mean number of concurrent tasks while any task ran,
plus headroom, capped at the number of tasks available to run. ``cores_reason`` is ``saturated`` if
that is more than was requested and ``idle_cores`` if it is less. Cores per executor are reduced
only if they exceed the total needed or the executor would not fit on a node. Enough executors are
retained to hold the cached data.

An application that did not succeed may have terminated before reaching peak usage. Its
``cores_reason`` is ``no_evidence``, and its memory is never classified as unused.

Memory recommendations are never capped to fit a node: if even a single-core executor needs more
than a node has, ``exceeds_node`` is true.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.parsing import (
    find_distinct_messages,
    filter_application_rows,
    is_message,
)
from tallyard.analyses.resources import CONFIG_COLUMNS
from tallyard.analyses.stages import STAGE_KEY, to_run_intervals
from tallyard.analyses.tasks import extract_finished_runs
from tallyard.functions.messages import (
    BLOCK,
    CAPACITY,
    EXIT,
    FINAL_STATUS,
    OUT_OF_MEMORY,
    REQUEST,
    SPILL,
)
from tallyard.functions.numbers import zero_if_null, total
from tallyard.functions.times import SECONDS_PER_DAY
from tallyard.operators.intervals import covered_length, peak_loads
from tallyard.scratch import checkpoint

# Exit statuses that indicate insufficient memory: YARN's virtual and physical memory limit kills,
# an executor exiting after an OutOfMemoryError, and SIGKILL from the kernel's OOM killer.
MEMORY_EXIT_STATUSES = (-103, -104, 52, 137)


@dataclass(frozen=True)
class SizingPolicy:
    """Scaling factors, thresholds and limits for resource recommendations."""

    headroom: float = 1.25
    out_of_memory_growth: float = 2.0
    pressure_growth: float = 1.25
    unused_shrink: float = 0.75
    full_storage_share: float = 0.9
    unused_storage_share: float = 0.5
    memory_step_mb: int = 256
    min_executor_mb: int = 1_024
    max_executor_mb: int = 65_536


def compute_observed_usage(lines: DataFrame) -> DataFrame:
    """Compute each application's configuration, outcome, parallelism and memory metrics.

    Only applications that made a resource request are included. Metrics that cannot be derived
    from the logs are null.
    """
    return _compute_memory_metrics(lines).join(
        _compute_parallelism(lines), "application_id", "left"
    )


def recommend_resources(
    usage: DataFrame, policy: SizingPolicy = SizingPolicy()
) -> DataFrame:
    """Add the recommended executors, cores and memory, with reasons, to the observed usage."""
    succeeded = F.col("outcome").eqNullSafe("SUCCEEDED")
    has_reliable_metrics = succeeded & F.col("mean_tasks").isNotNull()
    current_cores = _at_least_one(F.col("cores"))
    current_slots = _at_least_one(F.col("executors")) * current_cores
    scale = F.col("scale")
    slots = F.col("slots")
    cores = F.col("recommended_cores")

    max_tasks = F.greatest("peak_tasks", "widest_stage")
    task_slots = F.least(F.ceil(F.col("mean_tasks") * policy.headroom), max_tasks)
    cache_slots = F.ceil(
        zero_if_null("stores_filled") * current_cores * policy.headroom / scale
    )
    required_slots = _at_least_one(
        F.greatest(task_slots, F.least(cache_slots, current_slots))
    )

    mb_per_core = _at_least_one(F.col("memory_mb")) / current_cores * scale
    max_cores = F.least(
        current_cores, _at_least_one(F.floor(policy.max_executor_mb / mb_per_core))
    )
    # Under memory pressure, size memory for max_cores even if fewer cores are recommended.
    target_mb = F.when(scale > 1, max_cores).otherwise(cores) * mb_per_core
    rounded_mb = F.ceil(target_mb / policy.memory_step_mb) * policy.memory_step_mb
    is_unchanged = (scale == 1) & (cores == current_cores)
    memory_mb = F.when(is_unchanged, F.col("memory_mb")).otherwise(rounded_mb)
    memory_mb = F.greatest(memory_mb, F.lit(policy.min_executor_mb))

    executors = F.ceil(slots / cores)
    cores_reason = (
        F.when(~has_reliable_metrics, "no_evidence")
        .when(slots > current_slots, "saturated")
        .when(executors * cores < current_slots, "idle_cores")
        .otherwise("fits")
    )
    return (
        usage.withColumn("memory_reason", _memory_reason(succeeded, policy))
        .withColumn("scale", _memory_scale(F.col("memory_reason"), policy))
        .withColumn(
            "slots",
            F.when(has_reliable_metrics, required_slots).otherwise(current_slots),
        )
        .withColumn("recommended_cores", F.least(max_cores, slots))
        .select(
            *usage.columns,
            executors.alias("recommended_executors"),
            "recommended_cores",
            memory_mb.alias("recommended_memory_mb"),
            cores_reason.alias("cores_reason"),
            "memory_reason",
            (memory_mb > policy.max_executor_mb).alias("exceeds_node"),
        )
    )


def _memory_scale(reason: Column, policy: SizingPolicy) -> Column:
    return (
        F.when(reason == "out_of_memory", policy.out_of_memory_growth)
        .when(reason.isin("spills", "cache_full"), policy.pressure_growth)
        .when(reason == "unused", policy.unused_shrink)
        .otherwise(1.0)
    )


def _memory_reason(succeeded: Column, policy: SizingPolicy) -> Column:
    storage_share = F.col("peak_storage_share")
    return (
        F.when(F.col("memory_failures") > 0, "out_of_memory")
        .when(F.col("spilled_bytes") > 0, "spills")
        .when(storage_share >= policy.full_storage_share, "cache_full")
        .when(succeeded & (storage_share < policy.unused_storage_share), "unused")
        .otherwise("fits")
    )


def _at_least_one(value: Column) -> Column:
    return F.greatest(value, F.lit(1))


def _compute_parallelism(lines: DataFrame) -> DataFrame:
    """Compute peak and mean task concurrency and the largest stage's task count per application.

    The mean covers only the seconds in which at least one task was running.
    """
    app_key = ["application_id"]
    intervals = to_run_intervals(extract_finished_runs(lines))
    interval_counts = checkpoint(intervals.groupBy(*intervals.columns).count())
    task_seconds = F.sum((F.col("end") - F.col("start")) * F.col("count"))
    task_stats = (
        interval_counts.groupBy(*STAGE_KEY)
        .agg(task_seconds.alias("seconds"), F.sum("count").alias("tasks"))
        .groupBy(*app_key)
        .agg(F.sum("seconds").alias("task_sec"), F.max("tasks").alias("widest_stage"))
    )
    return (
        peak_loads(
            interval_counts, app_key, {"peak_tasks": F.col("count")}, SECONDS_PER_DAY
        )
        .join(covered_length(interval_counts, app_key, SECONDS_PER_DAY), app_key)
        .join(task_stats, app_key)
        .withColumn("mean_tasks", F.try_divide("task_sec", "covered"))
        .select(*app_key, "peak_tasks", "mean_tasks", "widest_stage")
    )


def _compute_memory_metrics(lines: DataFrame) -> DataFrame:
    """Compute each application's configuration, outcome and memory metrics.

    ``stores_filled`` is the size of the cached data, in units of one executor's storage memory.
    """
    fields_by_message = {
        REQUEST: CONFIG_COLUMNS,
        FINAL_STATUS: ["outcome"],
        EXIT: ["status"],
        OUT_OF_MEMORY: ["throwable"],
        CAPACITY: ["size"],
        BLOCK: ["free"],
        SPILL: ["size"],
    }
    request = F.when(
        is_message(REQUEST), F.struct("file_path", "line_no", *CONFIG_COLUMNS)
    )
    status = F.when(
        is_message(FINAL_STATUS), F.struct("file_path", "line_no", "outcome")
    )
    capacity = F.max(F.when(is_message(CAPACITY), F.col("size")))
    min_free = F.least(F.min("free"), capacity)
    is_memory_failure = is_message(OUT_OF_MEMORY) | F.col("status").isin(
        *MEMORY_EXIT_STATUSES
    )
    file_stats = (
        find_distinct_messages(lines, fields_by_message)
        .groupBy("file_path")
        .agg(
            F.min(request).alias("request"),
            F.max(status).alias("status"),
            (1 - F.try_divide(min_free, capacity)).alias("storage_share"),
            total(F.when(is_message(SPILL), F.col("size"))).alias("spilled_bytes"),
            F.count_if(is_memory_failure).alias("memory_failures"),
        )
    )
    return (
        filter_application_rows(file_stats)
        .groupBy("application_id")
        .agg(
            *(F.min("request")[name].alias(name) for name in CONFIG_COLUMNS),
            F.max("status")["outcome"].alias("outcome"),
            F.max("storage_share").alias("peak_storage_share"),
            F.sum("storage_share").alias("stores_filled"),
            F.sum("spilled_bytes").alias("spilled_bytes"),
            F.sum("memory_failures").alias("memory_failures"),
        )
        .filter(F.col("executors").isNotNull())
    )
