"""Worker node metrics: container placement, peak memory, slowdown and failure rates.

``nodes`` is the node inventory, with one row per ``host``. The logs may reference hosts that are
missing from it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.analyses.parsing import (
    find_messages,
    filter_application_rows,
    in_containers,
    is_message,
    condense_logs,
    time_span_aggs,
)
from tallyard.analyses.resources import extract_app_configs
from tallyard.analyses.stages import STAGE_KEY, compute_stage_durations
from tallyard.analyses.tasks import TASK_MESSAGES, extract_finished_runs
from tallyard.functions.messages import LAUNCH, REQUEST, TASK_FAILURE, TASK_FINISH
from tallyard.functions.numbers import safe_divide
from tallyard.functions.paths import container_application
from tallyard.functions.positions import first_line_value
from tallyard.functions.times import SECONDS_PER_DAY
from tallyard.operators.intervals import peak_loads
from tallyard.operators.joins import lookup
from tallyard.scratch import checkpoint


def compute_container_distribution(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each host's container count, application count and share of all launched containers.

    Idle hosts in the inventory get zeros, and ``in_inventory`` is false for unknown hosts.
    """
    host_counts = checkpoint(
        _get_first_launches(_extract_launches(lines), "host")
        .groupBy("host")
        .agg(
            F.count("*").alias("num_containers"),
            F.count_distinct(container_application()).alias("num_applications"),
        )
    )
    total_containers = host_counts.agg(F.sum("num_containers")).scalar()
    return (
        nodes.select("host", F.lit(True).alias("in_inventory"), "rack")
        .join(host_counts, "host", "full")
        .fillna({"in_inventory": False, "num_containers": 0, "num_applications": 0})
        .withColumn("share", safe_divide("num_containers", total_containers))
    )


def compute_peak_memory(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the peak allocated executor memory and peak concurrent containers per host.

    A container is assumed to hold its application's requested memory from the first to the last
    timestamp in its own log. ``peak_share`` is the peak divided by the host's capacity in the
    inventory; a value above 1 means the host was overcommitted.
    """
    condensed = checkpoint(condense_logs(lines, REQUEST, LAUNCH))
    launches = _get_first_launches(
        filter_application_rows(_extract_launches(condensed)), "host", "application_id"
    )
    lifetimes = (
        in_containers(filter_application_rows(condensed))
        .groupBy("container_id")
        .agg(*time_span_aggs())
    )
    allocations = lookup(
        launches.join(lifetimes, "container_id"),
        extract_app_configs(condensed),
        ["application_id"],
    ).withColumns(
        {"start": F.unix_seconds("start_time"), "end": F.unix_seconds("end_time")}
    )
    loads = {"peak_memory_mb": F.col("memory_mb"), "peak_containers": F.lit(1)}
    capacities = nodes.filter(F.col("memory_mb") > 0).select("host", "memory_mb")
    return (
        peak_loads(allocations, ["host"], loads, SECONDS_PER_DAY)
        .join(capacities, "host", "left")
        .select(
            "host",
            *loads,
            (F.col("peak_memory_mb") / F.col("memory_mb")).alias("peak_share"),
        )
    )


def slow_nodes(lines: DataFrame) -> DataFrame:
    """Compute each host's ``slowdown``: the mean ratio of task duration to the stage median.

    Normalizing by stage controls for differences in workload. Stages with a median of zero
    seconds give no usable baseline and are excluded.
    """
    runs = checkpoint(
        extract_finished_runs(lines).select(
            "file_path", "tid", *STAGE_KEY, "duration_sec"
        )
    )
    medians = (
        compute_stage_durations(runs)
        .filter(F.col("median_sec") > 0)
        .select(*STAGE_KEY, "median_sec")
    )
    file_stats = (
        lookup(runs, medians, STAGE_KEY)
        .groupBy("file_path", "application_id")
        .agg(
            F.count("*").alias("runs"),
            F.sum(F.col("duration_sec") / F.col("median_sec")).alias("ratios"),
        )
    )
    container_hosts = _get_first_launches(
        filter_application_rows(_extract_launches(lines)), "host"
    )
    return (
        in_containers(file_stats)
        .join(container_hosts, "container_id")
        .groupBy("host")
        .agg(
            F.sum("runs").alias("num_runs"),
            F.count_distinct("application_id").alias("num_applications"),
            (F.sum("ratios") / F.sum("runs")).alias("slowdown"),
        )
    )


def failure_prone_nodes(lines: DataFrame) -> DataFrame:
    """Compare each host's failed and lost task attempts with its expected failure count.

    An attempt is a task ID within one file; it is *lost* if it neither finished nor failed.
    Expected failures use each application's overall rate of failed and lost attempts, so a
    ``failure_ratio`` well above 1 points to the host rather than the jobs. The ratio is null if no
    failures are expected. Attempts in containers without a launch message are excluded. Messages
    do not need a timestamp, and duplicates do not affect the result.
    """
    attempts_and_launches = checkpoint(
        filter_application_rows(_extract_attempts_and_launches(lines))
    )
    is_launch = F.col("host").isNotNull()
    sum_aggs = [
        F.sum(name).alias(name) for name in ("num_tries", "num_failed", "num_lost")
    ]
    observed_failures = F.sum(F.col("num_failed") + F.col("num_lost"))
    # This window runs after aggregation, so it sees one row per host regardless of attempt count.
    app_window = Window.partitionBy("application_id")
    failure_rate = observed_failures.over(app_window) / F.sum("num_tries").over(
        app_window
    )
    expected_failures = F.sum(F.col("num_tries") * F.col("rate"))
    return (
        in_containers(attempts_and_launches.filter(~is_launch))
        .groupBy("application_id", "container_id")
        .agg(*sum_aggs)
        .join(
            _get_first_launches(attempts_and_launches.filter(is_launch), "host"),
            "container_id",
        )
        .groupBy("application_id", "host")
        .agg(*sum_aggs)
        .withColumn("rate", failure_rate)
        .groupBy("host")
        .agg(
            *sum_aggs,
            F.count("*").alias("num_applications"),
            expected_failures.alias("expected_failures"),
            F.try_divide(observed_failures, expected_failures).alias("failure_ratio"),
        )
    )


def _extract_attempts_and_launches(lines: DataFrame) -> DataFrame:
    """Extract per-file launches and attempt counts (in the row with null ``host``) in one scan."""
    finished = F.col("finished")
    failed = F.col("failed")
    first_line = F.min("line_no").alias("line_no")
    return (
        find_messages(
            lines, {**dict.fromkeys(TASK_MESSAGES, ["tid"]), LAUNCH: LAUNCH.fields}
        )
        .groupBy("file_path", "tid", *LAUNCH.fields)
        .agg(
            first_line,
            F.bool_or(is_message(TASK_FINISH)).alias("finished"),
            F.bool_or(is_message(TASK_FAILURE)).alias("failed"),
        )
        .groupBy("file_path", *LAUNCH.fields)
        .agg(
            first_line,
            F.count("*").alias("num_tries"),
            F.count_if(~finished & failed).alias("num_failed"),
            F.count_if(~finished & ~failed).alias("num_lost"),
        )
    )


def _extract_launches(lines: DataFrame) -> DataFrame:
    return find_messages(lines, {LAUNCH: LAUNCH.fields})


def _get_first_launches(launches: DataFrame, *columns: str) -> DataFrame:
    first_launch = first_line_value(F.struct(*columns)).alias("first")
    return (
        launches.groupBy("container_id")
        .agg(first_launch)
        .select("container_id", "first.*")
    )
