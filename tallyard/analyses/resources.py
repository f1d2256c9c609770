"""Application resource requests and utilization. Duplicate log lines are counted once.

An application's *configuration* is taken from its first request. Later requests replace lost
executors or belong to later attempts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.applications import extract_submissions
from tallyard.analyses.parsing import (
    find_distinct_messages,
    find_messages,
    filter_application_rows,
    in_containers,
    is_message,
    condense_logs,
    time_span_aggs,
    with_cluster_id,
)
from tallyard.analyses.tasks import extract_finished_runs
from tallyard.functions.messages import CONTAINER_REQUEST, LAUNCH, REQUEST
from tallyard.functions.numbers import total
from tallyard.functions.paths import container_role
from tallyard.functions.positions import first_line_value
from tallyard.functions.times import SECONDS_PER_HOUR, seconds_between
from tallyard.operators.joins import lookup
from tallyard.operators.ranking import share_of_group
from tallyard.scratch import checkpoint

CONFIG_COLUMNS = ("executors", "cores", "memory_mb")


def extract_app_configs(lines: DataFrame) -> DataFrame:
    """Extract the configuration of each application that made a resource request."""
    return (
        filter_application_rows(find_messages(lines, {REQUEST: CONFIG_COLUMNS}))
        .groupBy("application_id")
        .agg(first_line_value(F.struct(*CONFIG_COLUMNS)).alias("first"))
        .select("application_id", "first.*")
    )


def summarize_resource_requests(lines: DataFrame) -> DataFrame:
    """Summarize each application's configuration and its total requested and launched executors."""
    is_request = is_message(REQUEST)
    messages = find_distinct_messages(
        lines, {REQUEST: CONFIG_COLUMNS, LAUNCH: ["container_id"]}
    )
    return (
        filter_application_rows(messages)
        .groupBy("application_id")
        .agg(
            first_line_value(F.struct(*CONFIG_COLUMNS), is_request).alias("first"),
            F.count_if(is_request).alias("num_requests"),
            F.sum("executors").alias("executors_requested"),
            F.count_distinct("container_id").alias("executors_launched"),
        )
        .filter(F.col("num_requests") > 0)
        .select(
            "application_id",
            "first.*",
            (F.col("first.executors") * F.col("first.cores")).alias("total_cores"),
            (F.col("first.executors") * F.col("first.memory_mb")).alias(
                "total_memory_mb"
            ),
            "num_requests",
            "executors_requested",
            "executors_launched",
        )
    )


def summarize_config_usage(lines: DataFrame) -> DataFrame:
    """Compute application count, share and reserved core hours per cluster and configuration."""
    reserved_cores = F.col("executors").cast("double") * F.col("cores")
    core_seconds = reserved_cores * seconds_between("start_time", "end_time")
    return (
        extract_submissions(lines)
        .groupBy("cluster_id", *CONFIG_COLUMNS)
        .agg(
            F.count("*").alias("num_applications"),
            (total(core_seconds) / SECONDS_PER_HOUR).alias("core_hours"),
        )
        .withColumn("share", share_of_group("num_applications", ["cluster_id"]))
        .select(
            "cluster_id", *CONFIG_COLUMNS, "num_applications", "share", "core_hours"
        )
    )


def count_container_sizes(lines: DataFrame) -> DataFrame:
    """Count YARN container requests and requesting applications per cluster and container size.

    Containers of these sizes must be packed onto the nodes, so they guide node sizing.
    """
    size_columns = ["memory_mb", "cores"]
    return (
        with_cluster_id(
            filter_application_rows(
                find_distinct_messages(lines, {CONTAINER_REQUEST: size_columns})
            )
        )
        .groupBy("cluster_id", *size_columns)
        .agg(
            F.count("*").alias("num_containers"),
            F.count_distinct("application_id").alias("num_applications"),
        )
        .withColumn("share", share_of_group("num_containers", ["cluster_id"]))
    )


def executor_utilization(lines: DataFrame) -> DataFrame:
    """Compute the fraction of available core time spent on finished tasks, per executor log.

    Low values indicate applications with overprovisioned executors. ``utilization`` is null when
    the core count is unknown or the executor's lifetime is zero.
    """
    condensed = checkpoint(condense_logs(lines, REQUEST))
    executors = (
        in_containers(
            filter_application_rows(
                condensed.groupBy("file_path").agg(*time_span_aggs())
            )
        )
        .filter((container_role() == "executor") & F.col("start_time").isNotNull())
        .withColumn("lifetime_sec", seconds_between("start_time", "end_time"))
    )
    task_stats = (
        extract_finished_runs(lines)
        .groupBy("file_path")
        .agg(F.count("*").alias("num_runs"), F.sum("duration_sec").alias("task_sec"))
    )
    return (
        lookup(executors, extract_app_configs(condensed), ["application_id"], "left")
        .join(task_stats, "file_path", "left")
        .fillna(0, ["num_runs", "task_sec"])
        .select(
            "file_path",
            "application_id",
            "lifetime_sec",
            "cores",
            "num_runs",
            "task_sec",
            F.try_divide("task_sec", F.col("cores") * F.col("lifetime_sec")).alias(
                "utilization"
            ),
        )
    )
