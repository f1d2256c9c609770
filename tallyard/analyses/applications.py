"""Size, lifetime and outcome of applications and containers. Duplicate lines are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.parsing import (
    find_messages,
    filter_application_rows,
    in_containers,
    is_message,
    condense_logs,
    time_span_aggs,
    with_cluster_id,
)
from tallyard.functions import paths
from tallyard.functions.line_sets import count_distinct_lines, line_word_index
from tallyard.functions.lines import log_level, log_timestamp
from tallyard.functions.messages import (
    EXIT,
    FINAL_STATUS,
    REQUEST,
    TASK_FAILURE,
    TASK_FINISH,
    TASK_START,
)
from tallyard.functions.numbers import safe_divide
from tallyard.functions.positions import first_line_value, last_line_value
from tallyard.functions.times import seconds_between
from tallyard.operators.ranking import share_of_group

# Default outcome for applications that never log a final status.
UNKNOWN_OUTCOME = "UNKNOWN"


def extract_submissions(lines: DataFrame) -> DataFrame:
    """Extract each application's first resource request and final outcome in a single scan.

    Applications without a request are excluded. The columns are the ids, ``executors``, ``cores``,
    ``memory_mb``, ``start_time``, ``end_time`` and the last reported ``outcome``. The last three
    are null when missing from the logs.
    """
    request = F.struct(*(REQUEST.field(name).alias(name) for name in REQUEST.fields))
    is_request = REQUEST.field("executors").isNotNull()
    outcome = FINAL_STATUS.field("outcome")
    applications = (
        filter_application_rows(condense_logs(lines, REQUEST, FINAL_STATUS))
        .groupBy("application_id")
        .agg(
            first_line_value(request, is_request).alias("request"),
            *time_span_aggs(),
            last_line_value(outcome, outcome.isNotNull()).alias("outcome"),
        )
        .filter(F.col("request").isNotNull())
    )
    return with_cluster_id(applications).select(
        "application_id", "cluster_id", "request.*", "start_time", "end_time", "outcome"
    )


def build_container_inventory(lines: DataFrame) -> DataFrame:
    """List each container in the log paths with its attempt, role, line count and lifetime."""
    return (
        lines.withColumn("timestamp", log_timestamp())
        .groupBy("file_path", line_word_index())
        .agg(
            count_distinct_lines().alias("lines"),
            *time_span_aggs("timestamp", "timestamp"),
        )
        .transform(in_containers)
        .groupBy("container_id")
        .agg(F.sum("lines").alias("num_lines"), *time_span_aggs())
        .select(
            "container_id",
            paths.container_application().alias("application_id"),
            paths.attempt().alias("attempt"),
            paths.container_role().alias("role"),
            paths.cluster_start_time(paths.cluster_id("container_id")).alias(
                "cluster_started"
            ),
            "num_lines",
            "start_time",
            "end_time",
            seconds_between("start_time", "end_time").alias("lifetime_sec"),
        )
    )


def compute_app_log_stats(lines: DataFrame) -> DataFrame:
    """Compute file, container, attempt and line counts and the error rate per application."""
    level = F.col("log_level")
    filters = {
        "num_lines": None,
        "levelled_lines": level != "",
        "warn_lines": level == "WARN",
        "error_lines": level == "ERROR",
    }
    sum_aggs = [F.sum(name).alias(name) for name in filters]
    file_stats = (
        lines.withColumn("log_level", log_level())
        .groupBy("file_path", line_word_index())
        .agg(
            *(
                count_distinct_lines(condition).alias(name)
                for name, condition in filters.items()
            )
        )
        .groupBy("file_path")
        .agg(*sum_aggs)
    )
    return (
        filter_application_rows(file_stats)
        .withColumn("container_id", F.nullif(paths.container_id(), F.lit("")))
        .groupBy("application_id")
        .agg(
            F.count("*").alias("num_files"),
            F.count_distinct("container_id").alias("num_containers"),
            F.count_distinct(paths.attempt()).alias("num_attempts"),
            *sum_aggs,
        )
        .withColumn("error_share", safe_divide("error_lines", "levelled_lines"))
    )


def compute_failure_rates(lines: DataFrame) -> DataFrame:
    """Compute the count and share of applications by outcome within each cluster.

    Uses each application's last reported outcome. ``num_retried`` counts the applications for
    which an earlier attempt reported a failure.
    """
    is_failure = F.col("outcome") == "FAILED"
    has_outcome = F.col("outcome").isNotNull()
    outcomes = (
        lines.withColumn("outcome", FINAL_STATUS.field("outcome"))
        .select(
            "file_path",
            F.when(has_outcome, F.col("line_no")).alias("line_no"),
            "outcome",
        )
        .distinct()
    )
    applications = (
        filter_application_rows(outcomes)
        .groupBy("application_id")
        .agg(
            F.count_if(is_failure).alias("failures"),
            last_line_value("outcome", has_outcome).alias("outcome"),
        )
        .fillna({"outcome": UNKNOWN_OUTCOME})
    )
    return (
        with_cluster_id(applications)
        .groupBy("cluster_id", "outcome")
        .agg(
            F.count("*").alias("num_applications"),
            F.count_if(F.col("failures") > is_failure.cast("int")).alias("num_retried"),
        )
        .withColumn("share", share_of_group("num_applications", ["cluster_id"]))
        .select("cluster_id", "outcome", "num_applications", "share", "num_retried")
    )


def find_container_failures(lines: DataFrame) -> DataFrame:
    """Find containers whose last reported exit status is non-zero.

    ``has_log`` indicates whether any of the container's own log lines were collected, and
    ``open_tasks`` counts the tasks it started that neither finished nor failed.
    """
    exit_report = F.struct(
        "host",
        F.col("status").cast("int").alias("exit_status"),
        log_timestamp().alias("exit_time"),
    )
    failures = (
        find_messages(lines, {EXIT: EXIT.fields})
        .groupBy("container_id")
        .agg(last_line_value(exit_report).alias("report"))
        .select("container_id", "report.*")
        .filter(F.col("exit_status") != 0)
    )
    log_flags = in_containers(lines.select("file_path").distinct())
    log_flags = log_flags.select(
        "container_id", F.lit(True).alias("has_log")
    ).distinct()
    task_messages = {
        message: ["tid"] for message in (TASK_START, TASK_FINISH, TASK_FAILURE)
    }
    open_tasks = (
        in_containers(find_messages(lines, task_messages))
        .groupBy("container_id", "tid")
        .agg(F.bool_and(is_message(TASK_START)).alias("is_open"))
        .filter("is_open")
        .groupBy("container_id")
        .agg(F.count("*").alias("open_tasks"))
    )
    return (
        failures.join(log_flags, "container_id", "left")
        .join(open_tasks, "container_id", "left")
        .fillna({"has_log": False, "open_tasks": 0})
    )
