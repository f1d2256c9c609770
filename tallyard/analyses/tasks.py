"""Task runs reconstructed from executor start, finish and failure messages.

A *run* is identified by a file and a task id (``tid``). For each message type, the first
timestamped message by line number is used, so duplicates and row order do not affect the results.
Durations are in whole seconds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.parsing import (
    find_messages,
    filter_application_rows,
    is_message,
    filter_timestamped_lines,
    with_application_id,
    with_cluster_id,
)
from tallyard.functions.messages import (
    PLACEMENT,
    TASK_FAILURE,
    TASK_FINISH,
    TASK_START,
    Message,
)
from tallyard.functions.numbers import total
from tallyard.functions.positions import first_line_value
from tallyard.functions.times import elapsed_seconds
from tallyard.operators.quantiles import median, percentile, with_ranks
from tallyard.operators.ranking import share_of_group

TASK_MESSAGES = (TASK_START, TASK_FINISH, TASK_FAILURE)


def task_runs(lines: DataFrame) -> DataFrame:
    """Return one row per run with at least one message, including incomplete runs.

    ``outcome`` is ``finished``, ``failed`` or ``open``, in that order of precedence.
    ``duration_sec`` is null if the start or end is missing or the clock moved backwards. The stage
    and task come from the run's first message; ties within a line are ordered start, finish, failure.
    """
    task_columns = ["stage", "task_index", "task_try"]
    message_order = (
        F.when(is_message(TASK_START), 0).when(is_message(TASK_FINISH), 1).otherwise(2)
    )
    sort_key = F.col("line_no") * 3 + message_order
    runs = (
        filter_timestamped_lines(
            find_messages(lines, dict.fromkeys(TASK_MESSAGES, ["tid", *task_columns]))
        )
        .groupBy("file_path", "tid")
        .agg(
            *(F.min_by(name, sort_key).alias(name) for name in task_columns),
            _first_message_time(TASK_START).alias("start_time"),
            _first_message_time(TASK_FINISH).alias("finish_time"),
            _first_message_time(TASK_FAILURE).alias("failure_time"),
        )
    )
    end_time = F.coalesce("finish_time", "failure_time")
    outcome = (
        F.when(F.col("finish_time").isNotNull(), "finished")
        .when(F.col("failure_time").isNotNull(), "failed")
        .otherwise("open")
    )
    return with_application_id(runs).select(
        "file_path",
        "tid",
        "application_id",
        *task_columns,
        "start_time",
        end_time.alias("end_time"),
        elapsed_seconds("start_time", end_time).alias("duration_sec"),
        outcome.alias("outcome"),
    )


def extract_run_boundaries(lines: DataFrame) -> DataFrame:
    """Return the timestamp and line number of each run's start and finish; either may be null."""
    start_line = F.when(is_message(TASK_START), F.col("line_no"))
    finish_line = F.when(is_message(TASK_FINISH), F.col("line_no"))
    return (
        filter_timestamped_lines(
            find_messages(lines, {TASK_START: ["tid", "stage"], TASK_FINISH: ["tid"]})
        )
        .groupBy("file_path", "tid")
        .agg(
            F.min_by("stage", start_line).alias("stage"),
            _first_message_time(TASK_START).alias("start_time"),
            _first_message_time(TASK_FINISH).alias("finish_time"),
            F.min(start_line).alias("start_line"),
            F.min(finish_line).alias("finish_line"),
        )
    )


def filter_started_runs(run_boundaries: DataFrame) -> DataFrame:
    """Filter :func:`extract_run_boundaries` output to started runs and add a nullable duration."""
    runs = run_boundaries.filter(F.col("start_time").isNotNull()).drop(
        "start_line", "finish_line"
    )
    return runs.withColumn("duration_sec", elapsed_seconds("start_time", "finish_time"))


def extract_finished_runs(lines: DataFrame) -> DataFrame:
    """Return the applications' task runs with a duration, used as ``runs`` by other analyses."""
    return filter_application_rows(
        filter_started_runs(extract_run_boundaries(lines)).filter(
            F.col("duration_sec").isNotNull()
        )
    )


def app_task_times(runs: DataFrame) -> DataFrame:
    """Compute the exact total, mean, median, p95 and maximum task duration per application."""
    duration_counts = runs.groupBy("application_id", "duration_sec").count()
    total_sec = F.sum(F.col("duration_sec") * F.col("count"))
    return (
        with_ranks(duration_counts, ["application_id"], "duration_sec")
        .groupBy("application_id")
        .agg(
            F.sum("count").alias("num_runs"),
            total_sec.alias("total_sec"),
            (total_sec / F.sum("count")).alias("mean_sec"),
            median("duration_sec").alias("median_sec"),
            percentile("duration_sec", 95).alias("p95_sec"),
            F.max("duration_sec").alias("max_sec"),
        )
    )


def task_retries(lines: DataFrame) -> DataFrame:
    """Find tasks with multiple or unfinished attempts and report whether they recovered.

    Each distinct tid of a task is one attempt, regardless of executor. An attempt that neither
    finished nor failed is *lost*, for example when its executor dies. Timestamps are not required.
    """
    task_key = ["stage", "stage_try", "task_index"]
    finished = F.col("finished")
    failed = F.col("failed")
    return (
        filter_application_rows(
            find_messages(lines, dict.fromkeys(TASK_MESSAGES, [*task_key, "tid"]))
        )
        .groupBy("application_id", *task_key, "tid")
        .agg(
            F.bool_or(is_message(TASK_FINISH)).alias("finished"),
            F.bool_or(is_message(TASK_FAILURE)).alias("failed"),
        )
        .groupBy("application_id", *task_key)
        .agg(
            F.count("*").alias("num_tries"),
            F.count_if(~finished & failed).alias("num_failed"),
            F.count_if(~finished & ~failed).alias("num_lost"),
            F.bool_or(finished).alias("recovered"),
        )
        .filter((F.col("num_tries") > 1) | ~F.col("recovered"))
    )


def data_locality(lines: DataFrame) -> DataFrame:
    """Compute task counts and mean duration per cluster and locality level."""
    join_keys = ["application_id", "tid"]
    placements = (
        filter_application_rows(find_messages(lines, {PLACEMENT: ["tid", "locality"]}))
        .groupBy(*join_keys)
        .agg(first_line_value("locality").alias("locality"))
    )
    durations = (
        extract_finished_runs(lines)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("runs"), F.sum("duration_sec").alias("seconds"))
    )
    return (
        with_cluster_id(placements.join(durations, join_keys, "left"))
        .groupBy("cluster_id", "locality")
        .agg(
            F.count("*").alias("num_tasks"),
            total("runs").alias("num_runs"),
            (F.sum("seconds") / F.sum("runs")).alias("mean_sec"),
        )
        .withColumn("share", share_of_group("num_tasks", ["cluster_id"]))
        .select("cluster_id", "locality", "num_tasks", "share", "num_runs", "mean_sec")
    )


def _first_message_time(message: Message) -> Column:
    return F.min_by("timestamp", F.when(is_message(message), F.col("line_no")))
