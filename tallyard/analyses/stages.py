"""Stage metrics derived from finished task runs. All attempts of a stage count as one stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.parsing import (
    find_messages,
    filter_application_rows,
    time_span_aggs,
)
from tallyard.analyses.tasks import extract_finished_runs
from tallyard.functions.messages import STAGE_SUBMIT
from tallyard.functions.numbers import zero_if_null, safe_divide
from tallyard.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, seconds_between
from tallyard.operators.intervals import covered_length
from tallyard.operators.joins import lookup
from tallyard.operators.longest_paths import longest_paths
from tallyard.operators.quantiles import median, with_ranks
from tallyard.operators.running import with_preceding
from tallyard.scratch import checkpoint

STAGE_KEY = ("application_id", "stage")


def stage_timeline(runs: DataFrame) -> DataFrame:
    """Build a timeline with each stage's time span, executor count and mean task concurrency.

    ``position`` numbers an application's stages in order of start time.
    """
    stages = runs.groupBy(*STAGE_KEY).agg(
        *time_span_aggs("start_time", "finish_time"),
        F.count("*").alias("num_runs"),
        F.count_distinct("file_path").alias("num_executors"),
        F.sum("duration_sec").alias("task_sec"),
    )
    wall_sec = seconds_between("start_time", "end_time")
    return with_preceding(
        checkpoint(stages),
        "earlier_stages",
        F.sum,
        F.lit(1),
        by=["application_id"],
        block=F.floor(F.unix_seconds("start_time") / SECONDS_PER_HOUR),
        order=["start_time", "stage"],
    ).select(
        *STAGE_KEY,
        (zero_if_null("earlier_stages") + 1).cast("int").alias("position"),
        "start_time",
        "end_time",
        wall_sec.alias("wall_sec"),
        "num_runs",
        "num_executors",
        F.try_divide("task_sec", wall_sec).alias("parallelism"),
    )


def compute_stage_durations(runs: DataFrame) -> DataFrame:
    """Compute each stage's run count, exact median and maximum run duration, and slowest task ID."""
    duration_counts = runs.groupBy(*STAGE_KEY, "duration_sec").agg(
        F.count("*").alias("count"), F.min("tid").alias("tid")
    )
    return (
        with_ranks(duration_counts, STAGE_KEY, "duration_sec")
        .groupBy(*STAGE_KEY)
        .agg(
            F.sum("count").alias("num_runs"),
            median("duration_sec").alias("median_sec"),
            F.max("duration_sec").alias("max_sec"),
            F.max_by("tid", "duration_sec").alias("slowest_tid"),
        )
    )


def stage_skew(runs: DataFrame) -> DataFrame:
    """Compute ``skew_ratio`` (max / median task duration) for stages with at least two runs.

    A high ratio indicates data skew: one partition had far more work than the others.
    """
    return (
        compute_stage_durations(runs)
        .filter(F.col("num_runs") >= 2)
        .withColumn("skew_ratio", F.try_divide("max_sec", "median_sec"))
        .select(
            *STAGE_KEY, "num_runs", "median_sec", "max_sec", "skew_ratio", "slowest_tid"
        )
    )


def straggler_tasks(
    runs: DataFrame, factor: float = 3, min_excess_sec: int = 10
) -> DataFrame:
    """Find task runs that took at least ``factor`` times their stage's median duration.

    A run must also exceed the median by at least ``min_excess_sec`` seconds.
    """
    runs = checkpoint(runs.select("file_path", "tid", *STAGE_KEY, "duration_sec"))
    duration = F.col("duration_sec")
    median_sec = F.col("median_sec")
    threshold = F.greatest(median_sec * factor, median_sec + min_excess_sec)
    affected_stages = compute_stage_durations(runs).filter(
        F.col("max_sec") >= threshold
    )
    return (
        lookup(runs.filter(duration >= min_excess_sec), affected_stages, STAGE_KEY)
        .filter(duration >= threshold)
        .select(
            *runs.columns, "median_sec", (duration - median_sec).alias("excess_sec")
        )
    )


def find_bottleneck_stages(runs: DataFrame, timeline: DataFrame) -> DataFrame:
    """Find each application's longest stage and ``idle_sec``, the time not covered by any run."""
    intervals = checkpoint(
        to_run_intervals(runs)
        .groupBy(*STAGE_KEY, "start")
        .agg(F.max("end").alias("end"))
    )
    sort_key = F.struct(-F.col("stage_sec"), "stage")
    longest_stages = (
        _compute_stage_seconds(intervals)
        .groupBy("application_id")
        .agg(
            F.min_by("stage", sort_key).alias("stage"),
            F.max("stage_sec").alias("stage_sec"),
        )
    )
    busy_time = covered_length(intervals, ["application_id"], SECONDS_PER_DAY)
    app_sec = seconds_between("start_time", "end_time")
    return (
        longest_stages.join(busy_time, "application_id")
        .join(timeline, "application_id")
        .select(
            "application_id",
            app_sec.alias("app_sec"),
            "stage",
            "stage_sec",
            safe_divide("stage_sec", app_sec).alias("stage_share"),
            (app_sec - F.col("covered")).alias("idle_sec"),
        )
    )


def compute_critical_paths(lines: DataFrame) -> DataFrame:
    """Compute each submitted stage's ``depth`` in the stage DAG and its critical path duration.

    ``path_sec`` is the total duration of the longest dependency path ending at the stage: the
    earliest it could finish if all independent stages ran in parallel.
    """
    submitted_stages = filter_application_rows(
        find_messages(lines, {STAGE_SUBMIT: STAGE_SUBMIT.fields})
    )
    parents = submitted_stages.select(
        *STAGE_KEY, F.explode_outer("parents").alias("parent")
    ).distinct()
    stage_durations = _compute_stage_seconds(
        to_run_intervals(extract_finished_runs(lines))
    )
    edges = parents.join(stage_durations, list(STAGE_KEY), "left").select(
        F.col("application_id").alias("graph"),
        F.col("stage").alias("node"),
        zero_if_null("stage_sec").alias("weight"),
        "parent",
    )
    paths = longest_paths(edges).toDF(*STAGE_KEY, "stage_sec", "depth", "path_sec")
    return paths.withColumn("depth", F.col("depth").cast("int"))


def to_run_intervals(runs: DataFrame) -> DataFrame:
    """Convert task runs to intervals in epoch seconds, keeping their application and stage."""
    return runs.select(
        *STAGE_KEY,
        F.unix_seconds("start_time").alias("start"),
        F.unix_seconds("finish_time").alias("end"),
    )


def _compute_stage_seconds(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy(*STAGE_KEY).agg(
        (F.max("end") - F.min("start")).alias("stage_sec")
    )
