"""Application run times and cluster usage.

All metrics are derived from the *timeline*, which has one row per application.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.parsing import (
    compute_file_time_spans,
    time_span_aggs,
    with_application_id,
)
from tallyard.functions.numbers import safe_divide, total
from tallyard.functions.paths import app_number, cluster_id
from tallyard.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    utc_day,
    utc_midnight,
)
from tallyard.operators.intervals import peak_loads, with_periods
from tallyard.operators.ranking import rank_by_count


def build_app_timeline(lines: DataFrame) -> DataFrame:
    """Return each application's earliest and latest timestamp across all containers and attempts.

    Applications with no timestamped lines are omitted. Paths without an application id are
    grouped into a single row whose ids are ``''``.
    """
    spans = (
        with_application_id(compute_file_time_spans(lines))
        .groupBy("application_id")
        .agg(*time_span_aggs())
    )
    return with_id_parts(spans)


def with_id_parts(applications: DataFrame) -> DataFrame:
    """Put ``cluster_id``, ``application_id`` and ``app_number`` before the other columns."""
    return applications.select(
        cluster_id().alias("cluster_id"),
        "application_id",
        app_number().alias("app_number"),
        *(name for name in applications.columns if name != "application_id"),
    )


def summarize_clusters(timeline: DataFrame) -> DataFrame:
    """Return the application count, earliest start and latest end per cluster."""
    return timeline.groupBy("cluster_id").agg(
        F.count("*").alias("num_applications"),
        F.min("start_time").alias("cluster_first_app"),
        F.max("end_time").alias("cluster_last_app"),
    )


def rank_clusters(summary: DataFrame) -> DataFrame:
    """Add ``rank`` to a cluster summary by descending application count, breaking ties by id."""
    return rank_by_count(summary, "num_applications", "cluster_id")


def compute_usage_stats(summary: DataFrame) -> DataFrame:
    """Return one row with cluster and application counts and the mean applications per cluster."""
    num_clusters = F.count("*")
    num_applications = total("num_applications")
    return summary.agg(
        num_clusters.alias("total_clusters"),
        num_applications.alias("total_applications"),
        safe_divide(num_applications, num_clusters).alias("avg_apps_per_cluster"),
    )


def compute_daily_usage(timeline: DataFrame) -> DataFrame:
    """Compute started and active application counts and runtime seconds per cluster and UTC day.

    An application is active from its start date through its end date, and its runtime is split
    at day boundaries.
    """
    first_day = utc_day("start_time")
    overlap_seconds = seconds_between(
        F.greatest("start_time", utc_midnight("day")),
        F.least("end_time", utc_midnight(F.date_add("day", 1))),
    )
    return (
        _filter_known_apps(timeline)
        .withColumn("day", F.explode(F.sequence(first_day, utc_day("end_time"))))
        .groupBy("cluster_id", "day")
        .agg(
            F.count_if(F.col("day") == first_day).alias("apps_started"),
            F.count("*").alias("apps_active"),
            F.sum(overlap_seconds).alias("app_seconds"),
        )
    )


def compute_peak_concurrency(timeline: DataFrame) -> DataFrame:
    """Compute each cluster's peak and mean application concurrency and when it first peaked.

    Intervals are half-open, so an application that ends as another starts does not overlap it.
    Zero-length intervals are ignored.
    """
    intervals = _to_intervals(timeline).filter(F.col("end") > F.col("start"))
    peaks = peak_loads(
        intervals, ["cluster_id"], {"peak_apps": F.lit(1)}, SECONDS_PER_DAY
    )
    mean_apps = F.sum(F.col("end") - F.col("start")) / (F.max("end") - F.min("start"))
    means = intervals.groupBy("cluster_id").agg(mean_apps.alias("mean_apps"))
    return peaks.join(means, "cluster_id").select(
        "cluster_id",
        "peak_apps",
        F.timestamp_seconds("peak_apps_at").alias("peak_time"),
        "mean_apps",
    )


def find_busy_periods(timeline: DataFrame) -> DataFrame:
    """Find each cluster's continuous busy periods and the idle time before each one.

    Overlapping or adjacent application intervals are merged transitively into one period.
    """
    intervals_by_start = (
        _to_intervals(timeline)
        .groupBy("cluster_id", "start")
        .agg(F.max("end").alias("end"), F.count("*").alias("applications"))
    )
    return (
        with_periods(intervals_by_start, ["cluster_id"], SECONDS_PER_DAY)
        .groupBy(
            "cluster_id", F.timestamp_seconds("period_start").alias("period_start")
        )
        .agg(
            F.timestamp_seconds(F.max("end")).alias("period_end"),
            F.sum("applications").alias("num_applications"),
            F.max("gap_before").alias("idle_before_sec"),
        )
    )


def _filter_known_apps(timeline: DataFrame) -> DataFrame:
    return timeline.filter(F.col("application_id") != "")


def _to_intervals(timeline: DataFrame) -> DataFrame:
    return _filter_known_apps(timeline).select(
        "cluster_id",
        F.unix_seconds("start_time").alias("start"),
        F.unix_seconds("end_time").alias("end"),
    )
