"""Incident triage based on errors and logging gaps. Duplicate lines are counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.analyses.parsing import (
    filter_application_rows,
    filter_timestamped_lines,
    with_cluster_id,
)
from tallyard.functions.line_sets import (
    count_distinct_lines,
    line_bitmap,
    line_word_index,
)
from tallyard.functions.lines import is_level
from tallyard.functions.numbers import zero_if_null
from tallyard.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
    utc_hour,
)
from tallyard.operators.intervals import with_periods
from tallyard.operators.joins import lookup
from tallyard.operators.line_order import LineOrder
from tallyard.scratch import checkpoint


def filter_timestamped_errors(lines: DataFrame) -> DataFrame:
    """Return the timestamped ERROR rows with a parsed ``timestamp`` column."""
    return filter_timestamped_lines(lines.filter(is_level("ERROR")))


def first_error_context(lines: DataFrame, context_lines: int = 5) -> DataFrame:
    """Return each application's earliest error and the lines within ``context_lines`` of it.

    ``distance`` is the line number offset: 0 for the error itself and negative before it. Ties
    between errors in the same second are broken by file path, then line number.
    """

    def line_bucket(line_no: Column) -> Column:
        return F.floor(line_no / (2 * context_lines + 1))

    earliest = F.min(F.struct("timestamp", "file_path", "line_no"))
    error_line = F.col("error_line")
    first_line = error_line - context_lines
    last_line = error_line + context_lines
    error_buckets = (
        filter_application_rows(filter_timestamped_errors(lines))
        .groupBy("application_id")
        .agg(
            earliest["file_path"].alias("file_path"),
            earliest["line_no"].alias("error_line"),
        )
        .withColumn(
            "page",
            F.explode(F.sequence(line_bucket(first_line), line_bucket(last_line))),
        )
    )
    bucketed_lines = lines.withColumn("page", line_bucket(F.col("line_no")))
    distance = (F.col("line_no") - error_line).cast("int").alias("distance")
    return (
        lookup(bucketed_lines, error_buckets, ["file_path", "page"], few_match=True)
        .filter(F.col("line_no").between(first_line, last_line))
        .select("application_id", "file_path", "line_no", distance, "value")
        .distinct()
    )


def log_silences(lines: DataFrame, min_gap_sec: int = 1800) -> DataFrame:
    """Find gaps of at least ``min_gap_sec`` between consecutive timestamped lines in a file.

    Lines are ordered by line number, so a backward clock jump does not create a gap. ``last_line``
    is the text of the last timestamped line before the gap; no other log text is shuffled.
    """
    pairs = LineOrder(lines).with_previous(
        filter_timestamped_lines(lines), ["line_no", "timestamp"]
    )
    gaps = pairs.select(
        "file_path",
        F.col("previous_line_no").alias("line_no"),
        F.col("line_no").alias("next_line_no"),
        F.col("previous_timestamp").alias("silent_from"),
        F.col("timestamp").alias("silent_until"),
        seconds_between("previous_timestamp", "timestamp").alias("gap_sec"),
    ).filter(F.col("gap_sec") >= min_gap_sec)
    gaps_with_text = lookup(lines, gaps, ["file_path", "line_no"], few_match=True)
    return gaps_with_text.select(
        *gaps.columns, F.col("value").alias("last_line")
    ).distinct()


def error_spike_hours(
    lines: DataFrame,
    min_errors: int = 5,
    spike_factor: float = 3,
    baseline_hours: int = 24,
) -> DataFrame:
    """Find hours in which a cluster's error count exceeds ``spike_factor`` times its baseline.

    ``baseline`` is the rolling mean over the preceding ``baseline_hours``, with error-free hours
    counted as 0. The window runs over each cluster's hourly totals rather than individual lines.
    """
    partial_counts = (
        filter_timestamped_errors(lines)
        .groupBy(
            "file_path", line_word_index(), utc_hour("timestamp").alias("hour_start")
        )
        .agg(count_distinct_lines().alias("lines"))
    )
    hourly_counts = (
        with_cluster_id(filter_application_rows(partial_counts))
        .groupBy("cluster_id", "hour_start")
        .agg(
            F.sum("lines").alias("error_lines"),
            F.count_distinct("application_id").alias("num_applications"),
        )
    )
    baseline_window = (
        Window.partitionBy("cluster_id")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-baseline_hours * SECONDS_PER_HOUR, -1)
    )
    errors = F.col("error_lines")
    recent_errors = F.col("recent_errors")
    return (
        hourly_counts.withColumn(
            "recent_errors", zero_if_null(F.sum(errors).over(baseline_window))
        )
        .filter(
            (errors >= min_errors)
            & (errors * baseline_hours > recent_errors * spike_factor)
        )
        .select(
            "cluster_id",
            "hour_start",
            "error_lines",
            (recent_errors / baseline_hours).alias("baseline"),
            "num_applications",
        )
    )


ERROR_BITMAPS_SCHEMA = "application_id string, slot long, file_path string, word long, mask long, start long, end long"


def build_error_bitmaps(lines: DataFrame, max_gap_sec: int = 60) -> DataFrame:
    """Aggregate application errors into line bitmaps per time bucket for :func:`error_bursts`.

    Each bucket (``slot``) is short enough that its errors always belong to the same burst.
    ``start`` and ``end`` are epoch seconds. Bitmaps from overlapping batches can be safely unioned.
    """
    ts_sec = F.unix_seconds("timestamp")
    bitmaps = (
        filter_timestamped_errors(lines)
        .groupBy(
            F.floor(ts_sec / (max_gap_sec + 1)).alias("slot"),
            "file_path",
            line_word_index(),
        )
        .agg(
            line_bitmap().alias("mask"),
            F.min(ts_sec).alias("start"),
            F.max(ts_sec).alias("end"),
        )
    )
    return filter_application_rows(bitmaps)


def error_bursts(bitmaps: DataFrame, max_gap_sec: int = 60) -> DataFrame:
    """Sessionize each application's errors into bursts, splitting on gaps over ``max_gap_sec``."""
    slot_keys = ["application_id", "slot"]
    time_range_aggs = [F.min("start").alias("start"), F.max("end").alias("end")]
    bitmaps = checkpoint(
        bitmaps.groupBy(*slot_keys, "file_path", "word").agg(
            F.bit_count(F.bit_or("mask")).alias("errors"), *time_range_aggs
        )
    )
    slots = bitmaps.groupBy(*slot_keys).agg(*time_range_aggs)
    bursts = with_periods(slots, ["application_id"], SECONDS_PER_DAY, max_gap_sec)
    return (
        lookup(bitmaps, bursts.select(*slot_keys, "period_start"), slot_keys)
        .groupBy(
            "application_id", F.timestamp_seconds("period_start").alias("burst_start")
        )
        .agg(
            F.timestamp_seconds(F.max("end")).alias("burst_end"),
            F.sum("errors").alias("num_errors"),
            F.count_distinct("file_path").alias("num_files"),
        )
    )
