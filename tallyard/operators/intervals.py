"""Sweep-line operators for interval unions and overlaps.

Every operator takes half-open intervals with integer ``start`` (inclusive) and ``end`` (exclusive)
columns, such as seconds or byte offsets. No self-join is needed. Equal endpoints are aggregated
before the shuffle, and a task scans at most ``block_width`` points of a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.running import with_preceding


def covered_length(
    intervals: DataFrame, by: Sequence[str], block_width: int
) -> DataFrame:
    """Return the length of the union of each group's intervals as ``covered``."""
    longest_per_start = intervals.groupBy(*by, "start").agg(F.max("end").alias("end"))
    newly_covered = F.greatest(F.col("end") - F.greatest("start", "reach"), F.lit(0))
    return (
        _with_preceding_max(longest_per_start, "reach", F.col("end"), by, block_width)
        .groupBy(*by)
        .agg(F.sum(newly_covered).alias("covered"))
    )


def with_periods(
    intervals: DataFrame, by: Sequence[str], block_width: int, max_gap: int = 0
) -> DataFrame:
    """Sessionize intervals into periods, splitting at gaps larger than ``max_gap``.

    ``intervals`` must have one row per group and start. Adds ``period_start`` and, on the first
    interval of each period, ``gap_before``: the gap since the previous period, if any.
    """
    gap = F.col("start") - F.col("reach")
    with_boundaries = _with_preceding_max(
        intervals, "reach", F.col("end"), by, block_width
    ).select(
        *intervals.columns,
        F.when(gap > max_gap, gap).alias("gap_before"),
        F.when(gap.isNull() | (gap > max_gap), F.col("start")).alias("opens_at"),
    )
    return (
        _with_preceding_max(
            with_boundaries, "period_start", F.col("opens_at"), by, block_width
        )
        .withColumn("period_start", F.coalesce("opens_at", "period_start"))
        .drop("opens_at")
    )


def peak_loads(
    intervals: DataFrame,
    by: Sequence[str],
    loads: Mapping[str, Column],
    block_width: int,
) -> DataFrame:
    """Return the peak sum of each load over concurrent intervals, per group.

    For every name in ``loads``, the result has the peak in ``<name>`` and the first point at
    which it occurs in ``<name>_at``. Empty intervals are ignored.
    """

    def build_delta_event(endpoint_col: str, sign: int) -> Column:
        deltas = [(load * sign).alias(name) for name, load in loads.items()]
        return F.struct(F.col(endpoint_col).alias("point"), *deltas)

    deltas = (
        intervals.filter(F.col("end") > F.col("start"))
        .select(
            *by,
            F.inline(
                F.array(build_delta_event("start", 1), build_delta_event("end", -1))
            ),
        )
        .groupBy(*by, "point")
        .agg(*(F.sum(name).alias(f"{name}_change") for name in loads))
    )
    points = deltas.select(
        "*",
        F.floor(F.col("point") / block_width).alias("block"),
        *(F.col(f"{name}_change").alias(name) for name in loads),
        *(F.col("point").alias(f"{name}_at") for name in loads),
    )
    block_peaks = _merge_segments(points, [*by, "block"], "point", list(loads))
    group_peaks = _merge_segments(block_peaks, by, "block", list(loads))
    return group_peaks.drop(*(f"{name}_change" for name in loads))


def _with_preceding_max(
    intervals: DataFrame,
    output_col: str,
    value: Column,
    by: Sequence[str],
    block_width: int,
) -> DataFrame:
    block = F.floor(F.col("start") / block_width)
    return with_preceding(
        intervals, output_col, F.max, value, by=by, block=block, order=["start"]
    )


def _merge_segments(
    segments: DataFrame, by: Sequence[str], order_col: str, load_names: Sequence[str]
) -> DataFrame:
    """Merge consecutive segments, each with a net change and a peak relative to its start."""
    running_window = Window.partitionBy(*by).orderBy(order_col)
    peaks, aggregates = {}, []
    for name in load_names:
        change_col = f"{name}_change"
        peak_at_col = f"{name}_at"
        peaks[name] = (
            F.sum(change_col).over(running_window) - F.col(change_col) + F.col(name)
        )
        aggregates += [
            F.sum(change_col).alias(change_col),
            F.max(name).alias(name),
            F.min_by(peak_at_col, F.struct(-F.col(name), peak_at_col)).alias(
                peak_at_col
            ),
        ]
    return segments.withColumns(peaks).groupBy(*by).agg(*aggregates)
