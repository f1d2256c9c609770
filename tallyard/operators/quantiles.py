"""Exact quantiles from value counts.

Pre-aggregating by value reduces even the largest group to its distinct values before the
shuffle. The quantiles are then ordinary aggregates over those rows::

    counts = runs.groupBy("stage", "duration_sec").count()
    with_ranks(counts, ["stage"], "duration_sec").groupBy("stage").agg(median("duration_sec"))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.numbers import zero_if_null
from tallyard.operators.running import with_preceding
from tallyard.scratch import checkpoint

VALUES_PER_TASK = 200_000


def with_ranks(
    counts: DataFrame, by: Sequence[str], value: str, block_width: float | None = None
) -> DataFrame:
    """Add ``last_rank`` (the cumulative count) and ``group_size`` to ``(by, value, count)`` rows.

    Low-cardinality values, such as durations in whole seconds, fit in one task. Set
    ``block_width`` for finer-grained values: ``counts`` is then materialized and counted first,
    and if it is large, each task ranks only a value range of that width.
    """
    if block_width is not None:
        counts = checkpoint(counts)
    if block_width is None or counts.count() <= VALUES_PER_TASK:
        group_window = Window.partitionBy(*by)
        return counts.withColumns(
            {
                "last_rank": F.sum("count").over(group_window.orderBy(value)),
                "group_size": F.sum("count").over(group_window),
            }
        )
    preceding_counts = with_preceding(
        counts,
        "last_rank",
        F.sum,
        F.col("count"),
        by=by,
        block=F.rint(F.col(value) / block_width),
        order=[value],
        overall="group_size",
    )
    return preceding_counts.withColumn(
        "last_rank", zero_if_null("last_rank") + F.col("count")
    )


def percentile(value: str, percent: int) -> Column:
    """Aggregate n values to the nearest-rank percentile, at rank ``ceil(n * percent / 100)``."""
    reaches_rank = F.col("last_rank") * 100 >= F.col("group_size") * percent
    return F.min(F.when(reaches_rank, F.col(value)))


def median(value: str) -> Column:
    """Aggregate a group to its median, averaging the two middle values if its size is even."""
    upper_median = F.min(
        F.when(F.col("last_rank") * 2 > F.col("group_size"), F.col(value))
    )
    return (percentile(value, 50) + upper_median) / 2
