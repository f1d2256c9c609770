"""Top-N selection, ranking and group shares."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName


def top_n(df: DataFrame, n: int, *order: ColumnOrName) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order``, with a leading 1-based ``rank`` column.

    Each task keeps only its local top rows, which avoids a full shuffle and sort.
    """
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(rank.alias("rank"), "*")


def rank_by_count(df: DataFrame, count_col: str, tiebreak_col: str) -> DataFrame:
    """Add a 1-based ``rank`` by descending ``count_col``, breaking ties by ``tiebreak_col``.

    Avoids a global sort. Counts that sum to n have at most sqrt(2n) distinct values, and only
    those are collected to the driver to compute the rank offset of each group of ties. Scans
    ``df`` twice.
    """
    count_frequencies = sorted(
        df.groupBy(count_col).agg(F.count("*")).collect(), reverse=True
    )
    distinct_counts = F.lit([value for value, _ in count_frequencies]).cast(
        "array<long>"
    )
    offsets = F.lit([0, *accumulate(frequency for _, frequency in count_frequencies)])
    rank_offset = F.element_at(
        offsets, F.array_position(distinct_counts, F.col(count_col)).cast("int")
    )
    rank_within_ties = F.row_number().over(
        Window.partitionBy(count_col).orderBy(tiebreak_col)
    )
    return df.withColumn("rank", rank_offset + rank_within_ties)


def share_of_group(count_col: str, by: Sequence[str]) -> Column:
    """Return each category's fraction of its group total. Expects one row per category."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*by))
