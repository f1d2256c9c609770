"""Running aggregates over groups that are too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_preceding(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    *,
    by: Sequence[str],
    block: Column,
    order: Sequence[str],
    overall: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value`` over a group's preceding rows (null if none).

    A plain window would sort a whole group in one task. Here rows are ordered by ``block`` and
    then by ``order``, and each task sorts one block. The group-level window sees only one partial
    aggregate per block; the aggregate of all earlier blocks is prepended to each as a seed row.

    ``agg_func`` must give the same result on partial aggregates, as ``sum`` and ``max`` do.
    ``overall`` optionally names an extra column for the aggregate of the whole group.
    """
    with_blocks = df.withColumns(
        {"_block": block, "_value": value, "_opening": F.lit(False)}
    )
    agg_expr = agg_func(F.col("_value"))
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*by).orderBy("_block")
    seed_rows = (
        with_blocks.groupBy(*by, "_block")
        .agg(agg_expr.alias("_value"))
        .select(
            *by,
            "_block",
            agg_expr.over(group_window.rowsBetween(*preceding_frame)).alias("_value"),
            agg_expr.over(Window.partitionBy(*by)).alias("_overall"),
            F.lit(True).alias("_opening"),
        )
    )
    block_window = Window.partitionBy(*by, "_block").orderBy(F.desc("_opening"), *order)
    output_exprs = [
        agg_expr.over(block_window.rowsBetween(*preceding_frame)).alias(output_col)
    ]
    if overall:
        output_exprs.append(
            F.first("_overall")
            .over(block_window.rowsBetween(*preceding_frame))
            .alias(overall)
        )
    return (
        with_blocks.unionByName(seed_rows, allowMissingColumns=True)
        .select(*df.columns, *output_exprs, "_opening")
        .filter(~F.col("_opening"))
        .drop("_opening")
    )
