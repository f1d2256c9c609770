"""Operators that depend on line order within a file and scale to files of any length."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyard.functions.numbers import total
from tallyard.operators.joins import lookup, bloom_semi_join, bloom_anti_join

BLOCK_LINES = 65_536
# Spark sizes tasks by shuffle bytes, but log lines are many times larger once decompressed.
LINES_PER_TASK = 500_000

# Paths share a common prefix, so the hash comes first to make the sort prefix selective.
BLOCK_KEY = ("_block_hash", "file_path", "_block")


class LineOrder:
    """Partitions the files in ``lines`` into blocks by line number, so no task sorts a whole file.

    One profiling pass over the two key columns determines which extra steps are needed.
    Deduplication normally happens after the shuffle at no extra cost; only files with oversized
    blocks are also deduplicated before it. Likewise, only multi-block files are parsed a second
    time to carry values across block boundaries. The pass also counts the lines, so that the
    number of sort tasks grows with the table while their size stays bounded.

    The methods take a ``df`` derived from ``lines``, with ``file_path`` and ``line_no`` unchanged.
    """

    def __init__(self, lines: DataFrame):
        self._block = F.floor(F.col("line_no") / BLOCK_LINES).alias("_block")
        block_counts = lines.groupBy("file_path", self._block).count()
        is_oversized = F.col("count") > 4 * BLOCK_LINES
        is_later_block = F.col("_block") != 0
        stats = block_counts.agg(
            F.bool_or(is_oversized), F.bool_or(is_later_block), total("count")
        )
        self._has_flooded_files, self._has_long_files, self._line_count = stats.first()
        self._flooded_files = block_counts.filter(is_oversized).select("file_path")
        beyond_first_block = ~F.col("line_no").between(0, BLOCK_LINES - 1)
        self._long_files = lines.filter(beyond_first_block).select("file_path")

    def each_once(self, df: DataFrame) -> DataFrame:
        """Deduplicate lines, leaving each block's lines co-located and sorted."""
        return self.with_previous(df, [])

    def with_previous(
        self, df: DataFrame, columns: Sequence[str], among: Column | None = None
    ) -> DataFrame:
        """Deduplicate lines and add ``previous_<column>`` from the preceding line in the file.

        If ``among`` is given, only lines matching it count as preceding lines. Their ``columns``
        must not be null. The new columns are null where no such line precedes.
        """
        return self.blocks_with_previous(df, columns, among).drop(
            "_block_hash", "_block"
        )

    def blocks_with_previous(
        self, df: DataFrame, columns: Sequence[str], among: Column | None = None
    ) -> DataFrame:
        """Like :meth:`with_previous`, but keep :data:`BLOCK_KEY` for grouping without a shuffle."""
        lag_exprs = {
            f"previous_{name}": (
                F.col(name) if among is None else F.when(among, F.col(name))
            )
            for name in columns
        }
        with_blocks = self._thinned(df).select("*", self._block)
        if columns and self._has_long_files:
            seed_rows = self._carried_into_blocks(df, columns, among)
            with_blocks = with_blocks.unionByName(seed_rows, allowMissingColumns=True)
            lag_exprs = {
                name: F.coalesce(name, expr) for name, expr in lag_exprs.items()
            }
        block_window = Window.partitionBy(*BLOCK_KEY).orderBy("line_no")
        return (
            self._by_block(with_blocks)
            .select(
                *df.columns,
                *(
                    _last_preceding_value(value, block_window).alias(name)
                    for name, value in lag_exprs.items()
                ),
                "_block_hash",
                "_block",
                _is_new_line(block_window).alias("_keep"),
            )
            .filter("_keep")
            .drop("_keep")
        )

    def sections(
        self, df: DataFrame, is_section_start: Column, *aggregates: Column
    ) -> DataFrame:
        """Split each file before every line matching ``is_section_start`` and aggregate by section.

        Returns ``file_path`` and the aggregates, computed over deduplicated lines. Lines that
        continue a section are assigned to its starting block, so the rows are shuffled only once.
        """
        with_blocks = self._thinned(df).select("*", self._block)
        if self._has_long_files:
            first_section_start = F.col("_first_opening")
            is_continuation = first_section_start.isNull() | (
                F.col("line_no") < first_section_start
            )
            target_block = F.coalesce(
                F.when(is_continuation, F.col("_open_since")), "_block"
            )
            open_sections = self._open_sections(df, is_section_start)
            with_blocks = lookup(
                with_blocks, open_sections, ["file_path", "_block"], "left"
            ).select(*df.columns, target_block.alias("_block"))
        block_window = Window.partitionBy(*BLOCK_KEY).orderBy("line_no")
        running_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        section_id = F.max(F.when(is_section_start, F.col("line_no"))).over(
            running_window
        )
        return (
            self._by_block(with_blocks)
            .withColumns({"_section": section_id, "_keep": _is_new_line(block_window)})
            .filter("_keep")
            .groupBy(*BLOCK_KEY, "_section")
            .agg(*aggregates)
            .drop("_block_hash", "_block", "_section")
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_block_hash", F.xxhash64("file_path", "_block"))
        if self._line_count <= LINES_PER_TASK:
            return hashed_df
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_waves = math.ceil(self._line_count / LINES_PER_TASK / parallelism)
        return hashed_df.repartition(num_waves * parallelism, *BLOCK_KEY)

    def _thinned(self, df: DataFrame) -> DataFrame:
        if not self._has_flooded_files:
            return df
        skewed_df = bloom_semi_join(df, self._flooded_files, ["file_path"])
        return bloom_anti_join(df, self._flooded_files, ["file_path"]).union(
            skewed_df.distinct()
        )

    def _in_long_files(self, df: DataFrame) -> DataFrame:
        return bloom_semi_join(df, self._long_files, ["file_path"])

    def _carried_into_blocks(
        self, df: DataFrame, columns: Sequence[str], among: Column | None
    ) -> DataFrame:
        """Build one seed row per block with the ``previous_`` values from earlier blocks."""
        eligible_line_no = (
            F.col("line_no") if among is None else F.when(among, F.col("line_no"))
        )
        file_window = Window.partitionBy("file_path").orderBy("_block")
        return (
            self._in_long_files(df)
            .groupBy("file_path", self._block)
            .agg(*(F.max_by(name, eligible_line_no).alias(name) for name in columns))
            .select(
                "file_path",
                "_block",
                *(
                    _last_preceding_value(F.col(name), file_window).alias(
                        f"previous_{name}"
                    )
                    for name in columns
                ),
            )
        )

    def _open_sections(self, df: DataFrame, is_section_start: Column) -> DataFrame:
        """Find each block's first section start and the block where the previous section began."""
        file_window = Window.partitionBy("file_path").orderBy("_block")
        has_section_start = F.col("_first_opening").isNotNull() | (
            F.row_number().over(file_window) == 1
        )
        return (
            self._in_long_files(df)
            .groupBy("file_path", self._block)
            .agg(
                F.min(F.when(is_section_start, F.col("line_no"))).alias(
                    "_first_opening"
                )
            )
            .withColumn("_open_since", F.when(has_section_start, F.col("_block")))
            .withColumn(
                "_open_since", _last_preceding_value(F.col("_open_since"), file_window)
            )
        )


def _is_new_line(block_window: WindowSpec) -> Column:
    """Return false for duplicate lines and for the block's seed row, whose ``line_no`` is null."""
    return ~F.col("line_no").eqNullSafe(F.lag("line_no").over(block_window))


def _last_preceding_value(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
