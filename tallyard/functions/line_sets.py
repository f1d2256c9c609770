"""Exact distinct line counts using bitmaps, without shuffling the raw lines.

Lines are delivered at least once, so most counts must deduplicate on ``(file_path, line_no)``.
Each block of 64 consecutive lines in a file maps to one bitmap *word*, a long with one bit per
line. Duplicates set the same bit, so each task pre-aggregates lines into words before the shuffle::

    lines.groupBy("file_path", line_word_index()).agg(count_distinct_lines())
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE_BIT = "shiftleft(1L, int(line_no & 63))"


def line_word_index() -> Column:
    """Return the ``word`` column: the index of the line's 64-line block within its file."""
    return F.shiftright("line_no", 6).alias("word")


def line_bit() -> Column:
    """Return the single-bit mask for the line within its bitmap word."""
    return F.expr(_LINE_BIT)


def line_bitmap(condition: Column | None = None) -> Column:
    """Aggregate one word's lines into a bitmap, optionally filtered by ``condition``."""
    return F.bit_or(
        line_bit() if condition is None else F.when(condition, line_bit()).otherwise(0)
    )


def count_distinct_lines(condition: Column | None = None) -> Column:
    """Count the distinct lines in one word as the number of set bits in :func:`line_bitmap`."""
    return F.bit_count(line_bitmap(condition))


def sum_over_distinct_lines(column: str) -> Column:
    """Sum a non-negative int column over the distinct lines in one word.

    Each bit position contributes its place value times the number of lines with that bit set.
    """
    bit_sums = (
        f"{1 << bit}L * bit_count(bit_or(shiftright({column}, {bit}) % 2 * {_LINE_BIT}))"
        for bit in range(31)
    )
    return F.expr(" + ".join(bit_sums))
