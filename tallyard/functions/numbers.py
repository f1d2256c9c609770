"""Null-safe arithmetic and number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName, as_column

# Size units used in Spark log messages, in increasing powers of 1024.
SIZE_UNITS = ("B", "KB", "MB", "GB", "TB")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum the values in a group, returning 0 instead of null when there are none."""
    return zero_if_null(F.sum(value))


def size_in_bytes(size: ColumnOrName) -> Column:
    """Parse a size such as ``1.5 KB`` into bytes without rounding; null if it is invalid."""
    amount = F.substring_index(size, " ", 1).try_cast("double")
    unit_index = F.find_in_set(
        F.substring_index(size, " ", -1), F.lit(",".join(SIZE_UNITS))
    )
    return amount * F.pow(1024, F.when(unit_index > 0, unit_index - 1))


def format_fixed_point(value: ColumnOrName, decimals: int) -> Column:
    """Format a number using half-even rounding; null is formatted as ``nan``.

    Rounding to nine decimals first prevents floating-point summation error, which depends on row
    order, from breaking ties.
    """
    value = as_column(value)
    rounded = F.bround(value.try_cast("decimal(38, 9)"), decimals).cast("string")
    overflow_fallback = F.format_string(f"%.{decimals}f", value.cast("double"))
    return F.when(value.isNull(), "nan").otherwise(
        F.coalesce(rounded, overflow_fallback)
    )


def format_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Format the ratio of two counts using decimal half-even rounding; 0/0 is treated as 0."""
    numerator, denominator = (
        as_column(c).cast("decimal(19, 0)") for c in (numerator, denominator)
    )
    return F.bround(zero_if_null(F.try_divide(numerator, denominator)), decimals).cast(
        "string"
    )
