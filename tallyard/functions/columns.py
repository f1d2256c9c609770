"""Helpers for composing column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR; the result is false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def prevent_filter_pushdown(column: Column) -> Column:
    """Block filter pushdown on an expensive column without changing its value.

    Spark pushes a filter below a projection by inlining the expression, which doubles the parsing
    work. It does not push the filter through a generator.
    """
    return F.explode(F.array(column))
