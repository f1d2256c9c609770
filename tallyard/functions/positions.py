"""First- and last-value aggregates ordered by line position: ``file_path``, then ``line_no``.

Position is the only reliable ordering for logs: clocks can drift or jump backwards, and row order
is nondeterministic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName


def first_line_value(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Return ``value`` from the group's first line, optionally filtered by ``condition``."""
    return F.min_by(value, _position(condition))


def last_line_value(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Return ``value`` from the group's last line, optionally filtered by ``condition``."""
    return F.max_by(value, _position(condition))


def _position(condition: Column | None) -> Column:
    position = F.struct("file_path", "line_no")
    return position if condition is None else F.when(condition, position)
