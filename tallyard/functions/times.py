"""Column functions for dates and durations."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
_ONE_DAY = timedelta(days=1)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole seconds from ``start`` to ``end``; negative if the clock jumped backwards."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole seconds from ``start`` to ``end``; null if ``end`` precedes ``start``."""
    return F.when(as_column(end) >= as_column(start), seconds_between(start, end))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    epoch_hours = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def in_year(timestamp_col: str, year: int) -> Column:
    """Return whether the named ``TIMESTAMP_NTZ`` column falls within a calendar year.

    Uses a range predicate on the raw column to allow predicate pushdown to the Parquet scan.
    """
    return F.expr(
        _day_range_predicate(timestamp_col, date(year, 1, 1), date(year, 12, 31))
    )


def on_days(timestamp_col: str, days: Iterable[date]) -> Column:
    """Like :func:`in_year`, but for any set of dates. Consecutive dates merge into one range."""
    days = set(days)
    starts = sorted(day for day in days if day - _ONE_DAY not in days)
    ends = sorted(day for day in days if day + _ONE_DAY not in days)
    ranges = [
        _day_range_predicate(timestamp_col, start, end)
        for start, end in zip(starts, ends)
    ]
    return F.expr(" OR ".join(ranges) or "false")


def date_parts(day: ColumnOrName) -> list[Column]:
    """Split a date or timestamp into ``dt_year``, ``dt_month`` and ``dt_day`` columns."""
    return [
        F.year(day).alias("dt_year"),
        F.month(day).alias("dt_month"),
        F.dayofmonth(day).alias("dt_day"),
    ]


def date_from_parts() -> Column:
    """Build a date from the columns produced by :func:`date_parts`."""
    return F.make_date("dt_year", "dt_month", "dt_day")


def _day_range_predicate(column: str, first_day: date, last_day: date) -> str:
    start, end = (f"TIMESTAMP_NTZ '{day}'" for day in (first_day, last_day + _ONE_DAY))
    return f"(`{column}` >= {start} AND `{column}` < {end})"
