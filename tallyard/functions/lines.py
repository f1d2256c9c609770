"""Expressions for parsing log lines of the form ``yy/MM/dd HH:mm:ss LEVEL component: message``."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName, any_of, as_column

# Log levels, with the most common one first.
LEVELS = ("INFO", "WARN", "ERROR", "DEBUG")

# Pattern and length of the leading timestamp in a standard log line.
TIMESTAMP_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
TIMESTAMP_LENGTH = 17


def log_level(line: ColumnOrName = "value", levels: Sequence[str] = LEVELS) -> Column:
    """Extract the leftmost log level in the line, even inside a word, or ``''`` if there is none.

    Branches are ordered by cost. Most lines have the common level right after the timestamp and
    are resolved by a prefix check; only lines with a rarer level need the regex.
    """
    line = as_column(line)
    common_level, *rare_levels = levels
    prefix = F.substring(line, 1, TIMESTAMP_LENGTH + 1 + len(common_level))
    return (
        F.when(
            prefix.endswith(common_level) & ~has_level(prefix, rare_levels),
            common_level,
        )
        .when(
            has_level(line, rare_levels),
            F.regexp_extract(line, _level_pattern(levels), 1),
        )
        .when(line.contains(common_level), common_level)
        .otherwise("")
    )


def has_level(line: ColumnOrName = "value", levels: Sequence[str] = LEVELS) -> Column:
    """Return whether the line contains any of ``levels``."""
    line = as_column(line)
    return any_of(line.contains(level) for level in levels)


def is_level(level: str, line: ColumnOrName = "value") -> Column:
    """Return whether the line's log level is ``level``, using a cheap substring check first."""
    return as_column(line).contains(level) & (log_level(line) == level)


def level_tokens(
    line: ColumnOrName = "value", levels: Sequence[str] = LEVELS
) -> Column:
    """Extract all log level tokens in the line, from left to right."""
    return F.regexp_extract_all(line, F.lit(_level_pattern(levels)), 1)


def count_occurrences(substring: str, line: ColumnOrName = "value") -> Column:
    """Count the occurrences of ``substring`` in the line."""
    removed_bytes = F.octet_length(line) - F.octet_length(
        F.replace(line, F.lit(substring))
    )
    occurrences = (removed_bytes / len(substring.encode())).cast("long")
    return F.when(as_column(line).contains(substring), occurrences).otherwise(0)


def component(line: ColumnOrName = "value", levels: Sequence[str] = LEVELS) -> Column:
    """Extract the untrimmed logger name between a log level and the next colon, or ``''``."""
    return F.regexp_extract(line, _level_pattern(levels) + r"\s+([^:]+):", 2)


def timestamp_text(line: ColumnOrName = "value") -> Column:
    """Extract the leading timestamp text without validating its value, or ``''`` if absent."""
    return F.regexp_extract(line, TIMESTAMP_PATTERN, 0)


def log_timestamp(line: ColumnOrName = "value") -> Column:
    """Parse the leading timestamp (20yy, UTC); return null if it is missing, indented or invalid.

    The text is converted to ISO format and cast, which is much faster than using a format pattern.
    A time zone suffix adds about 20% overhead, so it is omitted when the session is already in UTC.
    """
    line = as_column(line)
    dashed_timestamp = F.replace(
        F.substring(line, 1, TIMESTAMP_LENGTH), F.lit("/"), F.lit("-")
    )
    zone_suffix = F.when(F.current_timezone().isin("UTC", "Etc/UTC"), "").otherwise("Z")
    iso_timestamp = F.concat(F.lit("20"), dashed_timestamp, zone_suffix)
    return F.when(line.rlike(TIMESTAMP_PATTERN), iso_timestamp.try_cast("timestamp"))


def after_timestamp(line: ColumnOrName = "value") -> Column:
    """Return a timestamped line without its leading timestamp and separator."""
    return F.substr(line, F.lit(TIMESTAMP_LENGTH + 2))


def mask_numbers(text: ColumnOrName) -> Column:
    """Replace each sequence of ASCII digits with a single ``#``.

    Also matching the non-digit text before each number is faster than searching for the number.
    """
    return F.regexp_replace(text, r"\G((?>\D*))\d+", "$1#")


def _level_pattern(levels: Sequence[str]) -> str:
    """Build a regex group matching any level; a first-letter lookahead rejects most positions."""
    initials = re.escape("".join(level[0] for level in levels))
    return f"(?=[{initials}])({'|'.join(map(re.escape, levels))})"
