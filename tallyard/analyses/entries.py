"""Multiline log entries, such as stack traces. Duplicate lines are counted once.

Within a file, each timestamped line starts an entry, and any following lines without a timestamp
are its continuation lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.parsing import filter_application_rows
from tallyard.functions.columns import any_of, prevent_filter_pushdown
from tallyard.functions.lines import log_level, log_timestamp
from tallyard.operators.joins import bloom_semi_join
from tallyard.operators.line_order import LineOrder

# Captures the throwable class name from a JVM stack trace line.
THROWABLE_PATTERN = r"^(?:Caused by: )?([A-Za-z0-9_.$]+(?:Exception|Error))(?::|\z)"


def multiline_entries(lines: DataFrame) -> DataFrame:
    """Return one row per entry, with its full text and its first line's timestamp and level.

    Lines before a file's first timestamp form a separate entry, so no line is dropped.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "value")))
    entries = LineOrder(lines).sections(
        lines.withColumn("timestamp", log_timestamp()),
        F.col("timestamp").isNotNull(),
        F.min("timestamp").alias("entry_time"),
        sorted_lines.alias("lines"),
    )
    first_line = F.col("lines")[0]
    return entries.select(
        "file_path",
        first_line["line_no"].alias("first_line_no"),
        "entry_time",
        log_level(first_line["value"]).alias("log_level"),
        F.size("lines").cast("long").alias("num_lines"),
        F.array_join("lines.value", "\n").alias("entry"),
    )


def exception_root_causes(lines: DataFrame) -> DataFrame:
    """Count stack traces by top-level ``exception`` and ``root_cause``.

    These are the first and last exception classes in an entry. Each pair is returned with its
    entry and application counts and its first-seen and last-seen timestamps.
    """
    traces = (
        _extract_exception_classes(lines)
        .groupBy("file_path", "entry_line_no", "entry_time")
        .agg(
            F.min_by("class", "line_no").alias("exception"),
            F.max_by("class", "line_no").alias("root_cause"),
        )
    )
    return (
        filter_application_rows(traces)
        .groupBy("exception", "root_cause")
        .agg(
            F.count("*").alias("num_entries"),
            F.count_distinct("application_id").alias("num_applications"),
            F.min("entry_time").alias("first_seen"),
            F.max("entry_time").alias("last_seen"),
        )
    )


def _extract_exception_classes(lines: DataFrame) -> DataFrame:
    """Extract each exception class with its entry's starting line number and timestamp.

    Few files contain a stack trace, so a cheap initial scan finds them and only those are sorted.
    """
    may_have_class = any_of(
        F.col("value").contains(suffix) for suffix in ("Exception", "Error")
    )
    exception_class = F.when(
        may_have_class, F.regexp_extract("value", THROWABLE_PATTERN, 1)
    )
    timestamp = F.col("timestamp")
    candidate_lines = (
        bloom_semi_join(lines, lines.filter(exception_class != ""), ["file_path"])
        .withColumn("timestamp", prevent_filter_pushdown(log_timestamp()))
        .select("file_path", "line_no", "timestamp", exception_class.alias("class"))
        .filter(timestamp.isNotNull() | (F.col("class") != ""))
    )
    return (
        LineOrder(lines)
        .with_previous(
            candidate_lines, ["line_no", "timestamp"], among=timestamp.isNotNull()
        )
        .filter(timestamp.isNull() & F.col("previous_timestamp").isNotNull())
        .withColumnRenamed("previous_line_no", "entry_line_no")
        .withColumnRenamed("previous_timestamp", "entry_time")
    )
