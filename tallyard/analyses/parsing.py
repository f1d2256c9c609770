"""Parse raw log lines into typed columns, the first step of every log analysis."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions import paths
from tallyard.functions.columns import any_of, prevent_filter_pushdown
from tallyard.functions.lines import component, log_level, log_timestamp
from tallyard.functions.messages import Message, field_type


def parse_logs(lines: DataFrame) -> DataFrame:
    """Parse the timestamp, level, component and IDs of each row; ``message`` is the whole line.

    No rows are dropped, and malformed lines never raise. Only ``timestamp`` can be null; other
    missing fields are ``''``.
    """
    return lines.withColumn("application_id", paths.application_id()).select(
        *(name for name in lines.columns if name != "value"),
        log_timestamp().alias("timestamp"),
        log_level().alias("log_level"),
        component().alias("component"),
        F.col("value").alias("message"),
        paths.cluster_id().alias("cluster_id"),
        "application_id",
        paths.app_number().alias("app_number"),
        paths.container_id().alias("container_id"),
    )


def filter_timestamped_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed ``timestamp`` and drop lines without one."""
    parsed = lines.withColumn("timestamp", prevent_filter_pushdown(log_timestamp()))
    return parsed.filter(F.col("timestamp").isNotNull())


def with_application_id(rows: DataFrame) -> DataFrame:
    """Add the ``application_id`` extracted from each row's path, or ``''`` if there is none.

    Where possible, call this after aggregating by file, since it evaluates a regex for every row.
    """
    return rows.withColumn(
        "application_id", prevent_filter_pushdown(paths.application_id())
    )


def filter_application_rows(rows: DataFrame) -> DataFrame:
    """Add ``application_id`` and keep only the rows whose path contains one."""
    return with_application_id(rows).filter(F.col("application_id") != "")


def in_containers(rows: DataFrame) -> DataFrame:
    """Add ``container_id`` and keep only the rows whose path contains one."""
    parsed = rows.withColumn(
        "container_id", prevent_filter_pushdown(paths.container_id())
    )
    return parsed.filter(F.col("container_id") != "")


def with_cluster_id(rows: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` derived from each row's ``application_id``."""
    return rows.withColumn("cluster_id", paths.cluster_id())


def find_messages(
    lines: DataFrame, fields_by_message: Mapping[Message, Sequence[str]]
) -> DataFrame:
    """Find lines matching the given message types and extract the requested fields of each.

    The result has ``file_path``, ``line_no``, ``value``, the ``message`` name and one column per
    field, which is null for other message types. A line matching two types produces two rows.
    """
    field_names = list(
        dict.fromkeys(name for fields in fields_by_message.values() for name in fields)
    )
    # Use null rather than '': a failed cast costs Spark an internal exception, even with try_cast.
    null_string = F.lit(None).cast("string")

    def build_message_struct(message: Message) -> Column:
        extracted_fields = {
            name: message.field_text(name) for name in fields_by_message[message]
        }
        field_columns = [
            extracted_fields.get(name, null_string).alias(name) for name in field_names
        ]
        return F.struct(F.lit(message.name).alias("message"), *field_columns)

    return (
        lines.filter(any_of(message.may_occur() for message in fields_by_message))
        .select(
            "file_path",
            "line_no",
            "value",
            F.inline(F.array(*map(build_message_struct, fields_by_message))),
        )
        .filter(any_of(F.col(name) != "" for name in field_names))
        .withColumns(
            {name: field_type(name).convert(F.col(name)) for name in field_names}
        )
    )


def find_distinct_messages(
    lines: DataFrame, fields_by_message: Mapping[Message, Sequence[str]]
) -> DataFrame:
    """Deduplicate the output of :func:`find_messages`, dropping ``value`` before the shuffle."""
    return find_messages(lines, fields_by_message).drop("value").distinct()


def is_message(message: Message) -> Column:
    """Return whether a row from :func:`find_messages` has the given message type."""
    return F.col("message") == message.name


def condense_logs(
    lines: DataFrame, *retained_messages: Message, **first_seen: Message
) -> DataFrame:
    """Reduce the logs to their time spans and selected infrequent messages in one scan.

    Lines that may match ``retained_messages`` are kept and deduplicated. The remaining lines of
    each file are aggregated into one row with null ``line_no`` and ``value``. Every row has the
    ``start_time`` and ``end_time`` of its source lines, null if none has a timestamp. For messages
    too frequent to retain, each keyword in ``first_seen`` adds a column of that name with the
    message's earliest timestamp in those lines.
    """
    is_retained = any_of(message.may_occur() for message in retained_messages)
    first_seen_aggs = [
        F.min(F.when(F.col(name), F.col("timestamp"))).alias(name)
        for name in first_seen
    ]
    return (
        lines.select(
            "file_path",
            F.when(is_retained, F.col("line_no")).alias("line_no"),
            F.when(is_retained, F.col("value")).alias("value"),
            log_timestamp().alias("timestamp"),
            *(message.occurs().alias(name) for name, message in first_seen.items()),
        )
        .groupBy("file_path", "line_no", "value")
        .agg(*time_span_aggs("timestamp", "timestamp"), *first_seen_aggs)
    )


def compute_file_time_spans(lines: DataFrame) -> DataFrame:
    """Compute ``start_time`` and ``end_time`` for each file with at least one timestamped line."""
    return (
        lines.select("file_path", log_timestamp().alias("timestamp"))
        .groupBy("file_path")
        .agg(*time_span_aggs("timestamp", "timestamp"))
        .filter(F.col("start_time").isNotNull())
    )


def time_span_aggs(
    start_column: str = "start_time", end_column: str = "end_time"
) -> list[Column]:
    """Return aggregates for the earliest start (``start_time``) and latest end (``end_time``)."""
    return [
        F.min(start_column).alias("start_time"),
        F.max(end_column).alias("end_time"),
    ]
