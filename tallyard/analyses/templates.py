"""Log message templates: timestamped lines with the timestamp removed and numbers masked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.parsing import time_span_aggs, filter_timestamped_lines
from tallyard.functions.line_sets import count_distinct_lines, line_word_index
from tallyard.functions.lines import after_timestamp, mask_numbers


def with_template(lines: DataFrame) -> DataFrame:
    """Filter to timestamped lines and add ``timestamp`` and ``template`` columns."""
    return filter_timestamped_lines(lines).withColumn(
        "template", mask_numbers(after_timestamp())
    )


def message_templates(lines: DataFrame) -> DataFrame:
    """Return distinct line and file counts and the first and last timestamps per template."""
    return (
        with_template(lines)
        .groupBy("template", "file_path", line_word_index())
        .agg(
            count_distinct_lines().alias("lines"),
            *time_span_aggs("timestamp", "timestamp")
        )
        .groupBy("template")
        .agg(
            F.sum("lines").alias("num_lines"),
            F.count_distinct("file_path").alias("num_files"),
            F.min("start_time").alias("first_seen"),
            F.max("end_time").alias("last_seen"),
        )
    )
