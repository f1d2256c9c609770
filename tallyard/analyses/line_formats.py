"""Data quality checks for raw log lines: format validation and duplicate counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.parsing import with_application_id, with_cluster_id
from tallyard.functions.line_sets import count_distinct_lines, line_word_index
from tallyard.functions.lines import (
    LEVELS,
    TIMESTAMP_LENGTH,
    TIMESTAMP_PATTERN,
    log_timestamp,
)
from tallyard.scratch import checkpoint

# Lines of these kinds look like log records but would parse incorrectly or fail to parse.
MALFORMED_KINDS = ("bad_time", "other_timed")


def classify_line() -> Column:
    """Classify a line as ``regular``, ``other_timed``, ``bad_time``, ``blank`` or ``untimed``.

    ``bad_time`` lines match the timestamp pattern but have an invalid date or time.
    """
    value = F.col("value")
    has_header = F.substr(value, F.lit(TIMESTAMP_LENGTH + 1)).rlike(
        f"^ (?:{'|'.join(LEVELS)}) [^ :]+:"
    )
    return (
        F.when(
            log_timestamp().isNotNull(),
            F.when(has_header, "regular").otherwise("other_timed"),
        )
        .when(value.rlike(TIMESTAMP_PATTERN), "bad_time")
        .when(value.rlike(r"^[ \t]*+\z"), "blank")
        .otherwise("untimed")
    )


class FormatAudit:
    """Classifies all lines in a single scan, retaining the text only for malformed lines."""

    def __init__(self, lines: DataFrame):
        is_malformed = F.col("kind").isin(*MALFORMED_KINDS)
        malformed_line_cols = [
            F.when(is_malformed, F.col("line_no")).alias("bad_line_no"),
            F.when(is_malformed, F.col("value")).alias("bad_value"),
        ]
        self._tally = checkpoint(
            lines.withColumn("kind", classify_line())
            .groupBy("file_path", line_word_index(), "kind", *malformed_line_cols)
            .agg(count_distinct_lines().alias("lines"), F.count("*").alias("rows"))
        )

    def counts(self) -> DataFrame:
        """Count distinct lines, duplicate rows and files per cluster and line kind."""
        return (
            with_cluster_id(with_application_id(self._tally))
            .groupBy("cluster_id", "kind")
            .agg(
                F.sum("lines").alias("num_lines"),
                (F.sum("rows") - F.sum("lines")).alias("num_repeats"),
                F.count_distinct("file_path").alias("num_files"),
            )
        )

    def malformed_lines(self) -> DataFrame:
        """Return the deduplicated malformed lines with their path, line number, kind and text."""
        return self._tally.filter(F.col("kind").isin(*MALFORMED_KINDS)).select(
            "file_path",
            F.col("bad_line_no").alias("line_no"),
            "kind",
            F.col("bad_value").alias("value"),
        )
