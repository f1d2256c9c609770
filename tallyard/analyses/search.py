"""Search log lines by substring, regular expression or SQL query."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.analyses.parsing import parse_logs
from tallyard.functions.times import utc_day


def filter_lines_containing(lines: DataFrame, text: str) -> DataFrame:
    """Return the rows whose line contains ``text`` as a literal, case-sensitive substring."""
    return lines.filter(F.col("value").contains(text))


def find_first_matches(lines: DataFrame, pattern: str, limit: int) -> DataFrame:
    """Return the first ``limit`` distinct lines matching ``pattern``, by path and line number.

    ``pattern`` is a Java regular expression evaluated in DOTALL mode. Each task shuffles only its
    own first matches, because Spark pushes the rank limit below the shuffle.
    """
    sort_columns = ("file_path", "line_no")
    return (
        lines.filter(F.col("value").rlike(f"(?s){pattern}"))
        .withColumn("_task", F.spark_partition_id())
        .withColumn(
            "_rank",
            F.dense_rank().over(Window.partitionBy("_task").orderBy(*sort_columns)),
        )
        .filter(F.col("_rank") <= limit)
        .drop("_task", "_rank")
        .distinct()
        .orderBy(*sort_columns)
        .limit(limit)
    )


def query_logs(lines: DataFrame, sql: str, view_name: str = "logs") -> DataFrame:
    """Register the parsed lines and their UTC ``day`` as a temporary view, then run ``sql``.

    The view is not materialized, so a query parses only the columns that it uses.
    """
    parse_logs(lines).withColumn("day", utc_day("timestamp")).createOrReplaceTempView(
        view_name
    )
    return lines.sparkSession.sql(sql)
