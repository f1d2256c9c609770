"""Jobs that export logs as tables or text files for downstream consumers."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.analyses.line_formats import FormatAudit
from tallyard.analyses.parsing import parse_logs
from tallyard.analyses.search import filter_lines_containing
from tallyard.analyses.tasks import task_runs
from tallyard.scratch import checkpoint
from tallyard.sinks.files import write_table, write_text
from tallyard.sources.logs import TREE_PATTERN, list_log_files, read_log_tree
from tallyard.sources.tables import location

PARSED_LOGS_TABLE = "parsed_logs.parquet"
TASK_RUNS_TABLE = "task_runs.parquet"
MALFORMED_LINES_TABLE = "malformed_lines.parquet"
MATCHING_LINES_FILE = "matching_lines.txt"


def ingest_log_store(
    spark: SparkSession,
    root: str,
    data_dir: str,
    pattern: str = TREE_PATTERN,
    partition: str = "all",
) -> None:
    """Ingest a directory tree of text logs into the line and file tables used by named queries.

    Spark holds the listing of large or compressed files in memory. If a store has millions of
    them, ingest it in several runs, each with a narrower ``pattern`` and its own ``partition``
    name. A rerun overwrites only that partition.
    """
    tables = {
        "container_logs": read_log_tree(spark, root, pattern).toDF(
            "file_path", "line_no", "value"
        ),
        "log_files": list_log_files(spark, root, pattern),
    }
    for table_name, df in tables.items():
        write_table(
            df, location(data_dir, table_name), f"part={quote(partition, safe='')}"
        )


def save_parsed_logs(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse every log line, write the result and return the saved table.

    There is no shuffle, so each file's rows stay together and later queries can use Parquet
    statistics to skip data by cluster, application and time.
    """
    return write_table(parse_logs(lines), output_dir, PARSED_LOGS_TABLE)


def save_task_runs(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write one record per task run and return the saved table."""
    return write_table(task_runs(lines), output_dir, TASK_RUNS_TABLE)


def export_matching_lines(
    lines: DataFrame, substring: str, output_dir: str
) -> DataFrame:
    """Write lines containing ``substring`` as ``path:line``; return them in a ``text`` column."""
    prefixed_line = F.concat_ws(":", "file_path", "value").alias("text")
    matches = checkpoint(
        filter_lines_containing(lines, substring).select(prefixed_line)
    )
    write_text(matches, output_dir, MATCHING_LINES_FILE)
    return matches


def audit_line_formats(lines: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine malformed lines and return counts by cluster and line type."""
    audit = FormatAudit(lines)
    write_table(audit.malformed_lines(), output_dir, MALFORMED_LINES_TABLE)
    return audit.counts()


def save_report(report: DataFrame, output_dir: str, file_name: str) -> DataFrame:
    """Write a report's lines to a text file in order and return them."""
    report = checkpoint(report)
    write_text(report, output_dir, file_name)
    return report
