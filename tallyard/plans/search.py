"""Queries that parse, search, export and audit raw log lines."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.analyses import entries, search, templates
from tallyard.jobs import exports
from tallyard.plans.sql_terms import LOGS
from tallyard.scratch import new_scratch_folder
from tallyard.sources.tables import container_logs

# Spark SQL over the `logs` view. The subquery pre-aggregates because ROLLUP triples its input rows.
LEVEL_ROLLUP_STATEMENT = """
SELECT coalesce(cluster_id, 'ALL') AS cluster_id,
    coalesce(string(day), 'ALL') AS day,
    sum(timed_lines) AS num_lines,
    sum(if(log_level = 'INFO', timed_lines, 0)) AS info_lines,
    sum(if(log_level = 'WARN', timed_lines, 0)) AS warn_lines,
    sum(if(log_level = 'ERROR', timed_lines, 0)) AS error_lines,
    sum(if(log_level = 'DEBUG', timed_lines, 0)) AS debug_lines
FROM (
    SELECT cluster_id, day, log_level, count(day) AS timed_lines
    FROM logs
    GROUP BY cluster_id, day, log_level
)
WHERE timed_lines > 0
GROUP BY ROLLUP (cluster_id, day)
"""


def parsed_log_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save every row with its parsed timestamp, level, component and IDs for downstream queries."""
    output = output or new_scratch_folder(spark, "parsed")
    return exports.save_parsed_logs(container_logs(spark, data_dir), output)


PARSED_LOG_TABLE_SQL = f"""
WITH {LOGS}
SELECT file_path, line_no, ts AS timestamp, log_level, component, value AS message,
    cluster_id, application_id, app_number, container_id
FROM log_rows
"""


def sql_level_rollup(
    spark: SparkSession, data_dir: str, sql: str = LEVEL_ROLLUP_STATEMENT
) -> DataFrame:
    """Run SQL over the parsed logs; by default, roll up log level counts by cluster and day."""
    return search.query_logs(container_logs(spark, data_dir), sql)


SQL_LEVEL_ROLLUP_SQL = f"""
WITH {LOGS}
SELECT coalesce(cluster, 'ALL') AS cluster_id, coalesce(date, 'ALL') AS day, count(*) AS num_lines,
    count(*) FILTER (log_level = 'INFO') AS info_lines,
    count(*) FILTER (log_level = 'WARN') AS warn_lines,
    count(*) FILTER (log_level = 'ERROR') AS error_lines,
    count(*) FILTER (log_level = 'DEBUG') AS debug_lines
FROM (SELECT cluster_id AS cluster, strftime(ts, '%Y-%m-%d') AS date, log_level FROM log_rows)
WHERE date IS NOT NULL GROUP BY ROLLUP (cluster, date) HAVING count(*) > 0
"""


def text_search(spark: SparkSession, data_dir: str, text: str = "ERROR") -> DataFrame:
    """Return all rows containing the substring ``text``, regardless of log level."""
    return search.filter_lines_containing(container_logs(spark, data_dir), text)


TEXT_SEARCH_SQL = """
SELECT file_path, line_no, value FROM container_logs WHERE contains(value, 'ERROR')
"""


def error_lines_export(
    spark: SparkSession, data_dir: str, output: str | None = None, text: str = "ERROR"
) -> DataFrame:
    """Export each row containing ``text`` as plain text, prefixed with its file path."""
    output = output or new_scratch_folder(spark, "export")
    return exports.export_matching_lines(container_logs(spark, data_dir), text, output)


ERROR_LINES_EXPORT_SQL = (
    f"SELECT file_path || ':' || value AS text FROM ({TEXT_SEARCH_SQL})"
)


def pattern_search(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "python.PythonRunner: Times",
    limit: int = 20,
) -> DataFrame:
    """Return the first ``limit`` lines matching a regex, by default the Python worker timings."""
    return search.find_first_matches(container_logs(spark, data_dir), pattern, limit)


PATTERN_SEARCH_SQL = """
SELECT DISTINCT file_path, line_no, value FROM container_logs
WHERE regexp_matches(value, '(?s)python.PythonRunner: Times')
ORDER BY file_path, line_no LIMIT 20
"""


def line_format_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed lines, and count lines and duplicates by cluster and line format."""
    output = output or new_scratch_folder(spark, "audit")
    return exports.audit_line_formats(container_logs(spark, data_dir), output)


LINE_FORMAT_AUDIT_SQL = rf"""
WITH {LOGS}
SELECT cluster_id,
    CASE
        WHEN ts IS NOT NULL
            AND regexp_matches(substr(value, 18), '^ (INFO|WARN|ERROR|DEBUG) [^ :]+:')
            THEN 'regular'
        WHEN ts IS NOT NULL THEN 'other_timed'
        WHEN regexp_matches(value, '^\d\d/\d\d/\d\d \d\d:\d\d:\d\d') THEN 'bad_time'
        WHEN regexp_full_match(value, '[ \t]*') THEN 'blank'
        ELSE 'untimed'
    END AS kind,
    count(DISTINCT (file_path, line_no)) AS num_lines,
    count(*) - count(DISTINCT (file_path, line_no)) AS num_repeats,
    count(DISTINCT file_path) AS num_files
FROM log_rows GROUP BY ALL
"""


def multiline_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble multiline log entries, such as stack traces."""
    return entries.multiline_entries(container_logs(spark, data_dir))


MULTILINE_ENTRIES_SQL = f"""
WITH {LOGS}
SELECT file_path, min(line_no) AS first_line_no, min(ts) AS entry_time,
    arg_min(log_level, line_no) AS log_level, count(*) AS num_lines,
    string_agg(value, chr(10) ORDER BY line_no) AS entry
FROM (SELECT *, count(ts) OVER (PARTITION BY file_path ORDER BY line_no) AS nth FROM log_lines)
GROUP BY file_path, nth
"""


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask numbers in timestamped lines and summarize each template's frequency and time range."""
    return templates.message_templates(container_logs(spark, data_dir))


MESSAGE_TEMPLATES_SQL = f"""
WITH {LOGS}
SELECT template, count(*) AS num_lines, count(DISTINCT file_path) AS num_files,
    min(ts) AS first_seen, max(ts) AS last_seen
FROM log_lines WHERE ts IS NOT NULL GROUP BY ALL
"""
