"""Queries over the log store's file listing."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.analyses import listing
from tallyard.sources.tables import container_logs, log_files

_FILES = r"""
files AS (
    SELECT file_path, max(size_bytes) AS listed_bytes,
        nullif(regexp_extract(file_path, 'application_\d+_\d+'), '') AS application_id
    FROM log_files WHERE ends_with(file_path, '.log') GROUP BY file_path
)"""


def corpus_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications, log files and bytes in the log store."""
    return listing.summarize_corpus(log_files(spark, data_dir))


CORPUS_INVENTORY_SQL = f"""
WITH {_FILES}
SELECT count(DISTINCT application_id) AS num_applications, count(*) AS num_files,
    count(DISTINCT application_id) FILTER (listed_bytes > 0) AS num_nonempty_applications,
    count(*) FILTER (listed_bytes > 0) AS num_nonempty_files,
    coalesce(sum(listed_bytes), 0)::BIGINT AS total_bytes
FROM files
"""


def files_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log files per application."""
    return listing.count_files_per_app(log_files(spark, data_dir))


FILES_PER_APP_SQL = f"""
WITH {_FILES}
SELECT application_id, count(*) AS num_files FROM files
WHERE application_id IS NOT NULL GROUP BY ALL
"""


def top_apps_by_files(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Rank the top ``size`` applications by log file count."""
    return listing.top_apps_by_files(log_files(spark, data_dir), size)


TOP_APPS_BY_FILES_SQL = f"""
SELECT row_number() OVER (ORDER BY num_files DESC, application_id)::INTEGER AS rank, *
FROM ({FILES_PER_APP_SQL}) ORDER BY rank LIMIT 5
"""


def listing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the file listing with the delivered lines to find missing and incomplete files."""
    return listing.reconcile_listing(
        log_files(spark, data_dir), container_logs(spark, data_dir)
    )


LISTING_RECONCILIATION_SQL = f"""
WITH {_FILES},
delivered AS (
    SELECT file_path, count(*) AS lines, sum(strlen(value) + 1)::BIGINT AS bytes,
        greatest(max(line_no), 0) - count(*) FILTER (line_no >= 1) AS missing
    FROM (SELECT DISTINCT * FROM container_logs WHERE ends_with(file_path, '.log')) GROUP BY ALL
)
SELECT file_path, listed_bytes, coalesce(lines, 0) AS num_lines, coalesce(bytes, 0) AS line_bytes,
    coalesce(missing, 0) AS missing_lines,
    CASE
        WHEN files.file_path IS NULL THEN 'unlisted'
        WHEN lines IS NULL AND listed_bytes = 0 THEN 'empty'
        WHEN lines IS NULL THEN 'undelivered'
        WHEN missing > 0 THEN 'gaps'
        WHEN listed_bytes IS NULL THEN 'size_unknown'
        WHEN listed_bytes <> bytes THEN 'size_differs'
        ELSE 'complete'
    END AS status
FROM files FULL JOIN delivered USING (file_path)
"""


def app_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of application numbers for which a cluster has no files."""
    return listing.app_number_gaps(log_files(spark, data_dir))


APP_NUMBER_GAPS_SQL = r"""
WITH present AS (
    SELECT DISTINCT regexp_extract(file_path, 'application_(\d+)_(\d+)', 1) AS cluster_id,
        try_cast(regexp_extract(file_path, 'application_(\d+)_(\d+)', 2) AS BIGINT) AS number
    FROM log_files
    WHERE length(regexp_extract(file_path, 'application_(\d+)_(\d+)', 2)) BETWEEN 1 AND 18
)
SELECT cluster_id, previous + 1 AS first_missing, number - 1 AS last_missing,
    number - previous - 1 AS num_missing
FROM (SELECT *, lag(number) OVER (PARTITION BY cluster_id ORDER BY number) AS previous FROM present)
WHERE number - previous > 1
"""
