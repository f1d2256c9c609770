"""Queries for log levels and logging components."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.analyses import levels, reports, sampling
from tallyard.jobs import exports
from tallyard.jobs import levels as level_job
from tallyard.plans.sql_terms import LOGS, round_half_even_sql
from tallyard.scratch import new_scratch_folder
from tallyard.sources.tables import container_logs, location


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by log level, in descending order of count."""
    return levels.level_counts(container_logs(spark, data_dir))


LEVEL_COUNTS_SQL = f"""
WITH {LOGS}
SELECT log_level, count(*) AS count FROM log_rows WHERE log_level <> '' GROUP BY ALL
"""


def level_counts_with_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by log level, grouping rows without a level under the empty string."""
    return levels.level_counts(container_logs(spark, data_dir), keep_unmatched=True)


LEVEL_COUNTS_WITH_UNMATCHED_SQL = f"""
WITH {LOGS}
SELECT log_level, count(*) AS count FROM log_rows GROUP BY ALL
"""


def level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, rows with a log level and distinct log levels."""
    return levels.compute_level_totals(
        level_counts_with_unmatched(spark, data_dir)
    ).drop("ranked")


LEVEL_SUMMARY_SQL = f"""
WITH {LOGS}
SELECT count(*) AS total_lines, count(nullif(log_level, '')) AS lines_with_level,
    count(DISTINCT nullif(log_level, '')) AS unique_levels
FROM log_rows
"""


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each log level's count and its percentage of the rows with a level."""
    return levels.compute_level_distribution(
        level_counts_with_unmatched(spark, data_dir)
    )


LEVEL_DISTRIBUTION_SQL = f"""
SELECT *, 100 * count / sum(count) OVER () AS percent FROM ({LEVEL_COUNTS_SQL})
"""


def log_level_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the log level job: save the counts, ten sample entries and the text summary."""
    output = output or new_scratch_folder(spark, "levels")
    return level_job.run(spark, location(data_dir, "container_logs"), output)


LOG_LEVEL_JOB_SQL = LEVEL_DISTRIBUTION_SQL


def level_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the log level summary as text: three totals and one line per level."""
    report = reports.build_level_report(level_counts_with_unmatched(spark, data_dir))
    return exports.save_report(
        report, output or new_scratch_folder(spark, "report"), level_job.SUMMARY_FILE
    )


LEVEL_REPORT_SQL = f"""
WITH totals AS ({LEVEL_SUMMARY_SQL})
SELECT unnest([1, 2, 3, 4, 5]) AS line_no, unnest([
    'Total log lines processed: ' || total_lines,
    'Total lines with log levels: ' || lines_with_level,
    'Unique log levels found: ' || unique_levels,
    '',
    'Log level distribution:'
]) AS text
FROM totals
UNION ALL
SELECT (5 + row_number() OVER (ORDER BY count DESC, log_level))::INTEGER,
    printf('  %-5s : %10d (%6.2f%%)', log_level, count,
        {round_half_even_sql("10000 * count", "sum(count) OVER ()")} / 100)
FROM ({LEVEL_COUNTS_SQL})
"""


def level_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each log level token, including multiple matches per line."""
    return levels.count_level_tokens(container_logs(spark, data_dir))


LEVEL_TOKEN_COUNTS_SQL = """
SELECT log_level, count(*) AS occurrences
FROM (
    SELECT unnest(regexp_extract_all(value, 'INFO|WARN|ERROR|DEBUG')) AS log_level
    FROM container_logs
)
GROUP BY ALL
"""


def level_sample(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a reproducible uniform sample of ``size`` distinct lines that have a log level."""
    return sampling.UniformSample(size, seed).draw(container_logs(spark, data_dir))


def line_fraction_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.001, seed: int = 0
) -> DataFrame:
    """Sample a random ``fraction`` of the rows that have a log level, for quick exploration."""
    return sampling.sample_fraction(container_logs(spark, data_dir), fraction, seed)


def component_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by logging component."""
    return levels.count_lines_by_component(container_logs(spark, data_dir))


COMPONENT_COUNTS_SQL = f"""
WITH {LOGS}
SELECT component, count(*) AS count FROM log_rows GROUP BY ALL
"""


def top_components(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Rank the top ``size`` logging components by row count."""
    return levels.top_components(container_logs(spark, data_dir), size)


TOP_COMPONENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, component)::INTEGER AS rank, *
FROM ({COMPONENT_COUNTS_SQL}) ORDER BY rank LIMIT 20
"""
