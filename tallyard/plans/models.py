"""Machine learning queries. Each trains a model, saves it to ``output`` and applies it."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tallyard.analyses.applications import extract_submissions
from tallyard.models import sequences, submission, workloads
from tallyard.models.template_miner import TemplateMiner
from tallyard.plans.sql_terms import LOGS
from tallyard.scratch import new_scratch_folder
from tallyard.sources.tables import container_logs

TEST_FROM = datetime(2024, 3, 15, tzinfo=timezone.utc)


def app_workload_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    profiles: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster applications into workload profiles by duration, size and errors."""
    output = output or new_scratch_folder(spark, "model")
    return workloads.train_profile_model(
        container_logs(spark, data_dir), output, profiles, seed
    )


def app_failure_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Train a model to predict failure from resource requests, and score every application."""
    applications = extract_submissions(container_logs(spark, data_dir))
    return submission.train_failure_model(
        applications, test_from, output or new_scratch_folder(spark, "model")
    )


def app_duration_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Train a model to predict application duration from resource requests."""
    applications = extract_submissions(container_logs(spark, data_dir))
    return submission.train_duration_model(
        applications, test_from, output or new_scratch_folder(spark, "model")
    )


def container_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute anomaly scores for each log file from its transitions between event types."""
    output = output or new_scratch_folder(spark, "model")
    return sequences.train_and_score(container_logs(spark, data_dir), output)


CONTAINER_ANOMALY_SCORES_SQL = f"""
WITH {LOGS},
transitions AS (
    SELECT file_path, log_level || ':' || component AS kind,
        lag(kind) OVER (PARTITION BY file_path ORDER BY line_no) AS previous
    FROM log_lines WHERE ts IS NOT NULL QUALIFY previous IS NOT NULL
),
surprises AS (
    SELECT file_path, -ln(
        count(*) OVER (PARTITION BY previous, kind) / count(*) OVER (PARTITION BY previous)
    ) AS surprise
    FROM transitions
)
SELECT file_path, count(*) AS num_transitions, avg(surprise) AS mean_surprise,
    max(surprise) AS max_surprise
FROM surprises GROUP BY file_path
"""


def log_template_mining(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine message templates with variable tokens masked, and tag each line with its template."""
    output = output or new_scratch_folder(spark, "model")
    return TemplateMiner().tag(container_logs(spark, data_dir), output)
