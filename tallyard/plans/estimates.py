"""Approximate aggregation queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.analyses import estimates
from tallyard.analyses.tasks import extract_finished_runs
from tallyard.plans.trips import YEAR
from tallyard.sources.tables import container_logs, taxi_trips


def approx_task_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of task duration per cluster."""
    return estimates.estimate_task_quantiles(
        extract_finished_runs(container_logs(spark, data_dir))
    )


def approx_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's active applications and files by day and over the trailing week."""
    return estimates.estimate_daily_activity(container_logs(spark, data_dir))


def approx_frequent_templates(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent log message templates, with approximate counts."""
    return estimates.find_frequent_templates(container_logs(spark, data_dir), min_share)


def approx_fare_quantile_rollup(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Estimate the median and 95th-percentile fare, rolled up by day, month and year."""
    return estimates.roll_up_fare_quantiles(taxi_trips(spark, data_dir), year)
