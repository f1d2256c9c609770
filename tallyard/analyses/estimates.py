"""Approximate aggregations using mergeable sketches, which use bounded memory at any input size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.parsing import (
    filter_application_rows,
    filter_timestamped_lines,
    with_cluster_id,
)
from tallyard.analyses.templates import with_template
from tallyard.functions.numbers import finite_or_null
from tallyard.functions.times import in_year, utc_day
from tallyard.sources.trips import PICKUP_COLUMN

# Theta sketches with 2**14 entries are exact up to that cardinality, with about 0.8% error above.
THETA_LG_NOM_ENTRIES = 14
# KLL sketches of this size have a normalized rank error below 0.02% at 99% confidence.
KLL_SIZE = 20_000
# Pre-merge sketches into this many groups so that no single task receives one from every task.
MERGE_GROUPS = 256


def estimate_task_quantiles(task_runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the task run count, max duration and approximate p50, p90 and p99 per cluster.

    Each percentile is an observed duration, with a normalized rank error of at most
    ``1 / accuracy``.
    """
    quantiles = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}
    estimates = F.percentile_approx("duration_sec", list(quantiles.values()), accuracy)
    return (
        with_cluster_id(task_runs)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("num_runs"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("duration_sec").alias("max_sec"),
        )
    )


def estimate_daily_activity(lines: DataFrame) -> DataFrame:
    """Count timestamped rows and estimate distinct applications and files per cluster and UTC day.

    The ``_7d`` columns cover a rolling window of the current day and the previous six. They merge
    the daily sketches, so an application or file active on several days is counted once and the
    input is scanned only once.
    """
    sketch_cols = ("applications", "files")
    file_counts = (
        filter_timestamped_lines(lines)
        .groupBy("file_path", utc_day("timestamp").alias("day"))
        .count()
    )
    daily_sketches = (
        with_cluster_id(filter_application_rows(file_counts))
        .groupBy("cluster_id", "day")
        .agg(
            F.sum("count").alias("num_rows"),
            F.theta_sketch_agg("application_id", THETA_LG_NOM_ENTRIES).alias(
                "applications"
            ),
            F.theta_sketch_agg("file_path", THETA_LG_NOM_ENTRIES).alias("files"),
        )
    )

    def estimate_distinct(sketches: Column) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg(sketches, THETA_LG_NOM_ENTRIES)
        )

    def current_day_value(name: str) -> Column:
        return F.when(F.col("days_later") == 0, F.col(name))

    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy("cluster_id", F.date_add("day", F.col("days_later")).alias("day"))
        .agg(
            F.sum(current_day_value("num_rows")).alias("num_rows"),
            *(
                estimate_distinct(current_day_value(name)).alias(name)
                for name in sketch_cols
            ),
            *(
                estimate_distinct(F.col(name)).alias(f"{name}_7d")
                for name in sketch_cols
            ),
        )
        .filter(F.col("num_rows").isNotNull())
    )


def find_frequent_templates(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find templates that make up at least ``min_share`` of timestamped rows and estimate counts.

    There are no false negatives. The count error is below ``0.1 * min_share`` of all rows, so a
    template whose share is below ``0.8 * min_share`` is never reported.
    """
    max_items_tracked = math.ceil(50 / min_share)
    top_k = math.ceil(1.25 / min_share)
    combine_expr = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        with_template(lines)
        .groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.expr(f"approx_top_k_accumulate(template, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_estimate({combine_expr}, {top_k})").alias(
                "templates"
            ),
            F.sum("rows").alias("total_rows"),
        )
        .select(F.inline("templates").alias("template", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= 0.9 * min_share * F.col("total_rows"))
    )


def roll_up_fare_quantiles(trips: DataFrame, year: int) -> DataFrame:
    """Estimate the daily, monthly and annual median and p95 fare for ``year``.

    ``period`` is formatted as ``2021-03-09``, ``2021-03`` or ``2021``. Daily sketches are built
    once and merged for the longer periods. Each estimate is an observed fare.
    """
    fare = finite_or_null(F.col("fare_amount").cast("double"))
    daily_sketches = (
        trips.filter(in_year(PICKUP_COLUMN, year) & fare.isNotNull())
        .groupBy(F.to_date(PICKUP_COLUMN).alias("day"))
        .agg(F.kll_sketch_agg_double(fare, KLL_SIZE).alias("sketch"))
    )
    date_str = F.col("day").cast("string")
    periods = [
        F.substring(date_str, 1, len(fmt)) for fmt in ("yyyy-MM-dd", "yyyy-MM", "yyyy")
    ]
    return (
        daily_sketches.withColumn("period", F.explode(F.array(*periods)))
        .groupBy("period")
        .agg(F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"))
        .select(
            "period",
            F.kll_sketch_get_n_double("sketch").alias("num_fares"),
            F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("p50_fare"),
            F.kll_sketch_get_quantile_double("sketch", F.lit(0.95)).alias("p95_fare"),
        )
    )
