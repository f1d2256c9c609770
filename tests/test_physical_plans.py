"""Test physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tallyard.operators import line_order
from tallyard.session import default_settings
from tests.builders import get_physical_plan
from tests.running import QUERIES


@pytest.fixture
def executed_plans(spark, awkward_dir, monkeypatch):
    """Yield a function that runs a query and returns its checkpoint and result plans as text."""
    plans = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(get_physical_plan(df))
        return checkpointed_df

    def capture_plans(query_name: str) -> str:
        result_df = QUERIES[query_name].run(spark, awkward_dir)
        result_df.collect()
        return "\n".join([*plans, get_physical_plan(result_df)])

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield capture_plans


def test_trip_metrics_push_down_year_filter_and_prune_columns(executed_plans):
    plan = executed_plans("daily_trip_metrics")
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2021-01-01" in plan
    assert "LessThan(tpep_pickup_datetime,2022-01-01" in plan
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 6


def test_level_counts_read_only_value_column(spark, awkward_dir):
    plan = get_physical_plan(
        QUERIES["level_counts"].run(spark, awkward_dir), "formatted"
    )
    assert "ReadSchema: struct<value:string>" in plan


@pytest.mark.parametrize(
    "name", ["top_components", "pattern_search", "top_apps_by_files"]
)
def test_top_n_queries_avoid_global_sort(spark, awkward_dir, name):
    plan = get_physical_plan(QUERIES[name].run(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "cluster_busy_periods",
        "cluster_peak_concurrency",
        "input_split_coverage",
        "python_worker_timings",
        "error_bursts",
        "straggler_tasks",
        "app_number_gaps",
    ],
)
def test_branching_queries_scan_input_once(executed_plans, name):
    assert executed_plans(name).count("FileScan parquet") == 1


def test_time_filter_parses_timestamp_once(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["message_templates"].run(spark, awkward_dir))
    assert plan.count("try_cast(concat(20") == 1


class TestHotFiles:
    def rows_per_task(self, spark, lines_df) -> list[int]:
        with default_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            lagged_df = line_order.LineOrder(lines_df).with_previous(
                lines_df, ["line_no"]
            )
            counts_df = lagged_df.groupBy(F.spark_partition_id()).agg(
                F.count("previous_line_no")
            )
            return [count for _, count in counts_df.collect()]

    def test_large_file_is_sorted_across_multiple_tasks(self, spark, monkeypatch):
        monkeypatch.setattr(line_order, "BLOCK_LINES", 100)
        lines_df = spark.range(20_000).selectExpr("'f' AS file_path", "id AS line_no")
        row_counts = self.rows_per_task(spark, lines_df)
        assert sum(row_counts) == 19_999
        assert max(row_counts) < 20_000 / 4

    def test_heavily_duplicated_lines_are_deduplicated_before_shuffle(self, spark):
        ids_df = spark.range(5 * line_order.BLOCK_LINES)
        duplicates_df = ids_df.selectExpr("'f' AS file_path", "id % 2 AS line_no")
        assert "HashAggregate" in get_physical_plan(
            line_order.LineOrder(duplicates_df).each_once(duplicates_df)
        )
        small_df = duplicates_df.limit(10)
        assert "HashAggregate" not in get_physical_plan(
            line_order.LineOrder(small_df).each_once(small_df)
        )
