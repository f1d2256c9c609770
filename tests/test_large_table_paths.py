"""Query tests with size thresholds lowered to exercise the large-table code paths."""

import pytest

from tallyard.operators import components, joins, line_order, longest_paths, quantiles
from tallyard.session import default_settings
from tests.comparison import assert_same_result, run_sql
from tests.running import QUERIES, prefetch_query_results

SIZE_DEPENDENT_QUERIES = [
    "container_anomaly_scores",
    "daily_trip_metrics",
    "error_bursts",
    "exception_root_causes",
    "executor_startup_delays",
    "executor_utilization",
    "failure_prone_nodes",
    "first_error_context",
    "log_silences",
    "multiline_entries",
    "node_peak_memory",
    "python_worker_timings",
    "shared_input_groups",
    "shuffle_costs",
    "slow_nodes",
    "stage_critical_path",
    "straggler_tasks",
]


@pytest.fixture(scope="module")
def with_low_limits(request, spark, awkward_dir):
    no_broadcast_conf = {
        joins.BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch, default_settings(
        spark, no_broadcast_conf
    ):
        patch.setattr(components, "EDGES_PER_SLICE", 60)
        patch.setattr(joins, "FILTER_WORDS", 2)
        patch.setattr(joins, "ROWS_PER_SALT", 5)
        patch.setattr(line_order, "BLOCK_LINES", 16)
        patch.setattr(longest_paths, "BLOCK_LINKS", 4)
        patch.setattr(quantiles, "VALUES_PER_TASK", 1)
        yield from prefetch_query_results(request, spark, awkward_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_reference_sql(with_low_limits, awkward_dir, name):
    actual, _ = with_low_limits[name].result()
    assert_same_result(actual, run_sql(QUERIES[name].sql, awkward_dir))
