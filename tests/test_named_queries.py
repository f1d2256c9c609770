"""Tests comparing each named query with its reference SQL on edge-case and empty tables."""

import re

import pytest

from tallyard.errors import MissingInputError
from tests.comparison import assert_same_result, run_sql
from tests.running import QUERIES, prefetch_query_results

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
QUERY_REQUIRING_MONTH = "daily_trip_job_chosen_months"


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    yield from prefetch_query_results(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    yield from prefetch_query_results(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(on_awkward_tables, awkward_dir, name):
    expected = run_sql(QUERIES[name].sql, awkward_dir)
    actual, plan = on_awkward_tables[name].result()
    assert expected.num_rows > 0
    assert_same_result(actual, expected)
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name != QUERY_REQUIRING_MONTH]
)
def test_query_handles_empty_tables(on_empty_tables, empty_dir, name):
    actual, _ = on_empty_tables[name].result()
    if name in QUERIES_WITH_SQL:
        assert_same_result(actual, run_sql(QUERIES[name].sql, empty_dir))
    else:
        assert actual.num_rows == 0


def test_chosen_months_query_raises_on_empty_tables(spark, empty_dir):
    with pytest.raises(MissingInputError, match="None of the chosen months"):
        QUERIES[QUERY_REQUIRING_MONTH].run(spark, empty_dir)
