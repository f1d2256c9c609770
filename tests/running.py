"""Test helpers for running CLI commands and named queries."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from tallyard.cli import main
from tallyard.plans.catalog import get_named_queries
from tests.builders import get_physical_plan

QUERIES = get_named_queries()


def run_command(*args) -> int:
    """Run a CLI command in the test session, preserving the session's time zone."""
    tz_key = "spark.sql.session.timeZone"
    return main(
        [
            *map(str, args),
            "--conf",
            f"{tz_key}={SparkSession.active().conf.get(tz_key)}",
        ]
    )


def prefetch_query_results(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since no single query saturates the machine.

    Yields a dict mapping each query name to a future of its Arrow table and physical plan.
    """

    def run_query(name: str):
        result = QUERIES[name].run(spark, data_dir)
        return result.toArrow(), get_physical_plan(result)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)
