"""Tests comparing samples and sketches with exact results on inputs large enough to approximate."""

import bisect
import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tallyard.analyses import estimates, sampling
from tallyard.analyses.sampling import UniformSample, sample_fraction
from tallyard.plans import estimates as named
from tallyard.plans.sql_terms import LOGS, RUNS, build_trip_ctes
from tests.builders import make_lines_df
from tests.comparison import assert_same_result, to_sorted_rows, run_sql


def generate_lines(spark, num_rows: int, path_expr: str, value_expr: str):
    """Generate ``num_rows`` log lines whose path and text are SQL expressions over ``id``."""
    columns = (f"{path_expr} AS file_path", "id AS line_no", f"{value_expr} AS value")
    return spark.range(0, num_rows, numPartitions=6).selectExpr(*columns)


def assert_within_rank_tolerance(
    estimate: float, sorted_values: list, quantile: float
) -> None:
    """Assert that ``estimate`` is one of the n values and its rank error is at most n/1000 + 1."""
    min_rank = bisect.bisect_left(sorted_values, estimate) + 1
    max_rank = bisect.bisect_right(sorted_values, estimate)
    tolerance = len(sorted_values) / 1000 + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


class TestUniformSample:
    @pytest.fixture
    def lines(self, spark):
        return generate_lines(
            spark, 60_000, "string(id div 20000)", "if(id % 2 = 0, 'INFO', 'x')"
        )

    def test_ignores_order_partitioning_and_duplicates(self, lines):
        sample = to_sorted_rows(UniformSample(seed=3).draw(lines))
        duplicated_lines = lines.union(lines).union(lines).repartition(5)
        assert len(set(sample)) == 10
        assert to_sorted_rows(UniformSample(seed=3).draw(duplicated_lines)) == sample
        assert to_sorted_rows(UniformSample(seed=4).draw(lines)) != sample

    def test_is_independent_of_shortlist_fraction(self, lines, monkeypatch):
        samples = []
        for fraction in (0.0, 1e-3, 1.0):
            monkeypatch.setattr(sampling, "SHORTLIST_SHARE", fraction)
            samples.append(to_sorted_rows(UniformSample().draw(lines)))
        assert samples[0] == samples[1] == samples[2]

    def test_is_uniform_across_files_and_positions(self, lines):
        sample = UniformSample(3_000).draw(lines).collect()
        bucket_counts = Counter(row.line_no // 10_000 for row in sample)
        assert all(
            abs(bucket_counts[bucket] - 500) < 5 * math.sqrt(500) for bucket in range(6)
        )

    def test_returns_all_eligible_lines_for_small_input(self, spark):
        lines = make_lines_df(spark, {"f": ["WARN ERROR", "none", " INFO "]})
        expected = [("f", 1, "WARN ERROR", "WARN"), ("f", 3, " INFO ", "INFO")]
        assert to_sorted_rows(UniformSample().draw(lines.union(lines))) == expected


def test_fraction_sample_has_expected_size_and_is_deterministic(spark):
    lines = generate_lines(spark, 800_000, "'f'", "if(id % 2 = 0, 'INFO', 'x')")
    sample = to_sorted_rows(sample_fraction(lines, seed=1))
    assert abs(len(sample) - 400) <= 5 * math.sqrt(400)
    assert len(set(sample)) == len(sample)
    assert {row[2:] for row in sample} == {("INFO", "INFO")}
    assert to_sorted_rows(sample_fraction(lines, seed=1)) == sample


def test_task_quantiles_on_edge_case_logs(spark, awkward_dir):
    sql = f"""
    WITH {LOGS}, {RUNS}
    SELECT cluster_id, list_sort(list(duration_sec)) FROM runs GROUP BY cluster_id
    """
    durations = dict(to_sorted_rows(run_sql(sql, awkward_dir)))
    result = to_sorted_rows(named.approx_task_quantiles(spark, awkward_dir))
    assert [row[0] for row in result] == sorted(durations)
    for cluster_id, num_runs, *quantile_estimates, max_duration in result:
        assert (num_runs, max_duration) == (
            len(durations[cluster_id]),
            durations[cluster_id][-1],
        )
        for estimate, quantile in zip(quantile_estimates, (0.5, 0.9, 0.99)):
            assert_within_rank_tolerance(estimate, durations[cluster_id], quantile)


def test_task_quantiles_on_large_input(spark):
    num_rows = 300_007
    columns = (
        "'application_1_1' AS application_id",
        f"id * 7919 % {num_rows} AS duration_sec",
    )
    result = estimates.estimate_task_quantiles(
        spark.range(0, num_rows, numPartitions=6).selectExpr(*columns)
    )
    for estimate, quantile in zip(result.first()[2:], (0.5, 0.9, 0.99)):
        assert_within_rank_tolerance(estimate, range(num_rows), quantile)


def test_daily_activity_is_exact_for_small_counts(spark, awkward_dir):
    sql = f"""
    WITH {LOGS},
    active AS (
        SELECT cluster_id, ts::DATE AS day, application_id, file_path, count(*) AS n
        FROM log_rows WHERE ts IS NOT NULL AND application_id <> '' GROUP BY ALL
    ),
    days AS (
        SELECT cluster_id, day, sum(n)::BIGINT AS num_rows,
            count(DISTINCT application_id) AS applications, count(*) AS files
        FROM active GROUP BY ALL
    )
    SELECT days.*, count(DISTINCT application_id) AS applications_7d,
        count(DISTINCT file_path) AS files_7d
    FROM days JOIN active
        ON days.cluster_id = active.cluster_id AND active.day BETWEEN days.day - 6 AND days.day
    GROUP BY ALL
    """
    assert_same_result(
        named.approx_daily_activity(spark, awkward_dir), run_sql(sql, awkward_dir)
    )


def test_daily_activity_when_cardinality_exceeds_sketch_size(spark):
    """Use three dates five days apart with 40,000 files each; adjacent dates share half of them."""
    file_id_expr = "(id % 40000 + id div 40000 * 20000)"
    path_expr = f"concat('application_1_', {file_id_expr} div 2, '/', {file_id_expr})"
    timestamp_expr = "concat('24/03/', 10 + id div 40000 * 5, ' 00:00:00')"
    lines = generate_lines(spark, 120_000, path_expr, timestamp_expr)
    result = to_sorted_rows(estimates.estimate_daily_activity(lines))
    assert [row[1] for row in result] == [
        date(2024, 3, 10) + timedelta(5 * n) for n in range(3)
    ]
    for row, weekly_files in zip(result, (40_000, 60_000, 60_000)):
        assert row[2] == 40_000
        assert row[3:] == pytest.approx(
            (20_000, 40_000, weekly_files / 2, weekly_files), rel=0.05
        )
    with_duplicates = to_sorted_rows(
        estimates.estimate_daily_activity(lines.union(lines).repartition(5))
    )
    assert [row[3:] for row in with_duplicates] == [row[3:] for row in result]


def test_frequent_templates_when_cardinality_exceeds_sketch_size(spark):
    rare_expr = "translate(id, '0123456789', 'abcdefghij')"
    text_expr = (
        "CASE WHEN id % 1000 < 300 THEN concat('hot ', id) WHEN id % 1000 < 305 THEN 'just in'"
        f" WHEN id % 1000 < 308 THEN 'just out' WHEN id % 1000 < 318 THEN '' ELSE {rare_expr} END"
    )
    lines = generate_lines(
        spark, 300_000, "'f'", f"concat('24/03/01 00:00:00 ', {text_expr})"
    )
    lines = lines.union(
        generate_lines(spark, 9_000, "'f'", "'not timed, so it never counts'")
    )
    result = estimates.find_frequent_templates(lines).collect()
    assert {row.total_rows for row in result} == {300_000}
    assert {row.template: row.estimated_rows for row in result} == pytest.approx(
        {"hot #": 90_000, "just in": 1_500, "": 3_000}, abs=300
    )


class TestFareRollup:
    def check(self, result, fares_by_day):
        fares_by_period = defaultdict(list)
        for day, fare in fares_by_day:
            for prefix_length in (4, 7, 10):
                fares_by_period[day[:prefix_length]].append(fare)
        result = to_sorted_rows(result)
        assert sorted(row[0] for row in result) == sorted(fares_by_period)
        for period, num_fares, median, p95 in result:
            sorted_fares = sorted(fares_by_period[period])
            assert num_fares == len(sorted_fares)
            assert_within_rank_tolerance(median, sorted_fares, 0.5)
            assert_within_rank_tolerance(p95, sorted_fares, 0.95)

    def test_edge_case_trips(self, spark, awkward_dir):
        sql = f"""
        WITH {build_trip_ctes()}
        SELECT day::VARCHAR, fare_amount FROM trips WHERE year(day) = 2021 AND fare_amount NOT NULL
        """
        fares = to_sorted_rows(run_sql(sql, awkward_dir))
        self.check(named.approx_fare_quantile_rollup(spark, awkward_dir), fares)

    def test_high_cardinality_fares(self, spark):
        days = ("2021-01-01", "2021-01-02", "2021-02-01")
        num_rows = 300_007
        trips = spark.range(0, num_rows, numPartitions=6).selectExpr(
            f"cast(array{days}[int(id % 3)] AS timestamp_ntz) AS tpep_pickup_datetime",
            f"double(id * 7919 % {num_rows}) AS fare_amount",
        )
        fares = (
            (days[index % 3], index * 7919 % num_rows) for index in range(num_rows)
        )
        self.check(estimates.roll_up_fare_quantiles(trips, 2021), fares)
