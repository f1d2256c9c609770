"""Tests for the ML models and resource sizing rules. All log lines here are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyard.analyses import sizing
from tallyard.models import sequences, submission, workloads
from tallyard.models.template_miner import TemplateMiner
from tallyard.plans import models as named
from tallyard.plans.sql_terms import CONFIGURATIONS, FINAL_STATUSES, LOGS, TIMELINE
from tallyard.sources.tables import container_logs
from tests.builders import (
    make_log_line,
    make_df,
    make_lines_df,
    log_path,
    read_output_text,
)
from tests.comparison import assert_same_result, to_sorted_rows, run_sql

EARLY = datetime(2024, 3, 14, 23, 59, 59)
LATE = datetime(2024, 3, 15)
TEST_SPLIT_START = LATE.replace(tzinfo=timezone.utc)
SUBMISSIONS_SCHEMA = (
    "application_id string, cluster_id string, executors long, cores long, memory_mb long,"
    " start_time timestamp, end_time timestamp, outcome string"
)


@pytest.fixture
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


class TestWorkloadProfiles:
    def test_features_match_reference_sql(self, spark, awkward_dir):
        sql = f"""
        WITH {LOGS}
        SELECT application_id, date_diff('second', min(ts), max(ts)) AS duration_sec,
            count(DISTINCT file_path) AS num_files, count(*) AS num_lines,
            count(*) FILTER (log_level = 'ERROR') AS error_lines
        FROM log_lines WHERE ts IS NOT NULL AND application_id <> '' GROUP BY ALL
        """
        features_df = workloads.compute_workload_features(
            container_logs(spark, awkward_dir)
        )
        assert_same_result(features_df, run_sql(sql, awkward_dir))

    def test_clusters_are_compact_deterministic_and_persisted(
        self, spark, sample_dir, tmp_path
    ):
        lines_df = container_logs(spark, sample_dir)
        result = to_sorted_rows(workloads.train_profile_model(lines_df, tmp_path))
        features = np.log10(1 + np.array([row[1:5] for row in result]))
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        profiles = np.array([row[5] for row in result])
        centroids = np.array(
            [features[profiles == profile].mean(axis=0) for profile in range(5)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == profiles).mean() >= 0.95
        assert ((features - centroids[profiles]) ** 2).sum() <= (features**2).sum() / 2
        assert to_sorted_rows(workloads.assign_profiles(lines_df, tmp_path)) == result
        assert (
            to_sorted_rows(
                workloads.train_profile_model(lines_df.repartition(7), tmp_path)
            )
            == result
        )

    def test_identical_applications_get_same_profile(self, spark, tmp_path):
        lines_df = make_lines_df(
            spark, {log_path(app): [make_log_line(0, "a: b")] for app in range(3)}
        )
        assignments = workloads.train_profile_model(lines_df, tmp_path).collect()
        assert [row.profile for row in assignments] == [0] * 3


class TestSubmissionModels:
    def test_rows_and_labels_match_reference_sql(self, spark, awkward_dir):
        applications_sql = f"""
        WITH {LOGS}, {TIMELINE}, {CONFIGURATIONS}, {FINAL_STATUSES}
        SELECT application_id, start_time >= '2024-03-15' AS is_test, app_sec AS duration_sec,
            CASE outcome WHEN 'FAILED' THEN true WHEN 'SUCCEEDED' THEN false END AS failed
        FROM timeline JOIN configurations USING (application_id) LEFT JOIN (
            SELECT application_id, last(outcome ORDER BY file_path, line_no) AS outcome
            FROM final_statuses GROUP BY ALL
        ) USING (application_id)
        """
        failures_df = named.app_failure_model(spark, awkward_dir)
        sql = f"SELECT application_id, is_test, failed FROM ({applications_sql})"
        assert_same_result(
            failures_df.drop("failure_probability"), run_sql(sql, awkward_dir)
        )
        assert all(0 <= row.failure_probability <= 1 for row in failures_df.collect())

        durations_df = named.app_duration_model(spark, awkward_dir)
        sql = f"SELECT * EXCLUDE (failed) FROM ({applications_sql}) WHERE duration_sec > 0"
        assert_same_result(
            durations_df.drop("predicted_sec"), run_sql(sql, awkward_dir)
        )
        assert all(
            0 < row.predicted_sec < float("inf") for row in durations_df.collect()
        )

    def test_failure_model_meets_auc_threshold_on_test_split(
        self, spark, sample_dir, tmp_path
    ):
        test_rows = (
            named.app_failure_model(spark, sample_dir, tmp_path)
            .where("is_test")
            .collect()
        )
        positive_scores, negative_scores = (
            np.array(
                [row.failure_probability for row in test_rows if row.failed is label]
            )
            for label in (True, False)
        )
        auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
        assert auc >= 0.75
        reported_auc = read_output_text(
            tmp_path / submission.FAILURE_QUALITY
        ).rpartition(",")[2]
        assert float(reported_auc) == pytest.approx(auc)

        requests = [("starved", "new", 4, 4, 1024), ("roomy", "new", 4, 4, 32_768)]
        scored_df = submission.score_failures(
            make_df(spark, requests, SUBMISSIONS_SCHEMA), tmp_path
        )
        probabilities = {
            row.application_id: row.failure_probability for row in scored_df.collect()
        }
        assert probabilities["starved"] > probabilities["roomy"]

    def test_duration_model_beats_mean_baseline_on_test_split(
        self, spark, sample_dir, tmp_path
    ):
        result = named.app_duration_model(spark, sample_dir, tmp_path).toPandas()
        actual = np.log10(result.duration_sec)
        predicted = np.log10(result.predicted_sec)
        rmse = np.sqrt(((actual - predicted)[result.is_test] ** 2).mean())
        baseline_rmse = np.sqrt(
            ((actual - actual[~result.is_test].mean())[result.is_test] ** 2).mean()
        )
        assert rmse <= 0.9 * baseline_rmse
        reported_metrics = (
            read_output_text(tmp_path / submission.DURATION_QUALITY)
            .splitlines()[1]
            .split(",")
        )
        assert [float(value) for value in reported_metrics[1:]] == pytest.approx(
            [rmse, baseline_rmse]
        )

        outlier_df = make_df(
            spark, [("a", "new", 999_999_999, 0, 999_999_999)], SUBMISSIONS_SCHEMA
        )
        assert (
            1
            <= submission.predict_durations(outlier_df, tmp_path).first().predicted_sec
            <= 1e10
        )

    def test_single_class_training_predicts_constant_probability(self, spark, tmp_path):
        rows = [
            ("a", "1", 1, 1, 512, EARLY, LATE, "SUCCEEDED"),
            ("b", "2", 9, 4, 9000, EARLY, LATE, "KILLED"),
            ("c", "3", 2, 8, 512, LATE, LATE, "FAILED"),
        ]
        applications_df = make_df(spark, rows, SUBMISSIONS_SCHEMA)
        scored_df = submission.train_failure_model(
            applications_df, TEST_SPLIT_START, tmp_path
        )
        (probability,) = {row.failure_probability for row in scored_df.collect()}
        assert 0 < probability < 0.5

    def test_models_predict_mean_when_features_are_constant(self, spark, tmp_path):
        rows = [
            ("a", "1", 2, 2, 512, EARLY - timedelta(seconds=10), EARLY, "SUCCEEDED"),
            ("b", "1", 2, 2, 512, EARLY - timedelta(seconds=1000), EARLY, "FAILED"),
        ]
        applications_df = make_df(spark, rows, SUBMISSIONS_SCHEMA)
        failures_df = submission.train_failure_model(
            applications_df, TEST_SPLIT_START, tmp_path
        )
        durations_df = submission.train_duration_model(
            applications_df, TEST_SPLIT_START, tmp_path
        )
        assert failures_df.first().failure_probability == pytest.approx(0.5)
        assert durations_df.first().predicted_sec == pytest.approx(100)

    def test_duration_defaults_to_one_second_without_training_data(
        self, spark, tmp_path
    ):
        df = make_df(
            spark,
            [("a", "1", 5, 2, 512, LATE, datetime(2024, 4, 1))],
            SUBMISSIONS_SCHEMA,
        )
        assert (
            submission.train_duration_model(df, TEST_SPLIT_START, tmp_path)
            .first()
            .predicted_sec
            == 1
        )


def test_transition_probabilities_are_saved(spark, tmp_path):
    normal_log = [make_log_line(0, "a: x"), "untimed", make_log_line(0, "b: x")]
    anomalous_log = [make_log_line(0, "a: x"), make_log_line(0, "c: x", "WARN")]
    files = {"1": normal_log, "2": normal_log, "3": normal_log, "odd": anomalous_log}
    scores_df = sequences.train_and_score(make_lines_df(spark, files), tmp_path)
    assert scores_df.orderBy(F.desc("mean_surprise")).first().file_path == "odd"
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / sequences.MODEL_NAME))) == [
        ("INFO", "a", "INFO", "b", 3, 0.75),
        ("INFO", "a", "WARN", "c", 1, 0.25),
    ]


def test_miner_recovers_ground_truth_templates(spark, tmp_path):
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(40)]
    zipf_weights = [1 / rank**1.5 for rank in range(1, 41)]
    templates = [
        "INFO store: flushed # rows to table <*>",
        "INFO store: loaded # rows from table <*>",
        "INFO <*> read # records from shard #",
        "INFO <*> moved <*> to tier <*> today",
        "WARN net: lost contact",
        "WARN net: found contact",
        "",
    ]

    def fill_placeholder(token: str) -> str:
        replacements = {
            "<*>": rng.choices(names, zipf_weights)[0],
            "#": str(rng.randrange(999)),
        }
        return replacements.get(token, token)

    expected = rng.choices(templates, k=3_000)
    values = [
        "24/03/01 09:00:00 " + " ".join(map(fill_placeholder, template.split()))
        for template in expected
    ]
    lines_df = make_lines_df(spark, {"f": values})
    with_duplicates_df = lines_df.union(lines_df.limit(50))
    tagged_rows = (
        TemplateMiner().tag(with_duplicates_df, tmp_path).orderBy("line_no").collect()
    )
    assert Counter(row.template for row in tagged_rows) == Counter(expected)
    assert [row.template for row in tagged_rows] == expected
    assert len({row.template_id for row in tagged_rows}) == len(templates)


def test_miner_merges_units_and_lists_but_not_different_messages(
    spark, sample_dir, tmp_path
):
    tagged_df = TemplateMiner().tag(container_logs(spark, sample_dir), tmp_path)
    template_counts = dict(tagged_df.groupBy("template").count().collect())

    def get_template_shares(substring: str) -> list[float]:
        counts = sorted(
            (
                count
                for template, count in template_counts.items()
                if substring in template
            ),
            reverse=True,
        )
        return [count / sum(counts) for count in counts]

    # Logger names appear with or without their package, and blocks have two storage formats.
    assert sum(get_template_shares("Submitting stage")[:2]) > 0.99
    assert sum(get_template_shares("stored as")[:4]) > 0.99
    assert sum(get_template_shares("Executor: Running task")[:2]) > 0.99
    assert sum(get_template_shares("Executor: Finished task")[:2]) > 0.99


class TestSizing:
    def application(
        self, number, busy=8, waves=1, outcome="SUCCEEDED", memory_mb=4096, also=()
    ):
        """Build logs for four 2-core executors; ``busy`` cores each run ``waves`` sequential tasks."""
        request = f"Will request 4 executor containers, each with 2 cores and {memory_mb} MB memory"
        task_lines = [
            make_log_line(
                tid // busy * 60 + offset_sec,
                f"Executor: {event} task 0.0 in stage 0.0 (TID {tid})",
            )
            for event, offset_sec in (("Running", 0), ("Finished", 60))
            for tid in range(busy * waves)
        ]
        return {
            log_path(number, 1): [request, f"Final app status: {outcome},"],
            log_path(number, 2): [*task_lines, *also],
        }

    def test_each_usage_signal_adjusts_expected_resource(self, spark):
        def make_storage_lines(free_mb):
            return [
                "MemoryStore started with capacity 1000 MB",
                f"Block rdd_1_1 stored as bytes in memory (estimated size 1 MB, free {free_mb} MB)",
            ]

        oom_kill_line = "Completed container container_1_1_1_2 on host: h (state: COMPLETE, exit status: -104)"
        cases = [
            ({}, (4, 2, 4096, "fits", "fits")),
            ({"busy": 1}, (1, 1, 2048, "idle_cores", "fits")),
            ({"waves": 2}, (5, 2, 4096, "saturated", "fits")),
            (
                {"busy": 1, "also": [oom_kill_line]},
                (1, 1, 8192, "idle_cores", "out_of_memory"),
            ),
            (
                {"busy": 1, "also": make_storage_lines(150)},
                (2, 2, 4096, "idle_cores", "fits"),
            ),
            ({"busy": 0}, (4, 2, 4096, "no_evidence", "fits")),
            ({"also": make_storage_lines(900)}, (4, 2, 3072, "fits", "unused")),
            ({"also": make_storage_lines(50)}, (4, 2, 5120, "fits", "cache_full")),
            (
                {"also": ["spilling in-memory map of 1 GB to disk"]},
                (4, 2, 5120, "fits", "spills"),
            ),
            (
                {"also": ["java.lang.OutOfMemoryError"]},
                (4, 2, 8192, "fits", "out_of_memory"),
            ),
            (
                {"also": [oom_kill_line], "memory_mb": 49_152},
                (8, 1, 49_152, "fits", "out_of_memory"),
            ),
            (
                {"busy": 1, "outcome": "KILLED", "also": make_storage_lines(900)},
                (4, 2, 4096, "no_evidence", "fits"),
            ),
        ]
        files = {}
        for app_number, (app_kwargs, _) in enumerate(cases):
            files |= self.application(app_number, **app_kwargs)
        recommendations = to_sorted_rows(
            sizing.recommend_resources(
                sizing.compute_observed_usage(make_lines_df(spark, files))
            )
        )
        assert [row[-6:] for row in recommendations] == [
            (*expected, False) for _, expected in cases
        ]

    def test_large_executors_keep_memory_per_core_and_are_flagged(self, spark):
        oom_lines = ["java.lang.OutOfMemoryError"]
        spill_lines = ["spilling in-memory map of 1 GB to disk"]
        cases = [
            (65_536, [], (2, 65_536, "fits", False)),
            (65_536, spill_lines, (1, 40_960, "spills", False)),
            (65_536, oom_lines, (1, 65_536, "out_of_memory", False)),
            (131_072, [], (1, 65_536, "fits", False)),
            (131_072, oom_lines, (1, 131_072, "out_of_memory", True)),
            (262_144, [], (1, 131_072, "fits", True)),
            (262_144, oom_lines, (1, 262_144, "out_of_memory", True)),
        ]
        files = {}
        for app_number, (memory_mb, extra_lines, _) in enumerate(cases):
            files |= self.application(app_number, memory_mb=memory_mb, also=extra_lines)
        recommendations_df = sizing.recommend_resources(
            sizing.compute_observed_usage(make_lines_df(spark, files))
        )
        columns = (
            "recommended_cores",
            "recommended_memory_mb",
            "memory_reason",
            "exceeds_node",
        )
        actual = recommendations_df.orderBy("application_id").select(*columns).collect()
        assert actual == [expected for *_, expected in cases]

    def test_edge_case_requests_get_valid_recommendations(self, spark, awkward_dir):
        usage_df = sizing.compute_observed_usage(container_logs(spark, awkward_dir))
        recommendations = sizing.recommend_resources(usage_df).toArrow()
        sql = f"WITH {LOGS}, {CONFIGURATIONS} SELECT * EXCLUDE (cluster_id) FROM configurations"
        assert_same_result(recommendations.select(range(4)), run_sql(sql, awkward_dir))
        for *_, executors, cores, memory_mb, _, _, exceeds_node in to_sorted_rows(
            recommendations
        ):
            assert executors >= 1 and cores >= 1 and memory_mb >= 1_024
            assert exceeds_node == (memory_mb > 65_536)
            assert cores == 1 or not exceeds_node
