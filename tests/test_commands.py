"""Tests for CLI commands not covered by the job tests."""

import pytest

from tallyard.jobs import daily_trips, exports, trip_quality
from tallyard.jobs.trip_store import TripStore
from tallyard.streaming.aggregates import DailyTripMetrics
from tests.builders import make_log_line, log_path, read_output_text, write_log_files
from tests.running import run_command


@pytest.fixture
def store(spark, tmp_path) -> str:
    message = (
        "a: Will request 2 executor containers, each with 2 cores and 2048 MB memory"
    )
    return write_log_files(
        tmp_path,
        {log_path(): [make_log_line(0, message), make_log_line(9, "a: lost", "WARN")]},
    )


@pytest.fixture
def samples(spark, data_root):
    return data_root / "sf0.001"


def test_parse_and_export(spark, store, tmp_path):
    assert run_command("parse", "--input", store, "--output", tmp_path) == 0
    parsed = spark.read.parquet(str(tmp_path / exports.PARSED_LOGS_TABLE)).collect()
    assert {row.line_no: row.log_level for row in parsed} == {1: "INFO", 2: "WARN"}
    assert (
        run_command("export", "--input", store, "--output", tmp_path, "--text", "lost")
        == 0
    )
    exported = read_output_text(tmp_path / exports.MATCHING_LINES_FILE)
    assert exported.endswith(f"{log_path()}:{make_log_line(9, 'a: lost', 'WARN')}\n")


def test_merge_load_reports_replayed_load(store, tmp_path, capsys):
    merge_args = [
        "merge-load",
        "--input",
        store,
        "--output",
        tmp_path / "out",
        "--load-id",
        "monday",
    ]
    assert (run_command(*merge_args), run_command(*merge_args)) == (0, 0)
    assert capsys.readouterr().out.count("merged before") == 1


def test_model_trained_by_query_scores_new_logs(spark, samples, store, tmp_path):
    train_args = ["query", "app_duration_model", "--set", "test_from=2024-03-20"]
    assert run_command(*train_args, "--input", samples, "--output", tmp_path) == 0
    score_args = ["score", "duration", "--models", tmp_path]
    assert run_command(*score_args, "--input", store, "--output", tmp_path) == 0
    (scored_row,) = spark.read.parquet(
        str(tmp_path / "duration_scores.parquet")
    ).collect()
    assert scored_row.predicted_sec > 1


def test_trip_commands(spark, samples, tmp_path):
    trips_path = samples / "taxi_trips.parquet"
    reissues_path = samples / "trip_reissues.parquet"

    def run_trip_command(input_path, command, *options):
        args = ["--input", input_path, "--output", tmp_path, "--year", 2021, *options]
        assert run_command(command, *args) == 0

    run_trip_command(trips_path, "check-trips")
    assert (tmp_path / trip_quality.QUARANTINE_TABLE / "_SUCCESS").exists()

    run_trip_command(trips_path, "stream-trips")
    streamed_days = DailyTripMetrics(spark, tmp_path, 2021).read().count()
    run_trip_command(trips_path, "store-trips")
    assert TripStore(spark, tmp_path, 2021).metrics().count() == streamed_days > 0
    run_trip_command(reissues_path, "store-trips", "--reissue")
    assert not TripStore(spark, tmp_path, 2021).metrics().filter("refreshed").isEmpty()

    combined_glob = samples / "{taxi_trips,trip_reissues}.parquet"
    run_trip_command(combined_glob, "trips", "--mixed-schemas", "--months", 3)
    staged = spark.read.parquet(str(tmp_path / daily_trips.STAGING_DIR / "2021-03"))
    assert staged.select("source").distinct().count() == 2
