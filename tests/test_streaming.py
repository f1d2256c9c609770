"""Test that streaming tables match their SQL definitions across batching, restarts and crashes."""

import os
import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyard.plans import streams
from tallyard.sinks import stored_table
from tallyard.sources.logs import LINES_SCHEMA
from tallyard.streaming.aggregates import DailyTripMetrics, HourlyLevelCounts
from tallyard.streaming.bursts import ErrorBursts
from tallyard.streaming.ingest import ParsedLines
from tallyard.streaming.live_table import STATE_SETTINGS
from tallyard.streaming.tasks import TaskDurations
from tallyard.streaming.timeline import AppTimeline
from tests.builders import START_TIME, make_log_line, make_df, log_path
from tests.comparison import assert_same_result, to_sorted_rows, run_sql

# Modification time for late-arriving files, simulating a copy that preserves the original mtime.
OLD_TIMESTAMP = 1_000_000_000
STREAMS = {
    "lines": (ParsedLines, "container_logs", streams.STREAM_LOG_INGEST_SQL),
    "levels": (HourlyLevelCounts, "container_logs", streams.STREAM_LEVEL_COUNTS_SQL),
    "timeline": (AppTimeline, "container_logs", streams.STREAM_APP_TIMELINE_SQL),
    "tasks": (TaskDurations, "container_logs", streams.STREAM_TASK_DURATIONS_SQL),
    "bursts": (ErrorBursts, "container_logs", streams.STREAM_ERROR_BURSTS_SQL),
    "trips": (
        partial(DailyTripMetrics, year=2021),
        "taxi_trips",
        streams.STREAM_DAILY_TRIP_METRICS_SQL,
    ),
}


def run_with_injected_failure(live_table, source, after_commit: bool) -> None:
    """Run the stream and inject a failure just before or just after the next batch commit."""
    original_commit = live_table.table.commit

    def failing_commit(*args, **kwargs):
        if after_commit:
            original_commit(*args, **kwargs)
        raise OSError("power cut")

    live_table.table.commit = failing_commit
    with pytest.raises(StreamingQueryException, match="power cut"):
        live_table.follow(source, files_per_batch=1)


@pytest.mark.parametrize("name", STREAMS)
def test_matches_sql_after_late_files_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(stored_table, "FAN_IN", 2)
    open_table, source_table, sql = STREAMS[name]
    first_file, *late_files = sorted(
        Path(awkward_dir, f"{source_table}.parquet").iterdir()
    )
    source = tmp_path / "arrivals"
    live_dir = tmp_path / "live"
    source.mkdir()

    shutil.copy(first_file, source)
    assert not open_table(spark, live_dir).follow(source).isEmpty()
    for late_file in late_files:
        os.utime(shutil.copy(late_file, source), (OLD_TIMESTAMP, OLD_TIMESTAMP))
    run_with_injected_failure(open_table(spark, live_dir), source, after_commit=False)
    run_with_injected_failure(open_table(spark, live_dir), source, after_commit=True)
    result_df = open_table(spark, live_dir).follow(source, files_per_batch=1)

    assert open_table(spark, live_dir).table.next_version() == 3
    assert_same_result(result_df, run_sql(sql, awkward_dir))


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    source = f"{awkward_dir}/container_logs.parquet/part-0.parquet"
    HourlyLevelCounts(spark, tmp_path).follow(source)
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_late_error_merges_two_bursts_without_rewriting_others(spark, tmp_path):
    def ingest_errors(*seconds: int) -> list[tuple]:
        rows = [
            (log_path(), second, make_log_line(second, "a: b", "ERROR"))
            for second in seconds
        ]
        make_df(spark, rows, LINES_SCHEMA).write.mode("append").parquet(
            f"{tmp_path}/arrivals"
        )
        bursts = to_sorted_rows(
            ErrorBursts(spark, tmp_path / "live").follow(tmp_path / "arrivals")
        )
        return sorted(
            ((start - START_TIME).seconds, errors) for _, start, _, errors, _ in bursts
        )

    assert ingest_errors(0, 120, 181) == [(0, 1), (120, 1), (181, 1)]
    assert ingest_errors(60, 120) == [(0, 3), (181, 1)]
    assert spark.read.parquet(f"{tmp_path}/live/table/version=1").count() == 2


@pytest.mark.parametrize("checkpoint", ["lost", "foreign", "outdated"])
def test_table_rejects_mismatched_checkpoint(spark, tmp_path, checkpoint):
    source = tmp_path / "arrivals"
    live_dir = tmp_path / "live"
    moved_dir = tmp_path / "moved"

    def append_app_log(app: int) -> None:
        lines_df = make_df(
            spark, [(log_path(app), 1, make_log_line(0, "a: b"))], LINES_SCHEMA
        )
        lines_df.write.mode("append").parquet(str(source))

    append_app_log(1)
    AppTimeline(spark, live_dir).follow(source)
    if checkpoint == "foreign":
        AppTimeline(spark, tmp_path / "other").follow(source)
        shutil.copytree(tmp_path / "other" / "checkpoint", moved_dir / "checkpoint")
    if checkpoint == "outdated":
        shutil.copytree(live_dir / "checkpoint", moved_dir / "checkpoint")
        for app in (2, 3):
            append_app_log(app)
            AppTimeline(spark, live_dir).follow(source)
    shutil.copytree(live_dir / "table", moved_dir / "table")
    append_app_log(4)
    with pytest.raises(
        StreamingQueryException, match="is not the one that filled the table"
    ):
        AppTimeline(spark, moved_dir).follow(source)
    assert_same_result(
        AppTimeline(spark, moved_dir).read(), AppTimeline(spark, live_dir).read()
    )
