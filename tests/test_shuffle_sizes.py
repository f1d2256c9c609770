"""Shuffle size scales with a job's result or batch size, not with log text or stored history."""

import pytest
from pyspark.sql import functions as F

from tallyard.analyses.incidents import log_silences
from tallyard.analyses.search import find_first_matches
from tallyard.jobs.timeline_store import TimelineStore
from tallyard.models.sequences import train_and_score
from tallyard.models.template_miner import TemplateMiner
from tallyard.operators import line_order
from tallyard.streaming.bursts import ErrorBursts
from tallyard.streaming.tasks import TaskDurations
from tallyard.streaming.timeline import AppTimeline
from tests.builders import make_log_line, make_lines_df, log_path, get_physical_plan
from tests.shuffles import measured

NUM_LINES = 10_000
DIGITS_PER_LINE = 900


@pytest.fixture(scope="module")
def long_lines(spark):
    """Timestamped log lines sharing one template, each with a long, incompressible number."""
    noise = F.concat(
        *(F.abs(F.xxhash64("id", F.lit(n))).cast("string") for n in range(50))
    )
    prefix = F.when(F.col("id") < NUM_LINES / 2, make_log_line(0, "a: ")).otherwise(
        make_log_line(3_600, "a: ")
    )
    lines_df = spark.range(NUM_LINES, numPartitions=4).select(
        F.lit("f"), "id", F.concat(prefix, noise)
    )
    return lines_df.toDF("file_path", "line_no", "value")


def test_search_shuffles_only_first_matches_per_task(spark, long_lines):
    with measured(spark) as shuffle_metrics:
        matches = find_first_matches(long_lines.union(long_lines), "INFO", 20).collect()
    assert [row.line_no for row in matches] == list(range(20))
    assert 0 < shuffle_metrics.records <= 2 * 8 * 20


def test_silences_are_found_without_shuffling_text(spark, long_lines):
    with measured(spark) as shuffle_metrics:
        (gap,) = log_silences(long_lines).collect()
    assert len(gap.last_line) > DIGITS_PER_LINE
    assert 0 < shuffle_metrics.size_bytes < NUM_LINES * DIGITS_PER_LINE / 10


def test_templates_are_mined_without_shuffling_text(spark, long_lines, tmp_path):
    with measured(spark) as shuffle_metrics:
        tagged_df = TemplateMiner().tag(long_lines, tmp_path)
        assert {row.template for row in tagged_df.collect()} == {"INFO a: #"}
    assert shuffle_metrics.size_bytes < NUM_LINES * DIGITS_PER_LINE / 10
    assert "shape#" not in get_physical_plan(tagged_df, "formatted")


@pytest.mark.parametrize("files", [200, 800])
def test_line_ordering_parallelism_scales_with_line_count(
    spark, tmp_path, monkeypatch, files
):
    monkeypatch.setattr(line_order, "LINES_PER_TASK", 1_000, raising=False)
    path = F.floor(F.col("id") / 50).cast("string")
    line_no = F.col("id") % 50
    lines_df = spark.range(50 * files).select(
        path, line_no, F.lit(make_log_line(0, "a: b"))
    )
    with measured(spark) as shuffle_metrics:
        scores = train_and_score(
            lines_df.toDF("file_path", "line_no", "value"), tmp_path
        ).collect()
    assert [row[1:] for row in scores] == [(49, 0, 0)] * files
    assert shuffle_metrics.largest_read < 2_000


def test_repartitioning_across_more_tasks_does_not_shuffle_text(
    spark, long_lines, monkeypatch
):
    monkeypatch.setattr(line_order, "LINES_PER_TASK", 1_000)
    test_silences_are_found_without_shuffling_text(spark, long_lines)


@pytest.mark.parametrize(
    "kind", [AppTimeline, ErrorBursts, TaskDurations, TimelineStore]
)
def test_small_batch_does_not_shuffle_stored_applications(spark, tmp_path, kind):
    store = kind(spark, tmp_path)

    def merge_batch(batch_id: int, num_applications: int) -> None:
        error_line = make_log_line(
            10 * batch_id, "Executor: Running task 0.0 in stage 0.0 (TID 0)", "ERROR"
        )
        lines_df = make_lines_df(
            spark, {log_path(app): [error_line] for app in range(num_applications)}
        )
        if kind is TimelineStore:
            store.merge(f"load {batch_id}", lines_df)
        else:
            store.apply(lines_df, batch_id)

    merge_batch(0, 2_000)
    merge_batch(1, 2_000)
    with measured(spark) as shuffle_metrics:
        merge_batch(2, 1)
    assert 0 < shuffle_metrics.records < 100
    assert store.read().count() == 2_000


def test_batch_shard_filter_is_pushed_down_to_scan(spark, tmp_path):
    timeline = AppTimeline(spark, tmp_path)
    timeline.apply(
        make_lines_df(
            spark, {log_path(app): [make_log_line(0, "a: b")] for app in (1, 999)}
        ),
        0,
    )
    matched_df = timeline.table.read(
        matching=timeline.read().select("application_id").limit(1)
    )
    assert matched_df.count() == 1
    assert "EqualTo(_shard," in get_physical_plan(matched_df, "formatted")
