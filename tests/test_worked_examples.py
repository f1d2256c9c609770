"""Test named queries against hand-computed results for a small synthetic application.

The application's task runs, with times in seconds from its start:

    stage 0: tid 0 on A 0-2, tid 1 on B 0-4, tid 2 on A 2-32
    stage 1: tid 3 on B 40, fails at 41; its retry tid 4 on A 42-48; tid 5 on B 45, never ends
"""

from datetime import timedelta

import pytest

from tallyard.sources.tables import NODES_SCHEMA, location
from tests.builders import START_TIME, make_log_line, make_df, make_lines_df, log_path
from tests.comparison import to_sorted_rows
from tests.running import QUERIES, prefetch_query_results

CLUSTER = "1700000000001"
APP = f"application_{CLUSTER}_0001"
MASTER, A, B = (log_path(1, container) for container in (1, 2, 3))
MB = 1024**2


def at(second: int):
    return START_TIME + timedelta(seconds=second)


def make_task_line(second: int, event: str, index: str, stage: int, tid: int) -> str:
    level = "ERROR" if event == "Exception in" else "INFO"
    return make_log_line(
        second, f"Executor: {event} task {index} in stage {stage}.0 (TID {tid})", level
    )


FILES = {
    MASTER: [
        make_log_line(
            0,
            "m: Will request 2 executor containers, each with 2 cores and 1000 MB memory",
        ),
        f"Launching container container_{CLUSTER}_0001_01_000002 for on host east",
        f"Launching container container_{CLUSTER}_0001_01_000003 for on host west",
        "Submitting stage 0 with parents []",
        "Submitting stage 1 with parents [0, 7]",
        "Submitting stage 2 with parents [0, 1]",
        "Starting task 0.0 in stage 0.0 (TID 0, east, NODE_LOCAL, 1 bytes)",
        "Starting task 1.0 in stage 0.0 (TID 1, west, NODE_LOCAL, 1 bytes)",
        "Starting task 0.0 in stage 1.0 (TID 3, west, NODE_LOCAL, 1 bytes)",
        "Starting task 1.0 in stage 1.0 (TID 5, west, ANY, 1 bytes)",
        make_log_line(200, "m: waiting"),
        *(make_log_line(2_000, f"m: gave up {number}", "ERROR") for number in range(4)),
    ],
    A: [
        "MemoryStore started with capacity 100 MB",
        "spilling in-memory map of 1 KB to disk",
        make_task_line(0, "Running", "0.0", 0, 0),
        "Started reading broadcast variable 3",
        "Reading broadcast variable 3 took 70 ms",
        "Block broadcast_3 stored as values in memory (estimated size 1.5 KB, free 99 MB)",
        "rdd_5_0 not found, computing it",
        "Block rdd_5_0 stored as bytes in memory (estimated size 2 MB, free 25 MB)",
        make_task_line(2, "Finished", "0.0", 0, 0),
        make_task_line(2, "Running", "2.0", 0, 2),
        "Times: total = 100, boot = 30, init = 10, finish = 60",
        make_task_line(32, "Finished", "2.0", 0, 2),
        make_task_line(42, "Running", "0.1", 1, 4),
        "Found block rdd_5_0 locally",
        "Getting 2 non-empty blocks out of 3 blocks",
        "Started 1 remote fetches in 9 ms",
        make_task_line(48, "Finished", "0.1", 1, 4),
    ],
    B: [
        make_task_line(0, "Running", "1.0", 0, 1),
        "Started reading broadcast variable 3",
        "rdd_5_0 not found, computing it",
        "Found block rdd_5_1 remotely",
        "Times: total = 300, boot = -10, init = 70, finish = 240",
        make_task_line(4, "Finished", "1.0", 0, 1),
        make_task_line(40, "Running", "0.0", 1, 3),
        make_task_line(41, "Exception in", "0.0", 1, 3),
        "demo.TaskException: lost",
        "Caused by: java.io.IOException",
        make_task_line(45, "Running", "1.0", 1, 5),
    ],
}


def make_multiline_record(
    path: str, first: int, last: int, second: int | None, level: str = "INFO"
) -> tuple:
    timestamp = None if second is None else at(second)
    return (
        path,
        first,
        timestamp,
        level,
        last - first + 1,
        "\n".join(FILES[path][first - 1 : last]),
    )


EXPECTED = {
    "task_runs": [
        (A, 0, APP, 0, 0, 0, at(0), at(2), 2, "finished"),
        (A, 2, APP, 0, 2, 0, at(2), at(32), 30, "finished"),
        (A, 4, APP, 1, 0, 1, at(42), at(48), 6, "finished"),
        (B, 1, APP, 0, 1, 0, at(0), at(4), 4, "finished"),
        (B, 3, APP, 1, 0, 0, at(40), at(41), 1, "failed"),
        (B, 5, APP, 1, 1, 0, at(45), None, None, "open"),
    ],
    "app_task_times": [(APP, 4, 42, 10.5, 5.0, 30, 30)],
    "task_retries": [(APP, 1, 0, 0, 2, 1, 0, True), (APP, 1, 0, 1, 1, 0, 1, False)],
    "data_locality": [
        (CLUSTER, "ANY", 1, 0.25, 0, None),
        (CLUSTER, "NODE_LOCAL", 3, 0.75, 2, 3.0),
    ],
    "stage_timeline": [
        (APP, 0, 1, at(0), at(32), 32, 3, 2, 36 / 32),
        (APP, 1, 2, at(42), at(48), 6, 1, 1, 1.0),
    ],
    "stage_skew": [(APP, 0, 3, 4.0, 30, 7.5, 2)],
    "straggler_tasks": [(A, 2, APP, 0, 30, 4.0, 26.0)],
    "app_bottleneck_stage": [(APP, 2_000, 0, 32, 32 / 2_000, 2_000 - 32 - 6)],
    "stage_critical_path": [
        (APP, 0, 32, 1, 32),
        (APP, 1, 6, 2, 38),
        (APP, 2, 0, 3, 38),
    ],
    "node_container_distribution": [
        ("east", True, "r1", 1, 1, 0.5),
        ("idle", True, None, 0, 0, 0.0),
        ("west", False, None, 1, 1, 0.5),
    ],
    "node_peak_memory": [("east", 1_000, 1, 0.25), ("west", 1_000, 1, None)],
    "slow_nodes": [("east", 3, 1, (0.5 + 7.5 + 1) / 3), ("west", 1, 1, 1.0)],
    "python_worker_timings": [(APP, 2, 200.0, 10.0, 40.0, 150.0, 300, 0.25)],
    "memory_store_usage": [(A, 100 * MB, 2, 2 * MB, 1_536, 25 * MB, 0.25)],
    "cache_efficiency": [(APP, 5, 2, 1, 1, 2, 1, 0.5)],
    "broadcast_read_costs": [(APP, 3, 2, 1, 1, 70, 70)],
    "shuffle_costs": [(APP, -1, 0, 0, 0, 0, 1, 1_024), (APP, 1, 3, 2, 1, 9, 0, 0)],
    "multiline_entries": [
        make_multiline_record(MASTER, 1, 10, 0),
        make_multiline_record(MASTER, 11, 11, 200),
        *(
            make_multiline_record(MASTER, line, line, 2_000, "ERROR")
            for line in range(12, 16)
        ),
        make_multiline_record(A, 1, 2, None, ""),
        *(
            make_multiline_record(A, *span)
            for span in [(3, 8, 0), (9, 9, 2), (10, 11, 2), (12, 12, 32)]
        ),
        *(make_multiline_record(A, *span) for span in [(13, 16, 42), (17, 17, 48)]),
        *(
            make_multiline_record(B, *span)
            for span in [(1, 5, 0), (6, 6, 4), (7, 7, 40), (11, 11, 45)]
        ),
        make_multiline_record(B, 8, 10, 41, "ERROR"),
    ],
    "exception_root_causes": [
        ("demo.TaskException", "java.io.IOException", 1, 1, at(41), at(41))
    ],
    "first_error_context": [
        (APP, B, line, line - 8, FILES[B][line - 1]) for line in range(3, 12)
    ],
    "log_silences": [
        (MASTER, 11, 12, at(200), at(2_000), 1_800, make_log_line(200, "m: waiting"))
    ],
    "error_spike_hours": [(CLUSTER, START_TIME, 5, 0.0, 1)],
}


@pytest.fixture(scope="module")
def on_the_example(request, spark, tmp_path_factory):
    """Yield query results for the example application, with every input log line duplicated."""
    data_dir = tmp_path_factory.mktemp("example")
    lines_df = make_lines_df(spark, FILES)
    lines_df.union(lines_df).write.parquet(location(data_dir, "container_logs"))
    nodes_df = make_df(
        spark, [("east", "r1", 8, 4_000), ("idle", None, 8, None)], NODES_SCHEMA
    )
    nodes_df.write.parquet(location(data_dir, "worker_nodes"))
    yield from prefetch_query_results(request, spark, str(data_dir))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(on_the_example, name):
    rows = to_sorted_rows(on_the_example[name].result()[0])
    assert set(rows) == set(EXPECTED[name])
    assert len(rows) == len(EXPECTED[name])


def test_busiest_cluster_density_is_scaled_to_histogram(spark, tmp_path):
    durations = {(1, 1): 0, (2, 1): 10, (3, 1): 100, (4, 1): 1_000, (1, 2): 50_000}
    files = {
        log_path(app, cluster=cluster): [
            make_log_line(0, "a: b"),
            make_log_line(seconds, "a: b"),
        ]
        for (app, cluster), seconds in durations.items()
    }
    make_lines_df(spark, files).write.parquet(location(tmp_path, "container_logs"))
    curve = to_sorted_rows(
        QUERIES["busiest_cluster_density"].run(spark, str(tmp_path), points=3)
    )
    assert [row[:3] for row in curve] == [
        (CLUSTER, 3, 1),
        (CLUSTER, 3, 2),
        (CLUSTER, 3, 3),
    ]
    # The log10 durations 1, 2 and 3 give a KDE bandwidth of 3^-0.2 and three bins of width 2/3.
    expected = [
        (10, 0.24934, 0.49868),
        (100, 0.31816, 0.63631),
        (1_000, 0.24934, 0.49868),
    ]
    assert [row[3:] for row in curve] == [
        pytest.approx(row, abs=2e-5) for row in expected
    ]
