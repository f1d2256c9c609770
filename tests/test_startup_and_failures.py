"""Test executor startup delays and node failures on synthetic logs with hand-computed results."""

import re
from datetime import timedelta

import pytest

from tallyard.analyses.nodes import failure_prone_nodes
from tallyard.analyses.startup import compute_startup_delays
from tallyard.functions.paths import CONTAINER_PATTERN
from tallyard.operators import line_order
from tests.builders import START_TIME, make_log_line, make_lines_df, log_path
from tests.comparison import to_sorted_rows

APP = "application_1700000000001_0001"
REQUEST_MESSAGE = (
    "Will request 2 executor containers, each with 2 cores and 1000 MB memory"
)


def make_container_id(container_no: int, app: int = 1) -> str:
    return re.search(CONTAINER_PATTERN, log_path(app, container_no))[0]


def make_launch_message(container_no: int, host: str, app: int = 1) -> str:
    return (
        f"Launching container {make_container_id(container_no, app)} for on host {host}"
    )


def make_task_message(event: str, task_id: int) -> str:
    return f"Executor: {event} task 0.0 in stage 0.0 (TID {task_id})"


@pytest.mark.parametrize("block_lines", [2, line_order.BLOCK_LINES])
def test_startup_delays(spark, monkeypatch, block_lines):
    monkeypatch.setattr(line_order, "BLOCK_LINES", block_lines)
    files = {
        log_path(1, 1): [
            make_log_line(1, make_launch_message(2, "early")),
            make_launch_message(3, "untimed"),
            make_log_line(50, REQUEST_MESSAGE),
            make_log_line(10, REQUEST_MESSAGE),
            REQUEST_MESSAGE,
            make_log_line(14, make_launch_message(3, "east")),
            make_log_line(20, f"{REQUEST_MESSAGE}; {make_launch_message(4, 'west')}"),
            make_log_line(18, make_launch_message(5, "west")),
            make_log_line(2, make_launch_message(3, "again")),
        ],
        log_path(1, 3): [
            make_log_line(30, make_task_message("Running", 1)),
            make_log_line(21, make_task_message("Running", 10**9)),
        ],
        f"/rolled/{make_container_id(3)}.log": [
            make_log_line(26, make_task_message("Running", 2)),
            make_log_line(19, "a: up"),
        ],
        log_path(1, 4): [make_log_line(17, "a: up"), make_task_message("Running", 3)],
        "/stray.log": [make_log_line(7, make_launch_message(6, "north"))],
    }
    lines_df = make_lines_df(spark, files)
    expected = [
        (2, APP, "early", 1, None, None, None),
        (3, APP, "east", 14, 4, 5, 7),
        (4, APP, "west", 20, 10, -3, None),
        (5, APP, "west", 18, -2, None, None),
        (6, "", "north", 7, None, None, None),
    ]
    assert to_sorted_rows(compute_startup_delays(lines_df.union(lines_df))) == [
        (
            make_container_id(container_no),
            app,
            host,
            START_TIME + timedelta(seconds=launch_offset),
            *delays,
        )
        for container_no, app, host, launch_offset, *delays in expected
    ]


def test_node_failure_stats_distinguish_faulty_host_from_failing_app(spark):
    files = {
        "/a-stray.log": [make_launch_message(2, "elsewhere")],
        log_path(1, 1): [
            make_launch_message(2, "bad"),
            make_launch_message(3, "good"),
            make_launch_message(2, "later"),
        ],
        log_path(1, 2): [
            make_task_message("Running", 0),
            make_task_message("Exception in", 0),
            make_task_message("Running", 1),
        ],
        log_path(1, 3): [
            make_task_message("Finished", 0),
            make_task_message("Exception in", 2),
            make_task_message("Finished", 2),
        ],
        log_path(1, 4): [make_task_message("Exception in", 3)],
        f"/rolled/{make_container_id(2)}.log": [make_task_message("Exception in", 4)],
        log_path(2, 1): [make_launch_message(2, "good", app=2)],
        log_path(2, 2): [
            make_task_message("Exception in", task_id) for task_id in range(3)
        ],
        log_path(3, 1): [make_launch_message(2, "Good", app=3)],
        log_path(3, 2): [make_task_message("Finished", 0)],
    }
    lines_df = make_lines_df(spark, files)
    assert to_sorted_rows(failure_prone_nodes(lines_df.union(lines_df))) == [
        ("Good", 1, 0, 0, 1, 0.0, None),
        ("bad", 2, 1, 1, 1, 1.0, 2.0),
        ("good", 5, 3, 0, 2, 4.0, 0.75),
    ]
