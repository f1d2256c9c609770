"""Test the levels, usage and trips jobs on a file system only the Hadoop client can access."""

import uuid

import pytest

from tallyard.jobs import daily_trips, levels, usage
from tallyard.session import default_settings
from tests.builders import (
    TRIPS_SCHEMA,
    make_log_line,
    make_df,
    log_path,
    read_output_text,
    make_trip,
    write_log_files,
)
from tests.running import run_command


@pytest.fixture
def remote(spark, tmp_path):
    """Yield a ViewFS URI backed by the test's temporary directory."""
    mount_table = uuid.uuid4().hex
    hidden_path = log_path(1).replace("/container", "/_container")
    write_log_files(
        tmp_path,
        {
            log_path(1): [make_log_line(0, "a: b")],
            hidden_path: [make_log_line(9, "a: b", "WARN")],
        },
    )
    with default_settings(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./data": tmp_path.as_uri()}
    ):
        yield f"viewfs://{mount_table}/data"


def test_levels_job(remote, tmp_path):
    assert (
        run_command("levels", "--input", f"{remote}/logs", "--output", f"{remote}/out")
        == 0
    )
    assert (
        read_output_text(tmp_path / "out" / levels.COUNTS_FILE)
        == "log_level,count\nINFO,1\nWARN,1\n"
    )


def test_usage_job_runs_and_resumes(remote, tmp_path):
    assert (
        run_command("usage", "--input", f"{remote}/logs", "--output", f"{remote}/out")
        == 0
    )
    assert run_command("usage", "--resume", "--output", f"{remote}/out") == 0
    assert read_output_text(tmp_path / "out" / usage.TIMELINE_FILE).endswith(
        "09:00:00,2024-03-01 09:00:09\n"
    )


def test_trips_job(spark, remote, tmp_path):
    trips_df = make_df(
        spark, [make_trip("2021-03", "2021-03-04 05:06:07")], TRIPS_SCHEMA
    )
    trips_df.write.parquet(f"{remote}/trips-2021-03.parquet")
    path_args = [
        "--input",
        f"{remote}/trips-{{month}}.parquet",
        "--output",
        f"{remote}/out",
    ]
    assert run_command("trips", *path_args, "--year", 2021, "--months", 3) == 0
    assert "\n2021,3,4,1," in read_output_text(
        tmp_path / "out" / daily_trips.DAILY_METRICS_FILE
    )
