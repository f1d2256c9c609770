import os
from pathlib import Path

import pytest

from tallyard.session import build_session
from tests import awkward_tables

# These events contain full query plans and would make up most of the event log.
UNLOGGED_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone far from UTC to expose time-zone-dependent results."""
    session = build_session(
        "local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables plus edge-case rows."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(output_dir, data_root / "sf0.001")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    """Return a directory containing an empty version of every table."""
    output_dir = tmp_path_factory.mktemp("empty")
    awkward_tables.write_empty_tables(output_dir, data_root / "sf0.001")
    return str(output_dir)
