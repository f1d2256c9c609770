"""Helpers for collecting shuffle metrics from the test session's Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Total shuffle records and bytes written, and the maximum records read by a single task."""

    records: int = 0
    size_bytes: int = 0
    largest_read: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Collect shuffle metrics for a ``with`` block. The metrics are populated when it exits."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    (event_log,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "[!.]*"
    )
    listener_bus.waitUntilEmpty()
    start_offset = event_log.stat().st_size
    metrics = ShuffleMetrics()
    yield metrics
    listener_bus.waitUntilEmpty()
    with event_log.open("rb") as events:
        events.seek(start_offset)
        for line in events:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and line.endswith(
                b"\n"
            ):
                if task_metrics := json.loads(line).get("Task Metrics"):
                    write_metrics = task_metrics["Shuffle Write Metrics"]
                    read_metrics = task_metrics["Shuffle Read Metrics"]
                    metrics.records += write_metrics["Shuffle Records Written"]
                    metrics.size_bytes += write_metrics["Shuffle Bytes Written"]
                    metrics.largest_read = max(
                        metrics.largest_read, read_metrics["Total Records Read"]
                    )


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the shuffle data files currently on disk for a local session."""
    local_dirs = spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }
