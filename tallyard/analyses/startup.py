"""Executor startup latency, from the container request to the first task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.parsing import (
    find_messages,
    in_containers,
    is_message,
    condense_logs,
    filter_timestamped_lines,
    with_application_id,
)
from tallyard.functions.messages import LAUNCH, REQUEST, TASK_START
from tallyard.functions.positions import first_line_value
from tallyard.functions.times import seconds_between
from tallyard.operators import line_order
from tallyard.operators.running import with_preceding
from tallyard.scratch import checkpoint


def compute_startup_delays(lines: DataFrame) -> DataFrame:
    """Return the first launch and three startup delays for each launched container.

    ``allocation_sec`` is measured from the nearest preceding request in the master's log to the
    launch, ``boot_sec`` from the launch to the earliest timestamp in the container's own logs, and
    ``first_task_sec`` from there to its earliest task start. A delay is null if either endpoint was
    never logged, and can be negative due to clock skew. Lines without a timestamp are ignored, and
    duplicates do not affect the result. The logs are scanned once.
    """
    condensed_logs = checkpoint(
        condense_logs(lines, REQUEST, LAUNCH, first_task_time=TASK_START)
    )
    container_times = (
        in_containers(condensed_logs)
        .groupBy("container_id")
        .agg(
            F.min("start_time").alias("boot_time"),
            F.min("first_task_time").alias("task_time"),
        )
    )
    return (
        with_application_id(_get_first_launches(condensed_logs))
        .join(container_times, "container_id", "left")
        .select(
            "container_id",
            "application_id",
            "host",
            "launch_time",
            seconds_between("request_time", "launch_time").alias("allocation_sec"),
            seconds_between("launch_time", "boot_time").alias("boot_sec"),
            seconds_between("boot_time", "task_time").alias("first_task_sec"),
        )
    )


def _get_first_launches(condensed_logs: DataFrame) -> DataFrame:
    """Return each container's first launch with the timestamp of the preceding request."""
    messages = filter_timestamped_lines(
        find_messages(condensed_logs, {REQUEST: ["executors"], LAUNCH: LAUNCH.fields})
    )
    is_request = F.col("is_request")
    # Requests sort after launches within a line, so a launch never matches a same-line request.
    messages_with_request = with_preceding(
        messages.drop("value").withColumn("is_request", is_message(REQUEST)),
        "request",
        F.max,
        F.when(is_request, F.struct("line_no", "timestamp")),
        by=["file_path"],
        block=F.floor(F.col("line_no") / line_order.BLOCK_LINES),
        order=["line_no", "is_request"],
    )
    launch = F.struct(
        "file_path",
        "host",
        F.col("timestamp").alias("launch_time"),
        F.col("request.timestamp").alias("request_time"),
    )
    return (
        messages_with_request.filter(~is_request)
        .groupBy("container_id")
        .agg(first_line_value(launch).alias("first"))
        .select("container_id", "first.*")
    )
