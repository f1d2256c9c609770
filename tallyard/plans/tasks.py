"""Task and stage query plans."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.analyses import stages, tasks, usage
from tallyard.jobs import exports
from tallyard.plans.sql_terms import (
    LOGS,
    PLACEMENTS,
    RUNS,
    STAGE_SUBMITS,
    TASK_EVENTS,
    TIMELINE,
)
from tallyard.scratch import new_scratch_folder
from tallyard.sources.tables import container_logs

_STAGE_SECONDS = """
stage_seconds AS (
    SELECT application_id, stage, date_diff('second', min(start_time), max(finish_time)) AS seconds
    FROM runs GROUP BY ALL
)"""


def _load_finished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.extract_finished_runs(container_logs(spark, data_dir))


def task_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one record per task run, with its start time, end time, duration and outcome."""
    output = output or new_scratch_folder(spark, "task-runs")
    return exports.save_task_runs(container_logs(spark, data_dir), output)


TASK_RUNS_SQL = f"""
WITH {LOGS}, {TASK_EVENTS},
marks AS (
    SELECT file_path, tid, application_id, arg_min(stage, place) AS stage,
        arg_min(task_index, place) AS task_index, arg_min(task_try, place) AS task_try,
        arg_min(ts, line_no) FILTER (kind = 'start') AS start_time,
        arg_min(ts, line_no) FILTER (kind = 'finish') AS finished,
        arg_min(ts, line_no) FILTER (kind = 'failure') AS failed
    FROM (
        SELECT *, (line_no, list_position(['start', 'finish', 'failure'], kind)) AS place
        FROM task_events WHERE ts IS NOT NULL
    ) GROUP BY ALL
)
SELECT * EXCLUDE (finished, failed), coalesce(finished, failed) AS end_time,
    CASE WHEN end_time >= start_time THEN date_diff('second', start_time, end_time) END
        AS duration_sec,
    CASE WHEN finished IS NOT NULL THEN 'finished' WHEN failed IS NOT NULL THEN 'failed'
        ELSE 'open' END AS outcome
FROM marks
"""


def app_task_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total, mean, median, p95 and maximum task duration per application."""
    return tasks.app_task_times(_load_finished_runs(spark, data_dir))


APP_TASK_TIMES_SQL = f"""
WITH {LOGS}, {RUNS}
SELECT application_id, count(*) AS num_runs, sum(duration_sec)::BIGINT AS total_sec,
    avg(duration_sec) AS mean_sec, median(duration_sec) AS median_sec,
    list(duration_sec ORDER BY duration_sec)[(95 * count(*) + 99) // 100] AS p95_sec,
    max(duration_sec) AS max_sec
FROM runs GROUP BY application_id
"""


def task_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tasks that failed, were retried or never finished, and whether they recovered."""
    return tasks.task_retries(container_logs(spark, data_dir))


TASK_RETRIES_SQL = f"""
WITH {LOGS}, {TASK_EVENTS},
tries AS (
    SELECT application_id, stage, stage_try, task_index, tid,
        CASE WHEN bool_or(kind = 'finish') THEN 'finished' WHEN bool_or(kind = 'failure')
            THEN 'failed' ELSE 'lost' END AS fate
    FROM task_events WHERE application_id <> '' GROUP BY ALL
)
SELECT application_id, stage, stage_try, task_index, count(*) AS num_tries,
    count(*) FILTER (fate = 'failed') AS num_failed, count(*) FILTER (fate = 'lost') AS num_lost,
    bool_or(fate = 'finished') AS recovered
FROM tries GROUP BY ALL HAVING num_tries > 1 OR num_failed + num_lost > 0
"""


def data_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize task counts and mean duration by cluster and data locality level."""
    return tasks.data_locality(container_logs(spark, data_dir))


DATA_LOCALITY_SQL = f"""
WITH {LOGS}, {RUNS}, {PLACEMENTS},
placed AS (
    SELECT cluster_id, application_id, tid, locality FROM placements WHERE application_id <> ''
    QUALIFY row_number() OVER (PARTITION BY application_id, tid ORDER BY file_path, line_no) = 1
)
SELECT cluster_id, locality, count(DISTINCT (application_id, tid)) AS num_tasks,
    num_tasks / sum(num_tasks) OVER (PARTITION BY cluster_id) AS share,
    count(duration_sec) AS num_runs, avg(duration_sec) AS mean_sec
FROM placed LEFT JOIN runs USING (cluster_id, application_id, tid) GROUP BY cluster_id, locality
"""


def stage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's start and end time, executor count and parallelism."""
    return stages.stage_timeline(_load_finished_runs(spark, data_dir))


STAGE_TIMELINE_SQL = f"""
WITH {LOGS}, {RUNS},
stages AS (
    SELECT application_id, stage, min(start_time) AS start_time, max(finish_time) AS end_time,
        count(*) AS num_runs, count(DISTINCT file_path) AS num_executors, sum(duration_sec) AS work
    FROM runs GROUP BY ALL
)
SELECT application_id, stage,
    row_number() OVER (PARTITION BY application_id ORDER BY start_time, stage)::INTEGER AS position,
    start_time, end_time, date_diff('second', start_time, end_time) AS wall_sec, num_runs,
    num_executors, work / nullif(wall_sec, 0) AS parallelism
FROM stages
"""


def stage_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect data skew by comparing each stage's maximum and median task duration."""
    return stages.stage_skew(_load_finished_runs(spark, data_dir))


STAGE_SKEW_SQL = f"""
WITH {LOGS}, {RUNS}
SELECT application_id, stage, count(*) AS num_runs, median(duration_sec) AS median_sec,
    max(duration_sec) AS max_sec, max_sec / nullif(median_sec, 0) AS skew_ratio,
    first(tid ORDER BY duration_sec DESC, tid) AS slowest_tid
FROM runs GROUP BY application_id, stage HAVING num_runs >= 2
"""


def straggler_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tasks that ran much longer than their stage's median task duration."""
    return stages.straggler_tasks(_load_finished_runs(spark, data_dir))


STRAGGLER_TASKS_SQL = f"""
WITH {LOGS}, {RUNS}
SELECT file_path, tid, application_id, stage, duration_sec,
    median(duration_sec) OVER (PARTITION BY application_id, stage) AS median_sec,
    duration_sec - median_sec AS excess_sec
FROM runs QUALIFY duration_sec >= 3 * median_sec AND excess_sec >= 10
"""


def app_bottleneck_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's longest stage and its idle time with no tasks running."""
    timeline_df = usage.build_app_timeline(container_logs(spark, data_dir))
    return stages.find_bottleneck_stages(
        _load_finished_runs(spark, data_dir), timeline_df
    )


APP_BOTTLENECK_STAGE_SQL = f"""
WITH {LOGS}, {TIMELINE}, {RUNS}, {_STAGE_SECONDS},
stretches AS (
    SELECT application_id, sum(sum(change)) OVER in_app AS running,
        date_diff('second', instant, lead(instant) OVER in_app) AS seconds
    FROM (
        SELECT application_id, start_time AS instant, 1 AS change FROM runs
        UNION ALL SELECT application_id, finish_time, -1 FROM runs
    )
    GROUP BY application_id, instant WINDOW in_app AS (PARTITION BY application_id ORDER BY instant)
),
busy AS (
    SELECT application_id, coalesce(sum(seconds) FILTER (running > 0), 0)::BIGINT AS busy_sec
    FROM stretches GROUP BY application_id
)
SELECT application_id, app_sec, stage, seconds AS stage_sec,
    seconds / greatest(app_sec, 1) AS stage_share, app_sec - busy_sec AS idle_sec
FROM stage_seconds JOIN timeline USING (application_id) JOIN busy USING (application_id)
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY seconds DESC, stage) = 1
"""


def stage_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse the stage DAG to compute each stage's depth and critical path duration."""
    return stages.compute_critical_paths(container_logs(spark, data_dir))


STAGE_CRITICAL_PATH_SQL = f"""
WITH RECURSIVE {LOGS}, {RUNS}, {STAGE_SUBMITS}, {_STAGE_SECONDS},
submitted AS MATERIALIZED (
    SELECT application_id, stage, parents::BIGINT[] AS parents, coalesce(seconds, 0) AS stage_sec
    FROM stage_submits LEFT JOIN stage_seconds USING (application_id, stage)
    WHERE application_id <> ''
),
links AS MATERIALIZED (
    SELECT DISTINCT * EXCLUDE (parents), unnest(parents) AS parent FROM submitted
),
chains(application_id, stage, stage_sec, depth, path_sec) AS (
    SELECT DISTINCT application_id, stage, stage_sec, 1, stage_sec FROM submitted
    UNION ALL
    SELECT links.application_id, links.stage, links.stage_sec, max(depth) + 1,
        max(path_sec) + links.stage_sec
    FROM chains JOIN links ON links.application_id = chains.application_id AND parent = chains.stage
    WHERE parent < links.stage GROUP BY links.application_id, links.stage, links.stage_sec
)
SELECT application_id, stage, stage_sec, max(depth) AS depth, max(path_sec) AS path_sec
FROM chains GROUP BY ALL
"""
