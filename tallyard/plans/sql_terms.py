"""Common table expressions (CTEs) shared by the SQL definitions of the named queries."""

# `log_rows` contains every input row with its parsed fields; `log_lines` deduplicates those rows.
LOGS = r"""
log_rows AS (
    SELECT file_path, line_no, value,
        CASE WHEN regexp_matches(value, '^\d\d/\d\d/\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime('20' || left(value, 17), '%Y/%m/%d %H:%M:%S') END AS ts,
        regexp_extract(value, 'INFO|WARN|ERROR|DEBUG') AS log_level,
        regexp_extract(value, '(INFO|WARN|ERROR|DEBUG)[\s\v]+([^:]+):', 2) AS component,
        regexp_replace(substr(value, 19), '[0-9]+', '#', 'g') AS template,
        regexp_extract(file_path, 'application_(\d+)_(\d+)', 1) AS cluster_id,
        regexp_extract(file_path, 'application_(\d+)_(\d+)', 0) AS application_id,
        regexp_extract(file_path, 'application_(\d+)_(\d+)', 2) AS app_number,
        regexp_extract(file_path, 'container_\d+_\d+_\d+_\d+') AS container_id
    FROM container_logs
),
log_lines AS (SELECT DISTINCT * FROM log_rows)"""

TIMELINE = """
timeline AS (
    SELECT cluster_id, application_id, app_number, min(ts) AS start_time, max(ts) AS end_time,
        date_diff('second', min(ts), max(ts)) AS app_sec
    FROM log_rows WHERE ts IS NOT NULL GROUP BY ALL
)"""

_UNSIGNED = r"(\d{1,9})"
_SIGNED = r"(-?\d{1,9})"
_END = r"(?:\D|$)"
_HOST = "([A-Za-z0-9.-]+)"
_CONTAINER = r"(container_\d+_\d+_\d+_\d+)"
_SIZE = r"(\d+(?:\.\d+)? [KMGT]?B)"
_TASK = rf"task {_UNSIGNED}\.{_UNSIGNED} in stage {_UNSIGNED}\.{_UNSIGNED} \(TID {_UNSIGNED}"
_TASK_FIELDS = "task_index task_try stage stage_try tid"
_CONVERSIONS = {
    "": "{0}::BIGINT",
    "text": "{0}",
    "size": "split_part({0}, ' ', 1)::DOUBLE"
    " * pow(1024, list_position(['B', 'KB', 'MB', 'GB', 'TB'], split_part({0}, ' ', 2)) - 1)",
}


def _build_message_cte(name: str, pattern: str, fields: str) -> str:
    """Build a CTE of the lines matching `pattern`, with one column per capture group.

    Each field is cast to BIGINT unless it has a `:text` or `:size` suffix.
    """
    columns = []
    for group_index, field in enumerate(fields.split(), start=1):
        column, _, field_type = field.partition(":")
        extract_expr = f"regexp_extract(value, '{pattern}', {group_index})"
        columns.append(
            f"try({_CONVERSIONS[field_type].format(extract_expr)}) AS {column}"
        )
    return f"""
{name} AS (
    SELECT *, {", ".join(columns)} FROM log_lines WHERE regexp_matches(value, '{pattern}')
)"""


REQUESTS = _build_message_cte(
    "requests",
    f"Will request {_UNSIGNED} executor containers, each with {_UNSIGNED} cores and {_UNSIGNED} MB memory",
    "executors cores memory_mb",
)
CONTAINER_ASKS = _build_message_cte(
    "container_asks",
    rf"Container request \(host: {_HOST}, capability: <memory:{_UNSIGNED}, vCores:{_UNSIGNED}>\)",
    "host:text memory_mb cores",
)
LAUNCHES = _build_message_cte(
    "launches",
    f"Launching container {_CONTAINER} for on host {_HOST}",
    "launched:text host:text",
)
EXITS = _build_message_cte(
    "exits",
    rf"Completed container {_CONTAINER} on host: {_HOST}"
    rf" \(state: COMPLETE, exit status: {_SIGNED}\)",
    "exited:text host:text status",
)
FINAL_STATUSES = _build_message_cte(
    "final_statuses", "Final app status: ([A-Z_]+),", "outcome:text"
)
STAGE_SUBMITS = _build_message_cte(
    "stage_submits",
    rf"Submitting stage {_UNSIGNED} with parents (\[(?:\d{{1,9}}(?:, \d{{1,9}})*)?\])",
    "stage parents:text",
)
PLACEMENTS = _build_message_cte(
    "placements",
    f"Starting {_TASK}, {_HOST}, ([A-Z_]+),",
    f"{_TASK_FIELDS} host:text locality:text",
)
SPLITS = _build_message_cte(
    "splits",
    rf"Input split: ([^ ]+):(\d{{1,15}})\+(\d{{1,15}}){_END}",
    "input_path:text first_byte num_bytes",
)
TIMINGS = _build_message_cte(
    "timings",
    f"Times: total = {_SIGNED}, boot = {_SIGNED}, init = {_SIGNED}, finish = {_SIGNED}{_END}",
    "total boot init finish",
)
CAPACITIES = _build_message_cte(
    "capacities", f"MemoryStore started with capacity {_SIZE}", "capacity:size"
)
STORED_BLOCKS = _build_message_cte(
    "stored_blocks",
    rf"Block ([^ ]+) stored as [^ ]+ in memory \(estimated size {_SIZE}, free {_SIZE}\)",
    "name:text size:size free:size",
)
CACHE_HITS = _build_message_cte(
    "cache_hits",
    f"Found block rdd_{_UNSIGNED}_{_UNSIGNED} (locally|remotely)",
    "rdd block found:text",
)
CACHE_MISSES = _build_message_cte(
    "cache_misses", f"rdd_{_UNSIGNED}_{_UNSIGNED} not found, computing it", "rdd block"
)
BROADCAST_STARTS = _build_message_cte(
    "broadcast_starts",
    f"Started reading broadcast variable {_UNSIGNED}{_END}",
    "variable",
)
BROADCAST_READS = _build_message_cte(
    "broadcast_reads",
    f"Reading broadcast variable {_UNSIGNED} took {_UNSIGNED} ms",
    "variable ms",
)
SHUFFLE_BLOCKS = _build_message_cte(
    "shuffle_blocks",
    f"Getting {_UNSIGNED} non-empty blocks out of {_UNSIGNED} blocks",
    "filled blocks",
)
SHUFFLE_FETCHES = _build_message_cte(
    "shuffle_fetches",
    f"Started {_UNSIGNED} remote fetches in {_UNSIGNED} ms",
    "fetches ms",
)
SPILLS = _build_message_cte(
    "spills", f"spilling in-memory map of {_SIZE} to disk", "size:size"
)
TASK_STARTS = _build_message_cte(
    "task_starts", rf"Executor: Running {_TASK}\)", _TASK_FIELDS
)
TASK_FINISHES = _build_message_cte(
    "task_finishes", rf"Executor: Finished {_TASK}\)", _TASK_FIELDS
)
TASK_FAILURES = _build_message_cte(
    "task_failures", rf"Executor: Exception in {_TASK}\)", _TASK_FIELDS
)

TASK_EVENTS = f"""{TASK_STARTS}, {TASK_FINISHES}, {TASK_FAILURES},
task_events AS (
    SELECT *, 'start' AS kind FROM task_starts
    UNION ALL SELECT *, 'finish' FROM task_finishes
    UNION ALL SELECT *, 'failure' FROM task_failures
)"""

# `started_runs` has every timestamped task start; `runs` requires a duration and an application ID.
RUNS = f"""{TASK_STARTS}, {TASK_FINISHES},
started_runs AS (
    SELECT *, CASE WHEN finish_time >= start_time
        THEN date_diff('second', start_time, finish_time) END AS duration_sec
    FROM (
        SELECT file_path, tid, cluster_id, application_id, container_id,
            arg_min(stage, line_no) AS stage, arg_min(ts, line_no) AS start_time
        FROM task_starts WHERE ts IS NOT NULL GROUP BY ALL
    ) LEFT JOIN (
        SELECT file_path, tid, arg_min(ts, line_no) AS finish_time
        FROM task_finishes WHERE ts IS NOT NULL GROUP BY ALL
    ) USING (file_path, tid)
),
runs AS (SELECT * FROM started_runs WHERE duration_sec IS NOT NULL AND application_id <> '')"""

CONFIGURATIONS = f"""{REQUESTS},
configurations AS (
    SELECT cluster_id, application_id, executors, cores, memory_mb
    FROM requests WHERE application_id <> ''
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY file_path, line_no) = 1
)"""


def build_trip_ctes(source: str = "taxi_trips") -> str:
    """Build the `trips` (`source` with non-finite values nulled) and `daily` (2021 metrics) CTEs."""
    return f"""
trips AS (
    SELECT file_month, tpep_pickup_datetime::DATE AS day,
        CASE WHEN isfinite(trip_distance) THEN trip_distance END AS trip_distance,
        CASE WHEN isfinite(mta_tax) THEN mta_tax END AS mta_tax,
        CASE WHEN isfinite(fare_amount) THEN fare_amount END AS fare_amount,
        CASE WHEN isfinite(tip_amount) THEN tip_amount END AS tip_amount,
        CASE WHEN isfinite(passenger_count) THEN passenger_count END AS passenger_count
    FROM {source}
),
daily AS (
    SELECT year(day)::INTEGER AS dt_year, month(day)::INTEGER AS dt_month,
        dayofmonth(day)::INTEGER AS dt_day, count(*) AS num_trips,
        avg(trip_distance) AS mean_trip_distance, max(mta_tax) AS max_mta_tax,
        list(fare_amount ORDER BY fare_amount NULLS LAST)[(95 * count(fare_amount) + 99) // 100]
            AS q95_fare_amount,
        min(tip_amount) AS min_tip_amount,
        ceil(avg(passenger_count))::BIGINT AS mean_passenger_count
    FROM trips WHERE year(day) = 2021 GROUP BY day
)"""


def round_half_even_sql(numerator: str, denominator: str) -> str:
    """Build a SQL expression that rounds a ratio of counts to the nearest integer, ties to even."""
    quotient = f"(({numerator}) // ({denominator}))"
    twice_remainder = f"2 * (({numerator}) % ({denominator}))"
    return f"({quotient} + ({twice_remainder} + {quotient} % 2 > ({denominator}))::INTEGER)::BIGINT"
