"""Edge-case test tables. All generated rows, including corrupted lines, are synthetic.

Values come from small ranges, so that ties, collisions and duplicates are common.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparison import TABLES

NAN, INFINITY = float("nan"), float("inf")
HOSTS = [
    "node-000.grid.example",
    "Node-000.grid.example",
    "spare-1",
    "no-memory",
    "unlisted",
]
INVALID_TIMESTAMPS = [
    "",
    " 24/03/01 10:00:00 ",
    "\ufeff24/03/01 10:00:00 ",
    "23/02/29 10:00:00 ",
    "24/13/01 10:00:00 ",
    "24/04/31 10:00:00 ",
    "24/03/01 24:00:00 ",
    "24/03/01 23:59:60 ",
    "24-03-01 10:00:00 ",
    "24/03/01T10:00:00 ",
    "24/3/1 10:00:00   ",
    "２４/03/01 10:00:00 ",
]
HEADERS = ["INFO a.B: "] * 5 + [
    "ERROR a.B: ",
    "ERROR c: WARN ",
    "WARN a.B: ERROR ERROR ",
    "DEBUG\t d : ",
    "FATAL e: ",
    "info f: ",
    "MISINFORMED WARN g: ",
    "",
]
FREE_TEXT = [
    "",
    " \t ",
    '  "quoted", and padded  ',
    "日志 🚧 ٣",
    "java.io.IOException: closed",
    "java.lang.OutOfMemoryError",
    "Caused by: a.b$C_9Error",
    "Caused by: x.TimeoutException: late",
    " Caused by: indented.Exception",
    "not.AnExceptional: case",
    "ends.InError\u2028",
    "\tat a.B.c(B.scala:1)",
    "pythonXPythonRunner: Times",
    "python\u2028PythonRunner: Times",
    "carriage\rreturn ERROR",
    "x" * 70_000 + " DEBUG far.Right: end",
]


def write(output_dir: Path, sample_dir: Path, seed: int = 7) -> None:
    """Write each sample table plus edge-case rows, in random order across several part files."""
    rng = random.Random(seed)
    paths = _generate_paths(rng)
    edge_case_rows = {
        "container_logs": _generate_log_lines(rng, paths),
        "log_files": _generate_file_listing(rng, paths),
        "worker_nodes": [
            {"host": "spare-1", "rack": None, "memory_mb": 0},
            {"host": "no-memory", "rack": "", "memory_mb": None},
        ],
        "taxi_trips": _trips(
            rng, ["2021-01", "2021-03", "2021-12", "2021-3", "", "a/b=c"], NAN
        ),
        "trip_reissues": _trips(rng, ["2021-03", "2022-01", ""], None),
    }
    for name in TABLES:
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        rows = sample.to_pylist() + edge_case_rows[name]
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], sample.schema)
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )


def write_empty_tables(output_dir: Path, sample_dir: Path) -> None:
    """Write an empty Parquet file with the schema of each sample table."""
    for name in TABLES:
        schema = pq.read_schema(sample_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")


def _random_application_id(rng: random.Random) -> str:
    cluster = rng.choice(["1700000000001", "1700000000001", "0900000000002", "7"])
    return f"{cluster}_{rng.choice(['0001', '1', '0002', '0005', '0009', '12345', '9' * 18])}"


def _random_container_id(rng: random.Random, app_id: str) -> str:
    return f"container_{app_id}_0{rng.randint(1, 2)}_{rng.choice(['000001', '000002', '1'])}"


def _generate_paths(rng: random.Random) -> list[str]:
    app_ids = [_random_application_id(rng) for _ in range(90)]
    standard_paths = [
        f"/logs/application_{app_id}/{_random_container_id(rng, app_id)}.log"
        for app_id in app_ids
    ]
    edge_case_paths = [
        "/logs/nowhere.log",
        "/logs/application_unknown/stray.log",
        "/logs/application_7_0001/stdout",
        "/logs/application_7_0001/Ünïcode name.LOG",
        f"/logs/application_7_{'1' * 25}/huge.log",
        "/orphans/container_7_0001_01_000002.log",
        "/logs/application_7_0002/container_7_0001_01_000002.log.1",
        "/logs/application_7_0005/application_7_0009/nested.log",
    ]
    return sorted(set(standard_paths)) + edge_case_paths


def _random_message(rng: random.Random, app_id: str) -> str:
    def number(limit: int = 4) -> str:
        return rng.choices(
            [str(rng.randrange(limit)), "007", "1234567890"], [30, 1, 1]
        )[0]

    def size() -> str:
        return f"{rng.choice(['0', '1.5', '12', '0.0'])} {rng.choice('B KB MB GB TB PB'.split())}"

    host = rng.choice(HOSTS)
    container_id = _random_container_id(rng, app_id)
    task = f"task {number(3)}.{number(2)} in stage {number(5)}.{number(2)} (TID {number(12)}"
    parents = ", ".join(number(8) for _ in range(rng.randrange(4)))
    offset = rng.choice([0, 0, 2**30 - 20, 10**14]) + rng.randrange(60)
    return rng.choice(
        [
            *[f"Executor: Running {task})", f"Executor: Finished {task})"] * 4,
            f"Executor: Exception in {task})",
            f"Starting {task}, {host}, {rng.choice(['ANY', 'NODE_LOCAL', 'near'])}, 9 bytes)",
            f"Will request {number()} executor containers,"
            f" each with {number()} cores and {number(9000)} MB memory",
            f"Container request (host: Any, capability: <memory:{number()}, vCores:{number(2)}>)",
            f"Launching container {container_id} for on host {host}",
            f"Completed container {container_id} on host: {host}"
            f" (state: COMPLETE, exit status: {rng.choice(['0', '-0', '-104', '143'])})",
            f"Final app status: {rng.choice(['FAILED', 'SUCCEEDED', 'KILLED', 'UNKNOWN', 'x'])},",
            f"Submitting stage {number(8)} with parents [{parents}]",
            f"Input split: s://h:9/{number(150)}:{offset}+{rng.choice([0, 5, 30, 2**31])}",
            f"Times: total = {number(200_000)}, boot = -{number()}, init = 1, finish = {number()}",
            f"MemoryStore started with capacity {size()}",
            f"Block {rng.choice(['rdd_1_2', 'broadcast_0', 'rddx'])} stored as bytes in memory"
            f" (estimated size {size()}, free {size()})",
            f"Found block rdd_{number(2)}_{number()} {rng.choice(['locally', 'remotely', 'late'])}",
            f"Partition rdd_{number(2)}_{number()} not found, computing it",
            f"Started reading broadcast variable {number()}",
            f"Reading broadcast variable {number()} took {number(50)} ms",
            f"Getting {number()} non-empty blocks out of {number(9)} blocks",
            f"Started {number()} remote fetches in {number(50)} ms",
            f"Thread 1 spilling in-memory map of {size()} to disk",
        ]
    )


def _generate_log_lines(rng: random.Random, paths: list[str]) -> list[dict]:
    rows = []
    for path in paths:
        app_id = path.partition("application_")[2].partition("/")[0]
        event_time = rng.choice(
            [datetime(2024, 2, 29, 23, 50), datetime(2024, 3, 14, 23, 0)]
        )
        event_time += timedelta(hours=rng.choice([0, 0, 30]))
        valid_timestamp_rate = rng.choice([0.0, 0.7, 0.9, 0.9, 1.0])
        line_no = rng.choice([0, 0, 0, -3, 65_500])
        for _ in range(rng.choice([1, 2, 40, 120])):
            line_no += rng.choices([1, 3, 200_000], [60, 4, 1])[0]
            event_time += timedelta(
                seconds=rng.choices([0, 1, 60, 61, -5, 1800], [9, 9, 2, 2, 2, 1])[0]
            )
            has_timestamp = rng.random() < valid_timestamp_rate
            prefix = (
                event_time.strftime("%y/%m/%d %H:%M:%S ")
                if has_timestamp
                else rng.choice(INVALID_TIMESTAMPS)
            )
            messages = [
                _random_message(rng, app_id)
                for _ in range(rng.choices([1, 2], [9, 1])[0])
            ]
            value = prefix + rng.choice(HEADERS) + " ".join(messages)
            variants = [value, value[: rng.randrange(60)], rng.choice(FREE_TEXT)]
            value = rng.choices(variants, [16, 1, 4])[0]
            row = {"file_path": path, "line_no": line_no, "value": value}
            rows += [row] * rng.choices([1, 2, 5], [12, 2, 1])[0]
    for index, timestamp in enumerate(
        ["00/02/29 00:00:00", "69/01/01 00:00:00", "99/12/31 23:59:59"]
    ):
        path = f"/logs/application_8_{index}/a.log"
        rows.append({"file_path": path, "line_no": 1, "value": timestamp})
    return rows


def _generate_file_listing(rng: random.Random, paths: list[str]) -> list[dict]:
    paths_without_lines = [
        f"/logs/application_9_{n}/empty.log" for n in (3, 4, 99_999, 100_001)
    ]
    return [
        {"file_path": path, "size_bytes": rng.choice([None, 0, 0, 18, 500])}
        for path in paths + paths_without_lines + ["/logs/application_8_0/a.log"]
        for _ in range(rng.randrange(3))
    ]


def _trips(
    rng: random.Random, months: list[str], invalid_passenger_count: float | None
) -> list[dict]:
    pickup_times = [
        None,
        datetime(2020, 12, 31, 23, 59, 59, 999_999),
        datetime(2021, 1, 1),
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 12, 30, 12),
        datetime(2021, 12, 31, 23, 59, 59, 999_999),
        datetime(2022, 1, 1),
    ]
    amounts = [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        -0.0,
        -2.675,
        0.125,
        0.135,
        1.0,
        52.5,
        1e6,
    ]
    return [
        {
            "file_month": rng.choice(months),
            "tpep_pickup_datetime": rng.choice(pickup_times),
            "passenger_count": rng.choice([None, invalid_passenger_count, -1, 0, 1, 2]),
            "store_and_fwd_flag": rng.choice([None, "Y", "y", "N"]),
            **{
                name: rng.choice(amounts)
                for name in (
                    "trip_distance",
                    "mta_tax",
                    "fare_amount",
                    "tip_amount",
                    "airport_fee",
                )
            },
        }
        for _ in range(150)
    ]
