"""Helpers for building small test inputs and inspecting outputs."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.sources.logs import LINES_SCHEMA

START_TIME = datetime(2024, 3, 1, 9)
TRIPS_SCHEMA = (
    "file_month string, tpep_pickup_datetime timestamp_ntz, trip_distance double, mta_tax double,"
    " fare_amount double, tip_amount double, passenger_count double"
)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples. Naive datetimes are interpreted as UTC."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def log_path(app: int = 1, container: int = 2, cluster: int = 1) -> str:
    """Return the path of a container's log file."""
    app_id = f"{1_700_000_000_000 + cluster}_{app:04d}"
    return f"/logs/application_{app_id}/container_{app_id}_01_{container:06d}.log"


def make_log_line(offset_seconds: int, text: str, level: str = "INFO") -> str:
    """Return a well-formed log line timestamped ``offset_seconds`` after :data:`START_TIME`."""
    return f"{START_TIME + timedelta(seconds=offset_seconds):%y/%m/%d %H:%M:%S} {level} {text}"


def make_lines_df(
    spark: SparkSession, lines_by_path: dict[str, list[str]]
) -> DataFrame:
    """Create a DataFrame of log lines, numbered from 1 within each file."""
    rows = [
        (path, *line)
        for path, lines in lines_by_path.items()
        for line in enumerate(lines, start=1)
    ]
    return make_df(spark, rows, LINES_SCHEMA)


def write_log_files(root: Path, lines_by_path: dict[str, list[str]]) -> str:
    """Write text log files under ``root`` and return the root directory of the log store."""
    for path, lines in lines_by_path.items():
        file = root / path.lstrip("/")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(root / "logs")


def make_trip(month: str, pickup_time: str | None, fare: float | None = 10.0) -> tuple:
    """Return a trip row matching :data:`TRIPS_SCHEMA`."""
    return (
        month,
        pickup_time and datetime.fromisoformat(pickup_time),
        1.0,
        0.5,
        fare,
        0.0,
        1.0,
    )


def read_output_text(output_dir: str | Path) -> str:
    """Read and concatenate the part files in ``output_dir`` in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(output_dir).glob("part-*"))
    )


def list_data_files(data_dir: Path) -> set[Path]:
    """List data files recursively. Spark gives rewritten files new names."""
    return set(data_dir.rglob("part-*"))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text, or the final executed plan if ``df`` was collected."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), mode).partition("\n+- == Initial Plan ==")[
        0
    ]
