"""Readers for the tables in a data folder, each a Parquet file or folder ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyard import filesystem
from tallyard.sources.files import require_locations
from tallyard.sources.logs import LINES_SCHEMA, LISTING_SCHEMA
from tallyard.sources.trips import read_trips

NODES_SCHEMA = "host string, rack string, vcores int, memory_mb long"


def location(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return filesystem.join(data_dir, f"{table_name}.parquet")


def container_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered log lines. Rows with the same ``file_path`` and ``line_no`` are duplicates."""
    return _read_table(spark, location(data_dir, "container_logs"), LINES_SCHEMA)


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log store's file listings, with one row per file per listing."""
    return _read_table(spark, location(data_dir, "log_files"), LISTING_SCHEMA)


def worker_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the worker node inventory, with one row per ``host``."""
    return _read_table(spark, location(data_dir, "worker_nodes"), NODES_SCHEMA)


def taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly trip files as originally published."""
    return read_trips(spark, location(data_dir, "taxi_trips"))


def trip_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the republished monthly trip files, each a full snapshot of its month."""
    return read_trips(spark, location(data_dir, "trip_reissues"))


def _read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read only the columns in ``schema``, dropping any added by partition discovery."""
    require_locations(spark, path)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )
