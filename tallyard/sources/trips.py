"""Readers for monthly taxi trip Parquet files."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard import filesystem
from tallyard.errors import MissingInputError
from tallyard.sources.files import read_parquet, require_locations

PICKUP_COLUMN = "tpep_pickup_datetime"
MEASURE_COLUMNS = (
    "trip_distance",
    "mta_tax",
    "fare_amount",
    "tip_amount",
    "passenger_count",
)

# All columns across schema versions, each with a type wide enough for every version.
TRIP_COLUMNS = {
    "file_month": "string",
    "vendor_id": "long",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "rate_code": "double",
    "store_and_fwd_flag": "string",
    "pu_location_id": "long",
    "do_location_id": "long",
    "payment_type": "long",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "congestion_surcharge": "double",
    "total_amount": "double",
    "airport_fee": "double",
}
TRIPS_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in TRIP_COLUMNS.items())


def read_trips(spark: SparkSession, *locations: str) -> DataFrame:
    """Read trip files that share a schema version into one DataFrame, keeping their columns.

    If ``file_month`` is missing, it is derived from the last ``yyyy-MM`` in the file path, or set
    to ``''`` if the path has none.
    """
    trips = read_parquet(spark, *locations, needs=(PICKUP_COLUMN, *MEASURE_COLUMNS))
    if "file_month" in trips.columns:
        return trips
    month = F.regexp_extract("_metadata.file_path", r".*(?<!\d)(\d{4}-\d{2})[./]", 1)
    return trips.select(month.alias("file_month"), "*")


def conform_to_schema(trips: DataFrame) -> DataFrame:
    """Cast trips of any schema version to ``TRIP_COLUMNS``, matching names case-insensitively.

    Missing columns are filled with nulls. Extra columns are kept at the end.
    """
    input_columns = {name.lower() for name in trips.columns}
    conformed_columns = [
        (F.col(name) if name in input_columns else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in TRIP_COLUMNS.items()
    ]
    extra_columns = [name for name in trips.columns if name.lower() not in TRIP_COLUMNS]
    return trips.select(*conformed_columns, *extra_columns)


def read_trip_sources(spark: SparkSession, sources: Mapping[str, str]) -> DataFrame:
    """Read and union named sources with differing schemas, adding each name as ``source``."""
    source_dfs = [
        conform_to_schema(read_trips(spark, location)).withColumn("source", F.lit(name))
        for name, location in sources.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    )


def read_mixed_trips(spark: SparkSession, pattern: str) -> DataFrame:
    """Read each monthly file matching ``pattern`` with its own schema and union the results."""
    require_locations(spark, pattern)
    return read_trip_sources(
        spark, {path: path for path in filesystem.glob(spark, pattern)}
    )


def read_months(
    spark: SparkSession, path_template: str, months: Iterable[str]
) -> DataFrame:
    """Read the given ``yyyy-MM`` months from a path template such as ``trips/{month}.parquet``.

    Each month is read with its own schema. Missing months are skipped, but at least one must exist.
    """
    locations = {month: path_template.replace("{month}", month) for month in months}
    existing_paths = {
        month: path
        for month, path in locations.items()
        if filesystem.any_match(spark, path)
    }
    if not existing_paths:
        raise MissingInputError(f"No input found at {', '.join(locations.values())}")
    return (
        read_trip_sources(spark, existing_paths)
        .withColumn("file_month", F.col("source"))
        .drop("source")
    )
