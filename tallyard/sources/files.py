"""Parquet and CSV readers that raise clear errors for missing inputs and columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyard import filesystem
from tallyard.errors import MissingColumnError, MissingInputError
from tallyard.session import default_settings
from tallyard.sinks.files import CSV_DIALECT, SUCCESS_MARKER

# By default, Spark ignores new files whose timestamp is over a week older than the latest file's.
_STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
# Split a large backlog into micro-batches so that a restart does not reprocess all of it.
_DEFAULT_BATCH_SIZE = {"maxBytesPerTrigger": 128 * 1024**3}


def require_locations(spark: SparkSession, *locations: str) -> None:
    """Raise ``MissingInputError`` for the first location that matches no files or folders."""
    for location in locations:
        if not filesystem.any_match(spark, location):
            raise MissingInputError(f"No input found at {location}")


def open_files(
    spark: SparkSession, file_format: str, *locations: str, **options: str
) -> DataFrame:
    """Load files with ``spark.read``, tuned for glob patterns that match many folders."""
    locations = [str(location) for location in locations]
    # By default, Spark starts one file listing task per folder.
    num_listing_tasks = 4 * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            num_listing_tasks
        )
    }
    if any(glob_char in location for location in locations for glob_char in "*?[{"):
        # Otherwise Spark looks for streaming sink metadata at the glob path and logs a stack trace.
        settings["spark.sql.streaming.fileStreamSink.ignoreMetadata"] = "true"
    with default_settings(spark, settings):
        return spark.read.load(locations, file_format, **options)


def read_parquet(
    spark: SparkSession, *locations: str, needs: Sequence[str] = ()
) -> DataFrame:
    """Read files, folders and globs into one DataFrame, requiring the columns in ``needs``."""
    require_locations(spark, *locations)
    df = open_files(spark, "parquet", *locations)
    missing_cols = [name for name in needs if name not in df.columns]
    if missing_cols:
        locations_str = ", ".join(map(str, locations))
        raise MissingColumnError(
            f"{locations_str} has no column {', '.join(missing_cols)}"
        )
    return df


def read_csv(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read saved CSV output without schema inference, so IDs keep their leading zeros.

    Empty string fields are read as ``''``, not null. A header mismatch, a malformed row or a
    folder without a ``_SUCCESS`` marker raises an error.
    """
    require_locations(spark, location)
    if not filesystem.is_file(spark, location):
        require_locations(spark, filesystem.join(location, SUCCESS_MARKER))
    df = spark.read.options(**CSV_DIALECT).csv(
        str(location), schema=schema, enforceSchema=False, mode="FAILFAST"
    )
    return df.fillna("")


def stream_parquet(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or below ``location``, including those that arrive later."""
    require_locations(spark, location)
    location = str(location)
    if filesystem.is_file(spark, location):
        # The streaming file source requires a folder or glob, so convert the file path to a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    limits = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else _DEFAULT_BATCH_SIZE
    )
    return (
        spark.readStream.schema(schema)
        .options(**_STREAM_OPTIONS, **limits)
        .parquet(location)
    )
