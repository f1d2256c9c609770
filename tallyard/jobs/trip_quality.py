"""Data quality checks for monthly trip files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.analyses.trips import profile_files, validation_status
from tallyard.operators.ranking import share_of_group
from tallyard.session import run_concurrently
from tallyard.sinks.files import write_table
from tallyard.sources.trips import read_trips

ACCEPTED_TABLE = "accepted"
QUARANTINE_TABLE = "quarantine"
PREVIEW_ROWS = 5


def profile(spark: SparkSession, pattern: str) -> DataFrame:
    """Print the schema and a preview of the matching files; return a profile of their measures."""
    trips = read_trips(spark, pattern)
    trips.printSchema()
    trips.show(PREVIEW_ROWS, truncate=False)
    return profile_files(trips)


def validate_trips(trips: DataFrame, year: int, output_dir: str) -> DataFrame:
    """Write valid trips to the accepted table and quarantine the rest with their ``verdict``.

    Returns row counts by monthly file and validation status, with each count's share of the file.
    Counts are computed from the written tables.
    """
    validated_df = trips.withColumn("verdict", validation_status(year))
    is_valid = F.col("verdict") == "ok"
    accepted_df, quarantined_df = run_concurrently(
        trips.sparkSession,
        lambda: write_table(
            validated_df.filter(is_valid).drop("verdict"), output_dir, ACCEPTED_TABLE
        ),
        lambda: write_table(
            validated_df.filter(~is_valid), output_dir, QUARANTINE_TABLE
        ),
    )
    return (
        quarantined_df.unionByName(accepted_df.withColumn("verdict", F.lit("ok")))
        .groupBy("file_month", "verdict")
        .agg(F.count("*").alias("num_rows"))
        .withColumn("share", share_of_group("num_rows", ["file_month"]))
    )
