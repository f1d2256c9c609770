"""Persisted trips and daily metrics, refreshed incrementally when monthly files are republished."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.analyses.trips import DAILY_SCHEMA, DAY_KEY, compute_daily_metrics
from tallyard.filesystem import join
from tallyard.functions.times import date_from_parts, in_year, on_days
from tallyard.sinks.stored_table import StoredTable
from tallyard.sources.files import require_locations
from tallyard.sources.trips import PICKUP_COLUMN, TRIPS_SCHEMA, conform_to_schema


class TripStore:
    """Stores one year of trips partitioned by ``file_month``, with metrics per pickup date."""

    def __init__(self, spark: SparkSession, folder: str, year: int):
        self._spark = spark
        self._year = year
        self._trips = join(folder, "trips")
        self._journal = join(folder, "touched_days")
        self._metrics = StoredTable(
            spark,
            join(folder, "daily_metrics"),
            f"{DAILY_SCHEMA}, refreshed boolean",
            DAY_KEY,
        )

    def trips(self) -> DataFrame:
        """Read the stored trips."""
        require_locations(self._spark, self._trips)
        # Empty partition values are read back as null. file_month is never null, so restore "".
        return (
            self._spark.read.schema(TRIPS_SCHEMA)
            .parquet(self._trips)
            .fillna({"file_month": ""})
        )

    def metrics(self) -> DataFrame:
        """Read the daily metrics. ``refreshed`` flags days affected by a republished file."""
        return self._metrics.read()

    def load(self, trips: DataFrame) -> None:
        """Run a full load from the originally published files, overwriting any existing data."""
        self._write_months(trips, overwrite="static")
        daily_df = compute_daily_metrics(self.trips(), self._year).withColumn(
            "refreshed", F.lit(False)
        )
        self._metrics.commit(
            self._metrics.next_version(), daily_df, replaces=self.metrics()
        )

    def replace_months(self, updates_df: DataFrame) -> None:
        """Overwrite or add each month partition in ``updates_df`` and refresh the affected days.

        Affected days are the pickup dates of both the replaced and the new rows, and may fall
        outside the month. They are journaled before any rows are deleted, so retrying an
        interrupted run still refreshes all of them.
        """
        version = self._metrics.next_version()
        affected_days = self._note_touched_days(updates_df, version)
        self._write_months(updates_df, overwrite="dynamic")
        daily_df = compute_daily_metrics(
            self.trips().filter(on_days(PICKUP_COLUMN, affected_days)), self._year
        )
        stale_df = (
            self.metrics()
            .withColumn("day", date_from_parts())
            .filter(on_days("day", affected_days))
        )
        self._metrics.commit(
            version, daily_df.withColumn("refreshed", F.lit(True)), replaces=stale_df
        )

    def _note_touched_days(self, updates_df: DataFrame, version: int) -> list[date]:
        """Append the affected days to this metrics version's journal and return all days in it."""
        months = [
            row.file_month
            for row in updates_df.select("file_month").distinct().collect()
        ]
        existing_df = self.trips().filter(F.col("file_month").isin(months))
        pickups = existing_df.select(PICKUP_COLUMN).union(
            conform_to_schema(updates_df).select(PICKUP_COLUMN)
        )
        days_df = pickups.filter(in_year(PICKUP_COLUMN, self._year)).select(
            F.to_date(PICKUP_COLUMN).alias("day")
        )
        journal_path = join(self._journal, str(version))
        days_df.distinct().write.mode("append").parquet(journal_path)
        journal_df = self._spark.read.schema(days_df.schema).parquet(journal_path)
        return sorted({row.day for row in journal_df.collect()})

    def _write_months(self, trips: DataFrame, overwrite: str) -> None:
        """Write month partitions, sorted by pickup time so refreshes can skip row groups."""
        (
            conform_to_schema(trips)
            .sortWithinPartitions("file_month", PICKUP_COLUMN)
            .write.partitionBy("file_month")
            .option("partitionOverwriteMode", overwrite)
            .mode("overwrite")
            .parquet(self._trips)
        )
