"""Daily trips job: write a year's daily metrics to CSV and print a preview and summary."""

import logging
from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard import filesystem
from tallyard.analyses.reports import build_trip_report
from tallyard.analyses.trips import compute_daily_metrics, latest_first_order
from tallyard.errors import MissingInputError
from tallyard.functions.numbers import total
from tallyard.scratch import checkpoint
from tallyard.session import run_concurrently
from tallyard.sinks.files import (
    SUCCESS_MARKER,
    sort_into_single_partition,
    write_csv,
    write_table,
)

DAILY_METRICS_FILE = "daily_metrics.csv"
STAGING_DIR = "staged_months"
PREVIEW_DAYS = 20

logger = logging.getLogger(__name__)


def run(trips: DataFrame, year: int, output_dir: str) -> DataFrame:
    """Write daily metrics in descending date order, print a report and return the metrics."""
    daily_df = sort_into_single_partition(
        checkpoint(compute_daily_metrics(trips, year)), *latest_first_order()
    )
    write_csv(daily_df, output_dir, DAILY_METRICS_FILE)

    rows_in_year, num_days = daily_df.agg(total("num_trips"), F.count("*")).first()
    print(
        f"Read {trips.count():,} rows; {rows_in_year:,} of them fall on {num_days} days of {year}."
    )
    daily_df.show(PREVIEW_DAYS)
    for line in build_trip_report(daily_df).collect():
        print(line.text)
    return daily_df


def run_months(
    trips: DataFrame, months: Iterable[str], year: int, output_dir: str
) -> DataFrame:
    """Stage the requested months (``yyyy-MM``) in ``output_dir`` and run the job on only those."""
    return run(
        stage_months(trips, months, filesystem.join(output_dir, STAGING_DIR)),
        year,
        output_dir,
    )


def stage_months(
    trips: DataFrame, months: Iterable[str], staging_dir: str
) -> DataFrame:
    """Write each requested month to its own Parquet directory and return the staged trips.

    Each month is committed independently, and months that already have a success marker are not
    rewritten. Months with no rows are skipped with a warning.
    """
    spark = trips.sparkSession
    requested_months = {
        datetime.strptime(month, "%Y-%m").strftime("%Y-%m") for month in months
    }

    def is_staged(month: str) -> bool:
        return filesystem.exists(
            spark, filesystem.join(staging_dir, month, SUCCESS_MARKER)
        )

    def stage_month(month: str) -> None:
        write_table(trips.filter(F.col("file_month") == month), staging_dir, month)

    staged_months = set(filter(is_staged, requested_months))
    if staged_months:
        logger.info("Already staged: %s", ", ".join(sorted(staged_months)))
    pending_df = trips.filter(
        F.col("file_month").isin(sorted(requested_months - staged_months))
    )
    pending_months = {
        row.file_month for row in pending_df.select("file_month").distinct().collect()
    }
    for month in sorted(requested_months - staged_months - pending_months):
        logger.warning("Month %s is not available and is skipped.", month)
    if not staged_months and not pending_months:
        raise MissingInputError(
            f"None of the chosen months is available: {sorted(requested_months)}"
        )

    run_concurrently(
        spark, *(partial(stage_month, month) for month in sorted(pending_months))
    )
    paths = [
        filesystem.join(staging_dir, month)
        for month in sorted(staged_months | pending_months)
    ]
    return spark.read.schema(trips.schema).parquet(*paths)
