"""Daily metrics and data quality checks for taxi trips.

Trips have no id, so rows are not deduplicated. Each trip is assigned to its recorded pickup date,
regardless of which monthly file it came from. NaN and infinite measures are treated as null;
negative values are refunds and are kept.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import any_of
from tallyard.functions.numbers import finite_or_null, safe_divide, total
from tallyard.functions.times import date_parts, in_year
from tallyard.operators.quantiles import percentile, with_ranks
from tallyard.operators.ranking import top_n
from tallyard.sources.trips import MEASURE_COLUMNS, PICKUP_COLUMN

DAY_KEY = ("dt_year", "dt_month", "dt_day")
DAILY_SCHEMA = (
    "dt_year int, dt_month int, dt_day int, num_trips long, mean_trip_distance double,"
    " max_mta_tax double, q95_fare_amount double, min_tip_amount double, mean_passenger_count long"
)


def compute_daily_metrics(trips: DataFrame, year: int) -> DataFrame:
    """Compute trip count, distance, tax, fare, tip and passenger metrics per pickup day of ``year``.

    ``q95_fare_amount`` is exact: the fare at ascending rank ceil(0.95 n) among the day's n fares.
    Fares have low cardinality, so pre-aggregating by fare keeps the shuffle small and outperforms
    a quantile sketch. The mean passenger count is rounded up.
    """
    distance = _finite_measure("trip_distance")
    passenger_count = _finite_measure("passenger_count")
    metrics_by_fare = (
        trips.filter(in_year(PICKUP_COLUMN, year))
        .groupBy(
            F.to_date(PICKUP_COLUMN).alias("day"),
            _finite_measure("fare_amount").alias("fare"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.sum(distance).alias("miles"),
            F.count(distance).alias("with_miles"),
            F.max(_finite_measure("mta_tax")).alias("tax"),
            F.min(_finite_measure("tip_amount")).alias("tip"),
            F.sum(passenger_count).alias("riders"),
            F.count(passenger_count).alias("with_riders"),
        )
        .withColumn(
            "count", F.when(F.col("fare").isNotNull(), F.col("trips")).otherwise(0)
        )
    )
    mean_passenger_count = F.try_divide(F.sum("riders"), F.sum("with_riders"))
    return (
        with_ranks(metrics_by_fare, ["day"], "fare", block_width=1.0)
        .groupBy(*date_parts("day"))
        .agg(
            F.sum("trips").alias("num_trips"),
            F.try_divide(F.sum("miles"), F.sum("with_miles")).alias(
                "mean_trip_distance"
            ),
            F.max("tax").alias("max_mta_tax"),
            percentile("fare", 95).alias("q95_fare_amount"),
            F.min("tip").alias("min_tip_amount"),
            F.ceil(mean_passenger_count).alias("mean_passenger_count"),
        )
    )


def compute_approx_daily_metrics(
    trips: DataFrame, year: int, accuracy: int = 20_000
) -> DataFrame:
    """Approximate :func:`compute_daily_metrics` in one bounded-state aggregation for streaming.

    ``q95_fare_amount`` is one of the day's actual fares, with a relative rank error of at most
    ``1 / accuracy``.
    """
    return (
        trips.filter(in_year(PICKUP_COLUMN, year))
        .groupBy(*date_parts(PICKUP_COLUMN))
        .agg(
            F.count("*").alias("num_trips"),
            F.avg(_finite_measure("trip_distance")).alias("mean_trip_distance"),
            F.max(_finite_measure("mta_tax")).alias("max_mta_tax"),
            F.percentile_approx(_finite_measure("fare_amount"), 0.95, accuracy).alias(
                "q95_fare_amount"
            ),
            F.min(_finite_measure("tip_amount")).alias("min_tip_amount"),
            F.ceil(F.avg(_finite_measure("passenger_count"))).alias(
                "mean_passenger_count"
            ),
        )
    )


def latest_first_order() -> list[Column]:
    """Return the expressions that sort daily metrics by date, descending."""
    return [F.desc(column) for column in DAY_KEY]


def get_latest_days(daily_metrics: DataFrame, num_days: int = 20) -> DataFrame:
    """Return the metrics for the latest ``num_days`` days, with ``rank`` 1 for the most recent."""
    return top_n(daily_metrics, num_days, *latest_first_order())


def summarize_trips(trips: DataFrame, year: int) -> DataFrame:
    """Return one row with the input row count and ``year``'s day count, date range and trip stats."""
    day = F.when(in_year(PICKUP_COLUMN, year), F.to_date(PICKUP_COLUMN)).alias("day")
    trips_in_year = total(F.when(F.col("day").isNotNull(), F.col("count")))
    return (
        trips.groupBy(day)
        .count()
        .agg(
            total("count").alias("rows_read"),
            F.count("day").alias("num_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            trips_in_year.alias("total_trips"),
            safe_divide(trips_in_year, F.count("day")).alias("avg_daily_trips"),
        )
    )


def compute_daily_trend(trips: DataFrame, year: int) -> DataFrame:
    """Compute daily trip counts, a 7-day moving average and week-over-week change for ``year``.

    Days without trips count as 0. Window functions run on one year of daily rows, not on raw trips.
    """
    all_dates = F.sequence(F.lit(date(year, 1, 1)), F.lit(date(year, 12, 31)))
    calendar = trips.sparkSession.tvf.explode(all_dates).toDF("day")
    daily_counts = (
        trips.filter(in_year(PICKUP_COLUMN, year))
        .groupBy(F.to_date(PICKUP_COLUMN).alias("day"))
        .agg(F.count("*").alias("num_trips"))
    )
    date_window = Window.partitionBy(F.year("day")).orderBy("day")
    prev_week_trips = F.lag("num_trips", 7).over(date_window)
    return (
        calendar.join(daily_counts, "day", "left")
        .fillna(0)
        .select(
            "day",
            "num_trips",
            F.avg("num_trips").over(date_window.rowsBetween(-6, 0)).alias("mean_7d"),
            F.try_divide(F.col("num_trips") - prev_week_trips, prev_week_trips).alias(
                "week_change"
            ),
        )
    )


def profile_files(trips: DataFrame) -> DataFrame:
    """Compute row, null and negative counts and the min and max per monthly file and measure."""

    def profile_measure(measure: str) -> Column:
        value = _finite_measure(measure)
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("num_rows"),
            F.count_if(value.isNull()).alias("num_null"),
            F.count_if(value < 0).alias("num_negative"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    profiles = trips.groupBy("file_month").agg(
        F.array(*map(profile_measure, MEASURE_COLUMNS)).alias("measures")
    )
    return profiles.select("file_month", F.inline("measures"))


def compute_version_totals(versioned_trips: DataFrame) -> DataFrame:
    """Aggregate the columns that changed between schema versions, per source and monthly file."""
    return versioned_trips.groupBy("source", "file_month").agg(
        F.count("*").alias("num_trips"),
        F.sum(finite_or_null("passenger_count")).alias("passengers"),
        F.sum(finite_or_null("airport_fee")).alias("airport_fees"),
        F.count_if(F.col("store_and_fwd_flag") == "Y").alias("num_forwarded"),
    )


def validation_status(year: int) -> Column:
    """Return the first validation check that a trip record fails, or ``ok``."""
    measure_values = [_finite_measure(measure) for measure in MEASURE_COLUMNS]
    pickup_month = F.substring(
        F.to_date(PICKUP_COLUMN).cast("string"), 1, len("yyyy-MM")
    )
    return (
        F.when(F.col(PICKUP_COLUMN).isNull(), "no_pickup")
        .when(~in_year(PICKUP_COLUMN, year), "wrong_year")
        .when(pickup_month != F.col("file_month"), "wrong_month")
        .when(any_of(value < 0 for value in measure_values), "negative_measure")
        .when(any_of(value.isNull() for value in measure_values), "missing_measure")
        .otherwise("ok")
    )


def _finite_measure(measure: str) -> Column:
    return finite_or_null(F.col(measure).cast("double"))
