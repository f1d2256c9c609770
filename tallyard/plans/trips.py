"""Query plans for daily trip metrics and maintenance of the monthly trip files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyard.analyses import reports, trips
from tallyard.jobs import daily_trips, trip_quality
from tallyard.jobs.trip_store import TripStore
from tallyard.plans.sql_terms import round_half_even_sql, build_trip_ctes
from tallyard.scratch import new_scratch_folder
from tallyard.sources.tables import location, taxi_trips, trip_reissues
from tallyard.sources.trips import read_trip_sources

YEAR = 2021
FIRST_HALF = tuple(f"{YEAR}-{month:02d}" for month in range(1, 7))


def daily_trip_metrics(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Aggregate trip count, distance, tax, fare, tip and passenger metrics by pickup date."""
    return trips.compute_daily_metrics(taxi_trips(spark, data_dir), year)


DAILY_TRIP_METRICS_SQL = f"WITH {build_trip_ctes()} SELECT * FROM daily"


def daily_trip_job(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = YEAR
) -> DataFrame:
    """Run the trip job: save the daily metrics as CSV, and print a preview and a summary."""
    return daily_trips.run(
        taxi_trips(spark, data_dir), year, output or new_scratch_folder(spark, "trips")
    )


DAILY_TRIP_JOB_SQL = DAILY_TRIP_METRICS_SQL


def daily_trip_job_chosen_months(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = YEAR,
    months: Sequence[str] = FIRST_HALF,
) -> DataFrame:
    """Run the trip job on selected monthly files. Staged files are not restaged on restart."""
    output = output or new_scratch_folder(spark, "trips")
    return daily_trips.run_months(taxi_trips(spark, data_dir), months, year, output)


DAILY_TRIP_JOB_CHOSEN_MONTHS_SQL = f"""
WITH chosen AS (FROM taxi_trips WHERE file_month IN {FIRST_HALF}), {build_trip_ctes("chosen")}
SELECT * FROM daily
"""


def latest_trip_days(
    spark: SparkSession, data_dir: str, year: int = YEAR, size: int = 20
) -> DataFrame:
    """Return the daily metrics for the latest ``size`` days."""
    return trips.get_latest_days(daily_trip_metrics(spark, data_dir, year), size)


LATEST_TRIP_DAYS_SQL = f"""
WITH {build_trip_ctes()}
SELECT row_number() OVER (ORDER BY dt_month DESC, dt_day DESC)::INTEGER AS rank, *
FROM daily ORDER BY rank LIMIT 20
"""


def daily_trip_overview(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return the input row count and the year's day count, date range, total and mean daily trips."""
    return trips.summarize_trips(taxi_trips(spark, data_dir), year)


DAILY_TRIP_OVERVIEW_SQL = f"""
WITH {build_trip_ctes()}
SELECT (SELECT count(*) FROM trips) AS rows_read, count(DISTINCT day) AS num_days,
    min(day) AS first_day, max(day) AS last_day, count(*) AS total_trips,
    total_trips / greatest(num_days, 1) AS avg_daily_trips
FROM trips WHERE year(day) = 2021
"""


def daily_trip_digest(
    spark: SparkSession, data_dir: str, year: int = YEAR, latest: int = 5
) -> DataFrame:
    """Build a text report of the year's totals and the metrics for its last ``latest`` days."""
    return reports.build_trip_report(daily_trip_metrics(spark, data_dir, year), latest)


def _format_two_decimals_sql(column: str) -> str:
    cents = round_half_even_sql(f"round(abs({column}) * 1e9)::BIGINT", "10000000")
    return f"coalesce(printf('%.2f', sign({column}) * {cents} / 100), 'nan')"


DAILY_TRIP_DIGEST_SQL = f"""
SELECT unnest([1, 2, 3, 4, 5]) AS line_no, unnest([
    printf('Total rows processed: %,d', total_trips),
    'Days with data: ' || num_days,
    'Date range: ' || strftime(first_day, '%m/%d/%Y') || ' to ' || strftime(last_day, '%m/%d/%Y'),
    printf('Total trips: %,d', total_trips),
    'Average daily trips: ' || {round_half_even_sql("total_trips", "num_days")}
]) AS text
FROM ({DAILY_TRIP_OVERVIEW_SQL}) WHERE num_days > 0
UNION ALL
SELECT 8 * rank - 3 + unnest([1, 2, 3, 4, 5, 6, 7, 8]), unnest([
    printf('Year: %d, Month: %02d, Day: %02d', dt_year, dt_month, dt_day),
    printf('  Trips: %,d', num_trips),
    '  Avg Distance: ' || {_format_two_decimals_sql("mean_trip_distance")} || ' miles',
    '  Max MTA Tax: $' || {_format_two_decimals_sql("max_mta_tax")},
    '  95th Percentile Fare: $' || {_format_two_decimals_sql("q95_fare_amount")},
    '  Min Tip: $' || {_format_two_decimals_sql("min_tip_amount")},
    '  Avg Passengers: ' || coalesce(mean_passenger_count::VARCHAR, 'nan'),
    repeat('-', 40)
])
FROM ({LATEST_TRIP_DAYS_SQL}) WHERE rank <= 5
"""


def trip_daily_trend(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Compute daily trip counts with a 7-day moving average and week-over-week change."""
    return trips.compute_daily_trend(taxi_trips(spark, data_dir), year)


TRIP_DAILY_TREND_SQL = f"""
WITH {build_trip_ctes()},
calendar AS (SELECT DATE '2021-01-01' + unnest(range(365))::INTEGER AS day),
series AS (
    SELECT day, count(file_month) AS num_trips
    FROM calendar LEFT JOIN trips USING (day) GROUP BY day
)
SELECT day, num_trips, avg(num_trips) OVER (ORDER BY day ROWS 6 PRECEDING) AS mean_7d,
    num_trips / nullif(lag(num_trips, 7) OVER (ORDER BY day), 0) - 1 AS week_change
FROM series
"""


def trip_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the trip files: schema, first rows, and monthly null count and range per measure."""
    return trip_quality.profile(spark, location(data_dir, "taxi_trips"))


TRIP_FILE_PROFILE_SQL = f"""
WITH {build_trip_ctes()}
SELECT file_month, measure, count(*) AS num_rows, count(*) - count(reading) AS num_null,
    count(*) FILTER (reading < 0) AS num_negative, min(reading) AS min_value,
    max(reading) AS max_value
FROM trips UNPIVOT INCLUDE NULLS (
    reading FOR measure IN (trip_distance, mta_tax, fare_amount, tip_amount, passenger_count)
)
GROUP BY ALL
"""


def trip_schema_drift_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union original and reissued files despite schema drift, and total by source and month."""
    sources = {
        "original": location(data_dir, "taxi_trips"),
        "reissue": location(data_dir, "trip_reissues"),
    }
    return trips.compute_version_totals(read_trip_sources(spark, sources))


TRIP_SCHEMA_DRIFT_READ_SQL = """
SELECT source, file_month, count(*) AS num_trips,
    sum(passenger_count) FILTER (isfinite(passenger_count)) AS passengers,
    sum(airport_fee) FILTER (isfinite(airport_fee)) AS airport_fees,
    count(*) FILTER (store_and_fwd_flag = 'Y') AS num_forwarded
FROM (
    SELECT 'original' AS source, * FROM taxi_trips
    UNION ALL BY NAME SELECT 'reissue' AS source, * FROM trip_reissues
)
GROUP BY ALL
"""


def trip_validation(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = YEAR
) -> DataFrame:
    """Quarantine invalid trips with a reason, and count validation results per monthly file."""
    output = output or new_scratch_folder(spark, "validation")
    return trip_quality.validate_trips(taxi_trips(spark, data_dir), year, output)


TRIP_VALIDATION_SQL = f"""
WITH {build_trip_ctes()}
SELECT file_month,
    CASE
        WHEN day IS NULL THEN 'no_pickup'
        WHEN year(day) <> 2021 THEN 'wrong_year'
        WHEN strftime(day, '%Y-%m') <> file_month THEN 'wrong_month'
        WHEN list_min(readings) < 0 THEN 'negative_measure'
        WHEN list_count(readings) < 5 THEN 'missing_measure'
        ELSE 'ok'
    END AS verdict,
    count(*) AS num_rows, count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS share
FROM (
    SELECT *, [trip_distance, mta_tax, fare_amount, tip_amount, passenger_count] AS readings
    FROM trips
)
GROUP BY file_month, verdict
"""


def trip_month_replace(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = YEAR
) -> DataFrame:
    """Store the trips, overwrite reissued months, and refresh metrics for affected days only."""
    store = TripStore(spark, output or new_scratch_folder(spark, "trip-store"), year)
    store.load(taxi_trips(spark, data_dir))
    store.replace_months(trip_reissues(spark, data_dir))
    return store.metrics()


TRIP_MONTH_REPLACE_SQL = f"""
WITH marked AS (
    SELECT *, file_month IN (SELECT file_month FROM trip_reissues) AS removed FROM taxi_trips
),
stored AS (FROM marked WHERE NOT removed UNION ALL BY NAME FROM trip_reissues),
touched AS (FROM marked WHERE removed UNION ALL BY NAME FROM trip_reissues), {build_trip_ctes("stored")}
SELECT *, EXISTS (
    FROM touched WHERE tpep_pickup_datetime::DATE = make_date(dt_year, dt_month, dt_day)
) AS refreshed
FROM daily
"""
