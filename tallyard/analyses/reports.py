"""Text reports, returned as ordered ``(line_no, text)`` rows numbered from 1."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.levels import compute_level_totals
from tallyard.analyses.usage import rank_clusters, compute_usage_stats
from tallyard.functions.numbers import format_fixed_point, format_ratio
from tallyard.functions.times import date_from_parts


def build_level_report(level_counts: DataFrame) -> DataFrame:
    """Build a report with three totals and one aligned line per log level.

    ``level_counts`` must include the count of lines without a level.
    """

    def format_level_line(level: Column) -> Column:
        percent = format_ratio(100 * level["count"], "lines_with_level", 2)
        return F.format_string(
            "  %-5s : %10d (%6s%%)", level["log_level"], level["count"], percent
        )

    header = F.array(
        F.format_string("Total log lines processed: %d", "total_lines"),
        F.format_string("Total lines with log levels: %d", "lines_with_level"),
        F.format_string("Unique log levels found: %d", "unique_levels"),
        F.lit(""),
        F.lit("Log level distribution:"),
    )
    return _build_report_lines(
        compute_level_totals(level_counts),
        F.concat(header, F.transform("ranked", format_level_line)),
    )


def build_usage_report(cluster_summary: DataFrame) -> DataFrame:
    """Build a report with three summary statistics and one line per cluster, busiest first."""
    mean_applications = format_ratio("total_applications", "total_clusters", 2)
    header = [
        F.format_string("Total unique clusters: %d", "total_clusters"),
        F.format_string("Total applications: %d", "total_applications"),
        F.format_string("Average applications per cluster: %s", mean_applications),
        F.lit(""),
        F.lit("Most heavily used clusters:"),
    ]
    cluster_lines = rank_clusters(cluster_summary).select(
        F.col("rank") + len(header),
        F.format_string(
            "  Cluster %s: %d applications", "cluster_id", "num_applications"
        ),
    )
    return (
        _build_report_lines(compute_usage_stats(cluster_summary), F.array(*header))
        .union(cluster_lines)
        .orderBy("line_no")
    )


def build_trip_report(daily_metrics: DataFrame, num_days: int = 5) -> DataFrame:
    """Build a report with totals and details for the latest ``num_days`` days of a year's metrics.

    Missing values are rendered as ``nan``. The report is empty if there are no trips.
    """

    def format_day_lines(day: Column) -> Column:
        date_parts = (day.dt_year, day.dt_month, day.dt_day)
        return F.array(
            F.format_string("Year: %d, Month: %02d, Day: %02d", *date_parts),
            F.format_string("  Trips: %,d", day.num_trips),
            F.format_string(
                "  Avg Distance: %s miles",
                format_fixed_point(day.mean_trip_distance, 2),
            ),
            F.format_string(
                "  Max MTA Tax: $%s", format_fixed_point(day.max_mta_tax, 2)
            ),
            F.format_string(
                "  95th Percentile Fare: $%s",
                format_fixed_point(day.q95_fare_amount, 2),
            ),
            F.format_string(
                "  Min Tip: $%s", format_fixed_point(day.min_tip_amount, 2)
            ),
            F.format_string(
                "  Avg Passengers: %s", format_fixed_point(day.mean_passenger_count, 0)
            ),
            F.lit("-" * 40),
        )

    def format_date(column: str) -> Column:
        return F.format_string(
            "%02d/%02d/%d", F.month(column), F.dayofmonth(column), F.year(column)
        )

    totals = daily_metrics.agg(
        F.sum("num_trips").alias("trips"),
        F.count("*").alias("days"),
        F.min(date_from_parts()).alias("first_day"),
        F.max(date_from_parts()).alias("last_day"),
        F.sort_array(F.collect_list(F.struct(date_from_parts(), "*")), asc=False).alias(
            "newest"
        ),
    ).filter(F.col("days") > 0)
    header = F.array(
        F.format_string("Total rows processed: %,d", "trips"),
        F.format_string("Days with data: %d", "days"),
        F.format_string(
            "Date range: %s to %s", format_date("first_day"), format_date("last_day")
        ),
        F.format_string("Total trips: %,d", "trips"),
        F.format_string("Average daily trips: %s", format_ratio("trips", "days", 0)),
    )
    details = F.flatten(F.transform(F.slice("newest", 1, num_days), format_day_lines))
    return _build_report_lines(totals, F.concat(header, details))


def _build_report_lines(totals: DataFrame, text_array: Column) -> DataFrame:
    lines = totals.select(F.posexplode(text_array).alias("index", "text"))
    return lines.select((F.col("index") + 1).alias("line_no"), "text")
