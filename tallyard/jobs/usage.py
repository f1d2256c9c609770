"""Usage job: write the application timeline, cluster summary, statistics and chart data.

The job can resume from its saved CSV files to regenerate the charts without rescanning the logs.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.analyses.durations import (
    BusiestClusterCharts,
    DurationCharts,
    filter_positive_durations,
)
from tallyard.analyses.reports import build_usage_report
from tallyard.analyses.usage import build_app_timeline, summarize_clusters
from tallyard.filesystem import join
from tallyard.operators.joins import lookup
from tallyard.scratch import checkpoint
from tallyard.session import run_concurrently
from tallyard.sinks.files import sort_into_single_partition, write_csv, write_text
from tallyard.sources.files import read_csv
from tallyard.sources.logs import read_logs

TIMELINE_FILE = "timeline.csv"
CLUSTER_SUMMARY_FILE = "cluster_summary.csv"
STATS_FILE = "usage_stats.txt"
BAR_CHART_FILE = "charts/applications_per_cluster.csv"
HISTOGRAM_FILE = "charts/duration_histogram.csv"
DENSITY_FILE = "charts/duration_density.csv"
BUSIEST_CHART_FILE = "charts/busiest_cluster_chart.csv"

TIMELINE_SCHEMA = (
    "cluster_id string, application_id string, app_number string,"
    " start_time timestamp, end_time timestamp"
)
SUMMARY_SCHEMA = (
    "cluster_id string, num_applications long,"
    " cluster_first_app timestamp, cluster_last_app timestamp"
)
CHART_SCHEMA = "cluster_id string, n long, series string, position int, lo double, hi double, height double"


class SavedUsage(NamedTuple):
    """The timeline and cluster summary, read back from their saved files."""

    timeline: DataFrame
    summary: DataFrame

    def durations(self) -> DataFrame:
        """Return positive application durations, joined with each cluster's application count."""
        durations = filter_positive_durations(self.timeline)
        app_counts = self.summary.select("cluster_id", "num_applications")
        joined_df = lookup(durations, app_counts, ["cluster_id"])
        return joined_df.select(*durations.columns, "num_applications")


def run(
    spark: SparkSession, source: str, output_dir: str, charts: bool = True
) -> SavedUsage:
    """Scan the logs once and write all outputs, skipping chart data if ``charts`` is False."""
    timeline = checkpoint(build_app_timeline(read_logs(spark, source, numbered=False)))
    summary = checkpoint(summarize_clusters(timeline))
    write_actions = [
        lambda: write_csv(
            timeline.orderBy("application_id"), output_dir, TIMELINE_FILE
        ),
        lambda: write_csv(
            _sort_by_app_count(summary), output_dir, CLUSTER_SUMMARY_FILE
        ),
        lambda: write_text(build_usage_report(summary), output_dir, STATS_FILE),
    ]
    if charts:
        write_actions.append(lambda: _write_charts(timeline, summary, output_dir))
    run_concurrently(spark, *write_actions)
    return read_saved_usage(spark, output_dir)


def resume(spark: SparkSession, output_dir: str) -> SavedUsage:
    """Write chart data from the timeline and summary saved by a previous run."""
    saved = read_saved_usage(spark, output_dir)
    _write_charts(saved.timeline, saved.summary, output_dir)
    return saved


def read_saved_usage(spark: SparkSession, output_dir: str) -> SavedUsage:
    """Read the timeline and summary CSV files; if one is missing, raise an error naming it."""
    return SavedUsage(
        read_csv(spark, join(output_dir, TIMELINE_FILE), TIMELINE_SCHEMA),
        read_csv(spark, join(output_dir, CLUSTER_SUMMARY_FILE), SUMMARY_SCHEMA),
    )


def read_busiest_chart(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the busiest cluster's chart data saved by :func:`run` or :func:`resume`."""
    return read_csv(spark, join(output_dir, BUSIEST_CHART_FILE), CHART_SCHEMA)


def _write_charts(timeline: DataFrame, summary: DataFrame, output_dir: str) -> None:
    app_counts = _sort_by_app_count(summary).select("cluster_id", "num_applications")
    run_concurrently(
        timeline.sparkSession,
        lambda: write_csv(app_counts, output_dir, BAR_CHART_FILE),
        lambda: _write_all_cluster_charts(timeline, output_dir),
        lambda: _write_busiest_cluster_chart(timeline, output_dir),
    )


def _write_all_cluster_charts(timeline: DataFrame, output_dir: str) -> None:
    charts = DurationCharts(timeline)
    run_concurrently(
        timeline.sparkSession,
        lambda: write_csv(
            charts.histogram().orderBy("cluster_id", "bin"), output_dir, HISTOGRAM_FILE
        ),
        lambda: write_csv(
            charts.density().orderBy("cluster_id", "point"), output_dir, DENSITY_FILE
        ),
    )


def _write_busiest_cluster_chart(timeline: DataFrame, output_dir: str) -> None:
    chart = BusiestClusterCharts(timeline).chart()
    write_csv(
        sort_into_single_partition(chart, F.desc("series"), "position"),
        output_dir,
        BUSIEST_CHART_FILE,
    )


def _sort_by_app_count(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.desc("num_applications"), "cluster_id")
