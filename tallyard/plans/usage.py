"""Query plans for application timelines, durations and cluster usage."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.analyses import durations, reports, usage
from tallyard.jobs import exports
from tallyard.jobs import usage as usage_job
from tallyard.plans.sql_terms import LOGS, TIMELINE, round_half_even_sql
from tallyard.scratch import checkpoint, new_scratch_folder
from tallyard.sources.tables import container_logs, location

# The log10 durations `z` of the cluster with the most applications.
_BUSIEST = """
measured AS (
    SELECT cluster_id, log10(app_sec) AS z FROM timeline
    WHERE app_sec > 0 AND cluster_id = (
        SELECT cluster_id FROM timeline GROUP BY cluster_id ORDER BY count(*) DESC, 1 LIMIT 1
    )
)"""

# Histogram bins for the `z` values in `measured`, with counts per cluster and bin.
_HISTOGRAM = """
axis AS (
    SELECT count(*) AS n, min(z) AS low,
        CASE WHEN min(z) < max(z) THEN ceil(log2(count(*)))::INTEGER + 1 ELSE 1 END AS bins,
        (max(z) - min(z)) / bins AS width
    FROM measured
),
histogram AS (
    SELECT cluster_id, n, bin::INTEGER AS bin,
        pow(10, low + (bin - 1) * width) AS lo, pow(10, low + bin * width) AS hi,
        count(*) FILTER (
            (bin = 1 OR z >= low + (bin - 1) * width - 1e-9)
            AND (bin = bins OR z < low + bin * width - 1e-9)
        ) AS count
    FROM (SELECT *, unnest(generate_series(1, bins)) AS bin FROM measured, axis) GROUP BY ALL
)"""


def app_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's earliest and latest timestamp."""
    return usage.build_app_timeline(container_logs(spark, data_dir))


APP_TIMELINE_SQL = f"WITH {LOGS}, {TIMELINE} SELECT * EXCLUDE (app_sec) FROM timeline"


def cluster_usage_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the usage job: save the timeline, cluster summary, statistics and chart data."""
    output = output or new_scratch_folder(spark, "usage")
    return usage_job.run(spark, location(data_dir, "container_logs"), output).timeline


CLUSTER_USAGE_JOB_SQL = APP_TIMELINE_SQL


def cluster_usage_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the timeline and summary, then derive durations and charts from those files alone."""
    output = output or new_scratch_folder(spark, "usage")
    usage_job.run(spark, location(data_dir, "container_logs"), output, charts=False)
    return usage_job.resume(spark, output).durations()


CLUSTER_USAGE_RESUME_SQL = f"""
WITH {LOGS}, {TIMELINE}
SELECT * EXCLUDE (app_sec), app_sec::DOUBLE AS duration_sec,
    count(*) OVER (PARTITION BY cluster_id) AS num_applications
FROM timeline QUALIFY app_sec > 0
"""


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clusters by application count, with their earliest start and latest end time."""
    return usage.rank_clusters(
        checkpoint(usage.summarize_clusters(app_timeline(spark, data_dir)))
    )


CLUSTER_SUMMARY_SQL = f"""
WITH {LOGS}, {TIMELINE}
SELECT cluster_id, count(*) AS num_applications, min(start_time) AS cluster_first_app,
    max(end_time) AS cluster_last_app,
    row_number() OVER (ORDER BY count(*) DESC, cluster_id)::INTEGER AS rank
FROM timeline GROUP BY cluster_id
"""


def usage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cluster count, application count and mean applications per cluster."""
    return usage.compute_usage_stats(
        usage.summarize_clusters(app_timeline(spark, data_dir))
    )


USAGE_STATS_SQL = f"""
SELECT count(*) AS total_clusters, coalesce(sum(num_applications), 0)::BIGINT AS total_applications,
    coalesce(avg(num_applications), 0) AS avg_apps_per_cluster
FROM ({CLUSTER_SUMMARY_SQL})
"""


def usage_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a text report with three overall usage statistics and one line per cluster."""
    report_df = reports.build_usage_report(
        checkpoint(usage.summarize_clusters(app_timeline(spark, data_dir)))
    )
    return exports.save_report(
        report_df, output or new_scratch_folder(spark, "report"), usage_job.STATS_FILE
    )


USAGE_REPORT_SQL = f"""
SELECT unnest([1, 2, 3, 4, 5]) AS line_no, unnest([
    'Total unique clusters: ' || total_clusters,
    'Total applications: ' || total_applications,
    printf('Average applications per cluster: %.2f',
        {round_half_even_sql("100 * total_applications", "greatest(total_clusters, 1)")} / 100),
    '',
    'Most heavily used clusters:'
]) AS text
FROM ({USAGE_STATS_SQL})
UNION ALL
SELECT 5 + rank, '  Cluster ' || cluster_id || ': ' || num_applications || ' applications'
FROM ({CLUSTER_SUMMARY_SQL})
"""


def app_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application durations in seconds, keeping only positive durations."""
    return durations.filter_positive_durations(app_timeline(spark, data_dir))


APP_DURATIONS_SQL = (
    f"SELECT * EXCLUDE (num_applications) FROM ({CLUSTER_USAGE_RESUME_SQL})"
)


def cluster_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, median, mean, p95 and maximum application duration per cluster."""
    return durations.summarize_durations(app_timeline(spark, data_dir))


CLUSTER_DURATION_SUMMARY_SQL = f"""
SELECT cluster_id, count(*) AS num_applications, min(duration_sec) AS min_sec,
    median(duration_sec) AS median_sec, avg(duration_sec) AS mean_sec,
    list(duration_sec ORDER BY duration_sec)[(95 * count(*) + 99) // 100] AS p95_sec,
    max(duration_sec) AS max_sec
FROM ({APP_DURATIONS_SQL}) GROUP BY cluster_id
"""


def duration_histogram(
    spark: SparkSession, data_dir: str, bins: int | None = None
) -> DataFrame:
    """Build a duration histogram per cluster, using log-scale bins shared by all clusters."""
    return durations.DurationCharts(
        checkpoint(app_timeline(spark, data_dir))
    ).histogram(bins)


DURATION_HISTOGRAM_SQL = f"""
WITH {LOGS}, {TIMELINE},
measured AS (SELECT cluster_id, log10(app_sec) AS z FROM timeline WHERE app_sec > 0), {_HISTOGRAM}
SELECT * EXCLUDE (n) FROM histogram
"""


def duration_density(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Compute a kernel density estimate (KDE) of log10 durations per cluster on a shared grid."""
    return durations.DurationCharts(checkpoint(app_timeline(spark, data_dir))).density(
        points
    )


DURATION_DENSITY_SQL = f"""
WITH {LOGS}, {TIMELINE},
kernels AS (
    SELECT cluster_id, z, min(z) OVER () AS low, max(z) OVER () AS high,
        stddev_samp(z) OVER own * pow(count(*) OVER own, -0.2) AS h
    FROM (SELECT cluster_id, log10(app_sec) AS z FROM timeline WHERE app_sec > 0)
    WINDOW own AS (PARTITION BY cluster_id) QUALIFY min(z) OVER own < max(z) OVER own
),
curves AS (
    SELECT cluster_id, point::INTEGER AS point, pow(10, g) AS x,
        avg(exp(-pow((g - z) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM (
        SELECT *, low + (point - 1) * (high - low) / 199 AS g
        FROM (SELECT *, unnest(generate_series(1, 200)) AS point FROM kernels)
    ) GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN density < 1e-100 THEN 0 ELSE density END AS density) FROM curves
"""


def busiest_cluster_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration histogram and sample size of the cluster with the most applications."""
    return durations.BusiestClusterCharts(
        checkpoint(app_timeline(spark, data_dir))
    ).histogram()


BUSIEST_CLUSTER_DURATIONS_SQL = f"""
WITH {LOGS}, {TIMELINE}, {_BUSIEST}, {_HISTOGRAM}
SELECT * FROM histogram
"""


def busiest_cluster_density(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Compute the busiest cluster's KDE of log10 durations, scaled to overlay its histogram."""
    return durations.BusiestClusterCharts(
        checkpoint(app_timeline(spark, data_dir))
    ).density(points)


def busiest_cluster_chart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the usage job and return the busiest cluster's saved histogram, KDE and sample size."""
    output = output or new_scratch_folder(spark, "usage")
    usage_job.run(spark, location(data_dir, "container_logs"), output)
    return usage_job.read_busiest_chart(spark, output)


BUSIEST_CLUSTER_CHART_SQL = f"""
WITH {LOGS}, {TIMELINE}, {_BUSIEST}, {_HISTOGRAM},
grid AS (
    SELECT n, width, point, low + (point - 1) * bins * width / 199 AS g,
        (SELECT stddev_samp(z) FROM measured) * pow(n, -0.2) AS h
    FROM axis, generate_series(1, 200) AS points (point) WHERE width > 0
),
curve AS (
    SELECT cluster_id, n, point::INTEGER AS point, pow(10, g) AS x,
        sum(width * exp(-pow((g - z) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM measured, grid GROUP BY ALL
)
SELECT cluster_id, n, 'histogram' AS series, bin AS position, lo, hi, count::DOUBLE AS height
FROM histogram
UNION ALL
SELECT cluster_id, n, 'density', point, x, x, CASE WHEN height < 1e-100 THEN 0 ELSE height END
FROM curve
"""


def cluster_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute started and active application counts and total runtime per cluster and day."""
    return usage.compute_daily_usage(app_timeline(spark, data_dir))


CLUSTER_DAILY_USAGE_SQL = f"""
WITH {LOGS}, {TIMELINE}
SELECT cluster_id, midnight::DATE AS day,
    count(*) FILTER (midnight <= start_time) AS apps_started, count(*) AS apps_active,
    sum(date_diff('second', greatest(start_time, midnight),
        least(end_time, midnight + INTERVAL 1 DAY)))::BIGINT AS app_seconds
FROM (
    SELECT *, unnest(generate_series(start_time::DATE, end_time, INTERVAL 1 DAY)) AS midnight
    FROM timeline WHERE application_id <> ''
)
GROUP BY cluster_id, midnight
"""


def cluster_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cluster's peak number of concurrent applications and when it occurred."""
    return usage.compute_peak_concurrency(app_timeline(spark, data_dir))


CLUSTER_PEAK_CONCURRENCY_SQL = f"""
WITH {LOGS}, {TIMELINE},
apps AS (SELECT * FROM timeline WHERE application_id <> '' AND app_sec > 0),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY cluster_id ORDER BY instant) AS running
    FROM (
        SELECT cluster_id, start_time AS instant, 1 AS change, app_sec FROM apps
        UNION ALL SELECT cluster_id, end_time, -1, 0 FROM apps
    )
)
SELECT cluster_id, max(running)::BIGINT AS peak_apps,
    first(instant ORDER BY running DESC, instant) AS peak_time,
    sum(app_sec) / date_diff('second', min(instant), max(instant)) AS mean_apps
FROM levels GROUP BY cluster_id
"""


def cluster_busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping application intervals into busy periods per cluster, with idle gaps."""
    return usage.find_busy_periods(app_timeline(spark, data_dir))


CLUSTER_BUSY_PERIODS_SQL = f"""
WITH {LOGS}, {TIMELINE},
gaps AS (
    SELECT *, date_diff('second', max(end_time) OVER (
        PARTITION BY cluster_id ORDER BY start_time, application_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), start_time) AS gap
    FROM timeline WHERE application_id <> ''
)
SELECT cluster_id, min(start_time) AS period_start, max(end_time) AS period_end,
    count(*) AS num_applications, max(gap) FILTER (gap > 0) AS idle_before_sec
FROM (
    SELECT *, count(*) FILTER (gap > 0) OVER (PARTITION BY cluster_id ORDER BY start_time) AS nth
    FROM gaps
)
GROUP BY cluster_id, nth
"""
