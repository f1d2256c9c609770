"""Application duration statistics. Charts use a log scale, as durations span seconds to days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.usage import summarize_clusters
from tallyard.functions.times import seconds_between
from tallyard.operators.distributions import LogAxis, log_density, log_histogram
from tallyard.operators.quantiles import median, percentile, with_ranks


def filter_positive_durations(timeline: DataFrame) -> DataFrame:
    """Add ``duration_sec`` and keep only applications with a positive duration."""
    duration = seconds_between("start_time", "end_time").cast("double")
    return timeline.withColumn("duration_sec", duration).filter(
        F.col("duration_sec") > 0
    )


class DurationCharts:
    """Duration chart data, faceted by cluster with a shared axis.

    ``timeline`` is scanned once for the axis and once per chart, so save or checkpoint it first.
    """

    def __init__(self, timeline: DataFrame):
        self._durations = filter_positive_durations(timeline)
        self.axis = LogAxis.of(self._durations, "duration_sec")

    def histogram(self, bins: int | None = None) -> DataFrame:
        """Return the bin edges in seconds and the application count per cluster and bin."""
        return log_histogram(
            self._durations, "duration_sec", ["cluster_id"], self.axis, bins
        )

    def density(self, num_points: int = 200) -> DataFrame:
        """Estimate each cluster's duration density at ``num_points`` points.

        Clusters with fewer than two distinct durations are excluded.
        """
        return log_density(
            self._durations, "duration_sec", ["cluster_id"], self.axis, num_points
        )


class BusiestClusterCharts:
    """Duration chart data for the cluster with the most applications, on its own axis.

    Zero-duration applications count when selecting the cluster, but not in the sample size ``n``.
    ``timeline`` is scanned several times, so save or checkpoint it first.
    """

    def __init__(self, timeline: DataFrame):
        clusters = summarize_clusters(timeline).orderBy(
            F.desc("num_applications"), "cluster_id"
        )
        busiest_ids = [row.cluster_id for row in clusters.take(1)]
        self._charts = DurationCharts(
            timeline.filter(F.col("cluster_id").isin(busiest_ids))
        )
        self._size = F.lit(self._charts.axis.size).cast("long").alias("n")

    def histogram(self) -> DataFrame:
        """Return the edges in seconds and the application count for each bin."""
        return self._charts.histogram().select(
            "cluster_id", self._size, "bin", "lo", "hi", "count"
        )

    def density(self, num_points: int = 200) -> DataFrame:
        """Return the density curve, with ``expected_count`` per bin to overlay on the histogram."""
        axis = self._charts.axis
        scale = axis.size * (axis.high - axis.low) / axis.default_bins()
        expected_count = (F.col("density") * scale).alias("expected_count")
        curve = self._charts.density(num_points)
        return curve.select(
            "cluster_id", self._size, "point", "x", "density", expected_count
        )

    def chart(self, num_points: int = 200) -> DataFrame:
        """Union the histogram and density ``series``, with ``height`` in applications per bin.

        Each ``histogram`` bar spans ``lo`` to ``hi`` seconds. For ``density`` points, ``lo``
        equals ``hi``.
        """

        def to_series(
            name: str, df: DataFrame, position: str, lo: str, hi: str, height: str
        ):
            return df.select(
                "cluster_id",
                "n",
                F.lit(name).alias("series"),
                F.col(position).alias("position"),
                F.col(lo).alias("lo"),
                F.col(hi).alias("hi"),
                F.col(height).cast("double").alias("height"),
            )

        bars = to_series("histogram", self.histogram(), "bin", "lo", "hi", "count")
        curve = to_series(
            "density", self.density(num_points), "point", "x", "x", "expected_count"
        )
        return bars.union(curve)


def summarize_durations(timeline: DataFrame) -> DataFrame:
    """Compute the exact min, median, mean, p95 and max duration per cluster."""
    counts = (
        filter_positive_durations(timeline)
        .groupBy("cluster_id", "duration_sec")
        .count()
    )
    return (
        with_ranks(counts, ["cluster_id"], "duration_sec")
        .groupBy("cluster_id")
        .agg(
            F.sum("count").alias("num_applications"),
            F.min("duration_sec").alias("min_sec"),
            median("duration_sec").alias("median_sec"),
            (F.sum(F.col("duration_sec") * F.col("count")) / F.sum("count")).alias(
                "mean_sec"
            ),
            percentile("duration_sec", 95).alias("p95_sec"),
            F.max("duration_sec").alias("max_sec"),
        )
    )
