"""Log-scale histograms and density estimates for values that span many orders of magnitude."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A log value within this tolerance below a bin edge is treated as lying on the edge.
EDGE_TOLERANCE = 1e-9
# Densities below this are reported as 0.
SMALLEST_DENSITY = 1e-100


@dataclass(frozen=True)
class LogAxis:
    """The range of the base-10 logarithms of ``size`` positive values."""

    size: int
    low: float
    high: float

    @classmethod
    def of(cls, df: DataFrame, value: str) -> "LogAxis":
        """Build the smallest axis that covers the ``value`` column."""
        log_value = F.log10(value)
        size, low, high = df.agg(
            F.count(log_value), F.min(log_value), F.max(log_value)
        ).first()
        return cls(size, low or 0.0, high or 0.0)

    def default_bins(self) -> int:
        """Return the bin count given by Sturges' rule, ``ceil(log2(size)) + 1``."""
        return (self.size - 1).bit_length() + 1

    def at(self, step: Column, num_steps: int) -> Column:
        """Return the log value at ``step`` of ``num_steps`` equal steps along the axis."""
        return self.low + step * ((self.high - self.low) / num_steps)


def log_histogram(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    axis: LogAxis,
    num_bins: int | None = None,
) -> DataFrame:
    """Return the ``lo`` and ``hi`` edges and ``count`` per group and ``bin``, including empty bins.

    All groups share the same bins. Each bin includes its lower edge, and the last also includes
    its upper edge. A zero-width axis has a single bin.
    """
    log_range = axis.high - axis.low
    num_bins = (num_bins or axis.default_bins()) if log_range else 1
    offset = F.log10(value) - axis.low + EDGE_TOLERANCE
    bin_index = (
        F.least(F.floor(offset * num_bins / log_range), F.lit(num_bins - 1))
        if log_range
        else F.lit(0)
    )
    bin_counts = F.array(*(F.count_if(F.col("index") == i) for i in range(num_bins)))
    return (
        df.select(*by, bin_index.alias("index"))
        .groupBy(*by)
        .agg(bin_counts.alias("counts"))
        .select(*by, F.posexplode("counts").alias("index", "count"))
        .select(
            *by,
            (F.col("index") + 1).alias("bin"),
            F.pow(10, axis.at(F.col("index"), num_bins)).alias("lo"),
            F.pow(10, axis.at(F.col("index") + 1, num_bins)).alias("hi"),
            "count",
        )
    )


def log_density(
    df: DataFrame, value: str, by: Sequence[str], axis: LogAxis, num_points: int = 200
) -> DataFrame:
    """Return the position ``x`` and Gaussian kernel ``density`` per group and grid ``point``.

    The density is estimated on the log values, using Scott's rule for the bandwidth. Groups with
    a single distinct value have no bandwidth and are omitted. Equal values share one weighted
    kernel, so the cost is the distinct count times the grid size, distributed across all tasks.
    """
    group_window = Window.partitionBy(*by)
    z = F.col("z")
    count = F.col("count")
    group_size = F.col("size")
    variance = F.sum(count * (z - F.col("z_sum") / group_size) ** 2).over(
        group_window
    ) / (group_size - 1)
    kernels = (
        df.groupBy(*by, F.log10(value).alias("z"))
        .count()
        .withColumns(
            {
                "size": F.sum(count).over(group_window),
                "z_sum": F.sum(count * z).over(group_window),
                "different": F.count("*").over(group_window),
            }
        )
        .filter(F.col("different") > 1)
        .withColumn("bandwidth", F.sqrt(variance) * F.pow(group_size, -0.2))
    )
    grid_value = axis.at(F.col("point") - 1, num_points - 1)
    distance = (grid_value - z) / F.col("bandwidth")
    weight = count / (group_size * F.col("bandwidth") * math.sqrt(2 * math.pi))
    density = F.sum(weight * F.exp(-0.5 * distance * distance))
    return (
        kernels.repartition(*by, "z")
        .withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(num_points))))
        .groupBy(*by, "point")
        .agg(
            F.when(density < SMALLEST_DENSITY, 0.0).otherwise(density).alias("density")
        )
        .select(*by, "point", F.pow(10, grid_value).alias("x"), "density")
    )
