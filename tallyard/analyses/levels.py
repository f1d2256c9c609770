"""Line counts by log level and logging component. Rows are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.lines import LEVELS, component, log_level, count_occurrences
from tallyard.functions.numbers import total
from tallyard.operators.ranking import top_n


def level_counts(
    lines: DataFrame, keep_unmatched: bool = False, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Count lines per observed ``log_level``, optionally including unmatched lines as ``''``."""
    level = log_level(levels=levels)
    counts = lines.groupBy(level.alias("log_level")).count()
    return (
        counts if keep_unmatched else compute_level_distribution(counts).drop("percent")
    )


def compute_level_totals(level_counts: DataFrame) -> DataFrame:
    """Aggregate level counts, including unmatched lines, into a single summary row.

    The columns are ``total_lines``, ``lines_with_level``, ``unique_levels`` and ``ranked``, an
    array of levels and their counts sorted by descending count, then by name.
    """
    has_level = F.col("log_level") != ""
    sort_struct = F.struct((-F.col("count")).alias("order"), "log_level", "count")
    return level_counts.agg(
        total("count").alias("total_lines"),
        total(F.when(has_level, F.col("count"))).alias("lines_with_level"),
        F.count_if(has_level).alias("unique_levels"),
        F.sort_array(F.collect_list(F.when(has_level, sort_struct))).alias("ranked"),
    )


def compute_level_distribution(level_counts: DataFrame) -> DataFrame:
    """Return each level's ``count`` and ``percent`` of lines with a level, in descending order."""
    percent = 100 * F.col("count") / F.col("lines_with_level")
    return (
        compute_level_totals(level_counts)
        .select("lines_with_level", F.inline("ranked"))
        .select("log_level", "count", percent.alias("percent"))
    )


def count_level_tokens(lines: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Count ``occurrences`` of each observed level token, including multiple matches per line."""
    return (
        lines.agg(*(F.sum(count_occurrences(level)).alias(level) for level in levels))
        .unpivot([], list(levels), "log_level", "occurrences")
        .filter(F.col("occurrences") > 0)
    )


def count_lines_by_component(lines: DataFrame) -> DataFrame:
    """Count lines per logging ``component``, grouping lines without one under ``''``."""
    return lines.groupBy(component().alias("component")).count()


def top_components(lines: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` components ranked by line count, breaking ties by name."""
    return top_n(count_lines_by_component(lines), limit, F.desc("count"), "component")
