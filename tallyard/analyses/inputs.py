"""Input file usage, derived from logged input splits. Duplicate lines are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.parsing import (
    find_distinct_messages,
    find_messages,
    filter_application_rows,
)
from tallyard.functions.messages import SPLIT
from tallyard.operators.components import connected_components
from tallyard.operators.intervals import covered_length
from tallyard.operators.joins import lookup

# Roughly the square root of the largest offset, which bounds both block size and block count.
_BYTES_PER_BLOCK = 2**25
# Node id prefix that keeps input file paths from colliding with application ids.
_INPUT_TAG = "input "


def compute_split_coverage(lines: DataFrame) -> DataFrame:
    """Compute the total and distinct bytes read per input file.

    ``read_factor`` is their ratio; a high value indicates data worth caching or sharing.
    """
    splits = filter_application_rows(
        find_distinct_messages(lines, {SPLIT: SPLIT.fields})
    )
    read_stats = splits.groupBy("input_path").agg(
        F.count("*").alias("num_splits"),
        F.count_distinct("application_id").alias("num_applications"),
        F.sum("length").alias("bytes_read"),
    )
    start = F.col("offset")
    byte_ranges = splits.withColumns({"start": start, "end": start + F.col("length")})
    return (
        read_stats.join(
            covered_length(byte_ranges, ["input_path"], _BYTES_PER_BLOCK), "input_path"
        )
        .withColumnRenamed("covered", "distinct_bytes")
        .withColumn("read_factor", F.try_divide("bytes_read", "distinct_bytes"))
    )


def shared_input_groups(lines: DataFrame) -> DataFrame:
    """Group applications that share input files, directly or transitively.

    ``group_id`` is the smallest application id in the connected component. The graph is bipartite
    (applications to files), so a widely read file adds only one edge per reader.
    """
    edges = filter_application_rows(
        find_messages(lines, {SPLIT: ["input_path"]})
    ).select(
        F.col("application_id").alias("node"),
        F.concat(F.lit(_INPUT_TAG), "input_path").alias("neighbour"),
    )
    components = connected_components(edges)
    is_input = F.col("node").startswith(_INPUT_TAG)
    group_stats = components.groupBy("component").agg(
        F.min(F.when(~is_input, F.col("node"))).alias("group_id"),
        F.count_if(~is_input).alias("group_size"),
        F.count_if(is_input).alias("group_inputs"),
    )
    return lookup(components.filter(~is_input), group_stats, ["component"]).select(
        F.col("node").alias("application_id"), "group_id", "group_size", "group_inputs"
    )
