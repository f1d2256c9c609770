"""Longest paths in DAGs whose node IDs are in topological order.

Joining level by level would take one Spark job per node on the longest path. Instead, each graph's
nodes are range-partitioned into blocks with about equal edge counts, and a task resolves a whole
block in one pass. Nodes that depend on another block receive its results and are processed again,
so a path needs at most one pass per block that it crosses, however sparse its node IDs are.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.numbers import zero_if_null
from tallyard.operators.joins import lookup
from tallyard.operators.running import with_preceding
from tallyard.scratch import checkpoint

BLOCK_LINKS = 500_000


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the ``weight``, ``depth`` and path ``length`` for each ``graph`` and ``node``.

    ``edges`` has a row ``(graph, node, weight, parent)`` for each parent of a node, or one with a
    null parent. ``depth`` is the maximum node count of a path ending at the node, and ``length``
    is the maximum total weight of such a path. Node IDs and weights must be non-negative. Parents
    that are missing from the graph, or whose ID is not lower than their child's, are ignored.
    """
    pending_edges = edges.select(
        "graph",
        "node",
        "weight",
        F.when(F.col("parent") < F.col("node"), F.col("parent")).alias("parent"),
        F.lit(0).cast("long").alias("known_depth"),
        F.lit(0).cast("long").alias("known_length"),
    )
    resolved = None
    while True:
        pending_edges = checkpoint(pending_edges)
        block_paths = checkpoint(_compute_block_paths(pending_edges))
        newly_resolved = block_paths.where(F.col("depth").isNotNull())
        resolved = (
            newly_resolved if resolved is None else resolved.union(newly_resolved)
        )
        if block_paths.where(F.col("depth").isNull()).isEmpty():
            return resolved
        pending_edges = _substitute_resolved_parents(pending_edges, block_paths)


def _substitute_resolved_parents(edges: DataFrame, block_paths: DataFrame) -> DataFrame:
    """Return the edges of unresolved nodes, replacing each resolved parent with its results."""
    unresolved_nodes = block_paths.where(F.col("depth").isNull()).select(
        "graph", "node"
    )
    parents = block_paths.select(
        "graph",
        F.col("node").alias("parent"),
        F.col("depth").isNull().alias("parent_blocked"),
        "depth",
        "length",
    )
    pending_edges = lookup(edges, unresolved_nodes, ["graph", "node"], "left_semi")
    return lookup(pending_edges, parents, ["graph", "parent"], "left").select(
        "graph",
        "node",
        "weight",
        F.when(F.col("parent_blocked"), F.col("parent")).alias("parent"),
        F.coalesce("depth", "known_depth").alias("known_depth"),
        F.coalesce("length", "known_length").alias("known_length"),
    )


def _assign_blocks(edges: DataFrame) -> DataFrame:
    """Add each edge's ``block`` and ``bundle``, a hash bucket of blocks processed by one task."""
    nodes = with_preceding(
        edges.groupBy("graph", "node").count(),
        "earlier_links",
        F.sum,
        F.col("count"),
        by=["graph"],
        block=F.floor(F.col("node") / BLOCK_LINKS),
        order=["node"],
    )
    block = F.floor(F.col("earlier_links") / BLOCK_LINKS).alias("block")
    later_blocks = nodes.select("graph", "node", block).where(F.col("block") > 0)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, math.ceil(edges.count() / BLOCK_LINKS))
    return (
        lookup(edges, later_blocks, ["graph", "node"], "left")
        .withColumn("block", zero_if_null("block"))
        .withColumn("bundle", F.pmod(F.xxhash64("graph", "block"), F.lit(num_buckets)))
    )


def _compute_block_paths(edges: DataFrame) -> DataFrame:
    """Return one row per node, with null depth and length if it still depends on another block."""

    def compute_bucket_paths(bucket: pa.Table) -> pa.Table:
        """Resolve all blocks in a bucket in topological order, one vectorized step per level."""
        graph = bucket["graph"].combine_chunks().dictionary_encode().indices.to_numpy()
        block, node, parent, weight = (
            bucket[name].fill_null(-1).to_numpy()
            for name in ("block", "node", "parent", "weight")
        )
        child_keys = pd.MultiIndex.from_arrays([graph, block, node])
        first_edge_idx = np.flatnonzero(~child_keys.duplicated())
        nodes = child_keys[first_edge_idx]
        child_idx = nodes.get_indexer(child_keys)
        parent_idx = nodes.get_indexer(
            pd.MultiIndex.from_arrays([graph, block, parent])
        )
        block_start = (
            pd.Series(node).groupby([graph, block]).transform("min").to_numpy()
        )
        is_cross_block = (block > 0) & (parent >= 0) & (parent < block_start)
        in_degree = np.bincount(
            child_idx[(parent_idx >= 0) | is_cross_block], minlength=len(nodes)
        )

        # The two columns are depth and length.
        node_costs = np.column_stack(
            [np.ones(len(nodes), np.int64), weight[first_edge_idx]]
        )
        path_costs = np.zeros_like(node_costs)
        known_costs = np.column_stack([bucket["known_depth"], bucket["known_length"]])
        np.maximum.at(path_costs, child_idx, known_costs)
        edges_by_parent = np.argsort(parent_idx)
        edge_offsets = np.searchsorted(
            parent_idx[edges_by_parent], np.arange(len(nodes) + 1)
        )
        frontier = np.flatnonzero(in_degree == 0)
        while len(frontier):
            path_costs[frontier] += node_costs[frontier]
            out_degree = edge_offsets[frontier + 1] - edge_offsets[frontier]
            base_offsets = np.repeat(
                edge_offsets[frontier + 1] - out_degree.cumsum(), out_degree
            )
            out_edges = edges_by_parent[base_offsets + np.arange(len(base_offsets))]
            children = child_idx[out_edges]
            np.maximum.at(path_costs, children, path_costs[parent_idx[out_edges]])
            np.subtract.at(in_degree, children, 1)
            frontier = np.unique(children[in_degree[children] == 0])

        result = bucket.select(["graph", "node", "weight"]).take(first_edge_idx)
        for name, values in zip(("depth", "length"), path_costs.T):
            result = result.append_column(name, pa.array(values, mask=in_degree > 0))
        return result

    schema = "graph string, node long, weight long, depth long, length long"
    return (
        _assign_blocks(edges)
        .groupBy("bundle")
        .applyInArrow(compute_bucket_paths, schema)
    )
