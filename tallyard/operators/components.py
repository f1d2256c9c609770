"""Connected components by iterative graph contraction.

Each step partitions the edges into slices of bounded size. A task finds the local components of
its slice and labels each with one of its nodes. A node that appears in several slices links their
labels, and those links form the next, smaller graph. Labels are chosen by a hash that is reseeded
at every step, which shrinks even a path graph by a constant factor (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020), so the number of steps is logarithmic.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.joins import lookup
from tallyard.scratch import checkpoint

EDGES_PER_SLICE = 500_000
FEWEST_SLICES = 4
SMALLEST_HUB = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its ``component``, given ``(node, neighbour)`` edges.

    Nodes must be non-null strings or integers. Each component is labelled with an arbitrary one
    of its nodes.
    """
    return _contract_graph(edges.select("node", "neighbour").distinct(), step=0)


def _contract_graph(edges: DataFrame, step: int) -> DataFrame:
    edges = checkpoint(edges)
    num_edges = edges.count()
    if not num_edges:
        return edges.toDF("node", "component").limit(0)

    # No intermediate result is much larger than the edge list, so one task per slice is enough.
    num_slices = max(FEWEST_SLICES, math.ceil(num_edges / EDGES_PER_SLICE))
    local_components = _merge_within_slices(
        _assign_edge_slices(edges.coalesce(num_slices), num_edges, num_slices, step),
        step,
    )
    # A node has at most one row per slice here.
    min_label = F.min("component").over(Window.partitionBy("node"))
    labels = checkpoint(
        local_components.withColumn("chosen", min_label).distinct().coalesce(num_slices)
    )

    is_min_label = F.col("component") == F.col("chosen")
    contracted_edges = (
        labels.where(~is_min_label)
        .select("component", "chosen")
        .toDF("node", "neighbour")
    )
    final_labels = _contract_graph(
        contracted_edges.distinct().coalesce(num_slices), step + 1
    ).toDF("chosen", "final")
    return checkpoint(
        lookup(labels.where(is_min_label), final_labels, ["chosen"], "left").select(
            "node", F.coalesce("final", "chosen").alias("component")
        )
    )


def _assign_edge_slices(
    edges: DataFrame, num_edges: int, num_slices: int, step: int
) -> DataFrame:
    """Assign each edge to the ``slice`` of both endpoints, salting high-degree nodes (hubs)."""
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    # A hub's edges would fill at least an eighth of a slice, so hubs are few enough to broadcast.
    min_hub_degree = max(SMALLEST_HUB, 2 * num_edges / num_slices / 8)
    hubs = (
        symmetric_edges.groupBy("node").count().where(F.col("count") >= min_hub_degree)
    )
    salt = F.when(F.col("count").isNotNull(), F.col("neighbour"))
    slice_id = F.pmod(F.xxhash64(F.lit(step), "node", salt), F.lit(num_slices)).alias(
        "slice"
    )
    return symmetric_edges.join(F.broadcast(hubs), "node", "left").select(
        "node", "neighbour", slice_id
    )


def _merge_within_slices(sliced_edges: DataFrame, step: int) -> DataFrame:
    def find_local_components(edges: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(edges[["node", "neighbour"]].to_numpy().ravel())
        hash_order = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(step))
        )
        nodes = nodes[hash_order]
        pairs = np.argsort(hash_order)[codes].reshape(-1, 2)
        root = np.arange(len(nodes))
        while len(pairs):
            np.minimum.at(root, pairs.max(axis=1), pairs.min(axis=1))
            while (root[root] != root).any():
                root = root[root]
            pairs = root[pairs]
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        return pd.DataFrame({"node": nodes, "component": nodes[root]})

    node_type = sliced_edges.schema["node"].dataType.simpleString()
    return sliced_edges.groupBy("slice").applyInPandas(
        find_local_components, f"node {node_type}, component {node_type}"
    )
