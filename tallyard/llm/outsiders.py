"""Recover the within-bucket edges missed by hub comparisons, with no false negatives.

Two bucket members may match each other but not the hub. Each *outsider* (a member outside its
bucket's largest connected component) therefore becomes the centre of its own star of candidate
edges, which a lossless bitmap filter prunes to the possible matches. Large buckets are processed in
tiles. When a shared passage fills a bucket with outsiders, a linear-time prefilter first counts the
shingles exclusive to one component to drop members that cannot match.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.minhash import (
    SimilarityConfig,
    hash_shingle_sets,
    find_candidate_matches,
)
from tallyard.llm.rows import row_key, get_texts_by_id
from tallyard.operators.joins import lookup, salted_join
from tallyard.scratch import checkpoint

TILE_MEMBERS = 2_000


def find_cross_component_edges(
    members: DataFrame,
    sketches: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return candidate pairs that share a bucket but belong to different components.

    ``members`` has ``(bucket, node, component)``; ``sketches`` has ``(node, n_shingles, parity)``.
    """
    # Skip two-member buckets: their only pair was already checked as a hub edge.
    unresolved = _filter_multi_component_buckets(members).filter(F.col("size") > 2)
    is_oversized = F.col("outsiders") > TILE_MEMBERS
    if not unresolved.filter(is_oversized).isEmpty():
        candidates = _filter_candidate_members(
            unresolved.filter(is_oversized), docs, similarity
        ).select(*members.columns)
        small_bucket_members = unresolved.filter(~is_oversized).select(*members.columns)
        unresolved = _filter_multi_component_buckets(
            candidates.union(small_bucket_members)
        )
    unresolved_nodes = unresolved.select("node").distinct()
    sketches = lookup(
        sketches, unresolved_nodes, ["node"], "left_semi", few_match=True
    ).distinct()
    return (
        _in_tiles(salted_join(unresolved, sketches, ["node"]))
        .groupBy("bucket", "centre_block", "member_block")
        .applyInArrow(
            lambda tile: _build_star_edges(tile, similarity.percent),
            "node long, neighbour long",
        )
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple components, with per-bucket statistics."""
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            F.sum("count").alias("size"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter(F.col("outsiders") > 0)
    )
    return checkpoint(lookup(members, bucket_stats, ["bucket"]))


def _filter_candidate_members(
    members: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members that could still match another component in their bucket.

    The sizes of two similar sets bound their symmetric difference, and every shingle exclusive to
    one component counts toward it. A text's ``slack`` is its share of that bound minus its
    exclusive shingles. A pair can match only if its slacks sum to at least zero.
    """

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            hashes.view(np.int64)
            for hashes in hash_shingle_sets(texts, similarity.shingle_words)
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    doc_components = members.select(
        F.col("node").alias("doc_id"), "component"
    ).distinct()
    texts = checkpoint(
        get_texts_by_id(docs, doc_components.select("doc_id")).join(
            doc_components, "doc_id"
        )
    )
    shingles = texts.select(
        row_key(), "component", hash_shingles("text").alias("shingle")
    )
    shingles = shingles.withColumn("shingle", F.explode("shingle"))
    is_common = (F.min("component") != F.max("component")).alias("is_common")
    common_shingles = shingles.groupBy("shingle").agg(is_common).filter("is_common")

    difference_bound = (100 - similarity.percent) * F.count("*")
    exclusive_penalty = (100 + similarity.percent) * F.count_if(
        F.col("is_common").isNull()
    )
    node_slack = (
        lookup(shingles, common_shingles, ["shingle"], "left", few_match=True)
        .groupBy("key")
        .agg((difference_bound - exclusive_penalty).alias("slack"))
        .groupBy(F.col("key.doc_id").alias("node"))
        .agg(F.max("slack").alias("slack"))
    )
    members_with_slack = lookup(members, node_slack, ["node"])
    max_slack = members_with_slack.groupBy("bucket").agg(
        F.max("slack").alias("most_slack")
    )
    return lookup(members_with_slack, max_slack, ["bucket"]).filter(
        F.col("slack") + F.col("most_slack") >= 0
    )


def _in_tiles(members: DataFrame) -> DataFrame:
    """Replicate rows to pair every outsider block with every member block in the same bucket."""

    def assign_block(size_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.ceil(F.col(size_col) / TILE_MEMBERS))

    def explode_blocks(size_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(size_col) / TILE_MEMBERS) - 1)
        )

    columns = ["bucket", "node", "component", "n_shingles", "parity"]
    centres = members.filter(F.col("component") != F.col("largest")).select(
        *columns, F.lit(True), assign_block("outsiders"), explode_blocks("size")
    )
    neighbours = members.select(
        *columns, F.lit(False), explode_blocks("outsiders"), assign_block("size")
    )
    return centres.union(neighbours).toDF(
        *columns, "is_centre", "centre_block", "member_block"
    )


def _build_star_edges(tile: pa.Table, threshold_percent: int) -> pa.Table:
    node, component, sizes, is_centre = (
        tile[name].to_numpy()
        for name in ("node", "component", "n_shingles", "is_centre")
    )
    edges = [np.empty((2, 0), np.int64)]
    centres = np.flatnonzero(is_centre)
    for centre, candidates in find_candidate_matches(
        sizes, tile["parity"].to_pylist(), centres, threshold_percent
    ):
        neighbours = node[
            candidates[
                ~is_centre[candidates] & (component[candidates] != component[centre])
            ]
        ]
        edges.append(
            [np.maximum(neighbours, node[centre]), np.minimum(neighbours, node[centre])]
        )
    return pa.table(list(np.concatenate(edges, axis=1)), ["node", "neighbour"])
