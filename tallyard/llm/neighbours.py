"""Approximate maximum inner product search using LSH collision counting.

Vectors are hash-partitioned by id into shards, and queries into blocks, so identical vectors cannot
cause skew. Each task indexes one shard, searches it for one block of queries and emits only the
local top-k per query. The results are then merged across shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.collision_index import CollisionIndex, LshConfig, lengths

VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 8_192
FEWEST_SHARDS = 4


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    double-precision inner product, and ties go to the smaller id. Results exclude the query's own
    id and vectors of a different dimension; if at most ``k`` vectors remain, all are returned. Rows
    are skipped if the id or vector is null, or the vector is zero or has a null or non-finite
    component. Duplicate ids are deduplicated, keeping the highest score.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = max(FEWEST_SHARDS, math.ceil(vectors.count() / VECTORS_PER_SHARD))
    num_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))

    def assign_partition(num_partitions: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")

    def explode_partitions(num_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

    tile_keys = ("dimensions", "shard", "block")
    tiled_vectors = vectors.select(
        "*",
        assign_partition(num_shards).alias("shard"),
        explode_partitions(num_blocks).alias("block"),
    )
    tiled_queries = queries.select(
        "*",
        explode_partitions(num_shards).alias("shard"),
        assign_partition(num_blocks).alias("block"),
    )
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    shard_results = (
        tiled_vectors.toDF(*tiled_vectors.columns)
        .groupBy(*tile_keys)
        .cogroup(tiled_queries.toDF(*tiled_queries.columns).groupBy(*tile_keys))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, config),
            "query_id long, vec_id long, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return shard_results.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < math.inf, F.lit(False))

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    return df.filter(F.col("vec_id").isNotNull() & is_valid).select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, config: LshConfig
) -> pa.Table:
    """Compute exact scores for all candidates and return the top ``k`` distinct ids per query."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        (ids, vectors), (query_ids, queries) = _to_ids_and_matrix(
            shard
        ), _to_ids_and_matrix(block)
        # Bucket by norm: small vectors would all hash alike if indexed with much larger ones.
        norm_buckets = np.floor(
            2 * (np.log2(lengths(vectors).max()) - np.log2(lengths(vectors)))
        )
        for bucket_rows in (
            np.flatnonzero(norm_buckets == bucket) for bucket in np.unique(norm_buckets)
        ):
            index = CollisionIndex(vectors[bucket_rows], config)
            num_duplicates = len(bucket_rows) - len(np.unique(ids[bucket_rows]))
            for query_idx, candidates in index.candidates(
                queries, k + 1 + num_duplicates
            ):
                candidate_rows = bucket_rows[candidates]
                candidate_rows = candidate_rows[
                    ids[candidate_rows] != query_ids[query_idx]
                ]
                scores = (vectors[candidate_rows] * queries[query_idx]).sum(axis=1)
                order = np.lexsort((ids[candidate_rows], -scores))
                top_k = order[
                    np.sort(
                        np.unique(ids[candidate_rows[order]], return_index=True)[1]
                    )[:k]
                ]
                results.append(
                    (
                        query_ids[query_idx].repeat(len(top_k)),
                        ids[candidate_rows[top_k]],
                        scores[top_k],
                    )
                )
    columns = ["query_id", "vec_id", "score"]
    pairs = pa.table([np.concatenate(chunks) for chunks in zip(*results)], columns)
    # Rows with the same query id or vector id are co-located, so they can be deduplicated here.
    return (
        pairs.group_by(columns[:2])
        .aggregate([("score", "max")])
        .rename_columns(columns)
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = np.asarray(table["embedding"].combine_chunks().flatten(), np.float64)
    return table["vec_id"].to_numpy(), components.reshape(len(table), -1)
