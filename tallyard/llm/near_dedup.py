"""Near-duplicate detection using MinHash buckets and star-shaped candidate edges.

1. Sketch all texts in one pass and collapse exact duplicates to a single representative.
2. Compare each bucket member with one hub, so ``n`` members produce ``n - 1`` candidate pairs.
3. Use :mod:`tallyard.llm.outsiders` to find members that match each other but not the hub.

Every edge is verified against the full shingle sets.
"""

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.arrays import build_exact_shingles
from tallyard.llm.minhash import SKETCH_SCHEMA, SimilarityConfig, MinHashSketcher
from tallyard.llm.outsiders import find_cross_component_edges
from tallyard.llm.rows import (
    limit_arrow_batches,
    row_key,
    get_texts_by_id,
    text_or_empty,
    drop_duplicate_documents,
)
from tallyard.operators.components import connected_components
from tallyard.operators.joins import lookup, salted_join
from tallyard.scratch import checkpoint

PAIRS_PER_TASK = 10_000


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. ``component_id`` is the minimum
    id in the connected component, and that document is kept. Rows with no words, a null text or a
    null id have no edges and are kept. Duplicate rows get the same result, and different texts with
    the same id share their edges. Other columns are ignored.
    """
    return _compute_dedup_decisions(docs, similarity).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, deduplicated, with all columns."""
    return drop_duplicate_documents(docs, _compute_dedup_decisions(docs, similarity))


def _compute_dedup_decisions(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    limit_arrow_batches(docs.sparkSession)
    rows = _sketch_documents(docs, similarity)
    nodes = rows.filter(F.col("node") == F.col("key.doc_id"))
    members = _find_shared_buckets(nodes)

    hub_edges = _verify_edges(_build_hub_edges(members), docs, similarity)
    components = connected_components(hub_edges)
    labelled_members = lookup(members, components, ["node"], "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    sketches = nodes.select("node", "n_shingles", "parity")
    cross_edges = _verify_edges(
        find_cross_component_edges(labelled_members, sketches, docs, similarity),
        docs,
        similarity,
    )
    if not cross_edges.isEmpty():
        components = connected_components(cross_edges.union(components))

    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    canonical_ids = lookup(components, min_ids, ["component"]).select(
        "node", "smallest"
    )
    component_id = F.coalesce("smallest", "node", "key.doc_id")
    return lookup(
        rows.select("node", "key", "n_shingles"), canonical_ids, ["node"], "left"
    ).select(
        "key",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
    )


def _sketch_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's sketch and ``node`` (minimum id for its text; null if no id or words)."""
    sketcher = MinHashSketcher(similarity)

    @F.arrow_udf(SKETCH_SCHEMA)
    def sketch(texts: pa.Array) -> pa.Array:
        return sketcher.sketch(texts)

    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    sketches = docs.select(row_key(), digest, sketch(text_or_empty()).alias("sketch"))
    rows = checkpoint(sketches.select("key", "digest", "sketch.*"))
    exact_duplicates = (
        rows.groupBy("digest")
        .agg(F.min("key.doc_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    is_matchable = (F.col("n_shingles") > 0) & F.col("key.doc_id").isNotNull()
    return lookup(
        rows, exact_duplicates, ["digest"], "left", few_match=True
    ).withColumn("node", F.when(is_matchable, F.coalesce("original", "key.doc_id")))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, company)`` for buckets with at least two members.

    ``company`` is the total size of a node's buckets. It is highest for the original text in a
    cluster of near duplicates, which makes that text the best hub.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().filter(F.col("count") > 1)
    shared_members = lookup(
        members, bucket_sizes, ["bucket"], few_match=True
    ).distinct()
    hub_score = F.sum("count").over(Window.partitionBy("node"))
    return checkpoint(
        shared_members.select("bucket", "node", hub_score.alias("company"))
    )


def _build_hub_edges(members: DataFrame) -> DataFrame:
    hub = F.min_by("node", F.struct(-F.col("company"), "node"))
    hubs = members.groupBy("bucket").agg(hub.alias("neighbour"))
    return lookup(members, hubs, ["bucket"]).filter(F.col("node") != F.col("neighbour"))


def _verify_edges(
    edges: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``(node, neighbour)`` edges whose exact Jaccard similarity meets the threshold."""

    @F.arrow_udf("boolean")
    def is_similar(texts: pa.Array, hubs: pa.Array) -> pa.Array:
        # Rows arrive sorted by hub, so each hub's shingle set is built once for all its edges.
        @lru_cache(maxsize=2)
        def get_shingle_set(text: bytes) -> set:
            return set(
                build_exact_shingles(text.lower().split(), similarity.shingle_words)
            )

        results = []
        for text, hub in zip(texts, hubs):
            hub_set = get_shingle_set(hub.as_py())
            node_set = get_shingle_set(text.as_py())
            overlap = len(node_set & hub_set)
            results.append(
                100 * overlap
                >= similarity.percent * (len(node_set) + len(hub_set) - overlap)
            )
        return pa.array(results, pa.bool_())

    edges = checkpoint(edges.select("node", "neighbour").distinct())
    if edges.isEmpty():
        return edges
    texts = checkpoint(
        get_texts_by_id(docs, edges.select(F.explode(F.array("node", "neighbour"))))
    )
    texts = texts.filter(F.col("text").rlike(r"\S")).select(
        "doc_id", F.col("text").cast("binary")
    )
    pairs = salted_join(
        edges, texts.toDF("node", "text"), ["node"], "inner", PAIRS_PER_TASK
    )
    hubs = texts.toDF("neighbour", "hub")
    pairs = salted_join(pairs, hubs, ["neighbour"], "inner", PAIRS_PER_TASK)
    return checkpoint(
        pairs.filter(is_similar("text", "hub")).select("node", "neighbour")
    )
