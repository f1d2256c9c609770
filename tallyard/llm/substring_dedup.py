"""Remove long passages that are exact or near duplicates of a passage in an earlier document.

1. Convert each text to compact windows, shuffle them by min-hash and link them to earlier windows.
2. Shuffle the links by document and use an interval join to keep the ranges on which enough hash
   functions agree.
3. Extract excerpts from the sources and join them to the candidate documents for verification.
4. Check remaining words that might match a different source against all the other sources.

A preliminary count finds hot keys: min-hashes so frequent that they must be split to avoid skew.
Their windows are compared within a batch first, then within a relay (a group of batches), and only
the first occurrence in each relay is compared across relays.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import prevent_filter_pushdown
from tallyard.functions.numbers import total
from tallyard.llm.arrays import hash_shingles, iter_batch_slices, split_words
from tallyard.llm.compact_windows import (
    LINK_DTYPE,
    PassageConfig,
    concatenate_records,
    find_windows,
    get_first_hot_windows,
    merge_linked_intervals,
    link_windows,
    mark_ambiguous_windows,
    keep_first_document_per_key,
    locate_windows,
    assign_relay_partition,
    split_hot_windows,
)
from tallyard.llm.hidden_sources import find_additional_ranges
from tallyard.llm.packets import PACKET_SCHEMA, pack_by_hash, unpack
from tallyard.llm.passage_check import verify_passages
from tallyard.llm.rows import (
    limit_arrow_batches,
    row_key,
    compute_shard_count,
    get_texts_by_id,
    valid_utf8_text,
)
from tallyard.operators.joins import lookup, salted_join
from tallyard.scratch import checkpoint, eager_shuffle_cleanup

TEXT_BYTES_PER_SHARD = 4 * 1024**2
# A min-hash with at least this many windows is a hot key and gets split. At most HOT_KEYS keys
# (8 MB) are split; any key beyond that cap holds less than a millionth of all windows.
HOT_WINDOWS = 20_000
HOT_KEYS = 1_000_000
# A relay receives one record per hot span from each of its batches: about 30,000 records, or 4 MB.
TEXT_BYTES_PER_RELAY = 128 * 1024**3
WORDS_PER_BUNDLE = 100_000

_RANGES = (
    "doc_id long, source_id long, start int, end int, source_start int, source_end int"
)
_PASSAGES = "array<struct<start: int, end: int, source_id: long, similarity: double>>"


def remove_repeated_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return ``doc_id``, duplicate ``passages``, ``removed_chars`` and remaining ``text`` per row.

    Each passage has a ``start`` and an exclusive ``end`` in code points, the ``source_id`` of a
    matching document with a smaller id, and their ``similarity``. The first occurrence is therefore
    kept, as are repeats within a document. Words are split on ASCII whitespace, and only A to Z are
    lowercased. Null texts are treated as empty, and rows with a null id are not deduplicated. Rows
    that share an id are all kept and are not sources for each other. Other columns are ignored.
    """
    limit_arrow_batches(docs.sparkSession)
    keyed_docs = docs.select(row_key(), valid_utf8_text().alias("text"))
    with eager_shuffle_cleanup(docs.sparkSession):
        annotated = lookup(
            keyed_docs,
            _find_repeated_passages(docs, config),
            ["key"],
            "left",
            few_match=True,
        )
    removed_chars = F.aggregate(
        "passages", F.lit(0), lambda acc, p: acc + p["end"] - p["start"]
    )
    return annotated.withColumn("passages", F.coalesce("passages", F.array())).select(
        "key.doc_id",
        "passages",
        removed_chars.cast("long").alias("removed_chars"),
        _strip_passages(F.col("text"), F.col("passages")).alias("text"),
    )


def _find_repeated_passages(docs: DataFrame, config: PassageConfig) -> DataFrame:
    """Return ``(key, passages)`` for texts with duplicates, reverifying any with extra sources."""
    candidates = checkpoint(_find_candidate_ranges(docs, config))
    is_ambiguous = F.col("doc_id") == F.col("source_id")
    ranges = candidates.filter(~is_ambiguous)
    verified = checkpoint(_verify_ranges(ranges, docs, config))
    extra_ranges = checkpoint(
        find_additional_ranges(candidates.filter(is_ambiguous), verified, docs, config)
    )
    if extra_ranges.isEmpty():
        return verified
    recheck_ids = extra_ranges.select("doc_id").distinct()
    ranges = ranges.join(recheck_ids, "doc_id", "left_semi").unionByName(extra_ranges)
    unchanged = verified.join(
        recheck_ids, F.col("key.doc_id") == F.col("doc_id"), "left_anti"
    )
    return unchanged.union(_verify_ranges(checkpoint(ranges), docs, config))


def _find_candidate_ranges(docs: DataFrame, config: PassageConfig) -> DataFrame:
    """Return the ranges to verify, plus ambiguous ranges marked by ``source_id == doc_id``."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    (total_bytes,) = texts.agg(total(F.octet_length("text"))).first()
    shards = range(
        compute_shard_count(docs.sparkSession, total_bytes, TEXT_BYTES_PER_SHARD)
    )
    num_relays = max(1, math.ceil(total_bytes / TEXT_BYTES_PER_RELAY))

    def merge_links(packets: pa.Table) -> pa.Table:
        return merge_linked_intervals(unpack(packets, LINK_DTYPE), config)

    return (
        _build_link_packets(texts, config, shards, num_relays)
        .groupBy("shard")
        .applyInArrow(merge_links, _RANGES)
    )


def _build_link_packets(
    texts: DataFrame, config: PassageConfig, shards: range, num_relays: int
) -> DataFrame:
    """Build link packets sharded by document. With one relay, the cross-relay stage is skipped."""
    hot_keys = _find_hot_keys(texts, config)
    span_shards = range(shards.stop, 2 * shards.stop) if num_relays > 1 else shards

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows in _iter_windows(batches, config):
            first_hot_windows = get_first_hot_windows(windows, hot_keys)
            windows, spans = split_hot_windows(windows, hot_keys, config.span)
            spans = np.concatenate([spans, first_hot_windows])
            yield pack_by_hash(windows, "key", shards)
            if len(spans):
                yield pack_by_hash(
                    spans, "key", span_shards, assign_relay_partition(spans, num_relays)
                )

    def emit_links(packets: pa.Table) -> pa.Table:
        windows = unpack(packets, config.window_type)
        links = np.concatenate(
            [link_windows(windows, config), mark_ambiguous_windows(windows, config)]
        )
        return pa.table(pack_by_hash(links, "doc", shards))

    def emit_links_and_spans(packets: pa.Table) -> pa.Table:
        if packets["shard"][0].as_py() in shards:
            return emit_links(packets)
        spans = keep_first_document_per_key(unpack(packets, config.window_type))
        return pa.concat_tables(
            [emit_links(packets), pa.table(pack_by_hash(spans, "key", span_shards))]
        )

    windows = texts.mapInArrow(emit_windows, PACKET_SCHEMA).groupBy("shard")
    if num_relays == 1:
        return windows.applyInArrow(emit_links, PACKET_SCHEMA)
    emitted = checkpoint(windows.applyInArrow(emit_links_and_spans, PACKET_SCHEMA))
    is_link_shard = F.col("shard") < shards.stop
    cross_relay_links = (
        emitted.filter(~is_link_shard)
        .groupBy("shard")
        .applyInArrow(emit_links, PACKET_SCHEMA)
    )
    return emitted.filter(is_link_shard).union(cross_relay_links)


def _iter_windows(
    batches: Iterator[pa.RecordBatch], config: PassageConfig
) -> Iterator[np.ndarray]:
    for batch in batches:
        ids, texts = batch["doc_id"].to_numpy(), batch["text"]
        if parts := [
            find_windows(ids[part], texts[part], config)
            for part in iter_batch_slices(texts)
        ]:
            yield concatenate_records(parts)


def _find_hot_keys(texts: DataFrame, config: PassageConfig) -> np.ndarray:
    """Return the most frequent min-hashes.

    A key's only occurrence in a batch is not counted, since splitting it gains nothing.
    """

    def iter_min_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
        for part in iter_batch_slices(texts):
            tokens, offsets = hash_shingles(
                split_words(texts[part]), config.shingle_words
            )
            yield from (
                windows.key for windows in locate_windows(tokens, offsets, config)
            )

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if parts := list(iter_min_hashes(batch["text"])):
                keys, counts = np.unique(
                    np.concatenate(parts).view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {"key": keys[counts > 1], "windows": counts[counts > 1]}
                )

    hot_keys = (
        texts.mapInArrow(count_keys, "key long, windows long")
        .groupBy("key")
        .agg(F.sum("windows").alias("windows"))
        .filter(F.col("windows") >= HOT_WINDOWS)
        .orderBy(F.desc("windows"), "key")
        .limit(HOT_KEYS)
    )
    return hot_keys.toArrow()["key"].to_numpy().astype(np.uint64)


def _verify_ranges(
    ranges: DataFrame, docs: DataFrame, config: PassageConfig
) -> DataFrame:
    """Return ``(key, passages)`` for texts with at least one confirmed candidate range."""
    fields = {
        "start": "int32",
        "end": "int32",
        "source_id": "int64",
        "similarity": "double",
    }
    passages_type = pa.list_(pa.struct(fields))

    @F.arrow_udf("array<binary>")
    def extract_excerpts(sources: pa.Array, requests: pa.Array) -> pa.Array:
        excerpts = []
        for source, requested_ranges in zip(sources, requests):
            words = source.as_py().encode().lower().split()
            excerpts.append(
                [
                    b" ".join(words[r["source_start"] : r["source_end"]])
                    for r in requested_ranges.as_py()
                ]
            )
        return pa.array(excerpts, pa.list_(pa.binary()))

    @F.arrow_udf(_PASSAGES)
    def verify(texts: pa.Array, excerpts: pa.Array) -> pa.Array:
        pairs = zip(texts, excerpts)
        passages = [
            verify_passages(text.as_py(), doc_excerpts.as_py(), config)
            for text, doc_excerpts in pairs
        ]
        return pa.array(passages, passages_type)

    candidates, sources = (
        get_texts_by_id(docs, ranges.select(name)) for name in ("doc_id", "source_id")
    )
    # A source is split into words once per request bundle; heavily used sources get many bundles.
    requested_words = F.sum(F.col("source_end") - F.col("source_start"))
    bundle_count = F.ceil(requested_words / WORDS_PER_BUNDLE).alias("bundles")
    bundles_per_source = ranges.groupBy("source_id").agg(bundle_count)
    requests = checkpoint(
        lookup(ranges, bundles_per_source, ["source_id"])
        .groupBy("source_id", F.pmod(F.xxhash64("doc_id"), "bundles").alias("bundle"))
        .agg(F.collect_list(F.struct(*ranges.columns)).alias("wanted"))
        .withColumnRenamed("source_id", "doc_id")
    )
    excerpts = (
        salted_join(requests, sources, ["doc_id"], rows_per_salt=1)
        .select("wanted", extract_excerpts(valid_utf8_text(), "wanted").alias("words"))
        .select(F.inline(F.arrays_zip("wanted", "words")))
        .select("wanted.*", "words")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("start", "end", "source_id", "words")).alias(
                "excerpts"
            )
        )
    )
    return (
        candidates.join(excerpts, "doc_id")
        .select(
            row_key(),
            prevent_filter_pushdown(verify(valid_utf8_text(), "excerpts")).alias(
                "passages"
            ),
        )
        .filter(F.size("passages") > 0)
    )


def _strip_passages(text: Column, passages: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), passages["end"])
    ends = F.concat(passages["start"], F.array(F.length(text)))
    remaining_segments = F.zip_with(
        starts, ends, lambda start, end: F.substr(text, start + 1, end - start)
    )
    return F.when(F.size(passages) > 0, F.array_join(remaining_segments, "")).otherwise(
        text
    )
