"""Find near-duplicate sources missed by comparing only with the first document per min-hash.

Star pairing checks one candidate per min-hash, which may contain only a fragment or a more heavily
edited copy of a passage. Text regions whose windows have other candidates are therefore rechecked.
A word is *unresolved* if it is not yet marked for removal, although enough of the shingles around
it occur in earlier documents. Each window with an unresolved word is compared, in tiles, with all
distinct earlier contexts of its min-hash. Large groups that share only text already marked for
removal have no unresolved words and take linear time.
"""

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyard.functions.numbers import total
from tallyard.llm.arrays import (
    hash_shingles,
    mark_run_starts,
    iter_batch_slices,
    split_words,
    to_offsets,
)
from tallyard.llm.compact_windows import PassageConfig, locate_windows
from tallyard.llm.packets import PACKET_SCHEMA, pack_by_hash, pack_by_shard, unpack
from tallyard.llm.passage_check import similar_ranges
from tallyard.llm.rows import (
    row_key,
    compute_shard_count,
    get_texts_by_id,
    valid_utf8_text,
)
from tallyard.llm.source_sieve import SOURCES_PER_BATCH, SourcePrefilter
from tallyard.operators.joins import lookup
from tallyard.scratch import checkpoint

TILE_CONTEXTS = 2_000

_BYTES_PER_BUNDLE = 2 * 1024**2
_ROWS_AT_ONCE = 2_000
_ROUNDING = 0.01
# A document's ``words`` from offset ``start``. ``flags`` marks removal candidates, or is null.
_PLACE = {
    "doc_id": pa.int64(),
    "start": pa.int32(),
    "words": pa.string(),
    "flags": pa.binary(),
}
_STRETCHES = pa.schema(_PLACE)
_CONTEXTS = pa.schema({"tile": pa.int64(), **_PLACE, "is_source": pa.bool_()})
# A context stored as the word range ``[low, high)`` of the region whose id is ``stretch``.
_OUTLINES = pa.schema(
    dict.fromkeys(["min_hash", "doc_id", "stretch"], pa.int64())
    | {
        "low": pa.int32(),
        "high": pa.int32(),
        "digest": pa.binary(),
        "flags": pa.binary(),
    }
)
_RANGES = pa.schema(
    dict.fromkeys(["doc_id", "source_id"], pa.int64())
    | dict.fromkeys(["start", "end", "source_start", "source_end"], pa.int32())
)
# A token, its index (``number``) among a shard's distinct tokens, and its min and max doc id there.
_HELD = np.dtype(
    [
        ("token", "u8"),
        ("bundle", "i4"),
        ("number", "i4"),
        ("first_id", "i8"),
        ("last_id", "i8"),
    ]
)
_SHARED = np.dtype([("number", "i4"), ("first_id", "i8")])


def find_additional_ranges(
    ambiguous_ranges: DataFrame,
    verified: DataFrame,
    docs: DataFrame,
    config: PassageConfig,
) -> DataFrame:
    """Return document and source word ranges that contain passages missing from ``verified``.

    ``ambiguous_ranges`` has columns ``(doc_id, start, end)``; ``verified`` has ``(key, passages)``.
    """
    regions = _different(
        _extract_ambiguous_regions(ambiguous_ranges, verified, docs),
        ["words"],
        ["doc_id", "start"],
    )
    regions = checkpoint(regions.withColumn("stretch", F.monotonically_increasing_id()))
    summaries = checkpoint(_build_window_summaries(regions, config))
    candidates = lookup(
        summaries,
        _find_unresolved_min_hashes(summaries),
        ["min_hash"],
        "left_semi",
        few_match=True,
    )
    candidates = _different(
        candidates, ["min_hash", "digest"], ["doc_id", "stretch", "low", "high"]
    )
    tiled = checkpoint(_in_tiles(checkpoint(candidates)))
    num_shards = compute_shard_count(docs.sparkSession, tiled.count(), _ROWS_AT_ONCE)
    matches = checkpoint(
        _attach_context_words(tiled, regions)
        .withColumn("shard", F.pmod("tile", F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda tiles: _search_tiles(tiles, config), from_arrow_schema(_RANGES)
        )
    )
    # A passage may extend beyond the window that matched its source.
    margin = 2 * config.span
    starts = {
        name: F.greatest(F.col(name) - margin, F.lit(0))
        for name in ("start", "source_start")
    }
    ends = {name: F.col(name) + margin for name in ("end", "source_end")}
    return matches.union(matches.withColumns(starts | ends)).distinct()


def _extract_ambiguous_regions(
    ambiguous_ranges: DataFrame, verified: DataFrame, docs: DataFrame
) -> DataFrame:
    """Extract each region's words and flag those outside any verified passage."""

    def extract_regions(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in batch.to_pylist():
            text = row["text"]
            keep_mask = bytearray()
            offset = 0
            for passage in row["passages"] or []:
                keep_mask += b"\1" * len(
                    text[offset : passage["start"]].encode().split()
                )
                keep_mask += b"\0" * len(
                    text[passage["start"] : passage["end"]].encode().split()
                )
                offset = passage["end"]
            words = text.encode().lower().split()
            keep_mask = bytes(keep_mask).ljust(len(words), b"\1")
            for region in (
                slice(bounds["start"], bounds["end"]) for bounds in row["wanted"]
            ):
                flags = keep_mask[region] if 1 in keep_mask[region] else None
                yield row["doc_id"], region.start, b" ".join(words[region]), flags

    ranges_by_doc = ambiguous_ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("wanted")
    )
    passages_by_key = F.map_from_entries(F.collect_list(F.struct("key", "passages")))
    passages_by_doc = verified.groupBy(F.col("key.doc_id").alias("doc_id")).agg(
        passages_by_key.alias("cut")
    )
    # Join the ranges and passages first to avoid an extra shuffle of the texts.
    texts = (
        get_texts_by_id(docs, ambiguous_ranges.select("doc_id"))
        .join(ranges_by_doc.join(passages_by_doc, "doc_id", "left"), "doc_id")
        .withColumn("passages", F.try_element_at("cut", row_key()))
        .select("doc_id", valid_utf8_text().alias("text"), "wanted", "passages")
    )
    return _flat_map_batches(texts, extract_regions, _STRETCHES)


def _different(
    df: DataFrame, content: list[str], position_cols: list[str]
) -> DataFrame:
    """Deduplicate source-only rows (null ``flags``) by content, keeping the first occurrence."""
    return (
        df.groupBy(
            *content,
            "flags",
            F.when(F.col("flags").isNotNull(), F.struct(*position_cols)),
        )
        .agg(F.min(F.struct(*position_cols)).alias("first"))
        .select(*content, "first.*", "flags")
    )


def _build_window_summaries(regions: DataFrame, config: PassageConfig) -> DataFrame:
    """Look up which tokens occur in multiple documents, then summarize each window's context.

    Each shard of regions requests each distinct token once, so common tokens are not hot keys.
    """
    (total_bytes,) = regions.agg(total(F.octet_length("words"))).first()
    shards = range(
        compute_shard_count(regions.sparkSession, total_bytes, _BYTES_PER_BUNDLE)
    )

    def build_token_requests(shard_regions: pa.Table) -> pa.Table:
        tokens, offsets = _hash_tokens(shard_regions["words"], config)
        doc_ids = shard_regions["doc_id"].to_numpy().repeat(np.diff(offsets))
        token_docs, _ = _index_token_documents(tokens, doc_ids, doc_ids)
        token_docs["bundle"] = shard_regions["shard"][0].as_py()
        return pa.table(pack_by_hash(token_docs, "token", shards))

    def find_shared_tokens(packets: pa.Table) -> pa.Table:
        requested = unpack(packets, _HELD)
        token_docs = np.take(
            *_index_token_documents(
                requested["token"], requested["first_id"], requested["last_id"]
            )
        )
        is_shared = token_docs["first_id"] < token_docs["last_id"]
        shared = np.empty(len(requested), _SHARED)
        shard_ids = requested["bundle"].astype(np.int64)
        shared["number"], shared["first_id"] = (
            requested["number"],
            token_docs["first_id"],
        )
        return pa.table(
            pack_by_shard(shared.compress(is_shared), shard_ids[is_shared], shards)
        )

    def summarize_windows(shard_regions: pa.Table, packets: pa.Table) -> pa.Table:
        if not len(packets):
            return _OUTLINES.empty_table()
        return _build_context_ranges(shard_regions, unpack(packets, _SHARED), config)

    def group_by_shard() -> GroupedData:
        shard = F.pmod(F.xxhash64("stretch"), F.lit(len(shards)))
        return regions.withColumn("shard", shard).groupBy("shard")

    requests = (
        group_by_shard()
        .applyInArrow(build_token_requests, PACKET_SCHEMA)
        .groupBy("shard")
    )
    responses = requests.applyInArrow(find_shared_tokens, PACKET_SCHEMA).groupBy(
        "shard"
    )
    return (
        group_by_shard()
        .cogroup(responses)
        .applyInArrow(summarize_windows, from_arrow_schema(_OUTLINES))
    )


def _hash_tokens(
    words: pa.ChunkedArray, config: PassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    words, width = words.combine_chunks(), config.shingle_words
    tokens, offsets = zip(
        *(
            hash_shingles(split_words(words[batch]), width)
            for batch in iter_batch_slices(words)
        )
    )
    return np.concatenate(tokens), to_offsets(
        np.concatenate(list(map(np.diff, offsets)))
    )


def _index_token_documents(
    tokens: np.ndarray, first_ids: np.ndarray, last_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens with their min and max doc ids, and the inverse index."""
    unique_tokens, inverse = np.unique(tokens, return_inverse=True)
    token_docs = np.zeros(len(unique_tokens), _HELD)
    token_docs["token"], token_docs["number"] = unique_tokens, np.arange(
        len(unique_tokens)
    )
    for name, doc_ids, reducer in (
        ("first_id", first_ids, np.minimum),
        ("last_id", last_ids, np.maximum),
    ):
        token_docs[name][inverse] = doc_ids
        reducer.at(token_docs[name], inverse, doc_ids)
    return token_docs, inverse


def _build_context_ranges(
    regions: pa.Table, shared_tokens: np.ndarray, config: PassageConfig
) -> pa.Table:
    """Return each window's context: its word range, trimmed of ends found in no other document."""
    tokens, offsets = _hash_tokens(regions["words"], config)
    unique_tokens, inverse = np.unique(tokens, return_inverse=True)
    first_ids = np.full(len(unique_tokens), sentinel := np.iinfo(np.int64).max)
    first_ids[shared_tokens["number"]] = shared_tokens["first_id"]
    shared_positions = np.flatnonzero(first_ids[inverse] < sentinel)
    is_seen = first_ids[inverse] < regions["doc_id"].to_numpy().repeat(np.diff(offsets))

    windows = (batch[1:] for batch in locate_windows(tokens, offsets, config))
    min_hashes, starts, counts = map(np.concatenate, zip(*windows))
    first, end = np.searchsorted(
        shared_positions, [starts, starts + counts + config.span - 1]
    )
    lows, ends = (
        shared_positions.take(first, mode="clip"),
        shared_positions[end - 1] + 1,
    )
    is_long_enough = (first < end) & (ends - lows >= config.span)
    min_hashes, lows, ends = (
        min_hashes[is_long_enough].view(np.int64),
        lows[is_long_enough],
        ends[is_long_enough],
    )
    token_slices = map(
        tokens.data.__getitem__, map(slice, lows.tolist(), ends.tolist())
    )
    digests = [blake2b(part, digest_size=16).digest() for part in token_slices]
    region_indices = np.searchsorted(offsets, lows, "right") - 1
    lows, highs = (
        lows - offsets[region_indices],
        ends - offsets[region_indices] + config.shingle_words - 1,
    )

    unresolved_masks = regions["flags"].fill_null(b"").to_pylist()
    for region_idx in np.unique(region_indices).tolist():
        if unresolved_masks[region_idx]:
            region = slice(offsets[region_idx], offsets[region_idx + 1])
            is_candidate = _mark_candidate_words(
                tokens[region], is_seen[region], config
            )
            unresolved_masks[region_idx] = (
                is_candidate & np.frombuffer(unresolved_masks[region_idx], bool)
            ).tobytes()
    flags = [
        part if 1 in (part := unresolved_masks[region_idx][low:high]) else None
        for region_idx, low, high in zip(
            region_indices.tolist(), lows.tolist(), highs.tolist()
        )
    ]
    id_columns = regions.select(["doc_id", "stretch"]).take(region_indices).columns
    return pa.table(
        [min_hashes, *id_columns, lows, highs, digests, flags], schema=_OUTLINES
    )


def _mark_candidate_words(
    tokens: np.ndarray, is_seen: np.ndarray, config: PassageConfig
) -> np.ndarray:
    """Mark the words that would be in a passage if one source had every previously seen token.

    A passage starts and ends with seen tokens, and unseen tokens lower its similarity. Repeated
    unseen tokens count only once in a set, so they are not penalized here.
    """
    positions = np.arange(len(tokens))
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    scores = np.where(
        is_seen, 1 - config.similarity, -config.similarity * (counts[inverse] == 1)
    )
    prefix_sums = np.append(0, scores.cumsum())
    suffix_max = np.maximum.accumulate(
        np.where(is_seen, prefix_sums[1:], -np.inf)[::-1]
    )
    ends = len(tokens) - np.searchsorted(suffix_max, prefix_sums[:-1] - _ROUNDING)
    ends = (ends + config.shingle_words - 1) * (
        is_seen & (ends - positions >= config.span)
    )
    max_ends = np.maximum.accumulate(
        np.append(ends, np.zeros(config.shingle_words - 1, int))
    )
    return max_ends > np.arange(len(max_ends))


def _find_unresolved_min_hashes(contexts: DataFrame) -> DataFrame:
    """Return min-hashes shared by an unresolved context and an earlier document, with counts."""
    is_unresolved = F.col("flags").isNotNull()
    return (
        contexts.groupBy("min_hash")
        .agg(
            F.count("*").alias("sources"),
            F.count_if(is_unresolved).alias("open"),
            (F.min("doc_id") < F.max(F.when(is_unresolved, F.col("doc_id")))).alias(
                "has_pairs"
            ),
        )
        .where("has_pairs")
    )


def _attach_context_words(summaries: DataFrame, regions: DataFrame) -> DataFrame:
    """Join window summaries to their regions and extract each context's words."""

    def extract_contexts(batch: pa.RecordBatch) -> Iterator[tuple]:
        fields = batch["wanted"].flatten().flatten()
        contexts = zip(
            *(field.to_numpy(zero_copy_only=False).tolist() for field in fields)
        )
        rows = batch.select(["doc_id", "start", "words"]).to_pylist()
        for row, count in zip(rows, batch["wanted"].value_lengths().to_pylist()):
            words = row["words"].encode().split()
            for tile, low, high, *rest in islice(contexts, count):
                yield tile, row["doc_id"], row["start"] + low, b" ".join(
                    words[low:high]
                ), *rest

    summary = F.struct("tile", "low", "high", "flags", "is_source")
    summaries_by_region = summaries.groupBy("stretch").agg(
        F.collect_list(summary).alias("wanted")
    )
    return _flat_map_batches(
        regions.join(summaries_by_region.hint("merge"), "stretch"),
        extract_contexts,
        _CONTEXTS,
    )


def _in_tiles(contexts: DataFrame) -> DataFrame:
    """Replicate rows into tiles pairing each unresolved block with each source block per min-hash."""
    with_counts = lookup(contexts, _find_unresolved_min_hashes(contexts), ["min_hash"])

    def assign_block(count_col: str) -> Column:
        return F.pmod(
            F.xxhash64("doc_id", "low", "digest"),
            F.ceil(F.col(count_col) / TILE_CONTEXTS),
        )

    def explode_blocks(count_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(count_col) / TILE_CONTEXTS) - 1)
        )

    assigned_blocks = {
        "own_open": assign_block("open"),
        "own_source": assign_block("sources"),
    }
    with_counts = with_counts.withColumns(assigned_blocks)
    is_unresolved = F.col("flags").isNotNull()
    blocks = {"open_block": explode_blocks("open"), "source_block": F.col("own_source")}
    sources = with_counts.withColumns(blocks)
    blocks = {
        "open_block": F.col("own_open"),
        "source_block": explode_blocks("sources"),
    }
    is_source = F.col("source_block") == F.col("own_source")
    return sources.union(
        with_counts.where(is_unresolved).withColumns(blocks).where(~is_source)
    ).select(
        F.xxhash64("min_hash", "open_block", "source_block").alias("tile"),
        "stretch",
        "low",
        "high",
        F.when(F.col("open_block") == F.col("own_open"), F.col("flags")).alias("flags"),
        is_source.alias("is_source"),
    )


def _search_tiles(tiles: pa.Table, config: PassageConfig) -> pa.Table:
    tiles = tiles.sort_by(
        [(name, "ascending") for name in ("tile", "doc_id", "start", "words")]
    )
    matches = [
        dict(zip(_RANGES.names, match)) for match in _iter_tile_matches(tiles, config)
    ]
    return pa.Table.from_pylist(matches, _RANGES)


def _iter_tile_matches(tiles: pa.Table, config: PassageConfig) -> Iterator[tuple]:
    """Match each unresolved context to its tile's earlier sources until none can remove more."""
    tile_ids, doc_ids, starts, is_source = (
        tiles[name].to_numpy() for name in ("tile", "doc_id", "start", "is_source")
    )
    prefilter = SourcePrefilter(tile_ids, *_hash_tokens(tiles["words"], config), config)
    for is_unresolved, flags in zip(prefilter.is_open, tiles["flags"].to_pylist()):
        if flags:
            is_unresolved[: len(flags)] = np.frombuffer(flags, bool)

    def verify_pair(query: int, source: int) -> tuple | None:
        query_words, source_words = (
            tiles["words"][row].as_py().encode().split() for row in (query, source)
        )
        is_unresolved = prefilter.is_open[query]
        count_before = prefilter.is_open[query].sum()
        for start, end, _ in similar_ranges(query_words, source_words, config):
            is_unresolved[start:end] = False
        if is_unresolved.sum() == count_before:
            return None
        query_range = starts[query], starts[query] + len(query_words)
        return (
            doc_ids[query],
            doc_ids[source],
            *query_range,
            starts[source],
            starts[source] + len(source_words),
        )

    # A context's candidate sources are ``all_sources[first:end]``.
    all_sources = np.flatnonzero(is_source)
    sources_before = to_offsets(is_source)[:-1]
    first = np.maximum.accumulate(sources_before * mark_run_starts(tile_ids))
    end = np.maximum.accumulate(sources_before * mark_run_starts(tile_ids, doc_ids))
    for offset in range(0, (end - first).max(), SOURCES_PER_BATCH):
        queries = np.flatnonzero((first + offset < end) & prefilter.is_open.any(axis=1))
        indices = first[queries, None] + offset + np.arange(SOURCES_PER_BATCH)
        pending = np.where(
            indices < end[queries, None], all_sources.take(indices, mode="clip"), -1
        )
        while len(queries):
            pending[~prefilter.hopeful(queries, pending)] = -1
            for row in np.flatnonzero((pending >= 0).any(axis=1)):
                for column in np.flatnonzero(pending[row] >= 0):
                    source, pending[row, column] = pending[row, column], -1
                    if match := verify_pair(queries[row], source):
                        yield match
                        # Fewer words are unresolved now, so prefilter the remaining sources again.
                        break
            is_active = (pending >= 0).any(axis=1) & prefilter.is_open[queries].any(
                axis=1
            )
            queries = queries[is_active]
            pending = pending[is_active]


def _flat_map_batches(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    """Apply ``func`` to each Arrow batch and emit the resulting tuples in small batches."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in func(batch))
        while chunk := list(islice(rows, _ROWS_AT_ONCE)):
            yield _to_record_batch(chunk, schema)

    return df.mapInArrow(convert, from_arrow_schema(schema))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema=schema)
