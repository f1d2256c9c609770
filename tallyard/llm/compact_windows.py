"""Compact windows: one record for all the spans of a text that share a min-hash.

Tokens are hashed shingles, and a span is ``span`` consecutive tokens. In the Cartesian tree over
the token hashes, every span that contains a node's token and lies within its subtree has that
token as its min-hash. Only about ``2 / span`` of the subtrees are wide enough for a span (Peng,
Wang and Deng, "Near-duplicate sequence search at scale", 2023). Longer passages chain spans.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyard.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    hash_shingles,
    mix64,
    mark_run_starts,
    split_words,
    expand_group_indices,
)

# A pair of windows with the same min-hash, each covering ``count`` spans from token ``first``.
# ``voters`` is a bitmask of the hash functions under which they are known to match.
LINK_DTYPE = np.dtype(
    [
        ("doc", "i8"),
        ("first", "i4"),
        ("count", "i2"),
        ("source", "i8"),
        ("source_first", "i4"),
        ("source_count", "i2"),
        ("voters", "u4"),
    ]
)

# Multiplicative hash that spreads positions evenly. It is odd, so a modular inverse recovers them.
_HASH_MULTIPLIER = np.uint64(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(0x9E3779B1, -1, 2**32))
_LOW_32_MASK = np.uint64(2**32 - 1)
_LINK_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class PassageConfig:
    """Parameters for near-duplicate passage detection.

    A duplicate has at least ``min_words`` words and a Jaccard similarity of at least ``similarity``
    to an earlier passage, over ``shingle_words``-word shingles. A candidate is verified if its
    min-hashes match under ``votes`` of the ``hashes`` functions. Exact duplicates match under all.
    With the defaults, the false negative rate for a single span at the threshold is 0.2%.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    votes: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.span < 2**15:
            raise ValueError(
                "The shortest passage must have from 1 to 32,767 shingles."
            )
        if not 1 <= self.votes <= self.hashes <= 32:
            raise ValueError("Ask for at least one vote, out of at most 32 hashes.")

    @property
    def span(self) -> int:
        """The minimum passage length in tokens."""
        return self.min_words - self.shingle_words + 1

    @property
    def shared_run(self) -> int:
        """The minimum common run length of two similar spans. Each edit changes several tokens."""
        min_overlap = math.ceil(
            round(2 * self.similarity / (1 + self.similarity) * self.span, 6)
        )
        max_edits = (self.span - min_overlap) // max(1, self.shingle_words - 1)
        return math.ceil(min_overlap / (max_edits + 1))

    @property
    def window_type(self) -> np.dtype:
        """The record dtype for a window of ``count`` spans starting at token ``first``.

        ``context`` stores one bit per token, and ``prints`` one fingerprint per span (first hash
        function only). A ``hot`` window is not compared with every window sharing its min-hash.
        """
        location = [("doc", "i8"), ("first", "i4"), ("count", "i2")]
        content = [
            ("context", "u1", ((2 * self.span + 6) // 8,)),
            ("prints", "u2", (self.span,)),
        ]
        return np.dtype(
            [("key", "u8"), ("function", "u1"), ("hot", "?"), *location, *content]
        )


class WindowPositions(NamedTuple):
    """Windows for one hash function. ``first`` indexes the flattened ``tokens`` of all texts."""

    tokens: np.ndarray
    key: np.ndarray
    first: np.ndarray
    count: np.ndarray


def locate_windows(
    tokens: np.ndarray, offsets: np.ndarray, config: PassageConfig
) -> Iterator[WindowPositions]:
    """Yield window positions for each hash function, without materializing their content."""
    span = config.span
    _, position = expand_group_indices(np.diff(offsets))
    # Break ties by hashed position to keep the tree shallow on repetitive text.
    tie_breaks = position.view(np.uint64) * _HASH_MULTIPLIER & _LOW_32_MASK
    for _ in range(config.hashes):
        tokens = mix64(tokens + GOLDEN_GAMMA)
        left, node, right = _find_wide_subtrees(
            tokens & ~_LOW_32_MASK | tie_breaks, offsets, span
        )
        first = np.maximum(left, node - span + 1)
        yield WindowPositions(
            tokens,
            mix64(tokens[node]),
            first,
            np.minimum(node, right - span) - first + 1,
        )


def find_windows(
    doc_ids: np.ndarray, texts: pa.Array, config: PassageConfig
) -> np.ndarray:
    """Build the compact window records for a batch of texts under every hash function."""
    shingles, offsets = hash_shingles(split_words(texts), config.shingle_words)
    doc_idx = np.arange(len(texts)).repeat(np.diff(offsets))
    context_offsets = 8 * np.arange(config.window_type["context"].shape[0])
    parts = []
    for hash_idx, positions in enumerate(locate_windows(shingles, offsets, config)):
        tokens, key, first, count = positions
        windows = np.zeros(len(key), config.window_type)
        windows["key"], windows["function"], windows["count"] = key, hash_idx, count
        windows["doc"], windows["first"] = (
            doc_ids[doc_idx[first]],
            first - offsets[doc_idx[first]],
        )
        context_idx = first[:, None] + context_offsets
        windows["context"] = _pack_next_eight_bits(tokens).take(
            context_idx, mode="clip"
        )
        if hash_idx == 0:
            windows["prints"] = _compute_span_fingerprints(
                tokens, first, windows["count"], config.span
            )
            # Sorting by fingerprint count improves shuffle compression.
            windows = windows.take(windows["count"].argsort())
        parts.append(windows)
    return concatenate_records(parts)


def concatenate_records(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes to avoid NumPy's field-by-field copy."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def split_hot_windows(
    windows: np.ndarray, hot_keys: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Salt the keys of a batch's windows whose min-hash is too frequent for a single task.

    Salted windows match on min-hash only within their batch. To match across batches, each span is
    also keyed by content and emitted only for the batch's first document with that key. Returns
    the windows and the span records.
    """
    is_hot = np.isin(windows["key"], hot_keys)
    if not is_hot.any():
        return windows, windows[:0]
    hot = _sort_by_doc_position(windows[is_hot])
    window_idx, offset, keys = _compute_span_keys(hot, span)
    doc_ids = hot["doc"][window_idx]
    emit_idx = np.flatnonzero(doc_ids == doc_ids[_find_first_occurrences(keys)])
    # Repetitive text repeats a key within a window; collapse the repeats into one record.
    emit_idx = emit_idx[np.lexsort((keys[emit_idx], window_idx[emit_idx]))]
    run_starts = mark_run_starts(window_idx[emit_idx], keys[emit_idx])
    first = emit_idx[run_starts]
    last = emit_idx[np.roll(run_starts, -1)]
    spans = hot[window_idx[first]]
    spans["first"] += offset[first]
    spans["count"] = offset[last] - offset[first] + 1
    spans["key"], spans["context"], spans["prints"] = keys[first], 0, 0
    hot["key"] = mix64(hot["key"] + hot["doc"][:1].astype(np.uint64) * GOLDEN_GAMMA)
    hot["hot"] = True
    return np.concatenate([windows[~is_hot], hot]), spans


def get_first_hot_windows(windows: np.ndarray, hot_keys: np.ndarray) -> np.ndarray:
    """Return the batch's first window for each hot key, for matching across batches."""
    hot = _sort_by_doc_position(windows[np.isin(windows["key"], hot_keys)])
    return hot[~pd.Index(hot["key"]).duplicated()]


def assign_relay_partition(spans: np.ndarray, num_partitions: int) -> int:
    """Choose the relay partition for a batch's hot spans by hashing the first document ID."""
    return int(mix64(spans["doc"][:1].astype(np.uint64))[0]) % num_partitions


def keep_first_document_per_key(spans: np.ndarray) -> np.ndarray:
    """Deduplicate a relay partition's spans, keeping the first document's records for each key."""
    spans = _sort_by_doc_position(spans)
    return spans[spans["doc"] == spans["doc"][_find_first_occurrences(spans["key"])]]


def link_windows(windows: np.ndarray, config: PassageConfig) -> np.ndarray:
    """Link windows to same-key windows in earlier documents, as star graphs instead of all pairs.

    Each window links to the first with its key and, per span, to the first whose content also
    matches. This prevents a document with only part of a passage from masking the true source.
    Spans with equal fingerprints are treated as identical, so they match under every hash function.
    """
    windows = _sort_by_doc_position(windows.compress(_is_duplicated(windows["key"])))

    def pack_cross_doc_pairs(later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return (later << 32 | earlier)[windows["doc"][earlier] < windows["doc"][later]]

    first_with_key = _find_first_occurrences(windows["key"])
    key_pairs = pack_cross_doc_pairs(np.arange(len(windows)), first_with_key)
    in_large_bucket = np.bincount(first_with_key)[first_with_key] > 2
    candidates = np.flatnonzero(in_large_bucket | (windows["function"] == 0))
    window_idx, _, keys = _compute_span_keys(windows.take(candidates), config.span)
    earlier = window_idx[_find_first_occurrences(keys)]
    is_new = mark_run_starts(window_idx, earlier)
    span_pairs = pack_cross_doc_pairs(
        candidates[window_idx[is_new]], candidates[earlier[is_new]]
    )
    pairs = pd.unique(np.concatenate([key_pairs, span_pairs]))

    targets = windows.take(pairs >> 32)
    sources = windows.take(pairs & 0xFFFFFFFF)
    links = np.empty(len(pairs), LINK_DTYPE)
    links[["doc", "first", "count"]] = targets[["doc", "first", "count"]]
    links[["source", "source_first", "source_count"]] = sources[
        ["doc", "first", "count"]
    ]
    links["voters"] = np.uint32(1) << targets["function"]
    links["voters"][(targets["function"] == 0) & np.isin(pairs, span_pairs)] = (
        2**config.hashes - 1
    )
    return links[
        _has_common_bit_run(targets["context"], sources["context"], config.shared_run)
    ]


def mark_ambiguous_windows(windows: np.ndarray, config: PassageConfig) -> np.ndarray:
    """Return a self-link for each window that may belong to a pair the star graphs omit.

    A window qualifies if it is hot, or shares a run with another in a key bucket of three or more.
    """
    codes, _ = pd.factorize(windows["key"])
    candidates = windows.compress((np.bincount(codes)[codes] > 2) & ~windows["hot"])
    keys = candidates["key"]
    counts = candidates["count"].astype(np.int64)
    contexts = candidates["context"].copy()
    # Identical windows share all their runs, so compare only one representative with the rest.
    indices = np.arange(len(candidates))
    first_idx = _find_first_occurrences(
        keys + _extract_context_bits(contexts, indices, counts - 1, config.span)
    )
    is_equal = (
        (keys == keys[first_idx])
        & (counts == counts[first_idx])
        & (contexts == contexts[first_idx]).all(1)
    )
    has_match = is_equal & (first_idx != indices)
    window_idx, offset = expand_group_indices(
        (counts + config.span - config.shared_run) * ~has_match
    )
    run_keys = keys[window_idx] + _extract_context_bits(
        contexts, window_idx, offset, config.shared_run
    )
    has_match[np.append(first_idx[has_match], window_idx[_is_duplicated(run_keys)])] = (
        True
    )
    matched = candidates.compress(has_match)
    locations = np.concatenate([matched, windows[windows["hot"]]])[
        ["doc", "first", "count"]
    ]
    links = np.empty(len(locations), LINK_DTYPE)
    links[["doc", "first", "count"]] = links[
        ["source", "source_first", "source_count"]
    ] = locations
    links["voters"] = 2**config.hashes - 1
    return links


def merge_linked_intervals(links: np.ndarray, config: PassageConfig) -> pa.Table:
    """Return the word ranges where enough hash functions link the same pair of documents.

    A link is a rectangle of span start positions, with one axis per document. A sweep combines the
    votes of overlapping rectangles, and those reaching the vote threshold are merged into ranges.
    """
    links = links[
        np.lexsort([links[name] for name in ("source_first", "first", "source", "doc")])
    ]
    vote_masks = links["voters"].copy()
    for left, right in _iter_overlapping_pairs(links):
        vote_masks[left] |= links["voters"][right]
        vote_masks[right] |= links["voters"][left]
    links = links[np.bitwise_count(vote_masks) >= config.votes]

    run_starts = mark_run_starts(links["doc"], links["source"])
    for side in ("first", "source_first"):
        run_starts[1:] |= np.abs(np.diff(links[side])) > 3 * config.span
    run_starts = np.flatnonzero(run_starts)
    ranges = {
        "doc_id": links["doc"][run_starts],
        "source_id": links["source"][run_starts],
    }
    for side in ("", "source_"):
        first = links[f"{side}first"]
        count = links[f"{side}count"]
        ranges[f"{side}start"] = np.minimum.reduceat(first, run_starts)
        ranges[f"{side}end"] = (
            np.maximum.reduceat(first + count, run_starts) + config.min_words - 1
        )
    return pa.table(ranges)


def _find_wide_subtrees(
    ranks: np.ndarray, offsets: np.ndarray, span: int
) -> np.ndarray:
    """Return rows of left bounds, roots and right bounds of Cartesian subtrees that fit a span.

    The trees for all texts are built together, top-down and one level at a time.
    """
    subtrees = [np.empty((3, 0), np.int64)]
    ranks = np.append(ranks, np.uint64(0))
    text_start = offsets[:-1]
    left = offsets[:-1]
    right = offsets[1:]
    while len(wide_idx := np.flatnonzero(right - left >= span).repeat(2)):
        # Duplicate each subtree, then narrow the two copies to its left and right children.
        text_start = text_start[wide_idx]
        left = left[wide_idx]
        right = right[wide_idx]
        bounds = left.copy()
        bounds[1::2] = right[1::2]
        min_rank = np.minimum.reduceat(ranks[: bounds[-1] + 1], bounds)[::2]
        root = text_start[::2] + (
            min_rank * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK
        ).view(np.int64)
        subtrees.append([bounds[::2], root, bounds[1::2]])
        right[::2], left[1::2] = root, root + 1
    return np.concatenate(subtrees, axis=1)


def _pack_next_eight_bits(tokens: np.ndarray) -> np.ndarray:
    bits = tokens.astype(np.uint8) & 1
    for shift in (1, 2, 4):
        bits[:-shift] |= bits[shift:] << shift
    return bits


def _compute_span_fingerprints(
    tokens: np.ndarray, first: np.ndarray, count: np.ndarray, span: int
) -> np.ndarray:
    """Return a zero-padded row of 16-bit span fingerprints for each window."""
    prefix_sums = np.cumsum(np.append(np.uint64(0), tokens))
    fingerprints = ((prefix_sums[span:] - prefix_sums[:-span]) >> 16).astype(np.uint16)
    offsets = np.arange(span)
    return fingerprints.take(first[:, None] + offsets, mode="clip") * (
        offsets < count[:, None]
    )


def _compute_span_keys(
    windows: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's window index, offset in that window, and hash of min-hash and content."""
    window_idx, offset = expand_group_indices(windows["count"])
    bits = _extract_context_bits(windows["context"], window_idx, offset, span)
    fingerprint = windows["prints"][window_idx, offset]
    return (
        window_idx,
        offset,
        mix64(windows["key"][window_idx] + bits + fingerprint * GOLDEN_GAMMA),
    )


def _extract_context_bits(
    contexts: np.ndarray, rows: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Extract runs of context bits as integers, truncated to the first 56 bits."""
    chunks = sliding_uint64_view(contexts.ravel()).take(
        rows * contexts.shape[1] + (offsets >> 3)
    )
    return chunks >> (offsets & 7).view(np.uint64) & np.uint64(2 ** min(length, 56) - 1)


def _has_common_bit_run(left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Check each context pair for a common bit run at any offset, to reject short phrases."""
    has_match = (left == right).all(axis=1)
    unequal_idx = np.flatnonzero(~has_match)
    offsets = np.arange(8 * left.shape[1] - length + 1)
    dtype = np.uint32 if length < 32 else np.uint64
    for start in range(0, len(unequal_idx), _LINK_BATCH_SIZE):
        pairs = unequal_idx[start : start + _LINK_BATCH_SIZE]
        rows = np.arange(len(pairs))[:, None]
        # Tag the side in the low bit, so a common run sorts as neighbors differing only in that bit.
        left_runs = (
            _extract_context_bits(left[pairs], rows, offsets, length).astype(dtype) << 1
        )
        right_runs = (
            _extract_context_bits(right[pairs], rows, offsets, length).astype(dtype)
            << 1
            | 1
        )
        sorted_runs = np.sort(np.hstack([left_runs, right_runs]))
        has_match[pairs] = (sorted_runs[:, :-1] ^ sorted_runs[:, 1:] == 1).any(axis=1)
    return has_match


def _sort_by_doc_position(windows: np.ndarray) -> np.ndarray:
    return windows.take(np.lexsort((windows["first"], windows["doc"])))


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    return pd.Series(keys).duplicated(keep=False).to_numpy()


def _find_first_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence."""
    codes, _ = pd.factorize(keys)
    return np.flatnonzero(mark_run_starts(np.maximum.accumulate(codes)))[codes]


def _iter_overlapping_pairs(
    links: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of sorted links whose rectangles overlap, by increasing index distance."""
    doc_pair_id = mark_run_starts(links["doc"], links["source"]).cumsum()
    first = links["first"]
    source_first = links["source_first"]
    end = first + links["count"]
    source_end = source_first + links["source_count"]
    left = right = np.arange(len(links))
    while len(left):
        has_next = right + 1 < len(links)
        left, right = left[has_next], right[has_next] + 1
        in_range = (doc_pair_id[left] == doc_pair_id[right]) & (
            first[right] < end[left]
        )
        left, right = left[in_range], right[in_range]
        overlaps = (source_first[right] < source_end[left]) & (
            source_first[left] < source_end[right]
        )
        yield left[overlaps], right[overlaps]
