"""Prune sources that cannot cause a word to be removed, across all tiles of a shard at once.

Almost no pairs in a tile match, and word-level verification is expensive. Bitmasks therefore test
64 sources at a time first, and the remaining pairs are filtered by an upper bound on their
similarity. Arrays have one row per context and one column per position, and codes are zero-padded
past the end of a context.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from tallyard.llm.arrays import mark_run_starts, expand_group_indices, to_offsets
from tallyard.llm.compact_windows import PassageConfig

SOURCES_PER_BATCH = 64

_CELLS_PER_BATCH = 2**18


class SourcePrefilter:
    """Prefilters sources over contexts given as hashed shingles. Tokens match only within a tile.

    ``is_open`` marks the words that are still removable. The caller must keep it up to date.
    """

    def __init__(
        self,
        tiles: np.ndarray,
        tokens: np.ndarray,
        offsets: np.ndarray,
        config: PassageConfig,
    ) -> None:
        self.passages = config
        self.lengths = np.diff(offsets)
        span = config.span
        # The last column is padding, so that no run continues into the next row.
        self.places = np.arange(max(self.lengths.max(), span) + 1, dtype=np.int32)
        self.is_open = np.zeros(
            (len(tiles), len(self.places) + config.shingle_words - 1), bool
        )
        remaining = self.lengths[:, None] - self.places
        tokens = tokens + tiles.view(np.uint64).repeat(self.lengths)
        self.tokens = _encode_hashes(tokens, remaining > 0)
        sums = np.append(np.uint64(0), tokens).cumsum()
        starts = (offsets[:-1, None] + self.places)[remaining >= span]
        self.spans = _encode_hashes(
            sums[starts + span] - sums[starts], remaining[:, span - 1 :] > 0
        )

        packed = np.sort(self.tokens << 32 | self.places)[:, ::-1][remaining > 0]
        rows = np.arange(len(tiles)).repeat(self.lengths)
        positions = packed.astype(np.int32)
        is_last = mark_run_starts(keys := self._keys(rows, packed >> 32))
        self.entries = pd.Index(keys[is_last])
        self.first_place = positions[np.roll(is_last, -1)]
        self.last_place = positions[is_last]
        self.place_before = np.full(self.tokens.shape, -1, np.int32)
        repeated = np.flatnonzero(~is_last)
        self.place_before[rows[repeated], positions[repeated - 1]] = positions[repeated]

    def hopeful(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Flag the ``sources`` that share a token run with a query and may cover a removable word.

        Each query has a row of 64 sources, with -1 for empty slots. A given source must occupy the
        same column in every row.
        """
        is_active = sources >= 0
        bits = np.zeros(len(self.tokens), np.uint64)
        bits[sources[is_active]] = np.uint64(1) << np.nonzero(is_active)[1].astype(
            np.uint64
        )
        masks = _build_source_masks(self.tokens, queries, bits)
        min_last = self._earliest_lasts(queries)
        suffix_masks = np.bitwise_or.accumulate(masks[:, ::-1], axis=1)[:, ::-1]
        is_active &= _unpack_mask_union(
            masks & np.take_along_axis(suffix_masks, min_last, axis=1)
        )
        is_active &= _unpack_mask_union(
            _match_consecutive_tokens(masks, self.passages.shared_run)
        )

        span_masks = _build_source_masks(self.spans, queries, bits)
        has_removable_word = (min_last < self.places + self.passages.span)[
            :, : span_masks.shape[1]
        ]
        is_candidate = is_active & _unpack_mask_union(span_masks * has_removable_word)
        rows, columns = np.nonzero(is_active & ~is_candidate)
        for pair_batch in self._parts(len(rows)):
            row = rows[pair_batch]
            column = columns[pair_batch]
            source = sources[row, column]
            is_match = (masks.take(row, axis=0) & bits[source, None]) > 0
            pairs, runs = self._ranges(
                queries[row], is_match, min_last.take(row, axis=0)
            )
            for batch in self._parts(len(pairs)):
                pair = pairs[batch]
                similar = self._alike(
                    queries[row[pair]], source[pair], is_match[pair], runs[batch]
                )
                is_candidate[row[pair[similar]], column[pair[similar]]] = True
        return is_candidate

    def _earliest_lasts(self, queries: np.ndarray) -> np.ndarray:
        """Return, for each start token, the earliest last position of a qualifying range.

        A range qualifies if it meets the minimum length and contains a removable word. Where there
        is none, the result is the padding column.
        """
        is_removable = self.is_open[queries]
        shingle_size = self.passages.shingle_words
        words = np.arange(is_removable.shape[1], dtype=np.int32)
        next_removable = np.minimum.accumulate(
            np.where(is_removable, words, len(words))[:, ::-1], axis=1
        )
        ends = next_removable[:, ::-1][:, : len(self.places)] - shingle_size + 2
        return (
            np.minimum(
                np.maximum(self.places + self.passages.span, ends), len(self.places)
            )
            - 1
        )

    def _ranges(
        self, queries: np.ndarray, is_match: np.ndarray, min_last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find densely matching ranges that meet the minimum length and contain a removable word.

        Return each range's pair index and the bounds of its first and last matching run.
        """
        width = len(self.places)
        runs = np.flatnonzero(np.diff(is_match.ravel(), prepend=False)).reshape(-1, 2)
        starts, ends = runs.T
        pair = starts // width
        min_last_run = np.searchsorted(
            ends, pair * width + min_last.ravel()[starts], "right"
        )
        first_run, run_offset = expand_group_indices(
            np.bincount(pair).cumsum()[pair] - min_last_run
        )
        last_run = min_last_run[first_run] + run_offset
        pair = pair[first_run]
        match_offsets = to_offsets(ends - starts)
        n_matches = match_offsets[last_run + 1] - match_offsets[first_run]
        n_repeats = (self.place_before[queries] >= 0).sum(axis=1)[pair]
        min_union_size = np.maximum(
            n_matches, ends[last_run] - starts[first_run] - n_repeats
        )
        is_dense = n_matches / min_union_size >= self.passages.similarity
        return (
            pair[is_dense],
            runs[np.column_stack([first_run, last_run])[is_dense]] % width,
        )

    def _alike(
        self,
        queries: np.ndarray,
        sources: np.ndarray,
        is_match: np.ndarray,
        runs: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of ranges whose Jaccard upper bound meets the similarity threshold.

        Each range is compared with the source range aligned to its first and last run.
        """
        is_distinct = self._different(queries, runs[:, 0, 0], runs[:, 1, 1])
        n_query = is_distinct.sum(axis=1)
        is_shared = is_distinct & is_match
        indices = np.flatnonzero(
            is_shared.sum(axis=1) / n_query >= self.passages.similarity
        )
        queries = queries[indices]
        sources = sources[indices]
        runs = runs[indices]
        start = np.maximum(
            runs[:, 0, 0] + self._shifts(queries, sources, runs[:, 0]), 0
        )
        end = runs[:, 1, 1] + self._shifts(queries, sources, runs[:, 1])
        n_source = self._different(
            sources, start, np.minimum(end, self.lengths[sources])
        ).sum(axis=1)
        row, pos = np.nonzero(is_shared[indices])
        entry = self._entries(queries[row], pos, sources[row])
        overlaps = (self.first_place[entry] < end[row]) & (
            self.last_place[entry] >= start[row]
        )
        n_shared = np.minimum(
            np.bincount(row[overlaps], minlength=len(indices)), n_source
        )
        return indices[
            n_shared / (n_query[indices] + n_source - n_shared)
            >= self.passages.similarity
        ]

    def _different(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Flag the first occurrence of each token within a range."""
        starts, ends = (bounds.astype(np.int32)[:, None] for bounds in (starts, ends))
        return (
            (self.place_before[rows] < starts)
            & (starts <= self.places)
            & (self.places < ends)
        )

    def _shifts(
        self, queries: np.ndarray, sources: np.ndarray, runs: np.ndarray
    ) -> np.ndarray:
        """Return each run's most common query-to-source token offset; ties go to the first."""
        run, pos = expand_group_indices(runs[:, 1] - runs[:, 0])
        pos += runs[:, 0][run]
        shifts = self.first_place[self._entries(queries[run], pos, sources[run])] - pos
        starts = np.flatnonzero(mark_run_starts(run, shifts))
        run, shifts, counts = (
            run[starts],
            shifts[starts],
            np.diff(starts, append=len(run)),
        )
        codes, _ = pd.factorize(run * 2 * len(self.places) + shifts)
        return shifts[
            np.lexsort((-np.bincount(codes, counts)[codes], run))[mark_run_starts(run)]
        ]

    def _entries(
        self, queries: np.ndarray, pos: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        return self.entries.get_indexer(self._keys(sources, self.tokens[queries, pos]))

    def _keys(self, rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return rows * (self.tokens.size + 1) + codes

    def _parts(self, n_rows: int) -> Iterator[slice]:
        batch_size = max(1, _CELLS_PER_BATCH // len(self.places))
        return (
            slice(start, start + batch_size) for start in range(0, n_rows, batch_size)
        )


def _encode_hashes(hashes: np.ndarray, is_valid: np.ndarray) -> np.ndarray:
    codes = np.zeros(is_valid.shape, np.int64)
    codes[is_valid] = pd.factorize(hashes)[0] + 1
    return codes


def _build_source_masks(
    codes: np.ndarray, queries: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    """Return, for each code in the query rows, a bitmask of the sources that contain it."""
    sources = np.flatnonzero(bits)
    source_codes = codes[sources].ravel()
    masks = np.zeros(codes.size + 1, np.uint64)
    nonzero = np.flatnonzero(source_codes)
    np.bitwise_or.at(
        masks, source_codes[nonzero], bits[sources].repeat(codes.shape[1])[nonzero]
    )
    return masks[codes[queries]]


def _match_consecutive_tokens(masks: np.ndarray, length: int) -> np.ndarray:
    """Return a bitmask of the sources containing all ``length`` tokens starting at each position."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        masks = masks[:, :-step] & masks[:, step:]
        window_size = window_size + step
    return masks


def _unpack_mask_union(masks: np.ndarray) -> np.ndarray:
    """Combine each row's masks with bitwise OR and unpack the result into 64 booleans."""
    packed = np.bitwise_or.reduce(masks, axis=1).astype("<u8").view(np.uint8)
    return (
        np.unpackbits(packed, bitorder="little")
        .view(bool)
        .reshape(-1, SOURCES_PER_BATCH)
    )
