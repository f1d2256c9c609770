"""Sketches of shingle sets: banded one-permutation MinHash and a parity bitmap."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyard.llm.arrays import (
    hash_shingles,
    mix64,
    mark_run_starts,
    iter_batch_slices,
    split_words,
)

SKETCH_SCHEMA = "n_shingles long, buckets array<long>, parity binary"
_PARITY_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at
    least ``percent``. With the default bands, a pair at exactly 80% shares no bucket with a
    probability of 5 in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6


class MinHashSketcher:
    """One-permutation hashing with optimal densification (Shrivastava, 2017).

    A single hash orders the shingles. Its range is split into equal bins, and each bin keeps its
    minimum value. An empty bin copies the first non-empty bin in its own probe sequence.
    """

    def __init__(self, similarity: SimilarityConfig) -> None:
        self.similarity = similarity
        self.bins = similarity.bands * similarity.band_rows
        random_values = mix64(
            np.arange(1, self.bins**2 + 1, dtype=np.uint64)
        ).reshape(self.bins, -1)
        # ``attempts[i, j]`` is the position of bin ``j`` in the probe sequence of bin ``i``.
        self.attempts = random_values.argsort(axis=1).astype(np.uint16)
        self.multipliers = mix64(random_values[0]) | np.uint64(1)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a :data:`SKETCH_SCHEMA` struct per text. Texts without words have no buckets."""
        sizes, buckets, bitmaps = [], [], []
        for shingles in hash_shingle_sets(texts, self.similarity.shingle_words):
            sizes.append(len(shingles))
            buckets.append(self._buckets(shingles) if len(shingles) else [])
            bitmaps.append(_build_parity_bitmap(shingles))
        columns = [
            pa.array(sizes, pa.int64()),
            pa.array(buckets, pa.list_(pa.int64())),
            pa.array(bitmaps, pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "buckets", "parity"])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one min-hash per bin for a sorted, non-empty set of hashes."""
        bin_ids = ((shingles >> 32) * np.uint64(self.bins) >> 32).astype(np.intp)
        is_bin_min = mark_run_starts(bin_ids)
        filled_bins = bin_ids[is_bin_min]
        min_hashes = shingles[is_bin_min]
        source_indices = np.full(self.bins, -1)
        source_indices[filled_bins] = np.arange(len(filled_bins))
        is_empty = source_indices < 0
        source_indices[is_empty] = (
            self.attempts[is_empty].take(filled_bins, axis=1).argmin(axis=1)
        )
        return min_hashes[source_indices]

    def _buckets(self, shingles: np.ndarray) -> np.ndarray:
        weighted = self.signature(shingles) * self.multipliers
        return weighted.reshape(self.similarity.bands, -1).sum(axis=1).view(np.int64)


def hash_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for batch in iter_batch_slices(texts):
        hashes, offsets = hash_shingles(split_words(texts[batch]), shingle_words)
        for shingles in np.split(hashes, offsets[1:-1]):
            shingles.sort()
            yield shingles[mark_run_starts(shingles)]


def find_candidate_matches(
    sizes: np.ndarray, bitmaps: list[bytes], queries: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query index with the indices of sets that could meet the similarity threshold.

    Each differing bit between two parity bitmaps implies a shingle present in only one set, so
    there are no false negatives (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    bitmap_widths = np.array([len(bitmap) for bitmap in bitmaps])
    # Use the bitmap width of the smallest set that could match each query.
    min_widths = np.array(
        [_parity_bytes(sizes[query] * threshold_pct // 100) for query in queries]
    )
    for width in np.unique(min_widths):
        candidates = np.flatnonzero(bitmap_widths >= width)
        folded = np.array(
            [_fold_parity_bitmap(bitmaps[candidate], width) for candidate in candidates]
        )
        for query in queries[min_widths == width]:
            differing_bits = np.bitwise_count(
                folded ^ _fold_parity_bitmap(bitmaps[query], width)
            )
            min_difference = np.maximum(
                differing_bits.sum(axis=1, dtype=np.int64),
                abs(sizes[candidates] - sizes[query]),
            )
            scaled_limit = (100 - threshold_pct) * (sizes[candidates] + sizes[query])
            yield query, candidates[
                (100 + threshold_pct) * min_difference <= scaled_limit
            ]


def _parity_bytes(set_size: int) -> int:
    return 2 ** math.ceil(math.log2(max(64, _PARITY_BITS_PER_SHINGLE * set_size))) // 8


def _build_parity_bitmap(shingles: np.ndarray) -> bytes:
    num_bits = 8 * _parity_bytes(len(shingles))
    parity_bits = (
        np.bincount(
            (shingles & np.uint64(num_bits - 1)).view(np.int64), minlength=num_bits
        )
        & 1
    )
    return np.packbits(parity_bits.astype(bool)).tobytes()


def _fold_parity_bitmap(bitmap: bytes, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, width // 8)
    )
