"""Collision-counting locality-sensitive hashing (LSH) with query-aware windows.

Each hash function is a random projection stored as a sorted array. A vector collides with a query
if its projection falls within a window around the query's. Widening the windows replaces rehashing
with coarser buckets (virtual rehashing), and vectors that collide in enough projections become
candidates (Gan, Feng, Fang and Ng, 2012; Huang, Feng, Zhang, Fang and Ng, 2015).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

_NUM_PAGES = 128
_PILOT_VECTORS = 256
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class LshConfig:
    """Index size and search parameters.

    A candidate must collide in ``collision_share`` of the ``projections``. Windows widen by a
    factor of ``growth`` until they yield k + ``spare_candidates`` + ``candidate_share`` of the
    index. This is a stopping condition, not a cap: every vector over the threshold is verified.
    """

    projections: int = 192
    collision_share: float = 0.75
    growth: float = 1.05
    spare_candidates: int = 50
    candidate_share: float = 0.03
    seed: int = 0


class CollisionIndex:
    """Generates candidates for maximum inner product search over vectors of similar norm.

    An extra coordinate maps the vectors onto a sphere, reducing the problem to nearest neighbor
    search (Neyshabur and Srebro, 2015). The sorted arrays are split into pages, each with a prefix
    bitset of the vectors that precede it. A window is then the difference of two bitsets, and
    collisions are counted for 64 vectors per operation.
    """

    def __init__(self, vectors: np.ndarray, config: LshConfig) -> None:
        self._hashing = config
        self._size = len(vectors)
        scaled = vectors / lengths(vectors).max()
        extra_coord = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        self._pilot = scaled[:: math.ceil(self._size / _PILOT_VECTORS)]
        self._directions = _directions(vectors.shape[1] + 1, config)

        page_size = math.ceil(self._size / _NUM_PAGES)
        page_starts = np.arange(0, self._size, page_size)
        page_midpoints = np.minimum(page_starts + page_size // 2, self._size - 1)
        next_page = np.arange(self._size) // page_size + 1
        self._page_values, self._before_page = [], []
        for projected in self._directions @ np.column_stack([scaled, extra_coord]).T:
            order = projected.argsort()
            bitsets = np.zeros(
                (len(page_starts) + 1, math.ceil(self._size / 64)), np.uint64
            )
            bits = np.uint64(1) << (order & 63).view(np.uint64)
            np.add.at(bitsets, (next_page, order >> 6), bits)
            self._page_values.append(projected[order[page_midpoints]])
            self._before_page.append(bitsets.cumsum(axis=0))

    def candidates(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(query index, candidate indices)`` for each query, in no particular order."""
        config = self._hashing
        min_candidates = (
            k + config.spare_candidates + config.candidate_share * self._size
        )
        min_candidates = min(min_candidates, self._size)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            batch = batch / lengths(batch)[:, None]
            centers = self._directions[:, :-1] @ batch.T
            radii = self._first_radii(batch, min_candidates / self._size)
            pending = np.arange(len(batch))
            while len(pending):
                candidate_bitsets = self._frequent(centers[:, pending], radii[pending])
                done = np.bitwise_count(candidate_bitsets).sum(axis=1) >= min_candidates
                for query_idx, bitset in zip(pending[done], candidate_bitsets[done]):
                    is_candidate = np.unpackbits(
                        bitset.view(np.uint8), bitorder="little"
                    )
                    yield start + query_idx, np.flatnonzero(is_candidate)
                pending = pending[~done]
                radii = radii * config.growth

    def _first_radii(self, queries: np.ndarray, fraction: float) -> np.ndarray:
        """Estimate from a sample the initial radii at which ``fraction`` of the index collides."""
        cosines = np.quantile(queries @ self._pilot.T, 1 - fraction, axis=1)
        distances = np.sqrt(np.maximum(2 - 2 * cosines, 1e-6))
        return distances * NormalDist().inv_cdf((1 + self._hashing.collision_share) / 2)

    def _frequent(self, centers: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a bitset per query of the vectors that reach the collision threshold.

        The counters are bit-sliced and initialized so that they overflow at the threshold.
        """
        threshold = math.ceil(self._hashing.collision_share * self._hashing.projections)
        num_bits = threshold.bit_length()
        counters = np.zeros(
            (num_bits, len(radii), self._before_page[0].shape[1]), np.uint64
        )
        counters[(2**num_bits - threshold) >> np.arange(num_bits) & 1 == 1] = (
            ~np.uint64(0)
        )
        overflowed = np.zeros_like(counters[0])
        for values, prefix_bitsets, center in zip(
            self._page_values, self._before_page, centers
        ):
            carry = prefix_bitsets[values.searchsorted(center + radii, "right")]
            carry ^= prefix_bitsets[values.searchsorted(center - radii)]
            for bit_slice in counters:
                bit_slice ^= carry
                carry &= ~bit_slice
            overflowed |= carry
        return overflowed


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norms of non-zero vectors, rescaling to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _directions(dimensions: int, config: LshConfig) -> np.ndarray:
    """Sample projection directions in orthogonal blocks to reduce collision count variance."""
    rng = np.random.default_rng(config.seed)
    block_size = min(dimensions, config.projections)
    blocks = [
        np.linalg.qr(rng.standard_normal((dimensions, block_size)))[0].T
        for _ in range(math.ceil(config.projections / block_size))
    ]
    return np.concatenate(blocks)[: config.projections] * math.sqrt(dimensions)
