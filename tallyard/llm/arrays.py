"""Vectorized NumPy operations on Arrow text batches, avoiding a Python object per word.

Ragged data is stored as a flat array plus ``offsets``: text ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Intermediate arrays are roughly a dozen times the text size, so slice batches to bound memory.
SLICE_BYTES = 1024**2

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class TokenizedBatch(NamedTuple):
    """A batch of texts split on ASCII whitespace, with ASCII letters lowercased before hashing."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and position within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - to_offsets(counts)[group_idx]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of :func:`to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def iter_batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield batch slices of at most ``max_bytes``. An oversized text gets its own slice."""
    _, offsets = to_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def find_byte_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of True in ``mask``, splitting at text boundaries."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[:-1] & mask[1:]
    continues[offsets] = False
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each range. Ranges must be non-empty."""
    lengths = ends - starts
    chunks = sliding_uint64_view(data)

    def read_chunk(offset: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return chunks[offset] << (8 * np.maximum(8 - remaining, 0)).view(np.uint64)

    # Most ranges fit in one 8-byte chunk; only longer ones need additional terms.
    sums = mix64(read_chunk(starts, lengths))
    long_idx = np.flatnonzero(lengths > 8)
    range_idx, chunk_idx = expand_group_indices((lengths[long_idx] - 1) >> 3)
    range_idx = long_idx[range_idx]
    chunk_idx = chunk_idx + 1
    tail_chunks = read_chunk(
        starts[range_idx] + 8 * chunk_idx, lengths[range_idx] - 8 * chunk_idx
    )
    np.add.at(
        sums, range_idx, mix64(tail_chunks + chunk_idx.view(np.uint64) * GOLDEN_GAMMA)
    )
    return mix64(sums + lengths.view(np.uint64))


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize a string array into hashed words. The array must not contain nulls."""
    data, offsets = to_utf8_buffers(texts)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, ends = find_byte_runs(~is_space, offsets)
    hashes = hash_ranges(lowercased, starts, ends)
    return TokenizedBatch(hashes, ends - starts, np.searchsorted(starts, offsets))


def hash_shingles(words: TokenizedBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``width``-word shingle hashes and offsets. A shorter non-empty text is one shingle."""
    word_counts = np.diff(words.offsets)
    remaining = np.repeat(words.offsets[1:], word_counts) - np.arange(len(words.hashes))
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    hashes = words.hashes
    for shift in range(1, width):
        hashes = hashes * GOLDEN_GAMMA + padded[shift : shift + len(hashes)] * (
            remaining > shift
        )
    is_shingle = remaining >= width
    is_shingle[words.offsets[:-1][word_counts > 0]] = True
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(hashes[is_shingle]), to_offsets(shingle_counts)


def build_exact_shingles(words: list[bytes], width: int) -> list[tuple[bytes, ...]]:
    """Return the same shingles as :func:`hash_shingles` as word tuples, to verify hash matches."""
    if 0 < len(words) < width:
        return [tuple(words)]
    return list(zip(*(words[shift:] for shift in range(width))))
