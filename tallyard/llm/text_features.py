"""Language-agnostic text quality features, each computed over the whole text."""

import numpy as np
import pyarrow as pa

from tallyard.llm.arrays import (
    hash_ranges,
    hash_shingles,
    mark_run_starts,
    find_byte_runs,
    iter_batch_slices,
    split_words,
    to_utf8_buffers,
)

# The ASCII members of each byte class. Any other ASCII byte counts as a symbol.
_BYTE_CLASSES = {
    "symbol_share": b"",
    "non_ascii_share": b"",
    "lower_case_share": b"abcdefghijklmnopqrstuvwxyz",
    "upper_case_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit_share": b"0123456789",
    "space_share": b" \t\n\v\f\r",
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
}

FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "bytes_per_word",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
    "words_per_line",
    "distinct_line_share",
    "sentence_line_share",
)

_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text, all zeros if empty. Texts must be non-null."""
    parts = [_compute_features(texts[part]) for part in iter_batch_slices(texts)]
    return np.concatenate([np.empty((0, len(FEATURES))), *parts])


def _compute_features(texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffers(texts)
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    line_starts, line_ends = find_byte_runs(
        (data != ord("\n")) & (data != ord("\r")), offsets
    )
    line_offsets = np.searchsorted(line_starts, offsets)
    return np.column_stack(
        [
            _compute_byte_class_shares(data, offsets),
            word_counts,
            _segment_mean(words.lengths, words.offsets),
            _segment_mean(words.lengths <= _SHORT_WORD_BYTES, words.offsets),
            _segment_mean(words.lengths >= _LONG_WORD_BYTES, words.offsets),
            *_compute_distinct_and_top_shares(words.hashes, words.offsets),
            *_compute_distinct_and_top_shares(*hash_shingles(words, 3)),
            word_counts / _clamped_sizes(line_offsets),
            _compute_distinct_and_top_shares(
                hash_ranges(data, line_starts, line_ends), line_offsets
            )[0],
            _segment_mean(np.isin(data[line_ends - 1], list(b'.!?"')), line_offsets),
        ]
    )


def _clamped_sizes(offsets: np.ndarray) -> np.ndarray:
    return np.maximum(np.diff(offsets), 1)


def _segment_ids(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _segment_mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.bincount(
        _segment_ids(offsets), values, len(offsets) - 1
    ) / _clamped_sizes(offsets)


def _compute_byte_class_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    byte_to_class = (np.arange(256) >= 128).astype(int)
    for class_id, members in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(members)] = class_id
    counts = [
        np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])
    ]
    return (
        np.array(counts)
        @ np.eye(len(_BYTE_CLASSES))[byte_to_class]
        / _clamped_sizes(offsets)[:, None]
    )


def _compute_distinct_and_top_shares(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct count and highest item frequency, divided by its item count."""
    sorted_keys = np.sort((_segment_ids(offsets) << 32) | (hashes >> 32).view(np.int64))
    run_starts = np.flatnonzero(mark_run_starts(sorted_keys))
    text_ids = sorted_keys[run_starts] >> 32
    top_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(top_counts, text_ids, np.diff(run_starts, append=len(sorted_keys)))
    return np.bincount(text_ids, minlength=len(top_counts)) / _clamped_sizes(
        offsets
    ), top_counts / _clamped_sizes(offsets)
