"""Test the NumPy text kernels against Python's built-in string methods."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm import arrays, packets
from tallyard.llm.compact_windows import LINK_DTYPE

PARTS = st.sampled_from(
    ["a", "A", "é", "É", "\0", " ", "\t", "\n", "\x0b", "\xa0", "abcdefgh"]
)
TEXTS = st.lists(st.lists(PARTS, max_size=20).map("".join), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, width):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    hashes, offsets = arrays.hash_shingles(arrays.split_words(sliced), width)
    exact_shingles = [
        arrays.build_exact_shingles(text.encode().lower().split(), width)
        for text in texts
    ]
    assert np.diff(offsets).tolist() == list(map(len, exact_shingles))
    pairs = set(zip(hashes.tolist(), sum(exact_shingles, [])))
    assert len(pairs) == len(set(hashes.tolist())) == len(set(sum(exact_shingles, [])))


def test_slices_cover_batch_and_allow_oversized_text():
    texts = pa.array(["aa", "", "bb", "c" * 9, "d", ""])
    assert list(arrays.iter_batch_slices(texts, 4)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_pack_by_hash_colocates_keys_and_preserves_records():
    records = np.zeros(500, LINK_DTYPE)
    records["doc"], records["first"] = np.arange(500) % 37 - 9, np.arange(500)
    packed = pa.table(packets.pack_by_hash(records, "doc", range(5)))
    shards = [
        packets.unpack(packed.slice(row, 1), LINK_DTYPE) for row in range(len(packed))
    ]
    assert sum(len(set(shard["doc"])) for shard in shards) == 37
    assert (np.sort(np.concatenate(shards), order="first") == records).all()
