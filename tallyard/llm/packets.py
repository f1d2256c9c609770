"""Batch small NumPy records into binary packets to reduce Spark's per-row shuffle overhead.

Each packet stores only the non-zero bytes of its records, plus a bitmap of their positions.
"""

import numpy as np
import pyarrow as pa

from tallyard.llm.arrays import (
    from_utf8_buffers,
    mix64,
    mark_run_starts,
    to_offsets,
    to_utf8_buffers,
)

PACKET_SCHEMA = "shard long, places binary, content binary"


def pack_by_hash(
    records: np.ndarray, key_field: str, shards: range, salt: int = 0
) -> pa.RecordBatch:
    """Build one packet per non-empty shard, using a salted hash of the 64-bit ``key_field``."""
    hashes = mix64(records[key_field].astype(np.uint64) + np.uint64(salt))
    return pack_by_shard(
        records, (hashes % np.uint64(len(shards))).view(np.int64), shards
    )


def pack_by_shard(
    records: np.ndarray, shard_indices: np.ndarray, shards: range
) -> pa.RecordBatch:
    """Build one packet per non-empty shard, given each record's index into ``shards``."""
    order = shard_indices.astype(np.min_scalar_type(len(shards))).argsort(kind="stable")
    record_bytes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    shard_offsets = np.append(
        np.flatnonzero(mark_run_starts(shard_indices[order])), len(record_bytes)
    )
    is_nonzero = record_bytes != 0
    bitmaps = np.packbits(is_nonzero, axis=1)
    bitmap_offsets = shard_offsets * bitmaps.shape[1]
    content_sizes = np.add.reduceat(
        np.bitwise_count(bitmaps).ravel(), bitmap_offsets[:-1], dtype=np.int64
    )
    # Arrow filters the bytes twice as fast as NumPy.
    mask_buffer = pa.py_buffer(np.packbits(is_nonzero, bitorder="little"))
    mask = pa.Array.from_buffers(pa.bool_(), record_bytes.size, [None, mask_buffer])
    content = pa.array(record_bytes.ravel()).filter(mask).to_numpy()
    return pa.record_batch(
        {
            "shard": shards.start + shard_indices[order[shard_offsets[:-1]]],
            "places": from_utf8_buffers(bitmaps.ravel(), bitmap_offsets).cast(
                pa.binary()
            ),
            "content": from_utf8_buffers(content, to_offsets(content_sizes)).cast(
                pa.binary()
            ),
        }
    )


def unpack(packets: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    """Decode packets into a single array of records."""
    bitmaps, content = (
        to_utf8_buffers(packets[name].combine_chunks())[0]
        for name in ("places", "content")
    )
    record_size = record_dtype.itemsize
    is_nonzero = np.unpackbits(
        bitmaps.reshape(-1, (record_size + 7) // 8), axis=1, count=record_size
    ).view(bool)
    record_bytes = np.zeros(is_nonzero.shape, np.uint8)
    record_bytes[is_nonzero] = content
    return record_bytes.view(record_dtype).ravel()
