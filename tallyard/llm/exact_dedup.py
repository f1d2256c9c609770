"""Exact deduplication by exchanging Golomb-coded fingerprints.

1. Each partition sorts short fingerprints of its texts, splits them into shards by range, and
   sends each shard one compressed message, at two or three bytes per document.
2. The shard replies to each message with a bitmap of the fingerprints also seen in other messages.
3. Only texts with a duplicate fingerprint are shuffled and compared byte by byte.

Fingerprints are deduplicated before sending, so heavily duplicated texts cannot skew a shard
(Sanders, Schlag and Müller, "Communication efficient algorithms for fundamental big data
problems", 2013).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.golomb import decode, encode
from tallyard.llm.rows import (
    row_key,
    compute_shard_count,
    text_or_empty,
    drop_duplicate_documents,
)
from tallyard.operators.joins import lookup, salted_join
from tallyard.scratch import checkpoint

# Fingerprints a partition buffers before sending, and roughly how many each shard receives.
FINGERPRINTS_PER_TASK = 4_000_000
COPIES_PER_TASK = 10_000


def find_exact_duplicates(
    docs_df: DataFrame, false_alarm_rate: float = 0.001
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared byte by byte, with null treated as empty. Each group keeps its largest ID,
    with null IDs ranked lowest. Duplicate rows are each counted and get the same result. Other
    columns are ignored. ``false_alarm_rate`` is the approximate false positive rate: the fraction
    of unique texts shuffled unnecessarily. It does not affect the result.
    """
    keyed_df = docs_df.select(
        row_key(), F.sha2(text_or_empty(), 256).alias("text_sha256")
    )
    duplicates_df = _find_verified_duplicates(docs_df, false_alarm_rate).distinct()
    keep_id = F.coalesce("keep_id", "key.doc_id")
    return lookup(keyed_df, duplicates_df, ["key"], "left", few_match=True).select(
        "key.doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, false_alarm_rate: float = 0.001
) -> DataFrame:
    """Keep exactly one row per text, as chosen by :func:`find_exact_duplicates`, with all columns."""
    is_kept = F.col("keep_id").eqNullSafe(F.col("key.doc_id")).alias("kept")
    return drop_duplicate_documents(
        docs_df,
        _find_verified_duplicates(docs_df, false_alarm_rate).select("key", is_kept),
    )


def _find_verified_duplicates(docs_df: DataFrame, false_alarm_rate: float) -> DataFrame:
    """Return ``(key, keep_id, group_size)`` for each row whose text occurs more than once."""
    num_rows = docs_df.count()
    hash_space = min(math.ceil(max(num_rows, 1) / false_alarm_rate), 2**62)
    fingerprint = F.pmod(F.xxhash64(text_or_empty()), F.lit(hash_space)).alias(
        "fingerprint"
    )
    collisions_df = _find_duplicate_fingerprints(
        docs_df.select(fingerprint), num_rows, hash_space
    )

    keyed_df = docs_df.select(fingerprint, row_key(), text_or_empty().alias("text"))
    candidates_df = checkpoint(
        lookup(keyed_df, collisions_df, ["fingerprint"], "left_semi", few_match=True)
    )
    groups_df = (
        candidates_df.groupBy("fingerprint", "text")
        .agg(F.max("key.doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    verified_df = salted_join(
        candidates_df, groups_df, ["fingerprint", "text"], "inner", COPIES_PER_TASK
    )
    return verified_df.select("key", "keep_id", "group_size")


def _find_duplicate_fingerprints(
    fingerprints_df: DataFrame, num_rows: int, hash_space: int
) -> DataFrame:
    """Run the exchange and return the distinct fingerprints that occur in more than one row."""
    num_shards = compute_shard_count(
        fingerprints_df.sparkSession, num_rows, FINGERPRINTS_PER_TASK
    )
    range_width = hash_space // num_shards + 1
    # Fewer, larger partitions produce longer messages, which compress better.
    messages_df = checkpoint(
        fingerprints_df.coalesce(num_shards)
        .mapInArrow(
            lambda batches: _encode_fingerprint_messages(batches, range_width),
            "owner long, code binary, repeated binary",
        )
        .withColumn("message", F.monotonically_increasing_id())
    )
    replies_df = (
        messages_df.select("owner", "message", "code")
        .groupBy("owner")
        .applyInArrow(_build_duplicate_replies, "message long, seen_elsewhere binary")
    )
    return (
        messages_df.join(replies_df, "message")
        .mapInArrow(
            lambda batches: _decode_duplicate_replies(batches, range_width),
            "fingerprint long",
        )
        .distinct()
    )


def _encode_fingerprint_messages(
    batches: Iterator[pa.RecordBatch], range_width: int
) -> Iterator[pa.RecordBatch]:
    """Encode each buffer as one message per shard, with a bitmap of its local duplicates."""
    for fingerprints in _buffer_batches(batches):
        values, counts = np.unique(fingerprints, return_counts=True)
        shard_ids, starts = np.unique(values // range_width, return_index=True)
        yield pa.record_batch(
            {
                "owner": shard_ids,
                "code": [
                    encode(part) for part in np.split(values % range_width, starts[1:])
                ],
                "repeated": _pack_bitmaps(counts > 1, starts[1:]),
            }
        )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        size += len(batch)
        if size >= FINGERPRINTS_PER_TASK:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _build_duplicate_replies(messages: pa.Table) -> pa.Table:
    decoded = [decode(encoded) for encoded in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    split_points = np.cumsum([len(values) for values in decoded])[:-1]
    bitmaps = _pack_bitmaps(counts[inverse] > 1, split_points)
    return pa.table({"message": messages["message"], "seen_elsewhere": bitmaps})


def _decode_duplicate_replies(
    batches: Iterator[pa.RecordBatch], range_width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        duplicates = [np.empty(0, np.int64)]
        for message in batch.to_pylist():
            values = decode(message["code"]) + message["owner"] * range_width
            flags = _unpack_bitmap(message["repeated"]) | _unpack_bitmap(
                message["seen_elsewhere"]
            )
            duplicates.append(values[flags[: len(values)]])
        yield pa.record_batch({"fingerprint": np.concatenate(duplicates)})


def _pack_bitmaps(flags: np.ndarray, split_points: np.ndarray) -> list[bytes]:
    return [np.packbits(part).tobytes() for part in np.split(flags, split_points)]


def _unpack_bitmap(bitmap: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool)
