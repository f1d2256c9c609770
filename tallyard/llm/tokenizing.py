"""SentencePiece encoding, using a max-plus parallel scan, and decoding.

A large document is split into chunks at arbitrary characters, and the chunks are distributed across
the cluster. Each yields a small transfer matrix between the states at its two boundaries. The
product of the matrices determines where the best path crosses each boundary, so each chunk can be
backtraced independently. The token ids match those from encoding the whole document at once. A
single-chunk document has no boundaries to resolve, so it is encoded without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import prevent_filter_pushdown
from tallyard.llm.lattice import (
    encode_texts,
    find_best_exit_states,
    decode_to_bytes,
    compute_transfer_matrix,
)
from tallyard.llm.piece_model import PieceModel
from tallyard.llm.rows import limit_arrow_batches, valid_utf8_text
from tallyard.operators.joins import lookup
from tallyard.scratch import checkpoint

CHUNK_CHARS = 32_768

_KEY_SCHEMA = "struct<doc_id: long, text_sha256: string>"


def encode_documents(
    docs: DataFrame, model: PieceModel, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``text_sha256``, ``token_ids``, ``n_tokens`` and ``round_trip`` per row.

    ``round_trip`` is true if decoding the ids reproduces the text.

    Null and empty texts have no tokens. Control strings such as ``</s>`` are treated as plain text.
    The ids match SentencePiece's, except that a literal U+2581 is encoded as bytes rather than as a
    space, so that every text round-trips. Invalid UTF-8 is replaced with U+FFFD first. Rows with
    null ids and duplicate rows are preserved, and other columns are ignored.
    """
    if chunk_chars < 2 * model.longest:
        raise ValueError(f"A chunk must hold at least {2 * model.longest} characters.")
    limit_arrow_batches(docs.sparkSession)
    prefix = F.when(F.col("text") != "", " " if model.adds_space else "").otherwise("")
    key = F.struct(F.col("doc_id").cast("long"), F.sha2("text", 256)).cast(_KEY_SCHEMA)
    texts = docs.select(
        "doc_id", prevent_filter_pushdown(valid_utf8_text()).alias("text")
    )
    columns = (key.alias("key"), F.concat(prefix, "text").alias("text"))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(model, texts)

    @F.arrow_udf("ids array<int>, spelled binary")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode_texts(model, texts)
        return pa.StructArray.from_arrays(
            [ids, decode_to_bytes(model, ids)], ["ids", "spelled"]
        )

    # Byte length is an upper bound on character count and is available without scanning the text.
    is_large = F.octet_length("text") > chunk_chars
    small_encoded = (
        texts.filter(~is_large)
        .select(*columns)
        .withColumn("both", encode_and_decode("text"))
    )
    parts = _split_at_token_boundaries(
        texts.filter(is_large).select(*columns), model, chunk_chars
    )
    sorted_parts = F.array_sort(F.collect_list(F.struct("number", "ids")))
    large_encoded = (
        parts.select("key", "copies", "number", encode("text").alias("ids"))
        .groupBy("key", "copies")
        .agg(F.flatten(sorted_parts["ids"]).alias("ids"))
        .select("key", "ids", F.explode(F.sequence(F.lit(1), "copies")))
        .select("key", "ids", decode_tokens("ids", model).cast("binary"))
    )
    encoded = small_encoded.select("key", "both.*").union(large_encoded)
    return encoded.select(
        "key.*",
        F.col("ids").alias("token_ids"),
        F.size("ids").cast("long").alias("n_tokens"),
        (F.sha2("spelled", 256) == F.col("key.text_sha256")).alias("round_trip"),
    )


def decode_tokens(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token ids to text.

    A null list decodes to an empty string, control ids are skipped, and null or out-of-vocabulary
    ids decode to the model's unknown-piece symbol. Invalid UTF-8 fallback bytes become U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return decode_to_bytes(model, ids)

    return F.make_valid_utf8(decode_ids(token_ids).cast("string"))


def _split_at_token_boundaries(
    texts: DataFrame, model: PieceModel, chunk_chars: int
) -> DataFrame:
    """Split each text into numbered parts aligned with the token boundaries of its best path."""
    context_chars = model.longest

    @F.arrow_udf("weights array<double>, overhangs array<long>")
    def compute_transfers(
        left_contexts: pa.Array, chunks: pa.Array, right_contexts: pa.Array
    ) -> pa.Array:
        rows = []
        for parts in zip(left_contexts, chunks, right_contexts):
            weights, overhangs = compute_transfer_matrix(
                model, *(part.as_py() for part in parts)
            )
            rows.append({"weights": weights.ravel(), "overhangs": overhangs})
        return pa.array(rows)

    @F.arrow_udf("array<long>")
    def find_best_overhangs(documents: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_chunk_overhangs(chunks.as_py()) for chunks in documents],
            pa.list_(pa.int64()),
        )

    # The shuffle that counts duplicate chunks also distributes each document across partitions.
    chunks = checkpoint(
        texts.mapInArrow(
            lambda batches: _iter_chunks(batches, chunk_chars, context_chars),
            f"key {_KEY_SCHEMA}, number int, before string, chunk string, after string",
        )
        .groupBy("key", "number", "before", "chunk", "after")
        .agg(F.count("*").alias("copies"))
        .withColumn("transfer", compute_transfers("before", "chunk", "after"))
    )
    matrices = F.array_sort(F.collect_list(F.struct("number", "transfer")))["transfer"]
    entry_offsets = F.concat(
        F.array(F.lit(0)), F.slice("exits", 1, F.size("exits") - 1)
    )
    boundary_offsets = (
        chunks.groupBy("key")
        .agg(matrices.alias("matrices"))
        .select("key", find_best_overhangs("matrices").alias("exits"))
        .select(
            "key", F.posexplode(F.arrays_zip(entry_offsets.alias("entries"), "exits"))
        )
        .select("key", "pos", "col.*")
        .toDF("key", "number", "entry", "exit")
    )
    length = F.length("chunk") + F.col("exit") - F.col("entry")
    part = F.substr(F.concat("chunk", "after"), F.col("entry") + 1, length)
    return lookup(chunks.drop("transfer"), boundary_offsets, ["key", "number"]).select(
        "key", "copies", "number", part.alias("text")
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_chars: int, context_chars: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with context on both sides. Chunks are long enough that no piece spans one."""
    for batch in batches:
        for key, text in zip(batch["key"], batch["text"]):
            text = text.as_py()
            starts = range(0, max(1, len(text) - 2 * context_chars), chunk_chars)
            ends = [*starts[1:], len(text)]
            yield pa.record_batch(
                {
                    "key": pa.repeat(key, len(starts)),
                    "number": np.arange(len(starts), dtype=np.int32),
                    "before": [
                        text[max(0, start - context_chars) : start] for start in starts
                    ],
                    "chunk": [text[start:end] for start, end in zip(starts, ends)],
                    "after": [text[end : end + context_chars] for end in ends],
                }
            )


def _compute_chunk_overhangs(chunks: list[dict]) -> list[int]:
    """Compute the best path's overhang past each chunk end from a document's transfer matrices."""
    matrices = [
        np.reshape(chunk["weights"], (-1, len(chunk["overhangs"]))) for chunk in chunks
    ]
    return [
        chunk["overhangs"][state]
        for chunk, state in zip(chunks, find_best_exit_states(matrices))
    ]
