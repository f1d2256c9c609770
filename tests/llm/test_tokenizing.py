"""Tests for the lattice encoder: parity with SentencePiece and encode/decode round trips."""

import os
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyard.llm import lattice, queries
from tallyard.llm.piece_model import DEFAULT_MODEL_FILE, SPACE_MARK, load_model
from tallyard.llm.tokenizing import decode_tokens, encode_documents
from tests.builders import make_df
from tests.llm.corpora import make_docs_df, random_text, with_conflicting_columns

FRAGMENTS = [
    *" \n\t\0a-=é日😀ß1",
    "    ",
    "the",
    "tion",
    "</s>",
    "<0x41>",
    "﻿",
    "ё",
    "----",
]


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture
def hard_texts(rng) -> list[str]:
    """Return texts whose tokens cross small chunk boundaries, some with no forced split point."""
    texts = [
        unit * count
        for unit in (" ", "a", "-", "ab", "😀", "the")
        for count in (33, 47, 402)
    ]
    texts += [random_text(rng, 90).replace(" ", "") for _ in range(5)]
    texts += ["".join(rng.choices("ACGT", k=3_000)), "-" * 2_100]
    return texts + [
        "".join(rng.choices(FRAGMENTS, k=length)) for length in range(10, 200, 5)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_token_ids_match_sentencepiece_and_round_trip(piece_model, library, texts):
    prefixed = pa.array([text and f" {text}" for text in texts], pa.string())
    encoded = lattice.encode_texts(piece_model, prefixed)
    assert lattice.decode_to_bytes(piece_model, encoded).to_pylist() == [
        text.encode() for text in texts
    ]
    for text, token_ids in zip(texts, encoded.to_pylist()):
        assert SPACE_MARK in text or token_ids == library.encode(text)


@pytest.mark.parametrize("chunks", [1, 2, 5, 7])
def test_best_exit_states_match_brute_force(chunks):
    rng = np.random.default_rng(chunks)
    state_counts = [1, *rng.integers(2, 4, chunks - 1), 1]
    matrices = [rng.normal(size=shape) for shape in zip(state_counts, state_counts[1:])]

    def score_path(exits) -> float:
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, zip([0, *exits], exits))
        )

    best_path = max(product(*map(range, state_counts[1:])), key=score_path)
    assert lattice.find_best_exit_states(matrices) == list(best_path)


@pytest.mark.parametrize("chunk_chars", [32, 45, 1_000])
def test_chunking_preserves_token_ids(
    spark, piece_model, library, hard_texts, chunk_chars
):
    encoded = encode_documents(
        make_docs_df(spark, enumerate(hard_texts)), piece_model, chunk_chars
    )
    actual = [row.token_ids for row in encoded.orderBy("doc_id").collect()]
    assert actual == library.encode(hard_texts)


def test_unigram_encoding_has_optimal_score(
    spark, model_file, hard_texts, rng, tmp_path
):
    # Reuse the vocabulary with random scores, in multiples of 0.25 so that float sums are exact.
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.randint(4, 60) / 4
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    unigram = SentencePieceProcessor(model_proto=proto.SerializeToString())

    docs = make_docs_df(spark, enumerate(hard_texts))
    for row in encode_documents(
        docs, load_model(tmp_path / "unigram.model"), 32
    ).collect():
        text = hard_texts[row.doc_id]
        assert unigram.decode(row.token_ids) == text
        assert sum(unigram.get_score(row.token_ids)) == sum(
            unigram.get_score(unigram.encode(text))
        )


def test_rejects_lossy_model(model_file, tmp_path):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="without normalisation"):
        load_model(tmp_path / "lossy.model")


def test_sample_documents(spark, sample_dir, library):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")[["doc_id", "text"]].collect()
    )
    result = queries.tokenized_documents(spark, sample_dir).collect()
    assert len(result) == len(texts)
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in result)
    assert all(row.token_ids == library.encode(texts[row.doc_id]) for row in result)


def test_handles_edge_case_rows(spark, piece_model, library, rng, as_on_a_cluster):
    long_text = random_text(rng, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (3, " "),
        (4, long_text),
        (4, long_text),
        (4, long_text + "!"),
    ]
    rows += [(None, long_text), (5, f"a{SPACE_MARK}b")]
    encoded = encode_documents(
        with_conflicting_columns(make_docs_df(spark, rows)), piece_model
    )
    result = encoded.withColumn(
        "text", decode_tokens("token_ids", piece_model)
    ).collect()
    expected = Counter((doc_id, text or "") for doc_id, text in rows)
    assert Counter((row.doc_id, row.text) for row in result) == expected
    assert all(
        row.token_ids == library.encode(row.text) for row in result if row.doc_id != 5
    )
    assert encode_documents(make_docs_df(spark, []), piece_model).collect() == []


def test_decodes_special_and_invalid_token_ids(spark, piece_model, library):
    hello_id = library.encode("hello")[0]
    space_id = library.piece_to_id("<0x20>")
    valid_ids = [
        [1, hello_id, 2],
        [space_id, hello_id],
        [0, hello_id],
        [library.piece_to_id("<0xFF>")],
        [],
    ]
    df = make_df(
        spark, enumerate([*valid_ids, None, [None, -1, 10**6]]), "n int, ids array<int>"
    )
    texts = [
        row[0]
        for row in df.orderBy("n").select(decode_tokens("ids", piece_model)).collect()
    ]
    assert texts == [*map(library.decode, valid_ids), "", library.decode([0, 0, 0])]
