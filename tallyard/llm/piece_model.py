"""A SentencePiece model stored as arrays for lattice-based segmentation.

For a unigram model the best path is the one with the highest total score. Byte-pair encoding (BPE)
has no such scores, but its output is the unique path on which every adjacent pair of pieces,
encoded in isolation, yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE
tokenization", 2023). Weighting those transitions 0 and all others negative infinity makes BPE a
best-path problem too.
"""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyard.errors import MissingInputError

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# The whitespace marker in model files. It is replaced with a space on load, so no piece contains it.
SPACE_MARK = "▁"

_CODE_POINTS = 0x110000
_CACHED_PAIRS = 1_048_573


class PieceModel:
    """The vocabulary of a lossless model: one with byte fallback and no normalisation."""

    def __init__(
        self,
        piece_bytes: list[bytes],
        scores: dict[int, float],
        byte_ids: list[int],
        unknown_id: int,
        add_dummy_prefix: bool,
        is_bpe: bool,
    ) -> None:
        """``piece_bytes`` holds the decoded bytes of every id; ``scores`` covers normal pieces."""
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.byte_ids = np.array(byte_ids, np.int32)
        self.unknown_id = unknown_id
        self.adds_space = add_dummy_prefix

        vocab = {piece_bytes[piece_id].decode(): piece_id for piece_id in scores}
        self.merges = (
            BpeMergeChecker(vocab, scores, len(piece_bytes)) if is_bpe else None
        )
        if self.merges:
            vocab = self.merges.reachable
        self.longest = max(map(len, vocab))
        self.lengths = np.ones(len(piece_bytes), np.int64)
        self.lengths[list(vocab.values())] = list(map(len, vocab))
        # SentencePiece scores an unknown character 10 below the lowest-scoring piece.
        self.scores = np.full(len(piece_bytes), min(scores.values()) - 10.0)
        self.scores[list(scores)] = list(scores.values())

        self._index_prefixes(vocab)
        self._inner_pairs = np.zeros(256 * 256, bool)
        for encoded in map(str.encode, vocab):
            self._inner_pairs[[256 * a + b for a, b in zip(encoded, encoded[1:])]] = (
                True
            )

    def _index_prefixes(self, vocab: dict[str, int]) -> None:
        """Build a trie where node ``i + 1`` is prefix ``i``, keyed by parent and last character."""
        prefixes = sorted(
            {piece[:end] for piece in vocab for end in range(1, len(piece) + 1)}
        )
        node_ids = {"": 0} | {prefix: i + 1 for i, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [node_ids[p[:-1]] * _CODE_POINTS + ord(p[-1]) for p in prefixes]
        )
        self._piece_of_prefix = np.array([vocab.get(p, -1) for p in prefixes], np.int32)

    def pieces_ending(self, text: str) -> np.ndarray:
        """Return the piece id of ``text[end - length : end]``, or -1, at ``[end, length - 1]``."""
        chars = np.frombuffer((text + SPACE_MARK).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        lattice = np.full((len(text) + 1, self.longest), -1, np.int32)
        ends = np.arange(len(text))
        nodes = np.zeros(len(text), np.int64)
        for column in range(self.longest):
            prefixes = self._edges.get_indexer(nodes * _CODE_POINTS + chars[ends])
            ends = ends[prefixes >= 0] + 1
            nodes = prefixes[prefixes >= 0] + 1
            if not len(ends):
                break
            lattice[ends, column] = self._piece_of_prefix[nodes - 1]
        single_char_ids = lattice[1:, 0]
        single_char_ids[single_char_ids < 0] = self.unknown_id
        return lattice

    def step_weights(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the weight of each transition from ``prev_ids`` to ``piece_ids``."""
        if self.merges:
            return np.where(self.merges.stay_apart(prev_ids, piece_ids), 0.0, -np.inf)
        return self.scores[piece_ids]

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the character boundaries in UTF-8 ``data`` that no piece can span."""
        is_boundary = np.zeros(len(data) + 1, bool)
        byte_pairs = (data[:-1].astype(np.uint16) << 8) | data[1:]
        is_boundary[1:-1] = ~self._inner_pairs[byte_pairs] & (data[1:] & 0xC0 != 0x80)
        return is_boundary


class BpeMergeChecker:
    """Checks whether byte-pair encoding keeps two adjacent pieces separate.

    Each piece is merged once from its characters, recording the score of every merge and the first
    and last symbol at each step. Replaying two merge histories together shows whether a merge
    across the boundary would take priority.
    """

    def __init__(
        self, vocab: dict[str, int], scores: dict[int, float], size: int
    ) -> None:
        self._size = size
        shape = (size, max(map(len, vocab)))
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._first = np.full(shape, size, np.int32)
        self._last = np.full(shape, size, np.int32)
        self.reachable = {
            text: piece_id
            for text, piece_id in vocab.items()
            if self._trace(text, vocab, scores)
        }
        merge_scores = {
            self._key(vocab[text[:split]], vocab[text[split:]]): scores[piece_id]
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        self._joins = pd.Index(list(merge_scores), np.int64)
        self._join_scores = np.array([*merge_scores.values(), -np.inf], np.float32)
        self._cache: np.ndarray | None = None

    def _key(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        return np.int64(self._size + 1) * left + right

    def _trace(
        self, text: str, vocab: dict[str, int], scores: dict[int, float]
    ) -> bool:
        """Record a piece's merge history and return whether its characters merge into it."""
        piece_id, symbols = vocab[text], list(text)
        for step in range(len(text)):
            self._first[piece_id, step] = vocab.get(symbols[0], self._size)
            self._last[piece_id, step] = vocab.get(symbols[-1], self._size)
            pair_scores = [
                scores.get(vocab.get(a + b), -np.inf)
                for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(pair_scores, default=-np.inf)
            if best_score == -np.inf:
                break
            pos = pair_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._next_score[piece_id, step] = best_score
        return len(symbols) == 1

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair stays separate, caching recent results in a fixed-size table."""
        if self._cache is None:
            self._cache = np.full(_CACHED_PAIRS, -1)
        keys = self._key(left, right)
        entries = self._cache[keys % _CACHED_PAIRS]
        misses = np.flatnonzero(entries >> 1 != keys)
        if len(misses):
            inverse, new_keys = pd.factorize(keys[misses])
            new_entries = (new_keys << 1) | self._replay(
                *np.divmod(new_keys, self._size + 1)
            )
            self._cache[new_keys % _CACHED_PAIRS] = new_entries
            entries[misses] = new_entries[inverse]
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_separate = np.ones(len(left), bool)
        state = np.array([np.arange(len(left)), left, 0 * left, right, 0 * right])
        while state.size:
            pair_idx, left, left_step, right, right_step = state
            left_score = self._next_score[left, left_step]
            right_score = self._next_score[right, right_step]
            boundary_key = self._key(
                self._last[left, left_step], self._first[right, right_step]
            )
            boundary_score = self._join_scores[self._joins.get_indexer(boundary_key)]
            # Ties go to the leftmost merge.
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_separate[pair_idx[merges_across]] = False
            left_step += left_score >= right_score
            right_step += left_score < right_score
            state = state[
                :, ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return is_separate


def load_model(path: str | os.PathLike | None = None) -> PieceModel:
    """Load a unigram or BPE model file, defaulting to the one in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            "Name a SentencePiece model file, or set TOKENIZER_DIR."
        )
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE))
    proto = ModelProto.FromString(path.read_bytes())
    types = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or any(
            piece.type in (types.USER_DEFINED, types.UNUSED) for piece in proto.pieces
        )
    ):
        raise ValueError(
            f"{path} is not a unigram or BPE model with byte fallback, without normalisation and "
            "without user-defined pieces."
        )

    piece_bytes = [b""] * len(proto.pieces)
    scores = {}
    byte_ids = [0] * 256
    for piece_id, piece in enumerate(proto.pieces):
        if piece.type == types.NORMAL:
            piece_bytes[piece_id] = piece.piece.replace(SPACE_MARK, " ").encode()
            scores[piece_id] = piece.score
        elif piece.type == types.BYTE:
            byte_value = int(piece.piece.strip("<>"), 16)
            piece_bytes[piece_id], byte_ids[byte_value] = bytes([byte_value]), piece_id
        elif piece.type == types.UNKNOWN:
            piece_bytes[piece_id] = trainer.unk_surface.encode()
    is_bpe = trainer.model_type == TrainerSpec.BPE
    return PieceModel(
        piece_bytes,
        scores,
        byte_ids,
        trainer.unk_id,
        normalizer.add_dummy_prefix,
        is_bpe,
    )
