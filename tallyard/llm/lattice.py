"""Find best paths through the tokenization lattice using the max-plus semiring.

At a chunk boundary, a path's state is the piece covering the last character before the boundary,
together with its overhang: how far that piece extends past the boundary.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.arrays import (
    from_utf8_buffers,
    iter_batch_slices,
    to_offsets,
    to_utf8_buffers,
)
from tallyard.llm.piece_model import SPACE_MARK, PieceModel

# Larger slices have a higher share of repeated words, which are encoded only once.
_TEXT_SLICE_BYTES = 8 * 1024**2
_LATTICE_SLICE_BYTES = 128 * 1024
_SECTION_PIECES = 16


class TransferMatrix(NamedTuple):
    """A chunk's best path weight for each (entry, exit) state pair, and each exit's overhang."""

    weights: np.ndarray
    overhangs: np.ndarray


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Encode each text as its best-path token ids, with byte fallback for unknown characters."""
    encoded = [
        _encode_slice(model, texts[batch])
        for batch in iter_batch_slices(texts, _TEXT_SLICE_BYTES)
    ]
    # Arrow's allocator would otherwise retain this memory for the lifetime of the worker.
    pa.default_memory_pool().release_unused()
    return pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()


def compute_transfer_matrix(
    model: PieceModel, prefix: str, chunk: str, suffix: str
) -> TransferMatrix:
    """Compute a chunk's transfer matrix, up to an additive constant, given its surrounding text.

    The first chunk has one entry state and the last has one exit state. A long chunk without
    forced cuts is split into short sections, whose matrices are computed together and multiplied.
    """
    chunk = _collapse_between_forced_cuts(model, chunk)
    pieces_by_end = model.pieces_ending(prefix + chunk + suffix)
    num_sections = max(1, len(chunk) // (_SECTION_PIECES * model.longest))
    boundaries = len(prefix) + len(chunk) * np.arange(num_sections + 1) // num_sections
    states = [
        _get_boundary_states(model, pieces_by_end, boundary) for boundary in boundaries
    ]

    # Use one vector lane per entry state of each section.
    lane_counts = [len(ends) for ends, _ in states[:-1]]
    starts, entry_pieces = np.concatenate(states[:-1], axis=1)
    lengths = boundaries[1:].repeat(lane_counts) - starts
    best_weights, last_pieces, lane_offsets = _viterbi_forward(
        model, pieces_by_end, starts, lengths, entry_pieces
    )

    matrices = []
    lane_groups = np.split(lane_offsets - starts, np.cumsum(lane_counts)[:-1])
    for lanes, (exit_ends, exit_pieces) in zip(lane_groups, states[1:]):
        cells = (lanes[:, None] + exit_ends - model.lengths[exit_pieces]).ravel()
        weights = best_weights[cells] + model.step_weights(
            last_pieces[cells], np.tile(exit_pieces, len(lanes))
        )
        matrices.append(weights.reshape(len(lanes), -1))
    weights = reduce(_max_plus_product, matrices)
    if not suffix:
        return TransferMatrix(weights.max(axis=1, keepdims=True), np.zeros(1, np.int64))
    return TransferMatrix(weights, states[-1][0] - boundaries[-1])


def find_best_exit_states(matrices: list[np.ndarray]) -> list[int]:
    """Return each chunk's exit state on the best path through all chunks.

    The max-plus product is associative, so adjacent matrices are combined in a balanced tree
    reduction. A top-down pass then selects the state between each node's two children.
    """
    levels = [matrices]
    while len(level := levels[-1]) > 1:
        products = list(map(_max_plus_product, level[::2], level[1::2]))
        levels.append(products + level[2 * len(products) :])
    exits = [0]
    for level in reversed(levels[:-1]):
        child_exits = []
        for node, (entry_state, exit_state) in enumerate(zip([0, *exits], exits)):
            if 2 * node + 1 < len(level):
                path_weights = (
                    level[2 * node][entry_state] + level[2 * node + 1][:, exit_state]
                )
                child_exits.append(int(path_weights.argmax()))
            child_exits.append(exit_state)
        exits = child_exits
    return exits


def decode_to_bytes(model: PieceModel, ids: pa.Array) -> pa.Array:
    """Decode lists of token ids to bytes. Null and out-of-range ids map to the unknown piece."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(model.spellings)), flat_ids, model.unknown_id
    )
    offsets = to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    texts = []
    for piece_ids in np.split(valid_ids, offsets[1:])[:-1]:
        data, starts = to_utf8_buffers(model.spellings.take(piece_ids))
        # The prefix space added by the model is at the start of the first non-empty piece.
        first_piece = (
            piece_ids[np.searchsorted(starts, 0, "right") - 1]
            if len(data)
            else model.unknown_id
        )
        has_prefix_space = model.adds_space and first_piece not in (
            model.unknown_id,
            model.byte_ids[ord(" ")],
        )
        texts.append(data.tobytes().removeprefix(b" " if has_prefix_space else b""))
    return pa.array(texts, pa.binary())


def _max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right).max(axis=1)


def _encode_slice(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Split at forced cuts, which all paths share, and encode each distinct segment once."""
    data, offsets = to_utf8_buffers(texts)
    is_cut = model.forced_cuts(data)
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    segments = from_utf8_buffers(data, cuts).dictionary_encode()
    distinct = segments.dictionary
    encoded = [
        _backtrace(model, distinct[batch])
        for batch in iter_batch_slices(distinct, _LATTICE_SLICE_BYTES)
    ]
    paths = (
        pa.chunked_array(encoded, pa.list_(pa.int32()))
        .combine_chunks()
        .take(segments.indices)
    )
    first_segments = np.searchsorted(cuts, offsets)
    return pa.ListArray.from_arrays(paths.offsets.take(first_segments), paths.values)


def _backtrace(model: PieceModel, texts: pa.Array) -> pa.Array:
    data, offsets = to_utf8_buffers(texts)
    character_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    bounds = np.searchsorted(character_starts, offsets)
    starts, steps = bounds[:-1], np.diff(bounds)
    pieces_by_end = model.pieces_ending(data.tobytes().decode())
    entry_pieces = np.full(len(starts), model.unknown_id)
    _, last_pieces, lane_offsets = _viterbi_forward(
        model, pieces_by_end, starts, steps, entry_pieces
    )

    # Store each piece id at its last character and each fallback id at its byte position.
    path_pieces = np.full(len(character_starts) - 1, -1, np.int32)
    while len(steps):
        pieces = last_pieces[lane_offsets + steps]
        path_pieces[starts + steps - 1] = pieces
        steps = steps - model.lengths[pieces]
        starts = starts[steps > 0]
        lane_offsets = lane_offsets[steps > 0]
        steps = steps[steps > 0]
    ids = np.full(len(data), -1, np.int32)
    ids[character_starts[:-1]] = path_pieces
    is_fallback = np.repeat(path_pieces == model.unknown_id, np.diff(character_starts))
    ids[is_fallback] = model.byte_ids[data[is_fallback]]
    positions = np.flatnonzero(ids >= 0)
    return pa.ListArray.from_arrays(
        np.searchsorted(positions, offsets).astype(np.int32), ids[positions]
    )


def _viterbi_forward(
    model: PieceModel,
    pieces_by_end: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    entry_pieces: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the Viterbi forward pass, vectorized over multiple spans (lanes) of one text.

    Index ``lane_offsets[lane] + step`` of the results holds the weight and last piece of the best
    path over the lane's first ``step`` characters. One path per position is enough: a unigram model
    ignores the previous piece, and byte-pair encoding allows only one path.
    """
    bounds = to_offsets(lengths + 1)
    lane_offsets = bounds[:-1]
    best_weights = np.full(bounds[-1], -np.inf)
    last_pieces = np.full(bounds[-1], model.unknown_id, np.int32)
    best_weights[lane_offsets], last_pieces[lane_offsets] = 0.0, entry_pieces
    lanes = np.arange(len(starts))
    for step in range(1, lengths.max() + 1):
        lanes = lanes[lengths[lanes] >= step]
        cells = lane_offsets[lanes] + step
        candidates = pieces_by_end[starts[lanes] + step, :step]
        lane, column = np.nonzero(candidates >= 0)
        prev_cells = cells[lane] - column - 1
        path_weights = np.full(candidates.shape, -np.inf)
        step_weights = model.step_weights(
            last_pieces[prev_cells], candidates[lane, column]
        )
        path_weights[lane, column] = best_weights[prev_cells] + step_weights
        best_indices = np.arange(len(lanes)), path_weights.argmax(axis=1)
        best_weights[cells], last_pieces[cells] = (
            path_weights[best_indices],
            candidates[best_indices],
        )
    return best_weights, last_pieces, lane_offsets


def _get_boundary_states(
    model: PieceModel, pieces_by_end: np.ndarray, boundary: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end positions and ids of pieces covering the character before ``boundary``."""
    if boundary == 0:
        return np.zeros(1, np.int64), np.array([model.unknown_id])
    overhangs, columns = np.nonzero(
        np.triu(pieces_by_end[boundary : boundary + model.longest] >= 0)
    )
    return boundary + overhangs, pieces_by_end[boundary + overhangs, columns]


def _collapse_between_forced_cuts(model: PieceModel, chunk: str) -> str:
    """Replace text between forced cuts with one character, as it adds equal weight to all paths."""
    data = chunk.encode()
    cuts = np.flatnonzero(model.forced_cuts(np.frombuffer(data, np.uint8)))
    if not len(cuts):
        return chunk
    return data[: cuts[0]].decode() + SPACE_MARK + data[cuts[-1] :].decode()
