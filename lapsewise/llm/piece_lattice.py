"""Max-plus dynamic programming over the piece lattice: Viterbi decoding, transfer matrices, and their products."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lapsewise.llm import arrays
from lapsewise.llm.piece_model import SPACE, PieceModel
from lapsewise.llm.text import code_points

_MAX_CHARS_PER_BATCH = 1 << 17
_MAX_CELLS_PER_BATCH = 1 << 22

_FIRST_WORD_END = re.compile(f"[^{SPACE}](?={SPACE})")
_LAST_WORD_END = re.compile(f".*[^{SPACE}](?={SPACE})", re.DOTALL)


class Lattice:
    """All candidate pieces in a batch of texts. Positions are code point offsets into the concatenated texts."""

    def __init__(self, model: PieceModel, texts: pa.Array):
        self.model = model
        self.points, self.offsets = code_points(texts)
        remaining_chars = np.repeat(
            self.offsets[1:], np.diff(self.offsets)
        ) - np.arange(len(self.points))
        self.pieces = model.pieces_at(self.points, remaining_chars)

    def best_paths(
        self, starts: np.ndarray, stops: np.ndarray, entry_pieces: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run batched Viterbi. Each sequence follows an entry piece and runs from its start to the end of its text.

        Returns the best weight and the last piece (backpointer) for each position of each sequence, including its
        end, and the offset of each sequence in those two arrays.
        """
        model, lengths = self.model, stops - starts
        cell_offsets = arrays.lengths_to_offsets(lengths + 1)
        weights = np.full(cell_offsets[-1], -np.inf)
        last_pieces = np.full(cell_offsets[-1], model.unknown, np.int32)
        weights[cell_offsets[:-1]], last_pieces[cell_offsets[:-1]] = 0.0, entry_pieces
        longest_first = np.argsort(-lengths)
        sorted_offsets = cell_offsets[longest_first]
        sorted_starts = starts[longest_first]
        for step, num_active in enumerate(
            arrays.count_active_sequences(lengths).tolist()
        ):
            reachable = np.flatnonzero(
                weights[sorted_offsets[:num_active] + step] > -np.inf
            )
            candidates = self.pieces.take(
                sorted_starts[reachable] + step, axis=0
            ).ravel()
            edges = np.flatnonzero(candidates >= 0)
            pieces = candidates[edges]
            sources = sorted_offsets[reachable[edges // model.longest]] + step
            allowed = np.flatnonzero(model.may_follow(last_pieces[sources], pieces))
            pieces = pieces[allowed]
            sources = sources[allowed]
            new_weights = weights[sources] + model.weights[pieces]
            targets = sources + model.lengths[pieces]
            improved = np.flatnonzero(new_weights > weights[targets])
            weights[targets[improved]], last_pieces[targets[improved]] = (
                new_weights[improved],
                pieces[improved],
            )
        return weights, last_pieces, cell_offsets

    def segment(self) -> pa.ListArray:
        """Backtrack each text's best path and return its piece ids, using byte fallback for unknown characters."""
        model = self.model
        starts = self.offsets[:-1]
        stops = self.offsets[1:]
        _, last_pieces, _ = self.best_paths(
            starts, stops, np.full(len(starts), model.unknown)
        )
        piece_ending_at = np.full(len(self.points), -1, np.int32)
        text_indices = np.flatnonzero(stops > starts)
        ends = stops[text_indices]
        while len(text_indices):
            pieces = piece_ending_at[ends - 1] = last_pieces[ends + text_indices]
            ends = ends - model.lengths[pieces]
            unfinished = ends > starts[text_indices]
            text_indices = text_indices[unfinished]
            ends = ends[unfinished]

        positions = np.flatnonzero(piece_ending_at >= 0)
        pieces = piece_ending_at[positions]
        id_counts = np.ones(len(positions), np.int64)
        unknown_chars = self.points[positions[pieces == model.unknown]]
        id_counts[pieces == model.unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(pieces, id_counts)
        ids[ids == model.unknown] = model.byte_ids[
            list(str(unknown_chars, "utf-32-le").encode())
        ]
        return arrays.to_list_array(
            ids,
            arrays.lengths_to_offsets(id_counts)[
                np.searchsorted(positions, self.offsets)
            ],
        )

    def states_at(self, position: int, text_index: int) -> "States":
        """Return the boundary states at ``position``, each identified by the last piece that starts before it."""
        if position in self.offsets[text_index : text_index + 2]:
            return States(
                np.array([self.model.unknown]),
                np.array([position]),
                np.array([position]),
            )
        window_start = max(self.offsets[text_index], position - self.model.longest)
        rows, depths = np.nonzero(self.pieces[window_start:position] >= 0)
        reaches_boundary = window_start + rows + depths + 1 >= position
        starts = window_start + rows[reaches_boundary]
        depths = depths[reaches_boundary]
        return States(self.pieces[starts, depths], starts, starts + depths + 1)


class States(NamedTuple):
    """The pieces that end at or span a boundary, with their start and stop positions."""

    pieces: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def segment(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Return the piece ids of normalised texts. No piece spans two words, so each distinct word is segmented once."""
    data, offsets = arrays.arrow_to_ragged(texts)
    byte0, byte1, byte2 = SPACE.encode()
    space_positions = np.flatnonzero(
        (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
    )
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[space_positions[np.diff(space_positions, prepend=-4) > 3]] = (
        is_boundary[offsets]
    ) = True
    word_offsets = np.flatnonzero(is_boundary)
    words = arrays.ragged_to_arrow(data, word_offsets, pa.string()).dictionary_encode()

    batches = arrays.iter_batch_slices(
        arrays.arrow_to_ragged(words.dictionary)[1], _MAX_CHARS_PER_BATCH
    )
    segmented = [Lattice(model, words.dictionary[batch]).segment() for batch in batches]
    ids = (
        pa.chunked_array(segmented, pa.list_(pa.int32()))
        .combine_chunks()
        .take(words.indices)
    )
    return arrays.to_list_array(
        ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
    )


def transfer_matrices(
    model: PieceModel, chunks: Sequence[dict]
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Compute each chunk's best weight from every entry state to every exit state, and each exit state's overhang.

    The overhang is the number of characters by which the exit piece extends into the next chunk. A chunk is a
    ``body`` with one maximum piece length of context ``before`` and ``after`` it. Whole words inside the body are
    skipped: every path passes through them, so they would add the same weight to all entries of the matrix.
    """
    bodies = [_strip_interior_words(chunk["body"]) for chunk in chunks]
    lattice = Lattice(
        model,
        pa.array(
            [
                chunk["before"] + body + chunk["after"]
                for chunk, body in zip(chunks, bodies)
            ]
        ),
    )
    body_starts = lattice.offsets[:-1] + [len(chunk["before"]) for chunk in chunks]
    body_stops = body_starts + list(map(len, bodies))
    entry_states = [
        lattice.states_at(position, i) for i, position in enumerate(body_starts)
    ]
    exit_states = [
        lattice.states_at(position, i) for i, position in enumerate(body_stops)
    ]

    matrices = []
    entry_counts = np.array([len(states.pieces) for states in entry_states])
    for batch in arrays.iter_batch_slices(
        arrays.lengths_to_offsets(entry_counts * np.diff(lattice.offsets)),
        _MAX_CELLS_PER_BATCH,
    ):
        pieces, _, starts = map(np.concatenate, zip(*entry_states[batch]))
        weights, last_pieces, cell_offsets = lattice.best_paths(
            starts, np.repeat(lattice.offsets[1:][batch], entry_counts[batch]), pieces
        )
        base_offsets_by_chunk = np.split(
            cell_offsets[:-1] - starts, np.cumsum(entry_counts[batch])[:-1]
        )
        for base_offsets, exits in zip(base_offsets_by_chunk, exit_states[batch]):
            cells = base_offsets[:, None] + exits.starts
            allowed = model.may_follow(
                last_pieces[cells].ravel(), np.tile(exits.pieces, len(base_offsets))
            ).reshape(cells.shape)
            matrices.append(
                np.where(allowed, weights[cells] + model.weights[exits.pieces], -np.inf)
            )
    return matrices, [
        exits.stops - position for exits, position in zip(exit_states, body_stops)
    ]


def best_exit_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the exit state of each chunk on the best path through a whole text.

    The max-plus product is associative, so the up-sweep multiplies adjacent matrices in a tree reduction. The
    down-sweep uses each product's known entry and exit states to recover the state between its two factors.
    """
    if len(matrices) == 1:
        return [0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    parent_states = best_exit_states(
        [product - product.max() for product in products]
        + list(matrices[2 * len(pairs) :])
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, [0, *parent_states], parent_states
    ):
        states += [int(np.argmax(left[entry_state] + right[:, exit_state])), exit_state]
    return states + parent_states[len(pairs) :]


def _strip_interior_words(body: str) -> str:
    first_word_end = _FIRST_WORD_END.search(body)
    return (
        body[: first_word_end.end()] + body[_LAST_WORD_END.match(body).end() :]
        if first_word_end
        else body
    )
