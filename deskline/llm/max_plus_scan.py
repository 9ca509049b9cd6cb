"""Find the best lattice path through a chunked text, using one small max-plus transfer matrix per chunk."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from deskline.llm.piece_lattice import PieceLattice
from deskline.llm.texts import TextBuffer


class BoundaryStates(NamedTuple):
    """Candidate states at a chunk boundary: the end offset and piece id of each arc covering the preceding byte."""

    ends: np.ndarray
    pieces: np.ndarray


def context_bytes(lattice: PieceLattice) -> int:
    """Return the bytes of context needed on each side of a chunk: the longest piece plus one UTF-8 character."""
    return int(lattice.lengths.max()) + 4


def compute_transfer_matrix(
    lattice: PieceLattice, data: np.ndarray, start: int, end: int
) -> tuple[np.ndarray, BoundaryStates]:
    """Return the best scores from each state at ``start`` to each at ``end``, and the states at ``end``.

    ``data`` is the chunk plus its context; a boundary without context is the start or end of the text. Scores are
    defined up to an additive constant: all best paths coincide between the chunk's first and last split point (see
    :meth:`PieceLattice.seams`), so that span is skipped.
    """
    entry_states = _states(lattice, data, start)
    exit_states = _states(lattice, data, end)
    split_points = start + np.flatnonzero(lattice.seams(data)[start:end])
    if not split_points.size:
        return (
            _compute_best_scores(lattice, data, entry_states, exit_states),
            exit_states,
        )
    first_split = _single_state(lattice, split_points[0])
    last_split = _single_state(lattice, split_points[-1])
    return (
        _compute_best_scores(lattice, data, entry_states, first_split)
        + _compute_best_scores(lattice, data, last_split, exit_states),
        exit_states,
    )


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state index at every boundary, including the start and end of the text.

    The max-plus product is associative, so adjacent matrices are combined by tree reduction. As the recursion unwinds,
    the two outer states of each product determine its middle state.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    outer_states = find_best_states([*products, *matrices[2 * len(pairs) :]])
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int(np.argmax(left[entry_state] + right[:, exit_state])),
        ]
    return states + outer_states[len(pairs) :]


def _single_state(lattice: PieceLattice, position: int) -> BoundaryStates:
    return BoundaryStates(np.array([position]), np.array([lattice.none]))


def _states(lattice: PieceLattice, data: np.ndarray, boundary: int) -> BoundaryStates:
    if boundary in (0, len(data)):
        return _single_state(lattice, boundary)
    context_size = context_bytes(lattice)
    starts, pieces = lattice.arcs(
        TextBuffer.of(
            [data[boundary - context_size : boundary + context_size].tobytes()]
        )
    )
    ends = starts + lattice.lengths[pieces]
    is_crossing = (starts < context_size) & (ends >= context_size)
    return BoundaryStates(
        ends[is_crossing] + boundary - context_size, pieces[is_crossing]
    )


def _compute_best_scores(
    lattice: PieceLattice,
    data: np.ndarray,
    entry_states: BoundaryStates,
    exit_states: BoundaryStates,
) -> np.ndarray:
    exit_starts = exit_states.ends - lattice.lengths[exit_states.pieces]
    entry_texts = TextBuffer.of(
        [data[start : exit_starts.max()].tobytes() for start in entry_states.ends]
    )
    offsets, scores, last_pieces = lattice.forward(entry_texts, entry_states.pieces)
    nodes = ((offsets[:-1] - entry_states.ends)[:, None] + exit_starts).ravel()
    return (
        scores[nodes]
        + lattice.weights(
            last_pieces[nodes], np.tile(exit_states.pieces, len(entry_texts))
        )
    ).reshape(len(entry_texts), -1)
