"""Smith-Waterman local alignment of word sequences: +1 for a match, -1 for a substitution, insertion or deletion."""

from typing import NamedTuple

import numpy as np


class Alignment(NamedTuple):
    """The best score and the first word range of the passage that achieves it, from ``start`` to ``end`` (exclusive)."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray, min_score: int) -> Alignment | None:
    """Return the best local alignment, or None if it scores below ``min_score``. Keeps one matrix row in memory."""
    score, item_end, end = _find_best_cell(item, passage)
    if score < min_score:
        return None
    _, _, length = _find_best_cell(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    col_indices = np.arange(len(passage) + 1)
    row = np.zeros_like(col_indices)
    best_cell = (0, 0, 0)
    for row_index, word in enumerate(item, 1):
        row[1:] = np.maximum(
            np.maximum(row[:-1] + 2 * (passage == word), row[1:]) - 1, 0
        )
        # A gap from column j to k costs k - j, so a running maximum applies all gap penalties within the row.
        row = np.maximum.accumulate(row + col_indices) - col_indices
        end = int(row.argmax())
        if row[end] > best_cell[0]:
            best_cell = (int(row[end]), row_index, end)
    return best_cell
