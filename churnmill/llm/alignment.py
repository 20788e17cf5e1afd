"""Smith-Waterman local alignment of two sequences of words."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """An alignment score and the aligned span of the passage."""

    score: int
    start: int
    end: int


def align(
    query: np.ndarray, passage: np.ndarray, min_score: int = 1
) -> Alignment | None:
    """Return the best local alignment, or None if it scores below `min_score`, which must be positive.

    Only one row of the scoring matrix is held in memory.
    """
    # Only words present in the passage can score. This upper bound prunes most spurious pairs before aligning them.
    if MATCH * sum(map(set(passage.tolist()).__contains__, query.tolist())) < min_score:
        return None
    score, query_end, end = _find_best_cell(query, passage)
    if score < min_score:
        return None
    # Align the reversed prefixes to find the start position.
    length = _find_best_cell(query[:query_end][::-1], passage[:end][::-1])[2]
    return Alignment(score, end - length, end)


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum score and the exclusive query and passage end offsets where it first occurs."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for query_end, word in enumerate(query, start=1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        # The gap penalty is linear, so the best horizontal gap can be computed with a running maximum.
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        end = int(row.argmax())
        if row[end] > best[0]:
            best = int(row[end]), query_end, end
    return best
