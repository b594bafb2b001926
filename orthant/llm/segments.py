"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """The index range ``[start, stop)`` and its total ``score``."""

    start: int
    stop: int
    score: float


class _Candidate(NamedTuple):
    start: int
    stop: int
    # Cumulative score before and after the segment.
    low: float
    high: float
    # Index of the nearest preceding candidate with a smaller ``low``, or -1 if there is none.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the maximal segments of ``scores``, ordered by position.

    These are the highest-scoring segment and, recursively, those to its left and right.
    """
    positive_indices = np.flatnonzero(scores > 0)
    highs = np.cumsum(scores)[positive_indices]
    lows = highs - scores[positive_indices]
    stack: list[_Candidate] = []
    for idx, low, high in zip(positive_indices.tolist(), lows.tolist(), highs.tolist()):
        start, lower_idx = idx, len(stack) - 1
        while lower_idx >= 0 and stack[lower_idx].low >= low:
            lower_idx = stack[lower_idx].lower
        while lower_idx >= 0 and stack[lower_idx].high < high:
            merged = stack[lower_idx]
            del stack[lower_idx:]
            start = merged.start
            low = merged.low
            lower_idx = merged.lower
        stack.append(_Candidate(start, idx + 1, low, high, lower_idx))
    return [
        Segment(candidate.start, candidate.stop, candidate.high - candidate.low)
        for candidate in stack
    ]
