"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open range ``[start, end)`` and the sum of its scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower starting prefix sum. Following these
    # back-pointers keeps the scan linear.
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those on either side, in position order."""
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    positive_idx = np.flatnonzero(scores > 0)
    steps = zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    )
    candidates: list[_Candidate] = []
    for start, total_before, total_after in steps:
        end, prev_idx = start + 1, len(candidates) - 1
        while prev_idx >= 0:
            prev = candidates[prev_idx]
            if prev.total_before < total_before:
                if prev.total_after >= total_after:
                    break
                start = prev.start
                total_before = prev.total_before
                del candidates[prev_idx:]
            prev_idx = prev.lower
        candidates.append(_Candidate(start, end, total_before, total_after, prev_idx))
    return [Segment(c.start, c.end, c.total_after - c.total_before) for c in candidates]
