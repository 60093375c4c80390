"""Linear-time algorithms for finding high-scoring contiguous segments in a score array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open index range `[start, end)` and the sum of its scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def max_sum_segment(scores: np.ndarray) -> Segment:
    """Return the maximum-sum segment (earliest, then shortest, on ties), which is empty if no score is positive."""
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    end = int((prefix_sums - np.minimum.accumulate(prefix_sums)).argmax())
    start = end - int(prefix_sums[end::-1].argmin())
    return Segment(start, end, float(prefix_sums[end] - prefix_sums[start]))


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments in a single pass (Ruzzo and Tompa 1999).

    These are the maximum-sum segment and, recursively, those to its left and right. Each candidate's
    `lower` field points to the nearest preceding candidate that starts at a lower prefix sum.
    Following these pointers skips the candidates in between, which keeps the scan linear.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    stack: list[_Candidate] = []
    for start in positive_indices.tolist():
        total_before, total_after = prefix_sums[start : start + 2].tolist()
        end, lower = start + 1, len(stack) - 1
        while True:
            while lower >= 0 and stack[lower].total_before >= total_before:
                lower = stack[lower].lower
            if lower < 0 or stack[lower].total_after >= total_after:
                break
            predecessor = stack[lower]
            del stack[lower:]
            start = predecessor.start
            total_before = predecessor.total_before
            lower = predecessor.lower
        stack.append(_Candidate(start, end, total_before, total_after, lower))
    return [
        Segment(entry.start, entry.end, entry.total_after - entry.total_before)
        for entry in stack
    ]
