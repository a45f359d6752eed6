"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    stop: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower `total_before`, or -1 if there is none.
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, stop, score) for each maximal scoring segment, ordered by position.

    These are the highest-scoring segment and, recursively, the highest-scoring segments on either side of it.
    A segment must start and end on a positive score, so the scan only visits those positions.
    """
    positives = np.flatnonzero(scores > 0)
    totals = np.cumsum(scores)[positives]
    candidates: list[_Candidate] = []
    for position, before, after in zip(
        positives.tolist(), (totals - scores[positives]).tolist(), totals.tolist()
    ):
        start, lower_index = position, len(candidates) - 1
        while True:
            while lower_index >= 0 and candidates[lower_index].total_before >= before:
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].total_after >= after:
                break
            to_merge = candidates[lower_index]
            del candidates[lower_index:]
            start = to_merge.start
            before = to_merge.total_before
            lower_index = to_merge.lower
        candidates.append(_Candidate(start, position + 1, before, after, lower_index))
    return [
        (segment.start, segment.stop, segment.total_after - segment.total_before)
        for segment in candidates
    ]
