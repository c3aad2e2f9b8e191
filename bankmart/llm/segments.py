"""Maximal scoring segments of a sequence and the statistical significance of their scores."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TAIL_SHARE = 0.5
_PRIOR_SEGMENTS = 10


class Segment(NamedTuple):
    first: int
    last: int
    before: float
    after: float
    lower_start: (
        int  # Index of the nearest earlier segment with a lower ``before``, or -1
    )

    @property
    def score(self) -> float:
        return self.after - self.before


def find_maximal_segments(
    cumulative_scores: Iterable[tuple[float, float]],
) -> list[Segment]:
    """Find all maximal scoring segments with the linear-time Ruzzo-Tompa (1999) algorithm.

    A segment is maximal if it outscores all its subsegments and no longer segment containing it
    has that property. Only positive scores can start or end one, so the input is the cumulative
    score before and after each positive score.
    """
    segments: list[Segment] = []
    for last, (before, after) in enumerate(cumulative_scores):
        first, prev_index = last, len(segments) - 1
        while True:
            while prev_index >= 0 and segments[prev_index].before >= before:
                prev_index = segments[prev_index].lower_start
            if prev_index < 0 or segments[prev_index].after >= after:
                break
            previous = segments[prev_index]
            del segments[prev_index:]
            first = previous.first
            before = previous.before
            prev_index = previous.lower_start
        segments.append(Segment(first, last, before, after, prev_index))
    return segments


@dataclass(frozen=True)
class Gumbel:
    """Gumbel null distribution of the maximum segment score (Karlin and Altschul, 1990).

    In ``n`` words, ``density * n * exp(-decay * s)`` segments are expected to score above ``s``
    by chance.
    """

    decay: float = 1.0
    density: float = 1.0

    @classmethod
    def fit(cls, null_scores: np.ndarray, num_words: int) -> "Gumbel":
        """Fit to the upper half of the segment scores observed in ``num_words`` background words.

        Exact log-odds would give a decay of 1, so small samples are shrunk towards that prior.
        """
        threshold = (
            np.quantile(null_scores, 1 - _TAIL_SHARE) if len(null_scores) else 0.0
        )
        excess = null_scores[null_scores >= threshold] - threshold
        decay = (len(excess) + _PRIOR_SEGMENTS) / (excess.sum() + _PRIOR_SEGMENTS)
        exceedance_rate = (len(excess) + 1) / (num_words + 1)
        return cls(float(decay), exceedance_rate * math.exp(min(decay * threshold, 50)))

    def surprise(self, score: float, num_words: int) -> float:
        """Return ``-ln p``, where p is the p-value of this segment score in ``num_words`` words."""
        log_expected = math.log(self.density * num_words) - self.decay * score
        if log_expected < -20:
            return -log_expected
        return -math.log(-math.expm1(-math.exp(log_expected)))
