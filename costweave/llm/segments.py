"""Maximal-scoring segments of a score sequence and their statistical significance."""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple


class Segment(NamedTuple):
    """The positions of a segment's first and last element, and the sum of its scores."""

    first: int
    last: int
    score: float


def maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Find all maximal-scoring segments, left to right, in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, those to its left and right.
    """
    # Each entry holds the first and last positions, the cumulative score before and after the
    # segment, and the index of the nearest earlier entry with a lower starting total.
    stack: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for position, score in enumerate(scores):
        first, start_total = position, total
        total += score
        while score > 0:
            predecessor = len(stack) - 1
            while predecessor >= 0 and stack[predecessor][2] >= start_total:
                predecessor = stack[predecessor][4]
            if predecessor < 0 or stack[predecessor][3] >= total:
                stack.append((first, position, start_total, total, predecessor))
                break
            first, _, start_total, _, _ = stack[predecessor]
            del stack[predecessor:]
    return [
        Segment(first, last, end_total - start_total)
        for first, last, start_total, end_total, _ in stack
    ]


class ExtremeValueLaw(NamedTuple):
    """Null model: n elements have an expected `rate * n * exp(-decay * s)` segments scoring >= s."""

    rate: float
    decay: float

    def reduced(self, score: float, length: int) -> float:
        """Normalize the score to the scale of the standard Gumbel distribution."""
        return self.decay * score - math.log(self.rate * length)

    def p_value(self, score: float, length: int) -> float:
        """Return the probability of a segment scoring at least `score` under the null model."""
        return -math.expm1(-math.exp(-self.reduced(score, length)))

    def surprise(self, scores: Sequence[float], length: int) -> float:
        """Return the negative log of the segments' joint p-value (Karlin and Altschul, 1993).

        Uses the sum of the top r normalized scores, choosing the most significant r.
        """
        normalized_scores = sorted(
            (self.reduced(score, length) for score in scores), reverse=True
        )
        if not normalized_scores:
            return 0.0
        total = normalized_scores[0]
        # For large scores, the Gumbel tail approaches exp(-total), which would underflow.
        max_surprisal = (
            total if total > 30 else -math.log(-math.expm1(-math.exp(-total)))
        )
        for count, value in enumerate(normalized_scores[1:], 2):
            total += value
            if value <= 0 or total <= count:
                break
            log_factorials = math.lgamma(count + 1) + math.lgamma(count)
            max_surprisal = max(
                max_surprisal,
                total - (count - 1) * math.log(total + count**2 / 2) + log_factorials,
            )
        return max_surprisal
