"""Histogram-based bin packing of item lengths into windows (Krell et al., 2021).

The problem size depends only on the window size, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter

import numpy as np

_TOLERANCE = 1e-9

PackingPlan = list[tuple[Counter[int], int]]


def plan_windows(histogram: np.ndarray) -> PackingPlan:
    """Pack ``histogram[n]`` items of each length n into windows of size ``len(histogram) - 1``.

    Returns (pattern, repeat count) pairs, where a pattern is the multiset of lengths in one window.
    Repeat counts for exact-fit patterns are solved for and rounded, and the remaining items are
    packed greedily. Every item is used exactly once.
    """
    patterns = find_exact_fit_patterns(histogram)
    repeats = solve_pattern_counts(patterns, histogram)
    remaining = Counter(dict(enumerate(histogram.tolist())))
    plan = []
    for index in sorted(np.flatnonzero(repeats >= 0.5), key=lambda i: -repeats[i]):
        pattern = Counter(length for length in patterns[index].tolist() if length)
        if count := min(
            round(repeats[index]), _max_pattern_repeats(pattern, remaining)
        ):
            plan.append(_consume_pattern(pattern, count, remaining))
    return plan + _pack_greedily(remaining, len(histogram) - 1)


def find_exact_fit_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return triples of observed lengths (0 for an unused slot) that sum to the window size."""
    window = len(histogram) - 1
    shortest, middle = np.triu_indices(window // 2 + 1)
    patterns = np.stack([window - shortest - middle, middle, shortest], axis=1)
    patterns = patterns[patterns[:, 0] >= middle]
    is_present = np.append(True, histogram[1:] > 0)
    return patterns[is_present[patterns].all(axis=1)]


def solve_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Find repeat counts x >= 0 that minimise the squared error between used and available items.

    Uses the Lawson-Hanson active-set method for non-negative least squares (NNLS). Its solutions
    use at most one pattern per length, which makes them suitable for rounding. Any x gives a valid
    plan, so reaching the iteration limit only leaves more items for the greedy pass.
    """
    repeats = np.zeros(len(patterns))
    if not len(patterns):
        return repeats
    scale = histogram.max()
    target = histogram / scale
    slot_lengths = np.ascontiguousarray(patterns.T)
    active_set = _ActiveSet(patterns, target)
    weights = np.zeros(0)

    for _ in range(10 * len(histogram)):
        residual = target - active_set.usage(weights)
        gain = sum(residual[lengths] for lengths in slot_lengths)
        gain[active_set.members] = 0
        best_index = int(gain.argmax())
        if gain[best_index] <= _TOLERANCE or not active_set.add(best_index):
            break
        weights = np.append(weights, 0.0)
        optimum = active_set.least_squares()
        while (infeasible := np.flatnonzero(optimum < 0)).size:
            # Step towards the optimum until the first weight reaches zero, then drop that pattern.
            step_sizes = weights[infeasible] / (
                weights[infeasible] - optimum[infeasible]
            )
            weights = np.maximum(weights + step_sizes.min() * (optimum - weights), 0)
            weights = active_set.remove(infeasible[step_sizes.argmin()], weights)
            optimum = active_set.least_squares()
        weights = optimum

    repeats[active_set.members] = weights * scale
    return repeats


class _ActiveSet:
    """The active patterns and their inverse Gram matrix, updated in O(k^2) per change."""

    def __init__(self, patterns: np.ndarray, target: np.ndarray) -> None:
        self.members = np.zeros(0, np.intp)
        self._patterns, self._target = patterns, target
        self._store = np.zeros((len(target), len(target)))

    @property
    def _inverse(self) -> np.ndarray:
        return self._store[: len(self.members), : len(self.members)]

    def usage(self, weights: np.ndarray) -> np.ndarray:
        """Return the items used per length when the active patterns repeat ``weights`` times."""
        return self._count(self._patterns[self.members].ravel(), np.repeat(weights, 3))

    def least_squares(self) -> np.ndarray:
        """Return the unconstrained least-squares weights of the active patterns."""
        return self._inverse @ self._products(self._target)

    def add(self, index: int) -> bool:
        """Add a pattern, or return False if it is linearly dependent on the active patterns."""
        length_counts = self._count(self._patterns[index], np.ones(3))
        dot_products = self._products(length_counts)
        nonzero = np.flatnonzero(dot_products)
        coefficients = dot_products[nonzero] @ self._inverse[nonzero]
        schur_complement = length_counts @ length_counts - dot_products @ coefficients
        if schur_complement <= _TOLERANCE:
            return False
        self.members = np.append(self.members, index)
        self._inverse[-1, :] = self._inverse[:, -1] = 0
        self._update(np.append(coefficients, -1), 1 / schur_complement)
        return True

    def remove(self, position: int, weights: np.ndarray) -> np.ndarray:
        """Replace the member at ``position`` with the last one, and do the same in ``weights``."""
        inverse = self._inverse
        self._update(inverse[position].copy(), -1 / inverse[position, position])
        inverse[position, :] = inverse[-1, :]
        inverse[:, position] = inverse[:, -1]
        self.members[position], weights[position] = self.members[-1], weights[-1]
        self.members = self.members[:-1]
        return weights[:-1]

    def _update(self, vector: np.ndarray, factor: float) -> None:
        """Apply a rank-one update to the inverse, skipping unaffected rows if it is sparse."""
        rows = np.flatnonzero(np.abs(vector) > 1e-14)
        rows = rows if 3 * len(rows) < len(vector) else slice(None)
        self._inverse[rows] += np.outer(factor * vector[rows], vector)

    def _products(self, vector: np.ndarray) -> np.ndarray:
        return vector[self._patterns[self.members]].sum(axis=1)

    def _count(self, lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
        counts = np.bincount(lengths, weights, len(self._target))
        counts[0] = 0
        return counts


def _pack_greedily(remaining: Counter[int], window: int) -> PackingPlan:
    """Pack the remaining items longest first, repeating each pattern as often as counts allow."""
    plan = []
    while lengths := sorted(+remaining):
        pattern = Counter()
        free_space = window
        end = len(lengths)
        while end := bisect_right(lengths, free_space, hi=end):
            end -= 1
            length = lengths[end]
            pattern[length] = min(remaining[length], free_space // length)
            free_space -= length * pattern[length]
        plan.append(
            _consume_pattern(
                pattern, _max_pattern_repeats(pattern, remaining), remaining
            )
        )
    return plan


def _max_pattern_repeats(pattern: Counter[int], remaining: Counter[int]) -> int:
    return min(
        remaining[length] // per_window for length, per_window in pattern.items()
    )


def _consume_pattern(
    pattern: Counter[int], count: int, remaining: Counter[int]
) -> tuple[Counter[int], int]:
    remaining.subtract(
        {length: per_window * count for length, per_window in pattern.items()}
    )
    return pattern, count
