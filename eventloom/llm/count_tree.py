"""An R-tree over count vectors for exact Jaccard similarity search (Zhang et al., 2017).

Tokens are hashed into groups, and each set is represented by its vector of per-group counts. The
overlap of two sets is at most the sum of the element-wise minimum of their vectors. Replacing one
vector with a bounding box's upper corner bounds the overlap with every set in that box.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

FAN_OUT = 16
# The overlap bound only prunes dissimilar sets when each group contains few tokens.
TOKENS_PER_GROUP = 2
GROUP_LIMITS = (16, 2048)


def meets_jaccard_threshold(
    overlap: np.ndarray, total_size: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Check whether two sets with this overlap and summed size meet the Jaccard threshold."""
    return 100 * overlap >= threshold_pct * (total_size - overlap)


@dataclass(frozen=True)
class _TreeLevel:
    """The bounding boxes at one tree level. The children of box i start at ``i * FAN_OUT``."""

    upper_corner: np.ndarray
    least_size: np.ndarray
    least_number: np.ndarray

    def parents(self) -> _TreeLevel:
        starts = np.arange(0, len(self.least_size), FAN_OUT)
        return _TreeLevel(
            np.maximum.reduceat(self.upper_corner, starts),
            np.minimum.reduceat(self.least_size, starts),
            np.minimum.reduceat(self.least_number, starts),
        )


class CountTree:
    """An index of non-empty sets of hashed tokens. A set's id is its position in the input."""

    def __init__(self, token_sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(tokens) for tokens in token_sets])
        self._groups = int(
            np.clip(self._sizes.mean() // TOKENS_PER_GROUP, *GROUP_LIMITS)
        )
        self._vocabulary, codes = np.unique(
            np.concatenate(token_sets), return_inverse=True
        )
        self._codes = np.split(codes, np.cumsum(self._sizes)[:-1])

        count_vectors = np.stack([self._point(tokens) for tokens in token_sets])
        order = _bulk_load_order(count_vectors, np.arange(len(token_sets)))
        self._levels = [_TreeLevel(count_vectors[order], self._sizes[order], order)]
        while len(self._levels[0].least_size) > FAN_OUT:
            self._levels.insert(0, self._levels[0].parents())

    def similar(
        self, tokens: np.ndarray, threshold_pct: int, before_id: int
    ) -> np.ndarray:
        """Return the ids below ``before_id`` of sets that meet the Jaccard threshold."""
        candidate_ids = self.candidates(tokens, threshold_pct, before_id)
        if not len(candidate_ids):
            return candidate_ids
        positions = np.searchsorted(self._vocabulary, tokens).clip(
            max=len(self._vocabulary) - 1
        )
        in_query = np.zeros(len(self._vocabulary), bool)
        in_query[positions[self._vocabulary[positions] == tokens]] = True

        sizes = self._sizes[candidate_ids]
        matches = in_query[
            np.concatenate([self._codes[set_id] for set_id in candidate_ids.tolist()])
        ]
        overlaps = np.add.reduceat(matches, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidate_ids[
            meets_jaccard_threshold(overlaps, sizes + len(tokens), threshold_pct)
        ]

    def candidates(
        self, tokens: np.ndarray, threshold_pct: int, before_id: int
    ) -> np.ndarray:
        """Return the ids below ``before_id`` of sets that the overlap bound does not prune."""
        query_vector = self._point(tokens)
        boxes = np.zeros(1, np.int64)
        for level in self._levels:
            boxes = (boxes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            boxes = boxes[boxes < len(level.least_size)]
            boxes = boxes[level.least_number[boxes] < before_id]
            max_overlap = np.minimum(level.upper_corner[boxes], query_vector).sum(
                axis=1
            )
            boxes = boxes[
                meets_jaccard_threshold(
                    max_overlap, level.least_size[boxes] + len(tokens), threshold_pct
                )
            ]
        return self._levels[-1].least_number[boxes]

    def _point(self, tokens: np.ndarray) -> np.ndarray:
        groups = (tokens % np.uint64(self._groups)).astype(np.intp)
        return np.bincount(groups, minlength=self._groups).astype(np.int32)


def _bulk_load_order(count_vectors: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
    """Order ids for top-down bulk loading by bisecting the widest dimension at a box boundary."""
    if len(set_ids) <= FAN_OUT:
        return set_ids
    widest_dim = np.ptp(count_vectors[set_ids], axis=0).argmax()
    set_ids = set_ids[np.argsort(count_vectors[set_ids, widest_dim], kind="stable")]
    subtree_size = FAN_OUT
    while subtree_size * FAN_OUT < len(set_ids):
        subtree_size *= FAN_OUT
    split_index = subtree_size * max(1, len(set_ids) // subtree_size // 2)
    return np.concatenate(
        [
            _bulk_load_order(count_vectors, half)
            for half in (set_ids[:split_index], set_ids[split_index:])
        ]
    )
