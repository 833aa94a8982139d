"""Histogram axes with identical bin indexing in Spark and NumPy.

For ``n`` bins, index 0 is underflow, 1 to ``n`` are the in-range bins (lower edge inclusive),
``n + 1`` is overflow and ``n + 2`` holds null and NaN.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import least, lit, rint, when

from eventloom.functions.values import ColumnOrName, as_double


class Axis:
    """A histogram axis defined by bin edges, which need not be evenly spaced."""

    def __init__(self, edges: Sequence[float]) -> None:
        self.edges = tuple(float(edge) for edge in edges)
        if len(self.edges) < 2 or not (
            np.isfinite(edges).all() and (np.diff(edges) > 0).all()
        ):
            raise ValueError("an axis needs at least two finite, rising edges")
        self.bins = len(self.edges) - 1
        self.overflow = self.bins + 1
        self.missing = self.bins + 2

    @property
    def inner_bins(self) -> range:
        """Indices of the in-range bins."""
        return range(1, self.overflow)

    @property
    def all_bins(self) -> range:
        """All bin indices, including underflow, overflow and missing."""
        return range(self.missing + 1)

    def index(self, value: ColumnOrName) -> Column:
        """Return the bin index of each value in a Spark column."""
        x = as_double(value)
        return (
            when(x < self.edges[0], 0)
            .when(x < self.edges[-1], self._inner_index(x))
            .when(x <= math.inf, self.overflow)
            .otherwise(self.missing)
        )

    def locate(self, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each value in a NumPy array."""
        x = np.ma.filled(values.astype(np.float64), np.nan)
        return np.where(
            np.isnan(x), self.missing, np.searchsorted(self.edges, x, side="right")
        )

    def _inner_index(self, x: Column) -> Column:
        return sum(((x >= edge).cast("int") for edge in self.edges[1:-1]), lit(1))


class RegularAxis(Axis):
    """An axis of ``bins`` equal-width bins from ``low`` to ``high``, with constant-time lookup."""

    def __init__(self, bins: int, low: float, high: float) -> None:
        if bins < 1:
            raise ValueError("an axis needs at least one bin")
        self.width = (high - low) / bins
        super().__init__([low + i * self.width for i in range(bins)] + [high])

    def _inner_index(self, x: Column) -> Column:
        # Division can round a value into the wrong bin, so compare directly with the nearest edge.
        low = self.edges[0]
        nearest_edge = rint((x - low) / self.width)
        index = nearest_edge.cast("int") + (x >= nearest_edge * self.width + low).cast(
            "int"
        )
        # Clamp, because the supplied last edge may exceed the computed one by a rounding error.
        return least(index, lit(self.bins))


def clamped_bin_index(
    value: ColumnOrName, width: float, max_index: int, origin: float = 0.0
) -> Column:
    """Return a finite value's fixed-width bin index from ``origin``, clamped to [0, max_index]."""
    raw_index = (as_double(value) - origin) / width
    return (
        when(raw_index < 0, 0)
        .when(raw_index >= max_index, max_index)
        .otherwise(raw_index.cast("int"))
    )
