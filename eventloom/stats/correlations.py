"""Pairwise covariances and correlations over the events where both columns are finite.

Each task computes partial sums with matrix products, and Spark merges the results. This is several
times faster than running one aggregate per column pair.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, sqrt, when

from eventloom.functions.batches import as_matrix, group_indices_by_label
from eventloom.functions.values import ColumnOrName, as_double, ratio

_PARTITION_MOMENTS_SCHEMA = """
    label string, a bigint, b bigint, n double, mean_a double, mean_b double,
    sum_aa double, sum_ab double, sum_bb double,
    low_a double, low_b double, high_a double, high_b double
"""


def compute_pairwise_moments(
    events: DataFrame, values: Sequence[ColumnOrName], label: Column
) -> DataFrame:
    """Compute moments for each string ``label`` and pair of indices ``a <= b`` into ``values``.

    Returns ``n``, ``mean_a``, the centered sums of products ``sum_aa``, ``sum_ab`` and ``sum_bb``,
    and a ``both_vary`` flag. The flag compares each column's min and max, since rounding error can
    give a constant column a small nonzero variance.
    """
    inputs = events.select(
        label, *(as_double(x).alias(f"x{k}") for k, x in enumerate(values))
    )
    partials = inputs.mapInArrow(_compute_partition_moments, _PARTITION_MOMENTS_SCHEMA)
    group_keys = ("label", "a", "b")

    n = col("n")
    window = Window.partitionBy(*group_keys)
    pooled_means = {
        s: ratio(F.sum(n * col(f"mean_{s}")).over(window), F.sum(n).over(window))
        for s in "ab"
    }

    def merge_centered_sums(x: str, y: str) -> Column:
        mean_deltas = [col(f"mean_{side}") - col(f"common_{side}") for side in (x, y)]
        return F.sum(col(f"sum_{x}{y}") + n * mean_deltas[0] * mean_deltas[1]).alias(
            f"sum_{x}{y}"
        )

    return (
        partials.withColumns(
            {f"common_{side}": mean for side, mean in pooled_means.items()}
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(n).cast("long").alias("n"),
            F.max("common_a").alias("mean_a"),
            *(merge_centered_sums(*sides) for sides in ("aa", "ab", "bb")),
            (_is_non_constant("a") & _is_non_constant("b")).alias("both_vary"),
        )
    )


def compute_column_correlations(
    events: DataFrame, columns: Sequence[str], by: str
) -> DataFrame:
    """Compute pairwise Pearson correlations per ``by`` group; null if either column is constant."""
    names = sorted(columns)
    moments = compute_pairwise_moments(events, names, col(by)).filter(
        col("a") < col("b")
    )
    pearson = ratio("sum_ab", sqrt("sum_aa") * sqrt("sum_bb"))
    return moments.select(
        col("label").alias(by),
        *(
            get(lit(names), col(side).cast("int")).alias(f"column_{side}")
            for side in "ab"
        ),
        "n",
        when(col("both_vary"), pearson).alias("correlation"),
    )


def _is_non_constant(side: str) -> Column:
    return F.min(f"low_{side}") < F.max(f"high_{side}")


class _MomentAccumulator:
    """Running sums where entry (a, b) covers column a over the rows where a and b are finite.

    Each column is centered on the median of its first batch with finite values to limit
    floating-point cancellation.
    """

    def __init__(self) -> None:
        self._origin: dict[int, float] = {}
        self._n = self._linear = self._squares = self._products = 0.0
        self._low, self._high = np.inf, -np.inf

    def add(self, columns: np.ndarray) -> None:
        finite_mask = np.isfinite(columns)
        for index in set(np.flatnonzero(finite_mask.any(axis=1))) - self._origin.keys():
            self._origin[index] = np.quantile(
                columns[index, finite_mask[index]], 0.5, method="lower"
            )
        centered = np.where(finite_mask, columns - self._origins(len(columns)), 0.0)
        indicator = finite_mask.astype(np.float64)
        self._n += indicator @ indicator.T
        self._linear += centered @ indicator.T
        self._squares += (centered * centered) @ indicator.T
        self._products += centered @ centered.T

        nan_masks = np.where(finite_mask, 0.0, np.nan)
        pairwise_values = [
            values + nan_mask + nan_masks
            for values, nan_mask in zip(columns, nan_masks)
        ]
        self._low = np.fmin(
            self._low, [np.fmin.reduce(x, axis=1) for x in pairwise_values]
        )
        self._high = np.fmax(
            self._high, [np.fmax.reduce(x, axis=1) for x in pairwise_values]
        )

    def moments(self) -> dict[str, np.ndarray]:
        a, b = np.triu_indices(len(self._n))
        mean_offset = self._linear / np.maximum(self._n, 1)
        means = mean_offset + self._origins(len(mean_offset))
        sum_squares = self._squares - mean_offset * self._linear
        return {
            "a": a,
            "b": b,
            "n": self._n[a, b],
            "mean_a": means[a, b],
            "mean_b": means[b, a],
            "sum_aa": sum_squares[a, b],
            "sum_ab": (self._products - mean_offset * self._linear.T)[a, b],
            "sum_bb": sum_squares[b, a],
            "low_a": self._low[a, b],
            "low_b": self._low[b, a],
            "high_a": self._high[a, b],
            "high_b": self._high[b, a],
        }

    def _origins(self, num_columns: int) -> np.ndarray:
        return np.array(
            [[self._origin.get(index, 0.0)] for index in range(num_columns)]
        )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    accumulators: dict[str, _MomentAccumulator] = defaultdict(_MomentAccumulator)
    for batch in batches:
        columns = as_matrix(batch.columns[1:])
        for label, row_indices in group_indices_by_label(batch[0]):
            accumulators[label].add(columns.take(row_indices, axis=1))
    for label, accumulator in accumulators.items():
        moments = accumulator.moments()
        yield pa.record_batch(
            {"label": pa.array([label] * len(moments["n"]), "string"), **moments}
        )
