"""Iterative estimators that minimize the number of passes over the events."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, floor, get, lit, stddev_pop

from eventloom.functions.values import (
    ColumnOrName,
    as_double,
    is_finite,
    typed_literal,
    in_range,
)
from eventloom.runtime import collect_bounded, create_local_dataframe

_NUM_MOMENTS = 8
_STRIPS_PER_WIDTH = 16


def unfold(
    events: DataFrame,
    measured_bin: Column,
    true_bin: Column,
    bins: int,
    iterations: int,
) -> DataFrame:
    """Correct a measured spectrum for smearing by iterative Bayesian unfolding (D'Agostini, 1995).

    Events with a non-null ``true_bin`` are simulated and define the response matrix and the prior;
    the rest are observed data. Both bin indices range from 0 to ``bins - 1``. Events are counted in
    a single pass, and the iterations use only the count matrix.
    """
    counts = events.groupBy(measured_bin, true_bin).count()
    migration = np.zeros((bins, bins))
    observed = np.zeros(bins)
    for measured_index, true_index, n in collect_bounded(
        counts, bins * (bins + 1), "cells of the response"
    ):
        if true_index is None:
            observed[measured_index] = n
        else:
            migration[measured_index, true_index] = n

    simulated = migration.sum(axis=0)
    response, estimate = migration / np.maximum(simulated, 1), simulated
    for _ in range(iterations):
        folded = response @ estimate
        correction = np.divide(observed, folded, out=np.zeros(bins), where=folded != 0)
        estimate = estimate * (correction @ response)
    rows = [
        (true_index, int(simulated[true_index]), estimate[true_index])
        for true_index in np.flatnonzero(simulated)
    ]
    schema = "true_bin int, n_simulated bigint, unfolded double"
    return create_local_dataframe(events.sparkSession, rows, schema)


@dataclass(frozen=True)
class PeakModel:
    """A Gaussian peak on a uniform background from ``low`` to ``high``, with initial fit values."""

    low: float
    high: float
    position: float
    width: float
    min_width: float
    share: float = 0.5
    min_share: float = 0.001
    iterations: int = 25

    def fit(self, x: np.ndarray, weights: np.ndarray) -> tuple[float, float, float]:
        """Fit by expectation-maximization and return the peak's fraction, position and width."""
        fraction = self.share
        position = self.position
        width = self.width
        for _ in range(self.iterations):
            density = np.exp(-0.5 * ((x - position) / width) ** 2) / (
                width * math.sqrt(math.tau)
            )
            peak = fraction * density
            background = (1 - fraction) / (self.high - self.low)
            peak_weights = weights * peak / (peak + background)
            fraction = np.clip(
                peak_weights.sum() / weights.sum(), self.min_share, 1 - self.min_share
            )
            position = np.average(x, weights=peak_weights)
            variance = np.average((x - position) ** 2, weights=peak_weights)
            width = math.sqrt(max(variance, self.min_width**2))
        return fraction, position, width


def fit_peak(
    events: DataFrame,
    value: ColumnOrName,
    model: PeakModel,
    by: Sequence[str],
    min_events: int = 1,
) -> DataFrame:
    """Fit ``model`` to each group's unbinned values in a single pass over the events.

    The range is split into strips of width ``model.min_width / 16``. Within a strip, every function
    summed by the fit matches a degree-7 polynomial to about 1e-13. The first eight power sums per
    strip therefore determine the fit, and each group's size is bounded regardless of event count.
    """
    strip_width = model.min_width / _STRIPS_PER_WIDTH
    scaled_value = (as_double(value) - model.low) / strip_width
    binned_events = events.where(in_range(value, model.low, model.high)).select(
        *by,
        floor(scaled_value).alias("strip"),
        ((scaled_value - floor(scaled_value)) * 2 - 1).alias("offset"),
    )
    powers = [
        math.prod([col("offset")] * k, start=lit(1.0)) for k in range(_NUM_MOMENTS)
    ]
    strip_sums = binned_events.groupBy(*by, "strip").agg(
        count("*").alias("n"), array(*map(F.sum, powers)).alias("sums")
    )

    def fit_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        # Represent each strip by eight weighted Chebyshev nodes with the same power sums as its events.
        nodes = np.polynomial.chebyshev.chebpts1(_NUM_MOMENTS)
        group = group.sort_values("strip")
        weights = np.stack(group["sums"]) @ np.linalg.inv(
            np.vander(nodes, increasing=True)
        )
        x = (
            model.low
            + (group["strip"].to_numpy()[:, None] + (nodes + 1) / 2) * strip_width
        )
        return pd.DataFrame(
            [(*key, group["n"].sum(), *model.fit(x.ravel(), weights.ravel()))]
        )

    base_schema = strip_sums.select(*by, "n").schema.toDDL()
    schema = f"{base_schema}, share double, position double, width double"
    return (
        strip_sums.groupBy(*by)
        .applyInPandas(fit_group, schema)
        .where(col("n") >= min_events)
    )


def compute_clipped_moments(
    events: DataFrame,
    value: Column,
    cell: Column,
    num_cells: int,
    num_sigmas: float = 2.5,
    max_clips: int = 10,
) -> DataFrame:
    """Compute each cell's ``mean`` and ``width`` (standard deviation) after sigma clipping.

    ``cell`` ranges from 0 to ``num_cells - 1``. The values are cached once. A cell's retained values
    always form an interval, so each iteration is a single aggregation over the cells that have not
    converged, and the query plan does not grow between iterations.
    """
    values = events.select(cell.alias("cell"), value.alias("value")).where(
        is_finite("value")
    )
    values.persist()
    try:
        initial_moments = _collect_cell_moments(values, num_cells)
        latest_moments, active_moments = dict(initial_moments), initial_moments
        for _ in range(max_clips):
            intervals = _compute_clip_intervals(active_moments, num_sigmas)
            if not intervals:
                break
            bounds = typed_literal(
                [intervals.get(c) for c in range(num_cells)], "array<array<double>>"
            )
            low, high = (get(get(bounds, "cell"), index) for index in (0, 1))
            active_moments = _collect_cell_moments(
                values.where(col("value").between(low, high)), num_cells
            )
            latest_moments.update(active_moments)
    finally:
        values.unpersist()
    rows = [
        (c, initial_moments[c].n, stats.n, stats.mean, stats.width)
        for c, stats in latest_moments.items()
    ]
    schema = "cell int, n bigint, n_kept bigint, mean double, width double"
    return create_local_dataframe(events.sparkSession, rows, schema)


def _collect_cell_moments(values: DataFrame, num_cells: int) -> dict[int, Row]:
    aggregates = {
        "n": count,
        "mean": avg,
        "width": stddev_pop,
        "low": F.min,
        "high": F.max,
    }
    moments = values.groupBy("cell").agg(
        *(agg_fn("value").alias(name) for name, agg_fn in aggregates.items())
    )
    return {
        row.cell: row for row in collect_bounded(moments, num_cells, "cells to clip")
    }


def _compute_clip_intervals(
    moments: Mapping[int, Row], num_sigmas: float
) -> dict[int, tuple]:
    """Return the next clipping interval for each cell that still has outliers."""
    intervals = {}
    for cell, stats in moments.items():
        margin = num_sigmas * stats.width
        interval = max(stats.low, stats.mean - margin), min(
            stats.high, stats.mean + margin
        )
        if stats.low < stats.high and interval != (stats.low, stats.high):
            intervals[cell] = interval
    return intervals
