"""Histograms as DataFrames: key columns followed by ``n``, ``sumw`` and ``sumw2``.

Filling uses a hash aggregate, so each task shuffles one row per non-empty cell regardless of data
skew. Histograms can be merged with a plain ``sum``.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from eventloom.errors import SchemaError, TooLargeError
from eventloom.functions.axes import Axis
from eventloom.functions.values import (
    ColumnOrName,
    as_double,
    typed_literal,
    alias_columns,
)

SUMS = ("n", "sumw", "sumw2")
MAX_DENSE_CELLS = 100_000


def weight_sums(weight: ColumnOrName) -> list[Column]:
    """Return the per-cell aggregates: entry count, sum of weights and sum of squared weights."""
    w = as_double(weight)
    return [count("*").alias("n"), F.sum(w).alias("sumw"), F.sum(w * w).alias("sumw2")]


def fill_histogram(
    events: DataFrame,
    axes: Mapping[str, Column],
    weight: ColumnOrName | None = None,
    by: Sequence[str] = ("dataset",),
) -> DataFrame:
    """Aggregate events into one row per ``by`` group and non-empty cell.

    ``axes`` maps each axis name to a bin index (e.g. from ``Axis.index``) or a category.
    """
    return events.groupBy(*by, *alias_columns(axes)).agg(
        *weight_sums(lit(1.0) if weight is None else weight)
    )


def fill_variations(
    events: DataFrame,
    axes: Mapping[str, Column],
    weights: Mapping[str, Column],
    by: Sequence[str] = ("dataset",),
) -> DataFrame:
    """Fill a histogram for each weight ``variation``, binning each event only once."""
    sums = (
        struct(lit(n).alias("variation"), *weight_sums(w)) for n, w in weights.items()
    )
    return (
        events.groupBy(*by, *alias_columns(axes))
        .agg(array(*sums).alias("_sums"))
        .select(*by, *axes, inline("_sums"))
        .select(*by, "variation", *axes, *SUMS)
    )


@dataclass(frozen=True)
class Fill:
    """A histogram entry for each event matching ``where``. Strings in ``axes`` are literals."""

    axes: Mapping[str, Column | str]
    where: Column | bool = True
    weight: Column | float = 1.0


def fill_many(
    events: DataFrame, fills: Sequence[Fill], by: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Fill multiple entries per event, for any number of histograms, in one pass and shuffle."""
    names = list(fills[0].axes)
    if any(set(fill.axes) != set(names) for fill in fills):
        raise SchemaError("fills that share a pass need the same axis names")
    entries = [
        when(
            lit(fill.where),
            struct(
                *(lit(fill.axes[name]).alias(name) for name in names),
                lit(fill.weight).cast("double").alias("_weight"),
            ),
        )
        for fill in fills
    ]
    exploded = events.select(*by, explode(array(*entries)).alias("_entry"))
    entry = col("_entry")
    axes = {name: entry[name] for name in names}
    return fill_histogram(
        exploded.filter(entry.isNotNull()), axes, entry["_weight"], by
    )


def fill_from_arrays(
    axis: Axis, values: np.ndarray, weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Return ``bin`` and the three sums for each non-empty bin, for use in a chunk processor."""
    bins = axis.locate(values)
    counts = np.bincount(bins)
    non_empty = np.flatnonzero(counts)
    sumw, sumw2 = (
        np.bincount(bins, w)[non_empty] for w in (weights, weights * weights)
    )
    return {"bin": non_empty, "n": counts[non_empty], "sumw": sumw, "sumw2": sumw2}


def regroup_histogram(
    histogram: DataFrame,
    by: Sequence[str],
    axes: Mapping[str, Column] | None = None,
    sums: Sequence[str] = SUMS,
) -> DataFrame:
    """Group cells on ``by``, rebin to the new ``axes`` and sum over all other keys."""
    return histogram.groupBy(*by, *alias_columns(axes or {})).agg(
        *(F.sum(s).alias(s) for s in sums)
    )


def with_empty_cells(
    histogram: DataFrame,
    grid: Mapping[str, Sequence],
    by: Sequence[str] = (),
    sums: Sequence[str] = SUMS,
) -> DataFrame:
    """Zero-fill missing cells so each ``by`` group has every combination of ``grid`` values.

    Without ``by``, the full grid is returned even for an empty histogram. Group size is bounded by
    the number of grid cells, and the histogram is computed only once.
    """
    if math.prod(map(len, grid.values())) > MAX_DENSE_CELLS:
        raise TooLargeError(
            f"a histogram with empty cells may have at most {MAX_DENSE_CELLS}"
        )
    zeros = [
        {**dict(zip(grid, cell)), **dict.fromkeys(sums, 0)}
        for cell in itertools.product(*grid.values())
    ]
    cell_type = histogram.select(*grid, *sums).schema.simpleString()
    cells = concat(
        collect_list(struct(*grid, *sums)), typed_literal(zeros, f"array<{cell_type}>")
    )
    padded = (
        histogram.groupBy(*by).agg(cells.alias("_cells")).select(*by, inline("_cells"))
    )
    return regroup_histogram(padded, [*by, *grid], sums=sums)


def cumulative_sum(
    value: str, axis: str, by: Sequence[str], from_top: bool = False
) -> Column:
    """Return the running total of ``value`` along ``axis``, in descending order if ``from_top``."""
    window = Window.partitionBy(*by).orderBy(desc(axis) if from_top else axis)
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def fill_profile(
    events: DataFrame,
    axes: Mapping[str, Column],
    value: ColumnOrName,
    weight: Column,
    by: Sequence[str] = ("dataset",),
) -> DataFrame:
    """Compute the ``mean``, sample ``stddev`` and ``weighted_mean`` of ``value`` per cell."""
    y = as_double(value)
    return events.groupBy(*by, *alias_columns(axes)).agg(
        count("*").alias("n"),
        avg(y).alias("mean"),
        stddev_samp(y).alias("stddev"),
        try_divide(F.sum(weight * y), F.sum(weight)).alias("weighted_mean"),
    )
