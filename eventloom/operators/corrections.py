"""Binned corrections: lookup tables that map one or two event values to a correction factor.

A cell covers ``x_low <= x < x_high`` and likewise ``y``; a null bound means unbounded. Where cells
overlap, the highest ``correction_id`` takes precedence. The factor defaults to 1 for events that
match no cell or have null or non-finite inputs.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    sequence,
    struct,
)

from eventloom.errors import TooLargeError
from eventloom.functions.kinematics import NOMINAL
from eventloom.functions.values import (
    ColumnOrName,
    all_of,
    column,
    finite_or_null,
    typed_literal,
)
from eventloom.runtime import MAX_BROADCAST_BYTES, broadcast_if_small

log = logging.getLogger(__name__)

# Corrections within both limits are inlined in the query as literals; larger ones are joined.
MAX_LOCAL_CELLS = 20_000
MAX_GRID_SQUARES = 250_000
JOIN_SLOTS_PER_AXIS = 256
# Limit processors to the number of cells that fit in a broadcast, at eight 8-byte values per cell.
MAX_SHARED_CELLS = MAX_BROADCAST_BYTES // 64

FACTORS = ("factor", "factor_up", "factor_down")
_AXES = ("x", "y")
_BOUNDS = ("x_low", "x_high", "y_low", "y_high")
_RESULT = ("correction_id", *FACTORS)
_RESULT_TYPE = (
    "struct<correction_id:bigint,factor:double,factor_up:double,factor_down:double>"
)
_NEUTRAL = {"correction_id": None, **dict.fromkeys(FACTORS, 1.0)}


class Grid(NamedTuple):
    """A lookup grid: bin edges per axis, from -inf to inf, and each bin's matching cell index."""

    edges: list[np.ndarray]
    winners: np.ndarray

    def places(self, coords: Sequence[np.ndarray]) -> np.ndarray:
        """Return each event's 1-based cell index, or 0 if unmatched. ``coords`` must be finite."""
        bins = (
            np.searchsorted(e, values, "right") - 1
            for e, values in zip(self.edges, coords)
        )
        return self.winners[tuple(bins)]


class Correction:
    """An in-memory correction, stored as one array per column in ``_RESULT`` and ``_BOUNDS``."""

    def __init__(self, cells: pa.Table) -> None:
        ordered = cells.sort_by("correction_id")
        self.cells = {name: ordered[name].to_numpy() for name in (*_RESULT, *_BOUNDS)}
        self._grids: dict[int, Grid | None] = {}

    def __len__(self) -> int:
        return len(self.cells["correction_id"])

    def results(self) -> list[dict[str, float]]:
        """Return the default result at index 0, then each cell's in ``correction_id`` order."""
        rows = zip(*(self.cells[name].tolist() for name in _RESULT))
        return [_NEUTRAL, *(dict(zip(_RESULT, row)) for row in rows)]

    def grid(self, dimensions: int) -> Grid | None:
        """Return the lookup grid built from all cell bounds, or None if it has too many bins."""
        if dimensions not in self._grids:
            all_rows = np.arange(len(self))
            self._grids[dimensions] = self._paint(
                all_rows, _AXES[:dimensions], MAX_GRID_SQUARES
            )
        return self._grids[dimensions]

    def lookup(self, *inputs: np.ndarray, factor: str = "factor") -> np.ndarray:
        """Return the factor for each event in a chunk. With one input, ``y`` bounds are ignored."""
        is_finite = np.logical_and.reduce([np.isfinite(values) for values in inputs])
        coords = [np.where(is_finite, values, 0.0) for values in inputs]
        grid = self.grid(len(inputs))
        indices = np.where(
            is_finite, grid.places(coords) if grid else self._search_strips(coords), 0
        )
        factors = np.ones(len(indices))
        factors[indices > 0] = self.cells[factor][indices[indices > 0] - 1]
        return factors

    def _search_strips(self, coords: Sequence[np.ndarray]) -> np.ndarray:
        """Match events without a full grid, one strip (cells sharing an x interval) at a time."""
        x_order = np.argsort(coords[0])
        intervals, strip_rows = self._strips
        spans = np.searchsorted(coords[0][x_order], intervals)
        cell_indices = np.zeros(len(x_order), np.int32)
        for strip in np.flatnonzero(spans[:, 0] < spans[:, 1]):
            event_indices = x_order[slice(*spans[strip])]
            strip_grid = self._paint(
                strip_rows[strip], _AXES[1 : len(coords)], math.inf
            )
            matches = strip_grid.places(
                [values[event_indices] for values in coords[1:]]
            )
            cell_indices[event_indices] = np.maximum(
                cell_indices[event_indices], matches
            )
        return cell_indices

    @cached_property
    def _strips(self) -> tuple[np.ndarray, list[np.ndarray]]:
        intervals, strip_ids = np.unique(
            self._bounds("x", slice(None)), axis=0, return_inverse=True
        )
        strip_order = np.argsort(strip_ids, kind="stable")
        return intervals, np.split(strip_order, np.cumsum(np.bincount(strip_ids))[:-1])

    def _paint(
        self, rows: np.ndarray, axes: Sequence[str], max_bins: float
    ) -> Grid | None:
        bounds = [self._bounds(axis, rows) for axis in axes]
        edges = [_build_edges(pairs.ravel()) for pairs in bounds]
        shape = [len(axis) - 1 for axis in edges]
        if math.prod(shape) > max_bins:
            return None
        cell_indices = np.zeros(shape, np.int32)
        spans = [np.searchsorted(axis, pairs) for axis, pairs in zip(edges, bounds)]
        for row, *cell_spans in zip(rows, *spans):
            cell_indices[tuple(slice(*span) for span in cell_spans)] = row + 1
        return Grid(edges, cell_indices)

    def _bounds(self, axis: str, rows: np.ndarray | slice) -> np.ndarray:
        return np.stack(
            [self.cells[f"{axis}_{side}"][rows] for side in ("low", "high")], axis=1
        )


def load_corrections(
    table: DataFrame, names: Collection[str], max_cells: int = MAX_SHARED_CELLS
) -> dict[str, Correction]:
    """Collect only the named corrections to the driver.

    A correction with no cells has no effect and logs a warning.
    """
    selected = _fill_cell_defaults(table.filter(col("correction").isin(list(names))))
    cells = selected.limit(max_cells + 1).toArrow()
    if len(cells) > max_cells:
        raise TooLargeError(
            f"more than {max_cells} correction cells; use attach_corrections"
        )
    loaded = {
        name: Correction(cells.filter(pc.field("correction") == name)) for name in names
    }
    _warn_missing_corrections(name for name in names if not loaded[name])
    return loaded


def attach_corrections(
    events: DataFrame, table: DataFrame, inputs: Mapping[str, Sequence[ColumnOrName]]
) -> DataFrame:
    """Look up each named correction by its input columns, without duplicating or dropping events.

    Each adds a ``<name>_correction`` struct with ``correction_id`` and the three factors. Small
    corrections use a binary search per axis; larger ones fall back to a join.
    """
    cells_by_name = {name: table.filter(col("correction") == name) for name in inputs}
    try:
        loaded = load_corrections(table, inputs, MAX_LOCAL_CELLS)
    except TooLargeError:
        loaded = {}
        _warn_missing_corrections(
            name for name, cells in cells_by_name.items() if cells.isEmpty()
        )
    for name, values in inputs.items():
        coords = [finite_or_null(value) for value in values]
        if name in loaded and loaded[name].grid(len(coords)):
            matched = _match_in_grid(events, loaded[name], coords)
        else:
            matched = _match_by_join(events, cells_by_name[name], coords)
        events = matched.withColumnRenamed("_match", f"{name}_correction").drop(
            "_x", "_y"
        )
    return events


def _warn_missing_corrections(names: Iterable[str]) -> None:
    for name in names:
        log.warning("the correction '%s' has no cells, so all its factors are 1", name)


def weight_variations(weight: Column, names: Collection[str]) -> dict[str, Column]:
    """Return the corrected ``weight`` for ``nominal``, ``<name>_up`` and ``<name>_down``."""

    def apply_factors(varied_name: str | None = None, side: str = "") -> Column:
        factors = (
            f"factor_{side}" if name == varied_name else "factor" for name in names
        )
        terms = (
            column(f"{name}_correction")[factor] for name, factor in zip(names, factors)
        )
        return math.prod(terms, start=weight)

    variations = {
        f"{name}_{side}": apply_factors(name, side)
        for name in names
        for side in ("up", "down")
    }
    return {NOMINAL: apply_factors(), **variations}


def _fill_cell_defaults(table: DataFrame) -> DataFrame:
    """Fill null bounds with -inf or inf, and null up/down factors with the nominal factor."""
    default_bounds = {
        name: -math.inf if name.endswith("low") else math.inf for name in _BOUNDS
    }
    return table.select(
        "correction",
        "correction_id",
        *(coalesce(name, "factor").alias(name) for name in FACTORS),
        *(
            coalesce(name, lit(bound)).alias(name)
            for name, bound in default_bounds.items()
        ),
    )


def _build_edges(bounds: Iterable[float]) -> np.ndarray:
    # Adding zero normalizes -0.0 to 0.0, since JVM binary search treats them as distinct.
    return np.unique([-math.inf, 0.0, *bounds, math.inf]) + 0.0


def _with_interval_index(
    frame: DataFrame, name: str, value: Column, edges: np.ndarray
) -> DataFrame:
    """Add the index of the bin in ``edges`` that contains ``value``, or null if it is null."""
    bucketizer = Bucketizer(splits=edges.tolist(), inputCol="_value", outputCol="_slot")
    binned = bucketizer.transform(frame.withColumn("_value", value + 0.0))
    return binned.withColumn(name, col("_slot").cast("int")).drop("_value", "_slot")


def _match_in_grid(
    events: DataFrame, correction: Correction, coords: Sequence[Column]
) -> DataFrame:
    edges, cell_indices = correction.grid(len(coords))
    flat_index = lit(0)
    for axis, value, axis_edges, size in zip(_AXES, coords, edges, cell_indices.shape):
        events = _with_interval_index(events, f"_{axis}", value, axis_edges)
        flat_index = flat_index * size + col(f"_{axis}")
    cell_index = coalesce(
        get(typed_literal(cell_indices.ravel().tolist(), "array<int>"), flat_index),
        lit(0),
    )
    results = typed_literal(correction.results(), f"array<{_RESULT_TYPE}>")
    return events.withColumn("_match", get(results, cell_index))


def _match_by_join(
    events: DataFrame, table: DataFrame, coords: Sequence[Column]
) -> DataFrame:
    """Range join events to cells on coarse grid bins, each listing the cells that overlap it."""
    axes = _AXES[: len(coords)]
    bounds = _BOUNDS[: 2 * len(coords)]
    cells = (
        _fill_cell_defaults(table)
        .filter(all_of(col(f"{axis}_low") < col(f"{axis}_high") for axis in axes))
        .groupBy(*bounds)
        .agg(F.max(struct(*_RESULT)).alias("result"))
    )
    probabilities = np.linspace(0, 1, JOIN_SLOTS_PER_AXIS).tolist()
    quantiles = cells.approxQuantile(
        [f"{axis}_low" for axis in axes], probabilities, 1e-3
    )
    for axis, value, lower_bounds in zip(axes, coords, quantiles):
        edges = _build_edges(lower_bounds)
        events = _with_interval_index(events, f"_{axis}", value, edges)
        cells = _with_interval_index(cells, "_first", col(f"{axis}_low"), edges)
        cells = _with_interval_index(cells, "_last", col(f"{axis}_high"), edges)
        cells = cells.withColumn(f"_{axis}", explode(sequence("_first", "_last")))

    def contains_event(cell: Column) -> Column:
        return all_of(
            (cell[f"{axis}_low"] <= value) & (value < cell[f"{axis}_high"])
            for axis, value in zip(axes, coords)
        )

    join_keys = [f"_{axis}" for axis in axes]
    candidates = cells.groupBy(join_keys).agg(
        collect_list(struct("result", *bounds)).alias("_cells")
    )
    best_match = array_max(F.filter("_cells", contains_event))["result"]
    return (
        events.join(broadcast_if_small(candidates), join_keys, "left")
        .withColumn(
            "_match", coalesce(best_match, typed_literal(_NEUTRAL, _RESULT_TYPE))
        )
        .drop("_cells")
    )
