"""Processors used by the plans. They also serve as example implementations."""

from __future__ import annotations

from typing import Any

import numpy as np
from pyspark.sql.functions import col, least, lit

from eventloom.functions.axes import clamped_bin_index
from eventloom.functions.values import event_weight, finite_or_null
from eventloom.jobs.derive import ChunkDerivation
from eventloom.operators.chunk_arrays import Chunk, Table
from eventloom.operators.histograms import Fill, fill_from_arrays
from eventloom.operators.named_results import MultiProcessor, ObjectResult, TableResult
from eventloom.operators.objects import Highest, SetAccumulator
from eventloom.operators.processors import HistogramProcessor, Processor
from eventloom.plans.common import (
    MASS_AXIS,
    MAX_MET,
    MET_AXIS,
    MIN_JET_MASS,
    MIN_JET_PT,
    PHOTONS,
)
from eventloom.schema import (
    MISSING_VALUE,
    ANALYSIS_COLUMNS,
    JET_MASS,
    JET_PT,
    MET,
    NARROW_JET_INDICES,
    PILEUP,
    WEIGHT,
)

HISTOGRAM_SCHEMA = "bin int, n bigint, sumw double, sumw2 double"

# A long store may hold any float column as double, so read them as double to avoid precision loss.
ANALYSIS_VECTORS = {
    name: "double" if dtype == "float" else dtype
    for name, dtype in ANALYSIS_COLUMNS.items()
}


def _event_weights(chunk: Chunk, scale_factor: np.ndarray | float = 1.0) -> np.ndarray:
    """Return scaled weights, using 1 for events without a finite weight, such as recorded data."""
    stored_weights = chunk.get(WEIGHT)
    return np.multiply(
        stored_weights,
        scale_factor,
        out=np.ones(chunk.size),
        where=np.isfinite(stored_weights),
    )


def _has_hard_jet(chunk: Chunk) -> np.ndarray:
    return np.isfinite(chunk[JET_PT]) & (chunk[JET_PT] >= MIN_JET_PT)


class JetMassSpectrum(Processor):
    """Histogram the mass of hard wide jets, applying pile-up reweighting to simulation."""

    columns = ANALYSIS_VECTORS
    required = (JET_PT, JET_MASS)
    schema = HISTOGRAM_SCHEMA
    keys = ("dataset", "bin")
    needs_whole_chunks = False
    corrections = ("pileup",)

    def process(self, chunk: Chunk) -> Table:
        weights = _event_weights(
            chunk, chunk.side_input["pileup"].lookup(chunk.get(PILEUP))
        )
        selected = _has_hard_jet(chunk)
        return fill_from_arrays(MASS_AXIS, chunk[JET_MASS][selected], weights[selected])


class MissingMomentumSpectrum(Processor):
    """Histogram the missing momentum of all events."""

    columns = {MET: "double", WEIGHT: "double"}
    required = (MET,)
    schema = HISTOGRAM_SCHEMA
    keys = ("dataset", "bin")
    needs_whole_chunks = False

    def process(self, chunk: Chunk) -> Table:
        return fill_from_arrays(MET_AXIS, chunk[MET], _event_weights(chunk))


class HardJetSummary(Processor):
    """Summarise the hard jets in each chunk.

    The median pT and the position of the highest-pT jet require the whole chunk, in order.
    """

    columns = {JET_PT: "double", WEIGHT: "double"}
    required = (JET_PT,)
    schema = (
        "n_events int, n_selected int, sumw double, median_pt double, hardest_pos int"
    )
    keys = ("dataset", "chunkindex")

    def process(self, chunk: Chunk) -> Table:
        selected_indices = np.flatnonzero(_has_hard_jet(chunk))
        pt = chunk[JET_PT][selected_indices]
        return {
            "n_events": [chunk.size],
            "n_selected": [len(pt)],
            "sumw": [_event_weights(chunk)[selected_indices].sum()],
            "median_pt": [np.median(pt) if len(pt) else None],
            "hardest_pos": [selected_indices[pt.argmax()] if len(pt) else None],
        }


class CandidateCount(Processor):
    """Count events passing the minimum jet pT, minimum jet mass and maximum MET cuts."""

    columns = dict.fromkeys((JET_PT, JET_MASS, MET), "double")
    required = tuple(columns)
    schema = "n_events int, n_selected int"

    def process(self, chunk: Chunk) -> Table:
        mass, met = chunk[JET_MASS], chunk[MET]
        finite_mask = np.isfinite(mass) & np.isfinite(met)
        selected = (
            finite_mask
            & _has_hard_jet(chunk)
            & (mass >= MIN_JET_MASS)
            & (met < MAX_MET)
        )
        return {"n_events": [chunk.size], "n_selected": [selected.sum()]}


class VectorSummary(Processor):
    """Compute one row of metrics per column to validate a packed chunk against its source."""

    columns = ANALYSIS_COLUMNS
    schema = (
        "column_name string, size int, n_null int, first_value double, checksum double"
    )
    keys = ("dataset", "chunkindex", "column_name")

    def process(self, chunk: Chunk) -> Table:
        values = np.array(list(chunk.columns.values()), np.float64)
        null_mask = np.array([chunk.is_null(name) for name in chunk.columns])
        magnitudes = np.where(np.isfinite(values) & ~null_mask, np.abs(values), 0.0)
        return {
            "column_name": list(chunk.columns),
            "size": np.full(len(values), chunk.size),
            "n_null": null_mask.sum(axis=1),
            "first_value": np.ma.masked_array(values[:, 0], null_mask[:, 0]),
            "checksum": magnitudes @ np.arange(1.0, chunk.size + 1),
        }


class StoredEventSummary(Processor):
    """Histogram the jet mass, with control totals to detect missing or misaligned stored values."""

    columns = ANALYSIS_VECTORS
    schema = "bin int, n bigint, n_chunks bigint, sum_pos bigint, n_finite bigint, sumw double"
    keys = ("dataset", "bin")

    def process(self, chunk: Chunk) -> Table:
        bins, inverse_indices = np.unique(
            MASS_AXIS.locate(chunk[JET_MASS]), return_inverse=True
        )
        n_finite = sum(
            np.isfinite(np.ma.getdata(values)) & ~chunk.is_null(name)
            for name, values in chunk.columns.items()
        )
        return {
            "bin": bins,
            "n": np.bincount(inverse_indices),
            "n_chunks": np.ones(len(bins), np.int64),
            "sum_pos": np.bincount(inverse_indices, np.arange(chunk.size)).astype(
                np.int64
            ),
            "n_finite": np.bincount(inverse_indices, n_finite).astype(np.int64),
            "sumw": np.bincount(inverse_indices, _event_weights(chunk)),
        }


class SelectionOverview(MultiProcessor):
    """Compute a cutflow and the selected events' pT histogram, run set and top five pT values."""

    columns = {JET_PT: "double", MET: "double", "runnum": "bigint", WEIGHT: "double"}
    required = (JET_PT, MET, "runnum")
    results = {
        "cutflow": TableResult("step int, n bigint, sumw double", ("dataset", "step")),
        "momentum": TableResult("bin int, n bigint, sumw double", ("dataset", "bin")),
        "runs": ObjectResult(),
        "hardest": ObjectResult(),
    }

    def process_all(self, chunk: Chunk) -> dict[str, Any]:
        weights = _event_weights(chunk)
        hard_jet_mask = _has_hard_jet(chunk)
        selected = hard_jet_mask & np.isfinite(chunk[MET]) & (chunk[MET] < MAX_MET)
        steps, event_indices = np.nonzero(
            [np.ones(chunk.size, bool), hard_jet_mask, selected]
        )
        pt = chunk[JET_PT][selected]
        return {
            "cutflow": _aggregate_by_item("step", steps, weights[event_indices]),
            "momentum": _aggregate_by_item(
                "bin", np.minimum(np.floor(pt / 50), 24), weights[selected]
            ),
            "runs": SetAccumulator(
                np.ma.compressed(chunk["runnum"][selected]).tolist()
            ),
            "hardest": Highest(5, pt.tolist()),
        }


def _aggregate_by_item(
    key_column: str, items: np.ndarray, weights: np.ndarray
) -> Table:
    unique_items, inverse_indices = np.unique(
        items.astype(np.int32), return_inverse=True
    )
    return {
        key_column: unique_items,
        "n": np.bincount(inverse_indices),
        "sumw": np.bincount(inverse_indices, weights),
    }


def momentum_log_and_rank(chunk: Chunk) -> Table:
    """Return each jet's log pT and its descending pT rank within the chunk.

    Ties share a rank, and non-finite values get rank 0.
    """
    pt = chunk[JET_PT].astype(np.float64)
    finite_mask = np.isfinite(pt)
    sorted_pt = np.sort(pt[finite_mask])
    n_greater = len(sorted_pt) - np.searchsorted(sorted_pt, pt, side="right")
    return {
        "log_pt": np.log(
            pt, out=np.full(len(pt), MISSING_VALUE), where=finite_mask & (pt > 0)
        ),
        "pt_rank": np.where(finite_mask, n_greater + 1, 0),
    }


LOG_AND_RANK = ChunkDerivation(
    "log_pt double, pt_rank int", [JET_PT], momentum_log_and_rank
)


def object_histograms() -> list[HistogramProcessor]:
    """Return independent histogram processors for photon count, muon pT and narrow-jet pT."""
    weight = event_weight()
    photon_count = col(PHOTONS)
    muon_pt_column = "vmuoloose0_pt"
    jet_pt_columns = [f"ak4puppijet{index}_pt" for index in NARROW_JET_INDICES]
    return [
        HistogramProcessor(
            "photons",
            [PHOTONS, WEIGHT],
            [
                Fill(
                    {"bin": least(photon_count, lit(4))},
                    photon_count.isNotNull(),
                    weight,
                )
            ],
        ),
        HistogramProcessor(
            "muon_pt",
            [muon_pt_column, WEIGHT],
            [
                Fill(
                    {"bin": clamped_bin_index(muon_pt_column, 25, 20)},
                    finite_or_null(muon_pt_column) >= 0,
                    weight,
                )
            ],
        ),
        HistogramProcessor(
            "narrow_jets",
            [*jet_pt_columns, WEIGHT],
            [
                Fill(
                    {"bin": clamped_bin_index(pt, 50, 20)},
                    finite_or_null(pt) > 30,
                    weight,
                )
                for pt in jet_pt_columns
            ],
        ),
    ]
