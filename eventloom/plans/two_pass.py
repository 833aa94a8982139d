"""Two-pass analysis: the first pass saves calibration tables used as side inputs by the second."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint, struct, when

from eventloom.functions.values import all_finite, in_range
from eventloom.jobs.analyse import analyse
from eventloom.operators.catalog import DATA, is_kind, with_kind, with_process
from eventloom.operators.chunk_arrays import Chunk, Table
from eventloom.operators.chunks import expand_chunks, validate_chunks
from eventloom.operators.processors import Processor
from eventloom.operators.running import (
    group_total,
    inclusive_running_sum,
    with_running_aggregates,
)
from eventloom.plans.common import MASS_RANGE, MIN_JET_PT
from eventloom.runtime import checkpoint, new_work_dir
from eventloom.schema import JET_MASS, JET_N2, JET_PT, PILEUP
from eventloom.sources.results import save_results
from eventloom.sources.tables import read_table, get_table_path
from eventloom.sources.vector_stores import LongStore

PT_RANGE = (MIN_JET_PT, 1200)
PT_STEP, PILEUP_STEP, MASS_STEP = 50, 2, 10
PASS_FRACTION = 0.25


class CalibratedMassSpectrum(Processor):
    """Pile-up-weighted jet mass histograms for events that pass and fail the N2 threshold."""

    columns = dict.fromkeys((PILEUP, JET_PT, JET_MASS, JET_N2), "double")
    required = tuple(columns)
    side_inputs = ("thresholds", "factors")
    schema = "passed boolean, bin int, n bigint, sumw double, sumw2 double"
    keys = ("dataset", "passed", "bin")

    def process(self, chunk: Chunk) -> Table:
        values = np.array([chunk[name] for name in self.columns])
        _, pt, mass, _ = values
        is_valid = (
            np.isfinite(values).all(axis=0)
            & _in_range(pt, PT_RANGE)
            & _in_range(mass, MASS_RANGE)
        )
        pileup, pt, mass, n2 = values[:, is_valid]

        dataset_factors = chunk.side_input["factors"].filter(
            pc.field("dataset") == chunk.dataset
        )
        weights = _lookup_by_interval(dataset_factors, "factor", pileup / PILEUP_STEP)
        passed = n2 <= _lookup_by_interval(
            chunk.side_input["thresholds"], "threshold", pt / PT_STEP
        )
        bins = (
            np.floor(mass / MASS_STEP).astype(np.int32) - MASS_RANGE[0] // MASS_STEP + 1
        )
        cells, cell_indices = np.unique(2 * bins + passed, return_inverse=True)
        return {
            "passed": cells % 2 == 1,
            "bin": cells // 2,
            "n": np.bincount(cell_indices),
            "sumw": np.bincount(cell_indices, weights),
            "sumw2": np.bincount(cell_indices, weights**2),
        }


def calibrate_and_analyse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save substructure thresholds and pile-up factors, then analyse with both as side inputs."""
    store = LongStore(spark, get_table_path(data_dir, "column_records"))
    catalog = read_table(spark, data_dir, "dataset_catalog")
    processor = CalibratedMassSpectrum()
    work_dir = new_work_dir(spark, "calibrate_and_analyse")

    valid_chunks = validate_chunks(
        store.chunks(processor.columns), processor.required
    ).accepted
    events = with_kind(with_process(expand_chunks(valid_chunks), catalog), catalog)
    counts = checkpoint(_count_events(events))
    tables = {
        "thresholds": _compute_thresholds(counts),
        "factors": _compute_pileup_factors(counts),
    }
    saved_tables = save_results(f"{work_dir}/calibration", tables)
    return analyse(store, processor, f"{work_dir}/results", side_inputs=saved_tables)


def _count_events(events: DataFrame) -> DataFrame:
    """Count events for both calibration tables in one scan. ``jet`` is null except for multijet."""
    is_valid = (
        all_finite(PILEUP, JET_N2)
        & in_range(JET_PT, *PT_RANGE)
        & in_range(JET_MASS, *MASS_RANGE)
    )
    jet = struct(
        _floor_as_double(col(JET_PT) / PT_STEP).alias("interval"),
        col(JET_N2).alias("n2"),
    )
    return (
        events.filter(is_valid)
        .groupBy(
            "dataset",
            "kind",
            _floor_as_double(col(PILEUP) / PILEUP_STEP).alias("interval"),
            when(col("process") == "multijet", jet).alias("jet"),
        )
        .agg(count("*").alias("n"))
    )


def _compute_thresholds(counts: DataFrame) -> DataFrame:
    """Compute the ``PASS_FRACTION`` quantile of N2 for multijet events in each pT interval."""
    grouped_jets = counts.filter(col("jet").isNotNull()).groupBy(
        "jet.interval", "jet.n2"
    )
    aggregates = {"through": inclusive_running_sum("n"), "total": group_total("n")}
    cumulative = with_running_aggregates(
        grouped_jets.agg(F.sum("n").alias("n")), ["interval"], ["n2"], aggregates
    )
    candidates = cumulative.filter(col("through") >= PASS_FRACTION * col("total"))
    return candidates.groupBy("interval").agg(F.min("n2").alias("threshold"))


def _compute_pileup_factors(counts: DataFrame) -> DataFrame:
    """Compute the reweighting factor for each dataset and pile-up interval.

    The factor is the interval's fraction of recorded data divided by its fraction of the dataset.
    """
    interval_counts = counts.groupBy("dataset", "kind", "interval").agg(
        F.sum("n").alias("n")
    )
    data_count = when(is_kind(DATA), col("n"))
    total_data_count = interval_counts.agg(F.sum(data_count)).first()[0] or math.inf
    interval_data_count = coalesce(
        F.sum(data_count).over(Window.partitionBy("interval")), lit(0)
    )
    dataset_fraction = col("n") / F.sum("n").over(Window.partitionBy("dataset"))
    factor = when(is_kind(DATA), 1.0).otherwise(
        interval_data_count / total_data_count / dataset_fraction
    )
    return interval_counts.select("dataset", "interval", factor.alias("factor"))


def _floor_as_double(value: Column) -> Column:
    """Round down to a double, since Spark's ``floor`` is limited to the bigint range."""
    return rint(value) - (rint(value) > value).cast("int")


def _in_range(values: np.ndarray, bounds: tuple[float, float]) -> np.ndarray:
    return (bounds[0] <= values) & (values < bounds[1])


def _lookup_by_interval(
    table: pa.Table, column_name: str, scaled_values: np.ndarray
) -> np.ndarray:
    """Look up ``column_name`` where ``interval`` is ``floor(scaled_values)``; NaN if missing."""
    lookup = dict(zip(table["interval"].to_pylist(), table[column_name].to_pylist()))
    intervals, inverse = np.unique(np.floor(scaled_values), return_inverse=True)
    return np.array([lookup.get(interval, np.nan) for interval in intervals.tolist()])[
        inverse
    ]
