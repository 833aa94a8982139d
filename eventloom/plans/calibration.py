"""Plans that derive and apply corrections and weights to match simulation to recorded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log, try_divide

from eventloom.functions.axes import clamped_bin_index
from eventloom.functions.values import all_finite, as_double, is_finite, ratio, in_range
from eventloom.operators import weights
from eventloom.operators.catalog import (
    BACKGROUND,
    DATA,
    SIGNAL,
    is_kind,
    filter_by_kind,
    with_process,
)
from eventloom.operators.corrections import attach_corrections
from eventloom.runtime import broadcast_if_small_on_disk, new_work_dir
from eventloom.schema import (
    JET_ETA,
    JET_MASS,
    JET_N2,
    JET_PT,
    PILEUP,
    SOURCE_KEY,
    WEIGHT,
)
from eventloom.sources.results import save_reports, save_result
from eventloom.sources.tables import read_table, read_tables
from eventloom.stats.cumulative import compute_weighted_quantile
from eventloom.stats.fits import compute_clipped_moments

LUMINOSITY_PER_PB = 40_000.0
MULTIJET_PASS_FRACTION = 0.25
RESPONSE_BINS = 6


def attach_side_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each event's trigger correction by jet mass and pT."""
    events, corrections = read_tables(spark, data_dir, "collisions", "corrections")
    corrected = attach_corrections(events, corrections, {"trigger": [JET_MASS, JET_PT]})
    return corrected.select(*SOURCE_KEY, "trigger_correction.*")


def normalise_to_luminosity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event weights that scale each simulated dataset to its cross-section at 40 fb^-1."""
    events, catalog = read_tables(spark, data_dir, "collisions", "dataset_catalog")
    weighted, unscaled = weights.normalise_to_luminosity(
        events, catalog, LUMINOSITY_PER_PB
    )
    save_reports(
        new_work_dir(spark, "normalise_to_luminosity"), unnormalised_datasets=unscaled
    )
    return weighted.select(*SOURCE_KEY, "dataset", "norm_weight")


def pileup_reweighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save factors that match each simulated dataset's pile-up to recorded data."""
    events, catalog = read_tables(spark, data_dir, "collisions", "dataset_catalog")
    selected = filter_by_kind(
        events.filter(is_finite(PILEUP)), catalog, DATA, SIGNAL, BACKGROUND
    )
    factors = weights.compute_reweighting_factors(
        selected, clamped_bin_index(PILEUP, 2, 39), is_kind(DATA)
    )
    return save_result(
        new_work_dir(spark, "pileup_reweighting"), "pileup_factors", factors
    )


def rake_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors that match background to recorded data in pile-up, jet pT and jet count."""
    events, catalog = read_tables(spark, data_dir, "collisions", "dataset_catalog")
    jet_count_col = "nak4puppijetspt30"
    selected = filter_by_kind(
        events.filter(all_finite(PILEUP, JET_PT, jet_count_col)),
        catalog,
        DATA,
        BACKGROUND,
    )
    axes = {
        "npu_bin": clamped_bin_index(PILEUP, 10, 5),
        "pt_bin": clamped_bin_index(JET_PT, 100, 5, origin=300),
        "jets_bin": clamped_bin_index(jet_count_col, 1, 5),
    }
    factors = weights.rake_weights(selected, axes, is_kind(DATA), sweeps=20)
    return factors.withColumnRenamed("n", "n_background")


def decorrelate_substructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decorrelate each jet's N2 by subtracting the multijet quantile for its (pT, rho) cell.

    A cut at zero then keeps 25% of the multijet background in every cell, which avoids sculpting
    a false mass peak. Also saves the quantile map.
    """
    events, catalog = read_tables(spark, data_dir, "collisions", "dataset_catalog")
    cell_cols = {
        "pt_cell": floor(as_double(JET_PT) / 100),
        "rho_cell": floor(2 * log(try_divide(as_double(JET_MASS), as_double(JET_PT)))),
    }
    selected = events.filter(
        is_finite(JET_N2) & in_range(JET_PT, 300, 1500) & in_range(JET_MASS, 10, 400)
    ).withColumns(cell_cols)
    multijet = with_process(selected, catalog).filter(col("process") == "multijet")
    quantiles = compute_weighted_quantile(
        multijet, JET_N2, WEIGHT, MULTIJET_PASS_FRACTION, list(cell_cols)
    )
    quantile_map = save_result(
        new_work_dir(spark, "decorrelate_substructure"), "quantile_map", quantiles
    )
    n2_shifted = (as_double(JET_N2) - col("threshold")).alias("n2_shifted")
    joined = selected.join(
        broadcast_if_small_on_disk(quantile_map), list(cell_cols), "left"
    )
    return joined.select(*SOURCE_KEY, "threshold", n2_shifted)


def clipped_jet_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sigma-clipped mean and width of measured/true pT, binned by |eta| and true pT."""
    events = read_table(spark, data_dir, "collisions")
    matched = events.filter(all_finite(JET_PT, JET_ETA, "genvpt") & (col("genvpt") > 0))
    max_bin = RESPONSE_BINS - 1
    cell = clamped_bin_index(
        F.abs(JET_ETA), 0.5, max_bin
    ) * RESPONSE_BINS + clamped_bin_index("genvpt", 200, max_bin)
    response = ratio(as_double(JET_PT), as_double("genvpt"))
    return compute_clipped_moments(matched, response, cell, RESPONSE_BINS**2).select(
        (col("cell") / RESPONSE_BINS).cast("int").alias("eta_bin"),
        (col("cell") % RESPONSE_BINS).alias("pt_bin"),
        "n",
        "n_kept",
        col("mean").alias("mean_response"),
        "width",
    )
