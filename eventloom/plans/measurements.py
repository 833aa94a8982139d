"""Statistical measurements on the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt, when

from eventloom.functions.axes import Axis, RegularAxis, clamped_bin_index
from eventloom.functions.values import event_weight, is_finite, in_range
from eventloom.operators.catalog import (
    BACKGROUND,
    DATA,
    SIGNAL,
    is_kind,
    filter_by_kind,
    with_process,
)
from eventloom.operators.histograms import fill_histogram, with_empty_cells
from eventloom.plans.common import (
    MASS_AXIS,
    MASS_RANGE,
    has_hard_jet,
    has_one_hard_muon,
    is_tagged,
)
from eventloom.schema import (
    JET_BB_SCORE,
    JET_CC_SCORE,
    JET_CC_VS_BB_SCORE,
    JET_ETA,
    JET_MASS,
    JET_N2,
    JET_PT,
    MET,
    PILEUP,
)
from eventloom.sources.tables import read_table, read_tables
from eventloom.stats import correlations, counting, fits, profiles, sampling
from eventloom.stats.cumulative import compute_roc_curve

SIGNAL_WINDOW = (110, 140)
QUICK_LOOK_SAMPLING_FACTOR = 10


def _read_events_by_kind(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return filter_by_kind(
        *read_tables(spark, data_dir, "collisions", "dataset_catalog"), *kinds
    )


def muon_region_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare jet mass shapes of recorded data and simulated background in single-muon events."""
    events = _read_events_by_kind(spark, data_dir, DATA, BACKGROUND).filter(
        has_one_hard_muon()
    )
    axis = RegularAxis(10, *MASS_RANGE)
    return counting.compare_shapes(
        events, JET_MASS, axis, is_kind(DATA), event_weight()
    )


def sideband_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tagged background in the mass window from recorded events, per momentum bin."""
    events = _read_events_by_kind(spark, data_dir, DATA).filter(
        has_hard_jet() & in_range(JET_MASS, *MASS_RANGE) & is_finite(JET_BB_SCORE)
    )
    axes = {"pt_bin": Axis([450, 500, 600, 800]).index(JET_PT)}
    return counting.predict_background_from_sidebands(
        events, is_tagged(), in_range(JET_MASS, *SIGNAL_WINDOW), axes
    )


def tagger_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tagger's weighted signal and background efficiency at each distinct score."""
    events = _read_events_by_kind(spark, data_dir, SIGNAL, BACKGROUND)
    return compute_roc_curve(events, JET_BB_SCORE, is_kind(SIGNAL), event_weight())


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among ten main columns for recorded data, signal and background."""
    score_columns = [JET_BB_SCORE, JET_CC_SCORE, JET_CC_VS_BB_SCORE]
    column_names = [
        MET,
        PILEUP,
        "ak8puppijet1_tau32",
        JET_PT,
        JET_ETA,
        JET_MASS,
        JET_N2,
        *score_columns,
    ]
    return correlations.compute_column_correlations(
        _read_events_by_kind(spark, data_dir), column_names, "kind"
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the main columns' percentiles per dataset, to choose histogram ranges and bins."""
    column_names = [JET_PT, JET_MASS, JET_N2, JET_BB_SCORE, MET]
    events = read_table(spark, data_dir, "collisions")
    return profiles.estimate_quantiles(
        events, column_names, [1, 10, 25, 50, 75, 90, 99]
    )


def quick_look_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the jet mass histogram from a reproducible 10% random sample of the events."""
    sampled_events = sampling.sample_events(
        read_table(spark, data_dir, "collisions"), 1 / QUICK_LOOK_SAMPLING_FACTOR
    )
    histogram = fill_histogram(
        sampled_events, {"bin": MASS_AXIS.index(JET_MASS)}, by=[]
    )
    n = col("n")
    return with_empty_cells(histogram, {"bin": MASS_AXIS.all_bins}, sums=["n"]).select(
        "bin",
        n.alias("n_drawn"),
        (n * QUICK_LOOK_SAMPLING_FACTOR).alias("estimate"),
        (sqrt(n) * QUICK_LOOK_SAMPLING_FACTOR).alias("estimate_error"),
    )


def bootstrap_mean_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dataset's weighted mean jet mass and its bootstrap error from 200 replicas."""
    events = read_table(spark, data_dir, "collisions")
    means = sampling.bootstrap_mean(events, JET_MASS, event_weight(), replicas=200)
    return means.withColumnsRenamed({"mean": "mean_mass", "error": "boot_error"})


def unfold_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfold the recorded momentum spectrum using a response matrix from simulation."""
    events = _read_events_by_kind(spark, data_dir, DATA, SIGNAL, BACKGROUND).filter(
        is_finite(JET_PT) & (is_kind(DATA) | is_finite("genvpt"))
    )
    measured_bin, true_bin = (
        clamped_bin_index(pt, 100, 9, origin=200) for pt in (JET_PT, "genvpt")
    )
    return fits.unfold(
        events, measured_bin, when(~is_kind(DATA), true_bin), bins=10, iterations=4
    )


def fit_mass_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gaussian peak over a flat background to the jet masses of each process."""
    events = with_process(
        *read_tables(spark, data_dir, "collisions", "dataset_catalog")
    )
    model = fits.PeakModel(
        *MASS_RANGE, position=110, width=30, min_width=2, iterations=25
    )
    fit_results = fits.fit_peak(events, JET_MASS, model, ["process"], min_events=20)
    return fit_results.toDF("process", "n", "peak_share", "peak_mass", "peak_width")
