"""Weighted histograms of the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, when

from eventloom.functions.axes import Axis, RegularAxis
from eventloom.functions.kinematics import NOMINAL, shifted_jet_pt, shifted_met
from eventloom.functions.values import (
    all_finite,
    event_weight,
    is_finite,
    make_struct,
    in_range,
)
from eventloom.operators import histograms
from eventloom.operators.catalog import BACKGROUND, SIGNAL, filter_by_kind, with_process
from eventloom.operators.corrections import attach_corrections, weight_variations
from eventloom.plans.common import (
    MASS_AXIS,
    MASS_RANGE,
    MIN_JET_PT,
    has_hard_jet,
    is_tagged,
)
from eventloom.runtime import new_work_dir
from eventloom.schema import ENERGY_SHIFTS, JET_BB_SCORE, JET_MASS, JET_PT, MET, PILEUP
from eventloom.sources.results import save_result
from eventloom.sources.tables import read_table, read_tables

MAX_JET_PT = 1200
TEMPLATE_PT_AXIS = Axis([MIN_JET_PT, 500, 550, 650, 800, MAX_JET_PT])
MAX_SHIFTED_MET = 144


def fill_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a jet mass histogram per dataset, with underflow, overflow and missing-value bins."""
    events = read_table(spark, data_dir, "collisions")
    return histograms.fill_histogram(
        events, {"bin": MASS_AXIS.index(JET_MASS)}, event_weight()
    )


def hard_jet_mass_by_process(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill the hard-jet mass histogram per process from a batch or streaming DataFrame."""
    selected = with_process(events.filter(has_hard_jet()), catalog)
    axes = {"bin": MASS_AXIS.index(JET_MASS)}
    return histograms.fill_histogram(selected, axes, event_weight(), by=["process"])


def result_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the hard-jet mass histogram per process and read it back from storage."""
    events, catalog = read_tables(spark, data_dir, "collisions", "dataset_catalog")
    histogram = hard_jet_mass_by_process(events, catalog)
    return save_result(new_work_dir(spark, "result_save"), "jet_mass", histogram)


def fill_fit_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save fit templates binned by process, tag region, pT and mass, including empty bins."""
    events = with_process(
        *read_tables(spark, data_dir, "collisions", "dataset_catalog")
    ).filter(
        in_range(JET_PT, MIN_JET_PT, MAX_JET_PT)
        & in_range(JET_MASS, *MASS_RANGE)
        & is_finite(JET_BB_SCORE)
    )
    axes = {
        "tag_region": when(is_tagged(), "pass").otherwise("fail"),
        "pt_bin": TEMPLATE_PT_AXIS.index(JET_PT),
        "mass_bin": MASS_AXIS.index(JET_MASS),
    }
    grid = dict(
        zip(axes, (["pass", "fail"], TEMPLATE_PT_AXIS.inner_bins, MASS_AXIS.inner_bins))
    )
    histogram = histograms.fill_histogram(events, axes, event_weight(), ["process"])
    templates = histograms.with_empty_cells(histogram, grid, ["process"])
    return save_result(
        new_work_dir(spark, "fill_fit_templates"), "templates", templates
    )


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of MET per dataset and pile-up bin."""
    events = read_table(spark, data_dir, "collisions").filter(all_finite(PILEUP, MET))
    axes = {"bin": RegularAxis(16, 0, 80).index(PILEUP)}
    profile = histograms.fill_profile(events, axes, MET, event_weight())
    return profile.withColumnsRenamed(
        {c: f"{c}_met" for c in ("mean", "stddev", "weighted_mean")}
    )


def energy_shift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the selection and fill the pT histogram for each jet energy shift in a single pass."""
    variations = [
        make_struct(
            variation=lit(shift), pt=shifted_jet_pt(shift), met=shifted_met(shift)
        )
        for shift in (NOMINAL, *ENERGY_SHIFTS)
    ]
    shifted = read_table(spark, data_dir, "collisions").select(
        "dataset", event_weight().alias("weight"), inline(array(*variations))
    )
    selected = shifted.filter(
        (col("pt") >= MIN_JET_PT) & (col("met") < MAX_SHIFTED_MET)
    )
    axes = {"bin": RegularAxis(15, MIN_JET_PT, MAX_JET_PT).index("pt")}
    return histograms.fill_histogram(selected, axes, "weight", ["dataset", "variation"])


def weight_shift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill simulated jet mass histograms with nominal, up and down pile-up and boson pT weights."""
    events, catalog, corrections = read_tables(
        spark, data_dir, "collisions", "dataset_catalog", "corrections"
    )
    inputs = {"pileup": [PILEUP], "boson_pt": ["genvpt"]}
    corrected = attach_corrections(
        filter_by_kind(events, catalog, SIGNAL, BACKGROUND), corrections, inputs
    )
    weights = weight_variations(event_weight(), inputs)
    return histograms.fill_variations(
        corrected, {"bin": MASS_AXIS.index(JET_MASS)}, weights
    )
