"""End-to-end search for a heavy particle decaying to two quarks reconstructed as one wide jet.

The signal region requires a high-pT, massive, two-pronged jet and vetoes top quarks: no leptons,
low missing momentum and no opposite b jet. The muon control region selects top quarks by requiring
a muon and a b jet. Both regions are split by jet tag. Simulation is corrected for pile-up, boson
momentum and trigger efficiency, and histograms are also filled for each systematic variation of
these corrections and of the jet energy.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    get,
    inline,
    lit,
    posexplode_outer,
    when,
)

from eventloom.functions.axes import Axis, RegularAxis
from eventloom.functions.kinematics import (
    NOMINAL,
    delta_phi,
    classify_boson_match,
    btag_score,
    summarise_opposite_jets,
    shifted_jet_pt,
    shifted_met,
)
from eventloom.functions.values import (
    any_of,
    event_weight,
    finite_or_null,
    null_as_false,
    typed_literal,
    ratio,
    in_range,
)
from eventloom.operators.catalog import (
    BACKGROUND,
    DATA,
    SIGNAL,
    is_kind,
    filter_by_kind,
    with_kind,
    with_process,
)
from eventloom.operators.chunks import expand_flagged, flag_chunks, split_on_problem
from eventloom.operators.corrections import attach_corrections, weight_variations
from eventloom.operators.histograms import fill_histogram
from eventloom.operators.triggers import with_trigger_flags
from eventloom.plans.common import (
    MASS_AXIS,
    MASS_RANGE,
    MAX_MET,
    MET_AXIS,
    MIN_JET_PT,
    MIN_TAG_SCORE,
    has_one_hard_muon,
    is_tagged,
)
from eventloom.plans.processors import ANALYSIS_VECTORS
from eventloom.runtime import checkpoint, new_work_dir
from eventloom.schema import (
    MISSING_VALUE,
    JET_BB_SCORE,
    JET_CC_SCORE,
    JET_CC_VS_BB_SCORE,
    JET_ETA,
    JET_MASS,
    JET_N2,
    JET_PHI,
    JET_PT,
    NARROW_JET_INDICES,
    PILEUP,
)
from eventloom.sources.results import save_result
from eventloom.sources.tables import read_tables, get_table_path
from eventloom.sources.vector_stores import LongStore
from eventloom.stats import likelihood

SIGNAL_REGION, MUON_REGION = "signal", "muon"
TRIGGERS = {
    "jet_trigger": ["widejet_pt400", "widejet_pt500", "widejet_mass30", "sum_ht1000"],
    "muon_trigger": ["muon_pt50"],
}
CORRECTIONS = {
    "pileup": [PILEUP],
    "boson_pt": ["genvpt"],
    "trigger": [JET_MASS, JET_PT],
}
ENERGY_UNCERTAINTIES = ("jes", "jer")

MAX_JET_ETA = 2.5
MAX_JET_N2 = 0.3
MIN_B_SCORE = 0.5
MIN_CONTROL_JET_PT = 400
FIT_PT_AXIS = Axis([MIN_CONTROL_JET_PT, 600])


def _has_good_jet() -> Column:
    """Return the preselection shared by both regions."""
    return (
        (col("passjson") == 1)
        & (col("ak8puppijet0_istightvjet") == 1)
        & (F.abs(JET_ETA) < MAX_JET_ETA)
        & in_range(JET_MASS, *MASS_RANGE)
        & in_range(JET_N2, 0, MAX_JET_N2)
        & (col("neleloose") == 0)
        & (col("ntau") == 0)
    )


def _region() -> Column:
    """Return the event's candidate region, or null, using only cuts unaffected by energy shifts."""
    passes_top_veto = (col("nmuloose") == 0) & ~null_as_false(
        summarise_opposite_jets().best_score >= MIN_B_SCORE
    )
    has_separated_b_jet = any_of(
        in_range(f"ak4puppijet{jet}_pt", 50, math.inf)
        & in_range(f"ak4puppijet{jet}_dr08", 0.8, math.inf)
        & in_range(btag_score(jet), MIN_B_SCORE, math.inf)
        for jet in NARROW_JET_INDICES
    )
    has_recoiling_muon = (
        has_one_hard_muon()
        & (F.abs("vmuoloose0_eta") < 2.1)
        & in_range(delta_phi("vmuoloose0_phi", JET_PHI), math.tau / 3, math.inf)
    )
    region = when(passes_top_veto, SIGNAL_REGION).when(
        has_recoiling_muon & has_separated_b_jet, MUON_REGION
    )
    return when(_has_good_jet(), region)


def _tag() -> Column:
    is_charm_tagged = (finite_or_null(JET_CC_SCORE) >= MIN_TAG_SCORE) & (
        finite_or_null(JET_CC_VS_BB_SCORE) >= 0.5
    )
    return when(is_tagged(), "bb").when(is_charm_tagged, "cc").otherwise("untagged")


def select_candidates(events: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return one row for each event and ``variation`` that passes the selection.

    ``events`` must have a ``kind`` column. Adds ``region``, ``tag``, ``weight`` and the shifted
    ``pt`` and ``met``. Recorded events have only the nominal variation, with weight 1.
    """
    # The explode blocks pushdown of this large predicate, which would take minutes to plan.
    region_events = (
        events.withColumn("region", array(_region()))
        .withColumn("region", explode_outer("region"))
        .filter(col("region").isNotNull())
    )
    corrected = attach_corrections(
        region_events.withColumn("tag", _tag()), corrections, CORRECTIONS
    )
    passes_cuts = when(
        col("region") == SIGNAL_REGION,
        (col("pt") >= MIN_JET_PT) & (col("met") < MAX_MET),
    ).otherwise(col("pt") >= MIN_CONTROL_JET_PT)
    return _with_variations(corrected).filter(passes_cuts)


def _with_variations(events: DataFrame) -> DataFrame:
    """Explode each simulated event into one row per weight or energy variation.

    The varied values are computed once per event as arrays, which each variation indexes into.
    """
    weights = weight_variations(event_weight(), CORRECTIONS)
    shifts = {NOMINAL: NOMINAL}
    shifts |= {
        f"{s}_{direction}": s + direction
        for s in ENERGY_UNCERTAINTIES
        for direction in ("up", "down")
    }
    variations = [
        {"variation": name, "_w": i, "_e": 0} for i, name in enumerate(weights)
    ]
    variations += [
        {"variation": name, "_w": 0, "_e": i} for i, name in enumerate(shifts)
    ][1:]
    all_variations = typed_literal(
        variations, "array<struct<variation: string, _w: int, _e: int>>"
    )

    value_arrays = {
        "weight": when(is_kind(DATA), lit([1.0])).otherwise(array(*weights.values())),
        "pt": array(*map(shifted_jet_pt, shifts.values())),
        "met": array(*map(shifted_met, shifts.values())),
    }
    event_variations = when(is_kind(DATA), F.slice(all_variations, 1, 1)).otherwise(
        all_variations
    )
    values = {
        "weight": get("weight", "_w"),
        "pt": get("pt", "_e"),
        "met": get("met", "_e"),
    }
    return (
        events.withColumns(value_arrays)
        .select("*", inline(event_variations))
        .withColumns(values)
    )


def _varied_histograms() -> dict[str, Column]:
    """Return bin index expressions for the histograms filled under every variation."""
    return {
        "jet_mass": MASS_AXIS.index(JET_MASS),
        "jet_pt": RegularAxis(16, 400, 1200).index("pt"),
        "met": MET_AXIS.index("met"),
    }


def _control_histograms() -> dict[str, Column]:
    """Return bin index expressions for the nominal-only histograms that validate the modelling."""
    unit_axis = RegularAxis(20, 0, 1)
    e3 = col("ak8puppijet1_e3_v1_sdb1")
    second_jet_n3 = ratio("ak8puppijet1_e4_v2_sdb1", e3 * e3)
    second_jet_angle = delta_phi("ak8puppijet1_phi", JET_PHI)
    return {
        "jet_eta": RegularAxis(20, -MAX_JET_ETA, MAX_JET_ETA).index(JET_ETA),
        "jet_n2": RegularAxis(15, 0, MAX_JET_N2).index(JET_N2),
        "jet_bb_score": unit_axis.index(JET_BB_SCORE),
        "narrow_jets": RegularAxis(10, 0, 10).index("nak4puppijetspt30"),
        "pileup": RegularAxis(16, 0, 80).index(PILEUP),
        "second_jet_mass": RegularAxis(20, 0, 300).index("ak8puppijet1_msd"),
        "second_jet_tau32": unit_axis.index("ak8puppijet1_tau32"),
        "second_jet_n3": RegularAxis(20, 0, 5).index(second_jet_n3),
        "second_jet_angle": RegularAxis(16, 0, 3.2).index(second_jet_angle),
    }


def wide_jet_histograms(
    events: DataFrame,
    catalog: DataFrame,
    corrections: DataFrame,
    trigger_menu: DataFrame,
) -> DataFrame:
    """Fill all histograms by process, region, tag, boson match and variation.

    Uses a single pass and shuffle. Events must pass at least one of their region's triggers.
    """
    labelled = with_kind(with_process(events, catalog), catalog)
    candidates = select_candidates(
        with_trigger_flags(labelled, trigger_menu, TRIGGERS), corrections
    )
    is_signal_region = col("region") == SIGNAL_REGION
    triggered = candidates.filter(
        when(is_signal_region, col("jet_trigger")).otherwise(col("muon_trigger"))
    )

    varied = _varied_histograms()
    control = _control_histograms()
    control_bins = when(col("variation") == NOMINAL, array(*control.values()))
    bins = concat(array(*varied.values()), control_bins.otherwise(array()))
    boson_match = when(
        col("ak8puppijet0_ishadronicv") == 1, classify_boson_match()
    ).otherwise("no_boson")
    group_keys = ["process", "region", "tag", "boson", "variation"]
    entries = triggered.withColumns({"boson": boson_match, "bins": bins}).select(
        *group_keys, "weight", posexplode_outer("bins").alias("place", "bin")
    )
    axes = {"histogram": get(lit([*varied, *control]), "place"), "bin": col("bin")}
    return fill_histogram(entries, axes, "weight", group_keys)


def _replace_sentinels_with_null(
    events: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    double_columns = (name for name, dtype in column_types.items() if dtype == "double")
    return events.withColumns(
        {name: when(col(name) != MISSING_VALUE, col(name)) for name in double_columns}
    )


def full_wide_jet_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full search on the 64 analysis columns of the long store and save the histograms."""
    store = LongStore(spark, get_table_path(data_dir, "column_records"))
    flagged = expand_flagged(
        flag_chunks(store.chunks(ANALYSIS_VECTORS), [JET_PT, JET_MASS])
    )
    # Checkpoint the few preselected events with the rejected chunks to scan the vectors only once.
    skim, rejected = split_on_problem(
        checkpoint(flagged.filter(col("problem").isNotNull() | _has_good_jet()))
    )
    events = _replace_sentinels_with_null(skim, ANALYSIS_VECTORS)
    side_inputs = read_tables(
        spark, data_dir, "dataset_catalog", "corrections", "trigger_menu"
    )
    return save_result(
        new_work_dir(spark, "full_wide_jet_analysis"),
        "histograms",
        wide_jet_histograms(events, *side_inputs),
        rejected_chunks=rejected,
    )


def fit_signal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the signal yield in recorded data, relative to the simulated yield.

    All regions and tags are fitted together in bins of jet mass and momentum, with the five
    systematic shifts as nuisance parameters. The templates are saved.
    """
    events, catalog, corrections = read_tables(
        spark, data_dir, "collisions", "dataset_catalog", "corrections"
    )
    candidates = select_candidates(
        filter_by_kind(events, catalog, DATA, SIGNAL, BACKGROUND), corrections
    )
    axes = {"pt_bin": FIT_PT_AXIS.index("pt"), "mass_bin": MASS_AXIS.index(JET_MASS)}
    histograms = fill_histogram(
        candidates, axes, "weight", ["kind", "region", "tag", "variation"]
    )
    templates = save_result(
        new_work_dir(spark, "fit_signal_strength"), "templates", histograms
    )
    systematics = [*ENERGY_UNCERTAINTIES, *CORRECTIONS]
    return likelihood.fit_signal_strength(
        templates, ["region", "tag"], list(axes), systematics
    )
