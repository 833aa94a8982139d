"""Plans that evaluate and apply the wide-jet selection cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sqrt, when

from eventloom.functions.axes import RegularAxis
from eventloom.functions.kinematics import classify_boson_match, summarise_opposite_jets
from eventloom.functions.values import (
    all_of,
    event_weight,
    finite_or_null,
    alias_columns,
)
from eventloom.jobs.skim import SkimStore
from eventloom.operators import selections
from eventloom.operators.catalog import BACKGROUND, SIGNAL, is_kind, filter_by_kind
from eventloom.operators.histograms import fill_histogram
from eventloom.operators.selections import Thresholds
from eventloom.plans.common import (
    MAX_MET,
    MIN_JET_MASS,
    has_hard_jet,
    has_one_hard_muon,
    is_tagged,
)
from eventloom.runtime import new_work_dir
from eventloom.schema import (
    COLLISION_ID,
    JET_BB_SCORE,
    JET_ETA,
    JET_MASS,
    JET_N2,
    JET_PT,
    MET,
    SOURCE_KEY,
    WEIGHT,
)
from eventloom.sources.tables import read_table, read_tables


def cutflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts and weight sums after each successive cut, per dataset."""
    cuts = {
        "quality": col("passjson") == 1,
        "jet": has_hard_jet() & (F.abs(JET_ETA) < 2.5),
        "mass": finite_or_null(JET_MASS) >= MIN_JET_MASS,
        "leptons": all_of(
            col(count_column) == 0 for count_column in ("neleloose", "nmuloose", "ntau")
        ),
        "met": finite_or_null(MET) < MAX_MET,
        "tag": is_tagged(),
    }
    return selections.cutflow(
        read_table(spark, data_dir, "collisions"), cuts, event_weight()
    )


def n_minus_one_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram each cut variable with all other cuts applied, to isolate that cut's effect."""
    cuts = {
        "pt": has_hard_jet(),
        "mass": finite_or_null(JET_MASS) >= MIN_JET_MASS,
        "met": finite_or_null(MET) < MAX_MET,
        "tag": is_tagged(),
    }
    bins = {
        "pt": RegularAxis(20, 0, 1000).index(JET_PT),
        "mass": RegularAxis(20, 0, 200).index(JET_MASS),
        "met": RegularAxis(20, 0, 200).index(MET),
        "tag": RegularAxis(20, 0, 1.25).index(JET_BB_SCORE),
    }
    events = read_table(spark, data_dir, "collisions")
    return selections.n_minus_one(events, cuts, bins, event_weight())


def scan_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the significance S / sqrt(B) for 1280 combinations of three thresholds."""
    events, catalog = read_tables(spark, data_dir, "collisions", "dataset_catalog")
    grid = {
        "pt_min": Thresholds(JET_PT, range(300, 800, 50)),
        "tag_min": Thresholds(JET_BB_SCORE, [step / 16 for step in range(16)]),
        "n2_max": Thresholds(JET_N2, [step / 16 for step in range(1, 9)], upper=True),
    }
    yields = {
        f"{kind}_sumw": when(is_kind(kind), event_weight()).otherwise(0.0)
        for kind in (SIGNAL, BACKGROUND)
    }
    simulated = filter_by_kind(events, catalog, SIGNAL, BACKGROUND)
    scan = selections.scan_thresholds(simulated, grid, {"n": lit(1), **yields})
    signal, background = map(col, yields)
    return scan.withColumn(
        "significance", when(background > 0, signal / sqrt(background))
    )


def write_skims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hadronic, muon and tagged skims, and return their yields alongside the input totals."""
    events = read_table(spark, data_dir, "collisions")
    regions = {
        "hadronic": has_hard_jet() & (col("nmuloose") == 0),
        "muon": has_one_hard_muon(),
        "tagged": is_tagged(),
    }
    wide_jet_columns = [
        name for name in events.columns if name.startswith("ak8puppijet0_")
    ]
    skims = SkimStore(spark, new_work_dir(spark, "write_skims"))
    skims.replace(events, regions, [WEIGHT, *wide_jet_columns], event_weight())

    skim_totals = fill_histogram(
        skims.read(), {}, event_weight(), by=["skim", "dataset"]
    ).drop("sumw2")
    input_totals = skims.totals().withColumn("skim", explode(lit(list(regions))))
    return input_totals.join(skim_totals, ["skim", "dataset"], "left").fillna(
        {"n": 0, "sumw": 0.0}
    )


def hardest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's top 20 events by jet pT, with their source keys and collision IDs."""
    events = read_table(spark, data_dir, "collisions")
    top_events = selections.top_events(events, JET_PT, 20, SOURCE_KEY)
    return top_events.select("dataset", "place", *SOURCE_KEY, *COLLISION_ID, JET_PT)


def opposite_jet_btag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each event's narrow jets opposite the wide jet, with their highest b-tag score."""
    events = read_table(spark, data_dir, "collisions")
    return events.select(
        *SOURCE_KEY, *alias_columns(summarise_opposite_jets()._asdict())
    )


def match_generated_boson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dataset's yields by how well the wide jet matches the generator-level boson."""
    events = read_table(spark, data_dir, "collisions")
    return fill_histogram(
        events, {"category": classify_boson_match()}, event_weight()
    ).drop("sumw2")
