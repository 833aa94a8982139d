"""Columns predicted by machine learning models trained on the events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import cbrt, coalesce, col, greatest, lit, log, sqrt, when

from eventloom.functions.values import all_finite, as_double, finite_or_null
from eventloom.learning import anomalies, supervised
from eventloom.learning.linear import clip
from eventloom.operators.catalog import (
    BACKGROUND,
    DATA,
    SIGNAL,
    is_kind,
    filter_by_kind,
    filter_recorded_events,
)
from eventloom.operators.selections import top_events
from eventloom.runtime import new_work_dir
from eventloom.schema import (
    COLLISION_ID,
    JET_BB_SCORE,
    JET_CC_SCORE,
    JET_CC_VS_BB_SCORE,
    JET_ETA,
    JET_MASS,
    JET_N2,
    JET_PT,
    MET,
    PILEUP,
    SOURCE_KEY,
)
from eventloom.sources.results import save_result
from eventloom.sources.tables import read_table, read_tables

ANOMALIES_PER_DATASET = 25

# (min, typical, max) per feature. Outliers are clipped to the range, and null or non-finite
# measurements are imputed with the typical value.
FEATURE_VALUES = {
    MET: (0.0, 50.0, 2000.0),
    JET_PT: (50.0, 470.0, 7000.0),
    JET_ETA: (-5.0, 0.0, 5.0),
    JET_MASS: (0.0, 90.0, 1000.0),
    JET_N2: (0.0, 0.28, 1.0),
    JET_BB_SCORE: (0.0, 0.2, 1.0),
    JET_CC_SCORE: (0.0, 0.2, 1.0),
    JET_CC_VS_BB_SCORE: (0.0, 0.7, 1.0),
    PILEUP: (0.0, 30.0, 200.0),
}


def _clean_feature(name: str) -> Column:
    low, fill_value, high = FEATURE_VALUES[name]
    return clip(coalesce(finite_or_null(name), lit(fill_value)), low, high)


def train_signal_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a signal/background classifier and return out-of-fold scores for simulated events."""
    events, catalog = read_tables(spark, data_dir, "collisions", "dataset_catalog")
    base_cols = (MET, JET_PT, JET_N2, JET_BB_SCORE, JET_CC_SCORE, JET_CC_VS_BB_SCORE)
    features = {name: _clean_feature(name) for name in base_cols} | {
        "abs_eta": F.abs(_clean_feature(JET_ETA))
    }
    # Overlapping triangular basis functions let a linear model fit a mass peak at any position.
    for centre in range(60, 210, 30):
        distance = F.abs(_clean_feature(JET_MASS) - centre) / 30
        features[f"mass_near_{centre}"] = greatest(1 - distance, lit(0.0))

    simulated = filter_by_kind(events, catalog, SIGNAL, BACKGROUND)
    model_dir = new_work_dir(spark, "train_signal_classifier")
    scored = supervised.classify(simulated, features, is_kind(SIGNAL), model_dir)
    return scored.select(
        *SOURCE_KEY, "fold", is_kind(SIGNAL).alias("is_signal"), "score"
    )


def learn_momentum_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct simulated jet pT towards the generator-level value using out-of-fold regression."""
    events = read_table(spark, data_dir, "collisions").filter(
        all_finite(JET_PT, JET_ETA, JET_MASS, PILEUP, "genvpt")
        & (col(JET_PT) > 0)
        & (col("genvpt") > 0)
    )
    log_pt = log(_clean_feature(JET_PT) / 500)
    abs_eta = F.abs(_clean_feature(JET_ETA))
    features = {
        "log_pt": log_pt,
        "log_pt_squared": log_pt * log_pt,
        "abs_eta": abs_eta,
        "eta_squared": abs_eta * abs_eta,
        "mass": _clean_feature(JET_MASS),
        "pileup": _clean_feature(PILEUP),
    }
    model_dir = new_work_dir(spark, "learn_momentum_regression")
    corrected = supervised.correct_measurement(
        events, features, as_double(JET_PT), as_double("genvpt"), model_dir
    )
    return corrected.select(
        *SOURCE_KEY, "fold", "genvpt", col("corrected").alias("corrected_pt")
    )


def learn_simulation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn weights that match simulated background to recorded data jointly in four features."""
    events, catalog = read_tables(spark, data_dir, "collisions", "dataset_catalog")
    base_cols = (PILEUP, MET, JET_PT, JET_ETA)
    # Each base feature lets the model adjust the mean, and its absolute deviation from the typical
    # value lets the model adjust the spread.
    features = {name: _clean_feature(name) for name in base_cols}
    features |= {
        f"{c}_spread": F.abs(features[c] - FEATURE_VALUES[c][1]) for c in base_cols
    }
    training_events = filter_by_kind(
        events.filter(all_finite(*base_cols)), catalog, DATA, BACKGROUND
    )
    model_dir = new_work_dir(spark, "learn_simulation_weights")
    weighted = supervised.learn_weights(
        training_events, features, is_kind(DATA), model_dir
    )
    return weighted.select(*SOURCE_KEY, "learned_weight")


def score_anomalies(
    spark: SparkSession, data_dir: str, per_dataset: int = ANOMALIES_PER_DATASET
) -> DataFrame:
    """Return each recorded dataset's most anomalous events and their top contributing feature.

    All scores are saved as ``scores``. Only the top ``per_dataset`` of each dataset are returned.
    """
    events = filter_recorded_events(
        *read_tables(spark, data_dir, "collisions", "dataset_catalog")
    )
    # Root and log transforms compress long tails. The failure sentinel -1 becomes null.
    features = {
        "jet_pt": log(finite_or_null(JET_PT)),
        "jet_eta": finite_or_null(JET_ETA),
        "jet_mass": when(finite_or_null(JET_MASS) >= 0, sqrt(JET_MASS)),
        "jet_substructure": when(finite_or_null(JET_N2) >= 0, as_double(JET_N2)),
        "missing_momentum": when(finite_or_null(MET) >= 0, cbrt(MET)),
        "pileup": when(finite_or_null(PILEUP) >= 0, sqrt(PILEUP)),
        "narrow_jets": finite_or_null("nak4puppijetspt30"),
        "narrow_jet_pt": log(finite_or_null("ak4puppijet0_pt")),
    }
    work_dir = new_work_dir(spark, "score_anomalies")
    output_cols = [*SOURCE_KEY, *COLLISION_ID, "anomaly_score", "main_cause"]
    scored = anomalies.score_anomalies(events, features, work_dir).select(
        "dataset", *output_cols
    )
    saved_scores = save_result(work_dir, "scores", scored)
    ranked = top_events(saved_scores, "anomaly_score", per_dataset, SOURCE_KEY)
    return ranked.select("dataset", "place", *output_cols)
