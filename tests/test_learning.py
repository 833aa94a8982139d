"""Tests that evaluate model-derived columns on held-out events."""

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from eventloom.learning.anomalies import score_anomalies
from eventloom.learning.supervised import classify, correct_measurement
from eventloom.plans import learned
from eventloom.plans.common_sql import EVENTS
from tests.comparison import connect_duckdb

KEY = ["file_id", "entry"]


def query_events(data_dir, condition):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(f"WITH {EVENTS} FROM events WHERE {condition}").df()


def test_classifier_separates_signal_from_background(spark, standard_tables):
    scores = learned.train_signal_classifier(spark, standard_tables).toPandas()
    assert len(scores) == len(
        query_events(standard_tables, "kind IN ('signal', 'background')")
    )
    assert scores.score.between(0, 1).all() and (scores.fold == scores.entry % 2).all()
    num_signal = scores.is_signal.sum()
    num_background = (~scores.is_signal).sum()
    u_statistic = (
        scores.score.rank()[scores.is_signal].sum() - num_signal * (num_signal + 1) / 2
    )
    assert u_statistic / (num_signal * num_background) >= 0.8


def test_regression_reduces_measurement_error(spark, standard_tables):
    corrected = learned.learn_momentum_regression(spark, standard_tables).toPandas()
    events = corrected.merge(
        query_events(standard_tables, "true")[[*KEY, "pt"]], on=KEY
    )
    errors = [
        (events[name] / events.genvpt - 1).abs().mean()
        for name in ("corrected_pt", "pt")
    ]
    assert len(events) > 3000 and errors[0] <= 0.85 * errors[1]


def test_reweighted_simulation_matches_recorded_data_means(spark, standard_tables):
    features = ["npu", "met", "pt", "ak8puppijet0_eta"]
    events = query_events(
        standard_tables, " AND ".join(f"isfinite({name})" for name in features)
    )
    weights = learned.learn_simulation_weights(spark, standard_tables).toPandas()
    data = events[events.kind == "data"]
    simulated = events.merge(weights, on=KEY)
    assert len(simulated) == (events.kind == "background").sum()
    assert weights.learned_weight.mean() == pytest.approx(1, abs=1e-9)
    for name in features:
        weighted_mean = np.average(simulated[name], weights=simulated.learned_weight)
        assert abs(weighted_mean - data[name].mean()) <= 0.15 * data[name].std()


@pytest.mark.parametrize(
    "plan, name",
    [
        (learned.train_signal_classifier, "score"),
        (learned.learn_momentum_regression, "corrected_pt"),
        (learned.learn_simulation_weights, "learned_weight"),
        (learned.score_anomalies, "anomaly_score"),
    ],
)
def test_outputs_are_finite_and_positive_with_dirty_features(
    spark, awkward_tables, plan, name
):
    values = plan(spark, awkward_tables).toPandas()[name]
    assert len(values) and np.isfinite(values).all() and (values > 0).all()


def test_predictions_are_out_of_fold(frame, tmp_path):
    # Labels are inverted between the two folds, so every out-of-fold prediction is wrong.
    rows = [
        (entry, float(entry % 4 >= 2), (entry % 4 >= 2) == (entry % 2))
        for entry in range(80)
    ]
    events_df = frame("entry int, x double, label boolean", rows)
    scored = classify(events_df, {"x": col("x")}, col("label"), tmp_path).collect()
    assert all((row.score > 0.5) != row.label for row in scored)


def test_single_event_gets_neutral_prediction(frame, tmp_path):
    events_df = frame("entry int, x double", [(0, 3.0)])
    features = {"x": col("x")}
    assert classify(events_df, features, lit(True), tmp_path).first().score == 0.5
    corrected_df = correct_measurement(
        events_df, features, col("x"), lit(9.0), tmp_path
    )
    assert corrected_df.first().corrected == 3.0


def test_multivariate_outlier_gets_high_anomaly_score(frame, tmp_path):
    a, noise, c = np.random.default_rng(2).normal(size=(3, 500))
    inliers = zip(["ordinary"] * 500, a, a + noise / 10, c)
    injected_rows = [
        ("combination", 1.5, -1.5, 0.0),
        ("extreme", 0.0, 0.0, 1e4),
        ("blank", None, None, None),
    ]
    events_df = frame(
        "name string, a double, b double, c double", [*inliers, *injected_rows]
    )
    features = {name: col(name) for name in "abc"}
    ranked = (
        score_anomalies(events_df, features, tmp_path)
        .orderBy(desc("anomaly_score"))
        .collect()
    )
    assert [row.name for row in (*ranked[:2], ranked[-1])] == [
        "extreme",
        "combination",
        "blank",
    ]
    assert ranked[0].main_cause == "c" and ranked[0].anomaly_score > 5000
