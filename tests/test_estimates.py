"""Tests that approximate results match exact results within their stated error bounds."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from eventloom.plans import measurements, recorded_data
from eventloom.plans.common import MASS_AXIS
from eventloom.plans.common_sql import EVENTS
from eventloom.stats import fits, sampling
from eventloom.stats.correlations import compute_column_correlations
from tests.comparison import assert_rows, connect_duckdb


@pytest.fixture(params=["standard_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def events(tables):
    with connect_duckdb(tables) as connection:
        return connection.sql(f"WITH {EVENTS} FROM events").df()


def test_approx_quantiles_are_within_rank_error(spark, tables, events):
    rows = measurements.approx_column_quantiles(spark, tables).collect()
    assert len(rows) == events.dataset.nunique() * 5 * 7
    for row in rows:
        values = events[row.column_name][events.dataset == row.dataset]
        values = values[np.isfinite(values)]
        quantile = row.pct / 100
        assert row.n == len(values)
        assert (values < row.estimate).sum() <= (quantile + 0.005) * row.n + 1
        assert (values <= row.estimate).sum() >= (quantile - 0.005) * row.n - 1


def test_overlap_estimates_are_close_to_exact_counts(spark, tables, events):
    keyed_pdf = events[events.kind == "data"].dropna(
        subset=["runnum", "lumisec", "evtnum"]
    )
    keys = {
        n: set(zip(g.runnum, g.lumisec, g.evtnum))
        for n, g in keyed_pdf.groupby("dataset")
    }
    rows = sorted(recorded_data.approx_dataset_overlap(spark, tables).collect())
    assert [row[:2] for row in rows] == list(itertools.combinations(sorted(keys), 2))
    for a, b, n_a, n_b, n_union, n_intersection in rows:
        for estimate, exact in (
            (n_a, keys[a]),
            (n_b, keys[b]),
            (n_union, keys[a] | keys[b]),
        ):
            assert abs(estimate - len(exact)) <= 0.05 * len(exact) + 3
        assert n_intersection == max(n_a + n_b - n_union, 0)


def test_sampled_histogram_approximates_full_histogram(spark, tables, events):
    exact = np.bincount(MASS_AXIS.locate(events.mass.to_numpy()), minlength=23)
    rows = sorted(measurements.quick_look_histogram(spark, tables).collect())
    assert [row.bin for row in rows] == list(range(23))
    estimates = np.array([row.estimate for row in rows])
    assert (abs(estimates - exact) <= 18 * np.sqrt(exact) + 60).all()
    assert abs(estimates.sum() - exact.sum()) <= 18 * math.sqrt(exact.sum()) + 60


def test_bootstrap_errors_approximate_analytic_errors(spark, tables, events):
    actual = {
        row.dataset: row
        for row in measurements.bootstrap_mean_error(spark, tables).collect()
    }
    groups = {
        n: g
        for n, g in events[np.isfinite(events.mass)].groupby("dataset")
        if g.w.sum() > 0
    }
    assert actual.keys() == groups.keys()
    for name, group in groups.items():
        sum_w = group.w.sum()
        mean = np.average(group.mass, weights=group.w)
        assert (actual[name].n, actual[name].mean_mass) == (
            len(group),
            pytest.approx(mean),
        )
        if sum_w**2 >= 200 * (group.w**2).sum():
            analytic_error = (
                math.sqrt(((group.w * (group.mass - mean)) ** 2).sum()) / sum_w
            )
            assert actual[name].boot_error == pytest.approx(analytic_error, rel=0.3)


def test_sampling_is_independent_of_row_order_and_partitioning(frame):
    rows = [("d", entry % 3, entry, float(entry % 17)) for entry in range(600)]
    schema = "dataset string, file_id bigint, entry bigint, x double"
    ordered_df = frame(schema, rows)
    shuffled_df = frame(schema, rows[::-1]).repartition(3)
    assert_rows(
        sampling.sample_events(ordered_df, 0.1),
        sampling.sample_events(shuffled_df, 0.1).collect(),
    )
    error_dfs = [
        sampling.bootstrap_mean(df, "x", lit(1.0)) for df in (ordered_df, shuffled_df)
    ]
    assert_rows(error_dfs[0], error_dfs[1].collect())


def test_correlations_handle_large_offsets_and_constant_columns(frame):
    rows = [
        ("k", 1e12 + n, 1e12 - 2 * n, 0.1, 1.0 if n == 0 else None) for n in range(50)
    ]
    df = frame(
        "kind string, a double, b double, flat double, rare double", rows
    ).repartition(4)
    result_df = compute_column_correlations(
        df, ["a", "b", "flat", "rare"], "kind"
    ).filter("column_a = 'a'")
    expected = [("b", 50, -1.0), ("flat", 50, None), ("rare", 1, None)]
    assert_rows(result_df.drop("kind", "column_a"), expected)


def test_single_pass_peak_fit_matches_iterative_fit(frame):
    rng = np.random.default_rng(4)
    samples = {
        "narrow": np.concatenate([rng.normal(91, 0.7, 900), rng.uniform(40, 240, 100)]),
        "flat": rng.uniform(40, 240, 300),
        "at_the_edge": np.full(25, math.nextafter(240, 0)),
    }
    model = fits.PeakModel(40, 240, position=110, width=30, min_width=2)
    df = frame(
        "g string, x double", [(name, x) for name in samples for x in samples[name]]
    )
    expected = [
        (name, len(x), *model.fit(x, np.ones(len(x)))) for name, x in samples.items()
    ]
    assert_rows(fits.fit_peak(df, "x", model, ["g"]), expected)


def test_sigma_clipping_respects_max_clips_and_preserves_constant_cells(frame):
    rows = (
        [(0, 0.1)] * 7
        + [(1, 1.0)] * 20
        + [(1, 100.0**k) for k in range(1, 5)]
        + [(1, math.nan)]
    )
    df = frame("cell int, x double", rows).repartition(3)
    clipped_df = fits.compute_clipped_moments(df, col("x"), col("cell"), 3, max_clips=3)
    assert_rows(clipped_df.select("cell", "n", "n_kept"), [(0, 7, 7), (1, 24, 21)])
