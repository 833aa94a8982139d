import math

import numpy as np
import pytest

from eventloom.operators import corrections
from eventloom.operators.weights import normalise_to_luminosity
from eventloom.plans.calibration import attach_side_input
from eventloom.plans.calibration_sql import ATTACH_SIDE_INPUT_SQL
from eventloom.plans.histograms import weight_shift_histograms
from eventloom.plans.histograms_sql import WEIGHT_SHIFT_HISTOGRAMS_SQL
from tests.comparison import assert_matches_sql, assert_rows

CELLS_SCHEMA = """
    correction_id bigint, correction string, x_low double, x_high double, y_low double,
    y_high double, factor double, factor_up double, factor_down double
"""


@pytest.mark.parametrize("bound", ["MAX_LOCAL_CELLS", "MAX_GRID_SQUARES"])
def test_oversized_correction_falls_back_to_join(
    spark, awkward_tables, monkeypatch, bound
):
    monkeypatch.setattr(corrections, bound, 1)
    monkeypatch.setattr(corrections, "JOIN_SLOTS_PER_AXIS", 2)
    for plan, sql in [
        (attach_side_input, ATTACH_SIDE_INPUT_SQL),
        (weight_shift_histograms, WEIGHT_SHIFT_HISTOGRAMS_SQL),
    ]:
        assert_matches_sql(plan(spark, awkward_tables), sql, awkward_tables)


def test_numpy_and_spark_lookups_match(frame, caplog):
    cells_df = frame(
        CELLS_SCHEMA,
        [
            (3, "c", 0.0, 1.0, 5.0, 6.0, 3.0, None, None),
            (1, "c", None, 2.0, None, None, 2.0, 2.5, None),
            (9, "c", 7.0, 4.0, None, None, 9.0, None, None),
        ],
    )
    values = [-1e300, -0.0, 1.0, 2.0, 5.0, math.nan, -math.inf]
    expected = [2.5, 3.0, 2.5, 1.0, 1.0, 1.0, 1.0]

    loaded = corrections.load_corrections(cells_df, ["c", "absent"])
    assert loaded["c"].lookup(np.array(values), factor="factor_up").tolist() == expected
    assert loaded["absent"].lookup(np.array(values)).tolist() == [1.0] * 7
    assert "'absent' has no cells" in caplog.text
    events_df = frame("x double", [(value,) for value in values])
    input_columns = {"c": ["x"], "absent": ["x"]}
    rows = corrections.attach_corrections(events_df, cells_df, input_columns).collect()
    assert [row.c_correction.factor_up for row in rows] == expected
    assert {row.absent_correction.factor for row in rows} == {1.0}


@pytest.mark.parametrize("dimensions", [1, 2])
def test_lookup_matches_with_and_without_grid(frame, monkeypatch, dimensions):
    rng = np.random.default_rng(dimensions)
    bounds = rng.integers(-4, 5, (60, 4)).astype(float).tolist()
    cells_df = frame(
        CELLS_SCHEMA,
        [(i, "c", *row, i + 2.0, None, None) for i, row in enumerate(bounds)],
    )
    coords = rng.choice([*np.arange(-5, 5, 0.5), math.nan], (dimensions, 500))
    with_grid = corrections.load_corrections(cells_df, ["c"])["c"].lookup(*coords)
    monkeypatch.setattr(corrections, "MAX_GRID_SQUARES", 1)
    without_grid = corrections.load_corrections(cells_df, ["c"])["c"].lookup(*coords)
    assert without_grid.tolist() == with_grid.tolist() and len(set(without_grid)) > 3


def test_normalisation_reports_failure_reason_per_dataset(frame):
    weights = {
        "data": -1.0,
        "fine": 0.5,
        "unlisted": 1.0,
        "no_xsec": 1.0,
        "cancels": 0.0,
    }
    catalog = [
        ("data", "data", None),
        ("fine", None, 2.0),
        ("no_xsec", "signal", math.nan),
    ]
    weighted_df, unscaled_df = normalise_to_luminosity(
        frame("dataset string, scale1fb float", weights.items()),
        frame(
            "dataset string, kind string, xsec_pb double",
            [*catalog, ("cancels", None, 1.0)],
        ),
        luminosity=10,
    )
    assert_rows(weighted_df.dropna().drop("scale1fb"), [("data", 1.0), ("fine", 20.0)])
    assert dict(unscaled_df.collect()) == {
        "unlisted": "not in the catalog",
        "no_xsec": "no finite cross-section",
        "cancels": "sum of weights is not positive",
    }
