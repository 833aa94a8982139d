import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from eventloom import cli
from eventloom.errors import SchemaError, TooLargeError
from eventloom.functions.axes import Axis
from eventloom.operators import histograms
from eventloom.operators.histograms import Fill
from eventloom.operators.selections import Thresholds, cutflow, scan_thresholds
from eventloom.sources.results import load_result
from tests.comparison import assert_rows


@pytest.fixture
def events(frame):
    rows = [("d", 0.5, 1.0), ("d", 0.5, -1.0), ("d", 7.0, 2.0), ("d", None, 4.0)]
    return frame("dataset string, x double, w double", rows)


def test_retains_bin_when_weights_sum_to_zero(events):
    hist_df = histograms.fill_histogram(
        events, {"bin": Axis([0, 1, 10]).index("x")}, "w", by=[]
    )
    assert_rows(hist_df, [(1, 2, 0.0, 2.0), (2, 1, 2.0, 4.0), (4, 1, 4.0, 16.0)])


def test_dense_histogram_of_empty_input_is_all_zeros(events):
    hist_df = histograms.fill_histogram(events.filter("w > 9"), {"bin": lit(1)}, by=[])
    dense_df = histograms.with_empty_cells(hist_df, {"bin": [1, 2]})
    assert_rows(dense_df, [(1, 0, 0.0, 0.0), (2, 0, 0.0, 0.0)])
    with pytest.raises(TooLargeError):
        histograms.with_empty_cells(hist_df, {"bin": range(10**6)})


def test_fill_many_rejects_mismatched_axis_names(events):
    with pytest.raises(SchemaError):
        histograms.fill_many(events, [Fill({"a": lit(1)}), Fill({"b": lit(1)})])


def test_cutflow_supports_more_than_32_cuts(events):
    cuts = {f"above_{step}": col("x") > step / 5 for step in range(40)}
    rows = sorted(cutflow(events, cuts, col("w"), by=[]).collect())
    assert [row.n for row in rows] == [4] + [3] * 3 + [1] * 32 + [0] * 5


def test_lower_threshold_is_inclusive_and_upper_is_exclusive(events):
    grid = {
        "low": Thresholds("x", [7.0, 0.5]),
        "high": Thresholds("w", [1.0, 3.0], upper=True),
    }
    scan_df = scan_thresholds(events, grid, {"n": lit(1)})
    assert_rows(scan_df, [(0.5, 1.0, 1), (0.5, 3.0, 3), (7.0, 1.0, 0), (7.0, 3.0, 1)])


def test_cli_run_saves_plan_result(spark, standard_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        ["run", "fill_histogram", "--data", standard_tables, "--output", str(tmp_path)]
    )
    event_count = load_result(spark, tmp_path, "result").agg(F.sum("n")).first()[0]
    assert (
        event_count
        == spark.read.parquet(f"{standard_tables}/collisions.parquet").count()
    )
