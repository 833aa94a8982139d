"""Small test cases with hand-computed expected results, independent of the reference SQL."""

import json
import math

from pyspark.sql.functions import col, lit

from eventloom.functions.axes import RegularAxis
from eventloom.operators import bookkeeping
from eventloom.operators.histograms import fill_profile
from eventloom.operators.record_checks import diff_column_versions, store_inventory
from eventloom.operators.triggers import trigger_counts
from eventloom.operators.weights import rake_weights, compute_reweighting_factors
from eventloom.schema import LONG_RECORDS_SCHEMA
from eventloom.sources.manifests import audit_manifests
from eventloom.stats import counting, cumulative
from eventloom.stats.fits import unfold
from eventloom.stats.profiles import profile_columns
from tests.builders import make_long_record
from tests.comparison import assert_rows


def test_deduplicates_collisions_across_recorded_datasets_only(frame):
    ids = [("a", 7), ("b", 7), ("sim", 7), ("sim2", 7), ("a", None), ("a", None)]
    df = frame(
        "dataset string, file_id int, entry int, runnum int, lumisec int, evtnum int",
        [(dataset, 9 - i, 0, 1, 1, evtnum) for i, (dataset, evtnum) in enumerate(ids)],
    )
    catalog_df = frame("dataset string, kind string", [("a", "data"), ("b", "data")])
    deduped_df = bookkeeping.drop_repeated_collisions(df, catalog_df).select(
        "file_id", "n_copies"
    )
    assert_rows(deduped_df, [(8, 2), (7, 1), (6, 1), (5, 1), (4, 1)])


def test_compares_certified_lumi_sections_with_quality_flag(frame):
    df = frame(
        "dataset string, runnum int, lumisec int, passjson int",
        [
            ("d", 1, lumisec, flag)
            for lumisec, flag in [(1, 1), (2, 1), (3, 0), (99, 0), (None, 1)]
        ],
    )
    ranges_df = frame(
        "runnum int, first_lumisec int, last_lumisec int",
        [(1, 2, 3), (1, 3, 3), (1, 50, None)],
    )
    certified_df = bookkeeping.filter_certified_events(df, ranges_df)
    assert_rows(
        bookkeeping.compare_with_quality_flag(df, certified_df), [("d", 1, 5, 3, 2, 2)]
    )


def test_covered_lumi_ranges_and_missing_chunk_ranges(frame):
    rows = [
        ("d", 1, lumisec, file_id)
        for lumisec, file_id in [(2, 1), (3, 1), (3, 2), (7, 1)]
    ]
    df = frame("dataset string, runnum int, lumisec int, file_id int", rows)
    covered_df = bookkeeping.covered_lumi_ranges(df)
    assert_rows(covered_df, [("d", 1, 2, 3, 3, 2), ("d", 1, 7, 7, 1, 1)])
    missing_df = bookkeeping.missing_chunk_ranges(
        df.withColumnRenamed("lumisec", "chunkindex")
    )
    assert_rows(missing_df, [("d", 0, 1, 2), ("d", 4, 6, 3)])


def test_roc_curve_weighted_quantile_and_ks_distance(frame):
    rows = [(True, 3.0, 3.0), (True, 2.0, 1.0), (False, 2.0, 1.0), (False, 1.0, 1.0)]
    df = frame("signal boolean, x double, w double", [*rows, (True, math.nan, 9.0)])
    assert_rows(
        cumulative.compute_roc_curve(df, "x", col("signal"), col("w")),
        [(3.0, 1, 0, 0.75, 0.0), (2.0, 2, 1, 1.0, 0.5), (1.0, 2, 2, 1.0, 1.0)],
    )
    medians_df = cumulative.compute_weighted_quantile(df, "x", "w", 0.5, ["signal"])
    assert_rows(medians_df, [(True, 3.0), (False, 1.0)])
    distances_df = cumulative.compute_ks_distance(df, "x", ["signal"])
    assert_rows(distances_df, [(True, 2, 0.25), (False, 2, 0.25)])


def test_efficiency_sideband_prediction_and_shape_comparison(frame):
    counts = {(True, True): 1, (True, False): 2, (False, True): 4, (False, False): 4}
    df = frame(
        "a boolean, b boolean", [row for row, n in counts.items() for _ in range(n)]
    )
    a, b = col("a"), col("b")
    assert_rows(counting.efficiency(df.filter(~a), b, {}), [(8, 4, 0.5, 1 / 3, 2 / 3)])
    assert_rows(
        counting.predict_background_from_sidebands(df, a, b, {}),
        [(1, 2, 4, 4, 2.0, 2.0)],
    )
    assert_rows(
        counting.compare_shapes(
            df, b.cast("double"), RegularAxis(3, 0, 3), a, lit(0.5)
        ),
        [
            (1, 2, 2.0, 1.0, 1.5, 4 / 3),
            (2, 1, 2.0, 1.0, 1.5, 2 / 3),
            (3, 0, 0.0, 0.0, 0.0, None),
        ],
    )


def test_trigger_counts_include_exclusive_counts(frame):
    sign_bit = -(2**63)
    rows = [("d", 1, mask) for mask in (0, 1, sign_bit, sign_bit + 1, None)] + [
        ("d", 2, 1)
    ]
    events_df = frame("dataset string, runnum int, triggerbits bigint", rows)
    menu_rows = [(1, "a", 0), (1, "b", 63), (2, "b", 0)]
    menu_df = frame("runnum int, trigger_name string, bit_index int", menu_rows)
    assert_rows(
        trigger_counts(events_df, menu_df), [("d", "a", 4, 2, 1), ("d", "b", 5, 3, 2)]
    )


def test_single_unfolding_iteration(frame):
    # A quarter of each true bin migrates to the other bin. All eight recorded events are in bin 0.
    counts = {(0, 0): 3, (1, 0): 1, (0, 1): 1, (1, 1): 3, (0, None): 8}
    df = frame(
        "measured int, true int", [row for row, n in counts.items() for _ in range(n)]
    )
    unfolded_df = unfold(df, df["measured"], df["true"], bins=2, iterations=1)
    assert_rows(unfolded_df, [(0, 4, 6.0), (1, 4, 2.0)])


def test_reweighting_and_raking(frame):
    simulated = [("sim", x, y) for x in (0, 1) for y in (0, 1)]
    recorded = [("data", 0, 0), ("data", 0, 1), ("data", 0, 1), ("data", 1, 1)]
    df = frame("dataset string, x int, y int", simulated + recorded)
    x = col("x")
    y = col("y")
    is_data = col("dataset") == "data"
    assert_rows(
        compute_reweighting_factors(df, x, is_data),
        [("sim", 0, 2, 0.5, 0.75, 1.5), ("sim", 1, 2, 0.5, 0.25, 0.5)],
    )
    assert_rows(
        rake_weights(df, {"x": x, "y": y}, is_data, 1),
        [(0, 0, 1, 0.75), (0, 1, 1, 2.25), (1, 0, 1, 0.25), (1, 1, 1, 0.75)],
    )


def test_audits_single_manifest(frame):
    body = json.dumps(
        {"set": {"a": ["full", "full", "empty", "unknown"], "b": ["full"]}}
    )
    audit_df = audit_manifests(
        frame("manifest_id bigint, body string", [(1, body)]),
        frame(
            "file_id int, path string, declared_entries int",
            [(1, "full", 3), (2, "empty", 0)],
        ),
        frame("file_id int", [(1,), (1,)]),
    )
    assert_rows(
        audit_df, [("set", "a", 4, 2, 1, 1, 1, 1, 2), ("set", "b", 1, 1, 0, 1, 0, 1, 2)]
    )


def test_long_format_store_inventory_and_version_diff(frame):
    vectors = [[9.0], [1.0, 2.0], [1.0, 2.5, 0.0]]
    versions = [make_long_record(n, 0, "x", vector) for n, vector in enumerate(vectors)]
    df = frame(
        LONG_RECORDS_SCHEMA,
        [*versions, *(make_long_record(5, 1, n, [1]) for n in "xy")],
    )
    assert_rows(
        store_inventory(df),
        [("d", "x", 4, 2, 0, 4, "float64,int64"), ("d", "y", 1, 1, 1, 1, "int64")],
    )
    assert_rows(diff_column_versions(df), [("d", 0, "x", 2, 1, 1, 1, 1, 0.5)])


def test_column_profile_and_profile_histogram(frame):
    values = [1.0, 3.0, None, math.nan, math.inf, -math.inf]
    df = frame("dataset string, x double", [("d", value) for value in values])
    assert_rows(
        profile_columns(df, ["x"]), [("d", "x", 1, 1, 2, 2, 1.0, 3.0, 2.0, 1.0)]
    )
    profile_df = fill_profile(df.filter("x in (1, 3)"), {}, "x", col("x"))
    assert_rows(profile_df, [("d", 2, 2.0, math.sqrt(2), 2.5)])
