import math

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from eventloom.functions.axes import Axis, RegularAxis, clamped_bin_index
from eventloom.functions.kinematics import delta_phi
from eventloom.functions.values import event_weight, finite_or_null, ratio
from eventloom.functions.vectors import checksum, extract_typed_vector
from eventloom.runtime import create_local_dataframe
from tests.comparison import assert_rows

NAN, INF = math.nan, math.inf


def evaluate(spark, expression, values, dtype="double"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"x {dtype}"
    ).select(expression)
    return [row[0] for row in df.collect()]


@pytest.mark.parametrize("axis", [RegularAxis(2, 0, 4), Axis([0, 2, 4])])
def test_bin_index_handles_edges_overflow_and_invalid_values(spark, axis):
    values = [-INF, -1e-300, -0.0, 0.0, 2.0, 4.0, INF, NAN, None]
    assert evaluate(spark, axis.index("x"), values) == [0, 0, 1, 1, 2, 3, 3, 4, 4]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.integers(1, 60), st.floats(-1e3, 1e3), st.floats(1e-3, 1e3))
@example(7, 0.0, 61.0)
def test_spark_and_numpy_binning_match_around_edges(spark, num_bins, low, span):
    axis = RegularAxis(num_bins, low, low + span)
    edges = np.array(axis.edges)
    values = np.concatenate(
        [edges, np.nextafter(edges, -INF), np.nextafter(edges, INF)]
    )
    assert evaluate(spark, axis.index("x"), values) == axis.locate(values).tolist()


@pytest.mark.parametrize("edges", [[1], [1, 1], [2, 1], [0, INF]])
def test_axis_requires_strictly_increasing_finite_edges(edges):
    with pytest.raises(ValueError):
        Axis(edges)


def test_clamped_bin_index_handles_extreme_values(spark):
    values = [-1e300, 299.9, 400.0, 1e300, None]
    assert evaluate(spark, clamped_bin_index("x", 100, 5, origin=300), values) == [
        0,
        0,
        1,
        5,
        None,
    ]


def test_invalid_values_become_null_and_weights_default_to_one(spark):
    values = [-2.0, 0.0, NAN, -INF, None]
    assert evaluate(spark, finite_or_null("x"), values) == [-2.0, 0.0, None, None, None]
    assert evaluate(spark, event_weight("x"), values) == [-2.0, 0.0, 1.0, 1.0, 1.0]
    assert evaluate(spark, ratio(lit(1.0), "x"), [-2.0, 0.0, 4.0]) == [None, None, 0.25]


def test_delta_phi_returns_smallest_angular_separation(spark):
    angles = evaluate(spark, delta_phi("x", lit(3.0)), [-3.0, 3.0 + 4 * math.pi, 2.0])
    assert angles == pytest.approx([math.tau - 6, 0.0, 1.0])


def test_checksum_skips_invalid_values_and_preserves_positions(spark):
    vectors = [[-1.0, None, NAN, INF, 2.0], [], None]
    assert evaluate(spark, checksum(col("x")), vectors, "array<double>") == [
        11.0,
        0.0,
        None,
    ]


def test_vector_elements_cast_losslessly_or_become_null(frame):
    df = frame(
        "data struct<ints: array<bigint>, floats: array<double>>",
        [(([2**53 + 1, 7], None),), ((None, [3.0, 2.5, NAN, 2.0**63, -(2.0**63)]),)],
    )
    typed_df = df.select(
        *(extract_typed_vector(col("data"), dtype) for dtype in ("bigint", "int"))
    )
    expected = [
        ([2**53 + 1, 7], [None, 7]),
        ([3, None, None, None, -(2**63)], [3] + [None] * 4),
    ]
    assert_rows(typed_df, expected)
