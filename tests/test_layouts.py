"""Tests for conversions between event rows, chunk DataFrames, long records and fragments."""

import math
import struct

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from eventloom.errors import SchemaError
from eventloom.operators import chunks, fragments, records
from eventloom.operators.record_checks import check_chunk_sizes
from eventloom.operators.record_rewrites import rechunk_records, skim_records
from eventloom.plans.long_store import decode_vectors
from eventloom.runtime import create_local_dataframe
from eventloom.schema import LONG_RECORDS_SCHEMA
from tests.builders import SAMPLE_FRAGMENTS_SCHEMA, fragment, make_long_record
from tests.comparison import assert_rows

TYPES = {"x": "double", "bits": "bigint", "flag": "boolean"}
EVENT_STRATEGY = st.tuples(
    st.none() | st.floats(),
    st.sampled_from([None, 0, 2**53 + 1, -(2**63)]),
    st.none() | st.booleans(),
)
MISALIGNED_RECORDS = [
    make_long_record(1, 4, "a", [1.0, 2.0]),
    make_long_record(2, 4, "b", [1]),
]
LENGTH_MISMATCH_MESSAGE = "length mismatch in dataset 'd', chunk 4, column 'b'"


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(EVENT_STRATEGY, max_size=12), st.integers(1, 5))
def test_events_round_trip_through_all_layouts(spark, values, chunk_size):
    rows = [
        ("007", *divmod(index, chunk_size), *event)
        for index, event in enumerate(values)
    ]
    schema = (
        "dataset string, chunkindex int, pos int, x double, bits bigint, flag boolean"
    )
    packed_df = chunks.pack_chunks(
        create_local_dataframe(spark, rows[::-1], schema), TYPES
    )
    long_df = chunks.unpivot_columns(packed_df).withColumn("record_id", lit(1))
    pivoted_df = records.pivot_columns(long_df, TYPES)
    fragments_df = fragments.to_fragments(pivoted_df, lit(1).alias("fragment_id"))
    assert_rows(chunks.expand_chunks(fragments.merge_fragments(fragments_df)), rows)


@pytest.mark.parametrize("one_aggregate", [0, 8])
def test_keeps_latest_record_with_any_aggregation_strategy(
    frame, monkeypatch, any_join_strategy, one_aggregate
):
    monkeypatch.setattr(records, "MAX_COLUMNS_IN_ONE_AGGREGATE", one_aggregate)
    versions = [
        make_long_record(n, 0, "a", [float(n)] * (1 if n == 60 else 3))
        for n in range(10, 61)
    ]
    other_records = [
        make_long_record(70, 0, "A", [9.0]),
        make_long_record(71, 1, "b", [2**53 + 1]),
        *MISALIGNED_RECORDS,
    ]
    records_df = frame(LONG_RECORDS_SCHEMA, versions + other_records)
    events_df, rejected_df, duplicates_df = records.records_to_events(
        records_df, {"a": "double", "b": "bigint"}
    )
    assert_rows(events_df, [("d", 0, 0, 60.0, None), ("d", 1, 0, None, 2**53 + 1)])
    assert_rows(rejected_df, [("d", 4, "b", "length mismatch")])
    assert_rows(duplicates_df, [("d", 0, "a", 51, 60)])


@pytest.mark.parametrize(
    "strictly",
    [
        lambda df: check_chunk_sizes(df, strict=True),
        lambda df: records.records_to_events(df, {"a": "double", "b": "int"}, True)[0],
        lambda df: skim_records(df, "a", lambda a: a > 0, strict=True).accepted,
        lambda df: rechunk_records(df, 2, strict=True).accepted,
    ],
    ids=["check", "pivot", "skim", "rechunk"],
)
def test_strict_mode_raises_with_chunk_and_column_even_on_count(frame, strictly):
    with pytest.raises(PySparkException, match=LENGTH_MISMATCH_MESSAGE):
        strictly(frame(LONG_RECORDS_SCHEMA, MISALIGNED_RECORDS)).count()


def test_strict_mode_rejects_duplicates_and_accepts_valid_records(frame):
    first = make_long_record(1, 0, "a", [1])
    second = make_long_record(2, 0, "a", [1])

    def count_events(*rows):
        records_df = frame(LONG_RECORDS_SCHEMA, rows)
        return records.records_to_events(records_df, {"a": "int"}, strict=True)[
            0
        ].count()

    assert count_events(first) == 1
    with pytest.raises(
        PySparkException, match="repeated record .* chunk 0, column 'a'"
    ):
        count_events(first, second)


def test_expand_chunks_raises_on_length_mismatch_instead_of_padding(frame):
    merged_df = fragments.merge_fragments(
        frame(SAMPLE_FRAGMENTS_SCHEMA, [fragment(1, 4, a=[1, 2], b=[1])])
    )
    with pytest.raises(PySparkException, match=LENGTH_MISMATCH_MESSAGE):
        chunks.expand_chunks(merged_df).count()


def test_newer_fragment_overwrites_only_its_own_columns(frame):
    rows = [
        fragment(3, 0, a=[5, 6]),
        fragment(1, 0, a=[1, 2]),
        fragment(2, 0, b=[10, 20]),
    ]
    events_df = chunks.expand_chunks(
        fragments.merge_fragments(frame(SAMPLE_FRAGMENTS_SCHEMA, rows))
    )
    assert_rows(events_df, [("d", 0, 0, 5.0, 10, None), ("d", 0, 1, 6.0, 20, None)])


def test_preview_limit_counts_events_not_chunks(frame):
    empty_fragments = [fragment(n, n, a=[]) for n in range(5)]
    rows = [
        *empty_fragments,
        fragment(5, 5, a=[1], b=[]),
        fragment(6, 7, a=[3, 4]),
        fragment(7, 6, a=[2]),
    ]
    preview_df = chunks.preview_chunks(
        fragments.merge_fragments(frame(SAMPLE_FRAGMENTS_SCHEMA, rows)), 2
    )
    assert [row.a for row in preview_df.collect()] == [2.0, 3.0]


def test_pivot_rejects_column_names_that_collide_with_keys(frame):
    with pytest.raises(SchemaError, match="dataset"):
        records.pivot_columns(frame(LONG_RECORDS_SCHEMA, []), {"dataset": "int"})


def test_rechunk_preserves_integer_precision_and_fills_gaps_with_nulls(
    frame, any_join_strategy
):
    large_int = 2**53 + 1
    rows = [
        make_long_record(1, 0, "bits", [large_int, 2, 3]),
        make_long_record(2, 5, "bits", [4.5]),
        make_long_record(3, 9, "x", [7.0]),
    ]
    rechunked_df = rechunk_records(frame(LONG_RECORDS_SCHEMA, rows), 2).accepted
    assert_rows(
        rechunked_df.select("chunkindex", "column_name", "data.*"),
        [
            (0, "bits", 2, "int64", [large_int, 2], None),
            (1, "bits", 2, "float64", None, [3.0, 4.5]),
            (2, "bits", 1, "float64", None, [None]),
            (0, "x", 2, "float64", None, [None, None]),
            (1, "x", 2, "float64", None, [None, None]),
            (2, "x", 1, "float64", None, [7.0]),
        ],
    )


def test_skim_applies_same_mask_to_all_vectors(frame, any_join_strategy):
    rows = [
        make_long_record(1, 0, "pt", [9.0, 1.0, 8.0]),
        make_long_record(2, 0, "bits", [2**53 + 1, 2, 3]),
        make_long_record(3, 1, "pt", [1.0]),
        make_long_record(4, 2, "bits", [1]),
    ]
    skimmed_df, rejected_df = skim_records(
        frame(LONG_RECORDS_SCHEMA, rows), "pt", lambda pt: pt > 5
    )
    expected = [
        make_long_record(1, 0, "pt", [9.0, 8.0]),
        make_long_record(2, 0, "bits", [2**53 + 1, 3]),
    ]
    assert_rows(skimmed_df, [row[:-1] for row in expected])
    assert_rows(rejected_df, [("d", 2, "pt", "missing column")])


@pytest.mark.parametrize("tables", ["standard_tables", "awkward_tables"])
def test_decoded_vectors_match_struct_unpack(spark, request, tables):
    formats = {"bool": "?", "float32": "f", "float64": "d"}
    for bits, code in zip((8, 16, 32, 64), "bhiq"):
        formats |= {f"int{bits}": code, f"uint{bits}": code.upper()}

    data_dir = request.getfixturevalue(tables)
    expected = []
    for blob in pq.read_table(f"{data_dir}/vector_blobs.parquet").to_pylist():
        code = formats.get(blob["dtype"])
        if code and len(blob["data"]) == blob["size"] * struct.calcsize(f"<{code}"):
            for pos, (value,) in enumerate(
                struct.iter_unpack(f"<{code}", blob["data"])
            ):
                value_fields = (
                    (None, value)
                    if code in "fd"
                    else ((value + 2**63) % 2**64 - 2**63, None)
                )
                expected.append(
                    (blob["blob_id"], pos, blob["column_name"], *value_fields)
                )
    assert any(value is not None and math.isfinite(value) for *_, value in expected)
    assert_rows(decode_vectors(spark, data_dir), expected)


@pytest.mark.parametrize("width", [8, 9])
def test_length_mismatch_reports_same_column_regardless_of_column_count(frame, width):
    vectors = {"z": [1.0], "m": [1.0, 2.0], "a": [1.0]}
    records_df = frame(
        LONG_RECORDS_SCHEMA, [make_long_record(1, 0, *item) for item in vectors.items()]
    )
    column_types = dict.fromkeys([*vectors, *"bcdefg"][:width], "double")
    rejected_df = chunks.validate_chunks(
        records.pivot_columns(records_df, column_types)
    ).rejected
    assert_rows(rejected_df, [("d", 0, "a", "length mismatch")])
