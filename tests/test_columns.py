import math

import pytest

from eventloom.errors import SchemaError
from eventloom.operators.columns import (
    conform_schema,
    derive_column,
    expand_struct,
    flatten_nested,
    select_flat_columns,
)
from tests.comparison import assert_rows


def test_select_flat_columns_drops_and_reports_nested_columns(frame):
    df = frame(
        "a int, `b.c` array<int>, d map<int,int>, e string, f struct<g: int>", []
    )
    flat_df, skipped_columns = select_flat_columns(df)
    assert (flat_df.columns, skipped_columns) == (["a", "e"], ["b.c", "d", "f"])


def test_flatten_handles_nested_arrays(frame):
    schema = "id int, jets array<struct<pt: int, tracks: array<struct<`q.x`: int>>>>"
    flat_df = flatten_nested(
        frame(schema, [(1, [(5, [(1,), (-1,)]), None]), (2, None)])
    )
    assert flat_df.columns == ["id", "jets_pt", "jets_tracks_q.x"]
    assert_rows(flat_df, [(1, [5, None], [[1, -1], None]), (2, None, None)])


def test_flatten_rejects_column_name_collisions(frame):
    with pytest.raises(SchemaError, match="a_b_c"):
        flatten_nested(frame("a struct<b_c: int>, a_b struct<c: int>", []))


def test_expand_struct_rejects_column_name_collisions(frame):
    with pytest.raises(SchemaError, match="size"):
        expand_struct(frame("Size int, data struct<size: int>", []), "data", ["Size"])


def test_derive_column_rejects_missing_input_columns(frame):
    with pytest.raises(SchemaError, match="unknown columns: b"):
        derive_column(frame("a int", []), "total", ["a", "b"], lambda a, b: a + b)


def test_conform_schema_casts_reorders_and_quarantines(frame):
    rows = [(1, math.nan, 0), (None, 0.1, 0), (2**40, None, 0), (3, None, 0)]
    df = frame("n bigint, x double, extra int", rows)
    valid_df, quarantined_df = conform_schema(df, "x float not null, n int")
    assert [(f.name, f.nullable) for f in valid_df.schema] == [
        ("x", False),
        ("n", True),
    ]
    assert_rows(valid_df, [(math.nan, 1), (0.10000000149011612, None)])
    assert_rows(quarantined_df, [(None, 2**40, ["x", "n"]), (None, 3, ["x"])])
    with pytest.raises(SchemaError, match="absent"):
        conform_schema(df, "absent int")
