"""Tests that appended columns match across chunk and event reads and avoid unnecessary joins."""

import pytest
from pyspark.sql.functions import count

from eventloom.errors import SchemaError
from eventloom.jobs.derive import Derivation, derive_events, derive_new_events
from eventloom.operators.chunks import expand_chunks
from eventloom.sources.event_store import EventStore

EVENTS_SCHEMA = "dataset string, chunkindex bigint, pos int, x double"
DOUBLED = Derivation("y", ["x"], lambda x: 2 * x)
NEGATED = Derivation("x", ["x"], lambda x: (-x).cast("float"))


@pytest.fixture
def store(spark, frame, tmp_path):
    store = EventStore(spark, str(tmp_path))
    rows = [("a", 0, 1, None), ("a", 0, 2, 3.0), ("a", 0, 0, 1.0), ("b", 0, 0, 4.0)]
    store.replace(frame(EVENTS_SCHEMA, rows))
    derive_events(store, DOUBLED)
    return store


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def vectors(chunks_df):
    return {
        (row.dataset, row.chunkindex): tuple(row["columns"])
        for row in chunks_df.collect()
    }


def test_chunks_read_each_vector_from_latest_covering_append(store, frame):
    derive_events(store, NEGATED, ["b"])
    store.extend(frame(EVENTS_SCHEMA, [("a", 1, 0, 5.0), ("a", 1, 1, 6.0)]))
    assert vectors(store.chunks(["y", "x"])) == {
        ("a", 0): ([2.0, None, 6.0], [1.0, None, 3.0]),
        ("a", 1): ([None, None], [5.0, 6.0]),
        ("b", 0): ([8.0], [-4.0]),
    }

    derive_new_events(store, DOUBLED)
    assert vectors(store.chunks({"y": "int"}))["a", 1] == ([10, 12],)
    events_df = store.scan(["y", "x"])
    expanded_df = expand_chunks(store.chunks(["y", "x"]))
    assert sorted(expanded_df.collect()) == sorted(events_df.collect())
    assert expanded_df.dtypes == events_df.dtypes


def test_chunks_with_appended_column_use_one_shuffle_and_no_join(store):
    plan = get_executed_plan(store.chunks(["x", "y"]))
    assert (
        plan.count("Exchange") == 1 and "Join" not in plan and "ObjectHash" not in plan
    )
    with pytest.raises(SchemaError):
        store.chunks(["x", "z"])


def test_complete_append_is_read_without_scanning_base_events(store):
    appended_df = store.scan(["y"], with_versions=True)
    assert get_executed_plan(appended_df).count(
        "FileScan"
    ) == 1 and "Join" not in get_executed_plan(appended_df)
    assert sorted(appended_df.collect()) == [
        ("a", 0, 0, 2.0, 1),
        ("a", 0, 1, None, 1),
        ("a", 0, 2, 6.0, 1),
        ("b", 0, 0, 8.0, 1),
    ]
    derive_events(store, NEGATED)
    assert dict(store.scan(["x"]).dtypes)["x"] == "double"
    assert store.scan(["x"], ["b"]).collect() == [("b", 0, 0, -4.0)]


def test_partial_append_preserves_all_events(store, frame):
    store.extend(frame(EVENTS_SCHEMA, [("a", 1, 0, 5.0), ("c", 0, 0, 6.0)]))
    assert store.scan(["y"]).agg(count("*"), count("y")).first() == (6, 3)
    assert store.scan(["y"], backlog=store.backlog(["y"])).count() == 2
    assert "Join" not in get_executed_plan(store.scan(["y"], ["b"]))
