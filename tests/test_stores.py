"""Tests that store commits are atomic and data files are immutable."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from eventloom.errors import SchemaError, StoreError
from eventloom.jobs.derive import (
    ChunkDerivation,
    Derivation,
    derive_events,
    derive_fragments,
    derive_new_events,
    refresh_fragments,
    view_events,
)
from eventloom.jobs.ingest import ingest_new_files
from eventloom.jobs.skim import SkimStore
from eventloom.operators.chunks import expand_chunks
from eventloom.sources.event_store import EventStore
from eventloom.sources.ledger import Ledger
from eventloom.sources.results import load_result, save_results
from eventloom.sources.vector_stores import FragmentStore
from tests.builders import SAMPLE_FRAGMENTS_SCHEMA, get_parquet_mtimes, fragment
from tests.comparison import assert_rows

EVENTS_SCHEMA = "dataset string, chunkindex int, pos int, a float, b int"
ROWS = [("007", 0, 0, 0.5, 1), ("007", 0, 1, 1.5, None), ("sig", 0, 0, 2.0, 2)]
TOTAL = Derivation("total", ["a", "b"], lambda a, b: a.cast("double") + b)
VIEW_SCHEMA = "a float, b int, total double"


@pytest.fixture
def store(spark, frame, tmp_path):
    store = EventStore(spark, tmp_path)
    assert store.replace(frame(EVENTS_SCHEMA, ROWS)) == 3
    return store


@pytest.fixture
def fragment_store(spark, frame, tmp_path):
    rows = [
        fragment(1, 0, datetime(2024, 1, 1), a=[0.5, 1.5], total=[9, 9]),
        fragment(2, 0, datetime(2024, 2, 1), b=[1, 2]),
        fragment(3, 1, a=[1], b=[1, 2]),
        fragment(4, 2, a=[1], b=[1], total=[7]),
    ]
    store = FragmentStore(spark, tmp_path)
    store.replace(frame(SAMPLE_FRAGMENTS_SCHEMA, rows))
    return store


def test_save_results_overwrites_only_matching_name(spark, tmp_path):
    save_results(tmp_path, {"a/../b": spark.range(1), "other": spark.range(2)})
    save_results(tmp_path, {"a/../b": spark.range(3)})
    assert [
        load_result(spark, tmp_path, name).count() for name in ("a/../b", "other")
    ] == [3, 2]
    assert len(Ledger(spark, tmp_path).unlisted_folders()) == 1
    with pytest.raises(StoreError, match="absent"):
        load_result(spark, tmp_path, "absent")


def test_commit_rejects_stale_snapshot(spark, tmp_path):
    ledger = Ledger(spark, tmp_path)
    base_snapshot = ledger.snapshot()
    ledger.commit(base_snapshot, {}, {"writer": "first"})
    with pytest.raises(StoreError, match="another writer"):
        ledger.commit(base_snapshot, {}, {"writer": "second"})
    assert ledger.snapshot().notes == {"writer": "first"}


def test_scan_ignores_failed_and_uncommitted_writes(store, frame):
    events = frame(
        EVENTS_SCHEMA, [("new", 0, pos, 0.0, pos) for pos in range(20)]
    ).repartition(4)
    store.write_part(events)
    with pytest.raises(PySparkException):
        store.replace(events.withColumn("a", 1 / (col("b") - 19)))
    with pytest.raises(StoreError, match="wrote 1 events"):
        store.replace(frame(EVENTS_SCHEMA, [(None, 0, 0, 0.0, 0)]))
    assert_rows(store.scan(), ROWS)


def test_existing_scan_keeps_its_snapshot_after_replace(store):
    snapshot_df = store.scan()
    store.replace(snapshot_df.filter("dataset = 'sig'"))
    assert_rows(snapshot_df, ROWS)
    assert_rows(store.scan(), ROWS[2:])


def test_scan_prunes_files_by_dataset(store):
    scan = store.scan(["b"], ["007", "SIG", "unknown"])
    assert_rows(scan, [("007", 0, 0, 1), ("007", 0, 1, None)])
    assert not set(scan.inputFiles()) & set(store.scan(datasets=["sig"]).inputFiles())
    assert store.scan(datasets=[]).columns == store.scan().columns
    with pytest.raises(SchemaError, match="unknown columns: B"):
        store.scan(["B"])


def test_scan_reads_latest_column_version_per_dataset(spark, store, tmp_path):
    before = get_parquet_mtimes(tmp_path)
    assert derive_events(store, TOTAL) == 1
    assert (
        derive_events(store, Derivation("total", ["total"], lambda t: -t), ["sig"]) == 2
    )
    assert derive_events(store, Derivation("b", ["b"], lambda b: b * 10), ["sig"]) == 3
    assert_rows(
        store.scan(["b", "total"], with_versions=True).drop("chunkindex", "pos"),
        [
            ("007", 1, 1.5, None, 1),
            ("007", None, None, None, 1),
            ("sig", 20, -4.0, 3, 2),
        ],
    )
    after = get_parquet_mtimes(tmp_path)
    assert before.items() <= after.items()
    added = spark.read.option("mergeSchema", True).parquet(
        *map(str, after.keys() - before.keys())
    )
    assert set(added.columns) == {"dataset", "chunkindex", "pos", "total", "b"}


@pytest.mark.parametrize("positions", [[0], [0, 0], [0, 2], [0, 1, 1]])
def test_append_columns_rejects_mismatched_event_keys(store, frame, positions):
    with pytest.raises(StoreError, match="do not match the stored events of '007'"):
        store.append_columns(
            frame(EVENTS_SCHEMA, [("007", 0, pos, 1.0, 1) for pos in positions])
        )


def test_upsert_replaces_whole_dataset_and_leaves_others_unchanged(store, frame):
    derive_events(store, TOTAL)
    files_before = store.scan(datasets=["sig"]).inputFiles()
    store.upsert(frame(EVENTS_SCHEMA, [("007", 0, 0, 8.0, 8)]))
    assert_rows(store.scan(), [("007", 0, 0, 8.0, 8, None), ("sig", 0, 0, 2.0, 2, 4.0)])
    assert sorted(store.scan(datasets=["sig"]).inputFiles()) == sorted(files_before)


def test_chunk_indexes_are_not_reused(store, frame):
    with pytest.raises(StoreError, match="already has a chunk 0"):
        store.extend(frame(EVENTS_SCHEMA, [("sig", 0, 1, 0.0, 0)]))
    store.extend(frame(EVENTS_SCHEMA, [("sig", 1, 0, 0.0, 0)]).drop("b"))
    assert store.next_chunks() == {"007": 1, "sig": 2}
    assert_rows(store.scan(), [*ROWS, ("sig", 1, 0, 0.0, None)])


@pytest.mark.parametrize("load", [[("d", 1, 1)], [("d", 2, 0), ("d", 2, 0)]])
def test_extend_rejects_duplicate_event_keys(spark, frame, tmp_path, load):
    schema = "dataset string, file_id int, entry int"
    store = EventStore(spark, tmp_path)
    store.extend(frame(schema, [("d", 1, 0), ("d", 1, 1)]))
    with pytest.raises(StoreError, match="twice"):
        store.extend(frame(schema, load))
    assert store.scan().count() == 2


def test_incremental_derivation_processes_only_new_events(store, frame, caplog):
    assert derive_new_events(store, TOTAL) == 1
    old_files = set(store.scan(["a"]).inputFiles())
    store.extend(frame(EVENTS_SCHEMA, [("sig", 1, 0, 1.0, 5), ("new", 0, 0, 1.0, 6)]))
    assert store.scan(["total"]).filter("total is null").count() == 3
    assert "2 events have no appended total" in caplog.text
    assert not old_files & set(
        store.scan(["a"], backlog=store.backlog(["total"])).inputFiles()
    )

    assert [derive_new_events(store, TOTAL) for _ in range(2)] == [2, None]
    actual = store.scan(["total"], with_versions=True).select("total", "total_version")
    assert_rows(actual, [(1.5, 1), (None, 1), (4.0, 1), (6.0, 2), (7.0, 2)])
    derive_events(store, TOTAL, ["sig"])
    actual = store.scan(["total"], with_versions=True).select("total", "total_version")
    assert_rows(actual, [(1.5, 1), (None, 1), (4.0, 3), (6.0, 3), (7.0, 2)])


def test_store_rejects_invalid_operations(spark, store, frame, tmp_path):
    unchunked = frame("dataset string, file_id int, entry int", [("sig", 1, 1)])
    with pytest.raises(SchemaError, match="keyed by"):
        store.upsert(unchunked)
    with pytest.raises(StoreError, match="no record of the files"):
        ingest_new_files(unchunked, store)
    with pytest.raises(SchemaError, match="events need a dataset"):
        store.replace(unchunked.drop("entry"))
    with pytest.raises(StoreError, match="no event store"):
        EventStore(spark, tmp_path / "elsewhere").scan()
    assert_rows(store.scan(), ROWS)


def test_numpy_columns_are_appended_and_merged_by_compaction(store):
    derive_events(
        store, ChunkDerivation("sum double", ["a"], lambda c: {"sum": c["a"].cumsum()})
    )
    expected = [(*row, total) for row, total in zip(ROWS, [0.5, 2.0, 2.0])]
    assert_rows(store.scan(), expected)
    store.compact()
    assert_rows(store.scan(), expected)
    assert len(store.scan().inputFiles()) == 2


def test_rerun_replaces_existing_skims(spark, frame, tmp_path):
    events = frame(EVENTS_SCHEMA, ROWS).toDF("dataset", "file_id", "entry", "a", "b")
    skims, a = SkimStore(spark, tmp_path), col("a")
    skims.replace(events, {"high": a > 0, "old": a > 0}, ["a"], a)
    skims.replace(events, {"high": a > 1.75, "1": a > 1, "none": a > 9}, ["a"], a)
    assert [skims.read(name).count() for name in ("high", "1", "none", "old")] == [
        1,
        2,
        0,
        0,
    ]
    assert_rows(skims.read("1", ["007"]), [(0, 1, "007", 1.5, "1")])
    assert_rows(skims.totals(), [("007", 2, 2.0), ("sig", 1, 2.0)])


def test_repeated_derivation_preserves_view_and_existing_files(
    fragment_store, tmp_path
):
    before = get_parquet_mtimes(tmp_path)
    first_ids = [
        row.fragment_id for row in derive_fragments(fragment_store, TOTAL).collect()
    ]
    second_ids = [
        row.fragment_id for row in derive_fragments(fragment_store, TOTAL).collect()
    ]
    assert 4 < min(first_ids) < max(first_ids) < min(second_ids) < max(second_ids)
    events, rejected = view_events(fragment_store, VIEW_SCHEMA)
    expected = [
        ("d", 0, 0, 0.5, 1, 1.5),
        ("d", 0, 1, 1.5, 2, 3.5),
        ("d", 2, 0, 1.0, 1, 2.0),
    ]
    assert_rows(events, expected)
    for report in (rejected, fragment_store.ledger.read("rejected_chunks")):
        assert_rows(report, [("d", 1, "a", "length mismatch")])
    assert before.items() <= get_parquet_mtimes(tmp_path).items()


def test_strict_derivation_appends_nothing_on_invalid_chunk(fragment_store):
    with pytest.raises(PySparkException, match="dataset 'd', chunk 1, column 'a'"):
        derive_fragments(fragment_store, TOTAL, strict=True)
    assert fragment_store.records().count() == 4


def test_refresh_is_idempotent(fragment_store):
    def run_refresh(derivation):
        rows = sorted(refresh_fragments(fragment_store, derivation).collect())
        return [row.action for row in rows]

    assert run_refresh(TOTAL) == ["refreshed", "blocked", "kept"]
    assert run_refresh(TOTAL) == ["kept", "blocked", "kept"]
    assert fragment_store.records().count() == 5
    assert run_refresh(Derivation("twice", ["a"], lambda a: a * 2)) == ["created"] * 3


def test_compaction_preserves_event_view(fragment_store):
    derive_fragments(fragment_store, TOTAL)
    before = view_events(fragment_store, VIEW_SCHEMA).accepted.collect()
    for _ in range(2):
        assert fragment_store.compact().count() == 3
        assert_rows(view_events(fragment_store, VIEW_SCHEMA).accepted, before)


@pytest.mark.parametrize("compactions", [1, 2])
def test_compaction_preserves_staleness_and_rejects_earlier_as_of(
    fragment_store, compactions
):
    for _ in range(compactions):
        fragment_store.compact()
    actions = [
        row.action for row in sorted(refresh_fragments(fragment_store, TOTAL).collect())
    ]
    assert actions == ["refreshed", "blocked", "kept"]
    with pytest.raises(StoreError, match="no history"):
        fragment_store.chunks(["a"], as_of=datetime(2024, 5, 1))
    assert (
        fragment_store.chunks(["a", "total"], as_of=datetime(9999, 1, 1)).count() == 3
    )


def test_derivation_reads_inputs_once(fragment_store, count_reads):
    reads = count_reads(FragmentStore)
    derive_fragments(fragment_store, TOTAL)
    assert reads.value == 3


def test_as_of_timestamp_is_exclusive(fragment_store):
    chunks = fragment_store.chunks(["a", "b"], as_of=datetime(2024, 2, 1))
    assert_rows(expand_chunks(chunks), [("d", 0, 0, 0.5, None), ("d", 0, 1, 1.5, None)])


def test_plain_parquet_table_is_read_only_and_its_copy_is_writable(
    spark, frame, tmp_path
):
    frame(SAMPLE_FRAGMENTS_SCHEMA, [fragment(1, 0, a=[1], b=[1])]).write.parquet(
        str(tmp_path / "table")
    )
    table = FragmentStore(spark, tmp_path / "table")
    with pytest.raises(StoreError, match="copy_to"):
        derive_fragments(table, TOTAL)
    copy = table.copy_to(tmp_path / "copy")
    derive_fragments(copy, TOTAL)
    assert (table.records().count(), copy.records().count()) == (1, 2)
