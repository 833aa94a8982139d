"""Run each job on three micro-batches, injecting one crash before a commit and one after."""

import math
import operator
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from eventloom import cli
from eventloom.jobs.derive import Derivation
from eventloom.operators.histograms import fill_histogram
from eventloom.runtime import create_local_dataframe
from eventloom.schema import LONG_RECORDS_SCHEMA, PARTIAL_RESULTS_SCHEMA
from eventloom.sources.event_store import EventStore
from eventloom.sources.ledger import Ledger
from eventloom.streaming import base
from eventloom.streaming.chunks import ChunkAssembly, LiveDerivation, RunningTotals
from eventloom.streaming.events import ContinuousIngest, HourlyMonitor, LiveHistogram
from tests.builders import SAMPLE_FRAGMENTS_SCHEMA, fragment, make_long_record
from tests.comparison import assert_rows
from tests.examples import AXIS, Spectrum


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a helper that runs batches with injected crashes and collects output after each."""

    def run(job, schema, *batches):
        original_commit, outputs = job.ledger.commit, []

        def crash_before(*args):
            raise OSError("simulated crash")

        def crash_after(*args):
            original_commit(*args)
            raise OSError("simulated crash")

        def catch_up():
            job.catch_up(
                base.read_file_stream(spark, str(tmp_path / "inbox"), schema, 100)
            )

        for batch_id, (rows, crash) in enumerate(
            zip(batches, (None, crash_after, crash_before))
        ):
            create_local_dataframe(spark, rows, schema).write.parquet(
                str(tmp_path / "inbox" / str(batch_id))
            )
            if crash:
                with monkeypatch.context() as patch:
                    patch.setattr(job.ledger, "commit", crash)
                    with pytest.raises(
                        StreamingQueryException, match="simulated crash"
                    ):
                        catch_up()
            catch_up()
            outputs.append(job.read().collect())
        return outputs

    return run


def test_ingest_writes_each_event_exactly_once_with_new_key(spark, tmp_path, feed):
    job = ContinuousIngest(EventStore(spark, tmp_path / "out"), chunk_size=2)
    first = [("a", 9, entry, [1]) for entry in range(3)]
    schema = "dataset string, file_id int, entry int, jagged array<int>"
    *_, stored = feed(
        job, schema, first, [("a", 1, 0, []), ("b", 2, 0, [])], [("a", 1, 1, None)]
    )
    assert_rows(
        stored,
        [
            ("a", 0, 0, 9, 0),
            ("a", 0, 1, 9, 1),
            ("a", 1, 0, 9, 2),
            ("a", 2, 0, 1, 0),
            ("a", 3, 0, 1, 1),
            ("b", 0, 0, 2, 0),
        ],
    )


def test_histogram_accumulates_across_batches(spark, tmp_path, feed):
    job = LiveHistogram(
        spark,
        tmp_path / "out",
        lambda events: fill_histogram(events, {"bin": AXIS.index("x")}),
    )
    outputs = feed(
        job, "dataset string, x double", [("d", 1.0)], [("d", 1.5)], [("d", None)]
    )
    assert [{row.bin: row.n for row in rows} for rows in outputs] == [
        {1: 1},
        {1: 2},
        {1: 2, 4: 1},
    ]


def test_late_and_duplicate_events_update_hourly_window(spark, tmp_path, feed):
    # The March timestamp falls in a daylight saving time gap in the session time zone.
    march = datetime(2024, 3, 10, 2)
    june = datetime(2024, 6, 1)
    late = march.replace(minute=59)
    schema = """
        dataset string, recorded_at timestamp_ntz, runnum int, lumisec int, evtnum int, pfmet float
    """
    *_, hourly_rows = feed(
        HourlyMonitor(spark, tmp_path / "out"),
        schema,
        [("d", march, 1, 1, 1, 10.0), ("d", june, 1, 1, 1, None)],
        [("d", None, 1, 1, 5, 1.0)],
        [
            ("d", late, 1, 1, 1, 20.0),
            ("d", late, 1, 1, 2, math.nan),
            ("d", late, 1, None, 3, 0.0),
        ],
    )
    assert_rows(hourly_rows, [("d", march, 4, 2, 1, 10.0), ("d", june, 1, 1, 1, None)])


def test_chunk_is_processed_when_complete_and_reprocessed_on_update(
    spark, tmp_path, feed
):
    outputs = feed(
        ChunkAssembly(spark, tmp_path / "out", Spectrum()),
        LONG_RECORDS_SCHEMA,
        [make_long_record(5, 0, "w", [2.0, 3.0])],
        [make_long_record(6, 0, "x", [1.0])],
        [make_long_record(7, 0, "x", [1.0, 1.0]), make_long_record(1, 0, "w", [9.0])],
    )
    assert [(row.n_columns, row.status) for (row,) in outputs] == [
        (1, "waiting"),
        (2, "mismatch"),
        (2, "done"),
    ]
    assert_rows(outputs[-1][0].rows, [(1, 2, 5.0, 13.0)])


def test_derived_vector_is_inserted_deleted_and_restored(spark, tmp_path, feed):
    job = LiveDerivation(
        spark, tmp_path / "out", Derivation("total", ["a", "b"], operator.add)
    )
    outputs = feed(
        job,
        SAMPLE_FRAGMENTS_SCHEMA,
        [fragment(5, 0, a=[0.5], b=[1], total=[9])],
        [fragment(6, 0, a=[0.5, 1.5])],
        [fragment(7, 0, b=[1, 2]), fragment(1, 0, a=[7])],
    )
    assert [[row.total for row in rows] for rows in outputs] == [
        [[1.5]],
        [],
        [[1.5, 3.5]],
    ]


def test_retry_retracts_previous_attempt_without_precision_loss(spark, tmp_path, feed):
    def make_attempt(result_id, chunk, cells, status="ok"):
        payload = {"cells": [("h", xbin, 0, sumw, 1.0) for xbin, sumw in cells.items()]}
        return result_id, "d", chunk, status, None, payload

    outputs = feed(
        RunningTotals(spark, tmp_path / "out"),
        PARTIAL_RESULTS_SCHEMA,
        [make_attempt(5, 0, {1: 1e30, 2: 1.0}), make_attempt(6, 1, {1: 0.25})],
        [make_attempt(8, 0, {1: 0.5}), make_attempt(8, 0, {1: 0.5})],
        [
            make_attempt(7, 0, {3: 1.0}),
            make_attempt(9, 0, {3: 1.0}, "failed"),
            make_attempt(6, 1, {1: 0.25}),
        ],
    )
    totals = [{row.xbin: row.sumw for row in rows} for rows in outputs]
    assert totals == [{1: 1e30, 2: 1.0}, {1: 0.75}, {1: 0.75}]


def test_cli_stream_processes_available_data_and_exits(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    inbox = str(tmp_path / "inbox")
    output = str(tmp_path / "out")
    frame(LONG_RECORDS_SCHEMA, [make_long_record(1, 0, "x", [1.0])]).write.parquet(
        inbox
    )
    processor_args = ["--processor", "tests.examples:Spectrum"]
    cli.main(["stream", "--inbox", inbox, "--output", output, *processor_args])
    assert ChunkAssembly(spark, output, Spectrum()).read().first().status == "done"


def test_keyed_table_compaction_preserves_rows(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(base, "MAX_PARTS", 2)
    ledger, expected = Ledger(spark, tmp_path), {}
    table = base.KeyedTable(ledger, "rows", ["k"])
    for changes in [
        dict.fromkeys(range(4), 0),
        {0: None},
        {1: 1},
        {2: None},
        {0: 5, 7: 7},
    ]:
        snapshot = ledger.snapshot()
        changes_df = frame("k int, v int", changes.items())
        snapshot = ledger.commit(
            snapshot, table.upsert(snapshot, changes_df, col("v").isNull())
        )
        expected = {k: v for k, v in (expected | changes).items() if v is not None}
        assert dict(table.read().collect()) == expected
        assert len(snapshot.parts("rows")) <= 2
    assert len(snapshot.parts("rows")) == 1


def run_many_batches(spark, tmp_path, make_job, schema, batches):
    """Process one file per micro-batch and return the job and per-batch state operator metrics."""
    session = spark.newSession()
    inbox = tmp_path / "inbox"
    session.conf.set("spark.sql.shuffle.partitions", "1")
    inbox.mkdir()
    table = create_local_dataframe(
        spark, [row for batch in batches for row in batch], schema
    ).toArrow()
    for batch_id, batch in enumerate(batches):
        pq.write_table(
            table.slice(batch_id * len(batch), len(batch)),
            inbox / f"{batch_id:03}.parquet",
        )
    job = make_job(session, tmp_path / "out")
    query = job.start(base.read_file_stream(session, str(inbox), schema, 1))
    query.awaitTermination()
    assert len(query.recentProgress) == len(batches)
    return job, [progress.stateOperators for progress in query.recentProgress]


def assert_lookups_do_not_grow(metrics):
    lookups = [
        sum(op.customMetrics["rocksdbGetCount"] for op in batch) for batch in metrics
    ]
    assert 0 < max(lookups[-10:]) <= max(lookups[:10])


def test_monitor_looks_up_state_only_for_keys_in_batch(spark, tmp_path):
    schema = """
        dataset string, recorded_at timestamp_ntz, runnum int, lumisec int, evtnum int, pfmet float
    """
    times = [datetime(2024, 3, 1), datetime(2024, 6, 1)]
    batches = [[("d", time, 1, 1, n // 2, 1.0) for time in times] for n in range(48)]
    job, metrics = run_many_batches(spark, tmp_path, HourlyMonitor, schema, batches)
    assert_lookups_do_not_grow(metrics)
    assert sum(map(len, job.ledger.snapshot().tables.values())) <= base.MAX_PARTS
    assert_rows(job.read(), [("d", time, 48, 24, 0, 1.0) for time in times])


def test_running_totals_look_up_state_only_for_chunks_in_batch(spark, tmp_path):
    payload = {"cells": [("h", 1, 0, 0.1, 1.0)]}
    batches = [[(n, "d", n // 2, "ok", None, payload)] for n in range(48)]
    job, metrics = run_many_batches(
        spark, tmp_path, RunningTotals, PARTIAL_RESULTS_SCHEMA, batches
    )
    assert_lookups_do_not_grow(metrics)
    assert sum(map(len, job.ledger.snapshot().tables.values())) == 1
    assert_rows(job.read(), [("d", "h", 1, 0, 2.4, 24.0)])


def test_continuous_ingest_compacts_small_parts(spark, tmp_path, monkeypatch):
    def make_job(session, output):
        return ContinuousIngest(EventStore(session, output))

    monkeypatch.setattr("eventloom.sources.ledger.MERGE_WIDTH", 3)
    schema = "dataset string, file_id int, entry int"
    batches = [[("d", n, 0)] for n in range(12)]
    job, _ = run_many_batches(spark, tmp_path, make_job, schema, batches)
    assert len(job.ledger.snapshot().parts("events")) <= 4
    for name in ("chunkindex", "file_id"):
        assert_rows(job.read().select(name), [(n,) for n in range(12)])
