"""Tests for streaming exact deduplication of documents across batches."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from eventloom.llm.exact_dedup import StreamingDedup, read_documents, sha256
from tests.comparison import assert_rows
from tests.llm.texts import generate_text

LONG_TEXT = generate_text(0, 200_000)
BATCHES = [
    [
        (10, "a b"),
        (11, "ab"),
        (12, "xy"),
        (13, None),
        (14, LONG_TEXT),
        (15, "a\xa0b"),
        (16, "pq"),
    ],
    [
        (3, "a\tb"),
        (4, " x\x0by\r\n"),
        (5, ""),
        (6, LONG_TEXT),
        (6, LONG_TEXT),
        (None, "pq"),
        (7, "zz"),
    ],
]
# Columns: ID, retained ID, duplicate group size, whether the row is kept, group's first-seen ID.
EXPECTED_ROWS = [
    (10, 3, 3, False, 10),
    (11, 3, 3, False, 10),
    (3, 3, 3, True, 10),
    (12, 4, 2, False, 12),
    (4, 4, 2, True, 12),
    (13, 5, 2, False, 13),
    (5, 5, 2, True, 13),
    (14, 6, 3, False, 14),
    (6, 6, 3, True, 14),
    (6, 6, 3, False, 14),
    (15, 15, 1, True, 15),
    (16, 16, 2, True, 16),
    (None, 16, 2, False, 16),
    (7, 7, 1, True, 7),
]


def deliver(input_dir, name, rows):
    input_dir.mkdir(exist_ok=True)
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "digest": pa.string()}
    )
    records = [
        {"doc_id": doc_id, "text": text, "digest": "own"} for doc_id, text in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), input_dir / f"{name}.parquet")


def by_length(content):
    return length(content).cast("string")


@pytest.mark.parametrize("digest", [sha256, by_length], ids=["sound", "colliding"])
def test_deduplicates_across_restarts_and_hash_collisions(
    spark, tmp_path, monkeypatch, digest
):
    if digest is by_length:
        monkeypatch.setattr("eventloom.runtime.MAX_BROADCAST_BYTES", -1)
    input_dir = tmp_path / "in box 100%"
    for batch_id, rows in enumerate(BATCHES):
        deliver(input_dir, batch_id, rows)
        job = StreamingDedup(spark, str(tmp_path / "state"), digest)
        job.catch_up(read_documents(spark, str(input_dir)))
    job.catch_up(read_documents(spark, str(input_dir)))
    assert_rows(job.read().drop("digest"), EXPECTED_ROWS)


def test_rocksdb_state_store_has_one_row_per_digest(spark, tmp_path):
    deliver(tmp_path / "inbox", "only", [(n, f"text {n % 3}") for n in range(30)])
    job = StreamingDedup(spark, str(tmp_path / "state"))
    query = job.start(read_documents(spark, str(tmp_path / "inbox" / "only.parquet")))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 3 and "rocksdbSstFileSize" in state.customMetrics
    assert "watermark" not in query.lastProgress.eventTime


@pytest.mark.parametrize("has_file", [True, False])
def test_empty_input_returns_no_rows(spark, tmp_path, has_file):
    (tmp_path / "inbox").mkdir()
    if has_file:
        deliver(tmp_path / "inbox", "empty", [])
    job = StreamingDedup(spark, str(tmp_path / "state"))
    job.catch_up(read_documents(spark, str(tmp_path / "inbox")))
    assert job.read().isEmpty()
