import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from eventloom.errors import SchemaError
from eventloom.operators import chunking
from eventloom.operators.chunking import ReadOrder, assign_chunks
from tests.comparison import assert_rows

EVENTS_SCHEMA = "dataset string, file_id bigint, entry bigint"


@pytest.fixture(autouse=True)
def tiny_blocks(monkeypatch):
    """Lower the size limits so a few hundred events cover many blocks and spans."""
    monkeypatch.setattr(chunking, "BLOCK_BITS", 2)
    monkeypatch.setattr(chunking, "SPAN_BITS", 5)
    monkeypatch.setattr(chunking, "MIN_EVENTS_PER_UNMOVED_FILE", 10)


def make_events(gapless: bool) -> list[tuple]:
    rng, rows = random.Random(3), []
    for dataset, file_id, size in [
        ("a", 7, 150),
        ("a", -2, 9),
        ("A", 7, 1),
        ("b", 2**40, 33),
    ]:
        entries = range(size) if gapless else rng.sample(range(-40, 400), size)
        rows += [(dataset, file_id, entry) for entry in entries]
    rng.shuffle(rows)
    return rows


def assign_chunks_reference(rows, chunk_size, first_chunks=None):
    event_counts = Counter()
    for row in sorted(rows):
        chunk, pos = divmod(event_counts[row[0]], chunk_size)
        event_counts[row[0]] += 1
        yield *row, chunk + (first_chunks or {}).get(row[0], 0), pos


@pytest.mark.parametrize("gapless", [False, True])
def test_events_are_numbered_in_file_order(frame, any_join_strategy, gapless):
    rows = make_events(gapless)
    first_chunks = {"a": 5, "unused": 1}
    df = assign_chunks(
        frame(EVENTS_SCHEMA, rows), 7, ReadOrder(gapless=gapless), first_chunks
    )
    assert_rows(df, assign_chunks_reference(rows, 7, first_chunks))


@pytest.mark.parametrize("gapless", [False, True])
def test_chunk_range_numbering_matches_global_numbering(
    frame, any_join_strategy, gapless
):
    rows = make_events(gapless)
    order = ReadOrder(gapless=gapless)
    df = frame(EVENTS_SCHEMA, rows)
    chunk_range = chunking.ChunkRange(("a", 9), ("b", 1))
    blocks_df = chunking.filter_blocks_in_range(
        chunking.count_blocks(df, order).frame, chunk_range, 7
    )
    expected = [
        r
        for r in assign_chunks_reference(rows, 7)
        if chunk_range.first <= (r[0], r[3]) <= chunk_range.last
    ]
    assert_rows(
        chunk_range.select(chunking.number_events(df, blocks_df, 7, order)), expected
    )


def test_splits_chunks_into_even_ranges(frame):
    rows = [
        (dataset, chunk_index) for dataset in "abb" for chunk_index in range(0, 60, 10)
    ]
    keys_df = frame("dataset string, chunkindex int", rows)
    chunk_ranges = chunking.split_chunk_ranges(keys_df, 3)
    assert [(chunk_range.first, chunk_range.last) for chunk_range in chunk_ranges] == [
        (("a", 0), ("a", 30)),
        (("a", 40), ("b", 10)),
        (("b", 20), ("b", 50)),
    ]
    (empty_range,) = chunking.split_chunk_ranges(keys_df.limit(0), 3)
    assert empty_range.select(keys_df).isEmpty()


def test_rejects_reserved_column_names_and_invalid_chunk_size(frame):
    df = frame(EVENTS_SCHEMA, [("a", 1, 1)])
    with pytest.raises(SchemaError, match="pos"):
        assign_chunks(df.withColumn("POS", lit(1)))
    with pytest.raises(ValueError):
        assign_chunks(df, 0)
