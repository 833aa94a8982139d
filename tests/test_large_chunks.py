"""Task memory must not grow with the number of chunks, and large chunks must not be copied."""

import numpy as np
import pyarrow as pa
import pytest

from eventloom.functions.batches import split_batches
from eventloom.jobs.analyse import analyse, analyse_resumably
from eventloom.operators import records
from eventloom.operators.chunk_arrays import iter_chunks
from eventloom.operators.chunks import chunk_length, pack_chunks, unpivot_columns
from eventloom.operators.processors import Processor
from eventloom.schema import LONG_RECORDS_SCHEMA, RECORD_KEY
from eventloom.session import SMALL_BATCH_BYTES
from eventloom.sources.results import load_result
from eventloom.sources.vector_stores import LongStore
from tests.builders import make_long_record
from tests.comparison import assert_rows


def test_large_batch_is_converted_to_arrays_in_bounded_slices():
    num_chunks, chunk_size = 1000, 2000
    values = np.arange(num_chunks * chunk_size, dtype=float)
    offsets = pa.array(np.arange(num_chunks + 1) * chunk_size, pa.int32())
    vectors = pa.ListArray.from_arrays(offsets, pa.array(values, mask=values % 7 == 0))
    columns = pa.StructArray.from_arrays([vectors], ["x"])
    keys = {"dataset": ["d"] * num_chunks, "chunkindex": range(num_chunks)}
    batches = split_batches([pa.record_batch({**keys, "columns": columns})])
    chunks = (chunk for batch in batches for chunk in iter_chunks(batch, None))
    for chunk, expected in zip(
        chunks, values.reshape(num_chunks, chunk_size), strict=True
    ):
        assert chunk["x"].base.nbytes <= SMALL_BATCH_BYTES
        np.testing.assert_array_equal(
            chunk["x"], np.where(expected % 7 == 0, np.nan, expected)
        )
        np.testing.assert_array_equal(chunk.is_null("x"), expected % 7 == 0)


def test_long_records_are_concatenated_from_slices(frame, monkeypatch):
    unpivot_inputs = []
    monkeypatch.setattr(
        records,
        "unpivot_columns",
        lambda *args: unpivot_inputs.append(args[0]) or unpivot_columns(*args),
    )
    rows = [
        (dataset, n // 50, n % 50, n / 4 if n % 3 else None, 2**62 + n, None)
        for dataset in "dD"
        for n in sorted(range(73), key=lambda n: -(n // 4))
    ]
    events_df = frame(
        "dataset string, chunkindex int, pos int, x float, big bigint, no int", rows
    )
    columns = ["x", "big", "no"]
    actual_df = records.events_to_records(events_df, columns)
    expected_df = unpivot_columns(pack_chunks(events_df, columns))
    assert actual_df.dtypes == expected_df.dtypes
    assert (
        actual_df.orderBy(*RECORD_KEY).collect()
        == expected_df.orderBy(*RECORD_KEY).collect()
    )
    assert unpivot_inputs[0].filter(chunk_length() > 4).isEmpty()


@pytest.mark.parametrize("job", [analyse, analyse_resumably])
def test_processor_receives_complete_large_chunks_without_single_row_packing(
    spark, frame, tmp_path, monkeypatch, job
):
    class EchoProcessor(Processor):
        columns = {"b": "int", "a": "double"}
        required = ("a",)
        schema = "seen string, n bigint"
        keys = ("dataset", "seen")

        def process(self, chunk):
            received = {name: values.tolist() for name, values in chunk.columns.items()}
            return {"seen": [str(received)], "n": [chunk.is_null("a").sum()]}

    store = LongStore(spark, str(tmp_path / "store"))
    rows = [
        make_long_record(1, 0, "a", [9.0]),
        make_long_record(2, 0, "a", [1.0, None]),
        make_long_record(3, 0, "b", [None, 4]),
        make_long_record(4, 0, "a", [5.0], dataset="D"),
        make_long_record(5, 1, "b", [6]),
        make_long_record(6, 2, "a", [7.0, 8.0]),
        make_long_record(7, 2, "b", [9]),
        make_long_record(8, 0, "other", [1]),
    ]
    store.replace(frame(LONG_RECORDS_SCHEMA, rows))
    monkeypatch.setattr("eventloom.jobs.analyse.MAX_VALUES_PER_ROW", 3)
    monkeypatch.delattr(LongStore, "chunks")

    output = str(tmp_path / "output")
    expected = [("d", "{'b': [None, 4], 'a': [1.0, nan]}", 1), ("D", "{'a': [5.0]}", 0)]
    assert_rows(job(store, EchoProcessor(), output), expected)
    assert_rows(
        load_result(spark, output, "rejected_chunks"),
        [("d", 1, "a", "missing column"), ("d", 2, "b", "length mismatch")],
    )
    with pytest.raises(
        Exception, match="(missing column|length mismatch) in dataset 'd'"
    ):
        job(store, EchoProcessor(), str(tmp_path / "strict"), strict=True)
