import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventloom.errors import InputError, SchemaError, StoreError, TooLargeError
from eventloom.jobs.analyse import (
    analyse,
    analyse_chunks,
    analyse_events,
    analyse_resumably,
)
from eventloom.operators import accumulators, processors
from eventloom.operators.chunks import (
    element_types,
    expand_chunks,
    pack_chunks,
    unpivot_columns,
)
from eventloom.operators.fragments import to_fragments
from eventloom.operators.histograms import Fill, fill_from_arrays
from eventloom.operators.named_results import MultiProcessor, ObjectResult, TableResult
from eventloom.operators.objects import Highest, load_objects
from eventloom.operators.processors import HistogramProcessor
from eventloom.schema import LONG_RECORDS_SCHEMA
from eventloom.sources.event_store import EventStore
from eventloom.sources.results import load_result
from eventloom.sources.vector_stores import FragmentStore, LongStore
from tests.builders import get_parquet_mtimes, make_long_record
from tests.comparison import assert_rows
from tests.examples import AXIS, Spectrum

VALUES = {
    "sig": [(0.5, 1.0), (2.5, 0.5), (4.0, 2.0), (0.25, 1.0), (6.0, -1.0)],
    "bkg": [(-1.0, 0.25), (2.0, 0.25)],
}
EXPECTED_HISTOGRAM = [
    ("bkg", 0, 1, 0.25, 0.0625),
    ("bkg", 2, 1, 0.25, 0.0625),
    ("sig", 1, 2, 2.0, 2.0),
    ("sig", 2, 1, 0.5, 0.25),
    ("sig", 3, 2, 1.0, 5.0),
]


@pytest.fixture
def events(frame):
    def make_events(chunk_size):
        rows = [
            (d, *divmod(k, chunk_size), *row)
            for d in VALUES
            for k, row in enumerate(VALUES[d])
        ]
        return frame(
            "dataset string, chunkindex int, pos int, x double, w double", rows
        )

    return make_events


@pytest.fixture
def store(spark, frame, tmp_path):
    valid_rows = [make_long_record(n, n, "x", [0.5] * n) for n in range(6)]
    invalid_rows = [
        make_long_record(10, 2, "w", [1.0]),
        make_long_record(11, 9, "w", [1.0]),
    ]
    store = LongStore(spark, tmp_path / "store")
    store.replace(
        frame(
            LONG_RECORDS_SCHEMA,
            [*valid_rows, *invalid_rows, make_long_record(12, 1, "other", [])],
        )
    )
    return store


@pytest.mark.parametrize("chunk_size", [1, 2, 100])
def test_merged_result_is_independent_of_chunk_size(events, chunk_size):
    chunks_df = pack_chunks(events(chunk_size), Spectrum.columns)
    assert_rows(processors.run_processor(chunks_df, Spectrum()), EXPECTED_HISTOGRAM)


def test_additive_processor_runs_directly_on_events(events):
    processor = Spectrum()
    with pytest.raises(ValueError, match="whole chunks"):
        processors.run_on_events(events(1), processor)
    processor.needs_whole_chunks = False
    assert_rows(
        processors.run_on_events(events(1).coalesce(1), processor), EXPECTED_HISTOGRAM
    )


def test_processor_runs_on_all_store_types(spark, events, tmp_path):
    store_classes = EventStore, LongStore, FragmentStore
    stores = [
        store_cls(spark, tmp_path / store_cls.__name__) for store_cls in store_classes
    ]
    stores[0].replace(events(2).withColumn("x", col("x").cast("float")))
    stores[1].replace(unpivot_columns(stores[0].chunks(["x", "w"])))
    stores[2].replace(to_fragments(stores[1].chunks(["x", "w"])))
    for store in stores:
        assert element_types(store.chunks(["x"])) == {"x": "float"}
        assert element_types(store.chunks(Spectrum.columns)) == Spectrum.columns
        assert_rows(analyse(store, Spectrum(), tmp_path / "out"), EXPECTED_HISTOGRAM)


def test_expression_processors_match_numpy_and_standalone_results(events, tmp_path):
    weighted_fill = Fill({"bin": AXIS.index("x")}, weight=col("w"))
    spectrum = HistogramProcessor("x", ["x", "w"], [weighted_fill])
    high_weight = HistogramProcessor(
        "heavy", ["w"], [Fill({"bin": AXIS.index("w")}, col("w") > 1)]
    )
    results = analyse_events(events(2), [spectrum, high_weight], tmp_path)
    assert_rows(results["x"], EXPECTED_HISTOGRAM)
    assert_rows(results["heavy"], [("sig", 2, 1, 1.0, 1.0)])
    with pytest.raises(SchemaError, match="processor 'typo' needs unknown columns: y"):
        analyse_events(
            events(2), [HistogramProcessor("typo", ["y"], spectrum.fills)], tmp_path
        )


def test_empty_store_returns_empty_result(spark, frame, tmp_path):
    store = LongStore(spark, tmp_path / "store")
    store.replace(frame(LONG_RECORDS_SCHEMA, []))
    for job in (analyse, analyse_resumably):
        result = job(store, Spectrum(), tmp_path / job.__name__)
        assert (result.columns, result.count()) == (
            ["dataset", "bin", "n", "sumw", "sumw2"],
            0,
        )


def test_invalid_chunks_are_reported_or_raise_in_strict_mode(spark, store, tmp_path):
    assert_rows(
        analyse(store, Spectrum(), tmp_path / "out"), [("d", 1, 13, 13.0, 13.0)]
    )
    rejected_df = load_result(spark, tmp_path / "out", "rejected_chunks")
    assert_rows(
        rejected_df, [("d", 2, "w", "length mismatch"), ("d", 9, "x", "missing column")]
    )
    with pytest.raises(
        PySparkException, match="dataset 'd', chunk (2, column 'w'|9, column 'x')"
    ):
        analyse(store, Spectrum(), tmp_path / "strict", strict=True)


def test_resume_processes_each_chunk_exactly_once(spark, store, tmp_path):
    output = tmp_path / "out"
    assert (
        analyse_resumably(store, Spectrum(), output, instalments=3, stop_after=2)
        is None
    )
    assert load_result(spark, output, "chunk_results").count() == 5
    checkpoint_mtimes = get_parquet_mtimes(output)
    for _ in range(2):
        result = analyse_resumably(store, Spectrum(), output, instalments=2)
        assert_rows(result, [("d", 1, 13, 13.0, 13.0)])
    assert load_result(spark, output, "chunk_results").count() == 7
    assert checkpoint_mtimes.items() < get_parquet_mtimes(output).items()
    with pytest.raises(StoreError, match="another analysis"):
        analyse_resumably(store, type("Other", (Spectrum,), {})(), output)


class CorrectionProcessor(Spectrum):
    corrections = ("used",)

    def process(self, chunk):
        x = chunk["x"]
        return fill_from_arrays(AXIS, x, chunk.side_input["used"].lookup(x, x))


def make_diagonal_cells(spark, num_cells, name, factor):
    bound_offsets = {"x_low": 0, "x_high": 1, "y_low": 0, "y_high": 1}
    bounds = [
        f"double(id + {offset}) as {column}" for column, offset in bound_offsets.items()
    ]
    factors = [
        f"double({factor}) as {n}" for n in ("factor", "factor_up", "factor_down")
    ]
    return spark.range(num_cells).selectExpr(
        "id as correction_id", f"'{name}' as correction", *bounds, *factors
    )


def test_supports_large_used_and_unused_corrections(spark, store, tmp_path):
    corrections_df = make_diagonal_cells(spark, 30_000, "used", 2).union(
        make_diagonal_cells(spark, 2_000_000, "x", 9)
    )
    assert_rows(
        analyse(store, CorrectionProcessor(), tmp_path / "out", corrections_df),
        [("d", 1, 13, 26.0, 52.0)],
    )


def test_resume_rejects_changed_analysis_config(spark, store, tmp_path):
    def run_analysis(factor=2, strict=False, **overrides):
        processor = CorrectionProcessor()
        corrections_df = make_diagonal_cells(spark, 1, "used", factor)
        vars(processor).update(overrides)
        return analyse_resumably(
            store, processor, tmp_path / "out", corrections_df, strict, instalments=1
        )

    run_analysis()
    for change in ({"factor": 3}, {"columns": {"x": "double"}}, {"threshold": 5}):
        with pytest.raises(StoreError, match="another analysis"):
            run_analysis(**change)
    with pytest.raises(PySparkException, match="dataset 'd', chunk (2|9)"):
        run_analysis(strict=True)


def test_unknown_names_are_reported_or_raise_in_strict_mode(spark, store, tmp_path):
    processor = CorrectionProcessor()
    corrections_df = make_diagonal_cells(spark, 1, "Used", 2)
    processor.columns = {"x": "double", "ww": "double"}
    analyse(store, processor, tmp_path / "out", corrections_df)
    unknown_names_df = load_result(spark, tmp_path / "out", "unknown_names")
    assert_rows(unknown_names_df, [("column", "ww"), ("correction", "used")])
    with pytest.raises(
        InputError, match="unknown column 'ww', unknown correction 'used'"
    ):
        analyse(store, processor, tmp_path / "out", corrections_df, strict=True)


class Overview(MultiProcessor):
    columns = {"x": "double"}
    side_inputs = ("scales", "label")
    results = {
        "histogram": TableResult(Spectrum.schema, Spectrum.keys),
        "sizes": ObjectResult(),
        "tally": ObjectResult(per_dataset=False),
    }

    def process_all(self, chunk):
        weights = np.full(chunk.size, chunk.side_input["scales"]["scale"][0].as_py())
        return {
            "histogram": fill_from_arrays(AXIS, chunk["x"], weights),
            "sizes": Highest(2, [chunk.size]),
            "tally": Counter({chunk.side_input["label"]: 1}),
        }


def test_multi_processor_returns_tables_and_objects_using_side_inputs(
    spark, store, frame, tmp_path
):
    with pytest.raises(InputError, match="missing: scales"):
        analyse_chunks(
            store, Overview(), tmp_path / "out", side_inputs={"label": "chunks"}
        )
    side_inputs = {"scales": frame("scale double", [(0.5,)]), "label": "chunks"}
    analyse_chunks(store, Overview(), tmp_path / "out", side_inputs=side_inputs)
    histogram_df, sizes_df, counts_df = (
        load_result(spark, tmp_path / "out", n) for n in Overview.results
    )
    assert_rows(histogram_df, [("d", 1, 15, 7.5, 3.75)])
    assert dict(load_objects(sizes_df))["d"].values == [5, 4]
    assert dict(load_objects(counts_df)) == {None: Counter(chunks=6)}


def test_map_chunks_preserves_nulls_and_integer_precision(frame):
    rows = [("d", 0, 0, 2**53 + 1, math.nan), ("d", 0, 1, None, None)]
    events_df = frame(
        "dataset string, chunkindex int, pos int, k bigint, x double", rows
    )

    def transform_chunk(chunk):
        return {"next": chunk["k"] + chunk.side_input, "no_x": chunk.is_null("x")}

    chunks_df = pack_chunks(events_df, {"k": "bigint", "x": "double"})
    mapped_df = processors.map_chunks(
        chunks_df, transform_chunk, "next bigint, no_x boolean", side_input=2
    )
    assert_rows(
        expand_chunks(mapped_df),
        [("d", 0, 0, 2**53 + 3, False), ("d", 0, 1, None, True)],
    )


def test_rejects_side_input_over_broadcast_limit(events, monkeypatch):
    monkeypatch.setattr(processors, "MAX_BROADCAST_BYTES", 100)
    with pytest.raises(TooLargeError, match="joined as a table"):
        processors.run_processor(
            pack_chunks(events(2), Spectrum.columns), Spectrum(), "x" * 200
        )


def test_output_vector_length_must_match_chunk_size(events):
    chunks_df = pack_chunks(events(100).where("dataset = 'sig'"), {"x": "double"})
    truncated_df = processors.map_chunks(
        chunks_df, lambda c: pd.DataFrame({"y": c["x"][1:]}), "y double"
    )
    with pytest.raises(
        PySparkException, match="4 values for 5 events in dataset 'sig', chunk 0"
    ):
        truncated_df.count()


def test_reduce_chunks_merges_objects_that_support_addition(events):
    def count_events(chunk):
        return Counter(
            {chunk.dataset: chunk.size, "negative": int(np.sum(chunk["x"] < 0))}
        )

    chunks_df = pack_chunks(events(1), {"x": "double"})
    assert processors.reduce_chunks(chunks_df, count_events) == Counter(
        sig=5, bkg=2, negative=1
    )
    assert processors.reduce_chunks(chunks_df.limit(0), count_events) is None


def test_each_accumulator_applies_its_merge_rule(frame):
    counter_type = "array<struct<name: string, n: bigint>>"
    rows = [
        ("d", [("a", 2)], [("a", 2)], [1, 1]),
        ("d", [("a", 5)], [("a", 5)], [1, 2]),
    ]
    partials_df = frame(
        f"dataset string, sums {counter_type}, peaks {counter_type}, runs array<int>",
        rows,
    )
    merge_rules = {
        "sums": accumulators.counter_accumulator("name", "n"),
        "peaks": accumulators.counter_accumulator("name", "n", F.max),
        "runs": accumulators.members(),
    }
    assert_rows(
        accumulators.merge_accumulators(partials_df, merge_rules, by=[]),
        [("sums", "a", 7), ("peaks", "a", 5), ("runs", "1", 2), ("runs", "2", 1)],
    )


def test_finds_chunks_with_no_successful_attempt(frame):
    rows = [
        ("d", 0, 1, "ok"),
        ("d", 0, 2, "failed"),
        ("d", 1, 3, "failed"),
        ("d", 1, 4, "OK"),
    ]
    attempts_df = frame(
        "dataset string, chunkindex int, result_id int, status string", rows
    )
    assert_rows(accumulators.find_failed_chunks(attempts_df), [("d", 1, 4)])
