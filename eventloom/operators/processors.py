"""Execution of user-defined analysis code.

A ``Processor`` runs NumPy code on whole chunks. A ``HistogramProcessor`` is made of column
expressions, needs neither chunks nor Python workers, and is the faster choice where it suffices.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, inline, when
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from eventloom.errors import InputError, TooLargeError
from eventloom.functions.batches import split_batches
from eventloom.functions.values import column
from eventloom.operators.accumulators import merge_partials
from eventloom.operators.chunk_arrays import (
    Chunk,
    Table,
    iter_chunks,
    iter_chunks_from_records,
    events_as_chunks,
    tables_to_list_array,
)
from eventloom.operators.chunks import (
    LENGTH_MISMATCH,
    MISSING_COLUMN,
    Columns,
    build_chunk_frame,
    typed_columns,
    fail_on_problem,
    flag_chunks,
    guard_against_problem,
)
from eventloom.operators.columns import require_columns, require_distinct_names
from eventloom.operators.histograms import Fill, fill_many
from eventloom.operators.objects import (
    OBJECTS_SCHEMA,
    merge_partition_objects,
    merge_objects,
)
from eventloom.runtime import MAX_BROADCAST_BYTES
from eventloom.schema import CHUNK_KEY, RECORD_KEY

RESULT = "result"


class Processor(ABC):
    """An analysis that reduces each chunk to a few partial result rows, which are then merged.

    Attributes:
        columns: the column names to read, or a mapping from column name to element type
        required: the subset of ``columns`` that must be present, or the chunk is rejected
        schema: the output schema of ``process``, as a DDL string
        keys: the grouping keys used by ``merge``, optionally including ``dataset``
        needs_whole_chunks: False if the merged result is independent of how events are partitioned
        corrections: the names of the binned corrections to look up in ``chunk.side_input``
        side_inputs: the names of any other tables or objects needed in ``chunk.side_input``
    """

    columns: Columns
    required: Sequence[str] = ()
    schema: str
    keys: Sequence[str] = ("dataset",)
    needs_whole_chunks: bool = True
    corrections: Sequence[str] = ()
    side_inputs: Sequence[str] = ()

    @abstractmethod
    def process(self, chunk: Chunk) -> Table:
        """Return equal-length arrays keyed by column name, or a pandas DataFrame."""

    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge the partial results of all chunks. By default, sum every non-key column."""
        measures = [n for n in partials.columns if n not in (*self.keys, *CHUNK_KEY)]
        return merge_partials(partials, self.keys, measures)

    def merge_all(self, partials: DataFrame) -> dict[str, DataFrame]:
        """Return the output tables that the analysis job saves, keyed by name."""
        return {RESULT: self.merge(partials)}


def chunk_outcomes(
    chunks: DataFrame,
    processor: Processor,
    side_input: Any = None,
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per chunk with the processor's output ``rows``, or a ``problem`` if rejected.

    ``side_input`` is any picklable object. It is broadcast once to each executor and exposed as
    ``chunk.side_input``. The chunk frame's columns in ``keep`` are passed through.
    """
    require_columns(
        chunks.schema["columns"].dataType.names, processor.columns, "the processor"
    )
    require_distinct_names([*CHUNK_KEY, *StructType.fromDDL(processor.schema).names])
    flagged = (_flag_chunks_strict if strict else flag_chunks)(
        chunks, processor.required
    )
    return _apply_to_chunks(
        flagged, processor.process, processor.schema, side_input, keep
    )


def record_outcomes(
    records: DataFrame,
    processor: Processor,
    side_input: Any = None,
    strict: bool = False,
) -> DataFrame:
    """Like ``chunk_outcomes``, but for chunks that are too large for one Spark row.

    Takes the output of ``get_typed_records``. Every operator in a query plan keeps its own copy of
    a row, so vectors are shuffled as separate rows and sorted by chunk. A full chunk is
    materialized only once, as the arrays passed to the processor.
    """
    row_type = StructType.fromDDL(processor.schema)
    require_columns(processor.columns, processor.required, "the chunk check")
    require_distinct_names([*CHUNK_KEY, *row_type.names])
    problem_type = StructType.fromDDL("column_name string, reason string")
    base_schema = StructType(list(records.select(*CHUNK_KEY).schema)).add(
        "problem", problem_type
    )
    base_arrow_schema = to_arrow_schema(base_schema)
    fields = list(to_arrow_schema(row_type))
    fetch_side_input = _broadcast_value(records.sparkSession, side_input)

    def process_chunk(chunk: Chunk) -> pa.RecordBatch:
        problem = _find_chunk_problem(chunk, processor.required)
        rows = tables_to_list_array(
            [None if problem else processor.process(chunk)], fields
        )
        values = [[chunk.dataset], [chunk.chunkindex], [problem]]
        return pa.record_batch(values, schema=base_arrow_schema).append_column(
            "rows", rows
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            process_chunk,
            iter_chunks_from_records(batches, processor.columns, fetch_side_input()),
        )

    vectors = records.select(*RECORD_KEY, col("slots").alias("columns"))
    sorted_vectors = vectors.repartition(*CHUNK_KEY).sortWithinPartitions(*CHUNK_KEY)
    outcomes = sorted_vectors.mapInArrow(
        process_partition, base_schema.add("rows", ArrayType(row_type))
    )
    return fail_on_problem(outcomes) if strict else outcomes


def _find_chunk_problem(chunk: Chunk, required: Sequence[str]) -> dict[str, str] | None:
    """Return the ``problem`` that ``flag_chunks`` would report, or None if the chunk is valid."""
    if missing := [name for name in required if name not in chunk]:
        return {"column_name": missing[0], "reason": MISSING_COLUMN}
    sizes = sorted((len(values), name) for name, values in chunk.columns.items())
    if sizes and sizes[0][0] < sizes[-1][0]:
        return {"column_name": sizes[0][1], "reason": LENGTH_MISMATCH}
    return None


def partial_results(outcomes: DataFrame) -> DataFrame:
    """Explode the ``rows`` of each chunk outcome, keeping the chunk key."""
    return outcomes.select(*CHUNK_KEY, inline("rows"))


def process_chunks(
    chunks: DataFrame, processor: Processor, side_input: Any = None
) -> DataFrame:
    """Return the processor's partial results for each chunk. An invalid chunk fails the job."""
    return partial_results(chunk_outcomes(chunks, processor, side_input, strict=True))


def run_processor(
    chunks: DataFrame, processor: Processor, side_input: Any = None
) -> DataFrame:
    """Process every chunk and merge the results. Empty input produces an empty DataFrame."""
    return processor.merge(process_chunks(chunks, processor, side_input))


def run_on_events(
    events: DataFrame, processor: Processor, side_input: Any = None
) -> DataFrame:
    """Process events within their partitions, in single-dataset batches, and merge the results.

    No event is shuffled, so this suits every processor that does not need whole chunks.
    """
    return processor.merge(process_events(events, processor, side_input))


def process_events(
    events: DataFrame, processor: Processor, side_input: Any = None
) -> DataFrame:
    """Return the partial results that ``run_on_events`` merges, with a ``dataset`` column."""
    if processor.needs_whole_chunks:
        raise ValueError(
            "this processor needs whole chunks; pack the events and use run_processor"
        )
    require_columns(events.columns, processor.columns, "the processor")
    row_type = StructType.fromDDL(processor.schema)
    fields = list(to_arrow_schema(row_type))
    fetch_side_input = _broadcast_value(events.sparkSession, side_input)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_side_input = fetch_side_input()
        for batch in map(events_as_chunks, batches):
            tables = map(processor.process, iter_chunks(batch, local_side_input))
            yield batch.select(["dataset"]).append_column(
                "rows", tables_to_list_array(tables, fields)
            )

    output_schema = (
        StructType().add("dataset", "string").add("rows", ArrayType(row_type))
    )
    processed = events.select("dataset", *typed_columns(processor.columns)).mapInArrow(
        process_partition, output_schema
    )
    return processed.select("dataset", inline("rows"))


def map_chunks(
    chunks: DataFrame,
    func: Callable[[Chunk], Table],
    schema: str,
    side_input: Any = None,
    required: Sequence[str] = (),
    strict: bool = True,
) -> DataFrame:
    """Apply ``func`` to each chunk and return a chunk frame of the resulting vectors.

    ``schema`` gives their names and element types. Values are matched to events by position only,
    so a vector whose length differs from the chunk size fails the job. A chunk that is misaligned
    or lacks a ``required`` vector fails the job if ``strict``, and otherwise gets a ``problem``.
    """
    names = StructType.fromDDL(schema).names

    def apply_and_validate(chunk: Chunk) -> Table:
        vectors = func(chunk)
        for name in names:
            if len(vectors[name]) != chunk.size:
                raise InputError(
                    f"{len(vectors[name])} values for {chunk.size} events in dataset "
                    f"'{chunk.dataset}', chunk {chunk.chunkindex}, column '{name}'"
                )
        return vectors

    flagged = (_flag_chunks_strict if strict else flag_chunks)(chunks, required)
    mapped = _apply_to_chunks(flagged, apply_and_validate, schema, side_input)
    vectors = {name: col("rows")[name] for name in names}
    return build_chunk_frame(
        mapped, vectors, array_size("rows"), *(() if strict else ("problem",))
    )


def reduce_chunks(
    chunks: DataFrame, process: Callable[[Chunk], Any], side_input: Any = None
) -> Any:
    """Map each chunk to a picklable object and reduce with ``+=``. Return None for empty input.

    Objects are merged on the executors, and only the final result is collected. It must not depend
    on merge order and must fit in one process; tabular results have no such limit.
    """
    fetch_side_input = _broadcast_value(chunks.sparkSession, side_input)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_side_input = fetch_side_input()
        sub_batches = split_batches(batches)
        return merge_partition_objects(
            ("", process(c))
            for batch in sub_batches
            for c in iter_chunks(batch, local_side_input)
        )

    valid_chunks = _flag_chunks_strict(chunks).select(*CHUNK_KEY, "problem", "columns")
    rows = merge_objects(
        valid_chunks.mapInArrow(reduce_partition, OBJECTS_SCHEMA)
    ).collect()
    return pickle.loads(rows[0].pickled) if rows else None


def _flag_chunks_strict(chunks: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Flag chunks so that passing an invalid one to a Python worker fails the job."""
    return flag_chunks(chunks, required).withColumn(
        "problem", guard_against_problem(col("problem"))
    )


def _broadcast_value(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast a size-limited object, including its code, and return a getter for use in tasks."""
    if value is None:
        return lambda: None
    pickled = cloudpickle.dumps(value)
    if len(pickled) > MAX_BROADCAST_BYTES:
        raise TooLargeError(
            f"a side input of {len(pickled)} bytes should be joined as a table"
        )
    broadcast_var = spark.sparkContext.broadcast(pickled)
    return lambda: pickle.loads(broadcast_var.value)


def _apply_to_chunks(
    flagged: DataFrame,
    func: Callable[[Chunk], Table],
    schema: str,
    side_input: Any,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each valid chunk, replacing its vectors with the resulting ``rows``."""
    row_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(row_type))
    fetch_side_input = _broadcast_value(flagged.sparkSession, side_input)
    passthrough_cols = [*CHUNK_KEY, *keep, "problem"]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_side_input = fetch_side_input()
        for batch in split_batches(batches):
            valid_mask = batch["problem"].is_null().to_pylist()
            chunks = iter_chunks(batch, local_side_input)
            tables = (
                func(chunk) if is_valid else None
                for chunk, is_valid in zip(chunks, valid_mask)
            )
            yield batch.select(passthrough_cols).append_column(
                "rows", tables_to_list_array(tables, fields)
            )

    vectors = when(col("problem").isNull(), col("columns")).alias("columns")
    output_schema = flagged.select(*passthrough_cols).schema.add(
        "rows", ArrayType(row_type)
    )
    return flagged.select(*passthrough_cols, vectors).mapInArrow(
        process_partition, output_schema
    )


@dataclass(frozen=True)
class HistogramProcessor:
    """A named histogram whose ``fills`` are expressions on the declared ``columns``."""

    name: str
    columns: Sequence[str]
    fills: Sequence[Fill]


def run_histogram_processors(
    events: DataFrame, processors: Sequence[HistogramProcessor]
) -> DataFrame:
    """Fill all processors' histograms, keyed by ``result_name``, in a single scan of the events."""
    require_distinct_names(processor.name for processor in processors)
    for processor in processors:
        require_columns(
            events.columns, processor.columns, f"processor '{processor.name}'"
        )
    input_cols = dict.fromkeys(["dataset", *(n for p in processors for n in p.columns)])
    fills = [
        replace(fill, axes={"result_name": processor.name, **fill.axes})
        for processor in processors
        for fill in processor.fills
    ]
    return fill_many(events.select(*map(column, input_cols)), fills)
