"""Jobs that run processors over a store and save the results."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from eventloom.errors import InputError, StoreError
from eventloom.functions.fingerprints import fingerprint
from eventloom.operators.chunking import split_chunk_ranges
from eventloom.operators.chunks import Columns, split_on_problem
from eventloom.operators.processors import (
    HistogramProcessor,
    Processor,
    chunk_outcomes,
    partial_results,
    process_events,
    record_outcomes,
    run_histogram_processors,
)
from eventloom.operators.side_inputs import load_side_inputs
from eventloom.runtime import (
    checkpoint,
    create_local_dataframe,
    broadcast_if_small_on_disk,
)
from eventloom.schema import CHUNK_KEY
from eventloom.session import SMALL_BATCH_CONF, VECTOR_ROW_CONF, default_settings
from eventloom.sources.event_store import EventStore
from eventloom.sources.ledger import Ledger
from eventloom.sources.results import save_results
from eventloom.sources.vector_stores import LongStore

CHUNK_RESULTS = "chunk_results"
# Long-store chunks above this size are passed to the processor as one row per vector.
MAX_VALUES_PER_ROW = 1 << 20


class ChunkStore(Protocol):
    """Interface for stores of any layout that can be read as complete chunks."""

    ledger: Ledger

    def chunks(self, columns: Columns) -> DataFrame:
        """Return a chunk DataFrame with only the given columns."""

    def chunk_keys(self, columns: Columns) -> DataFrame:
        """Return the chunk keys for the given columns, possibly with duplicates."""


def analyse_chunks(
    store: ChunkStore,
    processor: Processor,
    output: str,
    corrections: DataFrame | None = None,
    strict: bool = False,
    side_inputs: Mapping[str, Any] | None = None,
) -> dict[str, DataFrame]:
    """Run a processor on every chunk, save the merged results and return the saved tables by name.

    Vectors are read once, and only for the declared columns. Chunks that are misaligned or missing
    a required column are saved to ``rejected_chunks``. Declared columns or corrections that do not
    exist are saved to ``unknown_names``. With ``strict``, either case fails the job.

    The processor looks up its declared corrections and side inputs by name in
    ``chunk.side_input``. A side input can be any object; DataFrames are passed as Arrow tables.
    """
    side_data = load_side_inputs(processor, corrections, side_inputs or {})
    reports = _report_unknown_names(store, processor, side_data, strict)
    if isinstance(store, EventStore) and not processor.needs_whole_chunks:
        partials = process_events(
            store.scan(list(processor.columns)), processor, side_data
        )
        return save_results(output, processor.merge_all(checkpoint(partials)), reports)
    chunks, process_fn, spark_conf = _prepare_chunk_inputs(store, processor.columns)
    with default_settings(store.ledger.spark, spark_conf):
        outcomes = checkpoint(process_fn(chunks, processor, side_data, strict))
    return _merge_and_save(outcomes, processor, output, strict, reports)


def analyse(
    store: ChunkStore,
    processor: Processor,
    output: str,
    corrections: DataFrame | None = None,
    strict: bool = False,
    side_inputs: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ``analyse_chunks`` and return its first result (``result`` for a basic processor)."""
    return _first(
        analyse_chunks(store, processor, output, corrections, strict, side_inputs)
    )


def analyse_resumably(
    store: ChunkStore,
    processor: Processor,
    output: str,
    corrections: DataFrame | None = None,
    strict: bool = False,
    side_inputs: Mapping[str, Any] | None = None,
    instalments: int = 16,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Run like ``analyse``, but skip chunks that already have a saved result in ``output``.

    Chunks are processed in batches by key range, and each batch is committed when it completes, so
    every chunk is counted exactly once across restarts. Returns None if unprocessed chunks remain.
    Resuming with a different store, processor, processor configuration, correction or side input
    raises ``StoreError``. Rewriting a chunk does not invalidate its saved result; use a new
    ``output`` to reprocess from scratch.

    Args:
        stop_after: maximum number of batches to process in this run, to limit its duration
    """
    ledger = Ledger(store.ledger.spark, output)
    snapshot = ledger.snapshot()
    side_data = load_side_inputs(processor, corrections, side_inputs or {})
    reports = _report_unknown_names(store, processor, side_data, strict)
    signature = {
        "store": store.ledger.root,
        "processor": fingerprint(processor),
        "side input": fingerprint(side_data),
    }
    saved_signature = snapshot.notes.get("analysis", signature)
    if changed := [
        name for name, value in signature.items() if saved_signature[name] != value
    ]:
        raise StoreError(
            f"{output} belongs to another analysis: the {changed[0]} differs"
        )

    keys = store.chunk_keys(processor.columns)
    chunks, process_fn, spark_conf = _prepare_chunk_inputs(store, processor.columns)
    if snapshot.parts(CHUNK_RESULTS):
        processed_keys = broadcast_if_small_on_disk(
            ledger.read(CHUNK_RESULTS, snapshot).select(*CHUNK_KEY)
        )
        keys, chunks = (
            df.join(processed_keys, list(CHUNK_KEY), "left_anti")
            for df in (keys, chunks)
        )
    batches = [chunks]
    if instalments > 1:
        batches = [
            key_range.select(chunks)
            for key_range in split_chunk_ranges(keys, instalments)
        ]

    for batch in batches[:stop_after]:
        with default_settings(ledger.spark, spark_conf):
            part = ledger.write(
                process_fn(batch, processor, side_data, strict), CHUNK_RESULTS
            )
        parts = [*snapshot.parts(CHUNK_RESULTS), part]
        snapshot = ledger.commit(
            snapshot, {CHUNK_RESULTS: parts}, {"analysis": signature}
        )
    if stop_after is not None and stop_after < len(batches):
        return None
    outcomes = ledger.read(CHUNK_RESULTS, snapshot)
    return _first(_merge_and_save(outcomes, processor, output, strict, reports))


def _prepare_chunk_inputs(
    store: ChunkStore, columns: Columns
) -> tuple[DataFrame, Callable[..., DataFrame], Mapping[str, str]]:
    """Return the vectors by chunk key, the function to process them and the Spark config to use."""
    if isinstance(store, LongStore):
        if store.longest_vector(columns) * len(columns) > MAX_VALUES_PER_ROW:
            return store.vectors(columns), record_outcomes, VECTOR_ROW_CONF
    return store.chunks(columns), chunk_outcomes, SMALL_BATCH_CONF


def _report_unknown_names(
    store: ChunkStore, processor: Processor, side_data: Mapping[str, Any], strict: bool
) -> dict[str, DataFrame]:
    """Report declared corrections and columns that do not exist and are probably misspelt.

    Columns are only checked for long stores; other layouts reject unknown columns by schema.
    """
    missing = [
        ("correction", name) for name in processor.corrections if not side_data[name]
    ]
    unknown_df = create_local_dataframe(
        store.ledger.spark, missing, "kind string, name string"
    )
    if isinstance(store, LongStore):
        unknown_columns = store.unknown_columns(processor.columns)
        unknown_df = unknown_df.union(unknown_columns.select(lit("column"), "name"))
    if strict and (rows := sorted(unknown_df.collect())):
        raise InputError(", ".join(f"unknown {kind} '{name}'" for kind, name in rows))
    return {"unknown_names": unknown_df}


def _merge_and_save(
    outcomes: DataFrame,
    processor: Processor,
    output: str,
    strict: bool,
    reports: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    processed_df, rejected_df = split_on_problem(outcomes, strict)
    merged = processor.merge_all(partial_results(processed_df))
    return save_results(output, merged, {"rejected_chunks": rejected_df, **reports})


def _first(results: Mapping[str, DataFrame]) -> DataFrame:
    return next(iter(results.values()))


def analyse_events(
    events: DataFrame | EventStore,
    processors: Sequence[HistogramProcessor],
    output: str,
) -> dict[str, DataFrame]:
    """Run several histogram processors in a single scan of their declared columns.

    Saves each histogram as a separate table named after its processor and returns the saved tables.
    """
    if isinstance(events, EventStore):
        events = events.scan(
            list(dict.fromkeys(n for p in processors for n in p.columns))
        )
    histograms = checkpoint(run_histogram_processors(events, processors))
    name_col = col("result_name")
    tables = {
        p.name: histograms.filter(name_col == p.name).drop("result_name")
        for p in processors
    }
    return save_results(output, tables)
