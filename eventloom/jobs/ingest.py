"""Batch and incremental ingestion of events into a store."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from eventloom.errors import InputError, StoreError
from eventloom.operators.chunking import (
    ChunkRange,
    assign_chunks,
    filter_blocks_in_range,
    get_block_chunk_keys,
    count_blocks,
    number_events,
    split_chunk_ranges,
)
from eventloom.operators.columns import select_flat_columns, timestamps_to_micros
from eventloom.operators.records import events_to_records
from eventloom.runtime import checkpoint_with_metrics
from eventloom.schema import DEFAULT_CHUNK_SIZE, DTYPE_NAMES, EVENT_KEY
from eventloom.session import SHUFFLE_CLEANUP_CONF, VECTOR_ROW_CONF, default_settings
from eventloom.sources.event_sources import EventSource
from eventloom.sources.event_store import EVENTS, EventStore
from eventloom.sources.ledger import Snapshot
from eventloom.sources.manifests import (
    SampleSet,
    read_manifest_files,
    resolve_sample_set,
    find_malformed_manifests,
)
from eventloom.sources.results import log_report_warnings
from eventloom.sources.vector_stores import LongStore

log = logging.getLogger(__name__)

PROBLEMS = "manifest_problems"
LOADED_FILES = "loaded_files"
_LISTING = "planned_files"
_BLOCKS = "planned_blocks"
_STAGED = "staged_events"


@dataclass(frozen=True)
class IngestReport:
    """What a load did. ``problems`` lists unreadable manifests and unknown paths."""

    events: int
    skipped_columns: list[str]
    problems: DataFrame


def ingest(
    manifests: str | DataFrame,
    sample_set: str,
    source: EventSource,
    store: EventStore,
    chunk_size: int | None = DEFAULT_CHUNK_SIZE,
    strict: bool = False,
    upsert: bool = False,
) -> IngestReport:
    """Overwrite the store with a sample set's events, or with ``upsert`` only the set's datasets.

    All inputs are resolved first and the result is committed atomically, so a failed load leaves
    the store unchanged.

    Args:
        manifests: path to the manifest JSON files, or a DataFrame of manifest parts
        chunk_size: events per chunk; None keeps the source table's (file, entry) key instead
        strict: raise on a malformed manifest or an unknown path instead of reporting it
    """
    resolved, problems = _resolve_sample_set(manifests, sample_set, source, strict)
    events, skipped_columns = _flatten_events(source.read(resolved))
    if chunk_size is not None:
        events = assign_chunks(events, chunk_size, source.order)
    report_tables = store.ledger.write_all({PROBLEMS: problems})
    write_fn = store.upsert if upsert else store.replace
    n_events = write_fn(_with_sample_set(events, source, resolved), report_tables)
    snapshot = store.ledger.snapshot()
    log_report_warnings(store.ledger, snapshot, [PROBLEMS])
    return IngestReport(
        n_events, skipped_columns, store.ledger.read(PROBLEMS, snapshot)
    )


def ingest_long(
    manifests: str | DataFrame,
    sample_set: str,
    source: EventSource,
    store: LongStore,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    strict: bool = False,
) -> IngestReport:
    """Like ``ingest``, but overwrite a long-format store: one record per dataset, chunk and column.

    Null positions are preserved, and timestamps are stored as epoch microseconds. Records hold only
    numeric values, so string columns are skipped and reported, as array columns are.
    """
    resolved, problems = _resolve_sample_set(manifests, sample_set, source, strict)
    events, skipped_columns = _flatten_events(source.read(resolved))
    events = assign_chunks(events, chunk_size, source.order).drop(
        *_get_helper_columns(source)
    )
    events = timestamps_to_micros(events)
    dtypes = {name: dtype for name, dtype in events.dtypes if name not in EVENT_KEY}
    if non_numeric := [
        name for name, dtype in dtypes.items() if dtype not in DTYPE_NAMES
    ]:
        log.warning(
            "columns that are not numbers are not stored: %s", ", ".join(non_numeric)
        )

    records = events_to_records(
        events, [name for name in dtypes if name not in non_numeric]
    )
    with default_settings(store.spark, {**VECTOR_ROW_CONF, **SHUFFLE_CLEANUP_CONF}):
        stored_records = store.replace(records, **{PROBLEMS: problems})
    n_values = stored_records.agg(F.sum("data.size")).first()[0] or 0
    n_events = n_values // (len(dtypes) - len(non_numeric))
    return IngestReport(
        n_events, [*skipped_columns, *non_numeric], store.ledger.read(PROBLEMS)
    )


class ResumableLoad:
    """Load a sample set in batches, resuming after an interruption.

    The first run persists the file list and every file's offset, so chunk numbers are stable across
    restarts. Each batch covers a range of whole chunks, reads only the source files it needs, and
    is written once. Readers see the previous snapshot until the last batch is complete.

    Args:
        label: distinguishes loads of the same sample set; change it to force a reload
    """

    def __init__(
        self,
        manifests: str | DataFrame,
        sample_set: str,
        source: EventSource,
        store: EventStore,
        chunk_size: int = DEFAULT_CHUNK_SIZE,
        instalments: int = 16,
        strict: bool = False,
        label: str = "",
    ) -> None:
        self._manifests = manifests
        self._name = sample_set
        self._source, self._store = source, store
        self._chunk_size = chunk_size
        self._instalments = instalments
        self._strict = strict
        self._ledger = store.ledger
        self._identity = [sample_set, chunk_size, label]

    def run(self, stop_after: int | None = None) -> bool:
        """Process up to ``stop_after`` pending batches and return whether the load is complete."""
        snapshot = self._ledger.snapshot()
        if snapshot.notes.get("completed_load") == self._identity:
            return True
        if snapshot.notes.get("planned_load") != self._identity:
            snapshot = self._plan(snapshot)

        sample_set = SampleSet(
            self._name, checkpoint_with_metrics(self._ledger.read(_LISTING, snapshot))
        )
        pending = snapshot.notes["planned_ranges"][len(snapshot.parts(_STAGED)) :]
        for bounds in pending[:stop_after]:
            snapshot = self._stage(snapshot, sample_set, ChunkRange(*bounds))
        if stop_after is not None and stop_after < len(pending):
            return False
        self._publish(snapshot)
        return True

    def _plan(self, snapshot: Snapshot) -> Snapshot:
        sample_set, problems = _resolve_sample_set(
            self._manifests, self._name, self._source, self._strict
        )
        blocks = count_blocks(self._source.read(sample_set), self._source.order).frame
        ranges = split_chunk_ranges(
            get_block_chunk_keys(blocks, self._chunk_size), self._instalments
        )
        plan = {_LISTING: sample_set.listing.frame, _BLOCKS: blocks, PROBLEMS: problems}
        metadata = {
            "planned_load": self._identity,
            "planned_ranges": list(map(astuple, ranges)),
        }
        return self._ledger.commit(
            snapshot, {**self._ledger.write_all(plan), _STAGED: []}, metadata
        )

    def _stage(
        self, snapshot: Snapshot, sample_set: SampleSet, chunk_range: ChunkRange
    ) -> Snapshot:
        blocks = filter_blocks_in_range(
            self._ledger.read(_BLOCKS, snapshot), chunk_range, self._chunk_size
        )
        events, _ = _flatten_events(self._source.read(sample_set, only=blocks.frame))
        chunks = chunk_range.select(
            number_events(events, blocks, self._chunk_size, self._source.order)
        )
        part = self._store.write_part(
            _with_sample_set(chunks, self._source, sample_set)
        )
        return self._ledger.commit(
            snapshot, {_STAGED: [*snapshot.parts(_STAGED), part]}
        )

    def _publish(self, snapshot: Snapshot) -> None:
        n_planned = (
            self._ledger.read(_BLOCKS, snapshot).agg(F.sum("_events")).first()[0] or 0
        )
        n_staged = sum(part.rows for part in snapshot.parts(_STAGED))
        if n_staged != n_planned:
            raise StoreError(
                f"the source changed meanwhile: {n_planned} events became {n_staged}"
            )
        tables = {EVENTS: snapshot.parts(_STAGED), PROBLEMS: snapshot.parts(PROBLEMS)}
        committed = self._ledger.commit(
            snapshot.emptied(), tables, {"completed_load": self._identity}
        )
        log_report_warnings(self._ledger, committed, [PROBLEMS])


def ingest_new_files(
    events: DataFrame, store: EventStore, chunk_size: int | None = DEFAULT_CHUNK_SIZE
) -> int:
    """Append events from files not yet loaded and return the number of events added.

    Chunk numbering continues from each dataset's last chunk, and existing chunks are unchanged. The
    loaded-files table is committed together with the events, so the operation is idempotent.
    Without a ``chunk_size``, events keep their (file, entry) key.
    """
    ledger = store.ledger
    snapshot = store.ledger.snapshot()
    prior_loads = snapshot.parts(LOADED_FILES)
    if snapshot.parts(EVENTS) and not prior_loads:
        raise StoreError(
            f"{ledger.root} keeps no record of the files it was loaded from"
        )
    file_ids = events.select("file_id").distinct()
    if prior_loads:
        file_ids = file_ids.join(
            ledger.read(LOADED_FILES, snapshot), "file_id", "left_anti"
        )
    new_files = checkpoint_with_metrics(
        file_ids.withColumn("load_number", lit(len(prior_loads) + 1))
    )
    if prior_loads and not new_files.rows:
        return 0

    flat_events, _ = _flatten_events(events)
    new_events = flat_events.join(new_files.join_side(), "file_id")
    if chunk_size is not None:
        new_events = assign_chunks(
            new_events, chunk_size, first_chunks=store.next_chunks()
        )
    all_loads = [*prior_loads, ledger.write(new_files.frame, LOADED_FILES)]
    return store.extend(new_events, {LOADED_FILES: all_loads})


def _resolve_sample_set(
    manifests: str | DataFrame, name: str, source: EventSource, strict: bool
) -> tuple[SampleSet, DataFrame]:
    if isinstance(manifests, str):
        manifests = read_manifest_files(source.catalog.sparkSession, manifests)
    resolved = resolve_sample_set(manifests, source.catalog, name)
    malformed = find_malformed_manifests(manifests).select(
        lit("unreadable manifest"), lit(None), col("manifest_id").cast("string")
    )
    unknown_paths = resolved.unknown_paths.select(
        lit("unknown path"), "dataset", "path"
    )
    problems = malformed.union(unknown_paths).toDF("problem", "dataset", "subject")
    if strict and (first := problems.first()):
        raise InputError(f"{first.problem}: {first.subject}")
    return resolved, problems


def _flatten_events(events: DataFrame) -> tuple[DataFrame, list[str]]:
    flat_events, skipped_columns = select_flat_columns(events)
    if skipped_columns:
        log.warning(
            "columns without one scalar per event are not stored: %s",
            ", ".join(skipped_columns),
        )
    return flat_events, skipped_columns


def _get_helper_columns(source: EventSource) -> list[str]:
    return [name for name in source.order.files if name.startswith("_")]


def _with_sample_set(
    events: DataFrame, source: EventSource, sample_set: SampleSet
) -> DataFrame:
    return events.drop(*_get_helper_columns(source)).select(
        "*", lit(sample_set.name).alias("sample_set")
    )
