"""Loading, reloading and extending an event store."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, max_by, min_by

from eventloom.errors import UnknownSampleSet
from eventloom.functions.axes import RegularAxis
from eventloom.functions.values import as_double, event_weight, finite_or_null
from eventloom.jobs.analyse import analyse, analyse_events
from eventloom.jobs.derive import Derivation, derive_events, derive_new_events
from eventloom.jobs.ingest import ResumableLoad, ingest, ingest_long, ingest_new_files
from eventloom.operators.catalog import SIGNAL, is_kind, filter_recorded_events
from eventloom.operators.columns import select_flat_columns
from eventloom.operators.histograms import Fill
from eventloom.operators.processors import HistogramProcessor
from eventloom.plans.common import (
    ANGLE_PLUS_PHOTONS,
    DERIVED,
    MAIN_SAMPLE_SET,
    SMALL_CHUNK_SIZE,
)
from eventloom.plans.processors import StoredEventSummary
from eventloom.runtime import collect_bounded, broadcast_if_small_on_disk, new_work_dir
from eventloom.schema import CHUNK_KEY, JET_PT, MET, SOURCE_KEY, WEIGHT
from eventloom.sources import manifests
from eventloom.sources.event_sources import TableSource
from eventloom.sources.event_store import MAX_DATASETS, EventStore
from eventloom.sources.results import save_reports
from eventloom.sources.tables import read_table, read_tables
from eventloom.sources.vector_stores import LongStore

log = logging.getLogger(__name__)

FIRST_LOAD_CUTOFF = "2024-05-01 00:00:00"


def _read_sample_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TableSource]:
    raw_manifests, files, events = read_tables(
        spark, data_dir, "manifests", "source_files", "collisions"
    )
    return raw_manifests, TableSource(files, events)


def _load_sequentially(
    store: EventStore, data_dir: str, sample_sets: Sequence[str], upsert: bool = False
) -> None:
    """Load sample sets in order, logging and skipping any not defined in a manifest."""
    raw_manifests, source = _read_sample_inputs(store.spark, data_dir)
    for sample_set in sample_sets:
        try:
            ingest(
                raw_manifests, sample_set, source, store, chunk_size=None, upsert=upsert
            )
        except UnknownSampleSet as exc:
            log.warning("store left as it was: %s", exc)


def _build_late_file_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return three batches: events from on-time files, all events, and a replay of all events."""
    files, events = read_tables(spark, data_dir, "source_files", "collisions")
    on_time_files = files.filter(
        col("arrived_at") < lit(FIRST_LOAD_CUTOFF).cast("timestamp_ntz")
    )
    return [
        events.join(broadcast_if_small_on_disk(on_time_files), "file_id", "left_semi"),
        events,
        events,
    ]


def _boundary_event_aggregates(boundary: str) -> list[Column]:
    """Return aggregates for the file ID and entry of a chunk's ``first`` or ``last`` event."""
    agg_func = min_by if boundary == "first" else max_by
    return [agg_func(name, "pos").alias(f"{boundary}_{name}") for name in SOURCE_KEY]


def audit_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every manifest against the file catalog and file contents before loading."""
    raw_manifests, files, events = read_tables(
        spark, data_dir, "manifests", "source_files", "collisions"
    )
    malformed = manifests.find_malformed_manifests(raw_manifests)
    save_reports(new_work_dir(spark, "audit_manifests"), unreadable_manifests=malformed)
    return manifests.audit_manifests(raw_manifests, files, events)


def replace_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a store with the muon sample, try an unknown sample set, and list the stored files.

    The second load fully replaces the first. The third is rejected and leaves the store unchanged.
    """
    store = EventStore(spark, new_work_dir(spark, "replace_store"))
    _load_sequentially(
        store, data_dir, [MAIN_SAMPLE_SET, "muon_control", "no_such_set"]
    )
    return (
        store.scan([])
        .groupBy("dataset", "file_id")
        .agg(
            count("*").alias("n_events"),
            F.min("entry").alias("first_entry"),
            F.max("entry").alias("last_entry"),
        )
    )


def upsert_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the datasets of two more sample sets and return each dataset's source sample set."""
    store = EventStore(spark, new_work_dir(spark, "upsert_datasets"))
    _load_sequentially(
        store, data_dir, [MAIN_SAMPLE_SET, "signal_scan", "muon_control"], upsert=True
    )
    return (
        store.scan(["sample_set"])
        .groupBy("dataset", "sample_set")
        .agg(count_distinct("file_id").alias("n_files"), count("*").alias("n_events"))
    )


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half of a sample set, resume in a second run, and return each chunk's boundaries.

    The third run is a no-op because the load is already complete.
    """
    raw_manifests, source = _read_sample_inputs(spark, data_dir)
    store = EventStore(spark, new_work_dir(spark, "resume_ingest"))
    load = ResumableLoad(
        raw_manifests, MAIN_SAMPLE_SET, source, store, SMALL_CHUNK_SIZE, instalments=2
    )
    for stop_after in (1, None, None):
        load.run(stop_after)
    return (
        store.scan(SOURCE_KEY)
        .groupBy(*CHUNK_KEY)
        .agg(
            count("*").cast("int").alias("n_events"),
            *_boundary_event_aggregates("first"),
            *_boundary_event_aggregates("last"),
        )
    )


def ingest_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest on-time files, then all files twice, and list the stored chunks."""
    store = EventStore(spark, new_work_dir(spark, "ingest_late_files"))
    for batch in _build_late_file_batches(spark, data_dir):
        ingest_new_files(batch, store, SMALL_CHUNK_SIZE)
    return (
        store.scan([*SOURCE_KEY, "load_number"])
        .groupBy(*CHUNK_KEY, "load_number")
        .agg(
            count("*").cast("int").alias("n_events"),
            *_boundary_event_aggregates("first"),
        )
    )


def derive_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute a derived column as late files arrive, processing only new events.

    Returns every stored event with its derived value and the run that wrote it.
    """
    store = EventStore(spark, new_work_dir(spark, "derive_late_files"))
    for batch in _build_late_file_batches(spark, data_dir):
        ingest_new_files(batch, store, chunk_size=None)
        derive_new_events(store, ANGLE_PLUS_PHOTONS)
    return store.scan([MET, DERIVED], with_versions=True).select(
        *SOURCE_KEY,
        "dataset",
        MET,
        DERIVED,
        col(f"{DERIVED}_version").alias("derive_run"),
    )


def ingest_long_analyse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a sample set directly into the long layout, then analyse all 64 stored columns."""
    work_dir = new_work_dir(spark, "ingest_long_analyse")
    store = LongStore(spark, f"{work_dir}/store")
    raw_manifests, source = _read_sample_inputs(spark, data_dir)
    ingest_long(raw_manifests, MAIN_SAMPLE_SET, source, store)
    return analyse(store, StoredEventSummary(), f"{work_dir}/results")


def ingest_derive_analyse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: ingest a sample set, derive a column, and save its histogram."""
    work_dir = new_work_dir(spark, "ingest_derive_analyse")
    store = EventStore(spark, f"{work_dir}/store")
    raw_manifests, source = _read_sample_inputs(spark, data_dir)
    ingest(raw_manifests, MAIN_SAMPLE_SET, source, store, chunk_size=None)
    derive_events(store, ANGLE_PLUS_PHOTONS)
    fill = Fill({"bin": RegularAxis(20, -4, 6).index(DERIVED)}, weight=event_weight())
    processor = HistogramProcessor(DERIVED, [DERIVED, WEIGHT], [fill])
    return analyse_events(store, [processor], f"{work_dir}/results")[DERIVED]


def store_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all events, overwrite them with only the recorded ones, and count files and events."""
    events, catalog = read_tables(spark, data_dir, "collisions", "dataset_catalog")
    store = EventStore(spark, new_work_dir(spark, "store_overwrite"))
    store.replace(select_flat_columns(events)[0])
    store.replace(filter_recorded_events(store.scan(), catalog))
    return (
        store.scan([])
        .groupBy("dataset")
        .agg(count_distinct("file_id").alias("n_files"), count("*").alias("n_events"))
    )


def store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all events, then scan two columns of selected datasets using partition pruning."""
    store = EventStore(spark, new_work_dir(spark, "store_scan"))
    store.replace(select_flat_columns(read_table(spark, data_dir, "collisions"))[0])
    columns = [JET_PT, "triggerbits"]
    datasets = ["jetstream_era_d", "multijet_ht0700", "007", "no_such_dataset"]
    return store.scan(columns, datasets).select(*SOURCE_KEY, "dataset", *columns)


def store_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a column, update it for signal datasets only, and read each event's latest value."""
    events, catalog = read_tables(spark, data_dir, "collisions", "dataset_catalog")
    store = EventStore(spark, new_work_dir(spark, "store_append"))
    store.replace(select_flat_columns(events)[0])
    derive_events(store, ANGLE_PLUS_PHOTONS)

    signal_rows = collect_bounded(
        catalog.filter(is_kind(SIGNAL)), MAX_DATASETS, "signal datasets"
    )
    updated_derivation = Derivation(
        DERIVED,
        ANGLE_PLUS_PHOTONS.inputs,
        lambda angle, photons: F.abs(as_double(angle)) + photons,
    )
    derive_events(store, updated_derivation, {row.dataset for row in signal_rows})
    return store.scan([MET, DERIVED], with_versions=True).select(
        *SOURCE_KEY, "dataset", MET, DERIVED, col(f"{DERIVED}_version").alias("version")
    )


def compact_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact an appended column into the stored events to avoid a join at read time.

    Returns each dataset's event count and the count and sum of the column's finite values.
    """
    store = EventStore(spark, new_work_dir(spark, "compact_event_store"))
    store.replace(select_flat_columns(read_table(spark, data_dir, "collisions"))[0])
    derive_events(store, ANGLE_PLUS_PHOTONS)
    store.compact()
    return (
        store.scan([DERIVED])
        .groupBy("dataset")
        .agg(
            count("*").alias("n_events"),
            count(finite_or_null(DERIVED)).alias("n_derived"),
            F.sum(finite_or_null(DERIVED)).alias("sum_derived"),
        )
    )
