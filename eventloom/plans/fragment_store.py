"""Plans that read, append to and compact the fragment store.

Each fragment holds a subset of a chunk's columns. Plans that modify the store work on a copy and
leave the source table unchanged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    struct,
    when,
)

from eventloom.functions.vectors import checksum, count_finite, extract_typed_vector
from eventloom.jobs.derive import derive_fragments, refresh_fragments, view_events
from eventloom.operators import chunks, fragments
from eventloom.operators.records import explode_record_values
from eventloom.plans.common import ANGLE_PLUS_PHOTONS, DERIVED, JET_ANGLE, PHOTONS
from eventloom.runtime import new_work_dir
from eventloom.schema import CHUNK_KEY, JET_PT, RECORD_KEY
from eventloom.sources.results import save_reports
from eventloom.sources.tables import read_table, get_table_path
from eventloom.sources.vector_stores import FragmentStore, LongStore

VIEW_SCHEMA = f"{JET_ANGLE} float, {PHOTONS} int, {DERIVED} float"
EARLIER_ANALYSIS_TIME = datetime(2024, 5, 1)


def _store(spark: SparkSession, data_dir: str) -> FragmentStore:
    return FragmentStore(spark, get_table_path(data_dir, "chunk_fragments"))


def derive_and_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the derived column as new fragments, then read back and summarise each one."""
    store = _store(spark, data_dir).copy_to(new_work_dir(spark, "derive_and_append"))
    derived = fragments.held(DERIVED)
    return derive_fragments(store, ANGLE_PLUS_PHOTONS).select(
        *CHUNK_KEY,
        derived["size"].alias("size"),
        derived["dtype"].alias("dtype"),
        count_finite(derived["data"]).alias("n_finite"),
        checksum(derived["data"]).alias("checksum"),
    )


def derive_and_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the derived column, then read it back with its inputs as typed event rows."""
    work_dir = new_work_dir(spark, "derive_and_view")
    store = _store(spark, data_dir).copy_to(f"{work_dir}/store")
    derive_fragments(store, ANGLE_PLUS_PHOTONS)
    events, rejected_chunks = view_events(store, VIEW_SCHEMA)
    save_reports(f"{work_dir}/view", rejected_chunks=rejected_chunks)
    return events


def refresh_stale_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the derived column only where missing or stale, and report on every chunk."""
    store = _store(spark, data_dir).copy_to(
        new_work_dir(spark, "refresh_stale_derived")
    )
    chunk_keys = store.records().select(*CHUNK_KEY).distinct()
    actions = refresh_fragments(store, ANGLE_PLUS_PHOTONS)
    derived_stats = store.chunks([DERIVED]).select(
        *CHUNK_KEY,
        chunks.vector_size(DERIVED).alias("n_values"),
        checksum(chunks.get_vector(DERIVED)).alias("checksum"),
    )
    return (
        chunk_keys.join(actions, list(CHUNK_KEY), "left")
        .fillna({"action": fragments.BLOCKED})
        .join(derived_stats, list(CHUNK_KEY), "left")
    )


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first ten events currently in the store."""
    return chunks.preview_chunks(
        _store(spark, data_dir).chunks([JET_ANGLE, PHOTONS, DERIVED]), 10
    )


def read_store_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events as of ``EARLIER_ANALYSIS_TIME``, with their source fragment IDs."""
    snapshot = _store(spark, data_dir).chunks(
        [JET_PT, DERIVED], as_of=EARLIER_ANALYSIS_TIME
    )
    lineage_cols = {
        "pt_fragment_id": chunks.version_of(JET_PT),
        "derived_fragment_id": chunks.version_of(DERIVED),
    }
    return chunks.expand_chunks(chunks.validate_chunks(snapshot).accepted, lineage_cols)


def expand_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode chunks with consistent vector lengths into event rows with all stored columns."""
    merged = fragments.merge_fragments(read_table(spark, data_dir, "chunk_fragments"))
    valid_chunks, rejected_chunks = chunks.validate_chunks(merged)
    save_reports(new_work_dir(spark, "expand_chunks"), rejected_chunks=rejected_chunks)
    return chunks.expand_chunks(valid_chunks)


def merge_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fragment ID and its vector's checksum for each chunk and column."""
    merged = fragments.merge_fragments(read_table(spark, data_dir, "chunk_fragments"))
    return chunks.unpivot_columns(merged, {"fragment_id": chunks.version_of}).select(
        *RECORD_KEY,
        "fragment_id",
        "data.size",
        "data.dtype",
        checksum(extract_typed_vector(col("data"))).alias("checksum"),
    )


def filter_has_any_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fragments containing any input of the derived column, and list all their columns."""
    records = read_table(spark, data_dir, "chunk_fragments")
    vectors = {
        name: fragments.held(name) for name in sorted(fragments.vector_names(records))
    }
    present_names = (when(vector.isNotNull(), name) for name, vector in vectors.items())
    lengths = (
        coalesce(array_size(vector["data"]), lit(0)) for vector in vectors.values()
    )
    return fragments.filter_has_any_column(
        records, [PHOTONS, JET_ANGLE, "no_such_column"]
    ).select(
        "fragment_id",
        *CHUNK_KEY,
        concat_ws(",", *present_names).alias("held"),
        sum(lengths, lit(0).cast("long")).alias("n_values"),
    )


def unpivot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the store to long format, keeping integer precision, and return a row per value."""
    merged = fragments.merge_fragments(read_table(spark, data_dir, "chunk_fragments"))
    long_store = LongStore(spark, new_work_dir(spark, "unpivot_columns"))
    records = long_store.replace(chunks.unpivot_columns(merged))
    return explode_record_values(records).select(
        *RECORD_KEY, "pos", "dtype", "int_value", "float_value"
    )


def compact_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store to one record per chunk and report the lineage of each vector."""
    compacted = (
        _store(spark, data_dir)
        .copy_to(new_work_dir(spark, "compact_fragments"))
        .compact()
    )
    lineage_cols = {
        "source_fragment_id": chunks.version_of,
        "n_superseded": lambda name: (col("holders")[name] - 1).cast("int"),
    }
    vectors = (
        fragments.held(name)["data"].alias(name)
        for name in fragments.vector_names(compacted)
    )
    unwrapped = compacted.withColumn("columns", struct(*vectors))
    return chunks.unpivot_columns(unwrapped, lineage_cols).select(
        *RECORD_KEY,
        *lineage_cols,
        col("data.size").alias("n_values"),
        checksum(extract_typed_vector(col("data"))).alias("checksum"),
    )
