"""Plans that reshape and inspect tables with one row per event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, get, lit, posexplode

from eventloom.functions.values import column, typed_literal
from eventloom.operators import chunking, chunks, columns
from eventloom.operators.processors import process_chunks
from eventloom.operators.record_checks import store_inventory
from eventloom.plans.common import (
    ANGLE_PLUS_PHOTONS,
    DERIVED,
    JET_ANGLE,
    MEDIUM_CHUNK_SIZE,
    PHOTONS,
    SMALL_CHUNK_SIZE,
)
from eventloom.plans.processors import VectorSummary
from eventloom.runtime import stage_to_parquet, new_work_dir
from eventloom.schema import ANALYSIS_COLUMNS, DTYPE_NAMES, EVENT_KEY, SOURCE_KEY
from eventloom.session import VECTOR_ROW_CONF, default_settings
from eventloom.sources.results import save_reports, save_result
from eventloom.sources.tables import read_table
from eventloom.sources.vector_stores import LongStore
from eventloom.stats import profiles

DELIVERY_SCHEMA = f"""
    file_id bigint not null, entry bigint not null, dataset string not null,
    {JET_ANGLE} float not null, {PHOTONS} int not null, {DERIVED} float not null
"""


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a column that sums each event's second AK4 jet angle and its photon count."""
    input_cols = ANGLE_PLUS_PHOTONS.inputs
    events = read_table(spark, data_dir, "collisions").select(
        *SOURCE_KEY, "dataset", *input_cols
    )
    return columns.derive_column(
        events, DERIVED, input_cols, ANGLE_PLUS_PHOTONS.formula
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of ``derive_column``, ordered by dataset, file and entry."""
    return chunks.preview_events(
        derive_column(spark, data_dir), 10, ["dataset", *SOURCE_KEY]
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform events to a non-nullable schema and quarantine invalid rows."""
    valid_events, invalid_events = columns.conform_schema(
        derive_column(spark, data_dir), DELIVERY_SCHEMA
    )
    save_reports(
        new_work_dir(spark, "conform_schema"), quarantined_events=invalid_events
    )
    return valid_events


def select_flat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scalar columns and return a report with one row per input column."""
    events = read_table(spark, data_dir, "collisions")
    flat_events, skipped_cols = columns.select_flat_columns(events)
    written = save_result(
        new_work_dir(spark, "select_flat_columns"), "events", flat_events
    )

    def build_report(df: DataFrame, names: list[str], is_kept: bool) -> DataFrame:
        positions = typed_literal(
            [events.columns.index(name) for name in names], "array<int>"
        )
        counts = df.agg(array(*(count(column(name)) for name in names)).alias("counts"))
        return counts.select(posexplode("counts").alias("place", "n_values")).select(
            get(typed_literal(names, "array<string>"), "place").alias("column_name"),
            get(positions, "place").alias("column_pos"),
            lit(is_kept).alias("kept"),
            "n_values",
        )

    return build_report(written, written.columns, True).union(
        build_report(events, skipped_cols, False)
    )


def assign_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a chunk and position, using 256-event chunks per dataset in file order."""
    events = read_table(spark, data_dir, "collisions").select("dataset", *SOURCE_KEY)
    return chunking.assign_chunks(events, SMALL_CHUNK_SIZE).select(
        *SOURCE_KEY, *EVENT_KEY
    )


def pack_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per chunk with a vector per analysis column, and summarise the vectors."""
    chunked = chunking.assign_chunks(
        read_table(spark, data_dir, "collisions"), SMALL_CHUNK_SIZE
    )
    packed = chunks.pack_chunks(chunked, ANALYSIS_COLUMNS)
    written = save_result(new_work_dir(spark, "pack_chunks"), "chunks", packed)
    with default_settings(spark, VECTOR_ROW_CONF):
        return stage_to_parquet(
            process_chunks(written, VectorSummary()), "vector_summaries"
        )


def export_long_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the numeric columns of all events to a long-format store and return its inventory.

    This layout suits readers that fetch one column of one chunk at a time.
    """
    events = read_table(spark, data_dir, "collisions")
    numeric_types = {
        name: dtype
        for name, dtype in events.drop(*SOURCE_KEY).dtypes
        if dtype in DTYPE_NAMES
    }
    packed = chunks.pack_chunks(
        chunking.assign_chunks(events, MEDIUM_CHUNK_SIZE), numeric_types
    )
    store = LongStore(spark, new_work_dir(spark, "export_long_store"))
    return store_inventory(store.replace(chunks.unpivot_columns(packed)))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every float column of every dataset, to spot missing columns and failed values."""
    events = read_table(spark, data_dir, "collisions")
    float_cols = [name for name, dtype in events.dtypes if dtype == "float"]
    return profiles.profile_columns(events, float_cols)
