"""Reading, validating and rewriting the long store, which has one record per chunk and column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnull, lit

from eventloom.functions.values import finite_or_null
from eventloom.functions.vectors import checksum, count_where, extract_typed_vector
from eventloom.operators import (
    blobs,
    chunks,
    columns,
    record_checks,
    record_rewrites,
    records,
)
from eventloom.operators.bookkeeping import missing_chunk_ranges
from eventloom.plans.common import DERIVED, PHOTONS
from eventloom.runtime import new_work_dir
from eventloom.schema import CHUNK_KEY, JET_PT, MET, RECORD_KEY, WEIGHT
from eventloom.sources.ledger import union_by_name
from eventloom.sources.results import save_reports
from eventloom.sources.tables import read_table, get_table_path
from eventloom.sources.vector_stores import FragmentStore, LongStore

SKIM_MIN_PT = 600
NEW_CHUNK_SIZE = 128


def filter_by_column_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened metadata for all records of selected columns, including superseded ones."""
    column_names = [MET, PHOTONS, "triggerbits", "no_such_column"]
    filtered = records.filter_by_column_name(
        read_table(spark, data_dir, "column_records"), column_names
    )
    flattened = columns.expand_struct(filtered, "data", keep=["record_id", *RECORD_KEY])
    lengths = {"n_ints": array_size("ints"), "n_floats": array_size("floats")}
    return flattened.withColumns(lengths).drop("ints", "floats")


def expand_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's declared size and element type without reading its vector."""
    column_records = read_table(spark, data_dir, "column_records")
    return columns.expand_struct(
        column_records, "data", ["record_id", *RECORD_KEY]
    ).drop("ints", "floats")


def pivot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot four columns into a typed event table, reporting rejected chunks and duplicates."""
    column_types = {
        JET_PT: "double",
        MET: "double",
        PHOTONS: "int",
        "triggerbits": "bigint",
    }
    events, rejected, duplicates = records.records_to_events(
        read_table(spark, data_dir, "column_records"), column_types
    )
    work_dir = new_work_dir(spark, "pivot_columns")
    save_reports(work_dir, rejected_chunks=rejected, repeated_records=duplicates)
    return events


def join_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join long-store base columns with a fragment-store derived column into one event table."""
    base_store = LongStore(spark, get_table_path(data_dir, "column_records"))
    derived_store = FragmentStore(spark, get_table_path(data_dir, "chunk_fragments"))
    joined = chunks.join_chunks(
        base_store.chunks({MET: "double", WEIGHT: "double"}),
        derived_store.chunks([DERIVED]),
    )
    valid, rejected = chunks.validate_chunks(joined)
    save_reports(new_work_dir(spark, "join_layouts"), rejected_chunks=rejected)
    return chunks.expand_chunks(valid)


def decode_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode binary vectors to a typed long store, quarantine corrupt ones, and list all values."""
    decoded, corrupt = blobs.decode_vectors(read_table(spark, data_dir, "vector_blobs"))
    store = LongStore(spark, new_work_dir(spark, "decode_vectors"))
    stored_records = store.replace(decoded, quarantined_blobs=corrupt)
    return records.explode_record_values(stored_records).select(
        col("record_id").alias("blob_id"),
        "pos",
        "column_name",
        "int_value",
        "float_value",
    )


def check_chunk_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chunks whose vector lengths differ from each other or from their declared size."""
    return record_checks.check_chunk_sizes(
        read_table(spark, data_dir, "column_records")
    )


def store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the long store's columns per dataset, with their completeness and data types."""
    return record_checks.store_inventory(read_table(spark, data_dir, "column_records"))


def diff_column_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two latest versions of each rewritten column."""
    return record_checks.diff_column_versions(
        read_table(spark, data_dir, "column_records")
    )


def find_chunk_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chunk index ranges missing from the long or fragment store after a failed load."""
    tables = {"long": "column_records", "fragment": "chunk_fragments"}
    chunk_keys = union_by_name(
        read_table(spark, data_dir, table).select(
            lit(layout).alias("layout"), *CHUNK_KEY
        )
        for layout, table in tables.items()
    )
    return missing_chunk_ranges(chunk_keys, ["layout", "dataset"])


def skim_column_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a long store of events with jet pT >= ``SKIM_MIN_PT`` and summarise its vectors."""
    skimmed, rejected = record_rewrites.skim_records(
        read_table(spark, data_dir, "column_records"),
        JET_PT,
        lambda pt: finite_or_null(pt) >= SKIM_MIN_PT,
    )
    store = LongStore(spark, new_work_dir(spark, "skim_column_store"))
    values = extract_typed_vector(col("data"))
    return store.replace(skimmed, rejected_chunks=rejected).select(
        *RECORD_KEY, "data.size", "data.dtype", checksum(values).alias("checksum")
    )


def rechunk_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the long store with chunks of 128 events and summarise the new vectors."""
    rechunked, rejected = record_rewrites.rechunk_records(
        read_table(spark, data_dir, "column_records"), NEW_CHUNK_SIZE
    )
    store = LongStore(spark, new_work_dir(spark, "rechunk_store"))
    values = extract_typed_vector(col("data"))
    return store.replace(rechunked, rejected_chunks=rejected).select(
        *RECORD_KEY,
        array_size(values).alias("size"),
        count_where(values, isnull).alias("n_null"),
        checksum(values).alias("checksum"),
    )
