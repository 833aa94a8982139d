"""The long layout: one record per written column of a chunk.

A record has ``record_id``, ``dataset``, ``chunkindex``, ``column_name`` and ``data``, whose vector
is stored in ``ints`` or ``floats``. If a column was written more than once, the latest record
(highest ``record_id``) supersedes the others.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    map_from_entries,
    max_by,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from eventloom.functions.values import (
    typed_literal,
    make_map,
    quote_identifier,
    make_struct,
)
from eventloom.functions.vectors import get_vector_length, extract_typed_vector
from eventloom.operators.chunks import (
    expand_chunks,
    fail_on_problem,
    aggregate_by_chunk,
    pack_slices,
    problem,
    validate_chunks,
    unpivot_columns,
)
from eventloom.operators.columns import require_distinct_names
from eventloom.runtime import collect_bounded, checkpoint_with_metrics
from eventloom.schema import CHUNK_KEY, DTYPE_NAMES, EVENT_KEY, RECORD_KEY

# An aggregation copies every vector in its buffer for each input record. Beyond this many
# columns it is cheaper to deduplicate first and then collect the remaining records.
MAX_COLUMNS_IN_ONE_AGGREGATE = 8


def events_to_records(events: DataFrame, columns: Collection[str]) -> DataFrame:
    """Convert numbered events to one record (``column_name``, ``data``) per chunk and column.

    Slices are packed within their partitions and then concatenated per column, so a task holds
    all columns of one slice or one column of a chunk, never the whole chunk.
    """
    unpivoted = unpivot_columns(
        pack_slices(events, columns), {"pos": lambda _: col("pos")}
    )
    slices = unpivoted.select(*RECORD_KEY, struct("pos", "data.*").alias("slice"))
    sorted_slices = sort_array(collect_list("slice"))
    size = F.sum("slice.size").cast("int")
    data = make_struct(
        size=col("size"),
        dtype=col("slices")[0]["dtype"],
        ints=flatten("slices.ints"),
        floats=flatten("slices.floats"),
    )
    aggregated = aggregate_by_chunk(
        slices, "column_name", slices=sorted_slices, size=size
    )
    return aggregated.select(*RECORD_KEY, data.alias("data"))


def filter_by_column_name(records: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep records whose column name exactly matches one of ``names``, ignoring unknown names."""
    return records.filter(col("column_name").isin(list(names)))


def latest_value(value: Column | str) -> Column:
    """Return an aggregate that selects ``value`` from the record with the highest id."""
    return max_by(value, "record_id")


def find_duplicate_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """List duplicate record keys without reading vectors. With ``strict``, any duplicate fails."""
    duplicates = (
        records.groupBy(*RECORD_KEY)
        .agg(
            count("*").alias("n_records"), F.max("record_id").alias("newest_record_id")
        )
        .filter(col("n_records") > 1)
    )
    if not strict:
        return duplicates
    duplicate_problem = when(
        col("n_records") > 1, problem(col("column_name"), "repeated record")
    )
    return fail_on_problem(duplicates.withColumn("problem", duplicate_problem)).drop(
        "problem"
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the latest for each record key.

    A key-only scan finds the duplicate keys. If that result is small, it is broadcast and no vector
    is shuffled. Otherwise the latest records are selected by a group-by with map-side aggregation.
    """
    duplicates = checkpoint_with_metrics(find_duplicate_records(records))
    if duplicates.is_small:
        latest_records = records.join(
            duplicates.join_side(), list(RECORD_KEY), "left"
        ).filter(col("record_id") == coalesce("newest_record_id", "record_id"))
    else:
        latest_records = records.groupBy(*RECORD_KEY).agg(
            F.max("record_id").alias("record_id"), latest_value("data").alias("data")
        )
    return latest_records.select("record_id", *RECORD_KEY, "data")


def unknown_columns(records: DataFrame, names: Collection[str]) -> DataFrame:
    """List each ``name`` found in no record, without reading vectors. Empty input gives no rows."""
    name_col = col("column_name")
    requested = typed_literal(list(names), "array<string>")
    missing = array_except(
        requested, collect_set(when(name_col.isin(list(names)), name_col))
    )
    aggregated = records.agg(when(count("*") > 0, missing).alias("names"))
    return aggregated.select(explode("names").alias("name"))


def infer_element_types(records: DataFrame, names: Collection[str]) -> dict[str, str]:
    """Infer each column's element type without reading vectors.

    Uses the stored type if all records share one that Spark supports. Otherwise falls back to
    ``bigint``, or to ``double`` if any record contains floats.
    """
    dtype = col("data.dtype")
    spark_types = typed_literal(
        {name: spark_type for spark_type, name in DTYPE_NAMES.items()},
        "map<string,string>",
    )
    common_type = when(
        F.min(dtype) == F.max(dtype), try_element_at(spark_types, F.min(dtype))
    )
    widest_type = when(bool_or(dtype.startswith("float")), "double").otherwise("bigint")
    grouped = filter_by_column_name(records, names).groupBy("column_name")
    inferred_types = dict(
        collect_bounded(
            grouped.agg(coalesce(common_type, widest_type)), len(names), "columns"
        )
    )
    return {name: inferred_types.get(name, "double") for name in names}


def pivot_columns(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot the latest records of ``columns`` (name to element type) into a chunk frame.

    Only those columns are read. Regardless of column count, a task holds one chunk at a time, with
    one vector per column however often the chunk was written. Streaming DataFrames are supported.
    """
    require_distinct_names([*EVENT_KEY, *columns])
    if records.isStreaming or len(columns) <= MAX_COLUMNS_IN_ONE_AGGREGATE:
        return _pivot_by_aggregate(filter_by_column_name(records, columns), columns)
    return _pivot_by_collect(get_typed_records(records, columns), columns)


def get_typed_records(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return the latest records of ``columns`` (name to element type) with their actual ``length``.

    Each vector is cast before any shuffle and stored in the ``slots`` field named after its type.
    """
    latest_records = get_latest_records(filter_by_column_name(records, columns))
    data = col("data")
    target_type = typed_literal(dict(columns), "map<string,string>")[col("column_name")]
    element_types = sorted(set(columns.values()))
    slots = {
        element_type: when(
            target_type == element_type, extract_typed_vector(data, element_type)
        )
        for element_type in element_types
    }
    return latest_records.withColumns(
        {"slots": make_struct(**slots), "length": get_vector_length(data)}
    )


def _pivot_by_collect(
    typed_records: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    vectors = map_from_entries(collect_list(struct("column_name", "slots")))
    sizes = map_from_entries(collect_list(struct("column_name", "length")))
    fields_sql = ", ".join(
        f"vectors.{quote_identifier(name)}.{quote_identifier(element_type)} AS {quote_identifier(name)}"
        for name, element_type in columns.items()
    )
    aggregated = aggregate_by_chunk(typed_records, vectors=vectors, sizes=sizes)
    return aggregated.select(
        *CHUNK_KEY, expr(f"struct({fields_sql})").alias("columns"), "sizes"
    )


def _pivot_by_aggregate(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    def get_latest_for_column(name: str, value: Column) -> Column:
        matches_column = col("column_name") == name
        return max_by(
            when(matches_column, value), when(matches_column, col("record_id"))
        )

    data = col("data")
    vectors = {
        name: get_latest_for_column(name, extract_typed_vector(data, element_type))
        for name, element_type in columns.items()
    }
    sizes = {
        name: get_latest_for_column(name, get_vector_length(data)) for name in columns
    }
    return records.groupBy(*CHUNK_KEY).agg(
        make_struct(**vectors).alias("columns"), make_map(**sizes).alias("sizes")
    )


def records_to_events(
    records: DataFrame, columns: Mapping[str, str], strict: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the typed events for ``columns``, the rejected chunks and the duplicate record keys.

    Misaligned chunks are rejected. With ``strict``, reading the events fails on any misaligned
    chunk or duplicate record.
    """
    duplicates = find_duplicate_records(filter_by_column_name(records, columns), strict)
    valid_chunks, rejected_chunks = validate_chunks(
        pivot_columns(records, columns), strict=strict
    )
    if strict:
        valid_chunks = valid_chunks.join(duplicates, list(CHUNK_KEY), "left_anti")
    return expand_chunks(valid_chunks), rejected_chunks, duplicates


def explode_record_values(records: DataFrame) -> DataFrame:
    """Explode each record to one row per ``pos``, with its ``int_value`` or ``float_value``."""
    value_arrays = (
        coalesce(f"data.{value_type}s", array()).alias(f"{value_type}_value")
        for value_type in ("int", "float")
    )
    passthrough_cols = [name for name in records.columns if name != "data"]
    elements = posexplode(arrays_zip(*value_arrays)).alias("pos", "_element")
    exploded = records.select(*passthrough_cols, "data.dtype", elements)
    return exploded.select(*passthrough_cols, "dtype", "pos", "_element.*")
