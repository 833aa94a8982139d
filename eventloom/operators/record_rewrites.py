"""Filtering and rechunking of a long-layout store, keeping all columns aligned.

Column names are stored as row values, so both rewrites work record by record. No task collects all
columns of a chunk, and no vector is exploded into rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    lag,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from eventloom.functions.values import make_struct
from eventloom.functions.vectors import (
    positions_where,
    get_vector_length,
    take,
    extract_typed_vector,
)
from eventloom.operators.chunking import spanned_chunk_indices
from eventloom.operators.chunks import (
    MISSING_COLUMN,
    fail_on_problem,
    problem,
    split_on_problem,
)
from eventloom.operators.columns import ValidationResult
from eventloom.operators.record_checks import length_problem, length_aggregates
from eventloom.operators.records import get_latest_records
from eventloom.operators.running import (
    exclusive_running_sum,
    group_total,
    with_running_aggregates,
)
from eventloom.runtime import broadcast_if_small, checkpoint, checkpoint_with_metrics
from eventloom.schema import CHUNK_KEY, RECORD_KEY


def skim_records(
    records: DataFrame,
    column_name: str,
    predicate: Callable[[Column], Column],
    strict: bool = False,
) -> ValidationResult:
    """Filter every vector to the events whose value in ``column_name`` satisfies ``predicate``.

    Chunk keys, record ids and element types are preserved. Chunks with no match are dropped.
    """
    latest_records = get_latest_records(records)
    data = col("data")
    selected = when(
        col("column_name") == column_name,
        positions_where(extract_typed_vector(data), predicate),
    )
    chunk_summaries = (
        latest_records.select(
            *RECORD_KEY,
            get_vector_length(data).alias("length"),
            selected.alias("selected"),
        )
        .groupBy(*CHUNK_KEY)
        .agg(
            *length_aggregates(col("length")),
            any_value("selected", True).alias("selected"),
        )
    )
    missing_column_problem = when(
        col("selected").isNull(), problem(lit(column_name), MISSING_COLUMN)
    )
    flagged = chunk_summaries.select(
        *CHUNK_KEY,
        "selected",
        coalesce(missing_column_problem, length_problem()).alias("problem"),
    )
    checkpointed = checkpoint_with_metrics(
        fail_on_problem(flagged) if strict else flagged
    )
    valid_chunks, rejected_chunks = split_on_problem(checkpointed.frame)

    positions = col("selected")
    selections = checkpointed.join_side(valid_chunks.filter(array_size(positions) > 0))
    filtered_data = make_struct(
        size=array_size(positions),
        dtype=data["dtype"],
        ints=take(data["ints"], positions),
        floats=take(data["floats"], positions),
    )
    filtered_records = latest_records.join(selections, list(CHUNK_KEY)).select(
        "record_id", *RECORD_KEY, filtered_data.alias("data")
    )
    return ValidationResult(filtered_records, rejected_chunks)


def rechunk_records(
    records: DataFrame, chunk_size: int, strict: bool = False
) -> ValidationResult:
    """Regroup each dataset's events into chunks of ``chunk_size``, preserving their order.

    Every new chunk gets every column of its dataset, with nulls for events that lacked it. A new
    vector keeps exact integer values unless one of its source vectors contains floats.
    """
    if chunk_size < 1:
        raise ValueError("chunk size must be positive")
    latest_records = get_latest_records(records)
    vector_metadata = checkpoint(
        latest_records.select(
            *RECORD_KEY,
            get_vector_length(col("data")).alias("length"),
            "data.dtype",
            col("data.floats").isNotNull().alias("is_float"),
        )
    )
    flagged = (
        vector_metadata.groupBy(*CHUNK_KEY)
        .agg(*length_aggregates(col("length")))
        .select(
            *CHUNK_KEY,
            col("max_length").alias("length"),
            length_problem().alias("problem"),
        )
    )
    valid_chunks, rejected_chunks = split_on_problem(
        fail_on_problem(flagged) if strict else flagged
    )
    aggregates = {
        "offset": exclusive_running_sum("length"),
        "total": group_total("length"),
    }
    chunk_offsets = with_running_aggregates(
        valid_chunks, ["dataset"], ["chunkindex"], aggregates
    )
    overlaps = checkpoint_with_metrics(
        _compute_chunk_overlaps(chunk_offsets, chunk_size)
    )

    slices = _slice_vectors(latest_records.join(overlaps.join_side(), list(CHUNK_KEY)))
    padding = _build_padding_slices(
        vector_metadata.join(valid_chunks, list(CHUNK_KEY), "left_semi"), overlaps.frame
    )
    return ValidationResult(
        _concat_slices(slices.unionByName(padding)), rejected_chunks
    )


def _compute_chunk_overlaps(chunks: DataFrame, chunk_size: int) -> DataFrame:
    """Return one row per overlapping pair of old and new chunks.

    They share ``count`` events, starting at ``source`` in the old chunk and ``target`` in the new.
    """
    offset, length = col("offset"), col("length")
    new_start = col("new_chunk") * chunk_size
    overlap_start = greatest(offset, new_start)
    overlap_end = least(offset + length, new_start + chunk_size)
    return (
        chunks.filter(length > 0)
        .withColumn(
            "new_chunk", explode(spanned_chunk_indices(offset, length, chunk_size))
        )
        .select(
            *CHUNK_KEY,
            "new_chunk",
            (overlap_start - offset).cast("int").alias("source"),
            (overlap_start - new_start).cast("int").alias("target"),
            (overlap_end - overlap_start).cast("int").alias("count"),
            least(col("total") - new_start, lit(chunk_size))
            .cast("int")
            .alias("new_size"),
        )
    )


def _slice_vectors(record_overlaps: DataFrame) -> DataFrame:
    def slice_field(field: str) -> Column:
        return F.slice(f"data.{field}", col("source") + 1, col("count")).alias(field)

    new_key = ("dataset", col("new_chunk").alias("chunkindex"), "column_name")
    return record_overlaps.select(
        *new_key,
        "target",
        "count",
        "data.dtype",
        slice_field("ints"),
        slice_field("floats"),
    )


def _build_padding_slices(vector_metadata: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Build an empty trailing slice per new vector, so each exists and is padded to full length."""
    widest_type = F.max(struct("is_float", "dtype")).alias("widest")
    column_types = broadcast_if_small(
        vector_metadata.groupBy("dataset", "column_name").agg(widest_type)
    )
    is_float = col("widest.is_float")
    return (
        overlaps.filter(col("target") == 0)
        .join(column_types, "dataset")
        .select(
            "dataset",
            col("new_chunk").alias("chunkindex"),
            "column_name",
            col("new_size").alias("target"),
            lit(0).alias("count"),
            "widest.dtype",
            when(~is_float, array()).cast("array<bigint>").alias("ints"),
            when(is_float, array()).cast("array<double>").alias("floats"),
        )
    )


def _concat_slices(slices: DataFrame) -> DataFrame:
    """Concatenate the slices of each new vector, filling the gaps before them with nulls."""
    window = Window.partitionBy(*RECORD_KEY).orderBy("target")
    gap = col("target") - lag(col("target") + col("count"), 1, 0).over(window)

    def aggregate_preferring_nonempty(
        aggregate: Callable[[Column], Column], value: Column
    ) -> Column:
        return coalesce(aggregate(when(col("count") > 0, value)), aggregate(value))

    slice_struct = struct("target", "gap", "ints", "floats")
    aggregated = (
        slices.withColumn("gap", gap)
        .groupBy(*RECORD_KEY)
        .agg(
            sort_array(collect_list(slice_struct)).alias("pieces"),
            F.max("target").alias("size"),
            aggregate_preferring_nonempty(F.max, col("floats").isNotNull()).alias(
                "is_float"
            ),
            aggregate_preferring_nonempty(F.min, col("dtype")).alias("first_dtype"),
            aggregate_preferring_nonempty(F.max, col("dtype")).alias("last_dtype"),
        )
    )

    def build_vector(element_type: str) -> Column:
        def pad_slice(vector_slice: Column) -> Column:
            nulls = array_repeat(lit(None).cast(element_type), vector_slice["gap"])
            return concat(nulls, extract_typed_vector(vector_slice, element_type))

        return flatten(transform("pieces", pad_slice))

    is_float = col("is_float")
    dtype = (
        when(col("first_dtype") == col("last_dtype"), col("first_dtype"))
        .when(is_float, "float64")
        .otherwise("int64")
    )
    data = make_struct(
        size=col("size"),
        dtype=dtype,
        ints=when(~is_float, build_vector("bigint")),
        floats=when(is_float, build_vector("double")),
    )
    return aggregated.select(*RECORD_KEY, data.alias("data"))
