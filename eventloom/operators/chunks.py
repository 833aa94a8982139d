"""Chunk frames: one row per chunk, with one vector per column.

Every storage layout is read into this schema. ``dataset`` and ``chunkindex`` are followed by values
keyed by column name, which are null if the chunk lacks that column:

``columns``
    a struct of the vectors; index *i* across all vectors represents one event
``sizes``
    a map of actual vector lengths, stored separately so length checks do not shuffle the vectors
``dtypes``, ``versions``
    for fragments, structs of each vector's element type and source fragment ID
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collate,
    collect_list,
    format_string,
    inline,
    inline_outer,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
)

from eventloom.functions.values import (
    all_of,
    column,
    typed_literal,
    alias_columns,
    quote_identifier,
    make_struct,
)
from eventloom.functions.vectors import elementwise, to_long_envelope
from eventloom.operators.columns import (
    ValidationResult,
    fail_where,
    require_columns,
    require_distinct_names,
)
from eventloom.schema import CHUNK_KEY, EVENT_KEY

# Column names to read with their stored types, or a mapping of names to target Spark element types.
Columns = Collection[str] | Mapping[str, str]

MISSING_COLUMN = "missing column"
LENGTH_MISMATCH = "length mismatch"
MAX_PREVIEW_EVENTS = 100_000


def get_vector(name: str) -> Column:
    """Return a chunk's vector for the given column."""
    return col(f"columns.{quote_identifier(name)}")


def vector_size(name: str) -> Column:
    """Return the length of a chunk's vector."""
    return col("sizes")[name]


def version_of(name: str) -> Column:
    """Return the ID of the fragment that a chunk's vector came from."""
    return col(f"versions.{quote_identifier(name)}")


def element_types(chunks: DataFrame) -> dict[str, str]:
    """Map each vector name in a chunk frame to its element type."""
    fields = chunks.schema["columns"].dataType
    return {field.name: field.dataType.elementType.simpleString() for field in fields}


def chunk_length() -> Column:
    """Return the length of a chunk's longest vector."""
    return array_max(map_values("sizes"))


def build_chunk_frame(
    frame: DataFrame, vectors: Mapping[str, Column], length: Column, *extra_columns: str
) -> DataFrame:
    """Build a chunk frame from a DataFrame with one row per chunk and equal-length vectors."""
    require_distinct_names([*EVENT_KEY, *vectors])
    names = typed_literal(list(vectors), "array<string>")
    sizes = map_from_arrays(names, array_repeat(length, len(vectors)))
    return frame.select(
        *CHUNK_KEY,
        make_struct(**vectors).alias("columns"),
        sizes.alias("sizes"),
        *extra_columns,
    )


def typed_columns(columns: Columns) -> list[Column]:
    """Return the named event columns, cast to their declared types if provided."""
    if isinstance(columns, Mapping):
        return [column(name).cast(dtype).alias(name) for name, dtype in columns.items()]
    return [column(name) for name in columns]


def with_element_types(chunks: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the vectors of a chunk frame to the given element types."""
    vectors = {
        name: get_vector(name).cast(f"array<{dtype}>") for name, dtype in types.items()
    }
    return chunks.withColumn("columns", make_struct(**vectors)).drop("dtypes")


def aggregate_by_chunk(
    frame: DataFrame, *subkeys: str, **aggregates: Column
) -> DataFrame:
    """Aggregate by chunk using a sort-based aggregate, so each task holds one chunk at a time.

    Spark's hash aggregate would buffer up to 128 chunks on the heap, regardless of their size.
    It cannot hash case-insensitive strings, so a redundant collated key forces a sort in any
    session, and sorts spill based on size in bytes. ``subkeys`` split each chunk into subgroups.
    """
    unhashable = collate("dataset", "UTF8_LCASE").alias("_unhashable")
    by_chunk = frame.repartition(*CHUNK_KEY, *subkeys).groupBy(
        *CHUNK_KEY, *subkeys, unhashable
    )
    return by_chunk.agg(*alias_columns(aggregates)).drop("_unhashable")


def pack_chunks(
    events: DataFrame, columns: Columns, overlays: Sequence[DataFrame] = ()
) -> DataFrame:
    """Pack ``columns`` of indexed events into a chunk frame.

    Whole rows are collected and sorted together, so nulls keep their positions and vectors stay
    aligned regardless of shuffle order. Group size is bounded by the chunk size.

    ``overlays`` add or override columns, and each must cover all events of a chunk or none.
    They are unioned with the events and grouped in the same shuffle, which avoids a join.
    """
    available = [name for table in (events, *overlays) for name in table.columns]
    require_columns(available, [*EVENT_KEY, *columns], "packing")
    values = dict(zip(columns, typed_columns(columns)))

    def nest_rows(table: DataFrame, alias: str) -> tuple[DataFrame, dict[str, Column]]:
        table_columns = set(table.columns)
        names = [name for name in columns if name in table_columns]
        rows = struct("pos", *(values[name] for name in names)).alias(alias)
        return table.select(*CHUNK_KEY, rows), {
            name: col(alias)[name] for name in names
        }

    unioned, vectors = nest_rows(events, "rows")
    length = array_size("rows")
    aliases = [f"overlay{index}" for index in range(len(overlays))]
    for overlay, alias in zip(overlays, aliases):
        rows, overlay_vectors = nest_rows(overlay, alias)
        unioned = unioned.unionByName(rows, allowMissingColumns=True)
        for name, new in overlay_vectors.items():
            old = vectors.get(name, array_repeat(lit(None), length))
            vectors[name] = when(array_size(alias) > 0, new).otherwise(old)

    aggregates = {
        alias: sort_array(collect_list(alias)) for alias in ("rows", *aliases)
    }
    return build_chunk_frame(
        aggregate_by_chunk(unioned, **aggregates),
        {n: vectors[n] for n in columns},
        length,
    )


def pack_slices(events: DataFrame, columns: Collection[str]) -> DataFrame:
    """Like ``pack_chunks``, but emit one row per run of consecutive events, starting at ``pos``.

    No shuffle is needed, and no row exceeds one Arrow batch. Events may arrive in any order, but
    the order produced by ``assign_chunks`` yields the fewest rows.
    """
    names = list(columns)
    require_columns(events.columns, [*EVENT_KEY, *names], "packing")
    require_distinct_names([*EVENT_KEY, *names])

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            dataset = batch["dataset"].dictionary_encode(null_encoding="encode").indices
            same_chunk = (np.diff(dataset) == 0) & (np.diff(batch["chunkindex"]) == 0)
            is_consecutive = same_chunk & (np.diff(batch["pos"]) == 1)
            offsets = pa.array(
                [0, *(np.flatnonzero(~is_consecutive) + 1), len(batch)], pa.int32()
            )
            vectors = [pa.ListArray.from_arrays(offsets, batch[name]) for name in names]
            keys = batch.select(EVENT_KEY).take(offsets[:-1])
            yield keys.append_column(
                "columns", pa.StructArray.from_arrays(vectors, names)
            )

    rows = events.select(*EVENT_KEY, *typed_columns(names))
    arrays = make_struct(**{name: array(column(name)) for name in names}).alias(
        "columns"
    )
    packed = rows.mapInArrow(
        pack_batches, rows.select(*EVENT_KEY, arrays).schema.toNullable()
    )
    return build_chunk_frame(
        packed,
        {n: get_vector(n) for n in names},
        array_size(get_vector(names[0])),
        "pos",
    )


def expand_chunks(
    chunks: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Explode aligned chunks into event rows without a shuffle. Missing vectors yield nulls.

    ``extra_columns`` adds chunk-level values to each event. Misaligned vectors fail the job; call
    ``validate_chunks`` first to filter them out instead.
    """
    events = _expand(
        flag_chunks(chunks), guard_against_problem(_positions()), extra_columns or {}
    )
    return events.filter(col("pos").isNotNull())


def expand_flagged(flagged: DataFrame) -> DataFrame:
    """Explode valid chunks into events, and emit a single row for each chunk with a ``problem``.

    A job that saves these rows, or a subset of them, can call ``split_on_problem`` afterwards to
    get both its result and its error report from a single scan of the vectors.
    """
    is_valid = col("problem").isNull()
    positions = when(is_valid, _positions()).otherwise(array(lit(0)))
    events = _expand(flagged, positions, {"problem": col("problem")})
    return events.filter(col("pos").isNotNull())


def _positions() -> Column:
    return when(chunk_length() > 0, sequence(lit(0), chunk_length() - 1))


def _expand(
    chunks: DataFrame, positions: Column, extra_columns: Mapping[str, Column]
) -> DataFrame:
    vectors = (
        coalesce(get_vector(name), array()).alias(name)
        for name in element_types(chunks)
    )
    events = arrays_zip(positions.alias("pos"), *vectors)
    # With a plain ``inline``, Spark would zip the vectors a second time to check for empty arrays.
    zipped = chunks.select(
        *CHUNK_KEY, events.alias("_events"), *alias_columns(extra_columns)
    )
    return zipped.select(*CHUNK_KEY, inline_outer("_events"), *extra_columns)


def problem(column_name: Column, reason: str) -> Column:
    """Build a struct with the column that failed validation and the reason."""
    return make_struct(column_name=column_name, reason=lit(reason))


def flag_chunks(
    chunks: DataFrame, required: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Add a ``problem`` column, null if all ``required`` vectors exist and all lengths match.

    A length mismatch is reported against the shortest vector, with ties broken by name.
    """
    require_columns(element_types(chunks), required, "the chunk check")
    sizes = map_values("sizes")
    shortest = array_min(
        map_keys(map_filter("sizes", lambda _, n: n == array_min(sizes)))
    )
    first_problem = coalesce(
        *(
            when(vector_size(n).isNull(), problem(lit(n), MISSING_COLUMN))
            for n in required
        ),
        when(array_min(sizes) < array_max(sizes), problem(shortest, LENGTH_MISMATCH)),
    )
    flagged = chunks.withColumn("problem", first_problem)
    return fail_on_problem(flagged) if strict else flagged


def fail_on_problem(flagged: DataFrame) -> DataFrame:
    """Fail any action on the first chunk with a ``problem``, reporting the chunk and column."""
    return fail_where(flagged, col("problem").isNotNull(), _problem_message())


def guard_against_problem(value: Column) -> Column:
    """Wrap ``value`` so that evaluating it raises an error for a chunk with a ``problem``.

    Spark may push a filter below the join that would have removed an invalid chunk. This check
    runs only on chunks that are actually used.
    """
    return when(col("problem").isNull(), value).otherwise(
        raise_error(_problem_message())
    )


def _problem_message() -> Column:
    template = "%s in dataset '%s', chunk %s, column '%s'"
    return format_string(template, "problem.reason", *CHUNK_KEY, "problem.column_name")


def split_on_problem(flagged: DataFrame, strict: bool = False) -> ValidationResult:
    """Split into valid chunks and an error report of chunk key, ``column_name`` and ``reason``.

    With ``strict``, reading either DataFrame fails if any chunk has a problem.
    """
    flagged = fail_on_problem(flagged) if strict else flagged
    is_valid = col("problem").isNull()
    return ValidationResult(
        flagged.filter(is_valid).drop("problem"),
        flagged.filter(~is_valid).select(*CHUNK_KEY, "problem.*"),
    )


def validate_chunks(
    chunks: DataFrame, required: Sequence[str] = (), strict: bool = False
) -> ValidationResult:
    """Reject chunks that lack a required vector or are misaligned, or fail if ``strict``."""
    return split_on_problem(flag_chunks(chunks, required, strict))


def derive_vector(
    chunks: DataFrame,
    name: str,
    inputs: Sequence[str],
    formula: Callable[..., Column],
    strict: bool = True,
) -> DataFrame:
    """Apply ``formula`` elementwise to ``inputs`` and return a chunk frame with only that vector.

    A chunk with missing or misaligned inputs fails the job if ``strict``. Otherwise it gets a null
    vector and a ``problem``.
    """
    values = elementwise(formula, [get_vector(n) for n in inputs])
    values = (
        guard_against_problem(values)
        if strict
        else when(col("problem").isNull(), values)
    )
    extra_columns = () if strict else ("problem",)
    return build_chunk_frame(
        flag_chunks(chunks, inputs),
        {name: values},
        vector_size(inputs[0]),
        *extra_columns,
    )


def join_chunks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine the columns of two chunk frames with a full outer join on the chunk key."""
    require_distinct_names([*element_types(left), *element_types(right)])
    joined = left.alias("a").join(right.alias("b"), list(CHUNK_KEY), "full")
    columns = struct("a.columns.*", "b.columns.*")
    sizes = coalesce(map_concat("a.sizes", "b.sizes"), "a.sizes", "b.sizes")
    return joined.select(*CHUNK_KEY, columns.alias("columns"), sizes.alias("sizes"))


def unpivot_columns(
    chunks: DataFrame,
    extra_columns: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Unpivot to long format, with one (``column_name``, ``data``) row per non-null vector.

    ``extra_columns`` maps output names to functions of the vector name, such as ``version_of``.
    """
    records = []
    for name, element_type in element_types(chunks).items():
        dtype = col("dtypes")[name] if "dtypes" in chunks.columns else None
        data = to_long_envelope(get_vector(name), element_type, dtype)
        extra_fields = {
            alias: func(name) for alias, func in (extra_columns or {}).items()
        }
        record = make_struct(column_name=lit(name), data=data, **extra_fields)
        records.append(when(get_vector(name).isNotNull(), record))
    unpivoted = chunks.select(*CHUNK_KEY, inline(array(*records)))
    return unpivoted.filter(col("column_name").isNotNull())


def preview_events(
    events: DataFrame, n: int = 10, key: Sequence[str] = EVENT_KEY
) -> DataFrame:
    """Return the first ``n`` events ordered by ``key``. Each task keeps only its own top ``n``."""
    if not 0 <= n <= MAX_PREVIEW_EVENTS:
        raise ValueError(f"a preview shows 0 to {MAX_PREVIEW_EVENTS} events")
    return events.orderBy(*key).limit(n)


def preview_chunks(chunks: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` events from the valid chunks.

    These events fall within the first ``n`` non-empty chunks. Those chunks are identified from the
    lengths alone, and only their vectors are materialized.
    """
    non_empty = validate_chunks(chunks).accepted.filter(chunk_length() > 0)
    keys = preview_events(non_empty.select(*CHUNK_KEY), n, CHUNK_KEY).collect()
    # IN filters on literals are pushed down to the Parquet reader, which skips other row groups.
    key_filter = all_of(
        col(name).isin(list({row[name] for row in keys})) for name in CHUNK_KEY
    )
    return preview_events(expand_chunks(non_empty.filter(key_filter)), n)
