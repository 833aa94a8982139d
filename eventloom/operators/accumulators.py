"""Merge per-chunk partial results into a single result."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    transform,
    when,
)

from eventloom.functions.values import make_struct
from eventloom.schema import CHUNK_KEY

MergeFunction = Callable[[Column], Column]
CELL_KEY = ("hist", "xbin", "ybin")
CELL_SUMS = ("sumw", "sumw2")


def merge_partials(
    partials: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] | Mapping[str, MergeFunction],
) -> DataFrame:
    """Aggregate rows by ``keys``. Measures are summed unless mapped to another aggregate."""
    agg_funcs = (
        measures if isinstance(measures, Mapping) else dict.fromkeys(measures, F.sum)
    )
    return partials.groupBy(*keys).agg(
        *(func(col(c)).alias(c) for c, func in agg_funcs.items())
    )


def get_latest_successful_attempts(
    attempts: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the ``result_id`` and payload ``fields`` of each chunk's latest successful attempt.

    Retries and redeliveries are deduplicated before the shuffle, so each chunk counts once.
    """
    return (
        attempts.filter(col("status") == "ok")
        .groupBy(*CHUNK_KEY)
        .agg(
            F.max("result_id").alias("result_id"),
            *(max_by(col("payload")[name], "result_id").alias(name) for name in fields),
        )
    )


def find_failed_chunks(attempts: DataFrame) -> DataFrame:
    """Return attempted chunks that never succeeded and so are missing from the merged result."""
    return (
        attempts.groupBy(*CHUNK_KEY)
        .agg(
            F.max("result_id").alias("last_result_id"),
            bool_or(col("status") == "ok").alias("succeeded"),
        )
        .filter(~col("succeeded"))
        .drop("succeeded")
    )


def get_latest_attempt_cells(attempts: DataFrame) -> DataFrame:
    """Return one row per histogram cell listed in each chunk's latest successful attempt."""
    return get_latest_successful_attempts(attempts, ["cells"]).select(
        *CHUNK_KEY, inline("cells")
    )


def merge_cells(cells: DataFrame) -> DataFrame:
    """Sum cells across chunks and datasets; ``n_chunks`` counts the chunks containing each cell."""
    per_chunk = merge_partials(cells, [*CHUNK_KEY, *CELL_KEY], CELL_SUMS)
    with_counts = per_chunk.withColumn("n_chunks", lit(1))
    return merge_partials(with_counts, CELL_KEY, ["n_chunks", *CELL_SUMS])


@dataclass(frozen=True)
class Accumulator:
    """Defines how to merge one array field of a payload.

    ``entries`` converts a chunk's array into (``item`` string, ``value``) structs. ``merge``
    aggregates the values of each item and must be commutative and associative.
    """

    entries: Callable[[Column], Column]
    merge: MergeFunction = F.sum


def counter_accumulator(
    item_field: str, value_field: str, merge: MergeFunction = F.sum
) -> Accumulator:
    """Create an accumulator of named counters, summed unless another ``merge`` is given."""

    def to_entry(element: Column) -> Column:
        return make_struct(
            item=element[item_field].cast("string"), value=element[value_field]
        )

    return Accumulator(lambda elements: transform(elements, to_entry), merge)


def members() -> Accumulator:
    """Create a set-union accumulator. An item's total is the number of chunks containing it."""

    def to_entry(element: Column) -> Column:
        return make_struct(item=element.cast("string"), value=lit(1).cast("long"))

    return Accumulator(lambda elements: transform(array_distinct(elements), to_entry))


def merge_accumulators(
    partials: DataFrame,
    accumulators: Mapping[str, Accumulator],
    by: Sequence[str] = ("dataset",),
) -> DataFrame:
    """Merge the named array columns into rows of ``accumulator``, ``item`` and ``total``.

    Each item is a separate row, so no task has to hold an entire set in memory.
    """
    accumulator_structs = [
        make_struct(accumulator=lit(name), entries=accumulator.entries(col(name)))
        for name, accumulator in accumulators.items()
    ]
    totals = [
        when(col("accumulator") == name, accumulator.merge(col("value")))
        for name, accumulator in accumulators.items()
    ]
    return (
        partials.select(*by, inline(array(*accumulator_structs)))
        .select(*by, "accumulator", inline("entries"))
        .groupBy(*by, "accumulator", "item")
        .agg(coalesce(*totals).alias("total"))
    )
