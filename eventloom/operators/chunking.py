"""Split each dataset's events into numbered chunks.

An event's ordinal is the number of events before it in its dataset. It is computed in two steps so
that no single task handles a whole large dataset or file. First, blocks of a few thousand entries
are counted and assigned offsets. Then events are ranked within bounded spans of blocks, which
shuffles the events at most once and co-locates the events of each span.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from eventloom.functions.values import column
from eventloom.operators.columns import require_distinct_names
from eventloom.operators.running import (
    measure_running_aggregates,
    row_index,
    exclusive_running_sum,
    group_total,
    with_running_aggregates,
)
from eventloom.runtime import (
    MeasuredFrame,
    broadcast_if_small,
    collect_bounded,
    create_local_dataframe,
    broadcast_if_small_on_disk,
    checkpoint_with_metrics,
)
from eventloom.schema import CHUNK_KEY, DEFAULT_CHUNK_SIZE

# A block covers 2**BLOCK_BITS entries of a file; a span holds at most about 2**SPAN_BITS events.
BLOCK_BITS = 12
SPAN_BITS = 20
# Below this average file size, always shuffle to avoid writing many small files to the store.
MIN_EVENTS_PER_UNMOVED_FILE = 100_000


@dataclass(frozen=True)
class ReadOrder:
    """The sort order of a dataset's events: the ``files`` columns, then the integer ``row``.

    The sort key must be unique within a dataset. ``gapless`` declares that each file's rows are
    numbered consecutively from 0, which allows events to be numbered without a shuffle.
    """

    files: tuple[str, ...] = ("file_id",)
    row: str = "entry"
    gapless: bool = False

    @property
    def file_key(self) -> list[str]:
        """The columns that identify a file of a dataset."""
        return ["dataset", *self.files]

    def part_of_file(self, bits: int) -> Column:
        """Return the event's bucket index within its file, with ``2**bits`` entries per bucket."""
        return shiftright(col(self.row).cast("long"), bits)


def assign_chunks(
    events: DataFrame,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    order: ReadOrder = ReadOrder(),
    first_chunks: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add ``chunkindex`` and ``pos``. Chunks span files; only a dataset's last may be partial.

    Each dataset's chunk indices start at its value in ``first_chunks``, or 0 by default. ``events``
    is read twice and must be deterministic.
    """
    return number_events(
        events, count_blocks(events, order), chunk_size, order, first_chunks
    )


def count_blocks(events: DataFrame, order: ReadOrder) -> MeasuredFrame:
    """Return one row per block with its ``_events`` count and start ``_offset`` in the dataset."""
    block = order.part_of_file(BLOCK_BITS).alias("_block")
    counts = events.groupBy(*order.file_key, block).agg(count("*").alias("_events"))
    aggregates = {"_offset": exclusive_running_sum("_events")}
    sort_cols = [*order.files, "_block"]
    return measure_running_aggregates(
        counts, ["dataset"], sort_cols, aggregates, **_block_totals()
    )


def get_block_chunk_keys(blocks: DataFrame, chunk_size: int) -> DataFrame:
    """Return the key of every chunk that each block overlaps."""
    return blocks.select(
        "dataset", explode(_block_chunk_indices(chunk_size)).alias("chunkindex")
    )


def filter_blocks_in_range(
    blocks: DataFrame, chunks: ChunkRange, chunk_size: int
) -> MeasuredFrame:
    """Return the blocks that overlap ``chunks``, so numbering can skip events in other blocks."""
    indices = _block_chunk_indices(chunk_size)
    overlapping = blocks.filter(
        exists(indices, lambda i: chunks.contains(col("dataset"), i))
    )
    return checkpoint_with_metrics(overlapping, **_block_totals())


def _block_chunk_indices(chunk_size: int) -> Column:
    return spanned_chunk_indices(col("_offset"), col("_events"), chunk_size)


def _block_totals() -> dict[str, Column]:
    event_count = coalesce(F.sum("_events"), lit(0))
    return {"events": event_count, "file_starts": count(when(col("_block") == 0, 1))}


def number_events(
    events: DataFrame,
    blocks: MeasuredFrame,
    chunk_size: int,
    order: ReadOrder,
    first_chunks: Mapping[str, int] | None = None,
) -> DataFrame:
    """Number the events in ``blocks``. The blocks must be contiguous within each dataset."""
    if not 0 < chunk_size < 2**31:
        raise ValueError(
            f"chunk size must be a positive 32-bit integer, not {chunk_size}"
        )
    require_distinct_names([*events.columns, "chunkindex", "pos"])

    events_per_file = blocks.metrics["events"] / max(blocks.metrics["file_starts"], 1)
    if order.gapless and events_per_file >= MIN_EVENTS_PER_UNMOVED_FILE:
        numbered = _number_by_file_offset(events, blocks.frame, order)
    elif blocks.is_small:
        numbered = _rank_by_dataset_span(events, blocks, order)
    else:
        numbered = _rank_by_file_span(events, blocks.frame, order)

    ordinal = col("_ordinal")
    chunkindex = integer_divide(ordinal, chunk_size)
    if first_chunks:
        schema = "dataset string, _first_chunk int"
        chunk_offsets = create_local_dataframe(
            events.sparkSession, first_chunks.items(), schema
        )
        numbered = numbered.join(
            broadcast_if_small_on_disk(chunk_offsets), "dataset", "left"
        )
        chunkindex += coalesce("_first_chunk", lit(0))
    chunk_cols = {
        "chunkindex": chunkindex.cast("int"),
        "pos": (ordinal % chunk_size).cast("int"),
    }
    return numbered.withColumns(chunk_cols).drop(
        *set(numbered.columns) - set(events.columns)
    )


def _number_by_file_offset(
    events: DataFrame, blocks: DataFrame, order: ReadOrder
) -> DataFrame:
    """Add each file's offset to its row numbers, avoiding a shuffle if the file list is small."""
    file_offsets = broadcast_if_small(_merge_blocks(blocks, order.file_key))
    skipped_rows = shiftleft("_first_block", BLOCK_BITS)
    joined = events.join(file_offsets, order.file_key).filter(_in_block_range(order))
    return joined.withColumn("_ordinal", col("_offset") + col(order.row) - skipped_rows)


def _rank_by_dataset_span(
    events: DataFrame, blocks: MeasuredFrame, order: ReadOrder
) -> DataFrame:
    """Broadcast the offsets and shuffle the events into spans that may cross file boundaries."""
    bits = _span_bits(events.sparkSession, blocks.metrics["events"])
    spans = blocks.join_side(
        blocks.frame.withColumn("_span", shiftright("_offset", bits))
    )
    with_block = events.withColumn("_block", order.part_of_file(BLOCK_BITS))
    return _assign_ordinals(
        with_block.join(spans, [*order.file_key, "_block"]), ["dataset", "_span"], order
    )


def _rank_by_file_span(
    events: DataFrame, blocks: DataFrame, order: ReadOrder
) -> DataFrame:
    """Rank events within per-file spans, reusing one shuffle for the offset join and the window."""
    span_key = [*order.file_key, "_span"]
    span_index = shiftright("_block", SPAN_BITS - BLOCK_BITS)
    spans = _merge_blocks(blocks.withColumn("_span", span_index), span_key)
    with_span = events.withColumn("_span", order.part_of_file(SPAN_BITS))
    return _assign_ordinals(
        with_span.join(spans, span_key).filter(_in_block_range(order)), span_key, order
    )


def _merge_blocks(blocks: DataFrame, key: Sequence[str]) -> DataFrame:
    return blocks.groupBy(*key).agg(
        F.min("_offset").alias("_offset"),
        F.min("_block").alias("_first_block"),
        F.max("_block").alias("_last_block"),
    )


def _in_block_range(order: ReadOrder) -> Column:
    return order.part_of_file(BLOCK_BITS).between(
        col("_first_block"), col("_last_block")
    )


def _assign_ordinals(
    events: DataFrame, span_key: Sequence[str], order: ReadOrder
) -> DataFrame:
    window = Window.partitionBy(*span_key).orderBy("_offset", order.row)
    start = F.first("_offset").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return events.withColumn("_ordinal", start + row_number().over(window) - 1)


def _span_bits(spark: SparkSession, events: int) -> int:
    """Return log2 of the span size, balancing large output files against using all cores."""
    events_per_core = events // spark.sparkContext.defaultParallelism
    return min(max(events_per_core.bit_length() - 3, BLOCK_BITS), SPAN_BITS)


def cluster_by_dataset(events: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition events, co-locating each small dataset and spreading large ones evenly.

    Each dataset is salted in proportion to its row count. ``key`` must be unique and end in an
    integer column; events with nearby values in that column stay in the same partition.
    """
    counts = events.groupBy("dataset").agg(count("*").alias("_events"))
    sizes = checkpoint_with_metrics(counts, events=F.sum("_events"))
    bits = _span_bits(events.sparkSession, sizes.metrics["events"] or 0)
    block_hash = xxhash64(*key[:-1], shiftright(key[-1], BLOCK_BITS))
    salt = pmod(block_hash, shiftright("_events", bits) + 1)
    salted = events.join(sizes.join_side(), "dataset", "left").repartition(
        "dataset", salt
    )
    return salted.select(*map(column, events.columns))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))


def spanned_chunk_indices(offset: Column, length: Column, chunk_size: int) -> Column:
    """Return the chunk indices covering ``length`` (at least one) events starting at ``offset``."""
    first, last = (
        integer_divide(ordinal, chunk_size) for ordinal in (offset, offset + length - 1)
    )
    return sequence(first, last)


@dataclass(frozen=True)
class ChunkRange:
    """An inclusive range of chunks from ``first`` to ``last``, ordered by dataset and index."""

    first: Sequence
    last: Sequence

    def contains(self, dataset: Column, chunkindex: Column) -> Column:
        """Build a range predicate from simple comparisons so Parquet statistics can skip data."""
        (low_dataset, low), (high_dataset, high) = self.first, self.last
        lower_bound = (dataset > low_dataset) | (
            (dataset == low_dataset) & (chunkindex >= low)
        )
        upper_bound = (dataset < high_dataset) | (
            (dataset == high_dataset) & (chunkindex <= high)
        )
        return lower_bound & upper_bound

    def select(self, frame: DataFrame) -> DataFrame:
        """Return the rows of ``frame`` whose chunk is in this range."""
        return frame.filter(self.contains(*map(col, CHUNK_KEY)))


NO_CHUNKS = ChunkRange(("", 0), ("", -1))


def split_chunk_ranges(keys: DataFrame, max_ranges: int) -> list[ChunkRange]:
    """Split the distinct chunks in ``keys`` into 1 to ``max_ranges`` evenly sized ranges."""
    if max_ranges < 1:
        raise ValueError("work cannot be divided into less than one share")
    aggregates = {"place": row_index(), "total": group_total(lit(1))}
    ranked = with_running_aggregates(
        keys.select(*CHUNK_KEY).distinct(), [], CHUNK_KEY, aggregates
    )
    key = struct(*CHUNK_KEY)
    bounds = ranked.groupBy(
        integer_divide(col("place") * max_ranges, col("total"))
    ).agg(F.min(key), F.max(key))
    rows = sorted(collect_bounded(bounds, max_ranges, "chunk ranges"))
    return [ChunkRange(tuple(first), tuple(last)) for _, first, last in rows] or [
        NO_CHUNKS
    ]
