"""Collision bookkeeping: deduplication, lumi section certification, coverage and gap detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    when,
)

from eventloom.functions.values import any_of, column, null_as_false
from eventloom.operators.accumulators import merge_partials
from eventloom.operators.catalog import DATA, is_kind
from eventloom.operators.running import (
    exclusive_running_max,
    measure_running_aggregates,
    row_index,
    with_running_aggregates,
)
from eventloom.runtime import checkpoint, broadcast_if_small_on_disk
from eventloom.schema import COLLISION_ID, SOURCE_KEY

UNKNOWN_RUN = -1


def drop_repeated_collisions(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate collisions, keeping the first by file and entry, and add an ``n_copies`` count.

    Recorded datasets overlap, so they are deduplicated together. Simulated datasets reuse event
    numbers, so each is deduplicated separately. Events with an incomplete ID are always kept.
    Map-side aggregation combines any number of duplicates before the single shuffle.
    """
    recorded = catalog.filter(is_kind(DATA)).select(
        "dataset", lit(True).alias("_recorded")
    )
    dedup_scope = when(col("_recorded").isNull(), col("dataset"))
    has_incomplete_id = any_of(col(name).isNull() for name in COLLISION_ID)
    fallback_keys = [when(has_incomplete_id, col(name)) for name in SOURCE_KEY]
    first_event = min_by(struct(*map(column, events.columns)), struct(*SOURCE_KEY))
    # Sort-based aggregation is fastest with the highest-cardinality key (the event number) first.
    return (
        events.join(broadcast_if_small_on_disk(recorded), "dataset", "left")
        .groupBy(*reversed(COLLISION_ID), dedup_scope, *fallback_keys)
        .agg(first_event.alias("_event"), count("*").alias("n_copies"))
        .select("_event.*", "n_copies")
    )


def filter_certified_events(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Keep events whose lumi section is in a certified range. A null range end is unbounded."""
    ranges = ranges.select(col("runnum").alias("_run"), "first_lumisec", "last_lumisec")
    section = col("lumisec")
    in_range = section.between(col("first_lumisec"), coalesce("last_lumisec", section))
    same_run = col("runnum") == col("_run")
    return events.join(
        broadcast_if_small_on_disk(ranges), same_run & in_range, "left_semi"
    )


def compare_with_quality_flag(events: DataFrame, certified: DataFrame) -> DataFrame:
    """Compare the ``certified`` subset of ``events`` with ``passjson``, per dataset and run."""
    run = coalesce("runnum", lit(UNKNOWN_RUN)).alias("runnum")
    flagged = null_as_false(col("passjson") == 1).cast("int")
    one = lit(1)
    zero = lit(0)
    count_cols = ("n_events", "n_certified", "n_gained", "n_lost")
    # Count every flagged event as lost, then subtract those that are certified.
    event_deltas = events.select("dataset", run, one, zero, zero, flagged)
    certified_deltas = certified.select(
        "dataset", run, zero, one, 1 - flagged, -flagged
    )
    deltas = event_deltas.union(certified_deltas).toDF("dataset", "runnum", *count_cols)
    return merge_partials(deltas, ["dataset", "runnum"], count_cols)


def covered_lumi_ranges(events: DataFrame) -> DataFrame:
    """Return the contiguous ranges of lumi sections that contain events, per dataset and run."""
    run_key = ["dataset", "runnum"]
    valid_events = events.dropna(subset=["runnum", "lumisec"])
    counts = checkpoint(valid_events.groupBy(*run_key, "lumisec", "file_id").count())
    sections = counts.select(*run_key, "lumisec").distinct()
    ranked = measure_running_aggregates(
        sections, run_key, ["lumisec"], {"place": row_index()}
    ).join_side()
    # Gaps and islands: section number minus row index is constant within a contiguous range.
    island_id = (col("lumisec") - col("place")).alias("stretch")
    return (
        counts.join(ranked, [*run_key, "lumisec"])
        .groupBy(*run_key, island_id)
        .agg(
            F.min("lumisec").alias("first_lumisec"),
            F.max("lumisec").alias("last_lumisec"),
            F.sum("count").alias("n_events"),
            count_distinct("file_id").alias("n_files"),
        )
        .drop("stretch")
    )


def missing_chunk_ranges(
    records: DataFrame, by: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Return the ranges of chunk indices missing between 0 and each group's maximum index."""
    index = col("chunkindex")
    present = records.filter(index >= 0).select(*by, index.cast("long")).distinct()
    with_previous = with_running_aggregates(
        present, by, [index], {"previous": exclusive_running_max(index)}
    )
    gap_start = coalesce(col("previous") + 1, lit(0))
    return with_previous.filter(gap_start < index).select(
        *by,
        gap_start.alias("first_missing"),
        (index - 1).alias("last_missing"),
        (index - gap_start).alias("n_missing"),
    )
