"""Streaming jobs for event data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    year,
)

from eventloom.functions.values import finite_or_null
from eventloom.operators.chunking import assign_chunks
from eventloom.operators.columns import select_flat_columns
from eventloom.schema import COLLISION_ID, DEFAULT_CHUNK_SIZE, MET
from eventloom.sources.event_store import EventStore
from eventloom.sources.ledger import Ledger, Snapshot, union_by_name
from eventloom.streaming.base import STATE_ON_DISK, KeyedTable, StreamJob, Tables

_HOUR_KEY = ["dataset", "hour_start"]
_COLLISION_KEY = [*_HOUR_KEY, *COLLISION_ID]


class ContinuousIngest(StreamJob):
    """Appends micro-batches to an event store as new chunks, continuing each dataset's numbering."""

    def __init__(self, store: EventStore, chunk_size: int = DEFAULT_CHUNK_SIZE) -> None:
        super().__init__(store.ledger)
        self._store, self._chunk_size = store, chunk_size

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_flat_columns(stream_df)[0]

    def apply(self, batch_df: DataFrame, state: Snapshot) -> Tables:
        chunked_df = assign_chunks(
            batch_df, self._chunk_size, first_chunks=self._store.next_chunks()
        )
        return self._store.write_extension(chunked_df, state)

    def read(self) -> DataFrame:
        return self._store.scan()


class LiveHistogram(StreamJob):
    """Commits the cumulative histogram computed by ``fill`` after each micro-batch.

    ``fill`` is the same function that a batch job would use. Only the cells are kept in state.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, output: str, fill: Callable[[DataFrame], DataFrame]
    ) -> None:
        super().__init__(Ledger(spark, output))
        self._fill = fill

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._fill(stream_df)

    def apply(self, batch_df: DataFrame, state: Snapshot) -> Tables:
        return {"histogram": [self.ledger.write(batch_df, "histogram")]}

    def read(self) -> DataFrame:
        return self.ledger.read("histogram")


class HourlyMonitor(StreamJob):
    """Counts events, distinct collisions and failed measurements per dataset and event-time hour.

    Exact distinct counts require every ID seen so far. The IDs and hourly aggregates are held in
    on-disk keyed state, so a micro-batch looks up only its own keys, however late its rows arrive.
    """

    output_mode = "update"
    settings = STATE_ON_DISK

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(Ledger(spark, output))
        self._hours = KeyedTable(self.ledger, "hours", _HOUR_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = stream_df.filter(col("recorded_at").isNotNull())
        timestamped_df = timestamped_df.withColumn(
            "hour_start", _truncate_to_hour(col("recorded_at"))
        )
        events_df = timestamped_df.select(
            *_HOUR_KEY, lit(True).alias("is_event"), finite_or_null(MET).alias("met")
        )
        distinct_collisions_df = (
            timestamped_df.select(_COLLISION_KEY)
            .dropna()
            .dropDuplicates()
            .select(_HOUR_KEY)
        )
        return (
            union_by_name([events_df, distinct_collisions_df])
            .groupBy(_HOUR_KEY)
            .agg(
                count("is_event").alias("n_events"),
                count_if(col("is_event").isNull()).alias("n_collisions"),
                (count("is_event") - count("met")).alias("n_failed"),
                avg("met").alias("mean_met"),
            )
        )

    def apply(self, batch_df: DataFrame, state: Snapshot) -> Tables:
        return self._hours.upsert(state, batch_df)

    def read(self) -> DataFrame:
        return self._hours.read()


def _truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would apply the session time zone."""
    fields = (year(timestamp), month(timestamp), day(timestamp), hour(timestamp))
    return make_timestamp_ntz(*fields, lit(0), lit(0))
