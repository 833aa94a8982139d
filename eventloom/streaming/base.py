"""Shared streaming components: file source, exactly-once commits and keyed tables.

No job sets a watermark, because files can arrive weeks late and no row may be dropped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from eventloom.functions.values import column
from eventloom.session import WIDE_ROW_CONF, default_settings
from eventloom.sources.ledger import (
    Ledger,
    Part,
    Snapshot,
    compact_recent_parts,
    union_by_name,
)

Tables = Mapping[str, Sequence[Part]]

# State that holds vectors outgrows the heap, so use RocksDB with changelog checkpointing.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without these, each state partition reserves megabytes of disk and native memory.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
MAX_PARTS = 32


def read_file_stream(
    spark: SparkSession, inbox: str, schema: str | StructType, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``inbox`` and its subdirectories."""
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
        # By default, Spark ignores files more than a week older than the latest one it has seen.
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**options).parquet(inbox)


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch to ledger tables exactly once.

    The batch ID is committed atomically with the batch's output, so a batch that Spark replays
    after a crash is detected. The streaming checkpoint is stored in the ledger's directory so that
    the two always stay together.
    """

    output_mode: ClassVar[str] = "append"
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, ledger: Ledger) -> None:
        self.ledger = ledger

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which run incrementally on Spark-managed state."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, state: Snapshot) -> Tables:
        """Write a prepared micro-batch's changes and return each table's updated list of parts."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and commit a prepared micro-batch unless it has already been committed."""
        state = self.ledger.snapshot()
        if batch_id > state.notes.get("batch_id", -1):
            self.ledger.commit(
                state, self.apply(batch_df, state), {"batch_id": batch_id}
            )
        elif self.output_mode != "append":
            # Spark only commits a micro-batch's state when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` (``availableNow`` if unset)."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.ledger.root}/_stream")
            .foreachBatch(self.deliver)
            .trigger(**trigger)
        )
        with default_settings(
            stream_df.sparkSession, {**WIDE_ROW_CONF, **self.settings}
        ):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key.

    Each batch writes only its own rows, and reads resolve the latest row per key. As parts
    accumulate, recent ones are compacted; an older part is rewritten only once they exceed its size.
    """

    def __init__(self, ledger: Ledger, name: str, key: Sequence[str]) -> None:
        self._ledger = ledger
        self._name = name
        self._key = list(key)

    def exists(self, state: Snapshot) -> bool:
        """Return whether any batch has been applied."""
        return bool(state.parts(self._name))

    def read(
        self, state: Snapshot | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_df``."""
        df = self._ledger.read(self._name, state)
        if keys_df is not None:
            df = df.join(keys_df, self._key, "left_semi")
        return self._newest(df).filter(~col("_removed")).drop("_sequence", "_removed")

    def upsert(
        self, state: Snapshot, rows: DataFrame, removed: Column | bool = False
    ) -> Tables:
        """Upsert ``rows`` (one per key), writing tombstones for those that match ``removed``."""
        versioned_df = rows.withColumns(
            {"_sequence": lit(state.version), "_removed": lit(removed)}
        )
        parts = [*state.parts(self._name), self._ledger.write(versioned_df, self._name)]

        def merge(recent_parts: Sequence[Part]) -> Part:
            merged_df = self._newest(union_by_name(self._ledger.scans(recent_parts)))
            if len(recent_parts) == len(parts):
                # Tombstones are safe to drop: no older part remains to restore a deleted key.
                merged_df = merged_df.filter(~col("_removed"))
            return self._ledger.write(merged_df, self._name)

        compacted = (
            [merge(parts)]
            if len(parts) > MAX_PARTS
            else compact_recent_parts(parts, merge)
        )
        return {self._name: compacted}

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = struct(
            *(column(name) for name in rows.columns if name not in self._key)
        )
        latest_df = rows.groupBy(self._key).agg(
            max_by(values, "_sequence").alias("_values")
        )
        return latest_df.select(*self._key, "_values.*")
