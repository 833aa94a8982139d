"""Streaming jobs for long records, fragments and per-chunk results that may arrive out of order."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    floor,
    from_json,
    inline,
    lit,
    log2,
    map_values,
    to_json,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventloom.functions.vectors import elementwise
from eventloom.jobs.derive import Derivation
from eventloom.operators.accumulators import CELL_KEY, CELL_SUMS, merge_partials
from eventloom.operators.chunks import MISSING_COLUMN, get_vector
from eventloom.operators.fragments import (
    filter_has_any_column,
    inputs_ready,
    merge_fragments,
)
from eventloom.operators.processors import Processor, chunk_outcomes
from eventloom.operators.records import pivot_columns
from eventloom.schema import CHUNK_KEY
from eventloom.sources.ledger import Ledger, Snapshot, union_by_name
from eventloom.streaming.base import STATE_ON_DISK, KeyedTable, StreamJob, Tables


class ChunkAssembly(StreamJob):
    """Processes a chunk once its required columns have arrived, and reprocesses it on updates.

    The state store holds each chunk's latest vectors, so a micro-batch touches only its own chunks.
    The output has each chunk's ``n_columns``, ``status`` (waiting, mismatch or done) and ``rows``.
    """

    output_mode = "update"
    settings = STATE_ON_DISK

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        processor: Processor,
        side_input: Any = None,
    ) -> None:
        super().__init__(Ledger(spark, output))
        self._processor = processor
        self._side_input = side_input
        self._results = KeyedTable(self.ledger, "chunk_results", CHUNK_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        n_columns = array_size(array_compact(map_values("sizes")))
        return pivot_columns(stream_df, self._processor.columns).withColumn(
            "n_columns", n_columns
        )

    def apply(self, batch_df: DataFrame, state: Snapshot) -> Tables:
        outcomes_df = chunk_outcomes(
            batch_df, self._processor, self._side_input, keep=["n_columns"]
        )
        return self._results.upsert(state, outcomes_df)

    def read(self) -> DataFrame:
        status = (
            when(col("problem").isNull(), "done")
            .when(col("problem.reason") == MISSING_COLUMN, "waiting")
            .otherwise("mismatch")
        )
        return self._results.read().select(
            *CHUNK_KEY, "n_columns", status.alias("status"), "rows"
        )


class LiveDerivation(StreamJob):
    """Maintains one derived vector per chunk, computed from the latest fragments of its inputs.

    A chunk is removed while its inputs are misaligned. ``versions`` identifies the source fragments.
    """

    output_mode = "update"
    settings = STATE_ON_DISK

    def __init__(
        self, spark: SparkSession, output: str, derivation: Derivation
    ) -> None:
        super().__init__(Ledger(spark, output))
        self._derivation = derivation
        self._vectors = KeyedTable(self.ledger, "vectors", CHUNK_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        inputs = self._derivation.inputs
        chunks_df = merge_fragments(filter_has_any_column(stream_df, inputs), inputs)
        values = elementwise(
            self._derivation.formula, [get_vector(name) for name in inputs]
        )
        derived_col = when(inputs_ready(inputs), values).alias(self._derivation.name)
        return chunks_df.select(*CHUNK_KEY, "versions", derived_col)

    def apply(self, batch_df: DataFrame, state: Snapshot) -> Tables:
        return self._vectors.upsert(
            state, batch_df, removed=batch_df[self._derivation.name].isNull()
        )

    def read(self) -> DataFrame:
        return self._vectors.read()


class RunningTotals(StreamJob):
    """Incrementally aggregates histogram cells per dataset from a stream of chunk attempts.

    A newer successful attempt adds its cells and retracts those of the attempt it supersedes.
    Totals track their term count, so a cell is dropped when that reaches zero. They are also
    grouped by magnitude, so retracting an extreme outlier cannot erase small values through
    floating-point rounding. Each chunk's latest successful attempt is held in keyed state, so a
    micro-batch looks up only its own chunks.
    """

    output_mode = "update"
    settings = STATE_ON_DISK

    _BAND_BITS = 16
    _BANDS = tuple(f"{name}_band" for name in CELL_SUMS)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(Ledger(spark, output))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        successful_df = stream_df.where(col("status") == "ok")
        successful_df = successful_df.select(*CHUNK_KEY, "result_id", "payload.cells")
        # Cells are stored in state as an opaque JSON string that Python never deserializes.
        changes_df = (
            successful_df.withColumn("cells", coalesce(to_json("cells"), lit("[]")))
            .groupBy(*CHUNK_KEY)
            .applyInPandasWithState(
                _update_attempt_state,
                "dataset string, sign bigint, cells string",
                "result_id bigint, cells string",
                self.output_mode,
                GroupStateTimeout.NoTimeout,
            )
        )
        return changes_df.withColumn(
            "cells", from_json("cells", successful_df.schema["cells"].dataType)
        )

    def apply(self, batch_df: DataFrame, state: Snapshot) -> Tables:
        previous_totals = self.ledger.scans(state.parts("totals"))
        totals_df = merge_partials(
            union_by_name([self._terms(batch_df), *previous_totals]),
            ["dataset", *CELL_KEY, *self._BANDS],
            ["terms", *CELL_SUMS],
        )
        return {
            "totals": [self.ledger.write(totals_df.where(col("terms") > 0), "totals")]
        }

    def read(self) -> DataFrame:
        return merge_partials(
            self.ledger.read("totals"), ["dataset", *CELL_KEY], CELL_SUMS
        )

    def _terms(self, changes_df: DataFrame) -> DataFrame:
        bands = (floor(log2(F.abs(name)) / self._BAND_BITS) for name in CELL_SUMS)
        return changes_df.select("dataset", "sign", inline("cells")).select(
            "dataset",
            *CELL_KEY,
            *(band.alias(name) for band, name in zip(bands, self._BANDS)),
            col("sign").alias("terms"),
            *((col(name) * col("sign")).alias(name) for name in CELL_SUMS),
        )


def _update_attempt_state(
    chunk: tuple[str, int], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """If a chunk has a newer successful attempt, emit its cells and retract the previous ones."""
    latest_rows = (pdf.loc[pdf["result_id"].idxmax()] for pdf in arrivals)
    result_id, cells = max((int(row["result_id"]), row["cells"]) for row in latest_rows)
    prev_id, prev_cells = state.get if state.exists else (None, "[]")
    if prev_id is None or prev_id < result_id:
        state.update((result_id, cells))
        yield pd.DataFrame(
            {"dataset": chunk[0], "sign": [1, -1], "cells": [cells, prev_cells]}
        )
