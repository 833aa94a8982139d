"""Skims: filtered event tables for the regions of an analysis."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    when,
    xxhash64,
)

from eventloom.functions.values import any_of, column
from eventloom.operators.chunking import cluster_by_dataset
from eventloom.schema import SOURCE_KEY
from eventloom.sources.ledger import Ledger

_SKIMS, _TOTALS = "skims", "totals"


class SkimStore:
    """Store of selected events at ``path``, partitioned by skim and then by dataset.

    A skim cannot be normalised from its own events, so the pre-selection totals are stored too.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.ledger = Ledger(spark, path)

    def replace(
        self,
        events: DataFrame,
        selections: Mapping[str, Column],
        columns: Sequence[str],
        weight: Column,
    ) -> None:
        """Overwrite the skims with the source key, dataset and ``columns`` of the selected events.

        Skims may overlap. An event is read and shuffled once however many selections it passes, and
        all skims are committed atomically with their totals.
        """
        matched_skims = array(*(when(cut, name) for name, cut in selections.items()))
        selected = events.filter(any_of(selections.values())).select(
            *SOURCE_KEY, "dataset", *map(column, columns), matched_skims.alias("skim")
        )
        exploded = (
            cluster_by_dataset(selected, SOURCE_KEY)
            .withColumn("dataset_hash", xxhash64("dataset"))
            .withColumn("skim", explode(array_compact("skim")))
        )
        totals = events.groupBy("dataset").agg(
            count("*").alias("n_before"), F.sum(weight).alias("sumw_before")
        )

        snapshot = self.ledger.snapshot()
        part = self.ledger.write(
            exploded, _SKIMS, partition_by=["skim", "dataset_hash"]
        )
        with_partition_cols = replace(
            part, schema=f"{part.schema}, skim string, dataset_hash bigint"
        )
        tables = {
            _SKIMS: [with_partition_cols],
            _TOTALS: [self.ledger.write(totals, _TOTALS)],
        }
        self.ledger.commit(snapshot, tables)

    def read(
        self, name: str | None = None, datasets: Collection[str] | None = None
    ) -> DataFrame:
        """Read one skim or all of them, with a ``skim`` column. Other partitions are pruned."""
        events = self.ledger.read(_SKIMS)
        if name is not None:
            events = events.filter(col("skim") == name)
        if datasets is not None:
            partition_filter = col("dataset_hash").isin(
                [xxhash64(lit(d)) for d in datasets]
            )
            events = events.filter(
                partition_filter & col("dataset").isin(list(datasets))
            )
        return events.drop("dataset_hash")

    def totals(self) -> DataFrame:
        """Return each dataset's pre-selection totals, ``n_before`` and ``sumw_before``."""
        return self.ledger.read(_TOTALS)
