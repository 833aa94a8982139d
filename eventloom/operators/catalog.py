"""Filter and enrich events using the dataset catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from eventloom.runtime import broadcast_if_small_on_disk

DATA = "data"
SIGNAL = "signal"
BACKGROUND = "background"
UNKNOWN_PROCESS = "unknown"


def filter_by_kind(events: DataFrame, catalog: DataFrame, *kinds: str) -> DataFrame:
    """Filter events to the given dataset kinds (any known kind by default) and add ``kind``."""
    condition = col("kind").isin(*kinds) if kinds else col("kind").isNotNull()
    return events.join(
        broadcast_if_small_on_disk(catalog.filter(condition).select("dataset", "kind")),
        "dataset",
    )


def with_kind(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``kind`` to all events; it is null for a dataset that the catalog does not classify."""
    return events.join(
        broadcast_if_small_on_disk(catalog.select("dataset", "kind")), "dataset", "left"
    )


def is_kind(kind: str) -> Column:
    """Return a predicate matching rows of the given ``kind``."""
    return col("kind") == kind


def filter_recorded_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the events that the detector recorded, with their columns unchanged."""
    recorded = catalog.filter(is_kind(DATA)).select(col("dataset").alias("_recorded"))
    return events.join(
        broadcast_if_small_on_disk(recorded),
        col("dataset") == col("_recorded"),
        "left_semi",
    )


def with_process(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the ``process`` of each row's dataset, defaulting to ``unknown``."""
    joined = df.join(
        broadcast_if_small_on_disk(catalog.select("dataset", "process")),
        "dataset",
        "left",
    )
    return joined.withColumn("process", coalesce("process", lit(UNKNOWN_PROCESS)))
