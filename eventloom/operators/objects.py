"""Non-tabular results: picklable objects that can be merged with ``+=`` in any order.

They are shuffled and stored as rows with ``dataset`` and ``pickled`` columns. Unpickling can
execute arbitrary code, so load only results that you trust.
"""

from __future__ import annotations

import heapq
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any, Self

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, spark_partition_id
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from eventloom.errors import TooLargeError
from eventloom.operators.chunk_arrays import Table, tables_to_list_array

OBJECTS_SCHEMA = "dataset string, pickled binary"
MAX_OBJECT_BYTES = 256 << 20
FINAL_MERGE_FAN_IN = 32


class SetAccumulator(set):
    """A set whose ``+=`` performs an in-place union."""

    def __iadd__(self, other: Iterable) -> Self:
        self.update(other)
        return self


class Highest:
    """Tracks the ``count`` largest values in descending order, including duplicates."""

    def __init__(self, count: int, values: Iterable[float] = ()) -> None:
        self.count = count
        self.values = heapq.nlargest(count, values)

    def __iadd__(self, other: Highest) -> Self:
        self.values = heapq.nlargest(self.count, self.values + other.values)
        return self


def merge_objects(objects: DataFrame) -> DataFrame:
    """Merge each dataset's objects by tree reduction: per partition, per group, then overall."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_partition_objects(
            pair for batch in batches for pair in _unpickle_batch(batch)
        )

    merged = objects.select("dataset", "pickled").mapInArrow(
        merge_partition, OBJECTS_SCHEMA
    )
    group_id = spark_partition_id() % FINAL_MERGE_FAN_IN
    for partition_keys in (["dataset", "group"], ["dataset"]):
        repartitioned = merged.withColumn("group", group_id).repartition(
            *partition_keys
        )
        merged = repartitioned.mapInArrow(merge_partition, OBJECTS_SCHEMA)
    return merged


def objects_to_rows(
    objects: DataFrame, to_table: Callable[[Any], Table], schema: str
) -> DataFrame:
    """Convert each dataset's object to rows matching ``schema``, on the executors."""
    row_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(row_type))

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = tables_to_list_array(
                (to_table(value) for _, value in _unpickle_batch(batch)), fields
            )
            yield batch.select(["dataset"]).append_column("rows", rows)

    output_schema = (
        StructType().add("dataset", "string").add("rows", ArrayType(row_type))
    )
    return objects.mapInArrow(convert_partition, output_schema).select(
        "dataset", inline("rows")
    )


def load_objects(objects: DataFrame) -> Iterator[tuple[str, Any]]:
    """Fetch ``(dataset, object)`` pairs to the driver, one partition at a time."""
    return (
        (row.dataset, pickle.loads(row.pickled)) for row in objects.toLocalIterator()
    )


def merge_partition_objects(
    pairs: Iterable[tuple[str, Any]],
) -> Iterator[pa.RecordBatch]:
    """Merge one partition's objects by dataset and yield batches matching ``OBJECTS_SCHEMA``."""
    totals: dict[str, Any] = {}
    for dataset, value in pairs:
        totals[dataset] = (
            operator.iadd(totals[dataset], value) if dataset in totals else value
        )
    for dataset, total in totals.items():
        pickled = cloudpickle.dumps(total)
        if len(pickled) > MAX_OBJECT_BYTES:
            raise TooLargeError(
                f"a result object of {len(pickled)} bytes should be a table"
            )
        yield pa.record_batch(
            {"dataset": pa.array([dataset], pa.string()), "pickled": [pickled]}
        )


def _unpickle_batch(batch: pa.RecordBatch) -> Iterator[tuple[str, Any]]:
    for dataset, pickled in zip(batch["dataset"], batch["pickled"]):
        yield dataset.as_py(), pickle.loads(pickled.as_py())
