"""Shared scratch space, reliable checkpoints and size checks for joins and collects."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    count,
    lit,
    octet_length,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from eventloom.errors import EventloomError, TooLargeError
from eventloom.functions.values import column
from eventloom.session import SHUFFLE_CLEANUP_CONF, WIDE_ROW_CONF, default_settings

log = logging.getLogger(__name__)

MAX_BROADCAST_BYTES = 64 << 20
MAX_CONCURRENT_JOBS = 4
# Assumed ratio of a table's in-memory size to its compressed size on disk.
_DECOMPRESSION_FACTOR = 16

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch folder that every executor can reach, ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.split("[")[0] != "local":
            raise EventloomError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="eventloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in the shared scratch space."""
    work_dir = f"{get_scratch_dir(spark)}/eventloom/{label}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", label, work_dir)
    return work_dir


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared scratch directory so that it survives executor loss."""
    get_scratch_dir(frame.sparkSession)
    with default_settings(frame.sparkSession, WIDE_ROW_CONF):
        return frame.checkpoint()


def stage_to_parquet(
    frame: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialise ``frame`` as Parquet in the scratch directory and release its shuffle files.

    This uses less disk space than a checkpoint and allows column pruning on read.
    """
    spark = frame.sparkSession
    staging_dir = new_work_dir(spark, label)
    with default_settings(spark, {**WIDE_ROW_CONF, **SHUFFLE_CLEANUP_CONF}):
        frame.write.parquet(
            staging_dir, partitionBy=list(partition_by) or None, compression="zstd"
        )
    return spark.read.schema(frame.schema).parquet(staging_dir)


@dataclass(frozen=True)
class MeasuredFrame:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    bytes: int
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.bytes <= MAX_BROADCAST_BYTES

    def join_side(self, derived: DataFrame | None = None) -> DataFrame:
        """Return the frame, or a ``derived`` one of similar size, with a broadcast hint if small."""
        frame = self.frame if derived is None else derived
        return broadcast(frame) if self.is_small else frame


def checkpoint_with_metrics(frame: DataFrame, **metrics: Column) -> MeasuredFrame:
    """Checkpoint ``frame``, observing its size and any extra ``metrics`` in the same pass."""
    observation = Observation()
    row_bytes = _estimate_row_bytes(
        [(column(f.name), f.dataType) for f in frame.schema]
    )
    aggregates = {"_rows": count("*"), "_bytes": F.sum(row_bytes), **metrics}
    checkpointed = checkpoint(
        frame.observe(observation, *(a.alias(n) for n, a in aggregates.items()))
    )
    observed = dict(observation.get)
    return MeasuredFrame(
        checkpointed, observed.pop("_rows"), observed.pop("_bytes") or 0, observed
    )


def _estimate_row_bytes(fields: Sequence[tuple[Column, DataType]]) -> Column:
    total = lit(8 * len(fields)).cast("long")
    for value, dtype in fields:
        variable_bytes = _estimate_variable_width_bytes(value, dtype)
        if variable_bytes is not None:
            total = total + coalesce(variable_bytes, lit(0))
    return total


def _estimate_variable_width_bytes(value: Column, dtype: DataType) -> Column | None:
    if isinstance(dtype, (StringType, BinaryType)):
        return octet_length(value)
    if isinstance(dtype, StructType):
        return _estimate_row_bytes([(value[f.name], f.dataType) for f in dtype])
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return array_size(value).cast("long") * 8
    if isinstance(dtype, (ArrayType, MapType)):
        return octet_length(to_json(value))
    return None


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Checkpoint a computed join input and add a broadcast hint if its measured size is small.

    Spark cannot estimate an aggregate's size in advance, and would shuffle the events before
    finding out that the other side is small enough to broadcast.
    """
    return checkpoint_with_metrics(frame).join_side()


def broadcast_if_small_on_disk(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its size on disk is small.

    Lookups join on dataset or run, which are heavily skewed keys, so avoiding a shuffle of the
    events should not depend on the session's broadcast threshold.
    """
    disk_bytes = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        broadcast(table)
        if disk_bytes * _DECOMPRESSION_FACTOR <= MAX_BROADCAST_BYTES
        else table
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``TooLargeError`` if there are more than ``limit``."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"more than {limit} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame with known size statistics, without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Submit one independent Spark action per item, so that their stages run concurrently."""
    with default_settings(spark, WIDE_ROW_CONF), ThreadPoolExecutor(
        MAX_CONCURRENT_JOBS
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
