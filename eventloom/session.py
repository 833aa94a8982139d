"""Recommended Spark settings for this library. Results do not depend on them."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Whole-stage codegen compiles a stage into one method. With dozens of columns the JVM optimises it
# late or never, and the stage runs up to ten times slower than with one small method per operator.
WIDE_ROW_CONF = {
    "spark.sql.codegen.maxFields": "24",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Without this, shuffle files stay on disk until their plan is garbage collected.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A Python worker holds several copies of each Arrow batch, which can reach 64 MB by default.
SMALL_BATCH_BYTES = 2 << 20
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SMALL_BATCH_BYTES)
}
# By default the Parquet reader decodes 4096 rows per batch, regardless of vector length.
VECTOR_ROW_CONF = {**SMALL_BATCH_CONF, "spark.sql.parquet.columnarReaderBatchSize": "4"}

DEFAULT_CONF = {
    **WIDE_ROW_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, a long-running stream would keep the checkpoints of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression dominates planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class _ConfRefCounts:
    """Counts active ``default_settings`` contexts per session and config key, across threads."""

    def __init__(self) -> None:
        self.blocks: Counter[tuple[SparkSession, str]] = Counter()
        self.lock = threading.Lock()

    def __reduce__(self) -> tuple:
        """Pickle as a new, empty instance.

        This package's modules are serialised with the tasks that use them, but locks cannot be.
        """
        return _ConfRefCounts, ()


_conf_ref_counts = _ConfRefCounts()


def build_session(
    app_name: str = "eventloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Settings are reference counted and unset only when the last context using them exits.
    """
    ref_counts = _conf_ref_counts.blocks
    with _conf_ref_counts.lock:
        acquired_keys = [
            k
            for k in settings
            if ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in acquired_keys:
            if not ref_counts[spark, key]:
                spark.conf.set(key, settings[key])
            ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_ref_counts.lock:
            for key in acquired_keys:
                ref_counts[spark, key] -= 1
                if not ref_counts[spark, key]:
                    del ref_counts[spark, key]
                    spark.conf.unset(key)
