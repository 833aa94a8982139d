"""Estimates based on random sampling and sketches.

All randomness is derived from a hash of the event key, so draws are deterministic regardless of row
order, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    shiftrightunsigned,
    stddev_samp,
    when,
    xxhash64,
)

from eventloom.functions.batches import group_indices_by_label
from eventloom.functions.values import (
    ColumnOrName,
    as_double,
    is_finite,
    typed_literal,
    ratio,
)
from eventloom.operators.accumulators import merge_partials
from eventloom.runtime import collect_bounded, checkpoint_with_metrics
from eventloom.schema import SOURCE_KEY

MAX_OVERLAP_DATASETS = 2_000
_DRAW_LEVELS = 1 << 16
_EVENTS_PER_STEP = 512
_REPLICA_SUMS_SCHEMA = "dataset string, replica bigint, n double, w double, wx double"


def sample_events(
    events: DataFrame, fraction: float, seed: int = 0, key: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Sample each event with probability ``fraction``, independently of its measured values."""
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    uniform = shiftrightunsigned(xxhash64(lit(seed), *key), 11) / float(1 << 53)
    return events.filter(uniform < fraction)


def estimate_dataset_overlap(
    events: DataFrame, id_columns: Sequence[str], precision: int = 14
) -> DataFrame:
    """Estimate the distinct ID counts and their overlap for each pair of datasets.

    Each dataset is reduced to one HyperLogLog sketch of ``2 ** precision`` registers (0.8% error
    at precision 14). Only the sketches are joined, and their number is bounded.
    """
    sketch = hll_sketch_agg(xxhash64(*id_columns), precision).alias("sketch")
    sketches = checkpoint_with_metrics(
        events.dropna(subset=list(id_columns)).groupBy("dataset").agg(sketch)
    )
    rows = collect_bounded(
        sketches.frame.select("dataset"), MAX_OVERLAP_DATASETS, "datasets"
    )
    dataset_names = typed_literal([row.dataset for row in rows], "array<string>")

    left = sketches.frame.toDF("dataset_a", "sketch_a").withColumn(
        "dataset_b",
        explode(F.filter(dataset_names, lambda name: name > col("dataset_a"))),
    )
    right = sketches.join_side(sketches.frame.toDF("dataset_b", "sketch_b"))
    counts = left.join(right, "dataset_b").select(
        "dataset_a",
        "dataset_b",
        hll_sketch_estimate("sketch_a").alias("distinct_a"),
        hll_sketch_estimate("sketch_b").alias("distinct_b"),
        hll_sketch_estimate(hll_union("sketch_a", "sketch_b")).alias("distinct_union"),
    )
    intersection_size = col("distinct_a") + col("distinct_b") - col("distinct_union")
    return counts.withColumn("shared", greatest(intersection_size, lit(0)))


def bootstrap_mean(
    events: DataFrame,
    value: ColumnOrName,
    weight: ColumnOrName,
    replicas: int = 200,
    seed: int = 0,
    key: Sequence[str] = SOURCE_KEY,
) -> DataFrame:
    """Compute the weighted ``mean`` of finite values and its standard ``error`` per dataset.

    Uses the Poisson bootstrap: each event appears in each replica a Poisson(1) number of times, so
    tasks resample their partitions in one pass and shuffle only sums per dataset and replica.
    Datasets and replicas whose total weight is not positive are excluded.
    """
    inputs = events.filter(is_finite(value)).select(
        "dataset",
        xxhash64(lit(seed), *key).alias("seed"),
        as_double(weight).alias("w"),
        (as_double(weight) * as_double(value)).alias("wx"),
    )
    partials = inputs.mapInArrow(
        lambda batches: _compute_replica_sums(batches, replicas), _REPLICA_SUMS_SCHEMA
    )
    replica_sums = merge_partials(partials, ["dataset", "replica"], ["n", "w", "wx"])
    is_original = col("replica") == 0
    mean = ratio("wx", "w")
    return (
        replica_sums.groupBy("dataset")
        .agg(
            F.max(when(is_original, col("n"))).cast("long").alias("n"),
            F.max(when(is_original, mean)).alias("mean"),
            stddev_samp(when(~is_original, mean)).alias("error"),
        )
        .filter(col("mean").isNotNull())
    )


def _compute_replica_sums(
    batches: Iterator[pa.RecordBatch], replicas: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's sums per dataset and replica. Replica 0 is the original sample."""
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    probabilities = (np.arange(_DRAW_LEVELS) + 0.5) / _DRAW_LEVELS
    poisson_lookup = np.searchsorted(poisson_cdf, probabilities).astype(np.uint8)

    sums_by_dataset: dict[str, np.ndarray] = {}
    for batch in batches:
        seeds = batch["seed"].to_numpy().view(np.uint64)
        terms = np.stack(
            [np.ones(len(batch)), batch["w"].to_numpy(), batch["wx"].to_numpy()]
        )
        for dataset, row_indices in group_indices_by_label(batch["dataset"]):
            sums = sums_by_dataset.setdefault(dataset, np.zeros((3, replicas + 1)))
            sums[:, 0] += terms[:, row_indices].sum(axis=1)
            for start in range(0, len(row_indices), _EVENTS_PER_STEP):
                block_indices = row_indices[start : start + _EVENTS_PER_STEP]
                counts = poisson_lookup.take(
                    _generate_uniform_draws(seeds[block_indices], replicas)
                )
                sums[:, 1:] += terms[:, block_indices] @ counts.astype(np.float64)

    for dataset, (n, w, wx) in sums_by_dataset.items():
        key_columns = {"dataset": [dataset] * len(n), "replica": np.arange(len(n))}
        yield pa.record_batch({**key_columns, "n": n, "w": w, "wx": wx})


def _generate_uniform_draws(seeds: np.ndarray, num_draws: int) -> np.ndarray:
    """Generate ``num_draws`` uniform 16-bit integers per seed, four from each SplitMix64 output."""
    increments = np.arange(1, (num_draws + 3) // 4 + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = seeds[:, None] + increments
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    return (state ^ (state >> np.uint64(31))).view(np.uint16)[:, :num_draws]
