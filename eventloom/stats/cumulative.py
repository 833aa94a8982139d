"""Exact, unbinned statistics based on cumulative distribution functions (CDFs).

Ties are pre-aggregated and running sums are computed in slices. This avoids skew, as no single task
has to sort a frequent value or a large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, greatest, when

from eventloom.functions.values import ColumnOrName, column, is_finite, ratio
from eventloom.operators.running import (
    measure_running_aggregates,
    group_total,
    inclusive_running_sum,
    with_running_aggregates,
)
from eventloom.runtime import run_concurrently


def compute_roc_curve(
    events: DataFrame, score: ColumnOrName, is_signal: Column, weight: Column
) -> DataFrame:
    """Compute the count and weighted fraction of each class at or above every finite score."""
    aggregates = []
    running_aggregates = {}
    efficiencies = []
    for name, in_class in {"signal": is_signal, "background": ~is_signal}.items():
        aggregates += [
            count_if(in_class).alias(f"{name}_count"),
            F.sum(when(in_class, weight).otherwise(0.0)).alias(f"{name}_weight"),
        ]
        running_aggregates[f"n_{name}"] = inclusive_running_sum(f"{name}_count")
        running_aggregates[f"{name}_passing"] = inclusive_running_sum(f"{name}_weight")
        running_aggregates[f"{name}_total"] = group_total(f"{name}_weight")
        efficiencies.append(
            ratio(f"{name}_passing", f"{name}_total").alias(f"{name}_eff")
        )

    score_totals = (
        events.filter(is_finite(score))
        .groupBy(column(score).alias("threshold"))
        .agg(*aggregates)
    )
    curve = with_running_aggregates(
        score_totals, [], [desc("threshold")], running_aggregates
    )
    return curve.select("threshold", "n_signal", "n_background", *efficiencies)


def compute_weighted_quantile(
    events: DataFrame,
    value: ColumnOrName,
    weight: ColumnOrName,
    quantile: float,
    by: Sequence[str],
) -> DataFrame:
    """Return each group's smallest value (``threshold``) whose weighted CDF reaches ``quantile``.

    Only finite values with finite, positive weights are included.
    """
    valid_events = events.filter(
        is_finite(value) & is_finite(weight) & (column(weight) > 0)
    )
    value_weights = valid_events.groupBy(*by, column(value).alias("value")).agg(
        F.sum(column(weight)).alias("w")
    )
    running_aggregates = {"below": inclusive_running_sum("w"), "all": group_total("w")}
    cumulative_weights = with_running_aggregates(
        value_weights, by, ["value"], running_aggregates
    )
    candidates = cumulative_weights.filter(col("below") >= col("all") * quantile)
    return candidates.groupBy(*by).agg(F.min("value").cast("double").alias("threshold"))


def compute_ks_distance(
    events: DataFrame, value: ColumnOrName, by: Sequence[str]
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each group and the pooled sample.

    Only finite values are included. A group's empirical CDF is constant between its own values, so
    the maximum difference occurs at or just before one of them. It therefore never needs to be
    evaluated at other groups' values.
    """
    values = events.filter(is_finite(value)).select(*by, column(value).alias("value"))
    running_aggregates = {
        "through": inclusive_running_sum("count"),
        "n": group_total("count"),
    }
    per_group, pooled = run_concurrently(
        events.sparkSession,
        lambda keys: measure_running_aggregates(
            values.groupBy(*keys, "value").count(), keys, ["value"], running_aggregates
        ),
        [by, []],
    )
    cdf_before = (col("through") - col("count")) / col("n")
    cdf_at = col("through") / col("n")
    pooled_cdf = pooled.frame.select(
        "value", cdf_before.alias("pool_before"), cdf_at.alias("pool_at")
    )
    cdf_diff = greatest(
        F.abs(cdf_before - col("pool_before")), F.abs(cdf_at - col("pool_at"))
    )
    return (
        per_group.frame.join(pooled.join_side(pooled_cdf), "value")
        .groupBy(*by)
        .agg(F.max("n").alias("n"), F.max(cdf_diff).alias("distance"))
    )
