"""Normalise and reweight simulated events to match recorded data."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from eventloom.functions.values import event_weight, finite_or_null, alias_columns
from eventloom.operators.catalog import DATA, is_kind
from eventloom.runtime import (
    checkpoint,
    collect_bounded,
    create_local_dataframe,
    checkpoint_with_metrics,
)

MAX_RAKING_CELLS = 100_000


def normalise_to_luminosity(
    events: DataFrame, catalog: DataFrame, luminosity: float
) -> tuple[DataFrame, DataFrame]:
    """Add ``norm_weight``, scaled to sum to cross-section times luminosity per simulated dataset.

    Recorded events get a weight of 1. Datasets that cannot be scaled get null weights and are
    listed in the second DataFrame with a ``reason``.
    """
    totals = events.groupBy("dataset").agg(F.sum(event_weight()).alias("_total"))
    catalog_entries = catalog.select(
        "dataset",
        is_kind(DATA).alias("_recorded"),
        finite_or_null("xsec_pb").alias("_xsec"),
        lit(True).alias("_listed"),
    )
    datasets = checkpoint_with_metrics(totals.join(catalog_entries, "dataset", "left"))

    reason = (
        when(col("_recorded"), None)
        .when(col("_listed").isNull(), "not in the catalog")
        .when(col("_xsec").isNull(), "no finite cross-section")
        .when(col("_total") <= 0, "sum of weights is not positive")
    )
    scaled_weight = event_weight() * col("_xsec") * luminosity / col("_total")
    weight = when(col("_recorded"), 1.0).when(col("_total") > 0, scaled_weight)
    weighted = events.join(datasets.join_side(), "dataset").withColumn(
        "norm_weight", weight
    )
    unscaled = datasets.frame.select("dataset", reason.alias("reason")).dropna()
    return weighted.drop("_total", "_recorded", "_xsec", "_listed"), unscaled


def compute_reweighting_factors(
    events: DataFrame, bin_index: Column, is_target: Column
) -> DataFrame:
    """Compute the ``factor`` per ``bin`` that reweights each dataset to the target distribution.

    ``bin_index`` must have bounded cardinality. The events are scanned once.
    """
    source_dataset = when(~is_target, col("dataset")).alias("dataset")
    counts = events.groupBy(source_dataset, bin_index.alias("bin")).agg(
        count("*").alias("n")
    )
    share = col("n") / F.sum("n").over(Window.partitionBy("dataset"))
    shares = checkpoint(counts.withColumn("sim_share", share))

    is_pooled_target = col("dataset").isNull()
    target = shares.filter(is_pooled_target).select(
        "bin", col("sim_share").alias("data_share")
    )
    return (
        shares.filter(~is_pooled_target)
        .join(target, "bin", "left")
        .fillna({"data_share": 0.0})
        .select("dataset", "bin", "n", "sim_share", "data_share")
        .withColumn("factor", col("data_share") / col("sim_share"))
    )


def rake_weights(
    events: DataFrame, axes: Mapping[str, Column], is_target: Column, sweeps: int
) -> DataFrame:
    """Compute factors that reweight non-target events to the target marginals on all ``axes``.

    Uses iterative proportional fitting. All events in a cell share a factor, so they are counted
    once and the sweeps run on the bounded table of counts. Returns one row per cell containing
    non-target events, with their count ``n`` and their ``factor``.
    """
    counts = events.groupBy(*alias_columns(axes)).agg(
        count_if(~is_target).alias("n"), count_if(is_target).alias("target")
    )
    cells = sorted(collect_bounded(counts, MAX_RAKING_CELLS, "cells to rake"))
    n, target = (
        np.array([cell[name] for cell in cells], float) for name in ("n", "target")
    )
    axis_bins = [
        np.unique([cell[name] for cell in cells], return_inverse=True)[1]
        for name in axes
    ]

    factors = np.ones(len(cells))
    for bins in axis_bins * sweeps:
        current_sums = np.bincount(bins, n * factors)
        target_sums = np.bincount(bins, target)
        factors *= np.divide(
            target_sums,
            current_sums,
            out=np.ones(len(current_sums)),
            where=current_sums != 0,
        )[bins]

    rows = [(*cell[:-1], factor) for cell, factor in zip(cells, factors) if cell.n]
    schema = counts.drop("target").schema.add("factor", "double")
    return create_local_dataframe(events.sparkSession, rows, schema)
