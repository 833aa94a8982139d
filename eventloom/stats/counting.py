"""Estimates computed from per-bin event counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    nullif,
    sqrt,
    struct,
    when,
)

from eventloom.functions.axes import Axis
from eventloom.functions.values import ColumnOrName, alias_columns, ratio, in_range
from eventloom.operators.histograms import with_empty_cells


def efficiency(
    events: DataFrame, passes: Column, axes: Mapping[str, Column]
) -> DataFrame:
    """Compute the fraction of passing events per cell, with a one-sigma Wilson score interval."""
    counts = events.groupBy(*alias_columns(axes)).agg(
        count("*").alias("n"), count_if(passes).alias("n_pass")
    )
    n = col("n").cast("double")
    k = col("n_pass").cast("double")
    margin = sqrt(k * (n - k) / n + 0.25)
    return counts.withColumns(
        {
            "efficiency": k / n,
            "eff_low": (k + 0.5 - margin) / (n + 1),
            "eff_high": (k + 0.5 + margin) / (n + 1),
        }
    )


def predict_background_from_sidebands(
    events: DataFrame, first_cut: Column, second_cut: Column, axes: Mapping[str, Column]
) -> DataFrame:
    """Estimate the background passing two independent cuts from the sidebands (ABCD method)."""
    counts = events.groupBy(*alias_columns(axes)).agg(
        count_if(first_cut & second_cut).alias("n_a"),
        count_if(first_cut & ~second_cut).alias("n_b"),
        count_if(~first_cut & second_cut).alias("n_c"),
        count_if(~first_cut & ~second_cut).alias("n_d"),
    )
    b, c, d = (nullif(col(f"n_{region}"), lit(0)).cast("double") for region in "bcd")
    predicted = b * c / d
    error = predicted * sqrt(1 / b + 1 / c + 1 / d)
    return counts.withColumns({"predicted": predicted, "predicted_error": error})


def compare_shapes(
    events: DataFrame, value: ColumnOrName, axis: Axis, is_data: Column, weight: Column
) -> DataFrame:
    """Compare data counts in each in-range bin with simulation normalized to the data total."""
    sum_columns = ("n_data", "sumw", "sumw2")
    simulation_weight = when(is_data, 0.0).otherwise(weight)
    histogram = (
        events.filter(in_range(value, axis.edges[0], axis.edges[-1]))
        .groupBy(axis.index(value).alias("bin"))
        .agg(
            count_if(is_data),
            F.sum(simulation_weight),
            F.sum(simulation_weight * simulation_weight),
        )
        .toDF("bin", *sum_columns)
    )
    bins_with_scale = with_empty_cells(
        histogram, {"bin": axis.inner_bins}, sums=sum_columns
    ).agg(
        collect_list(struct("bin", *sum_columns)).alias("bins"),
        ratio(F.sum("n_data"), F.sum("sumw")).alias("scale"),
    )
    return (
        bins_with_scale.select(inline("bins"), "scale")
        .select("bin", *sum_columns, (col("sumw") * col("scale")).alias("expected"))
        .withColumn("ratio", ratio("n_data", "expected"))
    )
