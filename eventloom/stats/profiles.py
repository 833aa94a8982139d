"""Multi-column summary statistics, computed in a single pass that shuffles only aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    inline,
    isnan,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
)

from eventloom.functions.values import (
    column,
    finite_or_null,
    typed_literal,
    make_struct,
)


def profile_columns(
    events: DataFrame, columns: Sequence[str], by: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Count null, NaN, infinite and finite values per group and column, and summarize finite ones."""
    unpivoted = posexplode(array(*map(column, columns))).alias("place", "value")
    value = col("value")
    finite_value = col("usable")
    return (
        events.select(*by, unpivoted)
        .withColumn("usable", finite_or_null(value))
        .groupBy(*by, "place")
        .agg(
            get(typed_literal(list(columns), "array<string>"), "place").alias(
                "column_name"
            ),
            (count("*") - count(value)).alias("n_null"),
            count_if(isnan(value)).alias("n_nan"),
            (count(value) - count_if(isnan(value)) - count(finite_value)).alias(
                "n_infinite"
            ),
            count(finite_value).alias("n_finite"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
            stddev_pop(finite_value).alias("stddev_value"),
        )
        .drop("place")
    )


def estimate_quantiles(
    events: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
    by: Sequence[str] = ("dataset",),
) -> DataFrame:
    """Return the exact count and approximate percentiles of finite values per group and column.

    The estimates come from mergeable sketches whose size depends on ``rank_error``.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = [
        make_struct(
            column_name=lit(name),
            n=count(finite_or_null(name)),
            estimates=percentile_approx(
                finite_or_null(name), quantiles, round(1 / rank_error)
            ),
        )
        for name in columns
    ]
    percentile = get(lit(list(percentiles)), "place").alias("pct")
    return (
        events.groupBy(*by)
        .agg(array(*summaries).alias("summaries"))
        .select(*by, inline("summaries"))
        .select(
            *by, "column_name", "n", posexplode("estimates").alias("place", "estimate")
        )
        .select(*by, "column_name", percentile, "n", "estimate")
    )
