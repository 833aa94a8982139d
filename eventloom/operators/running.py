"""Skew-tolerant running aggregates over groups of any size.

A window function assigns each group to one task, which fails when a dataset or run holds a third of
the rows. Instead, rows are range-partitioned into slices of roughly equal size, the window runs
within each slice, and only one subtotal is carried across each slice boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from eventloom.functions.values import ColumnOrName, all_of, column
from eventloom.runtime import MeasuredFrame, checkpoint_with_metrics

_SLICE = "_slice"


def _add(first: Column, second: Column) -> Column:
    return coalesce(first, lit(0)) + coalesce(second, lit(0))


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` from a group's first row to ``end`` rows after the current row."""

    value: Column
    end: int
    aggregate: Callable[[Column], Column] = F.sum
    combine: Callable[[Column, Column], Column] = _add

    def over_rows(self, window: WindowSpec) -> Column:
        """Return the partial aggregate within the row's own slice."""
        frame = window.rowsBetween(Window.unboundedPreceding, self.end)
        return self.aggregate(self.value).over(frame)

    def over_other_slices(self, subtotal: Column, window: WindowSpec) -> Column:
        """Return the partial aggregate contributed by the group's other slices."""
        preceding = self.aggregate(subtotal).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        if self.end != Window.unboundedFollowing:
            return preceding
        following = self.aggregate(subtotal).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        )
        return self.combine(preceding, following)


def exclusive_running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the sum over the group's preceding rows, or 0 for the first row."""
    return RunningAggregate(column(value), -1)


def inclusive_running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the sum over the group's preceding rows and the current row."""
    return RunningAggregate(column(value), Window.currentRow)


def group_total(value: ColumnOrName) -> RunningAggregate:
    """Return the sum over the whole group."""
    return RunningAggregate(column(value), Window.unboundedFollowing)


def row_index() -> RunningAggregate:
    """Return the row's zero-based index within its group."""
    return exclusive_running_sum(lit(1))


def exclusive_running_max(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum over the group's preceding rows, or null for the first row."""
    return RunningAggregate(column(value), -1, F.max, greatest)


def with_running_aggregates(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per ``by`` group. ``order`` must have no ties within a group."""
    return measure_running_aggregates(frame, by, order, aggregates).frame


def measure_running_aggregates(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
    **metrics: Column,
) -> MeasuredFrame:
    """Like ``with_running_aggregates``, but also measure size (for joins) and extra ``metrics``.

    The slices are checkpointed because their boundaries come from sampling and must not change when
    a lost task is retried.
    """
    range_partitioned = frame.repartitionByRange(*by, *order).withColumn(
        _SLICE, spark_partition_id()
    )
    sliced = checkpoint_with_metrics(
        range_partitioned, last_slice=F.max(_SLICE), **metrics
    )

    n_slices = (sliced.metrics["last_slice"] or 0) + 1
    df, carryover = sliced.frame, dict.fromkeys(aggregates, lit(None))
    if n_slices > 1:
        # Hash partitioning would give some tasks several slices and others none.
        df = df.repartitionById(n_slices, _SLICE)
    window = Window.partitionBy(_SLICE, *by).orderBy(*order)
    df = df.withColumns(
        {name: agg.over_rows(window) for name, agg in aggregates.items()}
    )
    if n_slices > 1:
        join_condition = all_of(
            column(key).eqNullSafe(col("_piece")[key]) for key in (_SLICE, *by)
        )
        df = df.join(
            broadcast(_compute_slice_carryover(sliced.frame, by, aggregates)),
            join_condition,
            "left",
        )
        carryover = {name: col("_carry")[name] for name in aggregates}

    totals = {
        name: agg.combine(column(name), carryover[name])
        for name, agg in aggregates.items()
    }
    return replace(
        sliced, frame=df.withColumns(totals).drop(_SLICE, "_piece", "_carry")
    )


def _compute_slice_carryover(
    sliced: DataFrame, by: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute the carryover for groups that span multiple slices (at most two rows per slice)."""
    subtotals = sliced.groupBy(_SLICE, *by).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    group_window = Window.partitionBy(*by)
    carryover_cols = [
        agg.over_other_slices(column(name), group_window.orderBy(_SLICE)).alias(name)
        for name, agg in aggregates.items()
    ]
    return (
        subtotals.select(
            struct(_SLICE, *by).alias("_piece"),
            struct(*carryover_cols).alias("_carry"),
            count("*").over(group_window).alias("_slices"),
        )
        .filter(col("_slices") > 1)
        .drop("_slices")
    )
