"""Operators for evaluating event selection cuts. A null cut result is treated as a failure."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    row_number,
    when,
)

from eventloom.functions.values import (
    ColumnOrName,
    all_of,
    as_double,
    column,
    null_as_false,
    is_finite,
    make_struct,
)
from eventloom.operators.histograms import (
    Fill,
    cumulative_sum,
    fill_many,
    with_empty_cells,
)

# Largest rank for which Spark limits each group before the shuffle (windowGroupLimitThreshold).
MAX_TOP_EVENTS = 1000


def cutflow(
    events: DataFrame,
    cuts: Mapping[str, Column],
    weight: Column,
    by: Sequence[str] = ("dataset",),
) -> DataFrame:
    """Compute the event count and weight sums remaining after each successive cut.

    Step 0 is ``all``, and ``n_alone`` counts the events passing a cut regardless of the others.
    Events are pre-aggregated by a bitmask of the cuts they pass, so the per-event cost is nearly
    independent of the number of steps.
    """
    if len(cuts) > 62:
        raise ValueError("a cutflow has at most 62 cuts")
    bits = [
        when(cut, 1 << step).otherwise(0) for step, cut in enumerate(cuts.values(), 1)
    ]
    pattern_totals = events.groupBy(
        *by, sum(bits, lit(1).cast("long")).alias("pattern")
    ).agg(
        count("*").alias("n"),
        F.sum(weight).alias("sumw"),
        F.sum(weight * weight).alias("sumw2"),
    )
    steps = [
        make_struct(
            step=lit(step),
            cut_name=lit(name),
            own=lit(1 << step).cast("long"),
            so_far=lit((2 << step) - 1).cast("long"),
        )
        for step, name in enumerate(["all", *cuts])
    ]

    def sum_passing(metric: str, mask_col: str) -> Column:
        passes = col("pattern").bitwiseAND(col(mask_col)) == col(mask_col)
        return F.sum(when(passes, col(metric)).otherwise(0))

    return (
        pattern_totals.select("*", inline(array(*steps)))
        .groupBy(*by, "step", "cut_name")
        .agg(
            *(
                sum_passing(metric, "so_far").alias(metric)
                for metric in ("n", "sumw", "sumw2")
            ),
            sum_passing("n", "own").alias("n_alone"),
        )
    )


def n_minus_one(
    events: DataFrame,
    cuts: Mapping[str, Column],
    bins: Mapping[str, Column],
    weight: Column,
    by: Sequence[str] = ("dataset",),
) -> DataFrame:
    """Histogram each ``quantity`` in ``bins``, applying all cuts except the one with its name."""
    num_failed = sum((~null_as_false(cut)).cast("int") for cut in cuts.values())
    failed_cut = coalesce(
        *(when(~null_as_false(cut), name) for name, cut in cuts.items())
    )
    candidates = events.filter(num_failed <= 1).withColumn("_failed", failed_cut)
    fills = [
        Fill(
            {"quantity": name, "bin": index},
            coalesce("_failed", lit(name)) == name,
            weight,
        )
        for name, index in bins.items()
    ]
    return fill_many(candidates, fills, by)


@dataclass(frozen=True)
class Thresholds:
    """Candidate cuts on one quantity: ``value >= t``, or ``value < t`` if ``upper`` is set."""

    value: ColumnOrName
    candidates: Sequence[float]
    upper: bool = False

    @property
    def loosest_first(self) -> list[float]:
        """The distinct candidate thresholds, sorted from loosest to tightest."""
        return sorted(set(self.candidates), reverse=self.upper)

    def passes(self, threshold: float) -> Column:
        """Return the predicate for the cut at ``threshold``. Assumes the value is finite."""
        value = as_double(self.value)
        return value < threshold if self.upper else value >= threshold

    def tightest_passed(self, low: int = 0, high: int | None = None) -> Column:
        """Binary search ``loosest_first`` for the index of the tightest cut an event passes."""
        high = len(self.loosest_first) - 1 if high is None else high
        if low == high:
            return lit(low)
        mid = (low + high + 1) // 2
        tighter = self.tightest_passed(mid, high)
        looser = self.tightest_passed(low, mid - 1)
        return when(self.passes(self.loosest_first[mid]), tighter).otherwise(looser)


def scan_thresholds(
    events: DataFrame, grid: Mapping[str, Thresholds], values: Mapping[str, Column]
) -> DataFrame:
    """Sum each of ``values`` over the passing events for every combination of thresholds.

    Each event is aggregated once, at the tightest combination it passes. Looser combinations come
    from cumulative sums over the small grid, so the cost grows very little with the grid size.
    """
    sum_cols = list(values)
    passes_loosest = all_of(
        is_finite(a.value) & a.passes(a.loosest_first[0]) for a in grid.values()
    )
    cells = (
        events.filter(passes_loosest)
        .groupBy(*(axis.tightest_passed().alias(name) for name, axis in grid.items()))
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
    )
    axis_indices = {name: range(len(axis.loosest_first)) for name, axis in grid.items()}
    scan = with_empty_cells(cells, axis_indices, sums=sum_cols)
    for name in grid:
        other_axes = [other for other in grid if other != name]
        scan = scan.withColumns(
            {c: cumulative_sum(c, name, other_axes, from_top=True) for c in sum_cols}
        )
    return scan.withColumns(
        {name: get(lit(axis.loosest_first), name) for name, axis in grid.items()}
    )


def top_events(
    events: DataFrame,
    value: ColumnOrName,
    k: int,
    tie_breakers: Sequence[str],
    by: Sequence[str] = ("dataset",),
) -> DataFrame:
    """Return the top ``k`` events per group by finite ``value``, with a 1-based rank in ``place``.

    Each task shuffles only its local top ``k`` per group, so large groups do not cause skew.
    """
    if not 0 < k <= MAX_TOP_EVENTS:
        raise ValueError(f"k must be 1 to {MAX_TOP_EVENTS}")
    rank_window = Window.partitionBy(*by).orderBy(column(value).desc(), *tie_breakers)
    ranked = events.filter(is_finite(value)).withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked.filter(col("place") <= k)
