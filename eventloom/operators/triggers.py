"""Decode each event's 64-bit trigger word using the trigger menu for its run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, call_function, coalesce, col, lit, when

from eventloom.functions.values import null_as_false
from eventloom.runtime import broadcast_if_small_on_disk


def _trigger_bit_mask() -> Column:
    return call_function("shiftleft", lit(1).cast("long"), col("bit_index"))


def _any_bit_set(mask_col: str) -> Column:
    return col("triggerbits").bitwiseAND(col(mask_col)) != 0


def with_trigger_flags(
    events: DataFrame, menu: DataFrame, flags: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a boolean column per entry in ``flags`` that is true if any of its triggers fired."""
    masks = menu.groupBy("runnum").agg(
        *(
            bit_or(when(col("trigger_name").isin(*names), _trigger_bit_mask())).alias(
                flag
            )
            for flag, names in flags.items()
        )
    )
    joined = events.join(broadcast_if_small_on_disk(masks), "runnum", "left")
    return joined.withColumns(
        {flag: null_as_false(_any_bit_set(flag)) for flag in flags}
    )


def trigger_counts(events: DataFrame, menu: DataFrame) -> DataFrame:
    """Count events per dataset where each trigger was on the menu, fired, and fired exclusively.

    Events are pre-aggregated by run and trigger word, so only the counts are joined to the menu.
    """
    run_window = Window.partitionBy("runnum").orderBy("trigger_name")
    preceding_mask, following_mask = (
        coalesce(bit_or("own").over(run_window.rowsBetween(*bounds)), lit(0))
        for bounds in ((Window.unboundedPreceding, -1), (1, Window.unboundedFollowing))
    )
    masks = (
        menu.groupBy("runnum", "trigger_name")
        .agg(bit_or(_trigger_bit_mask()).alias("own"))
        .withColumn("others", preceding_mask.bitwiseOR(following_mask))
    )
    trigger_word_counts = (
        events.filter(col("triggerbits").isNotNull())
        .groupBy("dataset", "runnum", "triggerbits")
        .count()
    )

    def count_events_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        trigger_word_counts.join(broadcast_if_small_on_disk(masks), "runnum")
        .groupBy("dataset", "trigger_name")
        .agg(
            F.sum("count").alias("n_active"),
            count_events_if(_any_bit_set("own")).alias("n_fired"),
            count_events_if(_any_bit_set("own") & ~_any_bit_set("others")).alias(
                "n_only"
            ),
        )
    )
