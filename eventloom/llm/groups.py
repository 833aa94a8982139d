"""Skew-safe joins of per-group aggregates back to their source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
)

from eventloom.llm.expressions import indices
from eventloom.runtime import checkpoint_with_metrics

ROWS_PER_SALT = 50_000
MAX_HOT_GROUPS = 100_000


def join_groups_with_salting(
    df: DataFrame,
    groups_df: DataFrame,
    join_keys: Sequence[str],
    count_col: str,
    spread_by: str,
) -> DataFrame:
    """Left-join ``df`` to ``groups_df``, salting hot keys to avoid skew.

    ``groups_df`` has one row per join key, with the group's row count in ``count_col``. It is
    broadcast if its measured size is small. Otherwise each hot key is spread across several tasks
    by the hash of ``spread_by``. Only the list of hot keys is then broadcast, and it stays small
    because each of them accounts for more than a fixed fraction of all rows.
    """
    groups = checkpoint_with_metrics(groups_df, members=F.sum(count_col))
    if groups.is_small:
        return df.join(groups.join_side(), list(join_keys), "left")

    rows_per_salt = max(
        ROWS_PER_SALT, (groups.metrics["members"] or 0) // MAX_HOT_GROUPS
    )
    num_salts = greatest(ceil(col(count_col) / rows_per_salt).cast("int"), lit(1))
    hot_keys_df = groups.frame.filter(num_salts > 1).select(
        *join_keys, num_salts.alias("_salts")
    )
    salted_df = df.join(broadcast(hot_keys_df), list(join_keys), "left").withColumn(
        "_salt", pmod(F.hash(spread_by), coalesce("_salts", lit(1)))
    )
    replicated_df = groups.frame.withColumn("_salt", explode(indices(num_salts)))
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop(
        "_salts", "_salt"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
