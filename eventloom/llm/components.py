"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    when,
)

from eventloom.functions.values import make_struct
from eventloom.llm.groups import join_groups_with_salting
from eventloom.runtime import checkpoint, checkpoint_with_metrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node in a two-column edge list with the smallest node in its component.

    Returns ``node`` and ``root`` for every node that is not its own root. Each iteration is
    checkpointed and never increases the edge count. The number of iterations grows with the
    logarithm of the largest component's size.
    """
    endpoints = [col(name) for name in edges_df.columns]
    edges_df = _deduplicate_edges(
        edges_df.select(
            greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
        )
    )
    while True:
        # The graph has converged to a star forest once every node with a smaller neighbour is a leaf.
        nodes = checkpoint_with_metrics(
            _find_nodes_with_smaller_neighbour(edges_df),
            tangled=count_if(col("degree") > 1),
        )
        if not nodes.metrics["tangled"]:
            return edges_df.toDF("node", "root")
        edges_df = _small_star(_large_star(edges_df, nodes.frame))


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return checkpoint(edges_df.filter(col("high") != col("low")).distinct())


def _find_nodes_with_smaller_neighbour(edges_df: DataFrame) -> DataFrame:
    high, low = col("high"), col("low")
    bidirectional_edges = inline(
        array(make_struct(node=high, other=low), make_struct(node=low, other=high))
    )
    return (
        edges_df.select(bidirectional_edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
        .filter(col("least") < col("node"))
    )


def _large_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    internal_nodes_df = nodes_df.filter(col("degree") > 1).withColumnRenamed(
        "node", "low"
    )
    joined_df = join_groups_with_salting(
        edges_df, internal_nodes_df, ["low"], "degree", spread_by="high"
    )
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    multi_parent_df = (
        edges_df.groupBy("high")
        .agg(F.min("low").alias("least"), count("*").alias("degree"))
        .filter(col("degree") > 1)
    )
    joined_df = join_groups_with_salting(
        edges_df, multi_parent_df, ["high"], "degree", spread_by="low"
    )
    child = when(col("low") > col("least"), col("low")).otherwise(col("high"))
    return _deduplicate_edges(
        joined_df.select(child.alias("high"), coalesce("least", "low").alias("low"))
    )
