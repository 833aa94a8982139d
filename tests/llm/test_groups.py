"""Tests for salted group joins and connected components."""

import random

from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from eventloom.llm.components import connected_components
from eventloom.llm.groups import join_groups_with_salting
from tests.llm.texts import label_connected_components


def test_salting_spreads_skewed_key_across_all_partitions(spark, monkeypatch):
    monkeypatch.setattr("eventloom.runtime.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("eventloom.llm.groups.ROWS_PER_SALT", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(3000).withColumn("key", greatest(col("id") - 1999, lit(0)))
    joined_df = join_groups_with_salting(
        df, df.groupBy("key").count(), ["key"], "count", "id"
    )
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row["count"] for row in actual) == [1] * 1000 + [2000] * 2000
    assert len({row.task for row in actual if row.key == 0}) == 4


def test_connected_components_of_path_star_and_cycle_graphs(frame):
    path = random.Random(1).sample(range(100, 140), 40)
    star = [(50, n) for n in range(20, 40)]
    edges = [*zip(path, path[1:]), *star, (1, 2), (2, 3), (3, 1), (7, 7)]
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = dict(
        connected_components(frame("a bigint, b bigint", edges * 2)).collect()
    )
    assert actual == {node: root for node, root in expected.items() if node != root}
