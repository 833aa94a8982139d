import random

import pytest
from pyspark.sql.functions import col, count_if, desc, spark_partition_id

from eventloom.operators.running import (
    exclusive_running_max,
    measure_running_aggregates,
    row_index,
    exclusive_running_sum,
    group_total,
    inclusive_running_sum,
    with_running_aggregates,
)
from tests.comparison import assert_rows


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_span_partition_boundaries(frame, descending):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot"] * 8 + [None] * 4 + ["a", "z"]),
            position,
            rng.choice([None, -3, 2, 9]),
        )
        for position in rng.sample(range(10_000), 400)
    ]
    aggregates = {
        "place": row_index(),
        "before": exclusive_running_sum("x"),
        "through": inclusive_running_sum("x"),
        "overall": group_total("x"),
        "highest": exclusive_running_max("x"),
    }
    order = desc("k") if descending else "k"
    result = measure_running_aggregates(
        frame("g string, k int, x int", rows), ["g"], [order], aggregates
    )

    expected = []
    for group, k, x in rows:
        group_rows = [row for row in rows if row[0] == group and row[2] is not None]
        preceding = [
            v
            for _, other_k, v in group_rows
            if (other_k > k if descending else other_k < k)
        ]
        position = sum(
            g == group and (other_k > k if descending else other_k < k)
            for g, other_k, _ in rows
        )
        totals = (
            sum(preceding),
            sum(preceding) + (x or 0),
            sum(row[2] for row in group_rows),
        )
        expected.append((group, k, x, position, *totals, max(preceding, default=None)))
    assert result.metrics["last_slice"] == 3
    assert_rows(result.frame, expected)


def test_single_group_is_balanced_across_partitions(spark):
    indexed_df = with_running_aggregates(
        spark.range(20_000), [], ["id"], {"place": row_index()}
    )
    partition_sizes_df = indexed_df.groupBy(spark_partition_id()).agg(
        count_if(col("place") == col("id"))
    )
    assert [n for _, n in partition_sizes_df.collect()] == pytest.approx(
        [5000] * 4, rel=0.4
    )


def test_empty_input_returns_empty_result(frame):
    assert (
        with_running_aggregates(
            frame("k int", []), [], ["k"], {"place": row_index()}
        ).collect()
        == []
    )
