"""Ranks, running totals and range buckets."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orthant import Axis, global_rank, running_total
from orthant.operators.buckets import range_buckets
from orthant.operators.ordering import dense_rank_axes, mean_rank_axes
from tests.support import (
    INT_MAX,
    INT_MIN,
    to_multiset,
    cloud,
    configured,
    get_physical_plan,
    create_points_df,
    override_size_limits,
)

_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_global_rank_follows_sort_order_across_partitions(spark):
    rows = [(name, x) for name in ("b", "a", None) for (x,) in cloud("hot", 100, 1)]
    with configured(spark, _NO_COALESCE_CONF):
        df = spark.createDataFrame(rows, "name string, x int")
        ranked_df = global_rank(df, [F.asc_nulls_last("name"), F.desc("x")])
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "~", -row[1]))
    assert to_multiset(ranked_df) == to_multiset(
        (*row, rank) for rank, row in enumerate(sorted_rows)
    )


def test_global_rank_distributes_duplicates_across_partitions(spark):
    with configured(spark, _NO_COALESCE_CONF):
        ranked_df = global_rank(spark.range(0, 8000, 1, 32).selectExpr("1 AS x"), ["x"])
    rows = ranked_df.select("rank", F.spark_partition_id().alias("task")).collect()
    assert sorted(row.rank for row in rows) == list(range(8000))
    assert max(Counter(row.task for row in rows).values()) <= 2000


def test_running_total_matches_window_sum(spark, any_limits):
    rows = [
        ("hot" if i % 5 else None, x if i % 11 else None, y, i - 99 if i % 7 else None)
        for i, (x, y) in enumerate(cloud("hot", 400, 2))
    ]
    df = spark.createDataFrame(rows, "name string, x int, y int, amount int")
    window = Window.partitionBy("name").orderBy(F.desc_nulls_first("x"), "y")
    expected_df = df.withColumn(
        "total", F.coalesce(F.sum("amount").over(window), F.lit(0))
    )
    order = [Axis("x", minimize=True), "y"]
    assert to_multiset(
        running_total(df, order, {"total": F.col("amount")}, ["name"])
    ) == to_multiset(expected_df)


def test_running_total_shuffles_input_once(spark, capsys):
    df = spark.range(50_000).selectExpr("id % 2 AS name", "hash(id) AS x")
    plan = get_physical_plan(
        running_total(df, ["x"], {"total": F.lit(1)}, ["name"]), capsys
    )
    assert plan.count("shufflepartitionidpassthrough") == 1
    assert "hashpartitioning(_slab" not in plan


def test_dense_and_mean_ranks(spark, any_limits):
    df = create_points_df(spark, [(10, 7), (10, 7), (30, -1), (20, None), (50, 7)])
    expected_dense = [(10, 7, 0, 1), (10, 7, 0, 1), (30, -1, 1, 0), (50, 7, 2, 1)]
    expected_mean = [(10, 7, 1.5, 3), (10, 7, 1.5, 3), (30, -1, 3, 1), (50, 7, 4, 3)]
    assert to_multiset(dense_rank_axes(df, ["x", "y"])) == to_multiset(expected_dense)
    assert to_multiset(mean_rank_axes(df, ["x", "y"])) == to_multiset(expected_mean)


@pytest.mark.parametrize("n", [1, 16, 17])
@pytest.mark.parametrize(
    "orders", [{"": ["x"]}, {"_a": ["x"], "_b": ["y"]}], ids=["1d", "2d"]
)
def test_range_key_join_matches_each_dominating_pair_once(spark, orders, n):
    points = [(i, i * 7 % 23) for i in range(n)]
    keyed_df = range_buckets(create_points_df(spark, points), orders)
    join_keys = [f"{name}{suffix}" for suffix in orders for name in ("level", "bucket")]
    query_df = keyed_df.filter("role = 'Q'").select(
        *join_keys, F.col("x").alias("lower")
    )
    data_df = keyed_df.filter("role = 'D'").select(
        *join_keys, F.col("x").alias("higher")
    )
    assert to_multiset(
        query_df.join(data_df, join_keys).select("lower", "higher")
    ) == to_multiset(
        (q[0], d[0])
        for q in points
        for d in points
        if all(d[i] > q[i] for i in range(len(orders)))
    )


def test_range_bucket_partitions_are_balanced_and_have_consecutive_ranks(spark):
    df = spark.range(1000).selectExpr("id AS x", "hash(id) AS y")
    with override_size_limits(spark, task_rows=2500, broadcast_rows=2):
        keyed_df = range_buckets(df, {"_a": ["x"], "_b": ["y"]})
    partitions_df = keyed_df.groupBy(F.spark_partition_id()).agg(
        F.collect_set("rank_b").alias("ranks")
    )
    partition_ranks = sorted(sorted(row.ranks) for row in partitions_df.collect())
    assert [rank for ranks in partition_ranks for rank in ranks] == list(range(1000))
    assert len(partition_ranks) == 20
    assert max(map(len, partition_ranks)) <= 51


@pytest.mark.parametrize(
    "points",
    [[], [(None, 1), (2, None), (3, 3), (3, 3), (INT_MIN, INT_MAX)]],
    ids=["empty", "odd"],
)
def test_range_buckets_assigns_keys_to_nulls_and_duplicates(spark, points):
    keyed_rows = range_buckets(
        create_points_df(spark, points, 2), {"_a": ["x"], "_b": ["y"]}
    ).collect()
    ranked_points = {(row.x, row.y, row.rank_a, row.rank_b) for row in keyed_rows}
    assert to_multiset(row[:2] for row in ranked_points) == to_multiset(points)
    assert to_multiset(keyed_rows) == to_multiset(
        (x, y, a, b, i, a >> (i + 1), "QD"[a >> i & 1], j, b >> (j + 1))
        for x, y, a, b in ranked_points
        for i in range(3)
        for j in range(3)
        if a >> i & 1 == b >> j & 1
    )
