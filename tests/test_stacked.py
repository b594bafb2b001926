"""Tests for shuffle volume and aggregate correctness in passes over unioned query and data rows."""

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orthant import Axis, aggregate_dominators, max_of, min_of, sum_of
from orthant.kernels import sweep
from orthant.operators.ranges import neighbour_count
from orthant.plans.layout import SlabLayout
from tests.support import (
    INT_MAX,
    DISTRIBUTIONS,
    to_multiset,
    cloud,
    create_points_df,
    override_size_limits,
)

XY = ["x", "y"]


@pytest.fixture
def shuffled(monkeypatch):
    """Record the input DataFrame of each pass's shuffle."""
    shuffle_inputs = []
    original_gather = SlabLayout.gather

    def gather_spy(layout, df, column):
        shuffle_inputs.append(df)
        return original_gather(layout, df, column)

    monkeypatch.setattr(SlabLayout, "gather", gather_spy)
    return shuffle_inputs


@pytest.mark.parametrize(("shape", "radius"), [("uniform", 5), ("ties", 1)])
def test_second_shuffle_includes_few_corner_rows(spark, shuffled, shape, radius):
    with override_size_limits(spark, 1000, 10_000):
        neighbour_count(create_points_df(spark, cloud(shape, 1000, 2)), XY, radius)
    first_pass_df, second_pass_df = shuffled
    assert "_slab_1" not in first_pass_df.columns
    assert second_pass_df.count() < 1300


@pytest.mark.parametrize("n", [0, 100])
def test_neighbour_count_handles_nulls_duplicates_and_integer_limits(spark, n):
    points = [point for shape in DISTRIBUTIONS for point in cloud(shape, n, 2)]
    rows = [(i % 50 or None, *point) for i, point in enumerate(points)]
    df = spark.createDataFrame(
        [*rows, (1, None, 0), (2, 0, None)], "id long, x int, y int"
    )
    with override_size_limits(spark, 300, 10_000):
        result_df = neighbour_count(df, XY, 250)
    assert to_multiset(result_df) == to_multiset(
        (i, x, y, sum(abs(x - a) <= 250 and abs(y - b) <= 250 for a, b in points) - 1)
        for i, x, y in rows
    )


@pytest.mark.parametrize("n_axes", [1, 2, 3])
def test_pre_aggregation_preserves_sum_min_and_max(spark, shuffled, n_axes):
    def make_rows(seed):
        points = cloud("ties", 150, 3, seed) + cloud("hot", 250, 3, seed)
        weights = [INT_MAX, INT_MAX, -INT_MAX, None, 0]
        scores = [None, -1.5, 2.5, 0.0]
        return [
            (
                *point,
                None if i % 7 else "a",
                weights[i % 5],
                scores[i % 4] if i % 99 else math.nan,
            )
            for i, point in enumerate(points)
        ]

    schema = "x int, y int, z int, name string, w int, score double"
    query_rows = make_rows(seed=1)
    data_rows = make_rows(seed=2)
    axes = ["x", Axis("y", minimize=True, strict=True), "z"][:n_axes]
    aggs = {"total": sum_of("w"), "low": min_of("w"), "high": max_of("score")}
    payload = F.struct(
        F.array("w").alias("weights"), F.create_map("x", "y").alias("place")
    )
    with override_size_limits(spark, 200, 10_000):
        result_df = aggregate_dominators(
            spark.createDataFrame(query_rows, schema).withColumn("payload", payload),
            axes,
            aggs,
            data=spark.createDataFrame(data_rows, schema),
            by=["name"],
        )

    def is_dominator(d, q):
        axis_conditions = [d[0] >= q[0], d[1] < q[1], d[2] >= q[2]][:n_axes]
        return d[3] == q[3] and all(axis_conditions) and d[:n_axes] != q[:n_axes]

    def compute_expected_row(q):
        weights = [d[4] for d in data_rows if is_dominator(d, q) and d[4] is not None]
        scores = [d[5] for d in data_rows if is_dominator(d, q) and d[5] is not None]
        max_score = (
            "NaN"
            if any(map(math.isnan, scores))
            else str(max(scores)) if scores else None
        )
        return *q[:5], sum(weights), min(weights, default=None), max_score

    assert len(shuffled) == n_axes
    columns = [
        "x",
        "y",
        "z",
        "name",
        "payload.weights[0]",
        "total",
        "low",
        "string(high)",
    ]
    assert to_multiset(result_df.selectExpr(*columns)) == to_multiset(
        map(compute_expected_row, query_rows)
    )


def test_pre_aggregation_is_skipped_if_sum_could_overflow_int64():
    table = pa.table({"key": [1, 1, 2], "w": [2**62, 2**62, -(2**62)]})
    assert sweep.pre_aggregate_rows(table, ["key"], [("w", "sum")]) == table
