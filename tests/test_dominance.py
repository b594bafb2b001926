"""Tests for the core operator: known answers, brute force, invariants, validation and plans."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from orthant import Axis, aggregate_dominators, dominance_count, max_of, min_of, sum_of
from orthant.axes import to_strict_axes
from orthant.operators.audit import compare_counts, pairwise_count
from orthant.operators.points import drop_incomplete
from orthant.session import ARROW_BATCH_BYTES
from orthant.sources.generate import (
    COARSE_BOUNDS_3D,
    DEFAULT_BOUNDS_2D,
    generate_points,
)
from tests.brute_force import dominates, greater_count
from tests.support import (
    generate_all_distributions,
    to_multiset,
    cloud,
    create_point_clouds_df,
    configured,
    get_physical_plan,
    create_points_df,
    override_size_limits,
)

XY, XYZ = ["x", "y"], ["x", "y", "z"]

# Worked examples: each point's coordinates, followed by its expected count.
SAMPLE_2D = [
    (8, 0, 2),
    (2, 3, 3),
    (4, -1, 4),
    (-9, 7, 0),
    (9, 6, 0),
    (0, -2, 8),
    (9, -4, 2),
    (3, -3, 7),
    (-10, -5, 15),
    (9, 0, 1),
    (0, -10, 14),
    (-6, 4, 3),
    (-2, 1, 4),
    (3, -10, 11),
    (3, 5, 1),
    (7, 4, 1),
    (8, -2, 3),
    (6, -9, 6),
    (8, -10, 5),
    (-10, -4, 14),
]
SAMPLE_3D = [
    (4, 4, 2, 0),
    (3, 3, 0, 2),
    (3, 0, 0, 5),
    (3, 0, 3, 0),
    (1, 1, 2, 4),
    (2, 3, 4, 0),
    (2, 2, 0, 5),
    (1, 1, 2, 4),
    (0, 3, 4, 1),
    (3, 0, 3, 0),
    (2, 4, 1, 2),
    (1, 4, 3, 0),
    (1, 4, 2, 2),
    (0, 0, 3, 5),
    (3, 4, 1, 1),
]
KNOWN_ANSWER_CASES = {
    "plane sample": SAMPLE_2D,
    "space sample": SAMPLE_3D,
    "one row": [(1, 1, 1, 0)],
    "chain of four": [(0, 0, 3), (1, 1, 2), (2, 2, 1), (3, 3, 0)],
    "incomparable": [(0, 1, 0, 0), (1, 0, 0, 0)],
    "all identical": [(2, 2, 0), (2, 2, 0), (2, 2, 0)],
    "copied dominator": [(0, 0, 2), (1, 1, 0), (1, 1, 0)],
    "same x": [(1, 0, 2), (1, 1, 1), (1, 2, 0)],
    "same y": [(0, 1, 2), (1, 1, 1), (2, 1, 0)],
    "same y and z": [(0, 1, 1, 2), (1, 1, 1, 1), (2, 1, 1, 0)],
    "antichain": [(0, 2, 0), (1, 1, 0), (2, 0, 0)],
}


@pytest.mark.parametrize("task_rows", [1000, 2])
@pytest.mark.parametrize("answers", KNOWN_ANSWER_CASES.values(), ids=KNOWN_ANSWER_CASES)
def test_known_answers(spark, answers, task_rows):
    points_df = create_points_df(spark, [answer[:-1] for answer in answers])
    with override_size_limits(spark, task_rows, broadcast_rows=10_000):
        assert to_multiset(
            dominance_count(points_df, points_df.columns)
        ) == to_multiset(answers)


def test_empty_input_returns_empty_result(spark):
    counts_df = dominance_count(create_points_df(spark, [], 2), XY)
    assert counts_df.dtypes == [("x", "int"), ("y", "int"), ("greater_count", "bigint")]
    assert counts_df.collect() == []


def test_drops_only_rows_with_null_or_nan_axis(spark):
    rows = [
        (0.0, None, 7, 0),
        (5.0, None, 7, None),
        (float("nan"), None, 7, 9),
        (1.0, None, 7, 1),
    ]
    df = spark.createDataFrame(rows, "y double, remark string, id int, x int")
    assert to_multiset(dominance_count(df, XY)) == to_multiset(
        [(*rows[0], 1), (*rows[3], 0)]
    )


@pytest.mark.parametrize("n_axes", [1, 2, 3])
def test_grouped_counts_match_brute_force_for_all_distributions(
    spark, any_limits, n_axes
):
    clouds = generate_all_distributions(70, n_axes) | {
        None: cloud("hot", 200, n_axes, seed=1)
    }
    counts_df = dominance_count(
        create_point_clouds_df(spark, clouds), XYZ[:n_axes], by=["shape"]
    )
    assert to_multiset(counts_df) == to_multiset(
        (shape, *q, greater_count(q, points))
        for shape, points in clouds.items()
        for q in points
    )


def test_four_axes(spark, tight_limits):
    points = cloud("uniform", 60, 4) + cloud("ties", 60, 4)
    counts_df = dominance_count(
        spark.createDataFrame(points, list("abcd")), list("abcd")
    )
    assert to_multiset(counts_df) == to_multiset(
        (*q, greater_count(q, points)) for q in points
    )


@pytest.mark.parametrize("broadcast_rows", [1, 10_000])
def test_sum_min_max_over_separate_dataset_including_equal_points(
    spark, broadcast_rows
):
    queries = cloud("hot", 150, 2, seed=1)
    data = [
        (*p, None if i % 7 == 0 else i - 50) for i, p in enumerate(cloud("hot", 150, 2))
    ]
    aggregates = {
        "total": sum_of("w"),
        "low": min_of("w"),
        "high": max_of(F.col("w").cast("string")),
    }
    data_df = spark.createDataFrame(data, "x long, y long, w int")
    with override_size_limits(spark, 60, broadcast_rows):
        result_df = aggregate_dominators(
            create_points_df(spark, queries),
            XY,
            aggregates,
            data=data_df,
            include_equal=True,
        )

    def compute_expected_row(q):
        weights = [w for x, y, w in data if w is not None and x >= q[0] and y >= q[1]]
        return (
            *q,
            sum(weights),
            min(weights, default=None),
            max(map(str, weights), default=None),
        )

    assert to_multiset(result_df) == to_multiset(map(compute_expected_row, queries))
    assert dict(result_df.dtypes)["x"] == "int"


@pytest.mark.parametrize(
    ("axes", "counts_for"),
    [
        (to_strict_axes(XYZ), lambda d, q: d[0] > q[0] and d[1] > q[1] and d[2] > q[2]),
        (
            [Axis("x", minimize=True), Axis("y", minimize=True, strict=True), "z"],
            lambda d, q: d[0] <= q[0] and d[1] < q[1] and d[2] >= q[2],
        ),
    ],
    ids=["all strict", "mixed"],
)
def test_direction_and_strictness_per_axis(spark, tight_limits, axes, counts_for):
    points = cloud("ties", 100, 3) + cloud("hot", 100, 3) + cloud("extremes", 50, 3)
    counts_df = dominance_count(create_points_df(spark, points), axes)
    assert to_multiset(counts_df) == to_multiset(
        (*q, sum(counts_for(d, q) for d in points)) for q in points
    )


_DST_TRANSITION_TIMESTAMPS = [
    datetime(2025, 3, 30, 1) + timedelta(minutes=20 * i) for i in range(9)
]
_ASCENDING_VALUES_BY_TYPE = {
    "bigint": [-(2**63), -1, 2**32, 2**53, 2**53 + 1, 2**63 - 1],
    "double": [float("-inf"), -1e308, 0.0, 5e-324, 0.1, float("inf")],
    "float": [-2.5, 0.0, 0.125, 1e9],
    "decimal(30,4)": [
        Decimal("-1.5"),
        Decimal("1e20"),
        Decimal("100000000000000000000.0001"),
    ],
    "date": [date(1900, 1, 1), date(1970, 1, 1), date(2025, 5, 1), date(9999, 12, 31)],
    "timestamp": [datetime(2025, 5, 1, microsecond=i) for i in range(5)],
    "timestamp_ntz": _DST_TRANSITION_TIMESTAMPS,
}


@pytest.mark.parametrize("sql_type", _ASCENDING_VALUES_BY_TYPE)
def test_counts_depend_only_on_sort_order_of_axis_values(spark, sql_type):
    values = _ASCENDING_VALUES_BY_TYPE[sql_type]
    ranks = [(x % len(values), y % len(values)) for x, y in cloud("uniform", 200, 2)]
    df = spark.createDataFrame(
        [(x, y, values[x], values[-1 - y]) for x, y in ranks],
        f"x int, y int, a {sql_type}, b {sql_type}",
    )
    timezone_conf = {"spark.sql.session.timeZone": "Europe/Berlin"}
    with override_size_limits(spark, 50, 10_000), configured(spark, timezone_conf):
        counts_df = dominance_count(df, ["a", Axis("b", minimize=True)]).drop("a", "b")
        assert to_multiset(counts_df) == to_multiset(
            (*q, greater_count(q, ranks)) for q in ranks
        )


def test_zero_equals_negative_zero(spark, any_limits):
    rows = [(zero, y) for y in range(40) for zero in (0.0, -0.0)]
    counts_df = dominance_count(spark.createDataFrame(rows, "x double, y int"), XY)
    assert to_multiset(counts_df) == to_multiset(
        (0.0, y, 2 * (39 - y)) for _, y in rows
    )


def test_weighted_count_sums_dominator_weights(spark):
    rows = [(*point, i % 5) for i, point in enumerate(cloud("ties", 50, 2))]
    counts_df = dominance_count(
        spark.createDataFrame(rows, "x int, y int, w int"), XY, weight="w"
    )
    expected = [(*q, sum(d[2] for d in rows if dominates(d[:2], q[:2]))) for q in rows]
    assert to_multiset(counts_df) == to_multiset(expected)


def test_preserves_payload_columns_of_any_type(spark, tight_limits):
    df = create_points_df(spark, cloud("uniform", 100, 2)).selectExpr(
        "*",
        "array(x, NULL) AS list",
        "array(1, 2) AS never_null",
        "named_struct('y', y) AS nested",
        "'é' AS `odd. name`",
    )
    result_df = dominance_count(df, XY).drop("greater_count")
    assert sorted(result_df.collect()) == sorted(df.collect())


def test_counts_are_invariant_to_row_order_partitioning_and_axis_order(
    spark, tight_limits
):
    points = cloud("hot", 200, 3)
    baseline_df = dominance_count(create_points_df(spark, points), XYZ)
    shuffled_df = dominance_count(
        create_points_df(spark, points[::-1]).repartition(13), ["z", "x", "y"]
    )
    assert to_multiset(baseline_df) == to_multiset(shuffled_df)


@pytest.mark.parametrize("n", [511, 512, 513])
@pytest.mark.parametrize(
    "bounds", [DEFAULT_BOUNDS_2D, COARSE_BOUNDS_3D], ids=["plane", "space"]
)
def test_matches_pairwise_count_at_power_of_two_boundary(spark, bounds, n):
    points_df = generate_points(spark, n, bounds, seed=n)
    axes = list(bounds)
    with override_size_limits(spark, 128, 10_000):
        counts_df = dominance_count(points_df, axes)
    comparison_df = compare_counts(
        counts_df, pairwise_count(points_df, axes, points_df), "point_id"
    )
    assert to_multiset(comparison_df.select("status")) == {("match",): n}


@pytest.mark.parametrize(
    ("axes", "error", "message"),
    [
        (["x", "depth"], ValueError, "missing columns"),
        (["x", "x"], ValueError, "different axes"),
        ([], ValueError, "one or more"),
        ("xy", TypeError, "list of columns"),
        (["x", "text"], TypeError, "'text' is string"),
        (["x", "list"], TypeError, "'list' is array"),
    ],
)
def test_rejects_invalid_axes(spark, axes, error, message):
    with pytest.raises(error, match=message):
        dominance_count(
            spark.createDataFrame([], "x int, text string, list array<int>"), axes
        )


def test_rejects_invalid_aggregations(spark):
    df = spark.createDataFrame([], "x int, y int, price double")
    with pytest.raises(TypeError, match="exact sums need integers"):
        aggregate_dominators(df, XY, {"spend": sum_of("price")})
    with pytest.raises(ValueError, match="already has"):
        aggregate_dominators(df, XY, {"price": max_of("price")})
    with pytest.raises(ValueError, match="contradicts"):
        dominance_count(df, to_strict_axes(XY), include_equal=True)


def test_plan_avoids_cross_join_pushes_down_filters_and_prunes_columns(
    spark, data_dir, capsys
):
    points_df = spark.read.parquet(str(data_dir / "sf0.01" / "points_2d.parquet"))
    plan = get_physical_plan(
        dominance_count(points_df.select("point_id", *XY), XY), capsys
    )
    for slow_operator in (
        "NestedLoop",
        "CartesianProduct",
        "BatchEvalPython",
        "SortMergeJoin",
    ):
        assert slow_operator not in plan
    assert "PushedFilters: [IsNotNull(x), IsNotNull(y)]" in plan
    assert "remark" not in plan


def test_hot_values_and_locations_do_not_cause_partition_skew(spark):
    points_df = spark.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 3 < 2, 0, hash(id)) AS x", "if(id % 3 < 1, 0, hash(-id)) AS y"
    )
    with override_size_limits(spark, 6000, 10_000):
        counts_df = dominance_count(points_df, XY).withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes_df = counts_df.groupBy("task").agg(
            F.count("*").alias("n"), F.max("greater_count")
        )
        assert max(row.n for row in partition_sizes_df.collect()) < 9000


def test_sums_are_exact_within_int64_and_raise_on_overflow(spark):
    def compute_totals(*weights):
        df = spark.createDataFrame(list(enumerate(weights)), "x int, w long")
        totals_df = aggregate_dominators(df, ["x"], {"total": sum_of("w")})
        return [row.total for row in sorted(totals_df.collect())]

    assert compute_totals(0, -(2**63), 2**62, 2**62 - 1) == [
        -1,
        2**63 - 1,
        2**62 - 1,
        0,
    ]
    for weight in (2**62, -(2**62) - 1):
        with pytest.raises(PythonException, match="exceeds 64 bits"):
            compute_totals(0, weight, weight)


def test_dominance_count_leaves_session_conf_unchanged(spark):
    with configured(spark, {ARROW_BATCH_BYTES: 1}):
        spark.conf.unset(ARROW_BATCH_BYTES)
        original_conf = spark.conf.getAll
        dominance_count(create_points_df(spark, cloud("uniform", 9, 2)), XY).collect()
        assert spark.conf.getAll == original_conf


def test_drop_incomplete_pushes_null_filter_down_to_scan(spark, data_dir, capsys):
    points_df = spark.read.parquet(str(data_dir / "sf0.001" / "points_2d.parquet"))
    plan = get_physical_plan(drop_incomplete(points_df, ["remark"]), capsys)
    assert "PushedFilters: [IsNotNull(remark)]" in plan
