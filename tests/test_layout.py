"""Tests for plan selection in dominance queries and the correctness of each plan."""

import pytest
from pyspark.sql import functions as F

from orthant import (
    aggregate_dominators,
    aggregate_locations,
    count_of,
    dominance_count,
    location_counts,
    max_of,
    sum_of,
)
from orthant.axes import normalize_axes
from orthant.plans import joins, passes, slabs
from orthant.plans.layout import SlabLayout, RankSlabLayout, choose_layout
from orthant.plans.tasks import map_groups, map_tables
from tests.brute_force import dominates, exact_dominance_counts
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


@pytest.fixture
def layouts(monkeypatch):
    """Record every layout chosen during a test."""
    chosen_layouts = []

    def choose_layout_spy(*args):
        chosen_layouts.append(choose_layout(*args))
        return chosen_layouts[-1]

    monkeypatch.setattr(passes, "choose_layout", choose_layout_spy)
    return chosen_layouts


def assert_exact_counts(counted, points):
    assert to_multiset(counted) == to_multiset(
        (*q, n) for q, n in zip(points, exact_dominance_counts(points, points))
    )


def test_small_groups_are_not_split_and_are_shuffled_once(spark, capsys):
    clouds = {
        f"{shape} {i}": pts
        for i in range(4)
        for shape, pts in generate_all_distributions(40, 3).items()
    }
    with override_size_limits(spark, 100, 10_000):
        counts_df = dominance_count(
            create_point_clouds_df(spark, clouds), XYZ, by=["shape"]
        )
    assert get_physical_plan(counts_df, capsys).count(") Exchange") == 1
    assert to_multiset(counts_df) == to_multiset(
        (name, *q, n)
        for name, pts in clouds.items()
        for q, n in zip(pts, exact_dominance_counts(pts, pts))
    )


def test_skewed_group_is_split_even_if_it_fits_in_one_task(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS name", "id AS x", "-id AS y"
    )
    with override_size_limits(spark, 40_000, 10_000):
        layout = choose_layout(df, normalize_axes(XY), ["name"], 90_000)
    assert layout.whole_groups == (spark.sparkContext.defaultParallelism < 3)


@pytest.mark.parametrize(
    ("n_asking", "n_counted"), [(12, 400), (400, 12), (0, 50), (50, 0)]
)
def test_small_table_is_broadcast(spark, layouts, n_asking, n_counted):
    def make_rows(n, seed):
        points = cloud("ties", n // 2, 2, seed) + cloud("hot", n // 2, 2, seed)
        return [
            (None if i % 2 else "a", *point, i - 5) for i, point in enumerate(points)
        ]

    query_rows = make_rows(n_asking, seed=1)
    data_rows = make_rows(n_counted, seed=2)
    time_column = {"time": F.timestamp_seconds("y")}
    query_df = spark.createDataFrame(query_rows, "name string, x int, y int, w int")
    data_df = spark.createDataFrame(
        data_rows, "name string, x long, y int, w int"
    ).coalesce(1)
    aggs = {"total": sum_of("w"), "heaviest": max_of("w")}
    timezone_conf = {"spark.sql.session.timeZone": "Europe/Berlin"}
    with override_size_limits(spark, 150, 10_000), configured(spark, timezone_conf):
        actual = aggregate_dominators(
            query_df.withColumns(time_column),
            ["x", "time"],
            aggs,
            data=data_df.withColumns(time_column),
            by=["name"],
        )
        actual = to_multiset(actual.drop("time"))

    def compute_expected_row(q):
        weights = [
            d[3] for d in data_rows if d[0] == q[0] and dominates(d[1:3], q[1:3])
        ]
        return *q, sum(weights), max(weights, default=None)

    assert layouts == []
    assert actual == to_multiset(map(compute_expected_row, query_rows))


def test_smaller_table_is_not_broadcast_above_row_limit(spark, layouts):
    small_df, large_df = (
        create_points_df(spark, cloud("uniform", n, 2)) for n in (12, 400)
    )
    with override_size_limits(spark, 1000, 11):
        dominance_count(small_df, XY, data=large_df)
        dominance_count(large_df, XY, data=small_df)
    assert len(layouts) == 2


@pytest.mark.parametrize(
    ("axes", "task_rows", "nested", "times_located"),
    [(XY, 200, False, 2), (XYZ, 60, True, 1)],
)
def test_slab_ids_are_not_recomputed_for_nested_passes_or_hot_cell_detection(
    spark, layouts, monkeypatch, axes, task_rows, nested, times_located
):
    n_located = spark.sparkContext.accumulator(0)
    original_locate = SlabLayout.locate

    def count_rows(table):
        n_located.add(len(table))
        return table

    def locate_spy(layout, df):
        is_outermost = layout is layouts[0]
        return original_locate(
            layout, map_tables(df, count_rows, df.schema) if is_outermost else df
        )

    monkeypatch.setattr(SlabLayout, "locate", locate_spy)
    monkeypatch.setattr(joins, "_HOT_KEY_SAMPLE_ROWS", 50)
    points = cloud("uniform", 1000, len(axes))
    with override_size_limits(spark, task_rows, 10_000 if nested else 2):
        assert_exact_counts(
            dominance_count(create_points_df(spark, points), axes), points
        )
    assert layouts[0].slabs_fit_task != nested
    assert round(n_located.value / len(points)) == times_located


def test_slabs_are_balanced_on_random_columns_with_common_seeds(spark):
    df = spark.range(40_000).select(F.rand(0).alias("x"), F.rand(42).alias("y"))
    with override_size_limits(spark, 4000, 10_000):
        layout = choose_layout(df, normalize_axes(XY), [], 40_000)
    for column in layout.cell:
        assert (
            layout.locate(df).groupBy(column).count().agg(F.max("count")).first()[0]
            < 6000
        )


def test_merging_duplicates_adds_no_extra_shuffle(spark, capsys):
    points_df = create_points_df(spark, cloud("uniform", 400, 2))
    with override_size_limits(spark, 100, 10_000):
        plans = [
            get_physical_plan(count(points_df, XY), capsys)
            for count in (dominance_count, location_counts)
        ]
    assert plans[0].count(") Exchange") == plans[1].count(") Exchange")


def test_oversized_slabs_are_split_recursively(spark, layouts):
    points = cloud("uniform", 1200, 3) + cloud("hot", 600, 3) + cloud("ties", 600, 3)
    with override_size_limits(spark, 80, 10_000):
        assert_exact_counts(
            dominance_count(create_points_df(spark, points), XYZ), points
        )
    assert [layout.slabs_fit_task for layout in layouts] == [False, True, True, True]


@pytest.mark.parametrize("broadcast_rows", [10, 10_000])
def test_oversized_grid_is_split_into_slabs(spark, layouts, broadcast_rows):
    points = cloud("uniform", 12_000, 2) + cloud("hot", 3000, 2)
    with override_size_limits(spark, 400, broadcast_rows):
        assert_exact_counts(
            dominance_count(create_points_df(spark, points), XY), points
        )
    assert [layout.grid_fits_task for layout in layouts] == [False, True]
    assert layouts[1].n_rows < layouts[0].n_rows / 8


@pytest.mark.parametrize(
    "task_rows", [10_000, 200, 40], ids=["one task", "slabs", "nested slabs"]
)
def test_aggregate_locations_computes_own_and_dominator_aggregates(spark, task_rows):
    points = cloud("hot", 400, 3) + cloud("ties", 300, 3)
    rows = [(*point, None if i % 5 == 0 else i - 300) for i, point in enumerate(points)]
    df = spark.createDataFrame([*rows, (None, 0, 0, 1)], "x int, y int, z int, w int")
    weight_sum = sum_of("w")
    with override_size_limits(spark, task_rows, 10_000):
        result_df = aggregate_locations(
            df,
            XYZ,
            own={"n": count_of(), "weight_here": weight_sum},
            totals={"weight_above": weight_sum, "heaviest": max_of("w")},
        )

    def compute_expected_row(q):
        own_weights = [w for *d, w in rows if w is not None and tuple(d) == q]
        dominator_weights = [w for *d, w in rows if w is not None and dominates(d, q)]
        own_aggs = points.count(q), sum(own_weights) if own_weights else None
        return (
            *q,
            *own_aggs,
            sum(dominator_weights),
            max(dominator_weights, default=None),
        )

    assert to_multiset(result_df) == to_multiset(map(compute_expected_row, set(points)))


@pytest.mark.parametrize(
    ("count", "axes", "task_rows"),
    [
        (dominance_count, XY, 100),
        (location_counts, XYZ, 200),
        (dominance_count, XY, 25),
    ],
    ids=["rows", "locations", "nested"],
)
def test_task_size_stays_bounded_when_slab_count_exceeds_sampling_limit(
    spark, monkeypatch, layouts, count, axes, task_rows
):
    def map_groups_with_size_check(df, keys, kernel, schema):
        def checked_kernel(table):
            if len(table) > 2 * task_rows and "_piece" not in keys:
                raise MemoryError(f"a task got {len(table)} rows")
            return kernel(table)

        return map_groups(df, keys, checked_kernel, schema)

    monkeypatch.setattr(slabs, "MAX_SLABS", 3)
    monkeypatch.setattr(passes, "map_groups", map_groups_with_size_check)
    points = [
        p for shape in ("uniform", "hot", "ties") for p in cloud(shape, 500, len(axes))
    ]
    with override_size_limits(spark, task_rows, 10_000):
        counts_df = count(create_points_df(spark, points), axes).select(
            *axes, "greater_count"
        )
    queries = points if count is dominance_count else list(set(points))
    assert to_multiset(counts_df) == to_multiset(
        (*q, n) for q, n in zip(queries, exact_dominance_counts(queries, points))
    )
    assert isinstance(layouts[0], RankSlabLayout)
