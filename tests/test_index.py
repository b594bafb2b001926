"""Tests that the persisted index returns exact counts without shuffling the indexed data."""

from unittest.mock import Mock

import pytest

from orthant import Axis
from orthant.jobs import index as index_module
from orthant.jobs.index import DominanceIndex
from tests.brute_force import greater_count
from tests.support import (
    INT_MIN,
    generate_all_distributions,
    to_multiset,
    cloud,
    create_point_clouds_df,
    get_physical_plan,
    create_points_df,
    override_size_limits,
)

XY, XYZ = ["x", "y"], ["x", "y", "z"]


@pytest.mark.parametrize("n_axes", [2, 3])
@pytest.mark.parametrize("task_rows", [10_000, 150], ids=["one slab", "many slabs"])
def test_query_batches_match_brute_force(spark, tmp_path, caplog, n_axes, task_rows):
    clouds = generate_all_distributions(60, n_axes) | {
        None: cloud("hot", 900, n_axes, seed=1)
    }
    with override_size_limits(spark, task_rows, 10_000):
        DominanceIndex.build(
            str(tmp_path),
            create_point_clouds_df(spark, clouds),
            XYZ[:n_axes],
            ["shape"],
        )
    index = DominanceIndex.open(spark, str(tmp_path))
    assert len(index.orders) == (1 if task_rows == 10_000 else n_axes)

    extreme_queries = {
        shape: cloud("extremes", 30, n_axes, seed=2) for shape in (None, "ties", "new")
    }
    for batch in (clouds, extreme_queries):
        assert to_multiset(
            index.count(create_point_clouds_df(spark, batch))
        ) == to_multiset(
            (shape, *q, greater_count(q, clouds.get(shape, [])))
            for shape, queries in batch.items()
            for q in queries
        )
    assert (
        index.count(
            create_point_clouds_df(spark, {"hot": [(None,) * n_axes]})
        ).collect()
        == []
    )
    assert "Too many queries" not in caplog.text


@pytest.mark.parametrize(
    ("crowd", "needs_new_slabs"),
    [([(0, 0)] * 150, False), ([(0, y) for y in range(150)], True)],
    ids=["one location", "one slab"],
)
def test_skewed_queries_do_not_overload_a_task(
    spark, tmp_path, caplog, crowd, needs_new_slabs
):
    points = cloud("uniform", 300, 2)
    queries = crowd + cloud("uniform", 20, 2, seed=1)
    mirrored_points = [(x, -y) for x, y in points]
    with override_size_limits(spark, 100, 10_000):
        axes = ["x", Axis("y", minimize=True)]
        index = DominanceIndex.build(
            str(tmp_path), create_points_df(spark, points), axes
        )
        counts_df = index.count(create_points_df(spark, queries))
    assert ("Too many queries" in caplog.text) == needs_new_slabs
    assert to_multiset(counts_df) == to_multiset(
        (x, y, greater_count((x, -y), mirrored_points)) for x, y in queries
    )


def test_plan_shuffles_only_queries_and_prunes_buckets(spark, tmp_path, capsys):
    points_df = create_points_df(spark, cloud("uniform", 800, 2))
    with override_size_limits(spark, 100, 10_000):
        index = DominanceIndex.build(str(tmp_path), points_df, XY)
    plan = get_physical_plan(index.count(create_points_df(spark, [(1, 1)])), capsys)
    assert plan.count("SelectedBucketsCount: 1 out of 8") == 2
    assert plan.count("Arguments: hashpartitioning") == 2


@pytest.mark.parametrize(("n_axes", "in_advance"), [(2, True), (3, False)])
def test_grid_totals_are_precomputed_unless_larger_than_data(
    spark, tmp_path, monkeypatch, n_axes, in_advance
):
    points = cloud("rising", 400, n_axes)
    queries = (
        cloud("extremes", 40, n_axes, seed=1) + points[:10] + [(INT_MIN,) * n_axes]
    )
    with override_size_limits(spark, 40, 10_000):
        index = DominanceIndex.build(
            str(tmp_path), create_points_df(spark, points), XYZ[:n_axes]
        )
    count_spy = Mock(wraps=index_module.dominance_count)
    monkeypatch.setattr(index_module, "dominance_count", count_spy)
    counts_df = index.count(create_points_df(spark, queries))
    assert to_multiset(counts_df) == to_multiset(
        (*q, greater_count(q, points)) for q in queries
    )
    assert (index.above is not None, count_spy.called) == (in_advance, not in_advance)


def test_build_is_idempotent_and_ignores_incomplete_index(spark, tmp_path, monkeypatch):
    def fail_write(*_, **__):
        raise RuntimeError("stopped")

    path = str(tmp_path / "owner's index")
    origin_df = create_points_df(spark, [(0, 0)])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(index_module, "write_record", fail_write)
        DominanceIndex.build(path, create_points_df(spark, [(1, 1)]), XY)
    with pytest.raises(FileNotFoundError):
        DominanceIndex.open(spark, path)

    DominanceIndex.build(path, create_points_df(spark, [(1, 1)] * 2), XY)
    reopened = DominanceIndex.build(path, create_points_df(spark, [(1, 1)] * 3), XY)
    assert to_multiset(reopened.count(origin_df)) == to_multiset([(0, 0, 2)])
    assert spark.catalog.listTables() == []
    with pytest.raises(ValueError, match="other axes"):
        DominanceIndex.build(path, origin_df, ["y"])
    with pytest.raises(TypeError, match="the index is on"):
        reopened.count(origin_df.selectExpr("x / 2 AS x", "y"))
