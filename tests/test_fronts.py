"""Tests for skylines, Pareto layers and Pareto front metrics against brute-force references."""

import itertools
import random
from collections import Counter
from unittest.mock import Mock

import pytest

from orthant import Axis, pareto_layers, skyband, skyline
from orthant.operators.cutoffs import cutoff_curves
from orthant.operators.first_fronts import first_fronts
from orthant.operators.fronts import skyband_dominators
from orthant.operators.graph import dominance_graph
from orthant.operators.hypervolume import hypervolume
from orthant.operators.layers import longest_chain
from orthant.operators.representatives import representative_skyline, approx_skyline
from orthant.plans import layering
from orthant.plans.tasks import map_cogroups
from tests import guarantees
from tests.brute_force import (
    transitive_reduction_edges,
    dominates,
    greater_count,
    greedy_picks,
    layers,
    strictest_cutoffs,
)
from tests.support import (
    INT_MAX,
    INT_MIN,
    generate_all_distributions,
    to_multiset,
    cloud,
    create_point_clouds_df,
    create_points_df,
    override_size_limits,
)

XY, XYZ = ["x", "y"], ["x", "y", "z"]


def add_null_coordinate_rows(df):
    return df.unionByName(df.limit(3).drop("y"), allowMissingColumns=True)


@pytest.mark.parametrize("k", [1, 4])
def test_skyband_returns_exact_counts(spark, any_limits, k):
    clouds = generate_all_distributions(60, 3)
    skyband_df = skyband(
        add_null_coordinate_rows(create_point_clouds_df(spark, clouds)),
        XYZ,
        k,
        ["shape"],
    )
    reference_counts = [
        (shape, *q, greater_count(q, pts)) for shape, pts in clouds.items() for q in pts
    ]
    assert to_multiset(skyband_df) == to_multiset(
        row for row in reference_counts if row[-1] < k
    )


def test_skyline_respects_axis_direction(spark):
    rows = [(1, 5.0), (2, 5.0), (2, 5.0), (3, 9.0), (3, 9.5)]
    offers_df = spark.createDataFrame(rows, "x int, y double")
    skyline_df = skyline(offers_df, ["x", Axis("y", minimize=True)])
    assert to_multiset(skyline_df) == to_multiset([(2, 5.0), (2, 5.0), (3, 9.0)])


def test_skyband_dominators_match_brute_force(spark, any_limits):
    points = cloud("falling", 300, 2) + [(x, 40 - x) for x in range(0, 300, 20)] * 2
    point_counts = Counter(points)
    assert to_multiset(
        skyband_dominators(create_points_df(spark, points), "x", "y", 6)
    ) == to_multiset(
        (*q, *d, point_counts[d])
        for q in point_counts
        if greater_count(q, points) < 6
        for d in point_counts
        if dominates(d, q)
    )


@pytest.mark.parametrize(
    ("shape", "depth"), [("hot", 3), ("falling", 9), ("rising", 2)]
)
def test_first_fronts(spark, any_limits, shape, depth):
    points = cloud(shape, 200, 3)
    fronts_df = first_fronts(
        add_null_coordinate_rows(create_points_df(spark, points)), XYZ, depth
    )
    assert to_multiset(fronts_df) == to_multiset(
        (*q, points.count(q), layer)
        for q, layer in layers(points).items()
        if layer <= depth
    )


def test_pareto_layers_for_all_distributions(spark, any_limits):
    clouds = generate_all_distributions(90, 2) | {
        None: cloud("uniform", 300, 2, seed=1),
        "single": [(1, 1)],
    }
    layers_df = pareto_layers(
        add_null_coordinate_rows(create_point_clouds_df(spark, clouds)), XY, ["shape"]
    )
    guarantees.assert_layers(layers_df.collect(), clouds)


def test_pareto_layers_on_full_lattice_with_minimized_axis(spark, tight_limits):
    lattice = list(itertools.product(range(14), range(15)))
    layers_df = pareto_layers(
        create_points_df(spark, lattice), ["x", Axis("y", minimize=True)]
    )
    assert to_multiset(layers_df) == to_multiset(
        (x, y, 1, 14 - x + y) for x, y in lattice
    )


def test_quadrupling_correlated_points_adds_at_most_one_cogroup_step(
    spark, monkeypatch
):
    def count_cogroup_steps(n):
        rng = random.Random(0)
        clouds = {"rising": [(i, i + rng.randrange(8)) for i in range(n)]}
        monkeypatch.setattr(
            layering, "map_cogroups", cogroup_spy := Mock(wraps=map_cogroups)
        )
        with override_size_limits(spark, 100, 10_000):
            layers_df = pareto_layers(
                create_point_clouds_df(spark, clouds), XY, ["shape"]
            )
        guarantees.assert_layers(layers_df.collect(), clouds)
        return cogroup_spy.call_count

    assert 0 < count_cogroup_steps(4000) <= count_cogroup_steps(1000) + 1 <= 5


def test_pareto_layers_are_exact_when_updates_keep_propagating_across_strips(spark):
    # Two parallel lines, one of which starts with a layer offset that persists across all strips.
    points = [(2 * i, 2 * i + 6) for i in range(64)] + [
        (2 * i + 1, 2 * i - 5) for i in range(70)
    ]
    with override_size_limits(spark, 20, 10_000):
        layers_df = pareto_layers(
            create_point_clouds_df(spark, {None: points}), XY, ["shape"]
        )
    guarantees.assert_layers(layers_df.collect(), {None: points})


@pytest.mark.parametrize("task_rows", [10_000, 70])
def test_dominance_graph_is_transitive_reduction(spark, task_rows):
    parallel_fronts = [(i + shift, shift - i) for i in range(60) for shift in (0, 100)]
    clouds = generate_all_distributions(100, 2) | {None: parallel_fronts}
    with override_size_limits(spark, task_rows, 10_000):
        edges_df = dominance_graph(
            add_null_coordinate_rows(create_point_clouds_df(spark, clouds)),
            XY,
            ["shape"],
        )
    assert to_multiset(edges_df) == to_multiset(
        (key, *edge)
        for key in clouds
        for edge in transitive_reduction_edges(clouds[key])
    )


@pytest.mark.parametrize("shape", ["hot", "falling", "rising"])
def test_cutoff_curves_return_strictest_cutoffs_meeting_quota(spark, shape):
    points = cloud(shape, 1500, 2)
    percents = [1, 33, 100]
    with override_size_limits(spark, 80, 10_000):
        cutoffs_df = cutoff_curves(
            add_null_coordinate_rows(create_points_df(spark, points)),
            "x",
            "y",
            percents,
        )
    assert to_multiset(cutoffs_df) == to_multiset(strictest_cutoffs(points, percents))


def test_longest_chain_is_valid_and_length_equals_layer_count(spark, any_limits):
    lattice = list(itertools.product(range(9), repeat=2))
    clouds = generate_all_distributions(90, 2) | {
        None: cloud("uniform", 300, 2, seed=1),
        "lattice": lattice,
    }
    points_df = add_null_coordinate_rows(create_point_clouds_df(spark, clouds))
    guarantees.assert_longest_chains(
        longest_chain(points_df, XY, ["shape"]).collect(), clouds
    )


def test_hypervolume_equals_volume_of_union_of_boxes(spark, any_limits):
    plane = [(x, y, 9 - x - y) for x in range(8) for y in range(8)]
    clouds = generate_all_distributions(50, 3) | {"plane": plane}
    clouds |= {"undeclared": [(1, 1, 1)], "inverted": [(1, 1, 1)]}
    bounds_by_shape = dict.fromkeys(
        [*generate_all_distributions(0, 3), "no points"],
        (-900, 900, -1000, 800, -2000, 950),
    )
    bounds_by_shape |= {
        "extremes": (INT_MIN, INT_MAX) * 3,
        "plane": (0, 7, -1, 9, 0, 9),
    }
    bounds_df = spark.createDataFrame(
        [(shape, *bounds) for shape, bounds in bounds_by_shape.items()]
        + [("undeclared", 0, 5, 0, 5, None, 5), ("inverted", 0, 5, 5, 5, 0, 5)],
        "shape string, x_lo int, x_hi int, y_lo int, y_hi int, z_lo int, z_hi int",
    )
    points_df = add_null_coordinate_rows(create_point_clouds_df(spark, clouds))
    actual = hypervolume(points_df, bounds_df, XYZ, "shape").collect()
    guarantees.assert_hypervolumes(actual, clouds, bounds_by_shape)


@pytest.mark.parametrize(("shape", "k"), [("hot", 4), ("falling", 3), ("rising", 10)])
def test_representative_skyline_matches_greedy_selection(spark, any_limits, shape, k):
    points = cloud(shape, 80, 3) + [
        (INT_MAX, INT_MIN, INT_MIN),
        (INT_MIN, INT_MAX, INT_MIN),
    ]
    representatives_df = representative_skyline(
        add_null_coordinate_rows(create_points_df(spark, points)), XYZ, k
    )
    assert to_multiset(representatives_df) == to_multiset(greedy_picks(points, k))


@pytest.mark.parametrize("tolerance", [0, 40, 200])
def test_approx_skyline_is_within_tolerance_and_nearly_minimal(spark, tolerance):
    elbow = [(-50 * i, i) for i in range(30)] + [(i, -50 * i) for i in range(30)]
    clouds = generate_all_distributions(300, 2) | {"elbow": elbow}
    points_df = add_null_coordinate_rows(create_point_clouds_df(spark, clouds))
    actual = approx_skyline(points_df, "x", "y", tolerance, ["shape"]).collect()
    guarantees.assert_approx_skylines(actual, clouds, tolerance)
