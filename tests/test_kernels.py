"""Property-based tests comparing the per-task kernels with brute-force implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orthant.axes import Axis
from orthant.kernels.fronts import closest_matches, front_numbers, skyband_indices
from orthant.kernels.ranks import lexicographic_key, rank_table
from orthant.kernels.sweep import compute_dominator_aggregates
from tests import brute_force
from tests.support import DISTRIBUTIONS, cloud

thorough_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@st.composite
def grouped_points(draw, min_axes=1):
    """Generate (group, amount, coordinates...) rows in a range small enough to produce ties."""
    n_axes = draw(st.integers(min_axes, 4))
    bound = draw(st.sampled_from([1, 3, 100]))
    row = st.tuples(
        st.sampled_from(["a", "b", None]),
        st.none() | st.integers(-50, 50),
        *[st.integers(-bound, bound)] * n_axes,
    )
    return draw(st.lists(row, min_size=1, max_size=60))


def to_arrow_table(rows) -> tuple[pa.Table, list[str]]:
    names = [f"axis{i}" for i in range(len(rows[0]) - 2)]
    types = [pa.string(), *[pa.int64()] * (len(names) + 1)]
    columns = [pa.array(column, dtype) for column, dtype in zip(zip(*rows), types)]
    return pa.table(columns, names=["group", "amount", *names]), names


@thorough_settings
@given(grouped_points(), st.data())
def test_dominator_aggregates_match_brute_force_for_all_axis_options(rows, data):
    table, names = to_arrow_table(rows)
    axes = [
        Axis(name, data.draw(st.booleans()), data.draw(st.booleans())) for name in names
    ]
    include_equal = not any(axis.strict for axis in axes) and data.draw(st.booleans())

    def is_dominator(d, q):
        diffs = [
            (b - a if axis.minimize else a - b)
            for axis, a, b in zip(axes, d[2:], q[2:])
        ]
        axes_match = all(
            diff > 0 if axis.strict else diff >= 0 for axis, diff in zip(axes, diffs)
        )
        return d[0] == q[0] and axes_match and (include_equal or any(diffs))

    amounts = [
        [d[1] for d in rows if d[1] is not None and is_dominator(d, q)] for q in rows
    ]
    aggs = [("amount", "sum"), ("amount", "min"), ("amount", "max")]
    sums, mins, maxes = compute_dominator_aggregates(
        table, axes, ["group"], aggs, include_equal
    )
    assert sums.to_pylist() == [sum(values) for values in amounts]
    assert mins.to_pylist() == [min(values, default=None) for values in amounts]
    assert maxes.to_pylist() == [max(values, default=None) for values in amounts]


@thorough_settings
@given(grouped_points(), st.integers(1, 4))
def test_skyband_contains_rows_with_fewer_than_k_dominators(rows, k):
    table, names = to_arrow_table(rows)
    actual = skyband_indices(
        *rank_table(table, [Axis(name) for name in names], ["group"]), k
    )
    counts = [
        brute_force.greater_count(q[2:], [d[2:] for d in rows if d[0] == q[0]])
        for q in rows
    ]
    assert actual.tolist() == [i for i, count in enumerate(counts) if count < k]


@thorough_settings
@given(grouped_points(), st.integers(1, 5))
def test_front_numbers_stop_at_the_given_depth(rows, depth):
    table, names = to_arrow_table(rows)
    actual = front_numbers(
        *rank_table(table, [Axis(name) for name in names], []), depth
    )
    layers = brute_force.layers([row[2:] for row in rows])
    assert actual.tolist() == [
        layers[row[2:]] * (layers[row[2:]] <= depth) for row in rows
    ]


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
@pytest.mark.parametrize("n_axes", [2, 3])
def test_prefiltering_large_input_preserves_top_fronts(shape, n_axes):
    points = cloud(shape, 5000, n_axes)
    table, names = to_arrow_table([("a", 0, *point) for point in points])
    actual = front_numbers(*rank_table(table, [Axis(name) for name in names], []), 3)
    layers = brute_force.layers(points)
    assert actual.tolist() == [layers[point] * (layers[point] <= 3) for point in points]


@thorough_settings
@given(grouped_points(min_axes=2), st.integers(-120, 120))
def test_closest_matches_equal_pareto_front_of_distances(rows, centre):
    points = np.array([row[2:] for row in rows])
    target = np.full((1, points.shape[1]), centre)
    negated_distances = [tuple(-abs(point - target[0])) for point in points]
    pareto_front = brute_force.front(negated_distances)
    (actual,) = closest_matches(points, target)
    assert actual.tolist() == [
        i for i, point in enumerate(negated_distances) if point in pareto_front
    ]


def test_lexicographic_key_preserves_order_beyond_64_bits():
    columns = np.random.default_rng(0).choice([0, 5, 2**30], size=(4, 200))
    sort_indices = np.argsort(lexicographic_key(list(columns)), kind="stable")
    assert sort_indices.tolist() == np.lexsort(columns[::-1]).tolist()
