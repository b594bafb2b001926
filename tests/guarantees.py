"""Assertions for results that have no SQL reference. ``actual`` is always the collected result."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.brute_force import (
    best_threshold_error,
    min_representative_count,
    front,
    is_longest_chain,
    layers,
    exact_dominance_counts,
    union_volume,
)
from tests.support import to_multiset


def group_by_first_column(rows) -> dict:
    """Group rows by their first column, keeping the remaining columns as tuples."""
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return dict(groups)


def assert_layers(actual, points_by_group: dict):
    expected = []
    for group, points in points_by_group.items():
        point_counts = Counter(points)
        expected += [
            (group, *q, point_counts[q], layer) for q, layer in layers(points).items()
        ]
    assert to_multiset(actual) == to_multiset(expected)


def assert_longest_chains(actual, points_by_group: dict):
    chains = group_by_first_column(actual)
    assert chains.keys() == points_by_group.keys()
    for group, points in points_by_group.items():
        chain = sorted(chains[group])
        assert [row[:2] for row in chain] == [
            (i + 1, len(chain)) for i in range(len(chain))
        ]
        assert is_longest_chain([row[2:] for row in chain], points)


def assert_hypervolumes(actual, points_by_group: dict, bounds_by_group: dict):
    """``bounds_by_group`` holds the low and high bound per axis of each group with a valid range."""
    assert to_multiset(row[:1] for row in actual) == to_multiset(
        (group,) for group in bounds_by_group
    )
    for group, n_points, volume, fraction in actual:
        bounds = bounds_by_group[group]
        ranges = [range(low, high) for low, high in zip(bounds[::2], bounds[1::2])]
        in_bounds = [
            p
            for p in points_by_group.get(group, [])
            if all(v in r for v, r in zip(p, ranges))
        ]
        expected_volume = union_volume(in_bounds, bounds[::2])
        assert (n_points, volume) == (len(in_bounds), float(expected_volume))
        assert fraction == pytest.approx(expected_volume / math.prod(map(len, ranges)))


def assert_approx_skylines(actual, points_by_group: dict, tolerance: int):
    rows_by_group = group_by_first_column(actual)
    assert rows_by_group.keys() == points_by_group.keys()
    for group, points in points_by_group.items():
        rows, skyline = rows_by_group[group], front(points)
        representatives = {row[2:] for row in rows}
        assert to_multiset(row[:2] for row in rows) == to_multiset(skyline)
        assert representatives <= skyline
        assert all(
            max(x - rep_x, y - rep_y) <= tolerance for x, y, rep_x, rep_y in rows
        )
        assert len(representatives) <= 3 * min_representative_count(skyline, tolerance)


def assert_bounds_within_one_percent(actual, points):
    n = len(points)
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (*q, k) for q, k in Counter(points).items()
    )
    assert max(row.count_high - row.count_low for row in actual) <= math.ceil(n / 100)
    for row, count in zip(
        actual, exact_dominance_counts([row[:2] for row in actual], points)
    ):
        assert 0 <= row.count_low <= count <= row.count_high <= n


def assert_estimates_within_one_percent(actual, points):
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        (*q, k) for q, k in Counter(points).items()
    )
    assert all(0 <= row.estimate <= len(points) for row in actual)
    errors = [row.estimate for row in actual] - exact_dominance_counts(
        [row[:3] for row in actual], points
    )
    assert np.abs(errors).max() <= math.ceil(len(points) / 100)


def assert_predictions(actual, queries, points, mean_error: float):
    assert to_multiset(row[:3] for row in actual) == to_multiset(queries)
    predicted = np.array([row.predicted_count for row in actual])
    assert 0 <= predicted.min() <= predicted.max() <= len(points)
    assert (
        np.abs(
            predicted - exact_dominance_counts([row[:3] for row in actual], points)
        ).mean()
        <= mean_error
    )


def assert_monotone_and_no_worse_than_baseline(actual, rows):
    """Each of ``rows`` is ``(x, y, z, label)``, where the label may be None."""
    scores = {row[:3]: row.score for row in actual}
    locations = np.array(list(scores))
    values = np.array(list(scores.values()))
    assert 0 <= values.min() <= values.max() <= 1
    assert all(
        values[(locations >= location).all(axis=1)].min() >= v
        for location, v in zip(locations, values)
    )
    labelled = [row for row in rows if row[3] is not None]
    labels = np.array([row[3] for row in labelled], float)
    mse = np.mean((labels - [scores[row[:3]] for row in labelled]) ** 2)
    assert (
        mse
        <= best_threshold_error(np.array([row[:3] for row in labelled]), labels) + 1e-12
    )


def assert_percentiles(actual, points):
    actual, n = sorted(actual), len(points)
    assert [row[:2] for row in actual] == [
        (axis, p) for axis in "xy" for p in range(1, 100)
    ]
    columns = dict(zip("xy", np.array(points).T))
    for axis, percent, value in actual:
        assert value in columns[axis]
        assert (columns[axis] < value).sum() <= n * (percent + 0.1) / 100 + 1
        assert (columns[axis] <= value).sum() >= n * (percent - 0.1) / 100 - 1
    assert all(
        a.value <= b.value for a, b in zip(actual, actual[1:]) if a.axis == b.axis
    )


def assert_location_growth(actual, points_by_day: dict):
    assert sorted(row.day for row in actual) == sorted(points_by_day)
    seen = set()
    for day, n_points, day_locations, total_locations in sorted(actual):
        distinct_points = set(points_by_day[day])
        seen |= distinct_points
        assert n_points == len(points_by_day[day])
        assert (
            abs(day_locations - len(distinct_points)) <= 0.05 * len(distinct_points) + 2
        )
        assert abs(total_locations - len(seen)) <= 0.05 * len(seen) + 2


def assert_uniform_points(actual, n: int, bounds: dict):
    """Assert that IDs run from 1 to ``n`` and points are uniform over five bins per axis."""
    low, high = bounds["x"]
    assert sorted(row.point_id for row in actual) == list(range(1, n + 1))
    assert all(low <= value < high for row in actual for value in row[1:])
    bin_counts, _ = np.histogramdd(
        np.array(actual)[:, 1:], 5, [(low, high)] * len(bounds)
    )
    expected_count = n / bin_counts.size
    assert np.abs(bin_counts - expected_count).max() <= 5 * math.sqrt(expected_count)
