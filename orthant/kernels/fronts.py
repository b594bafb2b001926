"""Skyline, k-skyband and Pareto front kernels for one chunk of a table."""

from collections.abc import Iterator, Sequence

import numpy as np

from orthant.kernels.ranks import Ranked, lexicographic_key, to_dense_codes
from orthant.kernels.sweep import AggregateInput, reduce_dominators

# These tune the pruning before the exact computation and do not affect results.
_COARSE_STEPS = 32
_MIN_PREFILTER_ROWS = 2000
_PREFILTER_STRIDE = 8


def skyband_indices(groups: np.ndarray, axes: Sequence[Ranked], k: int) -> np.ndarray:
    """Return the indices of the rows dominated by fewer than ``k`` rows of their group."""
    if k == 1 and len(axes) > 1 and not any(axis.strict for axis in axes):
        return np.flatnonzero(_non_dominated_mask(groups, axes))
    # Prune dominated cells of a coarse grid first, which is much cheaper than the exact count.
    coarse_axes = [
        Ranked(a.ranks * _COARSE_STEPS // (a.ranks.max() + 1), True) for a in axes
    ]
    candidates = np.flatnonzero(_count(groups, coarse_axes) < k)
    return candidates[_count(groups[candidates], _take_rows(axes, candidates)) < k]


def front_numbers(groups: np.ndarray, axes: Sequence[Ranked], depth: int) -> np.ndarray:
    """Return each row's 1-based Pareto front number, or 0 if it exceeds ``depth``."""
    fronts = np.zeros(len(groups), np.int32)
    remaining = _prefilter_by_depth(groups, axes, depth)
    for front in range(1, depth + 1):
        if not len(remaining):
            break
        skyline = skyband_indices(groups[remaining], _take_rows(axes, remaining), 1)
        fronts[remaining[skyline]] = front
        remaining = np.delete(remaining, skyline)
    return fronts


def _prefilter_by_depth(
    groups: np.ndarray, axes: Sequence[Ranked], depth: int
) -> np.ndarray:
    """Return candidate indices, pruning in one sweep rows dominated by a sample's last front."""
    if len(groups) < _MIN_PREFILTER_ROWS or len(axes) == 1:
        return np.arange(len(groups))
    sample = np.arange(0, len(groups), _PREFILTER_STRIDE)
    last_front = sample[
        front_numbers(groups[sample], _take_rows(axes, sample), depth) == depth
    ]
    *other_axes, last_axis = axes
    front_ranks = np.zeros_like(groups)
    front_ranks[last_front] = last_axis.ranks[last_front]
    (max_ranks,) = reduce_dominators(
        groups, other_axes, [AggregateInput(front_ranks, np.maximum)]
    )
    return np.flatnonzero(max_ranks <= last_axis.ranks)


def closest_matches(points: np.ndarray, targets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of each target's dynamic skyline: points undominated in per-axis distance.

    One nearby point prunes all points that are farther from the target on every axis. This leaves
    one narrow strip per axis, located by binary search, and only these strips are scanned.
    """
    orders = [np.argsort(column) for column in points.T]
    sorted_columns = [column[order] for column, order in zip(points.T, orders)]
    window = int(len(points) ** 0.5) + 1
    for target in targets:
        position = np.searchsorted(sorted_columns[0], target[0])
        distances = np.abs(
            points[orders[0][max(position - window, 0) : position + window]] - target
        )
        radii = distances[distances.sum(axis=1).argmin()]
        strips = [
            order[
                slice(*np.searchsorted(column, [centre - radius, centre + radius + 1]))
            ]
            for order, column, centre, radius in zip(
                orders, sorted_columns, target, radii
            )
        ]
        rows = np.unique(np.concatenate(strips))
        closeness = [
            Ranked(to_dense_codes(-dist)) for dist in np.abs(points[rows] - target).T
        ]
        yield rows[skyband_indices(np.zeros_like(rows), closeness, 1)]


def possible_admirers(points: np.ndarray, targets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of each target's reverse skyline candidates among distinct 2D points.

    A point is pruned if another lies between it and the target, or if either of its neighbours in
    sort order is closer to it than the target is. This leaves roughly one staircase per quadrant.
    """
    order = np.lexsort(points.T[::-1])
    points = points[order]
    for target in targets:
        split = np.searchsorted(points[:, 0], target[0])
        y_offsets = points[:, 1] - target[1]
        candidates = [np.flatnonzero(y_offsets == 0)]
        for side in (np.arange(split, len(points)), np.arange(split)[::-1]):
            for distances in (y_offsets[side], -y_offsets[side]):
                rows = side[distances > 0]
                distances = distances[distances > 0]
                candidates.append(rows[distances == np.minimum.accumulate(distances)])
        rows = np.concatenate(candidates)
        for step in (-1, 1):
            neighbours = np.clip(rows + step, 0, len(points) - 1)
            margin = np.abs(points[rows] - target) - np.abs(
                points[rows] - points[neighbours]
            )
            rows = rows[
                (neighbours == rows) | (margin < 0).any(axis=1) | ~margin.any(axis=1)
            ]
        yield order[rows]


def count_dominated_by_fronts(
    groups: np.ndarray, x: np.ndarray, y: np.ndarray, is_counted: np.ndarray
) -> Iterator[np.ndarray]:
    """For each group's Pareto front, yield the number of points it dominates in every group.

    Only points flagged by ``is_counted`` are counted. Equal ``x`` must imply an equal location.
    """
    order = np.lexsort([x, groups])
    fronts = np.split(order, np.flatnonzero(np.diff(groups[order])) + 1)
    queries = np.flatnonzero(is_counted)[np.argsort(x[is_counted])]
    query_x = x[queries]
    query_y = y[queries]
    query_groups = groups[queries]
    for front in fronts:
        front_y = np.append(y[front], query_y.min(initial=0) - 1)
        is_dominated = front_y[np.searchsorted(x[front], query_x, "right")] >= query_y
        yield np.bincount(query_groups[is_dominated], minlength=len(fronts))


def _non_dominated_mask(groups: np.ndarray, axes: Sequence[Ranked]) -> np.ndarray:
    """Return a mask of non-dominated rows, sweeping one axis fewer than a count would need.

    A row is non-dominated if it is best on the last axis among rows at least as good on the others.
    """
    *others, last = axes
    score = (
        to_dense_codes(
            lexicographic_key([last.ranks, *[axis.ranks for axis in others]])
        )
        + 1
    )
    (max_score,) = reduce_dominators(
        groups, others, [AggregateInput(score, np.maximum)], include_equal=True
    )
    return max_score == score


def _count(groups: np.ndarray, axes: Sequence[Ranked]) -> np.ndarray:
    return reduce_dominators(
        groups, axes, [AggregateInput(np.ones_like(groups), np.add)]
    )[0]


def _take_rows(axes: Sequence[Ranked], indices: np.ndarray) -> list[Ranked]:
    return [axis.take(indices) for axis in axes]
