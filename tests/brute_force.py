"""Brute-force reference implementations that operate on points given as tuples."""

import itertools
from collections import Counter

import numpy as np


def dominates(p, q) -> bool:
    return all(a >= b for a, b in zip(p, q)) and tuple(p) != tuple(q)


def greater_count(query, points) -> int:
    return sum(dominates(p, query) for p in points)


def exact_dominance_counts(queries, points) -> np.ndarray:
    """Return each query's ``greater_count``, vectorized to handle tens of thousands of points."""
    columns = np.array(points).T.copy()
    point_counts = Counter(points)
    ge_counts = [
        np.count_nonzero((columns >= np.array(q)[:, None]).all(axis=0)) for q in queries
    ]
    return np.array(ge_counts) - [point_counts[q] for q in queries]


def front(points) -> set:
    locations = list(set(points))
    return {
        q
        for q, count in zip(locations, exact_dominance_counts(locations, locations))
        if count == 0
    }


def layers(points) -> dict:
    """Map each distinct point to its Pareto layer: one plus the maximum layer of its dominators."""
    locations = sorted(set(points), reverse=True)
    columns = np.array(locations).T.copy()
    layer_ids = np.zeros(len(locations), int)
    for i, q in enumerate(locations):
        layer_ids[i] = (
            1 + layer_ids[(columns >= np.array(q)[:, None]).all(axis=0)].max()
        )
    return dict(zip(locations, layer_ids.tolist()))


def is_longest_chain(chain, points) -> bool:
    is_ascending = all(
        dominates(upper, lower) for lower, upper in itertools.pairwise(chain)
    )
    return (
        is_ascending
        and set(chain) <= set(points)
        and len(chain) == max(layers(points).values())
    )


def transitive_reduction_edges(points) -> list[tuple]:
    """Return ``(*location, *dominator)`` for each dominance pair with no location between them."""
    locations = sorted(set(points))
    adjacency = np.array(
        [[dominates(p, q) for p in locations] for q in locations], float
    )
    return [
        (*locations[i], *locations[j])
        for i, j in np.argwhere((adjacency > 0) & (adjacency @ adjacency == 0))
    ]


def strictest_cutoffs(points, percents) -> list[tuple]:
    """Return the Pareto-optimal (min x, min y) cutoffs that retain at least each percentage."""
    xs, ys = np.array(sorted(points, key=lambda point: -point[1])).T
    cutoffs = {}
    for min_x in np.unique(xs).tolist():
        passing_ys = ys[xs >= min_x]
        for percent in percents:
            if (quota := -(-len(points) * percent // 100)) <= len(passing_ys):
                cutoffs[percent, passing_ys[quota - 1]] = (
                    min_x,
                    (passing_ys >= passing_ys[quota - 1]).sum(),
                )
    return [
        (percent, x, y, n_passed) for (percent, y), (x, n_passed) in cutoffs.items()
    ]


def union_volume(points, origin) -> int:
    """Compute the 3D hypervolume by summing area times maximum height over an x-y grid."""
    points = front(points)
    xs, ys = (sorted({origin[i], *[point[i] for point in points]}) for i in (0, 1))
    heights = np.zeros((len(xs) - 1, len(ys) - 1), np.int64)
    for x, y, z in points:
        covered = heights[: xs.index(x), : ys.index(y)]
        np.maximum(covered, z - origin[2], out=covered)
    widths, depths = (np.diff(edges).astype(object) for edges in (xs, ys))
    return (np.outer(widths, depths) * heights.astype(object)).sum()


def greedy_picks(points, k: int) -> list[tuple]:
    """Greedily pick up to ``k`` skyline locations, as ``(pick, *location, gain, covered)`` rows."""
    candidates, uncovered, picks = front(points), np.array(points), []
    while candidates and len(picks) < k:
        dominated = {
            c: (uncovered <= c).all(axis=1) & (uncovered < c).any(axis=1)
            for c in candidates
        }
        gain, best = max((int(mask.sum()), c) for c, mask in dominated.items())
        candidates.remove(best)
        uncovered = uncovered[~dominated[best]]
        picks.append((len(picks) + 1, *best, gain, len(points) - len(uncovered)))
    return picks


def min_representative_count(skyline, tolerance: int) -> int:
    """Count representatives greedily, taking the rightmost that covers the first uncovered point."""
    points = np.array(sorted(skyline))
    uncovered, count = points, 0
    while len(uncovered):
        representative = points[(points >= uncovered[0] - tolerance).all(axis=1)][-1]
        uncovered = uncovered[(representative < uncovered - tolerance).any(axis=1)]
        count += 1
    return count


def best_threshold_error(coordinates: np.ndarray, labels: np.ndarray) -> float:
    """Return the MSE of the best non-decreasing decision stump on one axis or the sum of all axes."""
    best_mse = labels.var()
    for feature in (*coordinates.T, coordinates.sum(axis=1)):
        for threshold in np.unique(feature)[1:]:
            below = labels[feature < threshold]
            above = labels[feature >= threshold]
            if below.mean() <= above.mean():
                squared_error = below.var() * len(below) + above.var() * len(above)
                best_mse = min(best_mse, squared_error / len(labels))
    return best_mse
