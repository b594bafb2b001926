"""Assign Pareto layers within one 2D block, given the layers that cross its edges.

Each layer is a staircase from the top left to the bottom right. A block depends only on its top
and right neighbours, which supply the layers crossing the shared edges and the number of layers
that bypass it. This boundary state is passed in the same table as the points, tagged by row kind.
"""

from bisect import bisect_right

import numpy as np

# Row kinds: a point in the block, a layer entering from the right (at the row's y) or from the top
# (at the row's x), or the number of layers that pass above and to the right of the block.
POINT, RIGHT_EDGE, TOP_EDGE, OUTSIDE = range(4)


def assign_block_layers(
    x: np.ndarray, y: np.ndarray, kind: np.ndarray, n_outside: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's layer, and the rows whose layers cross the left and the bottom edge.

    ``x`` and ``y`` are ranks, and ``n_outside`` is the number of layers that bypass the block.

    Uses patience sorting from right to left, with one pile per layer: a point joins the first pile
    whose top is below its y. Layers entering from the right edge initialise the piles. A layer
    entering from the top edge is treated as a point above all others.
    """
    right_rows = np.flatnonzero(kind == RIGHT_EDGE)
    others = np.flatnonzero((kind == POINT) | (kind == TOP_EDGE))
    order = np.concatenate(
        [
            right_rows[np.argsort(-y[right_rows])],
            others[np.lexsort([-y[others], -x[others]])],
        ]
    )
    reversed_y = np.where(kind == TOP_EDGE, -1, y.max() - y)
    piles, _ = _patience_sort(reversed_y[order])

    layers = np.zeros(len(kind), np.int64)
    layers[order] = n_outside + piles + 1
    # A layer crosses the left edge after its last row, and the bottom edge before its first.
    first = order[np.unique(piles, return_index=True)[1]]
    last = order[::-1][np.unique(piles[::-1], return_index=True)[1]]
    return layers, last[kind[last] != TOP_EDGE], first[kind[first] != RIGHT_EDGE]


def assign_strip_layers(
    x: np.ndarray, y: np.ndarray, right_edge_y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's layer, and the y values at which layers cross the strip's left edge.

    ``right_edge_y`` holds the y values at which they cross the right edge, in descending order.
    """
    order = np.lexsort([-y, -x])
    piles, tops = _patience_sort(-np.concatenate([right_edge_y, y[order]]))
    layers = np.empty(len(order), np.int64)
    layers[order] = piles[len(right_edge_y) :] + 1
    return layers, -tops


def _patience_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's pile index and each pile's top value.

    The index is the length of the longest non-decreasing subsequence ending at the value, minus 1.
    """
    tops: list[int] = []
    piles = []
    for value in values.tolist():
        pile = bisect_right(tops, value)
        tops[pile : pile + 1] = [value]
        piles.append(pile)
    return np.array(piles, np.int64), np.array(tops, np.int64)
