"""Compute direct dominance pairs, the transitive reduction of the dominance graph.

The points are merged bottom-up in halves along x. A left point's first direct dominator in the
right half is the lowest point above it. Each subsequent one is the lowest point above and left of
the previous one, up to the y of the point's first dominator in its own half. The cost is therefore
one step per output pair, plus one sort per merge level (Güting, Nurmi and Ottmann, 1989).
"""

from collections.abc import Iterator

import numpy as np


def direct_dominance_pairs(
    x: np.ndarray, y: np.ndarray, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield ``(2, n)`` batches of (dominated, dominator) indices. Locations must be distinct."""
    y_order = np.lexsort([x, y])
    x_ranks = np.empty(len(x), np.int64)
    x_ranks[np.lexsort([y, x])] = np.arange(len(x))
    pending, n_pending = [], 0
    for pairs in _direct_pairs_by_rank(x_ranks[y_order]):
        pending.append(pairs)
        n_pending += pairs.shape[1]
        if n_pending >= batch_size:
            yield y_order[np.hstack(pending)]
            pending, n_pending = [], 0
    if n_pending:
        yield y_order[np.hstack(pending)]


def _direct_pairs_by_rank(x_ranks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield direct dominance pairs, where point ``i`` has y rank ``i`` and x rank ``x_ranks[i]``."""
    n = len(x_ranks)
    # The lowest point above each point on either side within its own half, or ``n`` if none.
    above_right = np.full(n, n)
    above_left = np.full(n, n)
    for level in range((n - 1).bit_length()):
        y_ranks = np.argsort(x_ranks >> (level + 1), kind="stable")
        half_ids = x_ranks[y_ranks] >> level
        run_ends = np.append(np.flatnonzero(np.diff(half_ids)) + 1, n)
        next_run_start = np.repeat(run_ends, np.diff(run_ends, prepend=0))
        in_other_half = np.append(half_ids, -1)[next_run_start] == half_ids ^ 1
        successor = np.where(in_other_half, np.append(y_ranks, n)[next_run_start], n)

        is_left = half_ids & 1 == 0
        pairs = np.stack([y_ranks[is_left], successor[is_left]])
        while (pairs := pairs[:, pairs[1] < above_right[pairs[0]]]).size:
            yield pairs
            pairs = np.stack([pairs[0], above_left[pairs[1]]])
        for lowest, mask in ((above_right, is_left), (above_left, ~is_left)):
            lowest[y_ranks[mask]] = np.minimum(lowest[y_ranks[mask]], successor[mask])
