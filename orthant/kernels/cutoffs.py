"""Trace the cutoff curve for a weight threshold through one grid cell."""

import numpy as np


def trace_curve(
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    in_column: np.ndarray,
    in_row: np.ndarray,
    threshold: int,
) -> dict[int, int]:
    """Return the curve's corners, mapping the point index of each corner's y to that of its x.

    The input holds the cell's points, the points above it (``in_column``) and the points to its
    right (``in_row``). Ranks must be distinct. This is a two-pointer sweep: raising the x cutoff
    excludes weight, so the y cutoff is lowered until ``threshold`` is met again.
    """
    column_indices = np.flatnonzero(in_column)
    row_indices = np.flatnonzero(in_row)
    by_y_desc = iter(row_indices[np.argsort(-y[row_indices])].tolist())
    by_x_asc = column_indices[np.argsort(x[column_indices])].tolist()
    total_weight = int(weights[~in_row].sum())
    x = x.tolist()
    y = y.tolist()
    weights = weights.tolist()
    corners, lowest = {}, None
    for leftmost in by_x_asc:
        while total_weight < threshold or lowest is None:
            if (lowest := next(by_y_desc, None)) is None:
                return corners
            if x[lowest] >= x[leftmost]:
                total_weight += weights[lowest]
        corners[lowest] = leftmost
        if y[leftmost] >= y[lowest]:
            total_weight -= weights[leftmost]
    return corners
