"""Brute-force dominance counts for a small set of probe points."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from orthant.axes import Axis


def count_for_probes(
    table: pa.Table,
    probes: pa.Table,
    axes: Sequence[Axis],
    weight_col: str,
    run_starts: np.ndarray,
) -> np.ndarray:
    """Return the total weight of dominating rows per probe (rows) and ``table`` run (columns)."""
    columns = [table[axis.name].to_numpy() for axis in axes]
    weights = table[weight_col].fill_null(0).to_numpy()
    counts = np.zeros((probes.num_rows, len(run_starts)), np.int64)
    for i, probe in enumerate(zip(*[probes[axis.name].to_numpy() for axis in axes])):
        counts[i] = np.add.reduceat(
            weights * _dominates(columns, probe, axes), run_starts
        )
    return counts


def _dominates(
    columns: Sequence[np.ndarray], probe: Sequence, axes: Sequence[Axis]
) -> np.ndarray:
    """Return a mask of the rows at least as good as ``probe`` on every axis and better on one."""
    all_satisfied = np.ones(len(columns[0]), bool)
    any_better = np.zeros_like(all_satisfied)
    for values, probe_value, axis in zip(columns, probe, axes):
        upper, lower = (probe_value, values) if axis.minimize else (values, probe_value)
        is_better = upper > lower
        all_satisfied &= is_better if axis.strict else upper >= lower
        any_better |= is_better
    return all_satisfied & any_better
