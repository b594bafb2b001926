"""Aggregate over dominating rows within one task, using multidimensional divide and conquer.

The distinct locations are sorted best first on one axis and recursively split in half. The order
between the two halves is fixed on that axis, which leaves the same problem with one axis fewer.
The base case, with no axes left, is a prefix scan. All blocks of one size are processed by the same
array operations, so ``n`` rows on ``d`` axes cost ``n * log(n) ** (d - 1)`` vectorised steps.

See J. L. Bentley, "Multidimensional divide-and-conquer", CACM 23(4), 1980.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orthant.axes import Axis
from orthant.kernels.ranks import (
    Ranked,
    dense_ranks,
    lexicographic_key,
    rank_table,
    reverse_ranks,
)

# Up to this block size, pairwise comparison is cheaper than further splitting.
_LEAF_ROWS = 16


class AggregateInput(NamedTuple):
    """Per-row integers and their reducer, ``np.add`` or ``np.maximum``, with 0 as the identity."""

    values: np.ndarray
    fold: np.ufunc


def compute_dominator_aggregates(
    table: pa.Table,
    axes: Sequence[Axis],
    by: Sequence[str],
    aggs: Sequence[tuple[str, str]],
    include_equal: bool = False,
    n_queries: int | None = None,
) -> list[pa.Array]:
    """Compute each ``(column, "sum" | "min" | "max")`` in ``aggs`` over every row's dominators.

    Raises ``OverflowError`` if a sum exceeds 64 bits.

    :param n_queries: if given, return results only for this many leading rows, whose own values
        must be null.
    """
    groups, ranked = rank_table(table, axes, by)
    if n_queries is not None:
        ranked = [axis.between_sides(n_queries) for axis in ranked]

    def aggregate(inputs: Sequence[AggregateInput]) -> list[np.ndarray]:
        totals = reduce_dominators(groups, ranked, inputs, include_equal)
        return [total[:n_queries] for total in totals]

    inputs = [_encode(table[name], agg_func) for name, agg_func in aggs]
    totals = aggregate(inputs)
    for (values, ufunc), total in zip(inputs, totals):
        if _may_overflow(values, ufunc):
            # The sum of the high 32 bits can't overflow, and only omits carries from the low bits.
            carries = (total >> 32) - aggregate([AggregateInput(values >> 32, np.add)])[
                0
            ]
            if ((carries < 0) | (carries > len(values))).any():
                raise OverflowError("a sum over dominators exceeds 64 bits")
    return [
        _decode(table[name], agg_input, total)
        for (name, _), agg_input, total in zip(aggs, inputs, totals)
    ]


def pre_aggregate_rows(
    table: pa.Table, keys: Sequence[str], aggs: Sequence[tuple[str, str]]
) -> pa.Table:
    """Partially aggregate ``table`` by ``keys``, keeping only the key and aggregate columns.

    Groups that contribute nothing to any of ``aggs`` are dropped. Rows are left unaggregated if a
    sum might exceed 64 bits.
    """
    inputs = {name: _encode(table[name], agg_func) for name, agg_func in aggs}
    if not table.num_rows or any(
        _may_overflow(*agg_input) for agg_input in inputs.values()
    ):
        return table.select([*keys, *inputs])
    codes = lexicographic_key([dense_ranks(table[name]) for name in keys])
    _, first_rows, group_ids = np.unique(codes, return_index=True, return_inverse=True)
    aggregated = table.select(keys).take(first_rows)
    is_nonzero = np.zeros(len(first_rows), bool)
    for name, agg_input in inputs.items():
        totals = np.zeros(len(first_rows), np.int64)
        agg_input.fold.at(totals, group_ids, agg_input.values)
        aggregated = aggregated.append_column(
            name, _decode(table[name], agg_input, totals)
        )
        is_nonzero |= totals != 0
    return aggregated.filter(is_nonzero)


def _may_overflow(values: np.ndarray, ufunc: np.ufunc) -> bool:
    return ufunc is np.add and np.abs(values.astype(float)).sum() >= 2**62


def _encode(column: pa.ChunkedArray, agg_func: str) -> AggregateInput:
    """Encode a column as raw values for a sum, or as ranks to maximise for a min or max."""
    if agg_func == "sum":
        return AggregateInput(column.fill_null(0).to_numpy().astype(np.int64), np.add)
    return AggregateInput(dense_ranks(column, descending=agg_func == "min"), np.maximum)


def _decode(
    column: pa.ChunkedArray, agg_input: AggregateInput, totals: np.ndarray
) -> pa.Array:
    if agg_input.fold is np.add:
        return pa.array(totals)
    row_by_rank = np.zeros(agg_input.values.max() + 1, np.int64)
    row_by_rank[agg_input.values] = np.arange(len(column))
    return column.take(pa.array(row_by_rank[totals], mask=totals == 0))


def reduce_dominators(
    groups: np.ndarray,
    axes: Sequence[Ranked],
    inputs: Sequence[AggregateInput],
    include_equal: bool = False,
) -> list[np.ndarray]:
    """For each row, reduce each of ``inputs`` over the rows of its group that dominate it."""
    first, *others = axes
    # Sort ties on a strict axis worst first, so that no tied row can dominate a later one.
    tiebreakers = [
        axis.ranks if first.strict else reverse_ranks(axis.ranks) for axis in others
    ]
    keys, location_ids = np.unique(
        lexicographic_key([groups, reverse_ranks(first.ranks), *tiebreakers]),
        return_inverse=True,
    )
    unique_rows = np.empty(len(keys), np.int64)
    unique_rows[location_ids] = np.arange(len(location_ids))

    # Pad with identity rows so that blocks halve evenly down to the leaves.
    n_leaves = 2 ** ((len(keys) - 1) // _LEAF_ROWS).bit_length()
    leaf_size = math.ceil(len(keys) / n_leaves)
    padded_size = n_leaves * leaf_size
    partials = [
        AggregateInput(np.zeros(padded_size, np.int64), ufunc) for _, ufunc in inputs
    ]
    for partial, (values, ufunc) in zip(partials, inputs):
        ufunc.at(partial.values, location_ids, values)

    # With a single axis, a dummy second axis is still needed to separate the groups.
    others = others or [Ranked(np.zeros_like(groups))]
    positions = [
        _places(groups[unique_rows], axis.take(unique_rows), padded_size)
        for axis in others
    ]
    totals = _reduce_preceding(positions, partials, padded_size, leaf_size)
    if include_equal:
        totals = [
            ufunc(total, values) for total, (values, ufunc) in zip(totals, partials)
        ]
    return [total[location_ids] for total in totals]


def _places(groups: np.ndarray, axis: Ranked, padded_size: int) -> np.ndarray:
    """Renumber sorted locations so one still precedes another only if it can dominate on ``axis``.

    The group order is reversed, so no location precedes one from another group in both orders.
    """
    indices = np.arange(len(groups))
    tiebreaker = reverse_ranks(indices) if axis.strict else indices
    order = np.argsort(
        lexicographic_key(
            [reverse_ranks(groups), reverse_ranks(axis.ranks), tiebreaker]
        )
    )
    positions = np.arange(padded_size, dtype=np.int32)
    positions[order] = indices
    return positions


def _reduce_preceding(
    positions: Sequence[np.ndarray],
    inputs: Sequence[AggregateInput],
    block_size: int,
    leaf_size: int,
) -> list[np.ndarray]:
    """For each row, reduce the earlier rows of its block that precede it in all ``positions``."""
    first, *rest = positions
    totals = _reduce_leaf_blocks(positions, inputs, leaf_size)
    block_starts = np.arange(0, len(first), block_size)[:, None]
    order = (np.argsort(first.reshape(-1, block_size)) + block_starts).ravel()
    while block_size > leaf_size:
        # ``order`` sorts each block by ``first``. The left half contributes to the right's totals.
        is_left = (order // (block_size // 2)) & 1 == 0
        masked = [
            AggregateInput(values[order] * is_left, ufunc) for values, ufunc in inputs
        ]
        if rest:
            partials = _reduce_preceding(
                [other[order] for other in rest], masked, block_size, leaf_size
            )
        else:
            partials = [
                a.fold.accumulate(a.values.reshape(-1, block_size), axis=1).ravel()
                for a in masked
            ]

        right_indices = np.flatnonzero(~is_left)
        right_rows = order[right_indices]
        for total, partial, (_, ufunc) in zip(totals, partials, inputs):
            total[right_rows] = ufunc(total[right_rows], partial[right_indices])
        order = np.concatenate([order[np.flatnonzero(is_left)], right_rows])
        block_size //= 2
    return totals


def _reduce_leaf_blocks(
    positions: Sequence[np.ndarray], inputs: Sequence[AggregateInput], leaf_size: int
) -> list[np.ndarray]:
    """Compute ``_reduce_preceding`` by brute force for blocks of ``leaf_size`` rows."""

    def transpose_blocks(values: np.ndarray) -> np.ndarray:
        return values.reshape(-1, leaf_size).T.copy()

    positions = [transpose_blocks(pos) for pos in positions]
    inputs = [
        AggregateInput(transpose_blocks(values), ufunc) for values, ufunc in inputs
    ]
    totals = [np.zeros_like(values) for values, _ in inputs]
    for offset in range(1, leaf_size):
        precedes = np.logical_and.reduce(
            [pos[:offset] < pos[offset] for pos in positions]
        )
        for total, (values, ufunc) in zip(totals, inputs):
            total[offset] = ufunc.reduce(values[:offset] * precedes)
    return [total.T.ravel() for total in totals]
