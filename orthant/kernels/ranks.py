"""Rank-encode columns of any orderable type as the small integers the other kernels operate on."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orthant.axes import Axis


class Ranked(NamedTuple):
    """An axis encoded as non-negative integer ranks, where larger is better."""

    ranks: np.ndarray
    strict: bool = False

    def take(self, indices: np.ndarray) -> "Ranked":
        """Return this axis restricted to the rows at ``indices``."""
        return Ranked(self.ranks[indices], self.strict)

    def between_sides(self, n_first: int) -> "Ranked":
        """Compress ranks, preserving only how the first ``n_first`` rows compare with the rest.

        If one side is small, most rows of the other side collapse to a few distinct locations.
        """
        side_flags = np.zeros(self.ranks.max() + 1, np.int8)
        side_flags[self.ranks[:n_first]] = 1
        side_flags[self.ranks[n_first:]] += 2
        starts_new_rank = (np.diff(side_flags, prepend=0) != 0) | (side_flags == 3)
        return Ranked(np.cumsum(starts_new_rank)[self.ranks], self.strict)


def dense_ranks(column: pa.ChunkedArray, descending: bool = False) -> np.ndarray:
    """Return 1-based dense ranks, with 0 for null. As in Spark, NaN is the largest number."""
    encoded = column.combine_chunks().dictionary_encode()
    ranks = pc.rank(encoded.dictionary, tiebreaker="dense").to_numpy().astype(np.int64)
    if descending:
        ranks = ranks.max(initial=0) + 1 - ranks
    return np.append(ranks, 0)[encoded.indices.fill_null(len(ranks)).to_numpy()]


def rank_table(
    table: pa.Table, axes: Sequence[Axis], by: Sequence[str]
) -> tuple[np.ndarray, list[Ranked]]:
    """Return the group id of each row of ``table`` and its rank-encoded axes."""
    default_group = np.zeros(table.num_rows, np.int64)
    groups = lexicographic_key(
        [default_group, *[dense_ranks(table[name]) for name in by]]
    )
    return groups, [
        Ranked(dense_ranks(table[a.name], a.minimize), a.strict) for a in axes
    ]


def sort_codes(table: pa.Table, keys: Sequence[Sequence[Axis]]) -> list[np.ndarray]:
    """Encode each sort key as one order-preserving integer per row."""
    columns = {(axis.name, axis.minimize) for key in keys for axis in key}
    ranks = {(name, desc): dense_ranks(table[name], desc) for name, desc in columns}
    return [
        lexicographic_key([ranks[axis.name, axis.minimize] for axis in key])
        for key in keys
    ]


def lexicographic_key(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Pack non-negative ``columns`` into one integer per row, preserving lexicographic order."""
    key = columns[0]
    for column in columns[1:]:
        radix = int(column.max()) + 1
        if (int(key.max()) + 1) * radix >= 2**63:
            key = to_dense_codes(key)
        key = key * radix + column
    return key


def to_dense_codes(values: np.ndarray) -> np.ndarray:
    """Map integers to consecutive 0-based codes, preserving their order."""
    return np.unique(values, return_inverse=True)[1]


def reverse_ranks(ranks: np.ndarray) -> np.ndarray:
    """Return non-negative ranks that sort in the opposite order."""
    return ranks.max() - ranks
