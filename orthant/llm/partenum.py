"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Two similar sets differ in at most ``k`` elements, where ``k`` depends on the smaller set's size.
They are compared in that set's size *band*. Each band splits the hash space into ``n`` partitions
of three parts, and each pair of parts in a partition forms a signature. A partition with ``d``
differences has at least ``2 - d`` matching signatures, so the sets share at least ``2 * n - k``.

Bands use more partitions than are needed to guarantee one shared signature. A set can therefore
prune its *spare* signatures (the guaranteed overlap minus one), provided that all sets prune in the
same order. Pruning the most frequent signatures keeps boilerplate from generating candidate pairs.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from orthant.llm.arrays import (
    lengths_to_bounds,
    bounds_to_run_ids,
    concat_ranges,
    run_sums,
    splitmix64,
)
from orthant.llm.shingles import ShingleSets

_PARTS = 3
_EXTRA_PARTITIONS = 1.2
_BAND_RATIO = Fraction(3, 2)


class Signatures(NamedTuple):
    """Signature ``values``, each with the index of its set (``owner``) and a ``plan``.

    ``plan`` is encoded as twice the set's remaining spare signatures in the band, plus 1 if the band
    is the one below the set's own.
    """

    values: np.ndarray
    owner: np.ndarray
    plan: np.ndarray


@dataclass(frozen=True)
class JaccardSimilarity:
    """A Jaccard similarity predicate (at least ``threshold``) on sets of ``n_words``-word shingles."""

    threshold: Fraction
    n_words: int

    def allows(self, n_different: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check whether pairs with this symmetric difference and total size meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return n_different * (denominator + numerator) <= size_sum * (
            denominator - numerator
        )

    def signatures_per_shingle(self) -> float:
        """Estimate the number of signatures per element of a large set."""
        return _PARTS * _EXTRA_PARTITIONS * float(1 / self.threshold - 1)

    def signatures(self, sets: ShingleSets) -> Signatures:
        """Compute each set's signatures for its own band, and the one below if it could match there."""
        upper_bounds = self._band_tops()
        sizes = sets.sizes
        numerator, denominator = self.threshold.as_integer_ratio()
        own_band = np.searchsorted(upper_bounds, sizes)
        min_band = np.searchsorted(upper_bounds, -(-sizes * numerator // denominator))
        results = []
        for band_offset, indices in enumerate(
            map(np.flatnonzero, (sizes > 0, min_band < own_band))
        ):
            values, set_ids, n_spare = self._in_band(
                sets, indices, upper_bounds[own_band[indices] - band_offset]
            )
            results.append(
                (
                    values,
                    indices[set_ids],
                    (2 * n_spare + band_offset).astype(np.int32)[set_ids],
                )
            )
        return Signatures(*map(np.concatenate, zip(*results)))

    def _band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band. Similar sets are at most one band apart."""
        upper_bounds = [4]
        ratio = max(_BAND_RATIO, 1 / self.threshold)
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(math.ceil(upper_bounds[-1] * ratio))
        return np.array(upper_bounds)

    def _max_differences(self, smaller_size: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return smaller_size * (denominator - numerator) // numerator

    def _in_band(
        self, sets: ShingleSets, indices: np.ndarray, band_max: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = sets.sizes[indices]
        n_partitions = np.ceil(
            (self._max_differences(band_max) + 1) * _EXTRA_PARTITIONS / 2
        ).astype(int)
        n_parts = n_partitions * _PARTS
        bounds = lengths_to_bounds(n_parts)
        hashes = sets.hashes[concat_ranges(sets.bounds[indices], sizes)]
        high_bits = (hashes >> np.uint64(34)).view(np.int64)
        part_ids = np.repeat(bounds[:-1], sizes) + (
            high_bits * np.repeat(n_parts, sizes) >> 30
        )
        hash_sums = np.zeros(bounds[-1], np.uint64)
        np.add.at(hash_sums, part_ids, hashes)
        hash_sums = hash_sums.reshape(-1, _PARTS)
        hash_sums = (hash_sums + np.roll(hash_sums, 1, axis=1)).ravel()

        # Empty signatures are the most frequent, so prune them up front.
        n_spare = (
            2 * n_partitions - self._max_differences(np.minimum(sizes, band_max)) - 1
        )
        n_spare -= run_sums(hash_sums == 0, bounds)
        set_ids = bounds_to_run_ids(bounds)
        keep_mask = (hash_sums != 0) | (n_spare < 0)[set_ids]
        values = hash_sums + splitmix64(concat_ranges(band_max << 32, n_parts))
        return values[keep_mask], set_ids[keep_mask], np.maximum(n_spare, 0)
