"""Represent texts as sets of hashed word shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orthant.llm.arrays import lengths_to_bounds, concat_ranges, run_sums, splitmix64
from orthant.llm.words import NOT_SPACE, Words, hash_words


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets. Set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``, sorted and unique."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> "ShingleSets":
        """Build shingles of ``n_words`` words, lowercasing ASCII and splitting on ASCII whitespace.

        A text with fewer words yields one shingle, and a text with no words yields none.
        """
        words = Words.split(pc.ascii_lower(texts), NOT_SPACE)
        vocabulary, codes = words.vocabulary()
        counts = np.diff(words.bounds)
        # Zero-pad each text so that a short one still fills a complete shingle.
        starts = lengths_to_bounds(counts + n_words)
        padded = np.zeros(starts[-1] + n_words, np.uint64)
        padded[concat_ranges(starts[:-1], counts)] = hash_words(vocabulary)[codes]
        hashes = padded[: starts[-1]]
        for offset in range(1, n_words):
            hashes = splitmix64(hashes) + padded[offset : offset + starts[-1]]

        counts = np.where(counts > 0, np.maximum(counts - n_words + 1, 1), 0)
        hashes = splitmix64(hashes[concat_ranges(starts[:-1], counts)])
        bounds = lengths_to_bounds(counts)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            hashes[start:end].sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[bounds[:-1][counts > 0]] = True
        return cls(
            hashes[is_first_occurrence], lengths_to_bounds(is_first_occurrence)[bounds]
        )

    @classmethod
    def stack(cls, parts: list["ShingleSets"]) -> "ShingleSets":
        """Concatenate ``parts`` in order."""
        sizes = np.concatenate([part.sizes for part in parts])
        return cls(
            np.concatenate([part.hashes for part in parts]), lengths_to_bounds(sizes)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def between(self, start: int, stop: int) -> "ShingleSets":
        """Return the sets in the index range ``[start, stop)``."""
        bounds = self.bounds[start : stop + 1]
        return ShingleSets(self.hashes[bounds[0] : bounds[-1]], bounds - bounds[0])

    def fingerprints(self) -> list[np.ndarray]:
        """Return two signed 64-bit hashes of each set."""
        hash_arrays = (self.hashes, splitmix64(self.hashes))
        return [run_sums(hashes, self.bounds).view(np.int64) for hashes in hash_arrays]
