"""NumPy helpers for hashing and for ragged arrays, stored as flat values plus run offsets."""

import numpy as np


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of these ``lengths``, plus the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive equal ``values``."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each run. Runs may be empty, and unsigned sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[bounds]
    )


def look_up(keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the values for ``query_keys``, with zeros for missing keys. ``keys`` must be sorted."""
    result = np.zeros((len(query_keys), *values.shape[1:]), values.dtype)
    if len(keys):
        indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
        is_match = keys[indices] == query_keys
        result[is_match] = values[indices[is_match]]
    return result


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
