"""NumPy helpers for ragged arrays, stored as a flat array of values plus list offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

# Odd 64-bit constants from the SplitMix64 generator, used as hash multipliers.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the total length."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list along the first axis. Empty lists reduce to zero."""
    non_empty = offsets[1:] > offsets[:-1]
    result = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the maximal runs of true values, split at list boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def lookup_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or ``len(keys)`` if it is not found."""
    if not len(keys):
        return np.zeros(queries.shape, np.int64)
    indices = np.searchsorted(keys, queries)
    return np.where(keys.take(indices, mode="clip") == queries, indices, len(keys))


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned integers."""
    mixed = left * _GOLDEN + right
    mixed ^= mixed >> 32
    mixed *= _SCRAMBLER
    mixed ^= mixed >> 29
    return mixed


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive hashes by recursively combining its two possibly overlapping halves."""
    if n == 1:
        return hashes
    step = n // 2
    half_hashes = ngram_hashes(hashes, n - step)
    return combine_hashes(half_hashes[:-step], half_hashes[step:])


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    if window_size == 1:
        return values
    step = window_size // 2
    half_minima = sliding_minimum(values, window_size - step)
    return np.minimum(half_minima[:-step], half_minima[step:])


def make_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Build an Arrow list array of ``num_rows`` rows from values sorted by parent row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_rows + 1)).astype(np.int32),
        values,
    )


def make_struct_array(**fields: ArrayLike) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
