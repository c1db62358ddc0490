"""Small NumPy routines for use inside tasks."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def splitmix64(seeds: np.ndarray, step: np.ndarray | int) -> np.ndarray:
    """Output number ``step`` of a SplitMix64 generator for each of the unsigned 64-bit seeds."""
    bits = seeds + np.atleast_1d(step).astype(np.uint64) * _INCREMENT
    bits ^= bits >> np.uint64(30)
    bits *= _FIRST
    bits ^= bits >> np.uint64(27)
    bits *= _SECOND
    bits ^= bits >> np.uint64(31)
    return bits


def uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1, from the upper 52 of 64 random bits."""
    return ((bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when they lie end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every start and length, end to end."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more lists of one length as the rows of a matrix."""
    whole = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return whole.flatten().to_numpy().reshape(len(whole), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    bounds = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(bounds, matrix.ravel())
