"""NumPy helpers for ragged arrays, stored as a flat array of values plus the start offset of each row."""

from collections.abc import Iterator

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.arange(len(offsets) - 1).repeat(np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def iter_row_blocks(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of at most ``max_values`` values each; an oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end
