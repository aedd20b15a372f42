"""NumPy views of Arrow batches, chunked to bound per-task memory usage."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from genofeat.llm.arrays import lengths_to_offsets, iter_row_blocks, run_offsets

MAX_CHUNK_BYTES = 2**20


class Texts(NamedTuple):
    """Byte strings stored as a contiguous buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def portions(self, max_bytes: int = MAX_CHUNK_BYTES) -> Iterator["Texts"]:
        """Yield chunks of roughly ``max_bytes`` without splitting any individual text."""
        for start, end in iter_row_blocks(self.offsets, max_bytes):
            offsets = self.offsets[start : end + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield chunks of rows, each paired with the bytes of its ``text`` column."""
    for batch in batches:
        start = 0
        for texts in Texts.of(batch["text"]).portions(max_bytes):
            n_rows = len(texts.offsets) - 1
            yield batch.slice(start, n_rows), texts
            start += n_rows


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, max_bytes: int = 2**23
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so that no group spans batches. Groups must be of bounded size."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = numbers(batch[key])
        bounds = run_offsets(keys)
        if buffered and buffered[0][key][0].as_py() == keys[0]:
            buffered.append(batch.slice(0, bounds[1]))
            bounds = bounds[1:]
        if len(bounds) == 1:
            continue
        if buffered:
            yield pa.concat_batches(buffered)
        for start, end in iter_row_blocks(
            bounds[:-1], len(batch) * max_bytes // batch.nbytes
        ):
            yield batch.slice(bounds[start], bounds[end] - bounds[start])
        buffered = [batch.take(np.arange(bounds[-2], len(batch)))]
    if buffered:
        yield pa.concat_batches(buffered)


def numbers(column: pa.Array) -> np.ndarray:
    """Convert a numeric or boolean column to a NumPy array. The column must not contain nulls."""
    return column.to_numpy(zero_copy_only=False)


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column holding each row's raw bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return to_list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def column_to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return numbers(column.flatten()).reshape(len(column), -1)


def substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Extract possibly overlapping slices of ``data`` into a binary column."""
    view = memoryview(data)
    joined = b"".join(
        [
            view[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ]
    )
    return to_binary_column(
        np.frombuffer(joined, np.uint8), lengths_to_offsets(lengths)
    )
