"""Task-level operations on a single batch or block of vectors or matrix rows."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from genofeat.linalg.blocks import Block

DENSE_SHARE = 1 / 16

Response = Callable[..., tuple[np.ndarray, np.ndarray]]


class SparseEntries(NamedTuple):
    """Non-zero entries of a batch of sparse vectors in coordinate (COO) format, restricted to a matrix's keys."""

    record: np.ndarray
    key_position: np.ndarray
    weight: np.ndarray


def lookup_sparse_entries(vectors: pa.StructArray, keys: np.ndarray) -> SparseEntries:
    """Look up the vectors' indices in ``keys``, dropping unmatched entries."""
    indices = vectors.field("indices")
    weights = vectors.field("weights")
    record_idx = np.repeat(np.arange(len(vectors)), indices.value_lengths().to_numpy())
    positions = pc.fill_null(
        pc.index_in(indices.flatten().cast(pa.int64()), pa.array(keys)), -1
    ).to_numpy()
    found = positions >= 0
    return SparseEntries(
        record_idx[found],
        positions[found].astype(np.intp),
        weights.flatten().to_numpy()[found],
    )


def weighted_scatter_add(
    rows: np.ndarray,
    source: np.ndarray,
    weights: np.ndarray,
    target: np.ndarray,
    n_rows: int,
):
    """Accumulate ``weights[i] * rows[source[i]]`` into row ``target[i]`` of a new matrix with ``n_rows`` rows.

    Processing one column at a time keeps memory usage proportional to the number of sparse entries.
    """
    sums = np.empty((n_rows, rows.shape[1]), order="F")
    for column_idx, column in enumerate(np.asfortranarray(rows).T):
        sums[:, column_idx] = np.bincount(target, column.take(source) * weights, n_rows)
    return sums


def there_and_back(block: Block, keys: np.ndarray, rows: np.ndarray, respond: Response):
    """Multiply a block's vectors by a matrix, then multiply their transpose by the factors from ``respond``.

    Returns the positions in ``keys`` used by the block, a row of sums for each, and the totals from
    ``respond``. Common variants account for most entries, so frequent keys go into a dense array,
    which BLAS multiplies much faster; the rest stay sparse.
    """
    positions = block.positions_in(keys)
    record_idx = block.records()
    n_records = len(block.lengths)
    is_matched = positions >= 0
    local_idx = np.cumsum(is_matched) - 1
    local_rows = rows[positions[is_matched]]

    is_common = is_matched & (block.holders > DENSE_SHARE * n_records)
    common_idx = local_idx[is_common]
    # Write rare and unmatched entries to a scratch column, which is then dropped.
    column_idx = np.where(is_common, np.cumsum(is_common) - 1, len(common_idx))
    dense = np.zeros((n_records, len(common_idx) + 1))
    dense.ravel()[
        record_idx * dense.shape[1] + column_idx.take(block.key_numbers)
    ] = block.weights
    dense = dense[:, :-1]

    rare_idx = np.flatnonzero((is_matched & ~is_common).take(block.key_numbers))
    rare_records = record_idx[rare_idx]
    rare_keys = local_idx[block.key_numbers[rare_idx]]
    rare_weights = block.weights[rare_idx]

    products = dense @ local_rows[common_idx] + weighted_scatter_add(
        local_rows, rare_keys, rare_weights, rare_records, n_records
    )
    factors, totals = respond(products, *block.inputs)
    sums = weighted_scatter_add(
        factors, rare_records, rare_weights, rare_keys, len(local_rows)
    )
    sums[common_idx] = dense.T @ factors
    return positions[is_matched], sums, totals


def as_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with ``width`` columns and one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list of doubles per row."""
    offsets = (np.arange(len(matrix) + 1) * matrix.shape[1]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float64, copy=False).ravel()
    )


def keyed_noise(keys: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Generate deterministic unit-variance uniform noise from the SplitMix64 hash of seed, key and column."""
    bits = (keys[:, None] * width + np.arange(width) + 1).view(
        np.uint64
    ) * 0x9E3779B97F4A7C15 + np.uint64(seed)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return bits.view(np.int64) * (np.sqrt(3) / 2**63)
