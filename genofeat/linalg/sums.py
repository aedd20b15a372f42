"""Aggregate per-batch partial sums of a DataFrame into a fixed-size array."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode
from pyspark.sql.types import ArrayType

from genofeat import runtime, schemas
from genofeat.linalg.batches import to_list_array, as_matrix

DOUBLE_ARRAY = ArrayType(schemas.DOUBLE)
MATRIX_ROW_SCHEMA = schemas.build_struct(key=schemas.LONG, row=DOUBLE_ARRAY)
ROWS_PER_CHUNK = 20_000

# Skip the shuffle when all partial sums together fit in this fraction of the memory budget.
MAX_FRACTION_WITHOUT_SHUFFLE = 1 / 4

# Unique row indices and the values to add to those rows.
Terms = tuple[np.ndarray, np.ndarray]


def sum_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the arrays of length ``size`` that ``func`` returns for each batch; see :func:`sum_rows`."""
    return sum_rows(
        df, lambda batch: [to_sparse_terms(func(batch), 1)], size, 1
    ).ravel()


def to_sparse_terms(values: np.ndarray, width: int, first_row: int = 0) -> Terms:
    """Reshape a flat array into consecutive rows and return the non-zero rows with their indices."""
    rows = np.pad(values, (0, -len(values) % width)).reshape(-1, width)
    indices = np.flatnonzero(rows.any(axis=1))
    return first_row + indices, rows[indices]


def sum_rows(
    df: DataFrame,
    compute_terms: Callable[[pa.RecordBatch], Iterable[Terms]],
    n_rows: int,
    width: int,
    max_terms: float = math.inf,
) -> np.ndarray:
    """Sum the row contributions from all batches of ``df`` into a dense matrix.

    Each task emits only the rows it updated. These are summed by key on the executors, unless
    ``max_terms``, an upper bound on their count, is small enough to collect them directly.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_rows, width))
        is_updated = np.zeros(n_rows, bool)
        for indices, rows in (
            terms for batch in batches for terms in compute_terms(batch)
        ):
            total[indices] += rows
            is_updated[indices] = True
        for indices in np.array_split(
            np.flatnonzero(is_updated), is_updated.sum() // ROWS_PER_CHUNK + 1
        ):
            yield pa.record_batch(
                {"key": indices, "row": to_list_array(total[indices])}
            )

    partials = df.mapInArrow(sum_partition, MATRIX_ROW_SCHEMA)
    if not runtime.fits_in_memory(
        df.sparkSession, max_terms * (width + 1) * 8 / MAX_FRACTION_WITHOUT_SHUFFLE
    ):
        partials = sum_by_key(partials, width)
    total = np.zeros(n_rows * width)
    for batch in partials.toArrow().to_batches():
        flat_indices = batch["key"].to_numpy()[:, None] * width + np.arange(width)
        np.add.at(total, flat_indices.ravel(), as_matrix(batch["row"], width).ravel())
    return total.reshape(n_rows, width)


def sum_by_key(df: DataFrame, width: int) -> DataFrame:
    """Sum rows element-wise by key, returning one ``(key, row)`` per key."""
    return df.groupBy("key").agg(weighted_column_sums(width).alias("row"))


def weighted_column_sums(width: int, weight_col: str = "1") -> Column:
    """Build an aggregate expression that sums the ``row`` arrays element-wise, weighted by ``weight_col``."""
    return expr(
        f"array({', '.join(f'sum(row[{i}] * {weight_col})' for i in range(width))})"
    )


def sum_arrays(df: DataFrame, column: str, size: int) -> np.ndarray:
    """Return the element-wise sum of a column of arrays of length ``size``, ignoring nulls."""
    terms = df.select(posexplode(column)).filter(col("col") != 0)
    total = np.zeros(size)
    indices, sums = terms.groupBy("pos").sum("col").toArrow().columns
    total[indices.to_numpy()] = sums.to_numpy()
    return total
