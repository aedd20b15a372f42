"""Shared helpers for embedding operators: vector validation and batch-invariant arithmetic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, exists, forall, lit, size, when

from genofeat.llm.batches import column_to_matrix

# Maximum rounding difference between a matrix product of unit vectors and the per-pair dot product.
ROUNDING_TOLERANCE = 1e-12
PRODUCT_BATCH_SIZE = 2**20


def validate_vectors(embeddings: DataFrame) -> tuple[DataFrame, int, int]:
    """Return ``vec_id`` and ``vector`` for all rows, plus the dimension and count of the valid vectors.

    ``vector`` is null unless ``embedding`` has the most common dimension, only finite components and
    at least one nonzero component.
    """
    embedding = col("embedding")
    is_finite_nonzero = forall(embedding, _is_finite) & exists(
        embedding, lambda value: value != 0
    )
    dimension_counts = (
        embeddings.filter(is_finite_nonzero)
        .groupBy(size(embedding).alias("dimension"))
        .count()
    )
    dimension, n_valid = dimension_counts.orderBy(
        desc("count"), desc("dimension")
    ).first() or (1, 0)
    vector = when(is_finite_nonzero & (size(embedding) == dimension), embedding).alias(
        "vector"
    )
    return (
        embeddings.select(col("vec_id").cast("long").alias("vec_id"), vector),
        dimension,
        n_valid,
    )


def to_float64_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of valid vectors to a float64 matrix."""
    return column_to_matrix(column).astype(np.float64)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def directions(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors to unit L2 norm."""
    vectors = rescale_vectors(vectors)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute dot products of indexed row pairs. Unlike a matrix product, this is bit-identical for equal pairs."""
    products = np.empty(len(left_idx))
    batch_size = max(PRODUCT_BATCH_SIZE // 8 // left.shape[1], 1)
    for batch_start in range(0, len(left_idx), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        products[batch] = (left[left_idx[batch]] * right[right_idx[batch]]).sum(axis=1)
    return products


def _is_finite(value: Column) -> Column:
    return coalesce(F.abs(value) < float("inf"), lit(False))
