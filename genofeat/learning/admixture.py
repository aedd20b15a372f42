"""Estimate per-sample admixture proportions by expectation maximisation with fixed marker frequencies."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from genofeat.functions.labels import UNKNOWN_CODE
from genofeat.learning.markers import marker_panel, with_presence_vector
from genofeat.linalg.batches import to_list_array, lookup_sparse_entries
from genofeat.linalg.matrix import DOUBLE_ARRAY, PieceReader

# Process markers and records in tiles of bounded size, regardless of genome and batch size.
MARKERS_PER_PIECE = 2**16
CELLS_PER_TILE = 2**16


def estimate_admixture(
    records: DataFrame, train_df: DataFrame, n_classes: int, iterations: int = 20
) -> DataFrame:
    """Replace ``features`` with ``shares``, the estimated ancestry proportions of each record.

    Each ancestry's marker frequencies come from its training records, with Laplace (add-one)
    smoothing. Records are independent of each other, so all iterations run in a single pass.
    """
    with marker_panel(
        train_df, [coalesce("super_population", lit(UNKNOWN_CODE))]
    ) as panel:
        carrier_counts, class_sizes = panel.means.feed_back(
            panel.blocks,
            partial(_compute_class_memberships, n_classes),
            n_classes,
            n_classes,
        )
    frequencies = carrier_counts.map(
        lambda _, counts: (1 + counts) / (2 + class_sizes), n_classes
    )
    estimate = partial(
        _estimate_proportions,
        frequencies.piece_reader(MARKERS_PER_PIECE),
        n_classes,
        iterations,
    )
    proportions = arrow_udf(lambda vectors: estimate(vectors), DOUBLE_ARRAY)("vector")
    return (
        with_presence_vector(records).withColumn("shares", proportions).drop("vector")
    )


def _compute_class_memberships(
    n_classes: int, _, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    membership = (labels[:, None] == np.arange(n_classes)).astype(np.float64)
    return membership, membership.sum(axis=0)


def _estimate_proportions(
    pieces: PieceReader, n_classes: int, iterations: int, vectors: pa.StructArray
) -> pa.Array:
    bitmaps = [_build_marker_bitmap(vectors, keys) for keys, _ in pieces()]
    proportions = np.full((len(vectors), n_classes), 1 / n_classes)
    for _ in range(iterations if bitmaps else 0):
        ratio_sums = np.zeros_like(proportions)
        for bitmap, (keys, frequencies) in zip(bitmaps, pieces(), strict=True):
            rows_per_tile = max(CELLS_PER_TILE // len(keys), 1)
            for rows in (
                slice(start, start + rows_per_tile)
                for start in range(0, len(proportions), rows_per_tile)
            ):
                ratio_sums[rows] += _sum_likelihood_ratios(
                    proportions[rows],
                    np.unpackbits(bitmap[rows], axis=1, count=len(keys)),
                    frequencies,
                )
        proportions *= ratio_sums
        proportions /= proportions.sum(axis=1, keepdims=True)
    return to_list_array(proportions)


def _build_marker_bitmap(vectors: pa.StructArray, keys: np.ndarray) -> np.ndarray:
    """Build a record-by-marker presence bitmap, packed at eight markers per byte."""
    entries = lookup_sparse_entries(vectors, keys)
    bitmap = np.zeros((len(vectors), -(-len(keys) // 8)), np.uint8)
    np.add.at(
        bitmap,
        (entries.record, entries.key_position // 8),
        (0x80 >> entries.key_position % 8).astype(np.uint8),
    )
    return bitmap


def _sum_likelihood_ratios(
    proportions: np.ndarray, present: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Sum the ratio of class likelihood to mixture likelihood across markers, for each record and class."""
    # The proportions sum to 1, so a marker with likelihood p when present has likelihood 1 - p when absent.
    absent = 1 - present
    signed_inverses = 1 / (proportions @ frequencies.T - absent)
    return signed_inverses @ frequencies - (signed_inverses * absent).sum(
        axis=1, keepdims=True
    )
