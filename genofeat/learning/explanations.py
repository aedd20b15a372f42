"""Per-variant attributions for the network's predictions.

Given a record's active hidden units, the network is linear for that record. The predicted class's logit
minus the mean logit then decomposes into one contribution per variant plus a constant.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from genofeat.functions.vectors import FeatureLayout, flatten_feature_ids, slice_records
from genofeat.learning.network import Layers, Network, hidden_values, log_probabilities
from genofeat.linalg.batches import weighted_scatter_add
from genofeat.linalg.matrix import PieceReader

EXPLANATION_SCHEMA = (
    "record_id long, sample_name string, predicted int, "
    "word_rank int, feature string, word_id long, contribution double"
)
ROWS_PER_READ = 2**16


def get_top_contributing_words(
    records: DataFrame, network: Network, count: int = 10
) -> DataFrame:
    """Return each record's top ``count`` word IDs by ``contribution`` to the ``predicted`` class.

    Ties are broken by feature name, then by ID, both ascending. Records with no IDs produce no rows.
    Does not trigger a shuffle.
    """
    pieces = network.folded().piece_reader(ROWS_PER_READ)
    explain = partial(
        _explain_batches, network.architecture.layout, network.head, pieces, count
    )
    return records.select("record_id", "sample_name", "features").mapInArrow(
        explain, EXPLANATION_SCHEMA
    )


def _explain_batches(
    layout: FeatureLayout,
    head: Layers,
    pieces: PieceReader,
    count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    centred_weights = (head["logits"] - head["logits"].mean(axis=1, keepdims=True)).T
    for batch, batch_keys, batch_rows in _iter_slices_with_rows(
        layout, pieces, centred_weights.shape[1], batches
    ):
        record_idx, feature_idx, ids = flatten_feature_ids(
            batch["features"], layout.features
        )
        bags = record_idx * len(layout.features) + feature_idx
        words = pa.table({"bag": bags, "id": ids}).group_by(
            ["bag", "id"], use_threads=False
        )
        words = words.aggregate([([], "count_all")])
        bag_idx, ids, occurrences = (
            words[name].to_numpy() for name in ("bag", "id", "count_all")
        )
        (record_idx, feature_idx), weights = (
            np.divmod(bag_idx, len(layout.features)),
            occurrences / np.sqrt(np.bincount(bags))[bag_idx],
        )
        keys, key_idx = np.unique(
            feature_idx * layout.num_buckets + layout.buckets(ids), return_inverse=True
        )
        rows = np.asfortranarray(batch_rows[np.searchsorted(batch_keys, keys)])

        hidden_inputs = np.ascontiguousarray(
            weighted_scatter_add(rows, key_idx, weights, record_idx, len(batch))
        )
        predicted = np.exp(log_probabilities(head, hidden_inputs)).argmax(axis=1)
        grads = centred_weights[predicted] * (hidden_values(head, hidden_inputs) > 0)
        contributions = weights * sum(
            column[key_idx] * grad[record_idx]
            for column, grad in zip(rows.T, grads.T, strict=True)
        )

        order = np.lexsort((ids, feature_idx, -contributions, record_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            record_idx[order], record_idx[order]
        )
        top_idx = order[ranks < count]
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(record_idx[top_idx])
                    for name in ("record_id", "sample_name")
                },
                "predicted": predicted[record_idx[top_idx]].astype(np.int32),
                "word_rank": ranks[ranks < count].astype(np.int32) + 1,
                "feature": pa.array(layout.features).take(feature_idx[top_idx]),
                "word_id": ids[top_idx],
                "contribution": contributions[top_idx],
            }
        )


def _iter_slices_with_rows(
    layout: FeatureLayout,
    pieces: PieceReader,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batch slices with the full batch's keys and matrix rows, reading the model once per batch."""
    for batch in batches:
        slices, keys = [
            batch[bounds] for bounds in slice_records(batch["features"])
        ], np.zeros(0, np.int64)
        for records in slices:
            _, feature_idx, ids = flatten_feature_ids(
                records["features"], layout.features
            )
            keys = np.union1d(
                keys,
                feature_idx.astype(np.int64) * layout.num_buckets + layout.buckets(ids),
            )
        rows = _lookup_rows(keys, pieces, width)
        yield from ((records, keys, rows) for records in slices)


def _lookup_rows(keys: np.ndarray, pieces: PieceReader, width: int) -> np.ndarray:
    rows = np.zeros((len(keys), width))
    for piece_keys, piece_rows in pieces():
        _, target_idx, source_idx = np.intersect1d(
            keys, piece_keys, assume_unique=True, return_indices=True
        )
        rows[target_idx] = piece_rows[source_idx]
    return rows
