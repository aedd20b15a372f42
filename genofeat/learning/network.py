"""The ancestry network, with scoring, feature ablation and embedding.

Each feature's bag of words is looked up in that feature's embedding. The scaled sums are concatenated
into the genome vector, which feeds one ReLU hidden layer and a softmax output.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, transform

from genofeat.functions.labels import ANCESTRIES
from genofeat.functions.probabilities import argmax_class
from genofeat.functions.vectors import FeatureLayout
from genofeat.linalg.blocks import Blocks
from genofeat.linalg.matrix import KeyedMatrix, RowFunction

HEAD_LAYERS = ("hidden_bias", "logits", "logits_bias")

Layers = dict[str, np.ndarray]


@dataclass(frozen=True)
class Architecture:
    """A network's layer sizes, its classes, and the target label column they come from."""

    layout: FeatureLayout
    embedding_size: int = 100
    hidden_units: int = 20
    classes: tuple[str, ...] = ANCESTRIES
    target: str = "super_population"

    def __post_init__(self):
        if min(self.embedding_size, self.hidden_units) < 1 or len(self.classes) < 2:
            raise ValueError(
                "a network needs an embedding, a hidden unit and two classes at least"
            )

    @property
    def dense_shapes(self) -> dict[str, tuple[int, ...]]:
        """The shape of every layer except the embedding."""
        return {
            "hidden": (
                len(self.layout.features),
                self.embedding_size,
                self.hidden_units,
            ),
            "hidden_bias": (1, self.hidden_units),
            "logits": (self.hidden_units, len(self.classes)),
            "logits_bias": (1, len(self.classes)),
        }


@dataclass(frozen=True)
class Network:
    """Weights for an architecture. The embedding is keyed by the index of a bucket in the layout."""

    architecture: Architecture
    embedding: KeyedMatrix
    dense: Layers

    @property
    def head(self) -> Layers:
        """The layers applied after :meth:`folded`."""
        return {name: self.dense[name] for name in HEAD_LAYERS}

    def folded(self) -> KeyedMatrix:
        """Fuse the embedding and hidden weights into each bucket's contribution to the hidden units.

        There is no non-linearity between the two layers, so tasks need only their product,
        which is a fifth of the embedding's size with the default architecture.
        """
        return self.embedding.map(self._fold, self.architecture.hidden_units)

    def folded_for(self, blocks: Blocks) -> KeyedMatrix:
        """Return the subset of :meth:`folded` needed for one pass over ``blocks``."""
        return self.embedding.used_by(blocks).view(
            self._fold, self.architecture.hidden_units
        )

    @property
    def _fold(self) -> RowFunction:
        return partial(
            times_own_feature,
            self.dense["hidden"],
            self.architecture.layout.num_buckets,
        )


class Scorer:
    """Prepares a network once for scoring multiple DataFrames."""

    def __init__(self, network: Network):
        self._layout = network.architecture.layout
        self._head = network.head
        self._folded = network.folded()

    def score(self, records: DataFrame) -> DataFrame:
        """Replace ``features`` with ``log_probabilities``, ``probabilities`` and the ``predicted`` class code."""
        apply_head = partial(log_probabilities, self._head)
        scored_df = self._folded.multiply(
            _vectorise_records(records, self._layout), "log_probabilities", apply_head
        )
        scored_df = scored_df.withColumn(
            "probabilities", transform("log_probabilities", lambda value: exp(value))
        )
        return scored_df.withColumn("predicted", argmax_class(col("probabilities")))

    def ablate(self, records: DataFrame) -> DataFrame:
        """Replace ``features`` with feature ablation predictions.

        ``predicted`` uses all features. ``predicted_alone`` and ``predicted_without`` have one class
        per feature in the layout, predicted from only that feature and from all the others, respectively.
        """
        n_features = len(self._layout.features)
        ablated_df = self._folded.multiply(
            _vectorise_records(records, self._layout),
            "_classes",
            partial(_predict_ablated_classes, self._head, n_features),
            segments=n_features,
            segment_size=self._layout.num_buckets,
        )
        classes = col("_classes").cast("array<int>")
        return ablated_df.withColumns(
            {
                "predicted": classes[0],
                "predicted_alone": F.slice(classes, 2, n_features),
                "predicted_without": F.slice(classes, 2 + n_features, n_features),
            }
        ).drop("_classes")


def score(records: DataFrame, network: Network) -> DataFrame:
    """Score a single DataFrame; see :meth:`Scorer.score`."""
    return Scorer(network).score(records)


def embed(records: DataFrame, network: Network) -> DataFrame:
    """Replace ``features`` with the genome vector, ``embedding``, in the layout's feature order."""
    layout = network.architecture.layout
    return network.embedding.multiply(
        _vectorise_records(records, layout),
        "embedding",
        np.asarray,
        len(layout.features),
        segment_size=layout.num_buckets,
    )


def feature_runs(keys: np.ndarray, num_buckets: int) -> list[tuple[int, slice]]:
    """Return a (feature index, slice) pair for each contiguous run of keys from the same feature."""
    feature_idx = keys // num_buckets
    boundaries = [*np.flatnonzero(np.diff(feature_idx, prepend=-1)), len(keys)]
    return [
        (feature_idx[start], slice(start, end)) for start, end in pairwise(boundaries)
    ]


def times_own_feature(
    matrices: np.ndarray, num_buckets: int, keys: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Multiply each bucket's row by its feature's matrix in ``matrices``."""
    products = np.empty((len(rows), matrices.shape[2]))
    for feature_idx, row_slice in feature_runs(keys, num_buckets):
        np.matmul(rows[row_slice], matrices[feature_idx], out=products[row_slice])
    return products


def hidden_values(head: Layers, hidden_inputs: np.ndarray) -> np.ndarray:
    """Compute the hidden layer's ReLU activations."""
    return np.maximum(hidden_inputs + head["hidden_bias"], 0.0)


def log_probabilities(head: Layers, hidden_inputs: np.ndarray) -> np.ndarray:
    """Compute class log-probabilities with a numerically stable log-softmax."""
    # Unlike a BLAS product, einsum gives bitwise-identical results regardless of a record's position in the batch.
    logits = (
        np.einsum("...u,uc->...c", hidden_values(head, hidden_inputs), head["logits"])
        + head["logits_bias"]
    )
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _predict_ablated_classes(
    head: Layers, n_features: int, products: np.ndarray
) -> np.ndarray:
    per_feature = products.reshape(
        len(products), n_features, products.shape[1] // n_features
    )
    total = per_feature.sum(axis=1, keepdims=True)
    return log_probabilities(
        head, np.concatenate([total, per_feature, total - per_feature], axis=1)
    ).argmax(axis=2)


def _vectorise_records(records: DataFrame, layout: FeatureLayout) -> DataFrame:
    return records.withColumn("vector", layout.vector()).drop("features")
