"""Document quality classifier: a two-layer network over pooled random-indexing word vectors, with temperature scaling."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from genofeat.llm import frames
from genofeat.llm.batches import Texts, matrix_to_column, numbers, iter_text_chunks
from genofeat.llm.perceptron import Perceptron, fit_perceptron
from genofeat.llm.random_indexing import N_FEATURES, WordVectors, learn_word_vectors
from genofeat.operators.relational import latest_per_key

HIDDEN_UNITS, STEPS, INPUT_NOISE = 32, 600, 0.06
CALIBRATION_MODULUS = 5
EXAMPLES_PER_TASK = 1_000


class QualityModel(NamedTuple):
    """A fitted quality classifier. Its size is a few megabytes regardless of the training data."""

    word_vectors: WordVectors
    network: Perceptron

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return self.network.probabilities(self.word_vectors.pool(texts))[:, 1]


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 12_000
) -> QualityModel:
    """Train a classifier on the full ``text`` of documents whose ``quality`` in ``labels`` is 0 or 1.

    At most ``max_examples`` labelled documents are sampled by a hash of ``doc_id``. One fifth is held
    out of network training to calibrate the temperature. Only their pooled vectors are collected to the driver.

    Other label values and null ids are ignored. Duplicate labels for a document are averaged, and
    documents are deduplicated by id, keeping the text that sorts last. If no documents are labelled,
    every score is 0.5.
    """
    label = col("quality").cast("double")
    doc_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(frames.doc_id())
        .agg(avg(label).alias("label"))
    )
    doc_labels = doc_labels.join(docs.select(frames.doc_id()), "doc_id", "semi")
    doc_labels = frames.checkpoint_and_free_shuffles(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = docs.select(frames.doc_id(), frames.text()).join(
        broadcast(doc_labels), "doc_id"
    )

    with frames.Scratch(docs.sparkSession) as scratch:
        examples = scratch.table(latest_per_key(examples, ["doc_id"], ["text"]))
        examples = examples.coalesce(math.ceil(max_examples / EXAMPLES_PER_TASK))
        word_vectors = learn_word_vectors(examples.select("text"))
        features, quality = _collect_pooled_features(examples, word_vectors)

    targets = np.column_stack([1 - quality, quality])
    held_out = np.arange(1, len(quality) + 1) % CALIBRATION_MODULUS == 0
    network = fit_perceptron(
        features[~held_out], targets[~held_out], HIDDEN_UNITS, STEPS, INPUT_NOISE
    )
    return QualityModel(
        word_vectors, network.calibrated(features[held_out], targets[held_out])
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, based only on its full ``text``.

    Null and empty texts both score as an average text with no further evidence. Every row is
    scored. Other columns pass through unchanged, but an existing ``score`` column is overwritten.
    """
    model_bc = frames.share(docs.sparkSession, model)

    @arrow_udf("double")
    def score_texts(column: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model_bc.value.scores(texts) for texts in Texts.of(column).portions()]
            )
        )

    return docs.withColumn("score", score_texts(frames.text()))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``min_score``, preserving the input columns."""
    scored = score_quality(frames.nest_input_columns(docs, "text"), model)
    return frames.restore_input_columns(scored.filter(col("score") >= min_score))


def _collect_pooled_features(
    examples: DataFrame, word_vectors: WordVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the examples' pooled features and labels to the driver, sorted by ``doc_id``."""
    word_vectors_bc = frames.share(examples.sparkSession, word_vectors)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            yield batch.select(["doc_id", "label"]).append_column(
                "features", matrix_to_column(word_vectors_bc.value.pool(texts))
            )

    pooled = (
        examples.mapInArrow(
            extract_features, "doc_id long, label double, features array<double>"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    return numbers(pooled["features"].combine_chunks().flatten()).reshape(
        -1, N_FEATURES
    ), numbers(pooled["label"])
