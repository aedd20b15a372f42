"""Random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000), pooled per document.

Every word has a sparse *index vector* of +1 and -1 entries determined by its fingerprint. Its
*context vector* is the sum of the index vectors of adjacent words. Out-of-vocabulary words fall back to
the vector of their *form* (word shape): their leading and trailing character classes and length bucket.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from genofeat.llm.array_sums import (
    PARTIAL_SUM_SCHEMA,
    merge_partial_sums,
    to_partial_sum_batch,
)
from genofeat.llm.arrays import mix64, offsets_to_row_indices
from genofeat.llm.batches import Texts, numbers, iter_text_chunks
from genofeat.llm.fingerprint_table import MISSING, FingerprintTable
from genofeat.llm.words import Words, split_words

DIMENSION, NONZEROS = 128, 4
N_FEATURES = DIMENSION + 2
# Scale up the two summary features so that the many components of the mean vector do not dominate them.
SUMMARY_WEIGHT = 4

LETTER, CAPITAL, DIGIT, OTHER = range(4)
PUNCTUATION_BYTES = b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"""
LENGTH_LIMITS = (1, 3, 8, 20)
# Form components: first byte class, second-to-last byte class, last byte class or punctuation mark, length bucket.
FORM_SHAPE = (
    OTHER + 1,
    OTHER + 1,
    OTHER + 1 + len(PUNCTUATION_BYTES),
    len(LENGTH_LIMITS) + 1,
)
N_FORMS = int(np.prod(FORM_SHAPE))

# Pseudocount of average words added to each document when pooling, to shrink short documents towards the mean.
PRIOR_WORDS = 8
WORDS_PER_BATCH = 2**12


class WordVectors(NamedTuple):
    """An embedding table: ``vectors`` has one row per word form, followed by one row per vocabulary word."""

    vocabulary: FingerprintTable
    vectors: np.ndarray

    def pool(self, texts: Texts) -> np.ndarray:
        """Return a row of :data:`N_FEATURES` features for each full text, all zeros if it has no words.

        Each row holds the mean word vector and two summary features: the norm of the mean index vector,
        which grows when the text has few distinct words, and the rate of consecutive repeated words.
        """
        words = split_words(texts)
        fingerprints = words.fingerprints()
        text_idx = offsets_to_row_indices(words.offsets)
        row_idx = _rows(self.vocabulary, words, fingerprints)
        n_words = np.diff(words.offsets) + PRIOR_WORDS
        sums = np.zeros((len(n_words), DIMENSION))
        for total, (text_start, text_end) in zip(
            sums, pairwise(words.offsets.tolist()), strict=True
        ):
            for start in range(text_start, text_end, WORDS_PER_BATCH):
                total += self.vectors.take(
                    row_idx[start : min(start + WORDS_PER_BATCH, text_end)], axis=0
                ).sum(axis=0)

        norms = (
            np.linalg.norm(
                _sum_index_vectors(fingerprints, text_idx, len(n_words)), axis=1
            )
            / NONZEROS**0.5
        )
        is_repeat = (fingerprints[1:] == fingerprints[:-1]) & (
            text_idx[1:] == text_idx[:-1]
        )
        n_repeats = np.bincount(text_idx[1:][is_repeat], minlength=len(n_words))
        return (
            np.column_stack([sums, SUMMARY_WEIGHT * norms, SUMMARY_WEIGHT * n_repeats])
            / n_words[:, None]
        )


def learn_word_vectors(texts: DataFrame, vocabulary_size: int = 4096) -> WordVectors:
    """Learn vectors for the most frequent words in the ``text`` column and for all word forms.

    A word's vector is its context vector plus the summed index vectors of its form's components, each
    normalised to unit length. Vectors are then centred by subtracting the frequency-weighted mean.
    """
    frequent_words = _collect_frequent_words(texts, vocabulary_size)
    keys = numbers(frequent_words["word"])
    vocabulary = FingerprintTable.of(
        keys, N_FORMS + np.arange(len(keys), dtype=np.int32)
    )
    forms = np.append(np.arange(N_FORMS), numbers(frequent_words["form"]))

    def sum_context_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(forms), DIMENSION + 1))
        for _, chunk in iter_text_chunks(batches):
            words = split_words(chunk)
            fingerprints = words.fingerprints()
            row_idx = _rows(vocabulary, words, fingerprints)
            left_idx = np.flatnonzero(
                np.diff(offsets_to_row_indices(words.offsets)) == 0
            )
            totals[:, :-1] += _sum_index_vectors(
                fingerprints[left_idx], row_idx[left_idx + 1], len(forms)
            )
            totals[:, :-1] += _sum_index_vectors(
                fingerprints[left_idx + 1], row_idx[left_idx], len(forms)
            )
            totals[:, -1] += np.bincount(row_idx, minlength=len(forms))
        if totals.any():
            yield to_partial_sum_batch(totals)

    totals = merge_partial_sums(
        texts.mapInArrow(sum_context_vectors, PARTIAL_SUM_SCHEMA),
        (len(forms), DIMENSION + 1),
    ).astype(float)
    vectors = (
        _normalize_vectors(totals[:, :-1])
        + _normalize_vectors(_build_form_vectors())[forms]
    )
    counts = totals[:, -1]
    return WordVectors(
        vocabulary,
        (vectors - counts @ vectors / max(counts.sum(), 1)).astype(np.float32),
    )


def _collect_frequent_words(texts: DataFrame, limit: int) -> pa.Table:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in iter_text_chunks(batches, 2**22):
            words = split_words(chunk)
            keys, first_idx, counts = np.unique(
                words.fingerprints(), return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "word": keys.view(np.int64),
                    "form": _encode_word_forms(words)[first_idx],
                    "n": counts,
                }
            )

    counts = texts.mapInArrow(count_words, "word long, form long, n long").groupBy(
        "word"
    )
    counts = counts.agg(F.min("form").alias("form"), F.sum("n").alias("n"))
    return counts.filter("n > 4").orderBy(desc("n"), "word").limit(limit).toArrow()


def _rows(
    vocabulary: FingerprintTable, words: Words, fingerprints: np.ndarray
) -> np.ndarray:
    row_idx = vocabulary.get(fingerprints)
    return np.where(row_idx == MISSING, _encode_word_forms(words), row_idx)


def _encode_word_forms(words: Words) -> np.ndarray:
    byte_codes = np.full(256, OTHER)
    byte_codes[ord("a") : ord("z") + 1] = byte_codes[0x80:] = LETTER
    byte_codes[ord("A") : ord("Z") + 1] = CAPITAL
    byte_codes[ord("0") : ord("9") + 1] = DIGIT
    byte_codes[list(PUNCTUATION_BYTES)] = OTHER + 1 + np.arange(len(PUNCTUATION_BYTES))
    byte_classes = np.minimum(byte_codes, OTHER)
    length_bucket = sum(words.lengths > limit for limit in LENGTH_LIMITS)
    parts = (
        byte_classes[words.byte_at(0)],
        byte_classes[words.byte_at(-2)],
        byte_codes[words.byte_at(-1)],
        length_bucket,
    )
    return np.ravel_multi_index(parts, FORM_SHAPE)


def _build_form_vectors() -> np.ndarray:
    forms = np.arange(N_FORMS)
    parts = enumerate(np.unravel_index(forms, FORM_SHAPE), start=1)
    return sum(
        _sum_index_vectors(mix64((256 * n + part).astype(np.uint64)), forms, N_FORMS)
        for n, part in parts
    )


def _sum_index_vectors(
    fingerprints: np.ndarray, row_idx: np.ndarray, n_rows: int
) -> np.ndarray:
    """Sum index vectors by output row. Each of a fingerprint's first ``NONZEROS`` bytes encodes a position and a sign."""
    hash_bytes = fingerprints.view(np.uint8).reshape(-1, 8)[:, :NONZEROS]
    counts = np.bincount(
        (256 * row_idx[:, None] + hash_bytes).ravel(), minlength=256 * n_rows
    ).reshape(n_rows, 2, DIMENSION)
    return counts[:, 0] - counts[:, 1]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
