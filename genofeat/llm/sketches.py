"""Word shingle sets, their bottom-k sketches, and Jaccard similarity estimation from sketches."""

import math
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from genofeat.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from genofeat.llm.batches import Texts
from genofeat.llm.words import split_lowercase_words

PADDING = np.uint16(0xFFFF)
CODES_PER_DOUBLING = 1023


class Sets(NamedTuple):
    """Sets of 64-bit hashes, each sorted in ascending order."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each set."""
        return np.diff(self.offsets)

    def bottom(self, k: int) -> "Sets":
        """Return the ``k`` smallest values of each set."""
        sizes = np.minimum(self.sizes, k)
        return Sets(
            self.values[concat_ranges(self.offsets[:-1], sizes)],
            lengths_to_offsets(sizes),
        )

    def rounded(self) -> np.ndarray:
        """Quantize values to 16 bits on an order-preserving log scale. This can only raise a similarity estimate."""
        shifted = (self.values.view(np.uint64) ^ np.uint64(2**63)).astype(np.float64)
        mantissas, exponents = np.frexp(shifted + 1)
        return ((exponents + 2 * mantissas - 2) * CODES_PER_DOUBLING).astype(
            PADDING.dtype
        )

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per set, used to identify equal sets."""
        values = self.values.view(np.uint64)
        return np.column_stack(
            [
                row_sums(hashes, self.offsets, np.uint64)
                for hashes in (values, mix64(values))
            ]
        )


def build_shingle_sets(texts: Texts, n_words: int) -> Sets:
    """Hash each text's distinct shingles of ``n_words`` lowercase words. A shorter text forms one shingle."""
    words = split_lowercase_words(texts)
    word_counts = np.diff(words.offsets)
    pad_lengths = np.where(word_counts > 0, np.maximum(n_words - word_counts, 0), 0)
    fingerprints = np.insert(
        words.fingerprints(), words.offsets[1:].repeat(pad_lengths), 0
    )
    hashes = fingerprints
    for position in range(1, n_words):
        hashes = mix64(hashes[:-1] * GOLDEN_RATIO + fingerprints[position:])

    n_shingles = np.maximum(word_counts + pad_lengths - n_words + 1, 0)
    values = hashes[
        concat_ranges(lengths_to_offsets(word_counts + pad_lengths)[:-1], n_shingles)
    ].view(np.int64)
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:-1])
    is_first[offsets] = True
    distinct_idx = np.flatnonzero(is_first[:-1])
    return Sets(values[distinct_idx], np.searchsorted(distinct_idx, offsets))


class Similarity(NamedTuple):
    """Near-duplicate criteria, including the minimum sketch overlap for a candidate pair."""

    shingle_words: int
    threshold: Fraction
    sketch_size: int
    min_shared: int

    @classmethod
    def of(
        cls, shingle_words: int, threshold: float, sketch_size: int, miss_rate: float
    ) -> "Similarity":
        """Choose the largest ``min_shared`` whose false negative rate at the threshold is at most ``miss_rate``."""
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        binomial_pmf = (
            math.comb(sketch_size, n_shared)
            * threshold**n_shared
            * (1 - threshold) ** (sketch_size - n_shared)
            for n_shared in range(sketch_size)
        )
        min_shared = sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf))
        if not min_shared:
            raise ValueError(
                f"sketches of {sketch_size} values are too small for a threshold of {threshold}"
            )
        return cls(
            shingle_words,
            Fraction(threshold).limit_denominator(10**6),
            sketch_size,
            min_shared,
        )

    def reached(self, n_shared: np.ndarray, n_union: np.ndarray) -> np.ndarray:
        """Return whether the Jaccard similarity meets the threshold, using exact arithmetic."""
        return (
            n_shared * self.threshold.denominator >= n_union * self.threshold.numerator
        )

    def is_plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of quantized, padded sketches shares enough of its union's bottom-k values."""
        merged = np.concatenate([left, right], axis=1, dtype=np.int32)
        merged.sort(axis=1)
        is_valid = merged != PADDING
        is_duplicate = (merged[:, 1:] == merged[:, :-1]) & is_valid[:, 1:]
        n_duplicates = is_duplicate.cumsum(axis=1, dtype=np.int16)
        rank_in_union = np.arange(1, merged.shape[1], dtype=np.int16) - n_duplicates
        n_shared = np.count_nonzero(
            is_duplicate & (rank_in_union < self.sketch_size), axis=1
        )
        n_sampled = np.minimum(
            np.count_nonzero(is_valid, axis=1) - n_duplicates[:, -1], self.sketch_size
        )
        return (n_shared >= self.min_shared) | self.reached(n_shared, n_sampled)
