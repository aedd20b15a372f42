"""Vectorized word splitting and fingerprinting for batches of texts, without per-word Python objects."""

from typing import NamedTuple

import numpy as np

from genofeat.llm.arrays import GOLDEN_RATIO, mix64, lengths_to_offsets, concat_ranges
from genofeat.llm.batches import Texts

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Byte spans in ``data``; ``offsets`` delimits the spans that belong to each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def byte_at(self, index: int) -> np.ndarray:
        """Return each word's byte at ``index``, clamped to the word's bounds. Negative indices count from the end."""
        clamped = (
            np.minimum(index, self.lengths - 1)
            if index >= 0
            else np.maximum(self.lengths + index, 0)
        )
        return self.data[self.starts + clamped]

    def fingerprints(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes += self.lengths.view(np.uint64) * GOLDEN_RATIO

        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_word_idx] - 1) >> 3
        word_idx = long_word_idx.repeat(n_tail_blocks)
        offset = 8 * concat_ranges(1, n_tail_blocks)
        tails = (
            blocks[self.starts[word_idx] + offset]
            & LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - offset, 8)]
        )
        tails = mix64(tails + offset.view(np.uint64) * GOLDEN_RATIO)
        hashes[long_word_idx] += np.add.reduceat(
            tails, lengths_to_offsets(n_tail_blocks)[:-1]
        )
        return mix64(hashes)


def split_words(texts: Texts) -> Words:
    """Split texts on ASCII whitespace."""
    return split_at_delimiters(texts, is_white_space(texts.data))


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_letter(data: np.ndarray, first_letter: str) -> np.ndarray:
    """Return a mask of the 26 ASCII letters starting at ``first_letter`` ('a' or 'A')."""
    return data - np.uint8(ord(first_letter)) < 26


def split_lowercase_words(texts: Texts) -> Words:
    """Lowercase A-Z and split into words. Non-ASCII letters are unchanged."""
    is_upper = is_letter(texts.data, "A").view(np.uint8)
    return split_words(Texts(texts.data + is_upper * np.uint8(32), texts.offsets))


def split_at_delimiters(
    texts: Texts, is_delimiter: np.ndarray, is_extra_boundary: np.ndarray | bool = False
) -> Words:
    """Split on delimiter bytes, dropping them, and also before each byte flagged in ``is_extra_boundary``."""
    is_boundary = np.zeros(len(is_delimiter), bool)
    np.not_equal(is_delimiter[1:], is_delimiter[:-1], out=is_boundary[1:])
    spans = split_before(texts, is_boundary | is_extra_boundary)
    word_idx = np.flatnonzero(~is_delimiter[spans.starts])
    return Words(
        texts.data,
        spans.starts[word_idx],
        spans.lengths[word_idx],
        np.searchsorted(word_idx, spans.offsets),
    )


def split_before(texts: Texts, is_boundary: np.ndarray) -> Words:
    """Split texts before each byte flagged in ``is_boundary``, keeping all bytes."""
    is_boundary = np.append(is_boundary, True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(
        texts.data,
        boundaries[:-1],
        np.diff(boundaries),
        np.searchsorted(boundaries, texts.offsets),
    )
