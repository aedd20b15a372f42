"""Exact tokenization that encodes each distinct pre-token once per worker.

A *pre-token* is a span of text whose boundaries the tokenizer never merges across, so a text's token
ids are the concatenation of its pre-tokens' ids. Safe boundaries depend on the tokenizer. An
unrecognised configuration falls back to encoding whole texts, which is slower but still exact.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import sentencepiece
import tokenizers

from genofeat.llm.arrays import lengths_to_offsets, concat_ranges
from genofeat.llm.batches import Texts
from genofeat.llm.fingerprint_table import MISSING, FingerprintTable
from genofeat.llm.words import (
    Words,
    is_letter,
    is_white_space,
    split_at_delimiters,
    split_before,
)

# Binary columns store token ids as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

CACHED_PRE_TOKENS, CACHED_ID_BYTES = 2**20, 2**25
LOOKUPS_AT_ONCE, ENCODED_AT_ONCE = 2**18, 2**10

# Split pattern and normalizers of tokenizers that use end-of-word markers, lowercase text and drop whitespace.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PLAIN_WORD = re.compile("[a-z]+")
# Added tokens matching this pattern never cross a pre-token boundary.
BRACKETED = re.compile(r"[<\[][^\s.,]*")
SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"
# UTF-8 lead bytes of non-ASCII whitespace and of SPACE_SYMBOL.
WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)

Splitter = Callable[[Texts], Words]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Broadcastable encoder backed by a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file.

    The file is read on the driver. Each Python worker reuses its broadcast copy, including the
    bounded cache, across tasks. No special tokens are added, special strings in the input get the
    library's default handling, and truncation and padding are disabled. Invalid UTF-8 bytes are
    decoded as U+FFFD.
    """

    def __init__(self, path: str):
        backends = {".json": _JsonTokenizer, ".model": _SentencePieceTokenizer}
        if Path(path).suffix not in backends:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        self._kind = backends[Path(path).suffix]
        self._content = Path(path).read_bytes()

    @cached_property
    def _tokenizer(self):
        return self._kind(self._content)

    @cached_property
    def _cache(self) -> "_Cache":
        return _Cache(self._tokenizer.encode)

    def pre_tokens(self, texts: Texts) -> Words:
        """Split texts into spans that can be encoded independently."""
        return self._tokenizer.split(texts)

    def count(
        self, pre_tokens: Words, fingerprints: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the token count of each pre-token selected by ``indices``."""
        batches = self._cache.find(pre_tokens, fingerprints, indices)
        return np.concatenate(
            [np.zeros(0, np.int64), *(counts for _, counts in batches)]
        )

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the id count per text."""
        pre_tokens = self.pre_tokens(texts)
        ids = [np.zeros(0, ID_TYPE)]
        counts = [np.zeros(0, np.int64)]
        for start, count in self._cache.find(
            pre_tokens, pre_tokens.fingerprints(), np.arange(len(pre_tokens.starts))
        ):
            ids.append(self._cache.ids(start, count))
            counts.append(count)
        offsets = lengths_to_offsets(np.concatenate(counts))[pre_tokens.offsets]
        return np.insert(np.concatenate(ids), offsets[1:], end_id), np.diff(offsets) + 1


class _Cache:
    """Per-worker cache of token ids keyed by pre-token fingerprint. Cleared when full."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._encode = encode
        self._clear()

    def find(
        self, words: Words, fingerprints: np.ndarray, indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of cache offsets and token counts, encoding misses. Offsets are valid until the next batch."""
        for batch_start in range(0, len(indices), LOOKUPS_AT_ONCE):
            batch = indices[batch_start : batch_start + LOOKUPS_AT_ONCE]
            if (
                self._size + len(batch) > CACHED_PRE_TOKENS
                or len(self._ids) > CACHED_ID_BYTES
            ):
                self._clear()
            keys = fingerprints[batch]
            entries = self._entries.get(keys)
            misses = np.flatnonzero(entries == MISSING)
            new_keys, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            entries[misses] = self._size + inverse
            self._add(new_keys, words, batch[misses[first_indices]])
            starts = self._offsets[entries]
            yield starts, self._offsets[entries + 1] - starts

    def ids(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the concatenated token ids from the given cache ranges."""
        return np.frombuffer(self._ids, ID_TYPE)[concat_ranges(starts, counts)]

    def _clear(self) -> None:
        self._entries = FingerprintTable(CACHED_PRE_TOKENS)
        self._offsets = np.zeros(CACHED_PRE_TOKENS + 1, np.int64)
        self._ids = bytearray()
        self._size = 0

    def _add(self, keys: np.ndarray, words: Words, indices: np.ndarray) -> None:
        self._entries.put(keys, self._size + np.arange(len(keys)))
        view = memoryview(words.data)
        for batch_start in range(0, len(indices), ENCODED_AT_ONCE):
            batch = indices[batch_start : batch_start + ENCODED_AT_ONCE]
            bounds = zip(
                words.starts[batch].tolist(),
                (words.starts[batch] + words.lengths[batch]).tolist(),
            )
            ids = self._encode(
                [str(view[start:end], "utf-8", "replace") for start, end in bounds]
            )
            ends = (
                self._offsets[self._size]
                + np.fromiter(map(len, ids), np.int64).cumsum()
            )
            self._offsets[self._size + 1 : self._size + 1 + len(ids)] = ends
            self._ids += np.fromiter(chain.from_iterable(ids), ID_TYPE).tobytes()
            self._size += len(ids)


class _JsonTokenizer:
    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.split = self._splitter()

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode pre-tokens, skipping normalization and splitting for plain words when both are no-ops."""
        tokenize = self._tokenizer.model.tokenize
        use_fast_path = self.split is _split_words_and_punctuation
        return [
            (
                [token.id for token in tokenize(text)]
                if use_fast_path and PLAIN_WORD.fullmatch(text)
                else self._tokenizer.encode(text, add_special_tokens=False).ids
            )
            for text in pre_tokens
        ]

    def _splitter(self) -> Splitter:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or not BRACKETED.fullmatch(token.content)
            for token in added_tokens
        ):
            return _keep_texts_unsplit
        normalizers = self._steps(self._tokenizer.normalizer, "normalizers")
        match self._steps(self._tokenizer.pre_tokenizer, "pretokenizers"):
            case [
                {
                    "type": "Split",
                    "behavior": "Removed",
                    "invert": True,
                    "pattern": pattern,
                },
                {"type": "ByteLevel", "add_prefix_space": False},
            ]:
                if (
                    pattern == {"Regex": WORD_END_PATTERN}
                    and normalizers == WORD_END_NORMALIZERS
                ):
                    return _split_words_and_punctuation
            case [
                {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
            ] if not normalizers:
                return _split_before_single_spaces
        return _keep_texts_unsplit

    @staticmethod
    def _steps(component, sequence_field: str) -> list[dict]:
        if component is None:
            return []
        config = json.loads(component.__getstate__())
        return config.get(sequence_field, [config])


class _SentencePieceTokenizer:
    def __init__(self, content: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.split = (
            _split_at_single_spaces if self._is_wordwise() else _keep_texts_unsplit
        )

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        return self._processor.encode(pre_tokens, num_threads=1)

    def _is_wordwise(self) -> bool:
        """Check that the model adds a prefix space, preserves repeated spaces and has no piece spanning words."""
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        spans_words = any(
            SPACE_SYMBOL in piece.lstrip(SPACE_SYMBOL) for piece in pieces
        )
        return (
            self._processor.normalize("a  b") == " a  b".replace(" ", SPACE_SYMBOL)
            and not spans_words
        )


def _split_words_and_punctuation(texts: Texts) -> Words:
    """Split into words, detaching periods and commas after a letter and lowercasing initials to reduce cardinality."""
    data = texts.data
    is_space = is_white_space(texts.data)
    is_punctuation, is_initial = np.zeros((2, len(data)), bool)
    is_punctuation[1:] = ((data[1:] == ord(".")) | (data[1:] == ord(","))) & is_letter(
        data[:-1], "a"
    )
    # A combining mark may compose with a lowercase letter but not its uppercase form, so the next byte must be ASCII.
    is_initial[1:-1] = is_letter(data[1:-1], "A") & is_space[:-2] & (data[2:] < 0x80)
    return split_at_delimiters(
        Texts(data + is_initial * np.uint8(32), texts.offsets), is_space, is_punctuation
    )


def _single_space_mask(texts: Texts) -> np.ndarray:
    """Return a mask of spaces whose two neighbours are in the same text and guaranteed not to be whitespace."""
    prev_bytes = texts.data[:-2]
    next_bytes = texts.data[2:]
    mask = np.zeros(len(texts.data) + 1, bool)
    mask[1:-2] = (
        (texts.data[1:-1] == 0x20)
        & (prev_bytes > 0x20)
        & (prev_bytes != SPACE_SYMBOL.encode()[-1])
    )
    mask[1:-2] &= (next_bytes > 0x20) & ~np.isin(next_bytes, WIDE_SPACE_LEADS)
    mask[texts.offsets] = mask[texts.offsets - 1] = False
    return mask[:-1]


def _split_before_single_spaces(texts: Texts) -> Words:
    return split_before(texts, _single_space_mask(texts))


def _split_at_single_spaces(texts: Texts) -> Words:
    return split_at_delimiters(texts, _single_space_mask(texts))


def _keep_texts_unsplit(texts: Texts) -> Words:
    return split_before(texts, np.zeros(len(texts.data), bool))
