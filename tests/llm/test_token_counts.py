"""Tests that token counts match the reference tokenizer libraries. All texts are synthetic."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from genofeat.llm import tokenizing
from genofeat.llm.batches import Texts
from genofeat.llm.fingerprint_table import MISSING, FingerprintTable
from genofeat.llm.token_counts import count_tokens
from genofeat.llm.tokenizing import Encoder, get_tokenizer_path
from genofeat.llm.words import split_words
from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.invented import generate_text

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [
    *"   aB7.'\n\t\x0b\x1c\x00\x85\u00a0\u2003\u3000\u0301▁Σİé漢🙂",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
]
TEXT_FRAGMENTS += [",", " J", "\N{COMBINING CARON}", "<|ENDOFTEXT|>"]


@cache
def encoder_and_library(name):
    path = get_tokenizer_path(name)
    if name.endswith(".model"):
        return Encoder(path), SentencePieceProcessor(model_file=path).encode
    reference_tokenizer = Tokenizer.from_file(path)
    return (
        Encoder(path),
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
    )


def make_texts(texts):
    return Texts.of(pa.array(texts, pa.string()))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_pre_tokenized_encoding_matches_full_text_encoding(name, texts):
    encoder, reference_encode = encoder_and_library(name)
    ids, counts = encoder.encode(make_texts(texts), end_id=9)
    assert ids.tolist() == [
        token for text in texts for token in [*reference_encode(text), 9]
    ]
    assert counts.tolist() == [len(reference_encode(text)) + 1 for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_known_tokenizers_pre_tokenize_into_words(name):
    assert (
        len(
            encoder_and_library(name)[0]
            .pre_tokens(make_texts(["one two three"]))
            .starts
        )
        == 3
    )


def test_unknown_tokenizer_config_falls_back_to_full_text_encoding(tmp_path):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    reference_tokenizer.normalizer = normalizers.Replace("one two", "three")
    expected = reference_tokenizer.encode("say one two and more").ids
    reference_tokenizer.enable_truncation(2)
    reference_tokenizer.save(str(tmp_path / "other.json"))
    ids, _ = Encoder(str(tmp_path / "other.json")).encode(
        make_texts(["say one two and more"]), 0
    )
    assert ids.tolist() == [*expected, 0]


def test_encoding_is_exact_when_cache_overflows(tokenizer, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_PRE_TOKENS", 64)
    monkeypatch.setattr(tokenizing, "LOOKUPS_AT_ONCE", 16)
    text = generate_text(2_000, "overflow")
    assert Encoder(tokenizer).encode(make_texts([text]), 1)[0].tolist() == [
        *ids_of(text),
        1,
    ]


def test_fingerprints_depend_on_every_byte_and_ignore_context():
    words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
    ] + ["\0", "\0\0"]
    fingerprints = (
        split_words(make_texts([" ".join(words), "\n".join(reversed(words))]))
        .fingerprints()
        .tolist()
    )
    assert len(set(fingerprints)) == len(words) and fingerprints == fingerprints[::-1]


def test_fingerprint_table_resolves_slot_collisions():
    keys = np.arange(50, dtype=np.uint64) << 32
    table = FingerprintTable.of(keys[:40], np.arange(40, dtype=np.int32))
    assert table.get(keys).tolist() == [*range(40), *[MISSING] * 10]


@pytest.mark.parametrize("table_size", [0, 1_000])
def test_edge_case_counts_are_exact_for_any_lookup_table_size(
    odd_docs, odd_rows, tokenizer, ids_of, table_size
):
    counts_df = count_tokens(odd_docs, tokenizer, table_size=table_size)
    assert counts_df.columns == odd_docs.columns
    expected = [
        {"doc_id": row.doc_id, "n_tokens": len(ids_of(row.text))} for row in odd_rows
    ]
    assert_same_rows(collect_rows(counts_df.select("doc_id", "n_tokens")), expected)


def test_count_tokens_does_not_shuffle(odd_docs, tokenizer):
    assert "Exchange" not in get_executed_plan(
        count_tokens(odd_docs, tokenizer).select("n_tokens")
    )


def test_empty_input_returns_no_counts(no_docs, tokenizer):
    assert collect_rows(count_tokens(no_docs, tokenizer)) == []
