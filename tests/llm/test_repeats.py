"""Tests for suffix array construction and byte-exact removal of duplicate substrings."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from genofeat.llm.anchors import Anchoring
from genofeat.llm.batches import Texts
from genofeat.llm.repeats import remove_duplicate_substrings
from genofeat.llm.suffix_array import build_suffix_arrays
from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.llm import brute_force
from tests.llm.invented import Doc, documents, replace_random_words, generate_text

BYTE_STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab", b"\x00", b"\xff"]), max_size=40
).map(b"".join)


def assert_matches_brute_force(docs, rows, window, **options):
    actual = collect_rows(
        remove_duplicate_substrings(docs, window, **options).select(
            "doc_id", "spans", "kept"
        )
    )
    expected = brute_force.repeats([row.text for row in rows], window)
    assert_same_rows(
        actual,
        [
            {"doc_id": row.doc_id} | result
            for row, result in zip(rows, expected, strict=True)
        ],
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(BYTE_STRINGS, min_size=1, max_size=5))
def test_suffix_arrays_match_sorted_suffixes_of_each_text(texts):
    batch = Texts.of(pa.array(texts))
    expected = [
        offset + pos
        for offset, text in zip(batch.offsets, texts)
        for _, pos in sorted((text[pos:], pos) for pos in range(len(text)))
    ]
    assert build_suffix_arrays(batch).tolist() == expected


@settings(deadline=None)
@given(st.lists(BYTE_STRINGS, min_size=1, max_size=4), st.integers(1, 8))
def test_each_window_belongs_to_one_chunk_with_content_defined_key(
    texts, anchor_length
):
    keys, windows = {}, []
    for text_index, start, length, key, may_repeat in zip(
        *Anchoring(8, anchor_length).cut(Texts.of(pa.array(texts))), strict=True
    ):
        starts = range(start, start + length - 7)
        contents = [texts[text_index][pos : pos + 8] for pos in starts]
        assert all(keys.setdefault(content, key) == key for content in contents)
        assert may_repeat or len(set(contents)) == len(contents)
        windows += [(text_index, pos) for pos in starts]
    assert windows == [
        (text_index, pos)
        for text_index, text in enumerate(texts)
        for pos in range(len(text) - 7)
    ]


def test_edge_case_rows_match_brute_force(odd_docs, odd_rows):
    assert_matches_brute_force(odd_docs, odd_rows, 200)


def test_minimum_match_length_is_exact_and_matches_never_span_documents(spark):
    def generate_letters(n, seed):
        return "".join(random.Random(seed).choices("abcdefghij", k=n))

    short = generate_letters(199, 1)
    exact = generate_letters(200, 2)
    split_text = generate_letters(300, 3)
    repeated = generate_letters(210, 4)
    texts = [
        f"A{short}B",
        f"C{short}D",
        f"E{exact}F",
        exact,
        split_text,
        split_text[:150],
        split_text[150:],
        f"{repeated}-{repeated}",
    ]
    overlapping = ["x" * 200, "y" * 201, (generate_letters(90, 5) * 4)[:295]]
    rows = [Doc(n, text) for n, text in enumerate(texts + overlapping)]
    assert_matches_brute_force(documents(spark, rows, 1), rows, 200)


@pytest.mark.parametrize("pieces_per_task", [40, 2**13])
def test_skewed_keys_match_brute_force(spark, pieces_per_task):
    original = generate_text(120, "family")
    shared_line = generate_text(20, "line")
    rows = [Doc(n, replace_random_words(original, 1 + n % 6, n)) for n in range(120)]
    rows += [
        Doc(
            200 + n,
            f"{generate_text(40, n % 70)} {shared_line} {generate_text(40, -1 - n)}",
        )
        for n in range(90)
    ]
    assert_matches_brute_force(
        documents(spark, rows), rows, 200, pieces_per_task=pieces_per_task
    )


def test_short_windows_over_binary_alphabet_match_brute_force(spark):
    rng = random.Random(0)
    rows = [Doc(n, "".join(rng.choices("ab", k=rng.randrange(150)))) for n in range(80)]
    assert_matches_brute_force(documents(spark, rows), rows, 16)


def test_spans_can_expand_to_utf8_character_boundaries(spark):
    passage = generate_text(50, "shared")
    docs = documents(spark, [Doc(1, f"aé{passage}漢b"), Doc(2, f"c©{passage}漣d")])
    assert sorted(
        row["kept"]
        for row in collect_rows(
            remove_duplicate_substrings(docs, whole_characters=True)
        )
    ) == [b"ab", b"cd"]


def test_filtering_result_does_not_evaluate_udf_twice(odd_docs):
    assert (
        get_executed_plan(
            remove_duplicate_substrings(odd_docs).filter("size(spans) > 0")
        ).count("ArrowEvalPython")
        == 1
    )


def test_empty_input_returns_no_rows(no_docs):
    assert collect_rows(remove_duplicate_substrings(no_docs)) == []
