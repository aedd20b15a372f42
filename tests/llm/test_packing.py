"""Tests that sequence packing preserves all tokens, splits only oversized documents and needs little padding."""

from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor

from genofeat.llm.best_fit import best_fit_decreasing
from genofeat.llm.packing import SEQUENCES_PER_POOL, assemble_sequences, pack_documents
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.invented import Doc, documents, generate_text


def group_by_sequence(chunks, capacity):
    """Group chunks by sequence ID, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        sequences[chunk["sequence_id"]].append(chunk)
    for sequence_chunks in sequences.values():
        *offsets, end = accumulate(
            (chunk["length"] for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk["offset"] for chunk in sequence_chunks
        ] == offsets and end <= capacity
    return sequences


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 33).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_best_fit_decreasing_matches_brute_force(case):
    capacity, lengths = case
    bin_ids, _ = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(
        capacity - np.bincount(bin_ids, lengths)
    ) == brute_force.get_best_fit_remaining_capacities(lengths, capacity)


@pytest.mark.parametrize("pool_bytes", [20_000, 2**23])
def test_edge_case_tokens_are_packed_exactly_once(
    odd_docs, odd_rows, tokenizer, ids_of, pool_bytes
):
    chunks = collect_rows(
        pack_documents(
            odd_docs, tokenizer, 2, sequence_length=512, pool_bytes=pool_bytes
        )
    )
    group_by_sequence(chunks, 512)
    expected = [
        {
            "doc_id": row.doc_id,
            "start": start,
            "doc_tokens": len(ids),
            "ids": ids[start : start + 512].tobytes(),
        }
        for row in odd_rows
        for ids in [np.array([*ids_of(row.text), 2], "<u4")]
        for start in range(0, len(ids), 512)
    ]
    assert_same_rows(
        [{name: chunk[name] for name in expected[0]} for chunk in chunks], expected
    )


def test_length_sorted_input_packs_efficiently_regardless_of_partitioning(
    spark, tokenizer
):
    rows = [Doc(n, generate_text(1 + n // 4, n)) for n in range(800)]
    chunks, repartitioned_chunks = (
        collect_rows(
            pack_documents(
                documents(spark, rows, n), tokenizer, 2, 512, pool_bytes=150_000
            )
        )
        for n in (1, 4)
    )
    assert_same_rows(chunks, repartitioned_chunks)
    assert 512 * len(group_by_sequence(chunks, 512)) < 1.02 * sum(
        chunk["length"] for chunk in chunks
    )


def test_sequences_follow_phase_order(spark, tokenizer):
    docs = documents(spark, [Doc(n, generate_text(50, n)) for n in range(300)])
    phases_by_pool = defaultdict(set)
    for chunk in collect_rows(
        pack_documents(
            docs, tokenizer, 2, phase=floor(col("doc_id") / 30), pool_bytes=15_000
        )
    ):
        phases_by_pool[chunk["sequence_id"] // SEQUENCES_PER_POOL].add(
            chunk["doc_id"] // 30
        )
    phase_order = [
        phase
        for pool in sorted(phases_by_pool)
        for phase in sorted(phases_by_pool[pool])
    ]
    assert len(phases_by_pool) > 3 and phase_order == sorted(phase_order)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, tokenizer, ids_of
):
    docs, (token_id,) = documents(
        spark, [Doc(1, "a " * 12), Doc(2, "a " * 7), Doc(3, "a")]
    ), ids_of("a")
    sequences = collect_rows(
        assemble_sequences(pack_documents(docs, tokenizer, 2, 16), 7, 16).orderBy(
            "sequence_id"
        )
    )
    assert [
        (row["offsets"], np.frombuffer(row["ids"], "<u4").tolist()) for row in sequences
    ] == [
        ([0, 13], [*[token_id] * 12, 2, token_id, 2, 7]),
        ([0], [*[token_id] * 7, 2]),
    ]


def test_empty_input_returns_no_chunks(no_docs, tokenizer):
    assert collect_rows(pack_documents(no_docs, tokenizer, 2)) == []
