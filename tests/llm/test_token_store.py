"""Tests for round-tripping and random access of token IDs stored as directly addressable codes."""

import shutil
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from genofeat.llm import direct_codes
from genofeat.llm.token_store import read_token_store, lookup_tokens, write_token_store
from tests.compare import collect_rows


def make_direct_codes(values, read_sizes=None):
    encoded = direct_codes.encode(np.array(values, np.uint32))

    def read(offset, n_bytes):
        if read_sizes is not None:
            read_sizes.append(n_bytes)
        return encoded[offset : offset + n_bytes]

    return direct_codes.DirectAccessCodes(read)


@settings(deadline=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_codes_round_trip(values):
    codes = make_direct_codes(values)
    assert codes.decode().tolist() == list(codes) == values


def test_random_access_reads_bounded_number_of_bytes():
    rng, read_sizes = np.random.default_rng(0), []
    values = rng.integers(2**32, size=100_000) >> rng.integers(32, size=100_000)
    codes = make_direct_codes(values, read_sizes)
    for index in [0, 511, 512, 513, 99_999, *rng.integers(100_000, size=500).tolist()]:
        read_sizes.clear()
        assert codes[index] == values[index] and sum(read_sizes) <= 69 * len(
            direct_codes.CHUNK_BITS
        )


def test_small_values_encode_to_about_one_byte_each():
    assert len(direct_codes.encode(np.arange(100_000, dtype=np.uint32) % 256)) < 115_000


@pytest.fixture(scope="module")
def store(spark, odd_docs, tokenizer, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "a store")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_store(odd_docs, path, tokenizer, end_id=1, segment_tokens=500)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return path


@pytest.fixture(scope="module")
def stored(odd_rows, ids_of):
    sorted_rows = sorted(
        odd_rows,
        key=lambda row: (row.doc_id is not None, row.doc_id, (row.text or "").encode()),
    )
    return [(row.doc_id, [*ids_of(row.text), 1]) for row in sorted_rows]


def test_documents_are_stored_in_doc_id_order(spark, store, stored):
    rows = collect_rows(read_token_store(spark, store).orderBy("start"))
    assert len(list(Path(store, "data").iterdir())) > 1
    assert [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in rows
    ] == stored
    assert [row["start"] + row["n_tokens"] for row in rows] == list(
        accumulate(len(ids) for _, ids in stored)
    )


def test_lookup_returns_tokens_for_valid_positions_only(spark, store, stored):
    tokens = [token for _, ids in stored for token in ids]
    valid_positions = [*range(0, len(tokens), 97), len(tokens) - 1]
    positions_df = spark.createDataFrame(
        [(pos,) for pos in [*valid_positions, -1, len(tokens), None]], "position long"
    )
    assert sorted(map(tuple, lookup_tokens(positions_df, store).collect())) == [
        (pos, tokens[pos]) for pos in valid_positions
    ]


def test_read_ignores_orphan_files_from_failed_tasks(spark, store, stored):
    shutil.copy(
        next(Path(store, "data").iterdir()), Path(store, "data", "part-000000-lost.dac")
    )
    assert read_token_store(spark, store).count() == len(stored)


def test_write_fails_if_store_exists(store, odd_docs, tokenizer):
    with pytest.raises(FileExistsError):
        write_token_store(odd_docs, store, tokenizer, end_id=1)


def test_empty_input_writes_empty_store(spark, no_docs, tokenizer, tmp_path):
    write_token_store(no_docs, f"{tmp_path}/store", tokenizer, end_id=1)
    assert collect_rows(read_token_store(spark, f"{tmp_path}/store")) == []
