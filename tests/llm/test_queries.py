"""Tests for the corpus queries on a realistic dataset extended with synthetic edge-case rows."""

import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from genofeat.llm import queries
from tests.compare import assert_same_rows, collect_rows, read_table_rows
from tests.llm.brute_force import split_words

TABLES = ("documents", "labels", "embeddings")


@pytest.fixture(scope="module")
def folder(medium_dir, odd_rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    vectors = [row["embedding"] for row in read_table_rows(medium_dir, "embeddings")]
    perturbed_vectors = [
        np.add(vectors[n % 9], np.multiply(vectors[100 + n], n / 100)).tolist()
        for n in range(45)
    ]
    invalid_vectors = [None, [0.0] * 64, [None] * 64, [float("nan")] * 64]
    extra_rows = {
        "documents": [
            row._asdict() | {"doc_id": 5_000 + index}
            for index, row in enumerate(odd_rows[24:])
        ],
        "labels": [{"doc_id": 5_000, "quality": None}],
        "embeddings": [
            {"vec_id": 5_000 + 5 * n, "embedding": vector}
            for n, vector in enumerate(perturbed_vectors + invalid_vectors)
        ],
    }
    for name in TABLES:
        table = pq.read_table(f"{medium_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(extra_rows[name] + table.to_pylist(), table.schema),
            path / f"{name}.parquet",
        )
    return str(path)


@pytest.fixture(scope="module")
def texts(folder):
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_table_rows(folder, "documents")
        )
    )


@pytest.fixture(scope="module")
def ids(texts, ids_of):
    return {doc_id: ids_of(text) for doc_id, text in texts.items()}


def compute_checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_documents, queries.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.near_duplicate_embeddings, queries.NEAR_DUPLICATE_EMBEDDINGS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["documents", "embeddings", "passages"],
)
def test_deduplication_queries_match_reference_sql(spark, folder, query, statement):
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "4GB"}
    ) as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table().to_pylist()
    assert_same_rows(collect_rows(query(spark, folder)), expected)


def test_token_counts(spark, folder, texts, ids):
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(texts[doc_id].encode()),
            "n_tokens": len(token_ids),
            "over_limit": len(token_ids) > 2048,
        }
        for doc_id, token_ids in ids.items()
    ]
    assert_same_rows(collect_rows(queries.token_counts(spark, folder)), expected)


def test_token_files(spark, folder, ids):
    starts = accumulate((len(token_ids) + 1 for token_ids in ids.values()), initial=0)
    expected = [
        {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(token_ids) + 1,
            "ids_crc32": compute_checksum([*token_ids, 1]),
        }
        for (doc_id, token_ids), start in zip(ids.items(), starts)
    ]
    assert_same_rows(collect_rows(queries.token_files(spark, folder)), expected)


def test_packed_sequences(spark, folder, ids):
    chunks = collect_rows(queries.packed_sequences(spark, folder))
    n_tokens = sum(len(token_ids) + 1 for token_ids in ids.values())
    for chunk in chunks:
        assert chunk["ids_crc32"] == compute_checksum(
            [*ids[chunk["doc_id"]], 2][chunk["start"] :][: chunk["length"]]
        )
    assert sum(chunk["length"] for chunk in chunks) == n_tokens
    assert 4096 * len({chunk["sequence_id"] for chunk in chunks}) < 1.01 * n_tokens


def test_quality_predictions_match_held_out_labels(spark, folder, texts):
    scores = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, folder))
    }
    assert scores.keys() == texts.keys()
    assert all(
        row["held_out"] == (assign_fold(doc_id, 3) == 1)
        for doc_id, row in scores.items()
    )
    held_out = [
        row
        for row in read_table_rows(folder, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        predicted = [
            scores[row["doc_id"]]["predicted"]
            for row in held_out
            if row["quality"] == label
        ]
        assert predicted.count(label) > 0.9 * len(predicted)


def test_source_mix_meets_targets(spark, folder, texts):
    mix = collect_rows(queries.source_mix(spark, folder))
    sampled_words = Counter()
    assert {row["doc_id"]: row["size"] for row in mix} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    for row in mix:
        assert row["taken"] in [epochs * row["size"] for epochs in range(4)]
        sampled_words[row["source_size"], row["target"]] += row["taken"]
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row["size"] for row in mix)
    )
    for (source_size, target), n_words in sampled_words.items():
        assert (
            abs(n_words - target)
            <= max(row["size"] for row in mix if row["source_size"] == source_size) / 2
        )


def test_nearest_embeddings_meet_recall_target(spark, folder):
    rows = [
        row for row in read_table_rows(folder, "embeddings") if row["vec_id"] < 5_225
    ]
    vec_ids = np.array([row["vec_id"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows])
    scores = vectors @ vectors.T - np.diag(np.full(len(rows), np.inf))
    nearest = dict(zip(vec_ids, vec_ids[scores.argsort()[:, -20:]]))
    expected = {
        (vec_id, neighbour)
        for vec_id, neighbours in nearest.items()
        if vec_id % 20 == 0
        for neighbour in neighbours
    }
    actual = {
        (row["query_id"], row["vec_id"])
        for row in collect_rows(queries.nearest_embeddings(spark, folder))
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    scores = collect_rows(queries.language_model_scores(spark, medium_dir))
    held_out = [row for row in scores if row["held_out"]]
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], 7) == 2) for row in scores
    )
    assert {row["train_tokens"] for row in scores} == {
        sum(row["n_known"] for row in scores if not row["held_out"])
    }
    assert sum(row["score"] for row in held_out) > 0.95 * sum(
        row["base_score"] for row in held_out
    )
