"""Tests for vector search and near-duplicate detection against brute-force results."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from genofeat.llm import embedding_dedup, neighbour_search
from genofeat.llm.embedding_dedup import StableHash, find_near_duplicate_vectors
from genofeat.llm.graph_partition import partition_graph, build_knn_graph
from genofeat.llm.neighbour_search import (
    build_index,
    calibrate_probes,
    find_nearest_neighbours,
)
from genofeat.llm.vectors import directions
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import find_connected_components
from tests.llm.invented import embeddings

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
    [1.0, 0.0, 0.0],
]


def make_clustered_vectors(n_rows, n_clusters, spread, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n_clusters, 32))[np.arange(n_rows) % n_clusters]
    vectors = (centres + spread * rng.normal(size=centres.shape)) * rng.uniform(
        0.5, 2, (n_rows, 1)
    )
    return vectors.astype(np.float32).astype(np.float64)


def make_embeddings_df(spark, vectors):
    return embeddings(spark, range(len(vectors)), vectors.tolist())


@pytest.mark.parametrize("n_clusters", [30, 3_000])
def test_search_meets_recall_target_with_exact_scores(spark, n_clusters):
    vectors = make_clustered_vectors(3_000, n_clusters, 0.5)
    actual = collect_rows(
        find_nearest_neighbours(
            make_embeddings_df(spark, vectors), col("vec_id") % 20 == 0
        ).orderBy("query_id", "rank")
    )
    scores = vectors[::20] @ vectors.T
    scores[np.arange(150), np.arange(0, 3_000, 20)] = -np.inf
    ids = np.array([row["vec_id"] for row in actual]).reshape(150, 20)
    exact_scores = np.take_along_axis(scores, ids, axis=1)
    assert [row["score"] for row in actual] == pytest.approx(
        exact_scores.ravel(), rel=1e-12
    )
    assert [row["rank"] for row in actual] == [*range(1, 21)] * 150 and (
        np.diff(exact_scores) < 0
    ).all()
    assert (exact_scores >= np.sort(scores)[:, [-20]]).mean() >= 0.9


def test_clustered_vectors_need_few_probes(spark):
    index = build_index(
        make_embeddings_df(spark, make_clustered_vectors(3_000, 30, 0.3)),
        sample_size=1_000,
    )
    calibration = calibrate_probes(
        index, index.rows, k=20, recall=0.95, trial_queries=100
    )
    assert (
        index.rows.count() == 3_000
        and calibration.recall >= 0.95
        and calibration.n_probes <= 6
    )


def test_graph_partitions_are_balanced_and_preserve_clusters():
    neighbours = build_knn_graph(directions(make_clustered_vectors(1_001, 8, 0.5)), 10)
    partitions = partition_graph(neighbours, depth=3)
    assert (
        np.ptp(np.bincount(partitions, minlength=8)) <= 1
        and (partitions[neighbours] == partitions[:, None]).mean() > 0.9
    )


def test_ties_in_skewed_partition_are_broken_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbour_search, "BLOCK_COMPONENTS", 32 * 40)
    vectors = directions(make_clustered_vectors(600, 600, 1))
    vectors[::3] = vectors[0]
    actual = collect_rows(
        find_nearest_neighbours(
            make_embeddings_df(spark, vectors), col("vec_id") == 30
        ).orderBy("rank")
    )
    assert [row["vec_id"] for row in actual] == [n for n in range(0, 63, 3) if n != 30]


def test_search_ignores_invalid_vectors(spark):
    valid_vectors = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (2, [-1.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    ids, vectors = zip(
        *valid_vectors,
        *((20 * n, vector) for n, vector in enumerate(INVALID_VECTORS, 1)),
    )
    result_df = find_nearest_neighbours(
        embeddings(spark, ids, vectors), col("vec_id") % 20 == 0
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 2.0, 1),
        (0, 2, 1, 2.0, 1),
        (0, 3, 2, -1.0, 1),
    ]


@pytest.mark.parametrize(
    "ids, vectors", [([], []), ([0], [None]), ([0], [[1.0]]), ([1, 2], [[1.0], [2.0]])]
)
def test_search_without_queries_or_candidates_returns_no_rows(spark, ids, vectors):
    assert (
        collect_rows(
            find_nearest_neighbours(
                embeddings(spark, ids, vectors), col("vec_id") % 20 == 0
            )
        )
        == []
    )


def test_links_near_threshold_match_brute_force_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_COMPONENTS", 32 * 30)
    vectors = np.concatenate(
        [
            make_clustered_vectors(400, 80, 0.24),
            make_clustered_vectors(200, 1, 0.2, seed=1),
        ]
    )
    vectors = np.concatenate([vectors, vectors[::7], vectors[:1].repeat(50, axis=0)])
    adjacency = (directions(vectors) @ directions(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    expected = [
        {
            "vec_id": vec_id,
            "n_links": int(adjacency[vec_id].sum()),
            "component_id": component,
            "kept": vec_id == component,
        }
        for vec_id, component in enumerate(
            find_connected_components(range(len(vectors)), np.argwhere(adjacency))
        )
    ]
    assert_same_rows(
        collect_rows(find_near_duplicate_vectors(make_embeddings_df(spark, vectors))),
        expected,
    )


def test_invalid_vectors_have_no_near_duplicates(spark):
    valid_vectors = [
        (5, [1e30, 0.0]),
        (6, [1e-30, 1e-32]),
        (6, [1e-30, 1e-32]),
        (None, [3.0, -0.0]),
        (None, [0.0, 1.0]),
    ]
    ids, vectors = zip(*valid_vectors, *enumerate(INVALID_VECTORS * 2, 10))
    expected = [
        (5, 3, 5, True),
        *[(6, 3, 5, False)] * 2,
        (None, 3, 5, False),
        (None, 0, None, True),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in ids[len(valid_vectors) :]]
    actual = find_near_duplicate_vectors(embeddings(spark, ids, vectors)).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_near_duplicates(spark):
    assert collect_rows(find_near_duplicate_vectors(embeddings(spark, [], []))) == []


@pytest.mark.parametrize("n_vectors", [100, 10**6])
def test_lsh_miss_rate_at_threshold_is_within_tolerance(n_vectors):
    rng = np.random.default_rng(0)
    unit_vectors = directions(rng.normal(size=(3_000, 64)))
    orthogonal = rng.normal(size=(3_000, 64))
    orthogonal = directions(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    lsh = StableHash.design(64, n_vectors, 0.95, miss_rate=0.02, seed=0)
    collisions = lsh.buckets(unit_vectors) == lsh.buckets(
        0.95 * unit_vectors + np.sqrt(1 - 0.95**2) * orthogonal
    )
    assert collisions.any(axis=1).mean() >= 0.96
    assert (
        lsh.buckets(unit_vectors) == lsh.buckets(orthogonal)
    ).mean() <= 1 / n_vectors


def test_tree_merge_across_tiles_matches_single_merge(spark, monkeypatch):
    vectors = np.random.default_rng(0).integers(1, 4, (200, 8)).tolist()
    index = neighbour_search.build_index(embeddings(spark, range(200), vectors))
    queries = index.rows.filter("vec_id % 20 = 0")
    single_merge_rows = neighbour_search.search_index(
        index, queries, k=5, n_probes=3
    ).collect()

    monkeypatch.setattr(neighbour_search, "BLOCK_COMPONENTS", 64)
    monkeypatch.setattr(neighbour_search, "LISTS_PER_MERGE", 4)
    tree_merge_rows = neighbour_search.search_index(
        index, queries, k=5, n_probes=3
    ).collect()
    assert len(single_merge_rows) == 50 and sorted(tree_merge_rows) == sorted(
        single_merge_rows
    )
