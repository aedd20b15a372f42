"""Tests that MinHash near-duplicate groups match a brute-force all-pairs comparison."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from genofeat.llm import minhash
from genofeat.llm.batches import Texts, numbers, rebatch_by_key
from genofeat.llm.components import connected_components
from genofeat.llm.minhash import drop_near_duplicates, near_duplicates
from genofeat.llm.sketches import Similarity, build_shingle_sets
from genofeat.llm.tiles import assign_tiles, map_tiles
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.invented import Doc, documents, replace_random_words, generate_text


def make_near_duplicate_edge_cases() -> list[Doc]:
    """Build near-threshold variants, a chain of edits, shared boilerplate, and pairs at and just below 0.8 Jaccard."""
    original = generate_text(200, "family")
    chain = [generate_text(150, "chain")]
    boilerplate = generate_text(100, "boilerplate")
    for n in range(25):
        chain.append(replace_random_words(chain[-1], 6, n))

    def make_sequential_text(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    texts = [
        *(replace_random_words(original, 2 + n % 14, f"copy {n}") for n in range(150)),
        *chain,
        *(f"{boilerplate} {generate_text(5 + n, n)}" for n in range(60)),
        *map(make_sequential_text, "aabbcc", (5, 6, 801, 1001, 800, 1001)),
    ]
    return [
        Doc(doc_id, text)
        for doc_id, text in zip(
            random.Random(0).sample(range(10**6), len(texts)), texts
        )
    ]


def test_similarity_edge_cases_match_brute_force_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_WEIGHT", 8_000)
    rows = make_near_duplicate_edge_cases()
    expected = brute_force.near_duplicates(rows, 2)
    assert 20 < sum(row["kept"] for row in expected) < len(rows) - 100
    assert_same_rows(
        collect_rows(near_duplicates(documents(spark, rows), shingle_words=2)), expected
    )


def test_edge_case_rows_match_brute_force(odd_docs, odd_rows, no_broadcasts):
    with no_broadcasts():
        assert_same_rows(
            collect_rows(near_duplicates(odd_docs)),
            brute_force.near_duplicates(odd_rows, 5),
        )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    odd_docs, odd_rows
):
    deduplicated_df = drop_near_duplicates(odd_docs)
    expected = {
        row
        for row, result in zip(odd_rows, brute_force.near_duplicates(odd_rows, 5))
        if result["kept"]
    }
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        collect_rows(deduplicated_df.select(*Doc._fields)),
        [row._asdict() for row in expected],
    )


def test_empty_input_returns_no_groups(no_docs):
    assert collect_rows(near_duplicates(no_docs)) == []


def test_union_sketch_keeps_similar_pairs_and_prunes_dissimilar_pairs():
    similarity = Similarity.of(2, 0.8, 64, 1e-6)
    originals = [generate_text(500, n) for n in range(200)]

    def build_sketches(n_edits):
        texts = Texts.of(
            pa.array([replace_random_words(text, n_edits, text) for text in originals])
        )
        return build_shingle_sets(texts, 2).bottom(64).rounded().reshape(-1, 64)

    assert similarity.is_plausible(build_sketches(0), build_sketches(28)).all()
    assert not similarity.is_plausible(build_sketches(0), build_sketches(200)).any()


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        Similarity.of(5, 0.1, 16, 1e-6)


def test_connected_components_handles_chain_and_star_across_partitions(spark, settings):
    chain = random.Random(1).sample(range(1_000), 200)
    edges = [
        *pairwise(chain),
        *((5_000, n) for n in range(2_000, 2_300)),
        (7_000, 7_000),
    ]
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, "node long, other long")
            ).collect()
        )
    expected = dict.fromkeys(chain, min(chain)) | dict.fromkeys(
        [5_000, *range(2_000, 2_300)], 2_000
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_skewed_group_is_split_into_small_tiles_covering_each_pair_once(spark):
    members_df = spark.range(90).select(
        lit(0).alias("group"),
        col("id").alias("node"),
        (col("id") < 50).alias("is_left"),
        (col("id") >= 30).alias("is_right"),
    )

    def generate_pairs(tiles):
        nodes = numbers(tiles.rows["node"])
        return (
            pa.record_batch({"left": nodes[left], "right": nodes[right]})
            for left, right in tiles.pairs()
        )

    tiled_df = assign_tiles(members_df, lit(1), 8)
    assert (
        max(row["count"] for row in collect_rows(tiled_df.groupBy("tile").count())) < 30
    )
    assert sorted(
        map(
            tuple,
            map_tiles(tiled_df, generate_pairs, "left long, right long").collect(),
        )
    ) == [*product(range(50), range(30, 90))]


@pytest.mark.parametrize("batch_size", [1, 3, 100])
def test_groups_are_never_split_across_batches(batch_size):
    keys = np.arange(8).repeat([1, 9, 2, 3, 3, 1, 1, 7])
    batches = pa.table({"key": keys}).to_batches(batch_size)
    keys_by_batch = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", max_bytes=40)
    ]
    assert (
        sum(keys_by_batch, []) == keys.tolist()
        and sum(len(set(batch_keys)) for batch_keys in keys_by_batch) == 8
    )
