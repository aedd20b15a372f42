"""Near-duplicate vector detection with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, high cosine similarity means small Euclidean distance. Each hash table quantizes several
random Gaussian projections into bins, and vectors that fall into the same bin for all of them share
a bucket. Candidate pairs in a bucket are then verified by exact cosine similarity. A pair counts only in
the first table where it collides, so matches can be counted without materializing all pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from genofeat.llm import frames
from genofeat.llm.arrays import mix64
from genofeat.llm.batches import matrix_to_column, numbers
from genofeat.llm.components import union_sets, with_component_ids
from genofeat.llm.tiles import PAIR_BATCH_SIZE, Tiles, assign_tiles, map_tiles
from genofeat.llm.vectors import (
    PRODUCT_BATCH_SIZE,
    ROUNDING_TOLERANCE,
    directions,
    to_float64_matrix,
    paired_dot_products,
    rescale_vectors,
    validate_vectors,
)
from genofeat.operators.relational import lookup_join

INTERVAL_IN_RADII, MIN_RADIUS = 5, 0.01
STRANGERS_PER_BUCKET = 0.1
TABLE_BITS = 16
# Quantize inputs and projections to this grid so their dot products are exact regardless of summation order.
GRID = 2.0**18
BLOCK_COMPONENTS = 2**18
MATRIX_PRODUCT_FROM = 256


class StableHash(NamedTuple):
    """The concatenated projections of all LSH tables, plus the parameters that map them to one key per table."""

    projections: np.ndarray
    shifts: np.ndarray
    interval: float
    multipliers: np.ndarray

    @classmethod
    def design(
        cls,
        dimension: int,
        n_vectors: int,
        threshold: float,
        miss_rate: float,
        seed: int,
    ) -> "StableHash":
        """Choose enough projections to separate unrelated vectors and enough tables to meet ``miss_rate``."""
        radius = max(math.sqrt(2 - 2 * threshold), MIN_RADIUS)
        bin_width = INTERVAL_IN_RADII * radius
        p_unrelated = _collision_probability(bin_width / math.sqrt(2))
        hashes_per_table = math.ceil(
            math.log(STRANGERS_PER_BUCKET / max(n_vectors, 1), p_unrelated)
        )
        n_tables = math.ceil(
            math.log(miss_rate)
            / math.log1p(
                -(_collision_probability(INTERVAL_IN_RADII) ** hashes_per_table)
            )
        )
        if n_tables > 2**TABLE_BITS:
            raise ValueError(
                f"a threshold of {threshold} would need {n_tables} hash tables"
            )
        rng = np.random.default_rng(seed)
        return cls(
            np.rint(
                rng.standard_normal((dimension, n_tables * hashes_per_table)) * GRID
            ),
            rng.random(n_tables * hashes_per_table),
            bin_width * GRID**2,
            rng.integers(2**64, size=(n_tables, hashes_per_table), dtype=np.uint64),
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket key in every table. The low bits of a key hold the table index."""
        n_tables = len(self.multipliers)
        batch_size = max(2**17 // len(self.shifts), 1)
        keys = np.empty((len(unit_vectors), n_tables), np.uint64)
        for start in range(0, len(unit_vectors), batch_size):
            projected = (
                np.rint(unit_vectors[start : start + batch_size] * GRID)
                @ self.projections
                / self.interval
                + self.shifts
            )
            bins = (
                np.floor(projected)
                .astype(np.int64)
                .view(np.uint64)
                .reshape(-1, *self.multipliers.shape)
            )
            keys[start : start + batch_size] = np.einsum(
                "vtp,tp->vt", bins, self.multipliers
            )
        return (mix64(keys) << TABLE_BITS | np.arange(n_tables, dtype=np.uint64)).view(
            np.int64
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-5,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    Rows match if their double-precision cosine similarity is at least ``threshold``; ``n_links`` counts a
    row's matches. Each connected component is identified by its smallest id, and that row is kept. There
    are no false positives. The false negative rate is ``miss_rate`` at the threshold, regardless of table
    size, and much lower for more similar pairs.

    Vectors that are null, zero, not of the most common length, or contain a null or non-finite element
    never match. Identical vectors match and are hashed only once. Rows with null or duplicate ids are
    processed normally; ``component_id`` is null only if every id in the component is null. Other columns
    are ignored, and empty input produces no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = embeddings.sparkSession
    df, dimension, n_valid = validate_vectors(embeddings)
    digest = struct(
        xxhash64("vector").alias("high"), xxhash64(lit(1), "vector").alias("low")
    )
    df = df.withColumn("digest", digest)
    lsh = frames.share(
        spark, StableHash.design(dimension, n_valid, threshold, miss_rate, seed)
    )

    with frames.Scratch(spark) as scratch:
        nodes = df.filter("vector is not null").groupBy("digest", "vector")
        nodes = nodes.agg(
            count("*").alias("n_copies"), F.min("vec_id").alias("first_id")
        )
        nodes = scratch.table(nodes.withColumn("node", monotonically_increasing_id()))
        hashed = nodes.select("node", "vector").mapInArrow(
            partial(_assign_lsh_buckets, lsh), "node long, buckets array<long>"
        )
        members = scratch.table(hashed).select(
            "node", explode("buckets").alias("group")
        )
        members = members.withColumns({"is_left": lit(True), "is_right": lit(True)})

        tiled = assign_tiles(members, lit(dimension), BLOCK_COMPONENTS)
        tiled = tiled.join(nodes.select("node", "vector", "n_copies"), "node")
        matches = map_tiles(
            tiled,
            partial(_compare_candidates, lsh, threshold),
            "node long, other long, n_links long",
        )
        matches = scratch.table(matches)
        components = with_component_ids(
            nodes.drop("vector"), matches.select("node", "other")
        )
        components = components.join(
            matches.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )

        n_links = coalesce("n_links", lit(0)) + coalesce(col("n_copies") - 1, lit(0))
        component_id = coalesce("component_id", "vec_id")
        result = lookup_join(df.drop("vector"), components, ["digest"], "left").select(
            "vec_id", n_links.alias("n_links"), component_id.alias("component_id")
        )
        return frames.checkpoint_and_free_shuffles(
            result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
        )


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide in one projection. ``ratio`` is bin width over distance."""
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )


def _assign_lsh_buckets(
    lsh: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = lsh.value.buckets(directions(to_float64_matrix(batch["vector"])))
        yield pa.record_batch(
            {"node": batch["node"], "buckets": matrix_to_column(buckets)}
        )


def _compare_candidates(
    lsh: Broadcast, threshold: float, tiles: Tiles
) -> Iterator[pa.RecordBatch]:
    """Yield each matched row's local component root and match count, counting pairs only at their first collision."""
    nodes, buckets, n_copies = (
        numbers(tiles.rows[name]) for name in ("node", "group", "n_copies")
    )
    vectors = rescale_vectors(to_float64_matrix(tiles.rows["vector"]))
    unit_vectors = directions(vectors)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    keys = np.zeros((len(nodes), len(lsh.value.multipliers)), np.int64)
    has_keys = np.zeros(len(nodes), bool)
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))

    for left, right in _find_similar_pairs(
        tiles, nodes, unit_vectors, threshold - ROUNDING_TOLERANCE
    ):
        unhashed = np.union1d(left[~has_keys[left]], right[~has_keys[right]])
        keys[unhashed], has_keys[unhashed] = (
            lsh.value.buckets(unit_vectors[unhashed]),
            True,
        )
        is_first_collision = (keys[left] == keys[right]).argmax(axis=1) == buckets[
            left
        ] % 2**TABLE_BITS
        left = left[is_first_collision]
        right = right[is_first_collision]
        is_match = (
            paired_dot_products(vectors, left, vectors, right)
            / (norms[left] * norms[right])
            >= threshold
        )
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, left, n_copies[right])
        np.add.at(n_links, right, n_copies[left])
        union_sets(roots, left, right)
    yield pa.record_batch(
        {"node": nodes, "other": nodes[roots], "n_links": n_links}
    ).filter(n_links > 0)


def _find_similar_pairs(
    tiles: Tiles, nodes: np.ndarray, unit_vectors: np.ndarray, min_similarity: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of pairs with approximate cosine similarity of at least ``min_similarity``, smaller node first."""
    for left, right in tiles.pairs(fewer_than=MATRIX_PRODUCT_FROM):
        is_ordered = nodes[left] < nodes[right]
        left, right = left[is_ordered], right[is_ordered]
        is_similar = (
            paired_dot_products(unit_vectors, left, unit_vectors, right)
            >= min_similarity
        )
        yield left[is_similar], right[is_similar]
    for left_indices, right in tiles.sides(min_pairs=MATRIX_PRODUCT_FROM):
        right_matrix = unit_vectors[right].T
        for left in np.array_split(
            left_indices, math.ceil(len(left_indices) * len(right) / PRODUCT_BATCH_SIZE)
        ):
            row, column = np.nonzero(
                (unit_vectors[left] @ right_matrix >= min_similarity)
                & (nodes[left, None] < nodes[right])
            )
            for start in range(0, len(row), PAIR_BATCH_SIZE):
                yield left[row[start : start + PAIR_BATCH_SIZE]], right[
                    column[start : start + PAIR_BATCH_SIZE]
                ]
