"""Approximate maximum inner product search using learned partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions, and a small classifier, the *router*, is
trained to predict which partitions hold a vector's neighbours. Every row is indexed in its most probable
partition. A query probes its most probable partitions and reranks their rows by exact score. The number
of probes needed depends on the data, so it is calibrated by measuring recall against brute-force search.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sort_array,
    xxhash64,
)

from genofeat.llm import frames
from genofeat.llm.arrays import run_offsets
from genofeat.llm.batches import to_list_column, matrix_to_column, numbers
from genofeat.llm.graph_partition import partition_graph, build_knn_graph
from genofeat.llm.perceptron import Perceptron, fit_perceptron
from genofeat.llm.tiles import Tiles, assign_tiles, map_tiles
from genofeat.llm.vectors import (
    PRODUCT_BATCH_SIZE,
    ROUNDING_TOLERANCE,
    directions,
    to_float64_matrix,
    paired_dot_products,
    validate_vectors,
)

GRAPH_DEGREE, MIN_SAMPLES_PER_PARTITION = 12, 16
ROUTER_UNITS, ROUTER_STEPS = 64, 600
BLOCK_COMPONENTS = 2**20
LISTS_PER_MERGE = 2**10
HIT_FIELDS = "list long, node long, query_id long, hits array<struct<distance: double, vec_id: long>>"
RESULT_FIELDS = (
    "query_id long, rank int, vec_id long, score double, measured_recall double"
)

log = logging.getLogger(__name__)


class PartitionIndex(NamedTuple):
    """The router and all valid rows, with columns ``vec_id``, ``vector``, ``node`` (unique) and ``partition``."""

    rows: DataFrame
    router: Broadcast
    dimension: int
    n_rows: int


class ProbeCalibration(NamedTuple):
    """The number of partitions to probe per query and the recall measured at that setting."""

    n_probes: int
    recall: float


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.96,
    sample_size: int = 2**13,
    trial_queries: int = 256,
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``is_query`` is a predicate on ``vec_id``; candidates are all rows with a different id. Scores are exact,
    in double precision, and ties go to the smaller id. The router is trained on at most ``sample_size``
    rows. The number of probes is calibrated so that a sample of ``trial_queries`` queries reaches ``recall``
    against brute-force search; the recall achieved is returned as ``measured_recall``.

    Rows are excluded if their id is null, or their ``embedding`` is null, zero, not of the most common
    length, or has a null or non-finite component. Rows with duplicate ids are treated as separate queries
    and candidates. Other columns are ignored, and the result is empty if there are no valid rows.
    """
    index = build_index(embeddings, sample_size)
    if index is None:
        return embeddings.sparkSession.createDataFrame([], RESULT_FIELDS)
    queries = index.rows.filter(is_query)
    calibration = calibrate_probes(index, queries, k, recall, trial_queries)
    log.info("%d probes per query reach a measured recall of %.3f", *calibration)
    return search_index(index, queries, k, calibration.n_probes).withColumn(
        "measured_recall", lit(calibration.recall)
    )


def build_index(
    embeddings: DataFrame, sample_size: int = 2**13
) -> PartitionIndex | None:
    """Index the ``n`` valid rows into at most ``sqrt(n)`` partitions, or return None if there are none."""
    rows, dimension, n_rows = validate_vectors(
        embeddings.filter(col("vec_id").isNotNull())
    )
    if not n_rows:
        return None
    rows = rows.filter("vector is not null")
    unit_vectors = directions(
        to_float64_matrix(_sample_by_hash(rows, n_rows, sample_size)["vector"])
    )
    depth = int(
        math.log2(
            max(
                min(math.sqrt(n_rows), len(unit_vectors) / MIN_SAMPLES_PER_PARTITION), 1
            )
        )
    )

    neighbours = build_knn_graph(unit_vectors, GRAPH_DEGREE)
    counts = np.zeros((len(unit_vectors), 2**depth))
    np.add.at(
        counts,
        (
            np.arange(len(unit_vectors))[:, None],
            partition_graph(neighbours, depth)[neighbours],
        ),
        1,
    )
    network = fit_perceptron(
        unit_vectors * math.sqrt(dimension),
        counts / neighbours.shape[1],
        ROUTER_UNITS,
        ROUTER_STEPS,
    )

    router = frames.share(embeddings.sparkSession, network)
    indexed = rows.withColumns(
        {
            "partition": _route_to_partitions(router, 1)[0],
            "node": monotonically_increasing_id(),
        }
    )
    return PartitionIndex(
        frames.checkpoint_and_free_shuffles(indexed), router, dimension, n_rows
    )


def calibrate_probes(
    index: PartitionIndex, queries: DataFrame, k: int, recall: float, trial_queries: int
) -> ProbeCalibration:
    """Find the minimum number of probes that reaches the target ``recall`` on a sample of the queries."""
    n_queries = queries.count()
    if not n_queries:
        return ProbeCalibration(1, 1.0)
    sample = _sample_by_hash(queries, n_queries, trial_queries)
    sample_bc = frames.share(
        queries.sparkSession,
        (numbers(sample["vec_id"]), to_float64_matrix(sample["vector"])),
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_idx, row_idx, scores in _iter_top_k(
                *sample_bc.value,
                numbers(batch["vec_id"]),
                to_float64_matrix(batch["vector"]),
                k,
            ):
                hits = batch.select(["vec_id", "partition"]).take(row_idx)
                yield hits.append_column("node", pa.array(query_idx)).append_column(
                    "score", pa.array(scores)
                )

    ground_truth = _rank_top_k(
        index.rows.mapInArrow(
            search_brute_force, "vec_id long, partition long, node long, score double"
        ),
        k,
    )
    ground_truth = ground_truth.select("node", "partition").toArrow()
    if not len(ground_truth):
        return ProbeCalibration(1, 1.0)
    probe_ranks = np.argsort(
        _rank_partitions(index.router.value, sample_bc.value[1]), axis=1
    )
    recalls = np.bincount(
        probe_ranks[numbers(ground_truth["node"]), numbers(ground_truth["partition"])]
    ).cumsum() / len(ground_truth)
    n_probes = max(
        int(np.searchsorted(recalls, min(recall, 1.0))) + 1, _min_probes_for_k(index, k)
    )
    return ProbeCalibration(n_probes, float(recalls[:n_probes][-1]))


def search_index(
    index: PartitionIndex, queries: DataFrame, k: int, n_probes: int
) -> DataFrame:
    """Return the top ``k`` rows from each query's ``n_probes`` most probable partitions. Queries must be index rows."""
    probes = queries.withColumn(
        "partition", explode(_route_to_partitions(index.router, n_probes))
    )
    members = probes.withColumn("is_left", lit(True)).unionByName(
        index.rows.withColumn("is_left", lit(False))
    )
    members = members.withColumn("is_right", ~col("is_left")).withColumnRenamed(
        "partition", "group"
    )
    tiled = assign_tiles(members, lit(index.dimension), BLOCK_COMPONENTS)
    max_tiles_per_query = n_probes + index.n_rows * index.dimension // BLOCK_COMPONENTS
    hits = _merge_top_k(
        map_tiles(tiled, partial(_rerank, k), HIT_FIELDS), k, max_tiles_per_query
    )

    ranked = hits.select("query_id", posexplode("hits").alias("place", "hit"))
    rank = (col("place") + 1).alias("rank")
    score = (-col("hit.distance")).alias("score")
    return ranked.select("query_id", rank, "hit.vec_id", score)


def _merge_top_k(hits: DataFrame, k: int, n_lists: int) -> DataFrame:
    """Merge up to ``n_lists`` hit lists per query into its top ``k``, using tree aggregation to bound group size."""
    top_k = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while (n_lists := math.ceil(n_lists / LISTS_PER_MERGE)) > 1:
        hits = hits.groupBy(
            "node", "query_id", pmod("list", lit(n_lists)).alias("list")
        ).agg(top_k)
    return hits.groupBy("node", "query_id").agg(top_k)


def _min_probes_for_k(index: PartitionIndex, k: int) -> int:
    """Return the number of probes needed to cover ``k`` rows besides the query, even in the smallest partitions."""
    sizes = np.zeros(index.router.value.output.shape[1], np.int64)
    for partition, size in index.rows.groupBy("partition").count().collect():
        sizes[partition] = size
    return min(int(np.searchsorted(np.sort(sizes).cumsum(), k + 1)) + 1, len(sizes))


def _sample_by_hash(rows: DataFrame, n_rows: int, size: int) -> pa.RecordBatch:
    """Collect a hash-based sample of at most ``size`` rows, prefiltering in each task to limit data transfer."""
    bucket = pmod(xxhash64("vec_id", "vector"), lit(n_rows))
    sample = rows.filter(bucket < 2 * size + 64).orderBy(bucket, "vec_id").limit(size)
    return sample.select("vec_id", "vector").toArrow().combine_chunks().to_batches()[0]


def _rank_partitions(router: Perceptron, vectors: np.ndarray) -> np.ndarray:
    return np.argsort(
        -router.logits(directions(vectors) * math.sqrt(vectors.shape[1])), axis=1
    )


def _route_to_partitions(router: Broadcast, n_probes: int) -> Column:
    @arrow_udf("array<long>")
    def predict_partitions(column: pa.Array) -> pa.Array:
        chunks = np.array_split(to_float64_matrix(column), len(column) // 1024 + 1)
        return matrix_to_column(
            np.concatenate(
                [
                    _rank_partitions(router.value, chunk)[:, :n_probes]
                    for chunk in chunks
                ]
            )
        )

    return predict_partitions("vector")


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("node").orderBy(desc("score"), "vec_id")
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _rerank(k: int, tiles: Tiles) -> Iterator[pa.RecordBatch]:
    ids = numbers(tiles.rows["vec_id"])
    vectors = to_float64_matrix(tiles.rows["vector"])
    for queries, rows in tiles.sides():
        for query_idx, row_idx, scores in _iter_top_k(
            ids[queries], vectors[queries], ids[rows], vectors[rows], k
        ):
            offsets = run_offsets(query_idx)
            query_positions = queries[query_idx[offsets[:-1]]]
            hits = pa.StructArray.from_arrays(
                [pa.array(-scores), pa.array(ids[rows[row_idx]])],
                ["distance", "vec_id"],
            )
            query_rows = tiles.rows.select(["tile", "node", "vec_id"]).take(
                query_positions
            )
            yield query_rows.rename_columns(["list", "node", "query_id"]).append_column(
                "hits", to_list_column(hits, offsets)
            )


def _iter_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    row_ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, row indices and scores of each query's top ``k`` rows, one block of queries at a time.

    Rows with the query's own id are excluded. A matrix product selects candidates, with a margin for
    rounding error, and those candidates are then rescored exactly.
    """
    block_size = max(PRODUCT_BATCH_SIZE // len(rows), 1)
    effective_k = min(k, len(rows))
    margins = ROUNDING_TOLERANCE * np.abs(queries).sum(axis=1) * np.abs(rows).max()
    for start in range(0, len(queries), block_size):
        block = slice(start, start + block_size)
        has_different_id = query_ids[block, None] != row_ids
        approx_scores = np.where(has_different_id, queries[block] @ rows.T, -np.inf)
        cutoffs = (
            np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k]
            - margins[block]
        )
        query_idx, row_idx = np.nonzero(
            has_different_id & (approx_scores >= cutoffs[:, None])
        )
        query_idx += start
        exact_scores = paired_dot_products(queries, query_idx, rows, row_idx)
        order = np.lexsort((row_ids[row_idx], -exact_scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        yield query_idx[top_k], row_idx[top_k], exact_scores[top_k]
