"""Shards of a wide matrix that stay on the executors between steps of an iterative method.

Keys are assigned by ``key % n_shards``, with exactly one shard per partition. All shards of a model,
including its gradients, are co-partitioned, so they can be combined without a shuffle. They are stored
in an RDD because a DataFrame loses its partitioning information after a Python map.
"""

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

PIECE_SCHEMA = "shard int, keys binary, rows binary, totals binary"
BYTES_PER_SHARD = 24 * 2**20
NO_TOTALS = np.zeros(0)


class Shard(NamedTuple):
    """Sorted keys, their rows, and this shard's partial totals from the pass that produced it."""

    keys: np.ndarray
    rows: np.ndarray
    totals: np.ndarray = NO_TOTALS

    def rows_at(self, keys: np.ndarray) -> np.ndarray:
        """Align the rows to ``keys``, a superset of this shard's keys, filling missing rows with zeros."""
        if len(keys) == len(self.keys):
            return self.rows
        rows = np.zeros((len(keys), self.rows.shape[1]))
        rows[np.searchsorted(keys, self.keys)] = self.rows
        return rows


def choose_shard_count(spark: SparkSession, n_bytes: int) -> int:
    """Return a shard count that keeps shards small and is a multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * math.ceil(n_bytes / (n_cores * BYTES_PER_SHARD))


def cut(
    keys: np.ndarray,
    rows: np.ndarray,
    indices: np.ndarray,
    n_shards: int,
    totals: np.ndarray = NO_TOTALS,
) -> Iterator[pa.RecordBatch]:
    """Split the rows at ``indices`` into one serialized batch per shard. The first batch includes the totals."""
    shard_ids = keys[indices] % n_shards
    boundaries = np.cumsum(np.bincount(shard_ids, minlength=n_shards))[:-1]
    for shard_id, shard_indices in enumerate(
        np.split(indices[np.argsort(shard_ids, kind="stable")], boundaries)
    ):
        arrays = {
            "keys": keys[shard_indices].astype(np.int64),
            "rows": rows[shard_indices],
            "totals": NO_TOTALS if shard_id else totals,
        }
        serialized = {name: [values.tobytes()] for name, values in arrays.items()}
        yield pa.record_batch({"shard": pa.array([shard_id], pa.int32()), **serialized})


def sum_into_shards(
    partials: DataFrame, n_shards: int, width: int, n_totals: int = 0
) -> RDD:
    """Partition serialized partial sums by shard and sum their rows by key."""

    def sum_partition(partition: Iterable[tuple[int, tuple]]) -> Iterator[Shard]:
        acc = Shard(np.zeros(0, np.int64), np.zeros((0, width)), np.zeros(n_totals))
        for _, (keys, rows, totals) in partition:
            keys = np.frombuffer(keys, np.int64)
            merged_keys = np.sort(
                np.concatenate(
                    [acc.keys, np.setdiff1d(keys, acc.keys, assume_unique=True)]
                )
            )
            acc = Shard(
                merged_keys,
                acc.rows_at(merged_keys),
                acc.totals + (np.frombuffer(totals) if totals else 0),
            )
            acc.rows[np.searchsorted(merged_keys, keys)] += np.frombuffer(rows).reshape(
                len(keys), width
            )
        yield acc

    partitioned = partials.rdd.map(lambda row: (row[0], row[1:])).partitionBy(n_shards)
    return partitioned.mapPartitions(sum_partition, preservesPartitioning=True)


def zip_shards(func: Callable[..., object], first: RDD, *others: RDD) -> RDD:
    """Apply ``func(keys, rows, *other_rows)`` to each group of corresponding shards.

    Relies on the union of co-partitioned RDDs concatenating partitions with the same index.
    """

    def apply_to_partition(shards: Iterable[Shard]) -> Iterator[object]:
        base, *rest = shards
        yield func(base.keys, base.rows, *(shard.rows_at(base.keys) for shard in rest))

    unioned = first.context.union([first, *others]) if others else first
    return unioned.mapPartitions(apply_to_partition, preservesPartitioning=True)


def sum_shard_totals(shards: RDD) -> np.ndarray:
    """Sum the totals across all shards."""
    return shards.map(lambda shard: shard.totals).reduce(np.add)


def allocate_rows(n_rows: int, width: int, in_memory: bool) -> np.ndarray:
    """Allocate a zeroed task buffer, in memory or in a memory-mapped temporary file that is freed with the array."""
    if in_memory or not n_rows * width:
        return np.zeros((n_rows, width))
    with tempfile.TemporaryFile() as file:
        return np.asarray(np.memmap(file, np.float64, "w+", shape=(n_rows, width)))
