"""Distributed connected components for graphs of any size.

Each iteration contracts the edges within a partition into stars, then hooks every node to its smallest
neighbour and shortcuts to its grandparent (Liu and Tarjan, 2019). The number of iterations is
logarithmic in the longest path, and each iteration's output is written to the shared folder.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from genofeat.llm import frames
from genofeat.llm.batches import numbers
from genofeat.operators.relational import lookup_join

EDGE_SCHEMA = "node long, other long"
EDGES_PER_BATCH = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has the long columns ``node`` and ``other``. Direction is ignored and duplicates are allowed.
    """
    with frames.Scratch(edges.sparkSession) as scratch:
        edges = scratch.table(_contract_edges(edges))
        while not _is_star_forest(edges):
            previous, edges = edges, scratch.table(
                _contract_edges(_shortcut_edges(edges))
            )
            scratch.drop(previous)
        return frames.checkpoint_and_free_shuffles(
            edges.withColumnRenamed("other", "root")
        )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each component, to rows of ``node`` and ``first_id``."""
    with_roots = nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(with_roots, component_ids, ["root"]).drop("root")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left``/``right`` pair in place. ``roots`` maps each index to the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Return equivalent edges directed toward smaller nodes. Rebalancing splits high-degree nodes across tasks."""
    directed = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    distinct = directed.filter("node != other").distinct()
    return distinct.hint("rebalance", "node").mapInArrow(
        _contract_partition, EDGE_SCHEMA
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
        nodes, endpoints = np.unique(
            np.append(numbers(edges["node"]), numbers(edges["other"])),
            return_inverse=True,
        )
        roots = np.arange(len(nodes))
        union_sets(roots, *endpoints.reshape(2, -1))
        is_leaf = nodes != nodes[roots]
        return pa.record_batch({"node": nodes[is_leaf], "other": nodes[roots[is_leaf]]})

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= EDGES_PER_BATCH:
            yield contract_to_stars(pa.concat_batches(buffered))
            buffered = []
    if buffered:
        yield contract_to_stars(pa.concat_batches(buffered))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("other").alias("parent"))
    edges = lookup_join(edges, parents, ["node"])
    edges = lookup_join(edges, parents.toDF("other", "beyond"), ["other"], "left")
    node = when(col("other") == col("parent"), col("node")).otherwise(col("parent"))
    return edges.select(node.alias("node"), coalesce("beyond", "other").alias("other"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("other", lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("is_unsettled")
    )
    return nodes.filter("is_unsettled").count() == 0
