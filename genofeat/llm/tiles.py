"""Tiled pairwise comparison within groups that may be far too large for one task.

Each side of a group is hash-partitioned into blocks of bounded weight, and a *tile* pairs one left block
with one right block. Every left-right pair in a group belongs to exactly one tile. Pairs are generated
inside a task in bounded batches and are never materialized as DataFrame rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    explode,
    floor,
    pmod,
    sequence,
    when,
    xxhash64,
)

from genofeat.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_row_blocks,
    run_offsets,
)
from genofeat.llm.batches import numbers, rebatch_by_key
from genofeat.operators.relational import lookup_join

PAIR_BATCH_SIZE = 2**13


def assign_tiles(members: DataFrame, weight: Column, block_weight: int) -> DataFrame:
    """Replicate each row (``group``, ``node``, ``is_left``, ``is_right``) for every ``tile`` it belongs to.

    In the output, the two flags give the row's sides within that tile. Groups with no pairs are dropped.
    """

    def count_blocks(side_col: str) -> Column:
        return ceil(F.sum(when(col(side_col), weight)) / block_weight)

    grids = members.groupBy("group").agg(
        count_blocks("is_left").alias("height"),
        count_blocks("is_right").alias("width"),
        count("*").alias("n_members"),
    )
    grids = grids.filter("height > 0 and width > 0 and n_members > 1").drop("n_members")

    height = col("height")
    width = col("width")
    cell = col("cell")
    grid_row = pmod(xxhash64("node"), height)
    grid_col = pmod(xxhash64("node"), width)
    row_cells = when(
        col("is_left"), sequence(grid_row * width, (grid_row + 1) * width - 1)
    ).otherwise(array())
    col_cells = when(
        col("is_right"), sequence(grid_col, height * width - 1, width)
    ).otherwise(array())
    exploded = lookup_join(members, grids, ["group"]).withColumn(
        "cell", explode(array_union(row_cells, col_cells))
    )
    tile_columns = {
        "tile": xxhash64("group", cell),
        "is_left": col("is_left") & (floor(cell / width) == grid_row),
        "is_right": col("is_right") & (cell % width == grid_col),
    }
    return exploded.withColumns(tile_columns).drop("height", "width", "cell")


def map_tiles(
    tiled: DataFrame,
    compare: Callable[["Tiles"], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by tile and apply ``compare`` to batches of complete tiles."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", 2**22):
            yield from compare(Tiles(batch))

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(compare_partition, schema)
    )


class Tiles:
    """A record batch containing one or more complete tiles."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.offsets = run_offsets(numbers(rows["tile"]))

    def sides(self, min_pairs: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the left and right row indices of each tile with at least ``min_pairs`` pairs, for matrix products."""
        (left, left_offsets), (right, right_offsets) = self._side(
            "is_left"
        ), self._side("is_right")
        for tile_idx in np.flatnonzero(
            np.diff(left_offsets) * np.diff(right_offsets) >= min_pairs
        ):
            yield left[slice(*left_offsets[tile_idx : tile_idx + 2])], right[
                slice(*right_offsets[tile_idx : tile_idx + 2])
            ]

    def pairs(
        self, fewer_than: float = np.inf
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of paired left and right row indices for tiles whose pair count is below ``fewer_than``."""
        (left, left_offsets), (right, right_offsets) = self._side(
            "is_left"
        ), self._side("is_right")
        right_sizes = np.diff(right_offsets)
        tile_idx = offsets_to_row_indices(left_offsets)
        pairs_per_row = np.where(
            np.diff(left_offsets) * right_sizes < fewer_than, right_sizes, 0
        )[tile_idx]
        for start, end in iter_row_blocks(
            lengths_to_offsets(pairs_per_row), PAIR_BATCH_SIZE
        ):
            counts = pairs_per_row[start:end]
            yield left[start:end].repeat(counts), right[
                concat_ranges(right_offsets[tile_idx[start:end]], counts)
            ]

    def _side(self, side_col: str) -> tuple[np.ndarray, np.ndarray]:
        row_idx = np.flatnonzero(numbers(self.rows[side_col]))
        return row_idx, np.searchsorted(row_idx, self.offsets)
