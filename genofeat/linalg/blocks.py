"""Pack record vectors into blocks for iterative algorithms that make many passes over the data.

A block is one DataFrame row holding the vectors of a few thousand records. Their entries (cells) are
stored as raw bytes, so each pass hands them to NumPy without conversion. Distinct indices are stored
once per block, so Spark counts and joins those rather than individual entries.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    size,
)
from pyspark.sql.types import ArrayType, BinaryType

from genofeat import runtime
from genofeat.operators.relational import union_all
from genofeat.schemas import LONG, build_struct

BLOCKS = build_struct(
    part=LONG,
    n_cells=LONG,
    keys=ArrayType(LONG),
    holders=ArrayType(LONG),
    lengths=ArrayType(LONG),
    inputs=ArrayType(ArrayType(LONG)),
    key_numbers=BinaryType(),
    weights=BinaryType(),
)
CELLS_PER_BLOCK = 2**21

# Below this many entries, task startup and teardown overhead dominates a pass.
MIN_CELLS_PER_TASK = 300_000

Vectoriser = Callable[[pa.Array], pa.StructArray]


class Block(NamedTuple):
    """A deserialised block within a task.

    ``keys`` holds the sorted distinct indices and ``holders`` the record count for each. Entries are
    stored in record order as an index into ``keys`` and a weight; ``lengths`` is the entry count per record.
    """

    keys: np.ndarray
    holders: np.ndarray
    lengths: np.ndarray
    inputs: list[np.ndarray]
    key_numbers: np.ndarray
    weights: np.ndarray

    def records(self) -> np.ndarray:
        """Return the record index of each entry."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def take(self, records: np.ndarray) -> tuple["Block", np.ndarray]:
        """Return a block of the selected records and the positions of its keys in this block's ``keys``."""
        lengths = self.lengths[records]
        entry_idx = np.repeat(
            np.cumsum(self.lengths)[records] - np.cumsum(lengths), lengths
        ) + np.arange(lengths.sum())
        positions, key_idx, counts = np.unique(
            self.key_numbers[entry_idx], return_inverse=True, return_counts=True
        )
        inputs = [column[records] for column in self.inputs]
        return (
            Block(
                self.keys[positions],
                counts,
                lengths,
                inputs,
                key_idx,
                self.weights[entry_idx],
            ),
            positions,
        )

    def positions_in(self, sorted_keys: np.ndarray) -> np.ndarray:
        """Return the position of each block key in ``sorted_keys``, or -1 if it is missing."""
        positions = np.searchsorted(sorted_keys, self.keys)
        found = positions < len(sorted_keys)
        found[found] = sorted_keys[positions[found]] == self.keys[found]
        return np.where(found, positions, -1)


@dataclass(frozen=True)
class Blocks:
    """A DataFrame of blocks with its record count, block count and sum of per-block key counts."""

    frame: DataFrame
    n_records: int
    n_blocks: int
    n_listed_keys: int

    @staticmethod
    def counts() -> list[Column]:
        """Return the aggregate expressions for ``n_records``, ``n_blocks`` and ``n_listed_keys``."""
        return [F.sum(size("lengths")), count("*"), F.sum(size("keys"))]

    def __add__(self, other: "Blocks") -> "Blocks":
        return Blocks(
            self.frame.unionByName(other.frame),
            self.n_records + other.n_records,
            self.n_blocks + other.n_blocks,
            self.n_listed_keys + other.n_listed_keys,
        )

    def used_keys(self) -> DataFrame:
        """Return the distinct ``key`` values across all records."""
        return self.frame.select(explode("keys").alias("key")).distinct()

    @cached_property
    def keys(self) -> np.ndarray:
        """The sorted distinct keys. Callers must first check that ``n_listed_keys`` keys fit in driver memory."""
        return np.unique(self.frame.select(explode("keys")).toArrow()[0].to_numpy())

    def common_keys(self, min_records: float) -> DataFrame:
        """Return each ``key`` present in at least ``min_records`` records, with its record count as ``holders``."""
        exploded_df = self.frame.select(
            inline(arrays_zip("keys", "holders")).alias("key", "holders")
        )
        return (
            exploded_df.groupBy("key")
            .agg(F.sum("holders").alias("holders"))
            .filter(col("holders") >= min_records)
        )

    @cached_property
    def numbered(self) -> DataFrame:
        """The blocks, partitioned by a unique ``block`` ID and checkpointed.

        They are also checkpointed before the shuffle, because recomputation could change the block boundaries.
        """
        numbered_df = runtime.checkpoint(
            self.frame.withColumn("block", monotonically_increasing_id())
        )
        return runtime.checkpoint_by(numbered_df, "block")


def pack_blocks(
    records: DataFrame,
    vectorise: Vectoriser,
    inputs: Sequence[Column] = (),
    part: Column | None = None,
) -> DataFrame:
    """Vectorise ``features`` and pack the vectors and integer ``inputs`` into blocks without a shuffle.

    Records with different ``part`` values never share a block.
    """
    int_columns = [lit(0) if part is None else part, *inputs]
    aliased_columns = [
        column.cast("long").alias(f"number_{i}") for i, column in enumerate(int_columns)
    ]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = vectorise(batch["features"])
            parts, *values = (column.to_numpy() for column in batch.columns[1:])
            block_idx = (
                np.cumsum(vectors.field("indices").value_lengths().to_numpy())
                // CELLS_PER_BLOCK
            )
            boundaries = 1 + np.flatnonzero(np.diff(parts) | np.diff(block_idx))
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield _serialise_block(
                    parts[start],
                    vectors[start:end],
                    [column[start:end] for column in values],
                )

    return records.select("features", *aliased_columns).mapInArrow(pack_batches, BLOCKS)


def unpack_blocks(batch: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    """Deserialise each row of an Arrow batch or table into a :class:`Block`."""
    for row_idx in range(len(batch)):
        yield Block(
            *(
                batch[name][row_idx].values.to_numpy()
                for name in ("keys", "holders", "lengths")
            ),
            [column.values.to_numpy() for column in batch["inputs"][row_idx]],
            np.frombuffer(batch["key_numbers"][row_idx].as_buffer(), np.int32),
            np.frombuffer(batch["weights"][row_idx].as_buffer(), np.float64),
        )


@contextmanager
def cached_blocks(*dfs: DataFrame) -> Iterator[list[Blocks]]:
    """Cache block DataFrames on the executors, coalescing each by entry count to avoid undersized tasks."""
    with ExitStack() as stack:
        for df in dfs:
            stack.enter_context(runtime.cached(df))
        combined_df = union_all(
            df.withColumn("place", lit(i)) for i, df in enumerate(dfs)
        )
        totals_df = combined_df.groupBy("place").agg(F.sum("n_cells"), *Blocks.counts())
        totals = {i: counts for i, *counts in totals_df.collect()}

        def build_blocks(df_idx: int) -> Blocks:
            n_cells, *counts = totals.get(df_idx, (0, 0, 0, 0))
            return Blocks(
                dfs[df_idx].coalesce(max(math.ceil(n_cells / MIN_CELLS_PER_TASK), 1)),
                *counts,
            )

        yield [build_blocks(i) for i in range(len(dfs))]


def _serialise_block(
    part: int, vectors: pa.StructArray, inputs: list[np.ndarray]
) -> pa.RecordBatch:
    indices = vectors.field("indices")
    encoded = pc.dictionary_encode(indices.flatten())
    keys, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    key_idx = ranks.astype(np.int32)[encoded.indices.to_numpy()]
    arrays = {
        "keys": keys,
        "holders": np.bincount(key_idx),
        "lengths": indices.value_lengths().to_numpy(),
    }
    return pa.record_batch(
        {
            "part": [int(part)],
            "n_cells": [len(key_idx)],
            **{
                name: pa.array([values.astype(np.int64)], pa.list_(pa.int64()))
                for name, values in arrays.items()
            },
            "inputs": pa.array([inputs], pa.list_(pa.list_(pa.int64()))),
            "key_numbers": [key_idx.tobytes()],
            "weights": [vectors.field("weights").flatten().to_numpy().tobytes()],
        }
    )
