"""Dense matrices with one row per bucket or marker, and their products with record vectors.

These matrices scale with the vocabulary rather than with the number of people. A matrix that fits the
memory budget is broadcast, so records are processed without a shuffle. A larger one stays a DataFrame
and is joined to the records. Every operation picks the representation from the size of its result,
so an algorithm is written once for both. The state of an iterative method is many times wider than
the columns needed for a pass over the records, so it has a third representation, which stays on the
executors as :mod:`genofeat.linalg.shards` while only the required columns are transferred.

Records store their sparse vector, as built by :mod:`genofeat.functions.vectors`, in the ``vector`` column.
For repeated passes they are packed into :mod:`genofeat.linalg.blocks`.
"""

import gc
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.dataset
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    inline,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.types import DataType

from genofeat import runtime
from genofeat.functions.vectors import slice_by_size
from genofeat.linalg import shards
from genofeat.linalg.batches import (
    Response,
    to_list_array,
    as_matrix,
    lookup_sparse_entries,
    there_and_back,
    weighted_scatter_add,
)
from genofeat.linalg.blocks import Block, Blocks, unpack_blocks
from genofeat.linalg.shards import Shard
from genofeat.linalg.sums import (
    MATRIX_ROW_SCHEMA,
    DOUBLE_ARRAY,
    ROWS_PER_CHUNK,
    to_sparse_terms,
    weighted_column_sums,
    sum_arrays,
    sum_batches,
    sum_by_key,
    sum_rows,
)
from genofeat.operators.relational import lookup_join, union_all
from genofeat.schemas import build_struct
from genofeat.sources.files import qualify_path, get_task_file_system

# Updates process rows in chunks small enough to fit in the CPU cache.
VALUES_PER_UPDATE = 2**17

# Size range in which a state is sharded, as multiples of the memory budget. An update holds two states at once;
# above the upper bound, even the columns needed for a pass are too large to copy to every task.
MIN_SHARDED, MAX_SHARDED = 1 / 2, 32

# A lost shard is rebuilt by replaying at most this many checkpointed updates.
UPDATES_PER_CHECKPOINT = 16

RowFunction = Callable[..., np.ndarray]
RowUpdate = Callable[..., tuple[np.ndarray, np.ndarray]]
BlockFunction = Callable[
    [Block, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]
PieceReader = Callable[[], Iterator[tuple[np.ndarray, np.ndarray]]]


class KeyedMatrix(ABC):
    """An ``n_rows`` by ``width`` matrix with a unique key per row. Missing keys are treated as zero rows."""

    def __init__(self, spark: SparkSession, n_rows: int, width: int):
        self.spark = spark
        self.n_rows = n_rows
        self.width = width

    @abstractmethod
    def frame(self) -> DataFrame:
        """Return the matrix as a ``(key, row)`` DataFrame."""

    @abstractmethod
    def map(
        self, func: RowFunction, width: int, *others: "KeyedMatrix"
    ) -> "KeyedMatrix":
        """Transform rows with ``func(keys, rows, *other_rows)``. ``others`` may only contain this matrix's keys."""

    @abstractmethod
    def view(self, func: RowFunction, width: int) -> "KeyedMatrix":
        """Like :meth:`map`, for a result that is read only once or twice and is not worth materializing."""

    @abstractmethod
    def update(
        self, func: RowUpdate, n_totals: int, other: "KeyedMatrix"
    ) -> tuple["KeyedMatrix", np.ndarray]:
        """Run :meth:`map` and :meth:`total` in a single pass; ``func`` returns both the rows and the totals."""

    def for_state(self, width: int) -> "KeyedMatrix":
        """Return this matrix in the representation suited to a frequently updated state of ``width`` columns."""
        n_bytes = self.n_rows * (width + 1) * 8
        is_small, can_be_sharded = (
            runtime.fits_in_memory(self.spark, n_bytes / multiple)
            for multiple in (MIN_SHARDED, MAX_SHARDED)
        )
        if is_small or not (
            can_be_sharded and _matrix_fits_in_memory(self.spark, self.n_rows, 0)
        ):
            return self
        return ShardedMatrix.of(self, shards.choose_shard_count(self.spark, n_bytes))

    def release(self) -> None:
        """Unpersist the matrix to free executor memory. It can still be recomputed."""

    def used_by(self, blocks: Blocks) -> "KeyedMatrix":
        """Return a matrix containing at least the rows referenced by ``blocks``."""
        return self

    @abstractmethod
    def total(self, func: RowFunction, size: int, *others: "KeyedMatrix") -> np.ndarray:
        """Return the flattened sum of ``func(keys, rows, *other_rows)`` over arbitrary batches of rows."""

    @abstractmethod
    def multiply(
        self,
        records: DataFrame,
        output_col: str,
        finalize: RowFunction,
        segments: int = 1,
        segment_size: int = 0,
    ) -> DataFrame:
        """Replace ``vector`` with the array column ``output_col``, computed as ``finalize(vector @ matrix)``.

        With ``segments``, each range of ``segment_size`` keys yields its own product, and these are concatenated.
        """

    @abstractmethod
    def visit(
        self, blocks: Blocks, func: BlockFunction, width: int, n_totals: int
    ) -> tuple["KeyedMatrix", np.ndarray]:
        """Apply ``func`` to each block and its matrix rows, and aggregate the results.

        ``func(block, keys, rows)`` returns positions in ``keys``, a row of ``width`` values per position,
        and ``n_totals`` totals. Returns the rows summed by key and the totals summed over all blocks.
        """

    def feed_back(
        self, blocks: Blocks, respond: Response, width: int, n_totals: int
    ) -> tuple["KeyedMatrix", np.ndarray]:
        """Run one forward and backward pass of an iterative method.

        ``respond(products, *inputs)`` returns ``width`` factors per record and ``n_totals`` totals per
        block. Returns the per-key sum of weight times factors over the records containing that key,
        and the totals summed over all blocks.
        """
        sums, totals = self.visit(
            blocks, partial(there_and_back, respond=respond), width, n_totals
        )
        return self.map(lambda _, __, rows: rows, width, sums), totals

    @abstractmethod
    def piece_reader(self, batch_size: int) -> PieceReader:
        """Return a function that lets a task iterate over all keys and rows in deterministic batches."""

    def split(self, n_splits: int) -> list["KeyedMatrix"]:
        """Split the matrix column-wise into ``n_splits`` matrices of equal width."""
        if n_splits == 1:
            return [self]
        width = self.width // n_splits
        return [self._columns(start, width) for start in range(0, self.width, width)]

    @abstractmethod
    def _columns(self, start: int, width: int) -> "KeyedMatrix":
        """Return a contiguous range of columns without copying."""


def load_matrix(
    rows: DataFrame, width: int, max_rows: int | None = None
) -> KeyedMatrix:
    """Load a matrix from a ``(key, row)`` DataFrame with unique keys, choosing the representation by size.

    The rows are counted unless ``max_rows``, an upper bound guaranteed by the caller, already fits in memory.
    """
    spark = rows.sparkSession
    if max_rows is None or not _matrix_fits_in_memory(spark, max_rows, width):
        rows = runtime.checkpoint(rows.select("key", "row"))
        n_rows = rows.count()
        if not _matrix_fits_in_memory(spark, n_rows, width):
            return PartitionedMatrix(rows, n_rows, width)
    table = rows.toArrow().sort_by("key")
    return BroadcastMatrix(
        spark, table["key"].to_numpy(), as_matrix(table["row"].combine_chunks(), width)
    )


def hstack_matrices(matrices: Sequence[KeyedMatrix]) -> KeyedMatrix:
    """Concatenate matrices with the same keys column-wise."""
    first, *others = matrices
    width = sum(matrix.width for matrix in matrices)
    return (
        first.map(lambda _, *rows: np.hstack(rows), width, *others) if others else first
    )


def zeros(width: int) -> Column:
    """Return an array column of ``width`` zeros."""
    return array_repeat(lit(0.0), width)


def _matrix_fits_in_memory(spark: SparkSession, n_rows: int, width: int) -> bool:
    return runtime.fits_in_memory(spark, n_rows * (width + 1) * 8)


def _checkpoint_state(rows: DataFrame) -> DataFrame:
    """Checkpoint new rows. Run GC first, as DataFrames in reference cycles block cleanup of old checkpoints."""
    gc.collect()
    return runtime.checkpoint(rows)


def _update_shard(
    func: RowUpdate,
    n_totals: int,
    keys: np.ndarray,
    rows: np.ndarray,
    other_rows: np.ndarray,
) -> Shard:
    new_rows = np.empty_like(rows)
    totals = np.zeros(n_totals)
    step = max(VALUES_PER_UPDATE // rows.shape[1], 1)
    for chunk in (slice(start, start + step) for start in range(0, len(keys), step)):
        new_rows[chunk], chunk_totals = func(
            keys[chunk], rows[chunk], other_rows[chunk]
        )
        totals += chunk_totals.ravel()
    return Shard(keys, new_rows, totals)


def _multiply_vectors(
    vectors: pa.Array,
    keys: np.ndarray,
    rows: np.ndarray,
    segments: int,
    segment_size: int,
) -> np.ndarray:
    """Multiply sparse vectors by the matrix in chunks, reading only the rows each chunk references."""
    products = np.zeros((len(vectors), segments * rows.shape[1]))
    for chunk_slice in slice_by_size(
        vectors.field("indices").value_lengths().to_numpy()
    ):
        chunk = vectors[chunk_slice]
        used = np.unique(
            np.searchsorted(keys, chunk.field("indices").flatten().unique().to_numpy())
        )
        used = used[used < len(keys)]
        entries = lookup_sparse_entries(chunk, keys[used])
        target = entries.record * segments + (
            keys[used][entries.key_position] // segment_size if segment_size else 0
        )
        sums = weighted_scatter_add(
            rows[used],
            entries.key_position,
            entries.weight,
            target,
            len(chunk) * segments,
        )
        products[chunk_slice] = sums.reshape(len(chunk), products.shape[1])
    return products


class BroadcastMatrix(KeyedMatrix):
    """A matrix that fits the memory budget, stored as NumPy arrays sorted by key."""

    def __init__(self, spark: SparkSession, keys: np.ndarray, rows: np.ndarray):
        super().__init__(spark, *rows.shape)
        self.keys, self.rows = keys, rows

    def frame(self):
        broadcast = self._broadcast()
        n_chunks = max(math.ceil(self.n_rows / ROWS_PER_CHUNK), 1)

        def emit_chunks(batches):
            for chunk_id in (
                chunk_id for batch in batches for chunk_id in batch["id"].to_pylist()
            ):
                keys, rows = (
                    array[chunk_id * ROWS_PER_CHUNK :][:ROWS_PER_CHUNK]
                    for array in broadcast.value
                )
                yield pa.record_batch({"key": keys, "row": to_list_array(rows)})

        return self.spark.range(n_chunks, numPartitions=n_chunks).mapInArrow(
            emit_chunks, MATRIX_ROW_SCHEMA
        )

    def map(self, func, width, *others):
        if not (
            _matrix_fits_in_memory(self.spark, self.n_rows, width)
            and self._all_in_memory(others)
        ):
            return self._partitioned().map(func, width, *others)
        return BroadcastMatrix(
            self.spark,
            self.keys,
            func(self.keys, self.rows, *map(self._aligned, others)),
        )

    def view(self, func, width):
        return self.map(func, width)

    def update(self, func, n_totals, other):
        if not self._all_in_memory([other]):
            return self._partitioned().update(func, n_totals, other)
        _, rows, totals = _update_shard(
            func, n_totals, self.keys, self.rows, self._aligned(other)
        )
        return BroadcastMatrix(self.spark, self.keys, rows), totals

    def used_by(self, blocks):
        if 2 * blocks.n_listed_keys > self.n_rows:
            return self
        is_used = np.isin(self.keys, blocks.keys)
        return BroadcastMatrix(self.spark, self.keys[is_used], self.rows[is_used])

    def total(self, func, size, *others):
        if not self._all_in_memory(others):
            return self._partitioned().total(func, size, *others)
        return func(self.keys, self.rows, *map(self._aligned, others)).ravel()

    def multiply(self, records, output_col, finalize, segments=1, segment_size=0):
        broadcast = self._broadcast()

        def multiply_batch(vectors):
            return to_list_array(
                finalize(
                    _multiply_vectors(vectors, *broadcast.value, segments, segment_size)
                )
            )

        return records.withColumn(
            output_col, arrow_udf(multiply_batch, DOUBLE_ARRAY)("vector")
        ).drop("vector")

    def visit(self, blocks, func, width, n_totals):
        if not _matrix_fits_in_memory(self.spark, self.n_rows, width):
            return self._partitioned().visit(blocks, func, width, n_totals)
        # Append the totals as extra rows so they are aggregated together with the sums.
        broadcast = self._broadcast()
        n_rows = self.n_rows
        n_extra_rows = math.ceil(n_totals / width)

        def compute_terms(batch):
            for block in unpack_blocks(batch):
                positions, sums, totals = func(block, *broadcast.value)
                yield positions, sums
                yield to_sparse_terms(totals, width, first_row=n_rows)

        max_terms = (
            min(blocks.n_listed_keys, blocks.n_blocks * n_rows)
            + blocks.n_blocks * n_extra_rows
        )
        summed = sum_rows(
            _coalesce_to_cores(blocks.frame),
            compute_terms,
            n_rows + n_extra_rows,
            width,
            max_terms,
        )
        broadcast.destroy()
        return (
            BroadcastMatrix(self.spark, self.keys, summed[:n_rows]),
            summed[n_rows:].ravel()[:n_totals],
        )

    def piece_reader(self, batch_size):
        broadcast = self._broadcast()

        def read_batches():
            keys, rows = broadcast.value
            for start in range(0, len(keys), batch_size):
                yield keys[start : start + batch_size], rows[start : start + batch_size]

        return read_batches

    def _columns(self, start, width):
        return BroadcastMatrix(
            self.spark, self.keys, self.rows[:, start : start + width]
        )

    def _aligned(self, other: "BroadcastMatrix") -> np.ndarray:
        """Align the rows of ``other`` to this matrix's keys, filling missing rows with zeros."""
        if other.n_rows == self.n_rows:
            return other.rows
        rows = np.zeros((self.n_rows, other.width))
        rows[np.searchsorted(self.keys, other.keys)] = other.rows
        return rows

    def _broadcast(self):
        return self.spark.sparkContext.broadcast(
            (self.keys, np.ascontiguousarray(self.rows))
        )

    def _partitioned(self) -> "PartitionedMatrix":
        return PartitionedMatrix(self.frame(), self.n_rows, self.width)

    @staticmethod
    def _all_in_memory(matrices: Sequence[KeyedMatrix]) -> bool:
        return all(isinstance(matrix, BroadcastMatrix) for matrix in matrices)


class PartitionedMatrix(KeyedMatrix):
    """A matrix of any size, stored as a DataFrame of at most ``n_rows`` rows."""

    def __init__(self, rows: DataFrame, n_rows: int, width: int):
        super().__init__(rows.sparkSession, n_rows, width)
        self._rows = rows

    def frame(self):
        return self._rows

    def map(self, func, width, *others):
        mapped = self._applied(
            lambda *inputs: to_list_array(func(*inputs)), DOUBLE_ARRAY, others
        )
        if _matrix_fits_in_memory(self.spark, self.n_rows, width):
            return load_matrix(mapped, width, self.n_rows)
        return PartitionedMatrix(_checkpoint_state(mapped), self.n_rows, width)

    def view(self, func, width):
        input_width = self.width
        row_udf = arrow_udf(
            lambda keys, rows: to_list_array(
                func(keys.to_numpy(), as_matrix(rows, input_width))
            ),
            DOUBLE_ARRAY,
        )
        return PartitionedMatrix(
            self._rows.withColumn("row", row_udf("key", "row")), self.n_rows, width
        )

    def update(self, func, n_totals, other):
        def update_batch(*inputs: np.ndarray) -> pa.Array:
            """Return the updated rows, with the batch totals attached to the first row."""
            rows, totals = func(*inputs)
            totals_array = pa.concat_arrays(
                [to_list_array(totals.reshape(1, -1)), to_list_array(rows[1:, :0])]
            )
            return pa.StructArray.from_arrays(
                [to_list_array(rows), totals_array], ["row", "totals"]
            )

        updated = self._applied(
            update_batch, build_struct(row=DOUBLE_ARRAY, totals=DOUBLE_ARRAY), [other]
        ).select("key", "row.*")
        updated = _checkpoint_state(updated)
        matrix = PartitionedMatrix(updated.drop("totals"), self.n_rows, self.width)
        return matrix, sum_arrays(updated, "totals", n_totals)

    def total(self, func, size, *others):
        aligned, arrow_func = self._beside(others, func)
        return sum_batches(
            aligned, lambda batch: arrow_func(*batch.columns).ravel(), size
        )

    def multiply(self, records, output_col, finalize, segments=1, segment_size=0):
        width = segments * self.width
        finalize_udf = arrow_udf(
            lambda products: to_list_array(finalize(as_matrix(products, width))),
            DOUBLE_ARRAY,
        )
        with_products = self._with_products(records, segments, segment_size)
        return with_products.withColumn(output_col, finalize_udf("_product")).drop(
            "vector", "_product"
        )

    def visit(self, blocks, func, width, n_totals):
        input_width = self.width

        def process_block(block_row: pa.Table, rows: pa.Table) -> pa.Table:
            """Return a block's per-key sums, plus its totals in a row with a null key."""
            (block,), rows = unpack_blocks(block_row), rows.sort_by("key")
            keys = rows["key"].to_numpy()
            matrix = as_matrix(rows["row"].combine_chunks(), input_width)
            positions, sums, totals = func(block, keys, matrix)
            by_key = pa.table({"key": keys[positions], "row": to_list_array(sums)})
            return pa.concat_tables(
                [
                    by_key,
                    pa.table(
                        {
                            "key": pa.nulls(1, pa.int64()),
                            "row": to_list_array(totals[None]),
                        }
                    ),
                ]
            )

        # Send each block only the rows it references, once per key no matter how many records contain it.
        block_keys = blocks.numbered.select(
            col("block").alias("for_block"), explode("keys").alias("key")
        )
        rows_by_block = self._looked_up(block_keys).groupBy("for_block")
        with runtime.cached(
            blocks.numbered.groupBy("block")
            .cogroup(rows_by_block)
            .applyInArrow(process_block, MATRIX_ROW_SCHEMA)
        ) as partials:
            totals = sum_arrays(partials.filter(col("key").isNull()), "row", n_totals)
            rows = runtime.checkpoint(sum_by_key(partials.dropna(subset="key"), width))
        return PartitionedMatrix(rows, self.n_rows, width), totals

    def piece_reader(self, batch_size):
        folder = runtime.work_folder(self.spark, "matrix")
        width = self.width
        self._rows.write.parquet(folder)
        location = qualify_path(self.spark, folder)

        def read_batches():
            file_system, path = get_task_file_system(location)
            for batch in pyarrow.dataset.dataset(
                path, filesystem=file_system
            ).to_batches(batch_size=batch_size):
                if len(batch):
                    yield batch["key"].to_numpy(), as_matrix(batch["row"], width)

        return read_batches

    def _columns(self, start, width):
        rows = self._rows.withColumn("row", F.slice("row", start + 1, width))
        return PartitionedMatrix(rows, self.n_rows, width)

    def _applied(
        self,
        func: Callable[..., pa.Array],
        return_type: DataType,
        others: Sequence[KeyedMatrix],
    ) -> DataFrame:
        aligned, arrow_func = self._beside(others, func)
        return aligned.select(
            "key",
            arrow_udf(lambda *columns: arrow_func(*columns), return_type)(
                *aligned.columns
            ).alias("row"),
        )

    def _beside(
        self, others: Sequence[KeyedMatrix], func: RowFunction
    ) -> tuple[DataFrame, RowFunction]:
        """Return the matrices aligned by key, one column each, and ``func`` wrapped to accept those Arrow columns.

        Uses a union and group-by instead of a join. Spark estimates a join's size as the product of its inputs
        and keeps estimates across checkpoints, so after a dozen iterations size estimation would dominate runtime.
        """
        matrices = {f"row_{i}": matrix for i, matrix in enumerate((self, *others))}
        unioned = union_all(
            (matrix.frame().toDF("key", name) for name, matrix in matrices.items()),
            fill=True,
        )
        widths = [matrix.width for matrix in matrices.values()]
        first_exprs = (F.first(name, ignorenulls=True) for name in matrices)
        grouped = (
            unioned.groupBy("key")
            .agg(*map(coalesce, first_exprs, map(zeros, widths)))
            .toDF("key", *matrices)
        )
        ordered = grouped.sortWithinPartitions("key")
        return ordered, lambda keys, *rows: func(
            keys.to_numpy(), *map(as_matrix, rows, widths)
        )

    def _looked_up(self, keys: DataFrame) -> DataFrame:
        """Sort-merge join each ``key`` to its row. The matrix is too large to broadcast, whatever Spark estimates."""
        return lookup_join(keys, self._rows.hint("merge"), ["key"])

    def _with_products(
        self, records: DataFrame, segments: int, segment_size: int
    ) -> DataFrame:
        with_ids = runtime.checkpoint(
            records.withColumn("_record", monotonically_increasing_id())
        )
        segment = floor(col("key") / segment_size) if segment_size else lit(0)
        entries = arrays_zip(
            col("vector.indices").cast("array<bigint>"), "vector.weights"
        )
        sums = (
            self._looked_up(
                with_ids.select("_record", inline(entries).alias("key", "weight"))
            )
            .withColumn("segment", segment.cast("int"))
            .groupBy("_record", "segment")
            .agg(weighted_column_sums(self.width, "weight").alias("sum"))
            .groupBy("_record")
            .agg(
                map_from_entries(collect_list(struct("segment", "sum"))).alias("_sums")
            )
        )
        products = transform(
            sequence(lit(0), lit(segments - 1)),
            lambda segment_id: coalesce(
                try_element_at("_sums", segment_id), zeros(self.width)
            ),
        )
        joined = with_ids.join(sums.hint("merge"), "_record", "left")
        return joined.withColumn("_product", flatten(products)).drop("_record", "_sums")


class ShardedMatrix(KeyedMatrix):
    """A matrix of at most ``n_rows`` rows whose shards are updated on their executors and never shuffled.

    A pass sends each core one copy of the required columns and gets back one partial sum, regardless of the
    record count. Results that combine matrices are cached; all others are computed lazily from those.
    """

    def __init__(
        self,
        spark: SparkSession,
        rdd: RDD,
        n_rows: int,
        width: int,
        cached_rdd: RDD | None = None,
        n_updates: int = 0,
    ):
        super().__init__(spark, n_rows, width)
        self._parts = rdd
        self._cached = cached_rdd
        self._updates = n_updates

    @classmethod
    def of(cls, matrix: KeyedMatrix, n_shards: int) -> "ShardedMatrix":
        """Partition any matrix into ``n_shards`` shards."""
        if isinstance(matrix, cls) and matrix._parts.getNumPartitions() == n_shards:
            return matrix
        width = matrix.width

        def split_by_shard(batches):
            for batch in batches:
                keys = batch["key"].to_numpy()
                rows = as_matrix(batch["row"], width)
                yield from shards.cut(keys, rows, np.arange(len(keys)), n_shards)

        rdd = shards.sum_into_shards(
            _coalesce_to_cores(matrix.frame()).mapInArrow(
                split_by_shard, shards.PIECE_SCHEMA
            ),
            n_shards,
            width,
        )
        return cls(matrix.spark, rdd, matrix.n_rows, width)

    def frame(self):
        def deserialize(batches):
            for batch in batches:
                for keys, rows in zip(*batch.columns, strict=True):
                    keys = np.frombuffer(keys.as_buffer(), np.int64)
                    rows = np.frombuffer(rows.as_buffer())
                    yield pa.record_batch(
                        {"key": keys, "row": to_list_array(rows.reshape(len(keys), -1))}
                    )

        non_empty = self._parts.filter(lambda shard: len(shard.keys))
        serialized = non_empty.map(
            lambda shard: (shard.keys.tobytes(), shard.rows.tobytes())
        )
        return self.spark.createDataFrame(
            serialized, "keys binary, rows binary"
        ).mapInArrow(deserialize, MATRIX_ROW_SCHEMA)

    def for_state(self, width):
        return self

    def release(self):
        if self._cached is not None:
            self._cached.unpersist()

    def map(self, func, width, *others):
        mapped = self._combined(
            lambda keys, *rows: Shard(keys, func(keys, *rows)), others
        )
        return (
            self._successor(mapped, width)[0]
            if others
            else self._derived(mapped, self.n_rows, width)
        )

    def view(self, func, width):
        return self.map(func, width)

    def update(self, func, n_totals, other):
        result = self._successor(
            self._combined(partial(_update_shard, func, n_totals), [other]), self.width
        )
        self.release()
        other.release()
        return result

    def used_by(self, blocks):
        if 2 * blocks.n_listed_keys > self.n_rows:
            return self
        used_keys = blocks.keys

        def filter_shard(keys: np.ndarray, rows: np.ndarray) -> Shard:
            is_used = np.isin(keys, used_keys)
            return Shard(keys[is_used], rows[is_used])

        return self._derived(self._combined(filter_shard), len(used_keys), self.width)

    def total(self, func, size, *others):
        return self._combined(lambda *inputs: func(*inputs).ravel(), others).reduce(
            np.add
        )

    def multiply(self, records, output_col, finalize, segments=1, segment_size=0):
        if _matrix_fits_in_memory(self.spark, self.n_rows, self.width):
            return self._for_reading.multiply(
                records, output_col, finalize, segments, segment_size
            )
        load_local_copy = self._disk_copier(self._shared_keys())

        def multiply_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            get_cached_copy = cache(load_local_copy)
            for vectors in batches:
                yield to_list_array(
                    finalize(
                        _multiply_vectors(
                            vectors, *get_cached_copy(), segments, segment_size
                        )
                    )
                )

        return records.withColumn(
            output_col, arrow_udf(multiply_batches, DOUBLE_ARRAY)("vector")
        ).drop("vector")

    def visit(self, blocks, func, width, n_totals):
        n_shards = self._parts.getNumPartitions()
        sums_fit_in_memory = _matrix_fits_in_memory(self.spark, self.n_rows, width)

        def sum_partition(load_local_copy, batches):
            block_iter = (block for batch in batches for block in unpack_blocks(batch))
            if (block := next(block_iter, None)) is None:
                return
            keys, rows = load_local_copy()
            sums = shards.allocate_rows(len(keys), width, sums_fit_in_memory)
            totals = np.zeros(n_totals)
            is_changed = np.zeros(len(keys), bool)
            while block is not None:
                positions, block_sums, block_totals = func(block, keys, rows)
                sums[positions] += block_sums
                is_changed[positions] |= block_sums.any(axis=1)
                totals += block_totals
                block = next(block_iter, None)
            yield from shards.cut(
                keys, sums, np.flatnonzero(is_changed), n_shards, totals
            )

        with self._copies() as load_local_copy:
            partials = _coalesce_to_cores(blocks.frame).mapInArrow(
                partial(sum_partition, load_local_copy), shards.PIECE_SCHEMA
            )
            rdd = shards.sum_into_shards(partials, n_shards, width, n_totals).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
            runtime.mark_for_checkpoint(self.spark, rdd)
            totals = shards.sum_shard_totals(rdd)
        return ShardedMatrix(self.spark, rdd, self.n_rows, width, rdd), totals

    def piece_reader(self, batch_size):
        return self._for_reading.piece_reader(batch_size)

    def _columns(self, start, width):
        return self.map(lambda _, rows: rows[:, start : start + width], width)

    def _combined(
        self, func: Callable[..., object], others: Sequence[KeyedMatrix] = ()
    ) -> RDD:
        other_rdds = (
            self.of(other, self._parts.getNumPartitions())._parts for other in others
        )
        return shards.zip_shards(func, self._parts, *other_rdds)

    def _derived(self, rdd: RDD, n_rows: int, width: int) -> "ShardedMatrix":
        return ShardedMatrix(
            self.spark, rdd, n_rows, width, self._cached, self._updates
        )

    def _successor(self, rdd: RDD, width: int) -> tuple["ShardedMatrix", np.ndarray]:
        """Materialize and cache new shards, and return the resulting matrix and its totals."""
        n_updates = (self._updates + 1) % UPDATES_PER_CHECKPOINT
        rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if not n_updates:
            runtime.mark_for_checkpoint(self.spark, rdd)
        return ShardedMatrix(
            self.spark, rdd, self.n_rows, width, rdd, n_updates
        ), shards.sum_shard_totals(rdd)

    @cached_property
    def _for_reading(self) -> KeyedMatrix:
        if _matrix_fits_in_memory(self.spark, self.n_rows, self.width):
            return BroadcastMatrix(self.spark, *self._collected())
        return PartitionedMatrix(self.frame(), self.n_rows, self.width)

    def _collected(self) -> tuple[np.ndarray, np.ndarray]:
        local_shards = self._parts.collect()
        keys = np.sort(np.concatenate([shard.keys for shard in local_shards]))
        rows = np.empty((len(keys), self.width))
        shard_ids = keys % len(local_shards)
        while local_shards:
            rows[shard_ids == len(local_shards) - 1] = local_shards[-1].rows
            local_shards.pop()
        return keys, rows

    @contextmanager
    def _copies(self) -> Iterator[Callable[[], tuple[np.ndarray, np.ndarray]]]:
        """Yield a function that loads all keys and rows in a task, via broadcast or, if over budget, local disk."""
        if _matrix_fits_in_memory(self.spark, self.n_rows, self.width):
            broadcast = self.spark.sparkContext.broadcast(self._collected())
            yield lambda: broadcast.value
        else:
            broadcast = self._shared_keys()
            yield self._disk_copier(broadcast)
        broadcast.destroy()

    def _shared_keys(self) -> Broadcast:
        keys = np.concatenate(self._parts.map(lambda shard: shard.keys).collect())
        return self.spark.sparkContext.broadcast(np.sort(keys))

    def _disk_copier(
        self, keys: Broadcast
    ) -> Callable[[], tuple[np.ndarray, np.ndarray]]:
        return partial(
            _spill_to_disk, keys, self.piece_reader(ROWS_PER_CHUNK), self.width
        )


def _spill_to_disk(
    keys: Broadcast, pieces: PieceReader, width: int
) -> tuple[np.ndarray, np.ndarray]:
    rows = shards.allocate_rows(len(keys.value), width, in_memory=False)
    for batch_keys, batch_rows in pieces():
        rows[np.searchsorted(keys.value, batch_keys)] = batch_rows
    return keys.value, rows


def _coalesce_to_cores(df: DataFrame) -> DataFrame:
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
