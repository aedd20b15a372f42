"""Pack documents into training sequences using best-fit decreasing bin packing.

Documents are hash-partitioned into pools of a few megabytes. Each pool follows the length distribution
of the corpus, so packing pools independently is almost as efficient as packing the whole corpus at once.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from genofeat.llm import frames
from genofeat.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from genofeat.llm.batches import to_binary_column, numbers, iter_text_chunks
from genofeat.llm.best_fit import best_fit_decreasing
from genofeat.llm.tokenizing import ID_TYPE, Encoder
from genofeat.operators.relational import broadcast_if_small

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
SEQUENCES_PER_POOL = 2**32
MAX_TOKENS_PER_BATCH = 2**23

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    sequence_length: int = 4096,
    phase: Column | None = None,
    pool_bytes: int = 2**23,
) -> DataFrame:
    """Pack documents into sequences of at most ``sequence_length`` tokens, returning one row per document piece.

    Each document's full ``text`` is tokenized and terminated with ``end_id``. A document is split only if
    it is too long for one sequence, into full sequences plus a remainder. Output columns: ``doc_id``;
    ``start`` and ``length`` within the document; ``doc_tokens``; ``sequence_id``, increasing but not
    consecutive; ``offset`` within the sequence, without gaps; and ``ids`` as little-endian 32-bit integers.

    ``phase`` preserves an ordering such as a curriculum: sequences are ordered by its values, to the
    granularity of pools of ``pool_bytes`` of text. It should have no more distinct values than there are files.

    A null or empty text produces only ``end_id``. Every row is packed, including those with null or
    duplicate ids. Ties are broken by id and text, so the result is deterministic. Other columns are
    ignored, and empty input produces no pieces.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    encoder = frames.share(docs.sparkSession, Encoder(tokenizer))
    positioned, n_bytes = (
        _assign_random_positions(docs)
        if phase is None
        else _assign_positions_by_phase(docs, phase)
    )
    n_pools = math.ceil(n_bytes / pool_bytes)
    n_partitions = min(
        n_pools, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    pools = positioned.select(
        floor(col("point") / n_bytes * n_pools).alias("pool"), "doc_id", "text"
    )
    pools = pools.repartitionById(
        n_partitions, (col("pool") % n_partitions).cast("int")
    )
    pack_partition = partial(_pack_pools, encoder, end_id, sequence_length)
    return pools.sortWithinPartitions("pool", "doc_id", "text").mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    Token ids are padded to ``sequence_length`` unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        token_ids,
        sequence_length * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    token_ids = when(bit_count("n_tokens") == 1, token_ids).otherwise(padded)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        token_ids.alias("ids"),
    )


def _assign_random_positions(docs: DataFrame) -> tuple[DataFrame, int]:
    """Add ``point``, a hash-based position in the corpus's byte range, and return the rows and the range size."""
    rows = docs.select(frames.doc_id(), frames.text())
    n_bytes = rows.agg(_total_bytes()).first()[0] or 1
    return rows.withColumn("point", _hash_modulo(lit(n_bytes))), n_bytes


def _assign_positions_by_phase(docs: DataFrame, phase: Column) -> tuple[DataFrame, int]:
    """Assign positions like :func:`_assign_random_positions`, but within consecutive byte ranges, one per phase."""
    rows = docs.select(
        frames.doc_id(), frames.text(), struct(phase.alias("value")).alias("phase")
    )
    phases = rows.groupBy("phase").agg(_total_bytes().alias("n_bytes"))
    phases = broadcast_if_small(
        phases.withColumn("end", F.sum("n_bytes").over(Window.orderBy("phase")))
    )
    position = col("end") - 1 - _hash_modulo(col("n_bytes"))
    return (
        rows.join(phases, "phase").withColumn("point", position),
        phases.agg(F.max("end")).first()[0] or 1,
    )


def _total_bytes() -> Column:
    return F.sum(octet_length("text") + 1)


def _hash_modulo(modulus: Column) -> Column:
    return pmod(xxhash64("doc_id", "text"), modulus)


def _pack_pools(
    encoder: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pool_id, slices in groupby(_iter_pool_slices(batches), itemgetter(0)):
        base_sequence_id = pool_id * SEQUENCES_PER_POOL
        for doc_ids, token_ids, doc_tokens in _encode(
            (batch for _, batch in slices), encoder.value, end_id
        ):
            n_pieces = (doc_tokens + capacity - 1) // capacity
            doc_idx = np.arange(len(doc_tokens)).repeat(n_pieces)
            starts = capacity * concat_ranges(0, n_pieces)
            lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
            sequence_idx, offsets = best_fit_decreasing(lengths, capacity)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_idx],
                    "sequence_id": base_sequence_id + sequence_idx,
                    "offset": offsets,
                    "ids": to_binary_column(token_ids, lengths_to_offsets(lengths)),
                }
            )
            base_sequence_id += int(sequence_idx.max()) + 1


def _iter_pool_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        pool_ids = numbers(batch["pool"])
        for start, end in pairwise(run_offsets(pool_ids)):
            yield int(pool_ids[start]), batch.slice(start, end - start)


def _encode(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[EncodedBatch]:
    """Yield a pool's document ids, token ids and per-document token counts, in one batch unless it is oversized."""

    def flush(buffer: list[EncodedBatch]) -> EncodedBatch:
        doc_ids, token_ids, doc_tokens = zip(*buffer, strict=True)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(doc_tokens),
        )

    buffer: list[EncodedBatch] = []
    for batch, texts in iter_text_chunks(batches):
        buffer.append((batch["doc_id"], *encoder.encode(texts, end_id)))
        if sum(len(token_ids) for _, token_ids, _ in buffer) >= MAX_TOKENS_PER_BATCH:
            yield flush(buffer)
    if buffer:
        yield flush(buffer)
