"""Exact substring deduplication of a corpus using suffix arrays (after Lee et al., 2022).

No global suffix array is built. Texts are split into chunks, keyed so that all occurrences of a window
share a key. The chunks of each key get their own suffix array, in which equal windows are adjacent.
Hashes are used only for routing: every removed span has been verified byte by byte.

Keys are counted before any text is shuffled, so chunks whose key occurs once are never shuffled.
Identical chunks are deduplicated before a suffix array is built. A key with many distinct chunks is
re-chunked with longer anchors. A key too large for one task is salted across several tasks, and their
chunks are compared with each other in a later round.
"""

import math
from collections.abc import Generator, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from genofeat.llm import frames
from genofeat.llm.anchors import Anchoring
from genofeat.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_row_blocks,
    row_sums,
    run_offsets,
)
from genofeat.llm.batches import (
    Texts,
    to_binary_column,
    to_list_column,
    numbers,
    substrings,
    iter_text_chunks,
    rebatch_by_key,
)
from genofeat.llm.suffix_array import build_suffix_arrays
from genofeat.operators.relational import lookup_join, union_all

CHUNK_LOCATION_FIELDS = (
    f"doc {frames.DOC_KEY_TYPE}, start long, length long, key long, recurs boolean"
)
# is_known marks a chunk whose occurrences have all been reported; it is retained only for comparison with others.
CHUNK_FIELDS = f"{CHUNK_LOCATION_FIELDS}, is_known boolean, text binary"
ROUTED_CHUNK_FIELDS = f"{CHUNK_FIELDS}, group long, is_split boolean"
CHUNK_COLUMNS = ["doc", "start", "length", "key", "recurs", "is_known", "text"]
SPANS_TYPE = "array<struct<start: long, length: long>>"

WINDOW_TO_INITIAL_ANCHOR_RATIO = 5
CHUNKS_PER_SUFFIX_ARRAY = 16
SORT_BATCH_BYTES = 2**19
MAX_ROUNDS = 16


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    whole_characters: bool = False,
    pieces_per_task: int = 2**13,
) -> DataFrame:
    """Return ``docs`` with the duplicate ``spans`` of ``text`` and the remaining bytes as ``kept``.

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs elsewhere, in
    the same document or another. All occurrences are removed, including overlapping ones. ``spans`` holds
    the maximal removed ranges as ``start`` and ``length`` in bytes; with ``whole_characters`` they are widened
    so that ``kept`` is valid UTF-8. ``pieces_per_task`` limits how many chunks of one key a task receives, and
    does not affect the result.

    Null text is treated as empty. Every row is a separate document regardless of its id, so duplicate rows
    count as duplicate text. Other columns pass through unless they share a name with an output column.
    Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    duplicate_spans = _find_duplicate_spans(
        docs.select(frames.document_key(), frames.text()), min_bytes, pieces_per_task
    )
    df = frames.nest_input_columns(docs, frames.document_key()).join(
        duplicate_spans.hint("merge"), "doc", "left"
    )

    @arrow_udf(f"spans {SPANS_TYPE}, kept binary")
    def remove_spans_udf(text_column: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_spans(text_column, spans, whole_characters)

    # Send only texts with duplicate spans to Python. asNondeterministic stops later filters from re-evaluating the UDF.
    text = coalesce(col("row.text").cast("binary"), lit(b""))
    df = df.withColumn(
        "cut",
        remove_spans_udf.asNondeterministic()(
            when(col("spans").isNotNull(), text), "spans"
        ),
    )
    remaining_text = when(col("spans").isNull(), text).otherwise(col("cut.kept"))
    return frames.restore_input_columns(
        df.withColumns({"spans": col("cut.spans"), "kept": remaining_text}),
        "spans",
        "kept",
    )


def _find_duplicate_spans(
    texts: DataFrame, window_size: int, pieces_per_task: int
) -> DataFrame:
    """Return each ``doc`` that has duplicates with its ``spans``, which may overlap."""
    anchoring = Anchoring(
        window_size, math.ceil(window_size / WINDOW_TO_INITIAL_ANCHOR_RATIO)
    )
    with frames.Scratch(texts.sparkSession) as scratch:
        locations = scratch.table(
            texts.mapInArrow(partial(_locate_chunks, anchoring), CHUNK_LOCATION_FIELDS)
        )
        candidates = _route_chunks(locations, pieces_per_task)
        candidates = scratch.table(
            _collect_per_document(
                candidates, struct(*candidates.drop("doc").columns), "wanted"
            )
        )
        scratch.drop(locations)
        routed = (
            _keep_at_most_two_copies(texts)
            .join(candidates.hint("merge"), "doc")
            .mapInArrow(_extract_chunks, ROUTED_CHUNK_FIELDS)
        )

        spans = []
        for rounds_left in reversed(range(MAX_ROUNDS)):
            grouped = routed.repartition("group").sortWithinPartitions("group")
            results = scratch.table(
                grouped.mapInArrow(partial(_search_chunks, anchoring), CHUNK_FIELDS)
            )
            spans.append(results.filter("text is null"))
            pending = results.filter("text is not null")
            if not pending.count():
                break
            anchoring, routed = anchoring.finer, _route_chunks(
                pending, pieces_per_task if rounds_left > 1 else math.inf
            )
        return frames.checkpoint_and_free_shuffles(
            _collect_per_document(union_all(spans), struct("start", "length"), "spans")
        )


def _keep_at_most_two_copies(texts: DataFrame) -> DataFrame:
    """Keep at most two rows per ``doc``: identical rows share a result, and two suffice to detect duplication."""
    copy_number = row_number().over(Window.partitionBy("doc").orderBy("doc"))
    return texts.withColumn("copy", copy_number).filter("copy <= 2").drop("copy")


def _collect_per_document(df: DataFrame, item: Column, output_col: str) -> DataFrame:
    """Collect the distinct items of each document. The array size is bounded by the document's byte length."""
    return df.groupBy("doc").agg(collect_set(item).alias(output_col))


def _route_chunks(chunks: DataFrame, pieces_per_task: float) -> DataFrame:
    """Keep chunks that may contain duplicates and assign each a ``group``, salting hot keys (``is_split``)."""
    counts = (
        chunks.groupBy("key")
        .agg(F.sum(1 + col("recurs").cast("int")).alias("count"))
        .filter("count > 1")
    )
    counts = counts.select(
        "key", greatest(ceil(col("count") / pieces_per_task), lit(1)).alias("n_groups")
    )
    salted_key = col("key").bitwiseXOR(pmod(xxhash64("doc", "start"), "n_groups"))
    routed = lookup_join(chunks, counts, ["key"])
    return routed.select(
        *chunks.columns,
        salted_key.alias("group"),
        (col("n_groups") > 1).alias("is_split"),
    )


def _locate_chunks(
    anchoring: Anchoring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_chunks(batches):
        chunks = anchoring.cut(texts)._asdict()
        yield pa.record_batch({"doc": batch["doc"].take(chunks.pop("text")), **chunks})


def _extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_chunks(batches):
        candidates = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        row_idx = offsets_to_row_indices(
            lengths_to_offsets(numbers(batch["wanted"].value_lengths()))
        )
        text = substrings(
            texts.data,
            texts.offsets[row_idx] + numbers(candidates["start"]),
            numbers(candidates["length"]),
        )
        chunks = _with_columns(
            candidates,
            doc=batch["doc"].take(row_idx),
            is_known=np.zeros(len(row_idx), bool),
            text=text,
        )
        yield chunks.select([*CHUNK_COLUMNS, "group", "is_split"])


def _search_chunks(
    anchoring: Anchoring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans as rows with null text, plus the finer chunks of split keys for the next round."""
    for batch in rebatch_by_key(batches, "group", 2**22):
        is_split = numbers(batch["is_split"])
        chunks = batch.select(CHUNK_COLUMNS)
        if is_split.any():
            distinct = yield from _deduplicate_chunks(chunks.filter(is_split))
            distinct = yield from _deduplicate_chunks(
                _rechunk(distinct, anchoring.finer)
            )
            yield distinct
        if not is_split.all():
            yield from _search_unsplit_keys(chunks.filter(~is_split), anchoring)


def _search_unsplit_keys(
    chunks: pa.RecordBatch, anchoring: Anchoring
) -> Iterator[pa.RecordBatch]:
    ready_batches, chunks_per_key = [], []
    while len(chunks):
        chunks = (yield from _deduplicate_chunks(chunks)).sort_by("key")
        key_offsets = run_offsets(numbers(chunks["key"]))
        sizes = np.diff(key_offsets)
        has_unreported = row_sums(~numbers(chunks["is_known"]), key_offsets) > 0
        needs_search = has_unreported & (
            sizes + row_sums(numbers(chunks["recurs"]), key_offsets) > 1
        )
        is_oversized = (sizes > CHUNKS_PER_SUFFIX_ARRAY) & (not anchoring.is_finest)
        ready_batches.append(
            chunks.filter((needs_search & ~is_oversized).repeat(sizes))
        )
        chunks_per_key.append(sizes[needs_search & ~is_oversized])
        anchoring = anchoring.finer
        chunks = _rechunk(
            chunks.filter((needs_search & is_oversized).repeat(sizes)), anchoring
        )

    # Batch keys of similar byte length so that their suffix arrays finish in a similar number of steps.
    chunks = pa.concat_batches(ready_batches)
    sizes = np.concatenate(chunks_per_key)
    n_bytes = row_sums(numbers(chunks["length"]), lengths_to_offsets(sizes))
    key_starts = lengths_to_offsets(sizes)[:-1]
    order = np.argsort(n_bytes)
    for start, end in iter_row_blocks(
        lengths_to_offsets(n_bytes[order]), SORT_BATCH_BYTES
    ):
        key_idx = order[start:end]
        yield _find_duplicate_windows(
            chunks.take(concat_ranges(key_starts[key_idx], sizes[key_idx])),
            sizes[key_idx],
            anchoring.window,
        )


def _find_duplicate_windows(
    chunks: pa.RecordBatch, chunks_per_key: np.ndarray, window_size: int
) -> pa.RecordBatch:
    """Return the spans of windows that equal an adjacent window in their key's suffix array."""
    texts = Texts.of(chunks["text"])
    suffixes = build_suffix_arrays(
        Texts(texts.data, texts.offsets[lengths_to_offsets(chunks_per_key)])
    )
    is_window_start = np.zeros(len(texts.data), bool)
    is_window_start[
        concat_ranges(texts.offsets[:-1], texts.lengths - window_size + 1)
    ] = True
    suffixes = suffixes[is_window_start[suffixes]]

    windows = sliding_window_view(texts.data, window_size).view(f"V{window_size}")[:, 0]
    is_duplicate = np.zeros(len(texts.data), bool)
    for start in range(0, len(suffixes), 2**12):
        neighbours = suffixes[start : start + 2**12 + 1]
        contents = windows[neighbours]
        matches = np.flatnonzero(contents[1:] == contents[:-1])
        is_duplicate[neighbours[matches]] = is_duplicate[neighbours[matches + 1]] = True

    duplicate_positions = np.flatnonzero(is_duplicate)
    chunk_idx = offsets_to_row_indices(
        np.searchsorted(duplicate_positions, texts.offsets)
    )
    run_bounds = run_offsets(
        duplicate_positions + chunk_idx - np.arange(len(duplicate_positions))
    )
    chunk_idx = chunk_idx[run_bounds[:-1]]
    run_starts = duplicate_positions[run_bounds[:-1]]
    spans = _to_spans(chunks).take(chunk_idx)
    starts = numbers(spans["start"]) + run_starts - texts.offsets[chunk_idx]
    return _with_columns(
        spans, start=starts, length=np.diff(run_bounds) + window_size - 1
    ).filter(~numbers(spans["is_known"]))


def _deduplicate_chunks(
    chunks: pa.RecordBatch,
) -> Generator[pa.RecordBatch, None, pa.RecordBatch]:
    """Yield the spans of duplicate chunks not yet reported, and return one row per distinct chunk."""
    text_ids = numbers(chunks["text"].dictionary_encode().indices)
    is_known = numbers(chunks["is_known"])
    _, first_idx, counts = np.unique(text_ids, return_index=True, return_counts=True)
    yield _to_spans(chunks).filter((counts[text_ids] > 1) & ~is_known)
    return _with_columns(
        chunks.take(first_idx), is_known=(counts > 1) | is_known[first_idx]
    )


def _rechunk(chunks: pa.RecordBatch, anchoring: Anchoring) -> pa.RecordBatch:
    texts = Texts.of(chunks["text"])
    subchunks = anchoring.cut(texts)
    text = substrings(
        texts.data, texts.offsets[subchunks.text] + subchunks.start, subchunks.length
    )
    parents = _to_spans(chunks).take(subchunks.text)
    starts = numbers(parents["start"]) + subchunks.start
    return _with_columns(
        parents,
        start=starts,
        length=subchunks.length,
        key=subchunks.key,
        recurs=subchunks.recurs,
        text=text,
    )


def _to_spans(chunks: pa.RecordBatch) -> pa.RecordBatch:
    return _with_columns(chunks, text=pa.nulls(len(chunks), pa.binary()))


def _with_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(batch.column_names, batch.columns, strict=True)) | columns
    )


def _remove_spans(
    text_column: pa.Array, spans: pa.Array, whole_characters: bool
) -> pa.Array:
    """Merge each text's overlapping or adjacent spans, and return them with the remaining bytes."""
    results = []
    for batch, texts in iter_text_chunks(
        [pa.record_batch({"text": text_column, "spans": spans})]
    ):
        row_idx = offsets_to_row_indices(
            lengths_to_offsets(numbers(batch["spans"].value_lengths().fill_null(0)))
        )
        starts, lengths = map(numbers, batch["spans"].flatten().flatten())
        starts, ends = (
            texts.offsets[row_idx] + starts,
            texts.offsets[row_idx] + starts + lengths,
        )
        if whole_characters:
            is_continuation_byte = np.append(texts.data >> 6 == 0b10, False)
            is_continuation_byte[texts.offsets] = False
            for _ in range(3):
                starts = starts - is_continuation_byte[starts]
                ends = ends + is_continuation_byte[ends]

        order = np.argsort(starts)
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        row_idx = row_idx[order]
        is_boundary = np.ones(len(order) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row_idx[1:] != row_idx[:-1])
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        row_idx = row_idx[is_boundary[:-1]]

        offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))
        merged_spans = pa.StructArray.from_arrays(
            [starts - texts.offsets[row_idx], ends - starts], ["start", "length"]
        )
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
        )
        remaining = texts.data[
            (np.arange(len(run_lengths)) % 2 == 0).repeat(run_lengths)
        ]
        remaining = to_binary_column(
            remaining, texts.offsets - lengths_to_offsets(ends - starts)[offsets]
        )
        results.append(
            pa.StructArray.from_arrays(
                [to_list_column(merged_spans, offsets), remaining], ["spans", "kept"]
            )
        )
    return pa.concat_arrays(results)
