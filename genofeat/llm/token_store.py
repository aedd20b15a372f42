"""Random-access storage for a corpus as one stream of token ids in ascending ``doc_id`` order.

A store is a directory. ``data/`` holds one binary file per task: a :data:`MAGIC` header, then segments
of complete documents. A segment is a table of :data:`DOCUMENT_ENTRY` records followed by the token ids
as directly addressable codes. ``index/`` is a Parquet table with one row per segment. It is written last
and references only files from successful tasks, so readers never see output from failed attempts.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence

from genofeat.llm import direct_codes, frames
from genofeat.llm.arrays import lengths_to_offsets
from genofeat.llm.batches import to_binary_column, numbers, iter_text_chunks
from genofeat.llm.tokenizing import ID_TYPE, Encoder
from genofeat.sources import files

MAGIC = b"TOKDAC01"
DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")])
SEGMENT_FIELDS = (
    "part long, file string, offset long, n_docs long, n_tokens long, start long"
)
LOOKUP_BUCKET_TOKENS = 2**20
SEGMENTS_PER_TASK = 64


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    segment_tokens: int = 2**20,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write a new store at ``path``.

    Null or empty text produces only ``end_id``. Every row is stored: null ids sort first, and rows
    with the same id are ordered by text. Other columns are ignored. Empty input produces an empty
    store. A segment is flushed soon after reaching ``segment_tokens`` tokens, always at a document boundary.
    """
    spark = docs.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    files.make_folder(spark, f"{path}/data")
    encoder = frames.share(spark, Encoder(tokenizer_path))
    write = partial(
        _write_partition,
        files.qualify_path(spark, f"{path}/data"),
        encoder,
        end_id,
        segment_tokens,
    )

    partitioned = docs.select(frames.doc_id(), frames.text()).repartitionByRange(
        "doc_id"
    )
    segments = frames.checkpoint_and_free_shuffles(
        partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            write, SEGMENT_FIELDS
        )
    )

    # The unpartitioned window sees only one row per task, regardless of the number of documents.
    partitions = segments.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partitions = partitions.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - col("total")).alias("before"),
    )
    index = segments.join(partitions, "part").withColumn(
        "start", col("before") + col("start")
    )
    index.drop("part", "before").write.parquet(f"{path}/index")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    index = spark.read.parquet(f"{path}/index")
    n_segments = index.count()
    n_tasks = max(
        min(n_segments, spark.sparkContext.defaultParallelism),
        n_segments // SEGMENTS_PER_TASK,
        1,
    )
    read = partial(_read_segments, files.qualify_path(spark, f"{path}/data"))
    return index.repartition(n_tasks).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Return ``position`` and ``token_id`` for each row with an in-range position, reading a few bytes per token."""
    spark = positions.sparkSession
    last_position = col("start") + col("n_tokens") - 1
    buckets = sequence(
        floor(col("start") / LOOKUP_BUCKET_TOKENS),
        floor(last_position / LOOKUP_BUCKET_TOKENS),
    )
    index = spark.read.parquet(f"{path}/index").withColumn("bucket", explode(buckets))
    requests = positions.select(
        "position", floor(col("position") / LOOKUP_BUCKET_TOKENS).alias("bucket")
    )
    matched = requests.join(index, "bucket").filter(
        col("position").between(col("start"), last_position)
    )
    read = partial(_read_tokens, files.qualify_path(spark, f"{path}/data"))
    return matched.sortWithinPartitions("position").mapInArrow(
        read, "position long, token_id long"
    )


def _write_partition(
    data_dir: str,
    encoder: Broadcast,
    end_id: int,
    segment_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segments = _encode_segments(batches, encoder.value, end_id, segment_tokens)
    if (first_segment := next(segments, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.dac"
    file_system, file_path = files.get_task_file_system(f"{data_dir}/{file_name}")
    index_rows, start = [], 0
    with file_system.open_output_stream(file_path) as stream:
        stream.write(MAGIC)
        for entries, ids in chain([first_segment], segments):
            location = {
                "part": partition_id,
                "file": file_name,
                "offset": stream.tell(),
            }
            index_rows.append(
                location
                | {"n_docs": len(entries), "n_tokens": len(ids), "start": start}
            )
            stream.write(entries.tobytes())
            stream.write(direct_codes.encode(ids))
            start += len(ids)
    yield pa.RecordBatch.from_pylist(index_rows)


def _encode_segments(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    segment_tokens: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    entries, ids = [], []
    for batch, texts in iter_text_chunks(batches, min(segment_tokens, 2**20)):
        new_ids, n_tokens = encoder.encode(texts, end_id)
        fields = [
            numbers(batch["doc_id"].fill_null(0)),
            numbers(batch["doc_id"].is_null()),
            n_tokens,
        ]
        entries.append(np.rec.fromarrays(fields, DOCUMENT_ENTRY))
        ids.append(new_ids)
        if sum(map(len, ids)) >= segment_tokens:
            yield np.concatenate(entries), np.concatenate(ids)
            entries, ids = [], []
    if entries:
        yield np.concatenate(entries), np.concatenate(ids)


def _read_segments(
    data_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_file(data_dir, segment["file"]) as file:
            entry_bytes = file.read_at(
                segment["n_docs"] * DOCUMENT_ENTRY.itemsize, segment["offset"]
            )
            ids = (
                _open_segment_codes(file, segment).decode().astype(ID_TYPE, copy=False)
            )
        entries = np.frombuffer(entry_bytes, DOCUMENT_ENTRY)
        offsets = lengths_to_offsets(entries["n_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"].copy(), mask=entries["id_is_null"].copy()
                ),
                "start": segment["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_column(ids, offsets),
            }
        )


def _read_tokens(
    data_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, (*requests,) in groupby(batch.to_pylist(), itemgetter("start")):
            positions = [request["position"] for request in requests]
            with _open_file(data_dir, requests[0]["file"]) as file:
                codes = _open_segment_codes(file, requests[0])
                yield pa.record_batch(
                    {
                        "position": positions,
                        "token_id": [codes[pos - start] for pos in positions],
                    }
                )


def _open_file(data_dir: str, file_name: str) -> pa.NativeFile:
    file_system, file_path = files.get_task_file_system(f"{data_dir}/{file_name}")
    file = file_system.open_input_file(file_path)
    if file.read_at(len(MAGIC), 0) != MAGIC:
        file.close()
        raise ValueError(f"{file_path} is not a token file")
    return file


def _open_segment_codes(
    file: pa.NativeFile, segment: dict
) -> direct_codes.DirectAccessCodes:
    codes_offset = segment["offset"] + segment["n_docs"] * DOCUMENT_ENTRY.itemsize
    return direct_codes.DirectAccessCodes(
        lambda offset, n_bytes: file.read_at(n_bytes, codes_offset + offset)
    )
