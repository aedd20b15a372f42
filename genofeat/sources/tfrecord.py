"""Read and write sharded TFRecord files of Example messages.

Each task streams its own files, so a shard need not fit in memory. A record is framed as its
length, the length's checksum, the message and the message's checksum.
"""

import gzip
import struct
import uuid
import zlib
from collections.abc import Callable, Collection, Iterator
from contextlib import nullcontext
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from genofeat import runtime, schemas
from genofeat.functions.words import FEATURE_PREFIX
from genofeat.sources import files
from genofeat.sources.crc32c import masked_checksums
from genofeat.sources.example_messages import parse, serialise
from genofeat.sources.files import get_task_file_system

PLACE_IN_FILE = schemas.build_struct(
    message_bytes=schemas.LONG, file_path=schemas.TEXT, file_position=schemas.LONG
)

LENGTH_BYTES, CHECKSUM_BYTES = 8, 4
HEADER_BYTES = LENGTH_BYTES + CHECKSUM_BYTES
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_LEVEL = 4
BATCH_BYTES = 16 * 2**20

Parser = Callable[[list[bytes]], dict[str, pa.Array]]


class DamagedRecordFile(OSError):
    """Raised when a TFRecord file is truncated, fails a checksum or is missing a required field."""


def write_record_files(
    records: DataFrame,
    folder: str,
    compress: bool = True,
    bag_prefix: str = FEATURE_PREFIX,
) -> None:
    """Write each partition as ``folder/examples-NNNNN-of-NNNNN.tfrecord.gz``.

    Messages contain all string and numeric columns except storage metadata, plus
    the bags whose names start with ``bag_prefix``.

    Tasks write to uniquely named staging files. Once all tasks succeed, only the files from attempts
    that Spark accepted are committed, so retries and speculative execution produce no duplicates.
    """
    records = schemas.validate_schema(
        records, schemas.build_struct(features=schemas.FEATURES_TYPE), "record files"
    )
    spark = records.sparkSession
    payload_df = _select_message_columns(records)
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    staging = files.OwnedFolder(spark, folder, "_drafts")
    try:
        write_partition = partial(
            _write_draft, files.qualify_path(spark, staging.path), compress, bag_prefix
        )
        staged_files = sorted(
            payload_df.mapInArrow(write_partition, "task long, name string").collect()
        )
        suffix = f"-of-{len(staged_files):05d}.tfrecord{'.gz' if compress else ''}"
        renames = [
            partial(
                files.rename,
                spark,
                f"{staging.path}/{staged_file.name}",
                f"{folder}/examples-{shard:05d}{suffix}",
            )
            for shard, staged_file in enumerate(staged_files)
        ]
        runtime.run_concurrently(spark, renames)
        if not staged_files:
            # Write an empty shard so readers can distinguish an empty dataset from a path with no files.
            files.write_text(spark, f"{folder}/examples-00000-of-00001.tfrecord", "")
        files.write_text(spark, f"{folder}/_SUCCESS", "")
    finally:
        staging.remove()


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` of each non-hidden file in a folder or glob pattern. Raise if there are none."""
    paths_df = spark.read.format("binaryFile").load(path).select("path")
    if not paths_df.inputFiles():
        raise FileNotFoundError(f"no file matches {path}")
    return paths_df


def read_record_files(
    spark: SparkSession,
    path: str,
    schema: StructType = schemas.RECORDS_SCHEMA,
    features: Collection[str] | None = None,
    required: Collection[str] = (),
    is_gzip: bool | None = None,
) -> DataFrame:
    """Read the files at ``path`` as TFRecords regardless of name, adding each record's size, file and position.

    If ``is_gzip`` is None, compression is detected from each file's header. For the other options,
    see :func:`genofeat.sources.example_messages.parse`.
    """
    parser = partial(
        parse,
        schema=schema,
        features=features and frozenset(features),
        required=required,
    )
    output_schema = schemas.build_struct(schema, PLACE_IN_FILE)
    return list_files(spark, path).mapInArrow(
        partial(_read_files, parser, output_schema.names, is_gzip), output_schema
    )


def _select_message_columns(records: DataFrame) -> DataFrame:
    scalar_types = (
        schemas.TEXT,
        schemas.FLOAT,
        schemas.DOUBLE,
        *schemas.INTEGERS_BY_WIDTH,
    )
    fields = records.drop(*schemas.STORAGE_SCHEMA.names, *PLACE_IN_FILE.names).schema
    return records.select(
        *(field.name for field in fields if field.dataType in scalar_types), "features"
    )


def _write_draft(
    staging_uri: str, compress: bool, bag_prefix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = get_task_file_system(staging_uri)
    file_name = uuid.uuid4().hex
    with (
        file_system.open_output_stream(
            f"{folder}/{file_name}", compression=None
        ) as raw,
        (
            gzip.GzipFile("", "wb", GZIP_LEVEL, raw, mtime=0)
            if compress
            else nullcontext(raw)
        ) as stream,
    ):
        for batch in batches:
            stream.write(_frame_messages(serialise(batch, bag_prefix)))
    yield pa.record_batch(
        {"task": [TaskContext.get().partitionId()], "name": [file_name]}
    )


def _frame_messages(messages: list[bytes]) -> bytes:
    length_crcs, message_crcs = _compute_frame_checksums(messages)
    return b"".join(
        struct.pack("<QI", len(message), length_crc)
        + message
        + struct.pack("<I", message_crc)
        for message, length_crc, message_crc in zip(
            messages, length_crcs, message_crcs, strict=True
        )
    )


def _compute_frame_checksums(messages: list[bytes]) -> tuple[list[int], list[int]]:
    checksums = masked_checksums(
        [struct.pack("<Q", len(message)) for message in messages] + messages
    ).tolist()
    return checksums[: len(messages)], checksums[len(messages) :]


def _read_files(
    parser: Parser,
    column_names: list[str],
    is_gzip: bool | None,
    path_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for path_batch in path_batches:
        for uri in path_batch["path"].to_pylist():
            try:
                yield from (
                    batch.select(column_names)
                    for batch in _read_file(parser, is_gzip, uri)
                )
            except (
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
                struct.error,
                ValueError,
                IndexError,
            ) as error:
                raise DamagedRecordFile(f"{uri}: {error}") from error


def _read_file(
    parser: Parser, is_gzip: bool | None, uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = get_task_file_system(uri)
    if is_gzip is None:
        with file_system.open_input_file(path) as input_file:
            is_gzip = _is_gzip(input_file.read(HEADER_BYTES))
    with (
        file_system.open_input_stream(path, compression=None, buffer_size=2**20) as raw,
        (
            gzip.GzipFile(fileobj=raw, mode="rb") if is_gzip else nullcontext(raw)
        ) as stream,
    ):
        position = 0
        while messages := _read_messages(stream):
            columns = parser(messages) | {
                "message_bytes": pa.array(map(len, messages), pa.int64()),
                "file_path": pa.repeat(uri, len(messages)),
                "file_position": np.arange(position, position + len(messages)),
            }
            yield pa.record_batch(columns)
            position += len(messages)


def _is_gzip(start: bytes) -> bool:
    """Detect gzip compression from a file's first bytes.

    An uncompressed file can start with the gzip magic bytes by chance, but then has a valid length checksum.
    """
    length_crc = struct.pack("<I", masked_checksums([start[:LENGTH_BYTES]])[0])
    return start.startswith(GZIP_MAGIC) and start[LENGTH_BYTES:] != length_crc


def _read_messages(stream: BinaryIO) -> list[bytes]:
    """Read the next batch of messages and verify their checksums. Return an empty list at EOF."""
    messages = []
    length_crcs = []
    message_crcs = []
    n_bytes = 0
    while n_bytes < BATCH_BYTES and (first_byte := stream.read(1)):
        length, length_crc = struct.unpack(
            "<QI", first_byte + _read_exactly(stream, HEADER_BYTES - 1)
        )
        messages.append(_read_exactly(stream, length))
        length_crcs.append(length_crc)
        message_crcs.extend(struct.unpack("<I", _read_exactly(stream, CHECKSUM_BYTES)))
        n_bytes += HEADER_BYTES + length
    if (length_crcs, message_crcs) != _compute_frame_checksums(messages):
        raise ValueError("wrong checksum")
    return messages


def _read_exactly(stream: BinaryIO, n_bytes: int) -> bytes:
    """Read exactly ``n_bytes``, in chunks so that a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while n_bytes:
        chunks.append(stream.read(min(n_bytes, BATCH_BYTES)))
        if not chunks[-1]:
            raise EOFError("a record is cut off")
        n_bytes -= len(chunks[-1])
    return b"".join(chunks)
