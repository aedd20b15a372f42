"""Read and write encoded records as compressed Parquet or TFRecord shards, with one folder per run."""

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import DataType

from genofeat import schemas
from genofeat.sources import files, tfrecord
from genofeat.sources.versions import list_bucket_folders

FORMATS = ("parquet", "tfrecord")
PARQUET_MAGIC = b"PAR1"
SHARD_RULES = ("sample", "file")
HASHED_SHARDS = 100

# By default, Parquet first checks the row group size after 100 rows, which is gigabytes for whole genomes.
PARQUET_OPTIONS = {"parquet.page.size.row.check.min": "1"}


@dataclass(frozen=True)
class WriteResult:
    """A job's output folder and the rows written to it."""

    folder: str
    rows: DataFrame


@dataclass(frozen=True)
class RecordSink:
    """Output location and format for records. If ``shards`` is unset, one file is written per partition."""

    output: str
    format: str = "parquet"
    shards: int | None = None

    def __post_init__(self):
        if self.format not in FORMATS:
            raise ValueError(
                f"the format must be one of {', '.join(FORMATS)}, not {self.format}"
            )

    def write(self, df: DataFrame) -> WriteResult:
        """Write gzip-compressed shards to a new folder ``output/YYYYmmdd-HHMMSS``."""
        sharded_df = df.repartition(self.shards) if self.shards else df
        if self.format == "parquet":
            return write_run(sharded_df, self.output, compression="gzip")
        folder = files.new_run_folder(df.sparkSession, self.output)
        tfrecord.write_record_files(
            schemas.validate_schema(sharded_df, schemas.RECORDS_SCHEMA, "record files"),
            folder,
        )
        return WriteResult(folder, tfrecord.read_record_files(df.sparkSession, folder))


@dataclass(frozen=True)
class ReadOptions:
    """Field names and read options for a dataset of records.

    ``id_field`` is mapped to ``sample_name``. Every TFRecord message must contain it, as well as ``target``
    if set. ``features`` selects the bags to read from each message (all by default). If ``is_gzip`` is None,
    compression is detected per file. If no shard is stored, ``shard_by`` determines how it is derived:
    'sample' hashes the sample name, which is stable across resharding, and 'file' uses the number in the
    file name.
    """

    id_field: str = "sample_name"
    target: str | None = None
    features: tuple[str, ...] | None = None
    is_gzip: bool | None = None
    shard_by: str = "sample"

    def __post_init__(self):
        if self.shard_by not in SHARD_RULES:
            raise ValueError(
                f"shards go by {' or '.join(SHARD_RULES)}, not by {self.shard_by}"
            )


def write_run(
    df: DataFrame, output: str, compression: str | None = None
) -> WriteResult:
    """Write Parquet to a new folder ``output/YYYYmmdd-HHMMSS`` without overwriting earlier runs."""
    folder = files.new_run_folder(df.sparkSession, output)
    df.write.options(**PARQUET_OPTIONS).parquet(folder, compression=compression)
    return WriteResult(folder, df.sparkSession.read.schema(df.schema).parquet(folder))


def read_records(
    spark: SparkSession,
    path: str,
    field_types: Mapping[str, DataType] | None = None,
    reading: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Read records from a folder, glob pattern or upserted table, adding ``record_id`` and ``shard`` if missing.

    The format is detected from the first file's content, regardless of its name. Missing IDs are derived
    from the file path and row position. ``field_types`` specifies additional fields, such as custom labels.
    """
    required = {reading.id_field: schemas.TEXT} | (
        {reading.target: schemas.LONG} if reading.target else {}
    )
    extra_fields = {
        name: dtype
        for name, dtype in {**(field_types or {}), **required}.items()
        if name not in schemas.RECORDS_SCHEMA.names
    }
    table_folders = list_bucket_folders(spark, path)
    if table_folders or _is_parquet(spark, path):
        records = spark.read.parquet(*(table_folders or [path]))
        file_path = col("_metadata.file_path")
        position = col("_metadata.row_index")
    else:
        schema = schemas.build_struct(schemas.RECORDS_SCHEMA, **extra_fields)
        records = tfrecord.read_record_files(
            spark, path, schema, reading.features, list(required), reading.is_gzip
        )
        file_path = col("file_path")
        position = col("file_position")

    sample_name = col(f"`{reading.id_field}`").cast("string")
    shard = (
        _parse_shard_number(file_path)
        if reading.shard_by == "file"
        else pmod(xxhash64(sample_name), lit(HASHED_SHARDS))
    )
    derived_columns = {
        "record_id": xxhash64(file_path, position),
        "shard": shard.cast("int"),
    }
    derived_columns = {
        column: value
        for column, value in derived_columns.items()
        if column not in records.columns
    }
    enriched_df = records.withColumns(
        derived_columns | {"sample_name": sample_name}
    ).drop(*tfrecord.PLACE_IN_FILE.names)
    extra_fields.pop(reading.id_field, None)
    return schemas.validate_schema(
        enriched_df,
        schemas.build_struct(schemas.BAGS_SCHEMA, **extra_fields),
        "records",
    )


def _is_parquet(spark: SparkSession, path: str) -> bool:
    first_file = unquote(min(tfrecord.list_files(spark, path).inputFiles()))
    return (
        files.read_first_bytes(spark, first_file, len(PARQUET_MAGIC)) == PARQUET_MAGIC
    )


def _parse_shard_number(file_path: Column) -> Column:
    """The first number in a file's name, such as 7 in ``examples-00007-of-00010.gz``."""
    shard_number = regexp_extract(file_path, r"/[^/0-9]*([0-9]+)[^/]*$", 1).try_cast(
        "int"
    )
    return coalesce(
        shard_number,
        raise_error(concat(lit("no shard number in the name of "), file_path)),
    )
