"""Read tables from user-specified sources, and write output with invalid rows quarantined."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, when
from pyspark.sql.types import StructType

from genofeat import runtime, schemas
from genofeat.operators.relational import ROW_NUMBER_BITS
from genofeat.sources import files

FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {"header": "true", "inferSchema": "true"},
}


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read a data source specified on the command line.

    ``table:NAME`` is a catalog table and ``PATH.sql`` is a file containing a Spark SQL query.
    ``csv:PATH``, ``json:PATH`` and ``orc:PATH`` are files of that format; any other path is Parquet.
    """
    source_type, _, location = source.partition(":")
    if source_type == "table":
        return spark.table(location)
    if source_type in FORMAT_OPTIONS:
        return (
            spark.read.format(source_type)
            .options(**FORMAT_OPTIONS[source_type])
            .load(location)
        )
    if source.endswith(".sql"):
        return spark.sql(files.read_text(spark, source))
    return spark.read.parquet(source)


def map_columns(
    df: DataFrame, mapping: Mapping[str, str], schema: StructType, description: str
) -> DataFrame:
    """Populate the fields of ``schema`` from the source columns in ``mapping`` and validate the result.

    Unmapped fields must already exist in ``df``. One source column may map to several fields.
    """
    errors = [
        f"{field} is not a field" for field in mapping if field not in schema.names
    ]
    errors += [
        f"{column} is missing"
        for column in mapping.values()
        if column not in df.columns
    ]
    if errors:
        raise schemas.SchemaError(f"{description}: {'; '.join(errors)}")
    mapped_df = df.withColumns(
        {field: df[f"`{column}`"] for field, column in mapping.items()}
    )
    return schemas.validate_schema(mapped_df, schema, description)


def write_with_quarantine(
    df: DataFrame,
    is_valid: Column,
    folder: str,
    valid_table: str,
    quarantine_table: str,
) -> DataFrame:
    """Write valid and invalid rows to separate ``folder/table=NAME`` tables in one pass, and read both back."""
    spark = df.sparkSession
    # Allow more concurrent writers than tables; otherwise each task first sorts all its rows by table.
    with runtime.setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
        df.withColumn(
            "table", when(is_valid, valid_table).otherwise(quarantine_table)
        ).write.partitionBy("table").parquet(folder)
    for name in (valid_table, quarantine_table):
        files.make_folder(spark, f"{folder}/table={name}")
    return spark.read.schema(df.schema).parquet(
        f"{folder}/table={valid_table}", f"{folder}/table={quarantine_table}"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files from a folder or glob pattern as ``file_path``, ``written_at``, ``position`` and ``line``.

    Files ending in ``.gz`` are decompressed. Positions increase within a file but are not consecutive: each is
    the split's byte offset plus a row number, and every line takes at least one byte.
    """
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        col("_metadata.file_modification_time").alias("written_at"),
        (
            col("_metadata.file_block_start")
            + monotonically_increasing_id() % 2**ROW_NUMBER_BITS
        ).alias("position"),
        col("value").alias("line"),
    )
