"""Readers for the tables in a corpus directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from genofeat.sources import files

MIN_BYTES_PER_TASK = 2**20
MAX_BYTES_PER_TASK = 2**24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table as stored."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is small and has too few files to keep the cores busy."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * len(docs.inputFiles()) > parallelism:
        return docs
    n_bytes = files.get_size_bytes(spark, f"{data_dir}/documents.parquet")
    if not 2 * MIN_BYTES_PER_TASK <= n_bytes <= parallelism * MAX_BYTES_PER_TASK:
        return docs
    return docs.repartition(min(parallelism, n_bytes // MIN_BYTES_PER_TASK), "doc_id")
