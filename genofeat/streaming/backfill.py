"""Backfill a streaming job from a table of historical data."""

import math

from pyspark.sql import DataFrame

from genofeat import runtime, schemas
from genofeat.streaming.job import FILES_PER_BATCH, StreamJob

MIN_ROWS_PER_TASK = 50_000


def backfill(job: StreamJob, history_path: str, min_batches: int = 3) -> DataFrame:
    """Stream the whole Parquet table at ``history_path`` into ``job`` in micro-batches, and return the result.

    Files are read in place. A file cannot span micro-batches, so a table with fewer than ``min_batches``
    files is first copied into smaller ones. The job stops after one batch and restarts from its
    checkpoint, to verify early that a long backfill can resume after an interruption.
    """
    history_df = schemas.validate_schema(
        job.spark.read.parquet(history_path), job.schema, history_path
    )
    n_files = len(history_df.inputFiles())
    if n_files < min_batches:
        history_path = f"{job.folder}/history"
        n_files = _split_into_files(
            history_df.select(*job.schema.names), history_path, min_batches
        )

    files_per_batch = min(math.ceil(n_files / min_batches), FILES_PER_BATCH)
    with runtime.small_splits(job.spark):
        job.take_one_batch(history_path, files_per_batch)
        job.start(history_path, files_per_batch).awaitTermination()
    job.compact()
    return job.result()


def _split_into_files(df: DataFrame, folder: str, n_batches: int) -> int:
    """Copy ``df`` unchanged into enough files for ``n_batches`` batches and their tasks, and return the file count."""
    spark = df.sparkSession
    rows_per_batch = df.count() / n_batches
    tasks_per_batch = min(
        max(rows_per_batch // MIN_ROWS_PER_TASK, 1),
        spark.sparkContext.defaultParallelism,
    )
    df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / tasks_per_batch)
    ).parquet(folder)
    return len(spark.read.schema(df.schema).parquet(folder).inputFiles())
