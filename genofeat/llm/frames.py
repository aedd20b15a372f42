"""Shared DataFrame helpers for the corpus operators."""

import pickle
from contextlib import AbstractContextManager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from genofeat import runtime
from genofeat.sources.files import OwnedFolder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_key() -> Column:
    """Return a composite key ``doc`` that distinguishes rows with null or duplicate ids. Identical rows share a key."""
    return struct(doc_id(), xxhash64(text()).alias("text_hash")).alias("doc")


def nest_input_columns(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``working_cols``."""
    return df.select(struct("*").alias("row"), *working_cols)


def restore_input_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Unnest the input columns and append ``output_cols``, which replace input columns of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols), *output_cols
    )


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast a bounded-size object with its class definitions, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and clean up its upstream shuffle files."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return runtime.checkpoint(df.select("*"))


class Scratch:
    """A context manager that stores intermediate tables as Parquet in the shared folder and deletes them on exit.

    Unlike checkpoints, these tables are compressed and support column pruning. Results that need to
    outlive the context must be materialized with :func:`checkpoint_and_free_shuffles`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: list[tuple[DataFrame | None, OwnedFolder]] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        for _, folder in self._tables:
            folder.remove()

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a scratch table, clean up its upstream shuffle files, and read it back."""
        folder = OwnedFolder(
            self._spark, f"{runtime.get_shared_folder(self._spark)}/genofeat", "scratch"
        )
        self._tables.append((None, folder))
        with _enable_shuffle_cleanup(self._spark):
            df.write.parquet(folder.path, mode="append")
        materialized = self._spark.read.schema(df.schema).parquet(folder.path)
        self._tables[-1] = (materialized, folder)
        return materialized

    def drop(self, table: DataFrame) -> None:
        """Delete a table created by this context. It must not be read afterwards."""
        next(
            folder for materialized, folder in self._tables if materialized is table
        ).remove()


class _PickleByValue:
    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    return runtime.setting(spark, SHUFFLE_CLEANUP_SETTING, "true")
