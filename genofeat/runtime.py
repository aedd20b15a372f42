"""Spark runtime helpers for shared storage, checkpointing, the memory budget and parallelism."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MEMORY_BUDGET_SETTING = "spark.genofeat.maxBroadcastBytes"
DEFAULT_MEMORY_BUDGET = 256 * 2**20
MAX_PIECES_PER_SPLIT = 8
MAX_CONCURRENT_ACTIONS = 16
ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# A call takes a few bytes on disk but over 100 in an aggregation, where nearly every call is its own group.
SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.files.openCostInBytes": 2**19,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}
PARTITIONS_PER_SPLIT = 2

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode, which runs on a single
    machine, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="genofeat-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working path under the shared directory."""
    return f"{get_shared_folder(spark)}/genofeat/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that executor loss cannot change its contents."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def mark_for_checkpoint(spark: SparkSession, rows: RDD) -> None:
    """Mark ``rows`` to be checkpointed to the shared directory by the next action."""
    get_shared_folder(spark)
    rows.checkpoint()


def checkpoint_by(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``df`` partitioned and sorted by ``key`` to avoid another shuffle downstream.

    AQE is disabled for this action because adaptive plans do not report their output partitioning.
    """
    with setting(df.sparkSession, ADAPTIVE_SETTING, "false"):
        return checkpoint(df.repartition(key).sortWithinPartitions(key))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting that does not affect results.

    If concurrent callers set the same value, only the first restores the original.
    """
    previous_value = spark.conf.get(name, None)
    if previous_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split and shuffle partition size settings at :data:`SMALL_TASK_BYTES`."""
    with ExitStack() as stack:
        for name, max_bytes in SMALL_TASK_BYTES.items():
            if _parse_byte_size(spark.conf.get(name)) > max_bytes:
                stack.enter_context(setting(spark, name, str(max_bytes)))
        yield


@contextmanager
def small_tasks(scan_df: DataFrame) -> Iterator[int]:
    """Temporarily scale task count rather than task size with ``scan_df``, including after shuffles.

    Yields the number of shuffle partitions.
    """
    spark = scan_df.sparkSession
    partitions = estimate_shuffle_partitions(scan_df)
    with small_splits(spark), setting(
        spark, INITIAL_PARTITIONS_SETTING, str(partitions)
    ):
        yield partitions


def estimate_shuffle_partitions(scan_df: DataFrame) -> int:
    """Estimate a shuffle partition count from the input splits, with the session default as the minimum."""
    spark = scan_df.sparkSession
    with small_splits(spark):
        n_splits = scan_df.select(lit(0)).rdd.getNumPartitions()
    return max(_get_default_partitions(spark), PARTITIONS_PER_SPLIT * n_splits)


def repartition_by(rows: DataFrame, key: str, partitions: int) -> DataFrame:
    """Repartition by ``key``, using ``partitions`` only if it exceeds the session default.

    Otherwise Spark chooses the count and may coalesce small partitions.
    """
    exceeds_default = partitions > _get_default_partitions(rows.sparkSession)
    return (
        rows.repartition(partitions, key) if exceeds_default else rows.repartition(key)
    )


def _get_default_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)i?b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse and unpersist it on exit. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def fits_in_memory(spark: SparkSession, n_bytes: float) -> bool:
    """Return whether ``n_bytes`` is within the memory budget for collecting and broadcasting."""
    return n_bytes <= int(
        spark.conf.get(MEMORY_BUDGET_SETTING, str(DEFAULT_MEMORY_BUDGET))
    )


def repartition_if_small(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique key if it would leave most cores idle. Return large scans unchanged."""
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    n_splits = max(scan_df.rdd.getNumPartitions(), 1)
    if 2 * n_splits > n_cores:
        return scan_df
    return scan_df.repartition(min(n_cores, n_splits * MAX_PIECES_PER_SPLIT), key)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
    on_exit: Callable[[], None] = lambda: None,
) -> list[Result]:
    """Run independent Spark actions, up to ``max_workers`` at a time, under the caller's job group and tags.

    On an error or interrupt, pending actions are canceled, and ``on_exit`` can signal
    running actions to stop.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        try:
            futures = [
                pool.submit(inheritable_thread_target(spark)(action))
                for action in actions
            ]
            return [future.result() for future in futures]
        finally:
            on_exit()
            pool.shutdown(cancel_futures=True)
