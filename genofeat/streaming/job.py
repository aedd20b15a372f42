"""Base class for streaming jobs.

State is persisted in tables rather than Spark's state store. Calls can arrive days late and must
not be dropped, so a watermark could never evict state; a table can grow without limit and other
jobs can read it. Each micro-batch runs as a regular batch query with adaptive query execution.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from genofeat import runtime
from genofeat.sources.versions import MergedTable

FILES_PER_BATCH = 1_000
INFINITE_INTERVAL = "36500 days"
POLL_SECONDS = 0.02


class StreamJob(ABC):
    """Processes Parquet files from an input directory exactly once, storing its state under ``folder``."""

    schema: StructType

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._tables: list[MergedTable] = []

    def table(
        self, name: str, schema: StructType, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> MergedTable:
        """Register and return a state table stored under the job's folder."""
        self._tables.append(
            MergedTable(self.spark, f"{self.folder}/{name}", schema, merge_fn)
        )
        return self._tables[-1]

    def compact(self) -> None:
        """Compact the job's tables to one row per key for direct readers. The job must not be running."""
        for table in self._tables:
            table.compact()

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Must be idempotent, as the last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results of the batches processed so far."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint and trigger every ``interval``; if unset, process available files and stop."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            reader.parquet(input_dir)
            .writeStream.foreachBatch(self._apply_in_small_tasks)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=f"{self.folder}/_checkpoint")

    def take_one_batch(
        self, input_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> None:
        """Process the next micro-batch, if any files are pending, then stop."""
        query = self.start(input_dir, files_per_batch, interval=INFINITE_INTERVAL)
        try:
            while not (query.awaitTermination(POLL_SECONDS) or query.lastProgress):
                pass
        finally:
            query.stop()

    def _apply_in_small_tasks(self, batch_df: DataFrame, batch_id: int) -> None:
        with runtime.small_tasks(batch_df):
            self.apply(batch_df, batch_id)
