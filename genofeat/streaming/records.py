"""Streaming jobs that relabel and score encoded records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, coalesce, col, struct

from genofeat import schemas
from genofeat.cohorts import Cohort
from genofeat.functions.labels import label_columns
from genofeat.functions.probabilities import class_name, argmax_class
from genofeat.learning.network import Network, Scorer
from genofeat.operators.metadata import LOAD_ORDER_COLUMN
from genofeat.operators.relational import latest_per_key, lookup_join
from genofeat.schemas import LABELS_SCHEMA, LONG, TEXT, build_struct
from genofeat.sources import files
from genofeat.sources.tables import map_columns
from genofeat.streaming.job import StreamJob


class ReviseLabelsJob(StreamJob):
    """Updates the labels of a static set of records from a stream of cohort metadata rows.

    Labels are upserted per sample, so a batch's cost depends only on its own size and it never scans
    the records. The most recently loaded row takes precedence, regardless of which batch it arrives in.
    """

    stored = build_struct(
        build_struct(sample_name=TEXT), LABELS_SCHEMA, source_row_id=LONG
    )

    def __init__(
        self, spark: SparkSession, folder: str, records: DataFrame, cohort: Cohort
    ):
        super().__init__(spark, folder)
        self.schema = schemas.TABLE_SCHEMAS[cohort.samples_table]
        self._cohort = cohort
        self._records = records
        self._labels = self.table("labels", self.stored, self._combine)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["sample_name"], ["source_row_id"])

    def apply(self, batch_df, batch_id):
        metadata_df = map_columns(
            batch_df, self._cohort.metadata_columns, schemas.METADATA_SCHEMA, "metadata"
        )
        updates_df = metadata_df.dropna(subset="sample_key").select(
            col("sample_key").alias("sample_name"),
            *label_columns(),
            col(LOAD_ORDER_COLUMN).alias("source_row_id"),
        )
        self._labels.merge(updates_df, batch_id)

    def result(self):
        """Return each record's current labels, their source metadata row, and whether they differ from the originals."""
        original_df = self._records.select(
            "record_id", "sample_name", struct(*LABELS_SCHEMA.names).alias("original")
        )
        revised_df = self._labels.read().select(
            "sample_name",
            struct(*LABELS_SCHEMA.names).alias("revised"),
            "source_row_id",
        )
        current_labels = coalesce("revised", "original")
        return lookup_join(original_df, revised_df, ["sample_name"], "left").select(
            "record_id",
            "sample_name",
            *(current_labels[name].alias(name) for name in LABELS_SCHEMA.names),
            "source_row_id",
            (current_labels != col("original")).alias("changed"),
        )


class ScoreRecordsJob(StreamJob):
    """Scores records as their shards arrive, appending JSON lines under ``folder/predictions``.

    A batch is written out of sight and then moved into place under its number, which is how a
    repeated batch is recognised.
    """

    schema = schemas.STORED_RECORDS_SCHEMA
    lines = build_struct(schemas.PREDICTIONS_SCHEMA, record_id=LONG)

    def __init__(self, spark: SparkSession, folder: str, network: Network):
        super().__init__(spark, folder)
        self._scorer = Scorer(network)
        self._classes = network.architecture.classes
        self._predictions = f"{folder}/predictions"
        files.make_folder(spark, self._predictions)

    def apply(self, batch_df, batch_id):
        output_path = f"{self._predictions}/batch-{batch_id:08d}"
        if files.exists(self.spark, output_path):
            return
        scored_df = self._scorer.score(
            batch_df.select("record_id", col("sample_name").alias("key"), "features")
        )
        staging_dir = files.OwnedFolder(self.spark, self.folder, "_draft")
        scored_df.select(*self.lines.names).write.json(staging_dir.path, mode="append")
        files.rename(self.spark, staging_dir.path, output_path)

    def result(self):
        """Return the saved predictions with the most likely class and its probability."""
        predictions_df = self.spark.read.schema(self.lines).json(
            self._predictions, recursiveFileLookup=True
        )
        probabilities = col("probabilities")
        return predictions_df.select(
            "record_id",
            col("key").alias("sample_name"),
            probabilities,
            class_name(argmax_class(probabilities), self._classes).alias("predicted"),
            array_max(probabilities).alias("confidence"),
        )
