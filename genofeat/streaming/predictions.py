"""Streaming metrics for the prediction lines written by scoring jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from genofeat import runtime
from genofeat.functions.numbers import truncate_to_utc_hour
from genofeat.operators.predictions import attach_true_labels, parse_lines
from genofeat.schemas import LONG, PREDICTION_LINES_SCHEMA, TEXT, TIME, build_struct
from genofeat.streaming.job import StreamJob


class PredictionMetricsJob(StreamJob):
    """Tracks invalid line counts and precision@1 per scoring job and hour, against static ``labels``."""

    schema = PREDICTION_LINES_SCHEMA
    key = build_struct(job_name=TEXT, hour_start=TIME)
    counters = build_struct(
        n_lines=LONG, bad_lines=LONG, graded_lines=LONG, correct_lines=LONG
    )

    def __init__(self, spark: SparkSession, folder: str, labels: DataFrame):
        super().__init__(spark, folder)
        self._labels = runtime.checkpoint(
            labels.select("sample_name", "super_population")
        )
        self._hours = self.table(
            "hours", build_struct(self.key, self.counters), self._combine
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key.names).agg(
            *(F.sum(name).alias(name) for name in self.counters.names)
        )

    def apply(self, batch_df, batch_id):
        conditions = {
            "n_lines": lit(True),
            "bad_lines": ~col("is_valid"),
            "graded_lines": col("label").isNotNull(),
            "correct_lines": col("label") == col("predicted"),
        }
        labeled_df = attach_true_labels(
            parse_lines(batch_df), self._labels, "left"
        ).withColumn("hour_start", truncate_to_utc_hour(col("written_at")))
        indicator_cols = {
            name: when(condition, 1).otherwise(0).cast("long")
            for name, condition in conditions.items()
        }
        self._hours.merge(labeled_df.withColumns(indicator_cols), batch_id)

    def result(self):
        """Return the hourly metrics, including precision@1."""
        return self._hours.read().withColumn(
            "precision_at_1", try_divide("correct_lines", "graded_lines")
        )
