"""Streaming plans. Each backfills a job from its full source table, with a stop and restart partway through."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from genofeat.cohorts import PANEL
from genofeat.operators.metadata import get_sample_labels
from genofeat.plans.saved_model import saved_network
from genofeat.plans.sql_views import with_view_ctes
from genofeat.runtime import work_folder
from genofeat.sources.data_folder import DataFolder
from genofeat.streaming.backfill import backfill
from genofeat.streaming.calls import CallArrivalsJob, EncodeCallsJob, LatestGenotypesJob
from genofeat.streaming.job import StreamJob
from genofeat.streaming.predictions import PredictionMetricsJob
from genofeat.streaming.records import ReviseLabelsJob, ScoreRecordsJob


def _stream_calls(
    spark: SparkSession, data_dir: str, job_cls: type[StreamJob]
) -> DataFrame:
    return backfill(
        job_cls(spark, work_folder(spark, "stream")),
        DataFolder(spark, data_dir).location("variant_calls"),
    )


def stream_encode_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each sample's bag-of-words features as calls arrive, and return a summary of each bag."""
    return _stream_calls(spark, data_dir, EncodeCallsJob)


def stream_latest_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest genotype per sample and variant, handling reruns, duplicates and late data."""
    return _stream_calls(spark, data_dir, LatestGenotypesJob)


STREAM_LATEST_GENOTYPES_SQL = with_view_ctes("""
    SELECT sample_key, word AS variant, called_at, run_id, alt_num, first_allele, second_allele, copies
    FROM flat_spellings WHERE sample_key <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sample_key, word
        ORDER BY called_at DESC NULLS LAST, run_id DESC, alt_num DESC,
                 first_allele DESC NULLS LAST, second_allele DESC NULLS LAST)
""")


def stream_call_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly metrics on call volume and late arrivals."""
    return _stream_calls(spark, data_dir, CallArrivalsJob)


STREAM_CALL_ARRIVALS_SQL = """
    SELECT to_timestamp(floor(epoch(called_at) / 3600) * 3600) AS hour_start, count(*) AS n_rows,
           count(*) FILTER (alt_num IN (first_allele, second_allele)) AS carried_rows,
           count(*) FILTER (epoch_us(loaded_at) - epoch_us(called_at) > 3600000000) AS late_rows,
           count(DISTINCT sample_key) AS n_samples, max(loaded_at) AS complete_at
    FROM variant_calls WHERE called_at IS NOT NULL GROUP BY ALL
"""


def stream_revise_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the labels of the stored training records as panel metadata rows arrive."""
    data = DataFolder(spark, data_dir)
    records_df = data.table("stored_examples").filter(col("cohort") == PANEL.name)
    job = ReviseLabelsJob(spark, work_folder(spark, "stream"), records_df, PANEL)
    return backfill(job, data.location(PANEL.samples_table))


STREAM_REVISE_LABELS_SQL = with_view_ctes("""
    SELECT record_id, sample_name, unnest(coalesce(revised, original)), row_id AS source_row_id,
           coalesce(revised <> original, false) AS changed
    FROM (SELECT record_id, sample_name, struct_pack(*COLUMNS('population|gender')) AS original
          FROM stored_examples WHERE cohort = 'panel')
    LEFT JOIN (SELECT sample_key, row_id, struct_pack(*COLUMNS('population|gender')) AS revised
               FROM coded_rows WHERE cohort = 'panel'
               QUALIFY row_id = max(row_id) OVER (PARTITION BY sample_key)) ON sample_key = sample_name
""")


def stream_score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored record exactly once with the saved network as shards arrive."""
    data = DataFolder(spark, data_dir)
    job = ScoreRecordsJob(spark, work_folder(spark, "stream"), saved_network(data))
    return backfill(job, data.location("stored_examples"))


STREAM_SCORE_EXAMPLES_SQL = with_view_ctes("""
    SELECT record_id, sample_name, probabilities, name AS predicted, list_max(probabilities) AS confidence
    FROM scored_records JOIN ancestries ON code = predicted
""")


def stream_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track invalid line counts and precision@1 per scoring job and hour as prediction lines arrive."""
    data = DataFolder(spark, data_dir)
    job = PredictionMetricsJob(
        spark, work_folder(spark, "stream"), get_sample_labels(data.metadata(PANEL))
    )
    return backfill(job, data.location("prediction_lines"))


STREAM_PREDICTION_METRICS_SQL = with_view_ctes("""
    SELECT job_name, to_timestamp(floor(epoch(written_at) / 3600) * 3600) AS hour_start, count(*) AS n_lines,
           count(*) FILTER (NOT is_valid) AS bad_lines, count(sample_key) AS graded_lines,
           count(*) FILTER (predicted = broad) AS correct_lines,
           correct_lines / nullif(graded_lines, 0) AS precision_at_1
    FROM parsed_lines LEFT JOIN current_metadata ON sample_key = sample_name AND cohort = 'panel'
    GROUP BY job_name, hour_start
""")
