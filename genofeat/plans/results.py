"""Load, evaluate and summarize the prediction lines written by past scoring jobs."""

from pyspark.sql import DataFrame, SparkSession

from genofeat.cohorts import DIVERSITY, PANEL, VOLUNTEER
from genofeat.functions.labels import ANCESTRIES
from genofeat.jobs.examine import examine
from genofeat.jobs.load_predictions import load_predictions
from genofeat.operators import metrics, predictions
from genofeat.operators.metadata import (
    get_latest_metadata,
    get_sample_labels,
    remap_regions,
)
from genofeat.plans.sql_views import with_view_ctes
from genofeat.runtime import work_folder
from genofeat.sources.data_folder import DataFolder


def _load_valid_lines(data: DataFolder) -> DataFrame:
    return predictions.parse_valid_lines(data.table("prediction_lines"))


def _load_current_lines(data: DataFolder) -> DataFrame:
    return predictions.current_lines(_load_valid_lines(data))


def _load_labeled_panel_lines(data: DataFolder) -> DataFrame:
    return predictions.attach_true_labels(
        _load_current_lines(data), get_sample_labels(data.metadata(PANEL))
    )


def load_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lines to a typed table, quarantine invalid ones, and return the status of each line."""
    lines_df = DataFolder(spark, data_dir).table("prediction_lines")
    loaded_df = load_predictions(lines_df, work_folder(spark, "results")).rows
    return loaded_df.select(
        "line_id",
        "job_name",
        "is_valid",
        "sample_name",
        "probabilities",
        "predicted",
        "is_current",
    )


LOAD_PREDICTIONS_JOB_SQL = with_view_ctes("""
    SELECT * EXCLUDE (written_at), line_id IN (SELECT line_id FROM current_lines) AS is_current FROM parsed_lines
""")


def examine_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write class probabilities joined with validation sample metadata, sorted by region and population."""
    data = DataFolder(spark, data_dir)
    return examine(
        _load_valid_lines(data).select(
            "line_id", "job_name", "sample_name", "probabilities"
        ),
        data.table(DIVERSITY.samples_table),
        work_folder(spark, "report"),
        name_column="id_from_vcf",
        order=["geo_region", "population", "line_id", "row_id"],
    ).rows


EXAMINE_PREDICTIONS_JOB_SQL = with_view_ctes("""
    SELECT line_id, job_name, sample_name, probabilities[1] AS afr, probabilities[2] AS amr,
           probabilities[3] AS eas, probabilities[4] AS eur, probabilities[5] AS sas, diversity_samples.*,
           row_number() OVER (ORDER BY geo_region NULLS FIRST, population NULLS FIRST, line_id, row_id)
               AS sort_position
    FROM parsed_lines JOIN diversity_samples ON id_from_vcf = sample_name
""")


def precision_recall_at_1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scoring job's per-class and overall precision and recall against the latest panel labels."""
    return metrics.precision_recall(
        _load_labeled_panel_lines(DataFolder(spark, data_dir)),
        ANCESTRIES,
        by=["job_name"],
    )


PRECISION_RECALL_AT_1_SQL = with_view_ctes("""
    SELECT job_name, label, count(*) FILTER (label IN (broad, 'all')) AS n_actual,
           count(*) FILTER (label IN (predicted, 'all')) AS n_predicted,
           count(*) FILTER (label IN (broad, 'all') AND predicted = broad) AS n_correct,
           n_correct / nullif(n_predicted, 0) AS precision_at_1, n_correct / nullif(n_actual, 0) AS recall_at_1
    FROM (SELECT *, unnest(['AFR', 'AMR', 'EAS', 'EUR', 'SAS', 'all']) AS label
          FROM current_lines JOIN current_metadata ON sample_key = sample_name AND cohort = 'panel')
    GROUP BY job_name, label
""")


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scoring job's confidence with its accuracy on the panel, in ten confidence bins."""
    return metrics.calibration(
        _load_labeled_panel_lines(DataFolder(spark, data_dir)),
        n_bands=10,
        by=["job_name"],
    )


PREDICTION_CALIBRATION_SQL = with_view_ctes("""
    SELECT job_name, least(floor(list_max(probabilities) * 10), 9)::int AS confidence_band, count(*) AS n_samples,
           count(*) FILTER (predicted = broad) AS n_correct, avg(list_max(probabilities)) AS mean_confidence,
           n_correct / n_samples AS precision_at_1
    FROM current_lines JOIN current_metadata ON sample_key = sample_name AND cohort = 'panel'
    GROUP BY job_name, confidence_band
""")


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possibly mislabeled panel samples, where all scoring jobs (at least two) agree on another ancestry."""
    return metrics.find_suspected_mislabels(
        _load_labeled_panel_lines(DataFolder(spark, data_dir)), ANCESTRIES, min_jobs=2
    )


SUSPECT_LABELS_SQL = with_view_ctes("""
    SELECT sample_name, broad AS recorded, any_value(predicted) AS predicted, count(*) AS n_jobs,
           avg(list_max(probabilities)) AS mean_confidence
    FROM current_lines lines JOIN current_metadata ON sample_key = sample_name AND cohort = 'panel'
    WHERE broad IN (SELECT name FROM ancestries) GROUP BY sample_name, broad
    HAVING n_jobs >= 2 AND count(DISTINCT lines.predicted) = 1 AND bool_and(lines.predicted <> broad)
""")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scoring job's ancestry confusion matrix on the relabeled validation cohort."""
    data = DataFolder(spark, data_dir)
    labeled_df = predictions.attach_true_labels(
        _load_current_lines(data),
        get_sample_labels(remap_regions(data.metadata(DIVERSITY))),
    )
    return metrics.confusion_matrix(labeled_df, ANCESTRIES, by=["job_name"])


CONFUSION_MATRIX_SQL = with_view_ctes("""
    SELECT job_name, classes[pair // 5 + 1] AS actual, classes[pair % 5 + 1] AS predicted,
           count(*) FILTER (truth = classes[pair // 5 + 1] AND guess = classes[pair % 5 + 1]) AS n_samples,
           n_samples / nullif(count(*) FILTER (truth = classes[pair // 5 + 1]), 0) AS share_of_actual
    FROM (SELECT job_name, super_population_string AS truth, predicted AS guess,
                 ['AFR', 'AMR', 'EAS', 'EUR', 'SAS'] AS classes, unnest(range(25)) AS pair
          FROM current_lines JOIN remapped_labels USING (sample_name))
    GROUP BY job_name, classes, pair
""")


def compare_prediction_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise prediction agreement between model versions on their shared samples."""
    return predictions.compute_job_agreement(
        _load_current_lines(DataFolder(spark, data_dir))
    )


COMPARE_PREDICTION_JOBS_SQL = with_view_ctes("""
    SELECT job_a, job_b, count(*) AS shared_samples, count(*) FILTER (same) AS same_class,
           avg(distance) AS mean_distance, max(distance) AS max_distance
    FROM (SELECT a.job_name AS job_a, b.job_name AS job_b, a.predicted = b.predicted AS same,
                 list_sum([abs(a.probabilities[i] - b.probabilities[i]) FOR i IN range(1, 6)]) / 2 AS distance
          FROM current_lines a JOIN current_lines b ON a.sample_name = b.sample_name AND a.job_name < b.job_name)
    GROUP BY ALL
""")


def ancestry_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize predicted ancestry for the validation cohort by scoring job and population."""
    data = DataFolder(spark, data_dir)
    return predictions.summarize_ancestry_by_population(
        _load_current_lines(data), get_latest_metadata(data.metadata(DIVERSITY))
    )


ANCESTRY_BY_POPULATION_SQL = with_view_ctes("""
    SELECT job_name, broad AS geo_region, narrow AS population, count(*) AS n_samples,
           avg(probabilities[1]) AS afr, avg(probabilities[2]) AS amr, avg(probabilities[3]) AS eas,
           avg(probabilities[4]) AS eur, avg(probabilities[5]) AS sas,
           first(predicted ORDER BY votes DESC, predicted) AS commonest,
           count(*) FILTER (list_max(probabilities) < 0.5) AS uncertain_samples
    FROM (SELECT *, count(*) OVER (PARTITION BY job_name, broad, narrow, predicted) AS votes
          FROM current_lines JOIN current_metadata ON sample_key = sample_name AND cohort = 'diversity')
    GROUP BY ALL
""")


def self_reported_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the predicted class distribution for each self-reported ancestry in the volunteer cohort."""
    data = DataFolder(spark, data_dir)
    return predictions.compare_self_reported_ancestry(
        _load_valid_lines(data), get_latest_metadata(data.metadata(VOLUNTEER))
    )


SELF_REPORTED_ANCESTRY_SQL = with_view_ctes("""
    SELECT answer, predicted, count(*) AS n_samples,
           count(*) / sum(count(*)) OVER (PARTITION BY answer) AS share_of_answer,
           avg(list_max(probabilities)) AS mean_confidence
    FROM (SELECT *, nullif(translate(trim(broad, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                     'abcdefghijklmnopqrstuvwxyz'), '') AS answer
          FROM parsed_lines JOIN current_metadata ON sample_key = sample_name AND cohort = 'volunteer'
          QUALIFY line_id = max(line_id) OVER (PARTITION BY sample_name))
    GROUP BY answer, predicted
""")
