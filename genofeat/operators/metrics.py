"""Evaluation metrics for predictions.

Inputs have class codes in ``predicted`` and ``label``. A label outside the class range always counts as
incorrect. Rows are first aggregated into a confusion matrix, whose size depends only on the number of classes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from genofeat.functions.labels import UNKNOWN_CODE
from genofeat.functions.probabilities import class_name, cross_entropy
from genofeat.operators.relational import values_to_dataframe

ALL_CLASSES = "all"


def precision_recall(
    predictions: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class and overall precision and recall at 1, grouped by the ``by`` columns.

    If the input has ``log_probabilities``, the mean loss is reported too.
    """
    include_loss = "log_probabilities" in predictions.columns
    loss = (
        cross_entropy(col("log_probabilities"), col("label"))
        if include_loss
        else lit(0.0)
    )
    per_class = _aggregate_confusion_cells(
        predictions, len(classes), by, F.sum(loss).alias("loss")
    ).select(
        *by, "cells", posexplode(lit([*classes, ALL_CLASSES])).alias("code", "label")
    )

    def matches_class(field: str) -> Callable[[Column], Column]:
        return lambda cell: (cell[field] == col("code")) | (col("code") == len(classes))

    def is_correct(cell: Column) -> Column:
        return matches_class("actual")(cell) & (cell["actual"] == cell["predicted"])

    totals = per_class.select(
        *by,
        "label",
        _sum_cells(matches_class("actual")).alias("n_actual"),
        _sum_cells(matches_class("predicted")).alias("n_predicted"),
        _sum_cells(is_correct).alias("n_correct"),
        _sum_cells(matches_class("actual"), "loss", "double").alias("loss"),
    )
    ratios = {
        "precision_at_1": try_divide("n_correct", "n_predicted"),
        "recall_at_1": try_divide("n_correct", "n_actual"),
    }
    if include_loss:
        ratios["mean_loss"] = try_divide("loss", "n_actual")
    return totals.withColumns(ratios).drop("loss")


def confusion_matrix(
    predictions: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per (actual, predicted) class pair in each ``by`` group, including pairs with a zero count."""
    class_names = lit(list(classes))
    pairs = (
        _aggregate_confusion_cells(predictions, len(classes), by)
        .select("*", posexplode(class_names).alias("actual_code", "actual"))
        .select("*", posexplode(class_names).alias("predicted_code", "predicted"))
    )

    def matches_actual(cell: Column) -> Column:
        return cell["actual"] == col("actual_code")

    n_samples = _sum_cells(
        lambda cell: matches_actual(cell) & (cell["predicted"] == col("predicted_code"))
    )
    share = try_divide(n_samples, _sum_cells(matches_actual))
    return pairs.select(
        *by,
        "actual",
        "predicted",
        n_samples.alias("n_samples"),
        share.alias("share_of_actual"),
    )


def calibration(
    predictions: DataFrame, n_bands: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision at 1 and mean top-class probability per equal-width confidence band and ``by`` group."""
    confidence = array_max("probabilities")
    band = (
        least(floor(confidence * n_bands), lit(n_bands - 1))
        .cast("int")
        .alias("confidence_band")
    )
    band_stats = predictions.groupBy(*by, band).agg(
        count("*").alias("n_samples"),
        count_if(col("predicted") == col("label")).alias("n_correct"),
        avg(confidence).alias("mean_confidence"),
    )
    return band_stats.withColumn("precision_at_1", col("n_correct") / col("n_samples"))


def find_suspected_mislabels(
    predictions: DataFrame, classes: Sequence[str], min_jobs: int
) -> DataFrame:
    """Return one row per sample scored by at least ``min_jobs`` jobs that all agree on a class other than its label."""
    consensus = (
        predictions.filter(col("label").between(0, len(classes) - 1))
        .groupBy("sample_name", "label")
        .agg(
            when(F.min("predicted") == F.max("predicted"), F.min("predicted")).alias(
                "agreed"
            ),
            count("*").alias("n_jobs"),
            avg(array_max("probabilities")).alias("mean_confidence"),
        )
    )
    return consensus.filter(
        (col("n_jobs") >= min_jobs) & (col("agreed") != col("label"))
    ).select(
        "sample_name",
        class_name(col("label").cast("int"), classes).alias("recorded"),
        class_name(col("agreed").cast("int"), classes).alias("predicted"),
        "n_jobs",
        "mean_confidence",
    )


def running_precision(predictions: DataFrame, n_batches: int) -> DataFrame:
    """Compute cumulative precision at 1 after each of the first ``n_batches`` batches. ``batch_num`` is 1-based."""
    by_cutoff = predictions.withColumn(
        "up_to", explode(sequence("batch_num", lit(n_batches)))
    ).groupBy("up_to")
    counts = by_cutoff.agg(
        F.max("batch_num").alias("batch_num"),
        count("*").alias("records_so_far"),
        count_if(col("predicted") == col("label")).alias("correct_so_far"),
    )
    running_totals = counts.filter(col("batch_num") == col("up_to")).drop("up_to")
    return running_totals.withColumn(
        "precision_at_1", col("correct_so_far") / col("records_so_far")
    )


def summarize_ablation(predictions: DataFrame, features: Sequence[str]) -> DataFrame:
    """For each feature, count correct predictions with all features, with only that feature, and without it."""
    per_feature = predictions.select(
        "*", posexplode(lit(list(features))).alias("place", "feature")
    )
    label = col("label")
    feature_index = col("place")
    all_features = values_to_dataframe(predictions.sparkSession, "feature", features)
    padded = per_feature.unionByName(all_features, allowMissingColumns=True)
    return padded.groupBy("feature").agg(
        count(feature_index).alias("n_records"),
        count_if(col("predicted") == label).alias("correct_with_all"),
        count_if(col("predicted_alone")[feature_index] == label).alias("correct_alone"),
        count_if(col("predicted_without")[feature_index] == label).alias(
            "correct_without"
        ),
    )


def _aggregate_confusion_cells(
    predictions: DataFrame, n_classes: int, by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return one row per group, with its confusion matrix in the ``cells`` array."""
    actual = when(col("label").between(0, n_classes - 1), col("label")).otherwise(
        UNKNOWN_CODE
    )
    cells = predictions.groupBy(*by, actual.alias("actual"), "predicted").agg(
        count("*").alias("n"), *aggs
    )
    return cells.groupBy(*by).agg(
        collect_list(struct(*cells.drop(*by).columns)).alias("cells")
    )


def _sum_cells(
    predicate: Callable[[Column], Column], field: str = "n", data_type: str = "long"
) -> Column:
    return aggregate(
        F.filter("cells", predicate),
        lit(0).cast(data_type),
        lambda acc, cell: acc + cell[field],
    )
