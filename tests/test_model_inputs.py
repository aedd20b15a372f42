"""Tests for shuffled training batches, MLlib vectors and the error bounds of approximate statistics."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from genofeat.functions.vectors import FeatureLayout
from genofeat.operators.features import mllib_vectors
from genofeat.operators.profiling import find_frequent_words
from genofeat.plans import model_inputs
from genofeat.sources.data_folder import DataFolder
from tests.brute_force import bags_of
from tests.compare import (
    assert_same_rows,
    query_views,
    collect_rows,
    run_sql,
    read_table_rows,
)
from tests.invented import call


def read_stored_bags(data_dir: str) -> dict[tuple[str, str], list[list[int]]]:
    bags = defaultdict(list)
    for record in read_table_rows(data_dir, "stored_examples"):
        for feature, word_ids in bags_of(record).items():
            if word_ids:
                bags[record["cohort"], feature].append(word_ids)
    return bags


def test_batches_contain_each_training_record_once_in_shuffled_order(spark, data_dir):
    rows = collect_rows(
        model_inputs.shuffled_training_batches(spark, data_dir).orderBy("record_id")
    )
    panel_records = [
        record
        for record in read_table_rows(data_dir, "stored_examples")
        if record["cohort"] == "panel"
    ]
    training_ids = sorted(
        record["record_id"]
        for record in panel_records
        if str(record["shard"])[-1] < "8"
    )
    assert [row["record_id"] for row in rows] == training_ids
    positions = [10 * row["batch_num"] + row["slot"] for row in rows]
    assert sorted(positions) == list(range(len(rows)))
    assert abs(np.corrcoef(positions, range(len(rows)))[0, 1]) < 4 / len(rows) ** 0.5


def test_mllib_vectors_match_bucket_vectors(spark, awkward_dir):
    records_df = DataFolder(spark, awkward_dir).records()
    rows = mllib_vectors(
        records_df, FeatureLayout(num_buckets=50_000), "gender"
    ).collect()
    actual = [
        {"record_id": row.record_id, "sample_name": row.sample_name}
        | {
            "indices": row.features.indices.tolist(),
            "weights": row.features.values.tolist(),
        }
        for row in rows
    ]
    assert_same_rows(actual, run_sql(awkward_dir, model_inputs.BUCKET_VECTORS_SQL))
    assert {row.features.size for row in rows} == {1_100_000}


def test_vocabulary_estimates(spark, data_dir):
    bags = read_stored_bags(data_dir)
    for row in collect_rows(model_inputs.approx_vocabulary_size(spark, data_dir)):
        word_ids = [
            word_id
            for bag in bags.pop((row["cohort"], row["feature"]))
            for word_id in bag
        ]
        assert row["n_words"] == len(word_ids)
        assert row["distinct_estimate"] == pytest.approx(
            len(set(word_ids)), rel=0.05, abs=2
        )
    assert not bags


def test_bag_size_quantiles(spark, data_dir):
    bags = read_stored_bags(data_dir)
    for row in collect_rows(model_inputs.approx_bag_size_quantiles(spark, data_dir)):
        sizes = sorted(map(len, bags.pop((row["cohort"], row["feature"]))))
        assert (row["n_bags"], row["max_size"]) == (len(sizes), sizes[-1])
        assert row["p50"] <= row["p90"] <= row["p99"]
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [
                rank for rank, size in enumerate(sizes, start=1) if size == row[column]
            ]
            assert (
                min(abs(rank - quantile * len(sizes)) for rank in ranks)
                <= 0.005 * len(sizes) + 1
            )
    assert not bags


def check_common_words(
    rows: list[dict], exact_counts: Counter, min_support: float, tolerance: float
) -> None:
    total = exact_counts.total()
    assert {row["word"] for row in rows} >= {
        word for word, count in exact_counts.items() if count >= min_support * total
    }
    for row in rows:
        assert row["total_words"] == total
        assert exact_counts[row["word"]] >= (min_support - tolerance) * total
        assert (
            abs(row["count_estimate"] - exact_counts[row["word"]]) <= tolerance * total
        )


def test_common_words(spark, data_dir):
    exact_counts = Counter(
        row["word"] for row in query_views(data_dir, "SELECT word FROM flat_words")
    )
    check_common_words(
        collect_rows(model_inputs.approx_common_words(spark, data_dir)),
        exact_counts,
        0.002,
        0.0001,
    )


def test_common_words_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    start = (
        when(row_id % 3 == 0, 0)
        .when(row_id % 3 == 1, floor(sqrt(row_id % 400)))
        .otherwise(row_id)
    )
    calls_df = spark.range(90_000, numPartitions=7).withColumns(
        {name: lit(value) for name, value in call().items()}
    )
    calls_df = calls_df.withColumns({"start_pos": start, "end_pos": lit(0)})
    exact_counts = Counter(
        {
            f"9_{start}_0_T_G": count
            for start, count in calls_df.groupBy("start_pos").count().collect()
        }
    )
    rows = collect_rows(find_frequent_words(calls_df, min_share=0.02, tolerance=0.005))
    assert len(rows) > 5
    check_common_words(rows, exact_counts, 0.02, 0.005)
