"""Plans that prepare encoded records as model inputs and profile them to size the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from genofeat.cohorts import PANEL
from genofeat.functions.vectors import FeatureLayout, parse_features
from genofeat.functions.words import AUTOSOME_FEATURES
from genofeat.jobs.split import split
from genofeat.operators import features, profiling, splits
from genofeat.plans.sql_views import with_view_ctes
from genofeat.runtime import work_folder
from genofeat.sources.data_folder import DataFolder


def select_features_wide(
    spark: SparkSession,
    data_dir: str,
    feature_list: str = "variants_2,variants_17,variants_Y",
    target: str = "super_population",
) -> DataFrame:
    """Select the target and one column per feature from the stored records. ``all_not_x_y`` selects the autosomes."""
    records = DataFolder(spark, data_dir).table("stored_examples")
    return features.select_wide(records, parse_features(feature_list), target)


SELECT_FEATURES_WIDE_SQL = with_view_ctes("""
    SELECT record_id, sample_name, super_population AS label, super_population_string AS label_string,
           coalesce(list(word_id ORDER BY word_id) FILTER (feature = 'variants_2'), []) AS variants_2,
           coalesce(list(word_id ORDER BY word_id) FILTER (feature = 'variants_17'), []) AS variants_17,
           coalesce(list(word_id ORDER BY word_id) FILTER (feature = 'variants_Y'), []) AS variants_y
    FROM stored_examples LEFT JOIN stored_ids USING (record_id) GROUP BY ALL
""")


def bucket_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored record to a sparse, length-normalised vector with 50,000 buckets per autosome."""
    return features.to_sparse_vectors(
        DataFolder(spark, data_dir).records(), FeatureLayout(num_buckets=50_000)
    )


BUCKET_VECTORS_SQL = with_view_ctes("""
    SELECT record_id, sample_name,
           coalesce(list(cell::int ORDER BY cell) FILTER (cell IS NOT NULL), []) AS indices,
           coalesce(list(weight ORDER BY cell) FILTER (cell IS NOT NULL), []) AS weights
    FROM stored_examples LEFT JOIN (
        SELECT record_id, place * 50000 + (word_id % 50000 + 50000) % 50000 AS cell,
               count(*) / sqrt(sum(count(*)) OVER (PARTITION BY record_id, place)) AS weight
        FROM stored_ids JOIN autosomes USING (feature) GROUP BY record_id, place, cell) USING (record_id)
    GROUP BY ALL
""")


def string_word_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the flat calls' words as strings into 100,000 buckets per autosome and compute the bucket weights."""
    calls = DataFolder(spark, data_dir).table("variant_calls")
    return features.compute_bucket_weights(calls, FeatureLayout(text_words=True))


def shard_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records to ``split=train`` and ``split=eval``, and report class balance and sample leakage."""
    return split(
        DataFolder(spark, data_dir).table("stored_examples"),
        work_folder(spark, "splits"),
    ).rows


SHARD_SPLIT_BALANCE_SQL = """
    SELECT cohort, split, super_population, count(*) AS n_records, count(DISTINCT sample_name) AS n_samples,
           count(*) / sum(count(*)) OVER (PARTITION BY cohort, split) AS share_of_split,
           count(DISTINCT sample_name) FILTER (n_splits = 2) AS in_both_splits
    FROM (SELECT *, count(DISTINCT split) OVER (PARTITION BY cohort, sample_name) AS n_splits
          FROM (SELECT *, if(right(shard::varchar, 1) IN ('8', '9'), 'eval', 'train') AS split
                FROM stored_examples))
    GROUP BY cohort, split, super_population
"""


def shuffled_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the training records deterministically and split them into batches of ten."""
    records = DataFolder(spark, data_dir).table("stored_examples")
    training = records.filter((col("cohort") == PANEL.name) & ~splits.is_held_out())
    labelled = training.select(
        "record_id", "sample_name", col("super_population").alias("label")
    )
    return splits.shuffled_batches(labelled, batch_size=10)


def bin_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training cohort's bag counts and sizes for whole contigs and for two bin sizes."""
    calls = DataFolder(spark, data_dir).calls(PANEL)
    return profiling.profile_bin_sizes(
        calls, (profiling.WHOLE_CONTIGS, 1_000_000, 100_000)
    )


BIN_SIZE_PROFILE_SQL = with_view_ctes("""
    SELECT bin_size, count(DISTINCT name) AS n_features, count(size) AS n_bags,
           count(*) FILTER (size = 1) AS single_word_bags, max(size) AS max_bag, avg(size) AS mean_bag
    FROM (SELECT unnest([0, 1000000, 100000]) AS bin_size) LEFT JOIN (
        SELECT bin_size, sample_name,
               concat_ws('_', feature, floor(start_pos / nullif(bin_size, 0))::bigint) AS name, count(*) AS size
        FROM (SELECT *, unnest([0, 1000000, 100000]) AS bin_size FROM cohort_words WHERE cohort = 'panel')
        GROUP BY ALL) USING (bin_size)
    GROUP BY ALL
""")


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bucket collisions among the training records' word ids for three bucket counts."""
    records = DataFolder(spark, data_dir).records(PANEL)
    return profiling.count_bucket_collisions(
        records, AUTOSOME_FEATURES, (1_000, 50_000, 100_000)
    )


BUCKET_COLLISIONS_SQL = with_view_ctes("""
    SELECT feature, num_buckets, sum(n)::bigint AS distinct_ids, count(*) AS used_buckets,
           sum(if(n > 1, n, 0))::bigint AS colliding_ids, max(n) AS max_load
    FROM (SELECT feature, num_buckets, (word_id % num_buckets + num_buckets) % num_buckets,
                 count(DISTINCT word_id) AS n
          FROM (SELECT *, unnest([1000, 50000, 100000]) AS num_buckets
                FROM stored_ids JOIN autosomes USING (feature) WHERE cohort = 'panel')
          GROUP BY ALL)
    GROUP BY ALL
""")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per feature in the stored records."""
    return profiling.estimate_vocabulary_sizes(DataFolder(spark, data_dir).records())


def approx_bag_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bag size quantiles per feature in the stored records."""
    return profiling.estimate_bag_size_quantiles(DataFolder(spark, data_dir).records())


def approx_common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the variants that make up at least 0.2% of the flat calls' words, with estimated counts."""
    calls = DataFolder(spark, data_dir).table("variant_calls")
    return profiling.find_frequent_words(calls, min_share=0.002, tolerance=0.0001)
