"""Profiling statistics for choosing bin sizes, bucket counts and memory settings before an expensive run."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    inline_outer,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    try_divide,
)

from genofeat.functions import bags
from genofeat.functions.numbers import floor_div
from genofeat.operators.encode import get_carrier_words
from genofeat.operators.relational import values_to_dataframe

WHOLE_CONTIGS = 0

# 2**14 registers estimate a distinct count with a standard error of 0.8%.
HLL_REGISTER_BITS = 14
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch with M counters over N rows overestimates a count by at most this factor times N / M.
SKETCH_ERROR_FACTOR = 3.5
SKETCH_MERGE_GROUPS = 256


def profile_bin_sizes(calls: DataFrame, bin_sizes: Sequence[int]) -> DataFrame:
    """Compute feature counts, bag counts and bag sizes for each bin size. Size 0 means one bin per contig."""
    bins = {
        size: floor_div(col("start_pos"), size) if size else lit(0).cast("long")
        for size in bin_sizes
    }
    bin_structs = [
        struct(lit(size).alias("bin_size"), index.alias("bin"))
        for size, index in bins.items()
    ]
    bag_sizes = (
        get_carrier_words(calls)
        .select("sample_name", "normal_contig", inline(array(*bin_structs)))
        .groupBy("bin_size", "normal_contig", "bin", "sample_name")
        .agg(count("*").alias("size"))
        .unionByName(
            values_to_dataframe(calls.sparkSession, "bin_size", bin_sizes),
            allowMissingColumns=True,
        )
    )
    return bag_sizes.groupBy("bin_size").agg(
        count_distinct("normal_contig", "bin").alias("n_features"),
        count("size").alias("n_bags"),
        count_if(col("size") == 1).alias("single_word_bags"),
        F.max("size").alias("max_bag"),
        avg("size").alias("mean_bag"),
    )


def count_bucket_collisions(
    records: DataFrame, features: Sequence[str], bucket_counts: Sequence[int]
) -> DataFrame:
    """Count the distinct ids that would collide in a hash bucket, for each feature and bucket count."""
    bucket_loads = (
        _explode_word_ids(records)
        .filter(col("feature").isin(*features))
        .distinct()
        .withColumn("num_buckets", explode(lit(list(bucket_counts))))
        .groupBy("feature", "num_buckets", pmod("word_id", "num_buckets"))
        .agg(count("*").alias("load"))
    )
    return bucket_loads.groupBy("feature", "num_buckets").agg(
        F.sum("load").alias("distinct_ids"),
        count("*").alias("used_buckets"),
        (F.sum("load") - count_if(col("load") == 1)).alias("colliding_ids"),
        F.max("load").alias("max_load"),
    )


def estimate_vocabulary_sizes(records: DataFrame) -> DataFrame:
    """Compute the total and approximate distinct count of word ids per cohort and feature."""
    estimate = hll_sketch_estimate(hll_sketch_agg("word_id", HLL_REGISTER_BITS))
    by_feature = _explode_word_ids(records, "cohort").groupBy("cohort", "feature")
    return by_feature.agg(
        count("*").alias("n_words"), estimate.alias("distinct_estimate")
    )


def estimate_bag_size_quantiles(records: DataFrame) -> DataFrame:
    """Compute the count, maximum size and approximate size quantiles of non-empty bags per cohort and feature."""
    sizes = (
        records.select("cohort", inline_outer(bags.merge_entries_by_name()))
        .withColumn(
            "size", array_size(bags.drop_null_ids(col("word_ids"))).cast("long")
        )
        .filter(col("feature").isNotNull() & (col("size") > 0))
    )
    summary = sizes.groupBy("cohort", "feature").agg(
        count("*").alias("n_bags"),
        F.max("size").alias("max_size"),
        percentile_approx("size", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_columns = {
        name: col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return summary.withColumns(quantile_columns).drop("quantiles")


def find_frequent_words(
    calls: DataFrame, min_share: float, tolerance: float
) -> DataFrame:
    """Find the plain words with a relative frequency of at least ``min_share``, in one pass with bounded memory.

    Counts are overestimated by at most ``tolerance`` times the total, so there are no false negatives and no
    word more than ``tolerance`` below ``min_share`` is returned. Per-task sketches are merged in two stages.
    """
    if not 0 < tolerance < min_share / 2:
        raise ValueError("the tolerance must be above 0 and below half the share")
    n_counters = math.ceil(SKETCH_ERROR_FACTOR / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    # Spark cannot combine an empty set of sketches, so add one null word; it is neither counted nor returned.
    words = (
        get_carrier_words(calls)
        .select("word")
        .union(values_to_dataframe(calls.sparkSession, "word", [None]))
    )
    sketch = (
        words.groupBy(spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(word, {n_counters})").alias("sketch"),
            count("word").alias("n"),
        )
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
            F.sum("n").alias("total_words"),
        )
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {top_k + 1})")).alias(
        "word", "count_estimate"
    )
    candidates = sketch.select(estimates, "total_words").dropna(subset="word")
    return candidates.filter(try_divide("count_estimate", "total_words") >= min_share)


def _explode_word_ids(records: DataFrame, *extra_columns: str) -> DataFrame:
    entries = records.select(*extra_columns, inline("features")).filter(
        col("feature").isNotNull()
    )
    return entries.select(
        *extra_columns, "feature", explode("word_ids").alias("word_id")
    ).dropna(subset="word_id")
