"""Convert model inputs to the formats downstream tools expect: wide columns, sparse vectors, bucket rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from genofeat import runtime, schemas
from genofeat.functions import bags
from genofeat.functions.numbers import unsigned_remainder
from genofeat.functions.vectors import FeatureLayout, to_mllib_vectors
from genofeat.operators.encode import (
    WITH_ZYGOSITY,
    Encoding,
    get_carrier_words,
    partial_bags,
)
from genofeat.operators.partial_bags import BAG_KEY, explode_id_counts


def select_wide(records: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Select the target and one column of sorted ids per feature, with lowercase column names."""
    return records.select(
        "record_id",
        "sample_name",
        col(target).alias("label"),
        col(f"{target}_string").alias("label_string"),
        *(sort_array(bags.bag(feature)).alias(feature.lower()) for feature in features),
    )


def select_bags(records: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Select ``sample_name``, the target as ``label``, and exactly one sorted bag per feature, ordered by name."""
    entries = transform(
        lit(sorted(set(features))),
        lambda name: struct(
            name.alias("feature"), sort_array(bags.bag(name)).alias("word_ids")
        ),
    )
    return records.select(
        "sample_name", col(f"`{target}`").alias("label"), entries.alias("features")
    )


def to_sparse_vectors(records: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Return each record's sparse feature vector as ``indices`` and ``weights``."""
    return records.withColumn("vector", layout.vector()).select(
        "record_id", "sample_name", "vector.*"
    )


def mllib_vectors(records: DataFrame, layout: FeatureLayout, target: str) -> DataFrame:
    """Return each record's ``label`` and ``features`` vector in the format MLlib estimators expect."""
    labelled = records.select(
        "record_id", "sample_name", col(target).alias("label"), "features"
    )

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_mllib_vectors(
                *layout.vectorise(batch["features"]).flatten(), layout.dimension
            )
            yield batch.drop_columns("features").append_column("features", vectors)

    return labelled.mapInArrow(
        vectorise,
        schemas.build_struct(labelled.drop("features").schema, features=VectorUDT()),
    )


def with_word_count(records: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``n_words``, the record's total number of word ids across the given features."""
    return records.withColumn(
        "n_words", size(bags.word_ids(lambda name: name.isin(*features))).cast("long")
    )


def compute_bucket_weights(
    calls: DataFrame, layout: FeatureLayout, encoding: Encoding = WITH_ZYGOSITY
) -> DataFrame:
    """Compute the model input weight per sample, feature and hash bucket directly from flat calls.

    Full bags are never materialized. After aggregation, a bag has at most one row per bucket.
    Partial bags are shuffled once, with a partition count that scales with the input size.
    """
    word_id = col("word_id")
    n_buckets = layout.num_buckets
    bucket = (
        unsigned_remainder(word_id, n_buckets)
        if layout.text_words
        else pmod(word_id, lit(n_buckets))
    )
    feature_words = get_carrier_words(calls, encoding).filter(
        col("feature").isin(*layout.features)
    )
    partials = partial_bags(feature_words, encoding).repartition(
        runtime.estimate_shuffle_partitions(calls), *BAG_KEY
    )
    bucket_counts = (
        explode_id_counts(partials)
        .groupBy("sample_name", "feature", bucket.cast("int").alias("bucket"))
        .agg(F.sum("occurrences").alias("n_words"))
    )
    bag_size = F.sum("n_words").over(Window.partitionBy("sample_name", "feature"))
    return bucket_counts.withColumn("weight", col("n_words") / sqrt(bag_size))
