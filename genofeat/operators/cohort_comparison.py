"""Detect cross-platform differences between cohorts that a model would mistake for ancestry.

Inputs are the combined flat calls of several cohorts, identified by a ``cohort`` column.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    posexplode,
)

from genofeat import runtime
from genofeat.functions.numbers import exact_product
from genofeat.operators.encode import get_carrier_words
from genofeat.operators.relational import lookup_join


def count_filter_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count the extraction outcomes of each cohort."""
    counts = outcomes.groupBy("cohort", "outcome").agg(F.count("*").alias("n_pairs"))
    return counts.withColumn(
        "share", col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy("cohort"))
    )


def compute_variant_overlap(calls: DataFrame, cohorts: Sequence[str]) -> DataFrame:
    """Count variants by the exact combination of ``cohorts`` they appear in."""
    flags = {f"in_{cohort}": bool_or(col("cohort") == cohort) for cohort in cohorts}
    per_word = (
        get_carrier_words(calls)
        .groupBy("word")
        .agg(*(flag.alias(name) for name, flag in flags.items()))
    )
    return per_word.groupBy(*flags).agg(F.count("*").alias("n_variants"))


def compute_training_coverage(
    calls: DataFrame, training_calls: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the fraction of each sample's variants in ``features`` that also occur in the training set."""

    def get_feature_words(df: DataFrame) -> DataFrame:
        return get_carrier_words(df).filter(col("feature").isin(*features))

    training_words = (
        get_feature_words(training_calls)
        .select("word", lit(True).alias("known"))
        .distinct()
    )
    sample_words = (
        get_feature_words(calls).select("cohort", "sample_name", "word").distinct()
    )
    counts = (
        lookup_join(sample_words, training_words, ["word"], "left")
        .groupBy("cohort", "sample_name")
        .agg(F.count("*").alias("n_variants"), F.count("known").alias("known_variants"))
    )
    return counts.withColumn("coverage", col("known_variants") / col("n_variants"))


def detect_batch_effects(
    calls: DataFrame,
    training_cohort: str,
    other_cohorts: Sequence[str],
    min_frequency: Fraction = Fraction(1, 5),
    min_ratio: int = 10,
) -> DataFrame:
    """Find variants that are common in one cohort and at least ``min_ratio`` times rarer in the other.

    Each of ``other_cohorts`` is compared with the training cohort, using exact fractions for carrier frequencies.
    """
    # Add a null sentinel word for every sample, so its aggregated row holds the cohort sizes.
    cohorts = (training_cohort, *other_cohorts)
    word_or_null = explode(array("word", lit(None))).alias("word")
    carriers = runtime.checkpoint(
        get_carrier_words(calls)
        .select("cohort", "sample_name", word_or_null)
        .distinct()
        .groupBy("word")
        .agg(
            array(*(count_if(col("cohort") == cohort) for cohort in cohorts)).alias(
                "carriers"
            )
        )
    )
    totals = carriers.filter(col("word").isNull()).collect()
    sizes = lit(
        [
            max(size, 1)
            for size in (totals[0].carriers if totals else [0] * len(cohorts))
        ]
    )

    exploded_cohorts = posexplode(lit(list(cohorts))).alias("place", "cohort")
    pairs = carriers.filter(col("word").isNotNull()).select("*", exploded_cohorts)
    cohort_count = col("carriers")[col("place")]
    panel_count = col("carriers")[0]
    cohort_size = sizes[col("place")]
    panel_size = sizes[0]

    def is_enriched(
        count: Column, size: Column, other_count: Column, other_size: Column
    ) -> Column:
        is_common = (
            count * min_frequency.denominator
            >= size.cast("long") * min_frequency.numerator
        )
        return is_common & (
            exact_product(count, other_size)
            >= exact_product(other_count * min_ratio, size)
        )

    differs = is_enriched(
        cohort_count, cohort_size, panel_count, panel_size
    ) | is_enriched(panel_count, panel_size, cohort_count, cohort_size)
    return pairs.filter((col("place") > 0) & differs).select(
        "cohort",
        "word",
        cohort_count.alias("cohort_carriers"),
        panel_count.alias("panel_carriers"),
        (cohort_count / cohort_size).alias("cohort_share"),
        (panel_count / panel_size).alias("panel_share"),
    )
