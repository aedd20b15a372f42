"""Encode flat calls as bags of hashed words.

Calls can be heavily skewed towards one sample, such as a control that is sequenced in every run.
Words are therefore always pre-aggregated before the shuffle, and counts are only expanded in the
output row. The three layouts differ in granularity: one row per sample, per sample and feature,
or per sample and word.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    explode_outer,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from genofeat import runtime
from genofeat.functions import genotypes, words
from genofeat.functions.bags import repeated
from genofeat.functions.fingerprint import word_id
from genofeat.functions.numbers import floor_div
from genofeat.operators.metadata import attach_labels, get_label_columns
from genofeat.operators.partial_bags import (
    BAG_KEY,
    build_partial_bags,
    merge_partial_bags,
)


@dataclass(frozen=True)
class Encoding:
    """Settings for which words a call produces and whether contigs are binned into features of ``bin_size`` bases.

    Override :meth:`words_by_kind` or :meth:`feature` to customize the words or features.
    """

    zygosity_words: bool = True
    bin_size: int | None = None

    def __post_init__(self):
        if self.bin_size is not None and self.bin_size < 1:
            raise ValueError(f"the bin size must be at least 1, not {self.bin_size}")

    def feature(self, contig: Column) -> Column:
        """Return the feature name for a call on the given normalized contig."""
        bin_number = (
            None
            if self.bin_size is None
            else floor_div(col("start_pos"), self.bin_size)
        )
        return words.feature_name(contig, bin_number)

    def words_by_kind(self) -> dict[str, Column]:
        """Return the word expressions, keyed by kind, for the output of :func:`with_variant_words`."""
        word_cols = {"plain": col("word")}
        if self.zygosity_words:
            word_cols["zygosity"] = words.zygosity_word(col("word"), col("homozygous"))
        return word_cols

    def word_ids(self) -> Column:
        """Return an array of ids for :meth:`words_by_kind`. Its elements are null if the row has no word."""
        return array(*map(word_id, self.words_by_kind().values()))


WITH_ZYGOSITY = Encoding()
PLAIN_WORDS = Encoding(zygosity_words=False)


def with_variant_words(
    calls: DataFrame, encoding: Encoding = WITH_ZYGOSITY
) -> DataFrame:
    """Add ``sample_name``, ``normal_contig``, ``feature``, the plain ``word``, ``copies`` and ``homozygous``."""
    return words.with_variant_word_columns(calls).withColumns(
        {
            "sample_name": words.spelled("sample_key"),
            "normal_contig": col(words.CONTIG),
            "feature": encoding.feature(col(words.CONTIG)),
            "word": col(words.WORD),
            "copies": genotypes.copies(),
            "homozygous": genotypes.is_homozygous(),
        }
    )


def get_carrier_words(
    calls: DataFrame, encoding: Encoding = WITH_ZYGOSITY
) -> DataFrame:
    """Filter to calls that carry the alternate allele and apply :func:`with_variant_words`."""
    return with_variant_words(calls.filter(genotypes.has_alternate_allele()), encoding)


def list_words(calls: DataFrame, bin_size: int = words.DEFAULT_BIN_SIZE) -> DataFrame:
    """Return one row per unhashed word of each call, with its per-contig and binned feature names."""
    word_structs = (
        struct(lit(kind).alias("kind"), word.alias("word"))
        for kind, word in WITH_ZYGOSITY.words_by_kind().items()
    )
    binned_feature = (
        Encoding(bin_size=bin_size)
        .feature(col("normal_contig"))
        .alias("binned_feature")
    )
    return get_carrier_words(calls).select(
        "sample_name", "feature", binned_feature, inline(array(*word_structs)), "copies"
    )


def vocabulary(calls: DataFrame) -> DataFrame:
    """Return each word with its id and usage counts, so stored ids can be mapped back to variants."""
    counts = (
        list_words(calls)
        .groupBy("word")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("sample_name").alias("n_samples"),
        )
    )
    return counts.select(
        "word", word_id(col("word")).alias("word_id"), "occurrences", "n_samples"
    )


def partial_bags(calls: DataFrame, encoding: Encoding) -> DataFrame:
    """Hash and pre-aggregate words into partial bags per task, so the shuffle moves arrays rather than calls.

    Calls without a word produce an empty bag with a null feature, so their sample is not dropped.
    """
    words_or_nulls = [
        _when_carrier(word).alias(kind)
        for kind, word in encoding.words_by_kind().items()
    ]
    annotated_calls = with_variant_words(calls, encoding).withColumn(
        "feature", _when_carrier(col("feature"))
    )
    return build_partial_bags(annotated_calls.select(*BAG_KEY, *words_or_nulls))


def encode_records(
    calls: DataFrame,
    labels: DataFrame,
    encoding: Encoding = WITH_ZYGOSITY,
    partitions: int = 0,
) -> DataFrame:
    """Build one labelled record per sample in ``calls`` in a single shuffle, including samples with no words.

    Each task sorts all its samples' bags, so large inputs need ``partitions`` above the session default to avoid spill.
    """
    bags = merge_partial_bags(
        runtime.repartition_by(partial_bags(calls, encoding), "sample_name", partitions)
    )
    entry = when(col("feature").isNotNull(), struct("feature", "word_ids"))
    samples = bags.groupBy("sample_name").agg(
        sort_array(collect_list(entry)).alias("features")
    )
    return attach_labels(samples, labels, one_row_each=True).select(
        "sample_name", *get_label_columns(labels), "features"
    )


def encode_bags(
    calls: DataFrame, labels: DataFrame, encoding: Encoding = WITH_ZYGOSITY
) -> DataFrame:
    """Build one labelled row per sample and feature, so no task has to hold an entire sample.

    A sample with no words gets a single row with a null feature and an empty bag.
    """
    word_bags = merge_partial_bags(
        partial_bags(
            calls.filter(genotypes.has_alternate_allele()), encoding
        ).repartition(*BAG_KEY)
    )
    empty_bags = (
        calls.groupBy(words.spelled("sample_key").alias("sample_name"))
        .agg(bool_or(genotypes.has_alternate_allele()).alias("has_words"))
        .filter(~col("has_words"))
        .select("sample_name", array().cast("array<bigint>").alias("word_ids"))
    )
    bags = attach_labels(
        word_bags.unionByName(empty_bags, allowMissingColumns=True), labels
    )
    return bags.select(
        *BAG_KEY,
        *get_label_columns(labels),
        size("word_ids").cast("long").alias("n_words"),
        "word_ids",
    )


def encode_counts(
    calls: DataFrame, labels: DataFrame, encoding: Encoding = WITH_ZYGOSITY
) -> DataFrame:
    """Build labelled ``(feature, word_id, occurrences)`` rows, for bags too large to store as one array.

    There is one row per sample and word. A sample's calls without a word are counted under a null id.
    """
    counts = count_words(calls, encoding)
    return attach_labels(counts, labels).select(
        *BAG_KEY, *get_label_columns(labels), "word_id", "occurrences"
    )


def count_words(calls: DataFrame, encoding: Encoding, *extra_aggs: Column) -> DataFrame:
    """Compute ``word_id``, ``occurrences`` and any ``extra_aggs`` per sample, feature and word.

    Including the word in the grouping key spreads a skewed sample across partitions. Hashing runs after aggregation.
    """
    exploded_words = explode_outer(
        _when_carrier(array(*encoding.words_by_kind().values()))
    )
    annotated_calls = with_variant_words(calls, encoding).withColumn(
        "feature", _when_carrier(col("feature"))
    )
    counts = annotated_calls.withColumn("word", exploded_words).groupBy(
        *BAG_KEY, "word"
    )
    counts = counts.agg(count("*").alias("occurrences"), *extra_aggs)
    return counts.withColumn("word_id", word_id(col("word"))).drop("word")


def collect_bags(counts: DataFrame) -> DataFrame:
    """Aggregate ``(word_id, occurrences)`` rows into a sorted ``word_ids`` array per sample and feature."""
    entry = when(
        col("word_id").isNotNull(), struct(col("word_id").alias("value"), "occurrences")
    )
    return counts.groupBy(*BAG_KEY).agg(repeated(collect_list(entry)).alias("word_ids"))


def _when_carrier(value: Column) -> Column:
    """Return ``value`` for carrier calls, else null. Non-carrier rows are kept so their sample is not dropped."""
    return when(col("copies") > 0, value)
