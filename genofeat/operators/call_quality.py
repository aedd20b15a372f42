"""Quality checks that detect invalid rows, failed samples, run drift and sample swaps before encoding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    least,
    try_divide,
    when,
)

from genofeat import runtime
from genofeat.functions import genotypes
from genofeat.functions.labels import UNKNOWN_CODE
from genofeat.operators.encode import get_carrier_words, with_variant_words
from genofeat.operators.relational import broadcast_if_small, lookup_join

VALID_VERDICT = "ok"


def with_verdict(calls: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first validation check each flat call fails, or 'ok'."""

    def is_blank(name: str) -> Column:
        return col(name).isNull() | (col(name) == "")

    verdict = (
        when(is_blank("sample_key"), "no_sample")
        .when(is_blank("contig"), "no_contig")
        .when(
            (col("start_pos") < 0) | (col("end_pos") <= col("start_pos")),
            "bad_position",
        )
        .when(is_blank("ref_bases") | is_blank("alt_bases"), "no_bases")
        .when(col("alt_num") < 1, "bad_alt_num")
        .when(
            col("first_allele").isNull() & col("second_allele").isNull(), "no_genotype"
        )
        .otherwise(VALID_VERDICT)
    )
    return calls.withColumn("verdict", verdict)


def profile_samples(calls: DataFrame) -> DataFrame:
    """Compute no-call, zygosity and distinct variant counts and the transition/transversion ratio per sample."""
    is_carrier = col("copies") > 0
    transitions, transversions = (
        count_if(is_carrier & condition)
        for condition in (genotypes.is_transition(), genotypes.is_transversion())
    )
    by_sample = with_variant_words(calls).groupBy("sample_name")
    return by_sample.agg(
        count("*").alias("n_rows"),
        count_if(genotypes.has_no_call()).alias("no_call_rows"),
        count_if(is_carrier & col("homozygous")).alias("hom_rows"),
        count_if(is_carrier & ~col("homozygous")).alias("het_rows"),
        count_distinct(when(is_carrier, col("word"))).alias("distinct_variants"),
        try_divide(transitions, transversions).alias("ti_tv"),
    )


def compute_replicate_concordance(calls: DataFrame) -> DataFrame:
    """Compute each replicate run's concordance with its sample's majority-vote consensus of variant words.

    Runs are compared with the consensus rather than pairwise, so the cost stays linear even for
    a control sample included in every run.
    """
    carriers = get_carrier_words(calls.filter(col("sample_key") != ""))
    run_counts = carriers.groupBy("sample_key").agg(
        count_distinct("run_id").alias("n_replicates")
    )
    replicates = lookup_join(
        carriers,
        broadcast_if_small(run_counts.filter(col("n_replicates") > 1)),
        ["sample_key"],
    )
    replicate_key = ("sample_key", "run_id", "n_replicates")
    words = runtime.checkpoint(replicates.select(*replicate_key, "word").distinct())

    word_counts = words.groupBy("sample_key", "word", "n_replicates").count()
    consensus = word_counts.filter(2 * col("count") > col("n_replicates")).select(
        "sample_key", "word", "count"
    )
    match_counts = (
        lookup_join(words, consensus, ["sample_key", "word"], "left")
        .groupBy(*replicate_key)
        .agg(count("*").alias("n_words"), count("count").alias("matched"))
    )
    consensus_sizes = consensus.groupBy("sample_key").agg(
        count("*").alias("n_consensus")
    )
    counts = lookup_join(match_counts, consensus_sizes, ["sample_key"], "left").fillna(
        0, "n_consensus"
    )
    matched = col("matched")
    extra = col("n_words") - matched
    missed = col("n_consensus") - matched
    return counts.select(
        *replicate_key,
        matched,
        extra.alias("extra"),
        missed.alias("missed"),
        (matched / (matched + extra + missed)).alias("concordance"),
    )


def check_sex(calls: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare each sample's recorded gender code with the code inferred from its sex chromosomes.

    Variants on Y are evidence for code 0; heterozygous variants on X are evidence for code 1.
    """
    contig = col("normal_contig")
    allele1 = col("first_allele")
    allele2 = col("second_allele")
    is_informative = (contig == "Y") | (
        (contig == "X") & (allele1 >= 0) & (allele2 >= 0) & (allele1 != allele2)
    )
    is_informative &= col("copies") > 0
    evidence_cols = [
        when(is_informative, col(name)).alias(name)
        for name in ("normal_contig", "word")
    ]
    counts = (
        with_variant_words(calls.filter(col("sample_key").isNotNull()))
        .select("sample_key", *evidence_cols)
        .distinct()
        .groupBy("sample_key")
        .agg(
            count_if(contig == "Y").alias("y_variants"),
            count_if(contig == "X").alias("x_het_variants"),
        )
    )
    recorded = labels.select(
        col("sample_name").alias("sample_key"), col("gender").alias("recorded_gender")
    )
    y = col("y_variants")
    x = col("x_het_variants")
    joined = (
        counts.withColumn(
            "inferred_gender",
            when(y > x, 0).when(x > y, 1).otherwise(UNKNOWN_CODE).cast("long"),
        )
        .join(recorded, "sample_key", "left")
        .fillna(UNKNOWN_CODE, "recorded_gender")
    )
    both_known = least("inferred_gender", "recorded_gender") != UNKNOWN_CODE
    return joined.withColumn(
        "mismatch", both_known & (col("inferred_gender") != col("recorded_gender"))
    )
