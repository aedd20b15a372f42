"""Convert between nested variant tables (one row per site) and flat calls (one row per sample)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from genofeat import schemas
from genofeat.cohorts import Cohort
from genofeat.functions import genotypes, words
from genofeat.functions.bags import repeated
from genofeat.operators.relational import broadcast_if_small, lookup_join


def extract_calls(sites: DataFrame, cohort: Cohort) -> DataFrame:
    """Flatten the calls that pass the cohort's filters into one row per alternate allele in the genotype."""
    return extract_for_encoding(sites, cohort).select(*schemas.CALLS_SCHEMA.names)


def extract_for_encoding(sites: DataFrame, cohort: Cohort) -> DataFrame:
    """Like :func:`extract_calls`, but add the variant word columns, computed per site rather than per call."""
    is_valid = (
        _genotype_has_alternate()
        & _is_complete(cohort)
        & _passes_quality_filter(cohort)
    )
    return (
        extract_all_calls(sites)
        .filter(is_valid)
        .select(*schemas.CALLS_SCHEMA.names, *words.VARIANT_WORD_COLUMNS)
    )


def extract_all_calls(sites: DataFrame) -> DataFrame:
    """Flatten every (call, alternate) pair, unfiltered, with its variant word columns and nested ``call``."""
    return _explode_calls(words.with_variant_word_columns(_variants(sites)))


def get_extraction_outcomes(sites: DataFrame, cohort: Cohort) -> DataFrame:
    """Return the first filter that rejects each (call, alternate) pair, or 'encoded' if none does."""
    outcome = (
        when(~_genotype_has_alternate(), "not_carried")
        .when(~_is_complete(cohort), "no_call")
        .when(~_passes_quality_filter(cohort), "low_quality")
        .when(~genotypes.has_alternate_allele(), "no_word")
        .otherwise("encoded")
    )
    return _explode_calls(_variants(sites)).select(outcome.alias("outcome"))


def restrict_to_known_sites(
    calls: DataFrame, panel_sites: DataFrame, contig_prefix: str | None = "chr"
) -> DataFrame:
    """Filter calls to variants in the panel, adding the number of matching panel rows as ``panel_matches``.

    ``contig_prefix`` is prepended to the panel's contig names to match the calls; None joins on
    normalized contig names instead. The panel repeats common sites for every batch of samples, so it
    is aggregated to one row per variant before the join.
    """
    if contig_prefix is None:
        call_contig = panel_contig = when(
            col("contig").isNotNull(), words.normal_contig()
        )
    else:
        call_contig = col("contig")
        panel_contig = concat(lit(contig_prefix), "contig")
    join_keys = ("shared_contig", "start_pos", "end_pos", "ref_bases", "alt_bases")
    panel_variants = _variants(panel_sites).withColumn("shared_contig", panel_contig)
    panel_counts = broadcast_if_small(
        panel_variants.groupBy(*join_keys).agg(count("*").alias("panel_matches"))
    )
    matched = lookup_join(
        calls.withColumn("shared_contig", call_contig), panel_counts, join_keys
    )
    return matched.select(*calls.columns, "panel_matches")


def repeat_per_match(known_calls: DataFrame) -> DataFrame:
    """Repeat each call ``panel_matches`` times, to reproduce records made with a plain inner join."""
    return known_calls.withColumn(
        "match", explode(sequence(lit(1), "panel_matches"))
    ).drop("match")


def nest_by_site(calls: DataFrame) -> DataFrame:
    """Group each sequencing run's carrier calls into nested sites with one alternate allele each.

    Duplicate calls are counted before any shuffle and expanded only in the output row, so a heavily
    duplicated call costs no more to shuffle and sort than a unique one.
    """
    site_keys = (
        "run_id",
        "reference_name",
        "start_pos",
        "end_pos",
        "reference_bases",
        "alt_bases",
    )
    call_counts = (
        calls.filter(genotypes.has_alternate_allele())
        .withColumns(
            {
                "reference_name": words.normal_contig(),
                "reference_bases": col("ref_bases"),
            }
        )
        .groupBy(
            *site_keys,
            words.spelled("sample_key").alias("call_set_name"),
            _to_biallelic("first_allele"),
            _to_biallelic("second_allele"),
        )
        .agg(count("*").alias("occurrences"))
    )
    first = col("first_allele")
    second = col("second_allele")
    is_haploid = first.isNull() | second.isNull()
    genotype = when(is_haploid, array(coalesce(first, second))).otherwise(
        array(first, second)
    )
    entry = struct(
        struct("call_set_name", genotype.alias("genotype")).alias("value"),
        "occurrences",
    )
    # The previous aggregation spreads each site's calls across partitions, so a map-side combine would not help.
    nested = (
        call_counts.repartition(*site_keys)
        .groupBy(*site_keys)
        .agg(repeated(collect_list(entry)).alias("calls"))
    )
    return nested.select(
        *site_keys[:-1], array("alt_bases").alias("alternate_bases"), "calls"
    )


def _variants(sites: DataFrame) -> DataFrame:
    """Explode sites into one row per alternate allele, using the flat call schema's column names."""
    fields = {
        "contig": col("reference_name"),
        "ref_bases": col("reference_bases"),
        "alt_bases": col("alternate"),
        "alt_num": (col("alt_offset") + 1).cast("long"),
    }
    return sites.select(
        "*", posexplode("alternate_bases").alias("alt_offset", "alternate")
    ).withColumns(fields)


def _explode_calls(variants: DataFrame) -> DataFrame:
    """Explode variants into one row per call, with both the flat call columns and the nested ``call``."""
    fields = {
        "sample_key": col("call.call_set_name"),
        "first_allele": get("call.genotype", 0).cast("long"),
        "second_allele": get("call.genotype", 1).cast("long"),
    }
    return (
        variants.withColumn("call", explode("calls")).drop("calls").withColumns(fields)
    )


def _genotype_has_alternate() -> Column:
    return coalesce(array_contains("call.genotype", col("alt_num")), lit(False))


def _is_complete(cohort: Cohort) -> Column:
    return (
        genotypes.is_fully_called(col("call")) if cohort.drops_no_calls else lit(True)
    )


def _passes_quality_filter(cohort: Cohort) -> Column:
    if cohort.quality_rule is None:
        return lit(True)
    return coalesce(cohort.quality_rule(col("call")), lit(False))


def _to_biallelic(allele: str) -> Column:
    """Recode an allele for a biallelic site: 1 for the row's alternate, -1 for a no-call, otherwise 0."""
    value = col(allele)
    return (
        when(value == col("alt_num"), 1)
        .when(value < 0, -1)
        .when(value >= 0, 0)
        .cast("long")
        .alias(allele)
    )
