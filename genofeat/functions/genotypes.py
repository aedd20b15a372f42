"""Column expressions for genotypes.

The quality rules apply to one element of a nested table's ``calls`` array. The other functions read
the columns of a flat call row (:data:`genofeat.schemas.CALLS_SCHEMA`).
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    least,
    lit,
    when,
)

BASES = ("A", "C", "G", "T")
PURINES = ("A", "G")

# Platform-specific values indicating that a call passed quality control.
HIGH_QUALITY = "VQHIGH"
PASSING_FILTERS = ("PASS", ".")
RELIABLE_LEVELS = ("", "1", "2", "3", "4", "5", "6", "7", "8", "9")


def is_fully_called(call: Column) -> Column:
    """Check that the genotype has no uncalled alleles. Nulls do not count as no-calls."""
    return coalesce(array_min(call["genotype"]) >= 0, lit(True))


def has_high_quality_alleles(call: Column) -> Column:
    """Check that both alleles are high quality. The second quality may be null, as in haploid calls."""
    allele2_quality = coalesce(call["allele2_variant_quality"], lit(HIGH_QUALITY))
    return (call["allele1_variant_quality"] == HIGH_QUALITY) & (
        allele2_quality == HIGH_QUALITY
    )


def failed_no_filter(call: Column) -> Column:
    """Check that the call has no failed filters. Null or empty ``filters`` count as passing."""
    failed_filters = call["filters"]
    for passing_value in PASSING_FILTERS:
        failed_filters = array_remove(failed_filters, passing_value)
    return array_max(failed_filters).isNull()


def has_reliable_level(call: Column) -> Column:
    """Check that the filter level is above zero or empty (ungraded samples)."""
    return call["fl"].isin(*RELIABLE_LEVELS)


def copies() -> Column:
    """Return the dosage of the row's alternate allele: 0, 1 or 2."""
    first, second = (
        when(col(allele) == col("alt_num"), 1).otherwise(0)
        for allele in ("first_allele", "second_allele")
    )
    return first + second


def has_alternate_allele() -> Column:
    """Check whether the sample carries the row's alternate allele."""
    return copies() > 0


def is_homozygous() -> Column:
    """Check whether both alleles are non-null and equal. Haploid calls count as heterozygous."""
    return coalesce(col("first_allele") == col("second_allele"), lit(False))


def has_no_call() -> Column:
    """Check whether either allele is a no-call."""
    return coalesce(least("first_allele", "second_allele") < 0, lit(False))


def is_snv() -> Column:
    """Check for a single-nucleotide variant: the reference and alternate are each one known base."""
    return col("ref_bases").isin(*BASES) & col("alt_bases").isin(*BASES)


def is_transition() -> Column:
    """Check for a substitution between the two purines or between the two pyrimidines."""
    return is_snv() & (col("ref_bases") != col("alt_bases")) & ~is_transversion()


def is_transversion() -> Column:
    """Check for a substitution between a purine and a pyrimidine, in either direction."""
    return is_snv() & (
        col("ref_bases").isin(*PURINES) != col("alt_bases").isin(*PURINES)
    )
