"""Column expressions that build variant words and their feature (bag) names from flat calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, substr, when

# Placeholder for nulls in words, sample names and labels.
NULL_TEXT = "None"
FEATURE_PREFIX = "variants_"
DEFAULT_BIN_SIZE = 1_000_000

AUTOSOMES = tuple(str(number) for number in range(1, 23))
AUTOSOME_FEATURES = tuple(FEATURE_PREFIX + contig for contig in AUTOSOMES)

# Contig aliases that need normalising.
PREFIXED_CONTIGS = tuple("chr" + contig for contig in (*AUTOSOMES, "X", "Y"))
MITOCHONDRIAL_CONTIGS = ("chrM", "chrMT", "M")

# Temporary columns holding a variant's normalised contig and its word without a zygosity suffix.
VARIANT_WORD_COLUMNS = CONTIG, WORD = "_contig", "_word"


def spelled(name: str) -> Column:
    """Cast the named column to string, replacing nulls with ``NULL_TEXT``."""
    return coalesce(col(name).cast("string"), lit(NULL_TEXT))


def normal_contig() -> Column:
    """Normalise contig names so that words match across cohorts. Unknown contigs are left unchanged."""
    contig = col("contig")
    return (
        when(contig.isin(*PREFIXED_CONTIGS), substr(contig, lit(len("chr") + 1)))
        .when(contig.isin(*MITOCHONDRIAL_CONTIGS), "MT")
        .otherwise(spelled("contig"))
    )


def variant_word(contig: Column) -> Column:
    """The variant's identity on the given normal contig, such as ``9_3500000_3500001_T_G``.

    The end is part of it because symbolic alleles such as ``<DEL>`` differ in nothing else.
    """
    return concat_ws(
        "_", contig, *map(spelled, ("start_pos", "end_pos", "ref_bases", "alt_bases"))
    )


def with_variant_word_columns(variants: DataFrame) -> DataFrame:
    """Add :data:`VARIANT_WORD_COLUMNS`, unless they were already computed at the site level."""
    if WORD in variants.columns:
        return variants
    return variants.withColumn(CONTIG, normal_contig()).withColumn(
        WORD, variant_word(col(CONTIG))
    )


def zygosity_word(word: Column, is_homozygous: Column) -> Column:
    """Append a zygosity suffix (``_hom`` or ``_het``) to a variant word."""
    return concat(word, when(is_homozygous, "_hom").otherwise("_het"))


def feature_name(contig: Column, bin_number: Column | None = None) -> Column:
    """Build the feature name for a normalised contig (``variants_9``) or one of its bins (``variants_9_3``)."""
    suffix = (
        []
        if bin_number is None
        else [lit("_"), coalesce(bin_number.cast("string"), lit(NULL_TEXT))]
    )
    return concat(lit(FEATURE_PREFIX), contig, *suffix)
