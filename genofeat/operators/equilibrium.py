"""Hardy-Weinberg equilibrium tests for detecting miscalled variants."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    try_divide,
    when,
)

from genofeat import runtime
from genofeat.functions.words import AUTOSOMES
from genofeat.operators.encode import with_variant_words
from genofeat.operators.extract import extract_all_calls
from genofeat.operators.relational import broadcast_if_small, lookup_join

GENOTYPES = ("no_copy", "one_copy", "two_copies")

# Outcomes whose log-probabilities are within this tolerance are treated as equally likely.
ROUNDING_TOLERANCE = 1e-7


def run_hardy_weinberg_tests(
    sites: DataFrame, labels: DataFrame, label_col: str, groups: Sequence[str]
) -> DataFrame:
    """Count genotypes and run an exact test for each autosomal variant in each ``label_col`` group.

    Only fully called diploid genotypes are used. A sample with calls at the variant but no such genotype
    is ``uncalled``; a sample with no call there is treated as homozygous reference. A group gets a row when
    any of its samples is a carrier or uncalled. ``het_deficit`` is the fraction of expected heterozygotes
    that are missing: negative for an excess, and null if only one allele was observed.
    """
    counts = _count_genotypes(sites, labels, label_col, groups)
    n_ref, n_alt = (
        col("one_copy") + 2.0 * col(name) for name in ("no_copy", "two_copies")
    )
    het_deficit = 1 - try_divide(col("one_copy") * (n_ref + n_alt), n_ref * n_alt)
    p_value = arrow_udf(lambda *columns: _compute_p_values(*columns), "double")(
        *GENOTYPES
    )
    return counts.withColumns({"het_deficit": het_deficit, "p_value": p_value})


def exact_p_value(n_hom_ref: int, n_het: int, n_hom_alt: int) -> float:
    """Return the two-sided exact p-value of the heterozygote count given the allele counts (Wigginton et al., 2005)."""
    n_ref = n_het + 2 * n_hom_ref
    n_alt = n_het + 2 * n_hom_alt
    het_counts = np.arange(n_het % 2, min(n_ref, n_alt), 2, dtype=float)
    recurrence_ratios = (
        (n_ref - het_counts)
        * (n_alt - het_counts)
        / ((het_counts + 1) * (het_counts + 2))
    )
    log_weights = np.cumulative_sum(np.log(recurrence_ratios), include_initial=True)
    weights = np.exp(log_weights - log_weights.max())
    return (
        weights[log_weights <= log_weights[n_het // 2] + ROUNDING_TOLERANCE].sum()
        / weights.sum()
    )


def _compute_p_values(*counts: pa.Array) -> pa.Array:
    """Compute p-values once per distinct triple of genotype counts, since most variants are rare and share counts."""
    triples, inverse = np.unique(np.column_stack(counts), axis=0, return_inverse=True)
    return pa.array(
        np.array([exact_p_value(*triple) for triple in triples.tolist()])[inverse]
    )


def _count_genotypes(
    sites: DataFrame, labels: DataFrame, label_col: str, groups: Sequence[str]
) -> DataFrame:
    group = col(label_col).cast("int").alias("group")
    sample_groups = labels.select("sample_name", group).filter(
        col("group").between(0, len(groups) - 1)
    )
    is_called = (
        (size("call.genotype") == 2)
        & (col("first_allele") >= 0)
        & (col("second_allele") >= 0)
    )
    # Add a null sentinel word for every sample, so its aggregated rows hold the group sizes.
    is_autosomal = col("normal_contig").isin(*AUTOSOMES)
    words = when(is_autosomal, array("word", lit(None))).otherwise(array(lit(None)))
    dosages = (
        with_variant_words(
            extract_all_calls(sites).filter(col("sample_key").isNotNull())
        )
        .select(
            "sample_name",
            when(is_called, col("copies")).alias("dose"),
            explode(words).alias("word"),
        )
        .groupBy("sample_name", "word")
        .agg(F.max("dose").alias("dose"))
    )
    conditions = {
        "one_copy": col("dose") == 1,
        "two_copies": col("dose") == 2,
        "uncalled": col("dose").isNull(),
    }
    counts = lookup_join(
        dosages, broadcast_if_small(sample_groups), ["sample_name"]
    ).groupBy("word", "group")
    counts = counts.agg(
        count("*").alias("n"),
        *(count_if(cond).alias(name) for name, cond in conditions.items()),
    )
    with runtime.small_tasks(sites):
        counts = runtime.checkpoint(counts)

    sizes = dict(counts.filter(col("word").isNull()).select("group", "n").collect())
    group_sizes = lit([sizes.get(code, 0) for code in range(len(groups))])
    n_non_ref = sum(map(col, conditions))
    return counts.filter(col("word").isNotNull() & (n_non_ref > 0)).select(
        "word",
        lit(list(groups))[col("group")].alias(label_col),
        (group_sizes[col("group")] - n_non_ref).alias("no_copy"),
        *conditions,
    )
