"""Allele frequencies by population, and statistics derived from them.

Only autosomes are used, because they are diploid in every sample.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    row_number,
    try_divide,
    when,
)

from genofeat import runtime
from genofeat.functions.numbers import exact_product
from genofeat.functions.words import AUTOSOMES
from genofeat.linalg.batches import as_matrix
from genofeat.operators.encode import with_variant_words
from genofeat.operators.relational import broadcast_if_small, lookup_join


@dataclass(frozen=True)
class AlleleCounts:
    """``(word, group, carriers, allele_count)`` rows, and the name and size of each group of the label ``target``.

    The number of rare variants grows with the number of calls, so the shuffle partition count,
    ``partitions``, scales with it.
    """

    counts: DataFrame
    target: str
    groups: tuple[str, ...]
    sizes: list[int]
    partitions: int = 0

    def frequencies(self) -> DataFrame:
        """Return the allele frequency of each variant in each group where it occurs."""
        n_members = self._size_of("group")
        return self.counts.select(
            "word",
            self._name_of("group").alias(self.target),
            n_members.alias("n_members"),
            "carriers",
            "allele_count",
            (col("allele_count") / (2 * n_members)).alias("frequency"),
        )

    def informative_markers(self, per_group: int) -> DataFrame:
        """Return the variants whose frequency in each group most exceeds the pooled frequency in the other groups."""
        comparison = runtime.repartition_by(
            self.frequencies(), "word", self.partitions
        ).withColumns(
            {
                "other_alleles": F.sum("allele_count").over(Window.partitionBy("word"))
                - col("allele_count"),
                "other_members": greatest(sum(self.sizes) - col("n_members"), lit(1)),
            }
        )
        # Frequency differences within a group share a denominator, so ranking by numerator is exact.
        numerator = exact_product(
            col("allele_count"), col("other_members")
        ) - exact_product(col("other_alleles"), col("n_members"))
        ranked = comparison.select(
            self.target,
            row_number()
            .over(Window.partitionBy(self.target).orderBy(numerator.desc(), "word"))
            .alias("marker_rank"),
            "word",
            col("frequency").alias("frequency_inside"),
            (col("other_alleles") / (2 * col("other_members"))).alias(
                "frequency_outside"
            ),
        )
        return ranked.filter(col("marker_rank") <= per_group)

    def distances(self) -> DataFrame:
        """Compute Hudson's Fst, as a ratio of sums over variants, for every pair of non-empty groups.

        The pairwise sums are products of the variant-by-group frequency matrix with itself,
        computed per partition and then aggregated.
        """
        sizes = np.array(self.sizes)
        group = col("group")
        count = col("allele_count")
        allele_sums = (
            F.sum(when(group == code, count).otherwise(0)) for code in range(len(sizes))
        )
        by_word = runtime.repartition_by(self.counts, "word", self.partitions)
        per_variant = (
            by_word.groupBy("word")
            .agg(array(*allele_sums).alias("alleles"))
            .select("alleles")
        )
        zero_row = per_variant.sparkSession.range(1, numPartitions=1).select(
            lit([0] * len(sizes)).alias("alleles")
        )
        partial_sums = per_variant.union(zero_row).mapInArrow(
            lambda batches: _compute_pairwise_sums(batches, sizes),
            "a long, b long, n long, between double, total double",
        )
        totals = partial_sums.groupBy("a", "b").agg(
            F.sum("n").alias("n_variants"),
            try_divide(F.sum("between"), F.sum("total")).alias("fst"),
        )
        return totals.select(
            *(self._name_of(side).alias(f"{self.target}_{side}") for side in "ab"),
            *(self._size_of(side).alias(f"members_{side}") for side in "ab"),
            "n_variants",
            "fst",
        )

    def _name_of(self, code_column: str) -> Column:
        return lit(list(self.groups))[col(code_column)]

    def _size_of(self, code_column: str) -> Column:
        return lit(self.sizes)[col(code_column)].cast("long")


def count_alleles(
    calls: DataFrame, labels: DataFrame, target: str, groups: Sequence[str]
) -> AlleleCounts:
    """Count carriers and allele copies per variant and label group in a single pass over the calls.

    ``groups`` names the groups to include, indexed by their code in the label column ``target``. A group's
    members are its samples with at least one call. A member's dosage for a variant is the maximum
    allele copy count across its rows.
    """
    members = labels.select(
        "sample_name", col(target).cast("int").alias("group")
    ).filter(col("group").between(0, len(groups) - 1))
    # Emit a null sentinel word for every member, so that its carrier counts give the group sizes.
    is_autosomal_carrier = (col("copies") > 0) & col("normal_contig").isin(*AUTOSOMES)
    words = when(is_autosomal_carrier, array("word", lit(None))).otherwise(
        array(lit(None))
    )
    dosages = (
        with_variant_words(calls.filter(col("sample_key").isNotNull()))
        .select("sample_name", "copies", explode(words).alias("word"))
        .groupBy("sample_name", "word")
        .agg(F.max("copies").alias("dose"))
    )
    counts = (
        lookup_join(dosages, broadcast_if_small(members), ["sample_name"])
        .groupBy("word", "group")
        .agg(F.count("*").alias("carriers"), F.sum("dose").alias("allele_count"))
    )
    with runtime.small_tasks(calls) as partitions:
        counts = runtime.checkpoint(counts)
    size_by_group = dict(
        counts.filter(col("word").isNull()).select("group", "carriers").collect()
    )
    sizes = [size_by_group.get(code, 0) for code in range(len(groups))]
    return AlleleCounts(
        counts.filter(col("word").isNotNull()), target, tuple(groups), sizes, partitions
    )


def _compute_pairwise_sums(
    batches: Iterator[pa.RecordBatch], group_sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    n_chromosomes = 2 * np.maximum(group_sizes, 1)
    a, b = np.nonzero(np.triu(np.outer(group_sizes > 0, group_sizes > 0), 1))
    for batch in batches:
        p = as_matrix(batch["alleles"], len(group_sizes)) / n_chromosomes
        is_absent = (p == 0).astype(np.float64)
        mismatch_sums = p.T @ (1 - p)
        within = np.diag(mismatch_sums) * n_chromosomes / (n_chromosomes - 1)
        total = mismatch_sums[a, b] + mismatch_sums[b, a]
        n_variants = len(p) - (is_absent.T @ is_absent)[a, b].astype(np.int64)
        between = total - within[a] - within[b]
        yield pa.record_batch(
            {"a": a, "b": b, "n": n_variants, "between": between, "total": total}
        )
