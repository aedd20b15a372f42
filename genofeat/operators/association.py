"""Per-variant association tests for a binary trait, stratified by a covariate such as ancestry."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, try_divide

# Counts for one stratum: (case carriers, control carriers, total cases, total controls).
Stratum = tuple[Column, Column, int, int]


def run_association_tests(samples: DataFrame, n_strata: int) -> DataFrame:
    """Compute crude and stratum-adjusted Mantel-Haenszel odds ratios and chi-square statistics per word id.

    ``samples`` needs ``is_case``, a zero-based ``stratum`` and deduplicated ``word_ids``, and is scanned twice.
    Single-sample strata are uninformative, and a statistic with a zero denominator is null.
    """
    sizes = {
        (row[0], row[1]): row[2]
        for row in samples.groupBy("stratum", "is_case").count().collect()
    }
    cells = {
        (stratum, is_case): f"n_{stratum}_{is_case}"
        for stratum in range(n_strata)
        for is_case in (True, False)
    }
    carrier_counts = (
        count_if((col("stratum") == stratum) & (col("is_case") == is_case)).alias(name)
        for (stratum, is_case), name in cells.items()
    )
    by_word = samples.select(
        "stratum", "is_case", explode("word_ids").alias("word_id")
    ).groupBy("word_id")

    def pool(*strata: int) -> Stratum:
        outcome_groups = [
            [(stratum, is_case) for stratum in strata] for is_case in (True, False)
        ]
        carrier_totals = (
            sum(col(cells[cell]) for cell in group) for group in outcome_groups
        )
        return *carrier_totals, *(
            sum(sizes.get(cell, 0) for cell in group) for group in outcome_groups
        )

    pooled = pool(*range(n_strata))
    columns = {"case_carriers": pooled[0], "control_carriers": pooled[1]}
    columns |= _mantel_haenszel("crude", [pooled]) | _mantel_haenszel(
        "adjusted", list(map(pool, range(n_strata)))
    )
    return by_word.agg(*carrier_counts).withColumns(columns).select("word_id", *columns)


def _mantel_haenszel(prefix: str, strata: list[Stratum]) -> Mapping[str, Column]:
    concordant = discordant = deviation = variance = lit(0.0)
    for case_carriers, control_carriers, n_cases, n_controls in strata:
        if (n := n_cases + n_controls) > 1:
            a = case_carriers.cast("double")
            c = control_carriers.cast("double")
            concordant = concordant + a * (n_controls - c) / n
            discordant = discordant + (n_cases - a) * c / n
            deviation += (a * n_controls - c * n_cases) / n
            variance += (
                (a + c) * (n - a - c) * (n_cases * n_controls / (n * n * (n - 1)))
            )
    return {
        f"{prefix}_odds_ratio": try_divide(concordant, discordant),
        f"{prefix}_chi_square": try_divide(F.pow(deviation, 2), variance),
    }
