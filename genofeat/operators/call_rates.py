"""Per-position call rates from rows that cover intervals of any length.

A sweep line avoids a range join between rows and positions. It finds where each sample's call state
changes, and a cumulative sum of those deltas gives the sample counts at every position.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    explode,
    forall,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from genofeat import runtime
from genofeat.functions import genotypes
from genofeat.functions.numbers import floor_div
from genofeat.functions.words import normal_contig
from genofeat.operators.relational import union_all

# Each level is a superset of the next: any call, a passing call, a passing call with an alternate allele.
LEVELS = COVERED, CALLED, VARIANT = "covered", "called", "variant"
BASES_PER_BIN = 2**22


def compute_call_rates(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """Count the samples in ``sites`` by call state at each contig and start in the nested table ``positions``.

    A call passes if it failed no filter and its genotype is non-empty and fully called. Each sample is counted
    once, in the first matching category: variant, reference, failed or uncovered.
    """
    calls = _normalize_contigs(sites).select(
        "contig", "start_pos", "end_pos", explode("calls").alias("call")
    )
    calls = calls.withColumn("sample", col("call.call_set_name")).dropna(
        subset="sample"
    )
    queries = _normalize_contigs(positions).select(
        "contig", col("start_pos").alias("at"), lit(True).alias("asked")
    )
    points = union_all([_compute_coverage_deltas(calls), queries], fill=True).groupBy(
        "contig", "at"
    )
    points = points.agg(bool_or("asked").alias("asked"), *_sums()).fillna(
        0, list(LEVELS)
    )
    points = points.withColumn("stretch", floor_div(col("at"), BASES_PER_BIN))
    actions = [
        lambda: runtime.checkpoint(points),
        calls.select("sample").distinct().count,
    ]
    points, n_samples = runtime.run_concurrently(sites.sparkSession, actions)

    # Compute the cumulative sum in two steps: within each bin of a contig, then across the bin totals.
    bin_window = Window.partitionBy("contig", "stretch").orderBy("at")
    contig_window = Window.partitionBy("contig").orderBy("stretch")
    offset = struct(
        *(
            (F.sum(level).over(contig_window) - col(level)).alias(level)
            for level in LEVELS
        )
    )
    bin_offsets = (
        points.groupBy("contig", "stretch")
        .agg(*_sums())
        .select("contig", "stretch", offset.alias("earlier"))
    )
    totals = {
        level: col("earlier")[level] + F.sum(level).over(bin_window) for level in LEVELS
    }
    return (
        points.join(bin_offsets, ["contig", "stretch"])
        .withColumns(totals)
        .filter("asked")
        .select(
            "contig",
            col("at").alias("start_pos"),
            col(VARIANT).alias("n_variant"),
            (col(CALLED) - col(VARIANT)).alias("n_reference"),
            (col(COVERED) - col(CALLED)).alias("n_failed"),
            (n_samples - col(COVERED)).alias("n_uncovered"),
            try_divide(CALLED, lit(n_samples)).alias("call_rate"),
        )
    )


def _normalize_contigs(sites: DataFrame) -> DataFrame:
    renamed = sites.withColumnRenamed("reference_name", "contig").dropna(
        subset="contig"
    )
    return renamed.withColumn("contig", normal_contig())


def _sums() -> list[Column]:
    return [F.sum(level).alias(level) for level in LEVELS]


def _compute_coverage_deltas(calls: DataFrame) -> DataFrame:
    """Emit +1 where a sample's coverage at each level starts and -1 where it ends, merging overlapping intervals."""
    call = col("call")
    is_complete = (size(call["genotype"]) > 0) & forall(
        call["genotype"], lambda allele: allele >= 0
    )
    is_passing = genotypes.failed_no_filter(call) & is_complete
    n_levels = when(
        is_passing, when(array_max(call["genotype"]) > 0, 3).otherwise(2)
    ).otherwise(1)
    signs = {"start_pos": 1, "end_pos": -1}
    bounds = (
        struct(col(name).alias("at"), lit(sign).alias("sign"))
        for name, sign in signs.items()
    )
    events = (
        calls.filter("start_pos < end_pos")
        .withColumn("height", n_levels)
        .select("*", inline(array(*bounds)))
    )
    deltas = {
        level: when(col("height") > rank, col("sign")).otherwise(0)
        for rank, level in enumerate(LEVELS)
    }
    net_deltas = (
        events.withColumns(deltas).groupBy("sample", "contig", "at").agg(*_sums())
    )

    def get_state_delta(level: str) -> Column:
        depth = F.sum(level).over(Window.partitionBy("sample", "contig").orderBy("at"))
        return ((depth > 0).cast("long") - (depth > col(level)).cast("long")).alias(
            level
        )

    return net_deltas.select("contig", "at", *map(get_state_delta, LEVELS))
