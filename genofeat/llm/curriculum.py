"""Mix sources with weights that vary during training, using only DataFrame operations.

Training time runs from 0 to 1. The integral of a source's weight schedule determines its total word
count, and the integral up to a given time determines its cumulative target at that time. The source's
documents are concatenated in a fixed pseudorandom order, once per epoch. Each is scheduled at the time
when the cumulative target reaches its midpoint.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    element_at,
    first,
    forall,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    raise_error,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from genofeat.llm import frames
from genofeat.operators.relational import broadcast_if_small, with_row_number

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def build_annealed_schedule(docs: DataFrame, n_tiers: int = 3) -> DataFrame:
    """Build a schedule that assigns mean weights 1 to ``n_tiers`` to sources in round-robin order.

    Sources are sorted by code point, nulls last. Each weight starts closer to the middle tier and ends
    farther from it by the same amount, so training moves from a broad mix to the high-weight sources.
    """
    sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = col("place") % n_tiers + 1
    delta = (weight - (n_tiers + 1) / 2) / n_tiers
    return sources.select(
        "source", array(weight - delta, weight + delta).alias("weights")
    )


def plan_curriculum(
    docs: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    with_text: bool = True,
) -> DataFrame:
    """Return ``docs`` with ``size`` in words, ``source_size``, the source's ``target`` and training ``positions``.

    ``schedule`` has one row per ``source`` with ``weights`` at evenly spaced times from the start to the
    end of training, linearly interpolated; a single weight is constant. ``budget`` times the total word
    count is allocated to sources by mean weight. Each target is capped at ``max_epochs`` times the source
    size, and the excess is redistributed. ``positions`` holds one time per occurrence of the document, and
    the scheduled word count differs from the target by at most half a document.

    Null is treated as a regular source. Sources without a schedule or weight, and texts that are null or
    have no words, get no position. Every row counts as a document, even with a null or duplicate id. The
    order is deterministic: it depends on id, text and ``seed``, with ties broken by the other columns.
    Input columns pass through unless an output column has the same name. ``with_text=False`` drops the
    text so that it is not shuffled. Empty input produces an empty plan.
    """
    source = struct("source").alias("source")
    sort_key = xxhash64(frames.doc_id(), frames.text(), lit(seed)).alias("lot")
    df = frames.nest_input_columns(
        docs,
        source,
        sort_key,
        regexp_count(frames.text(), lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    if not with_text:
        df = df.withColumn("row", col("row").dropFields("text"))

    # Hash a source's n documents into sqrt(n) buckets, so both running totals below use windows of about sqrt(n) rows.
    bucket_counts = df.groupBy("source").agg(
        ceil(sqrt(count("*"))).alias("n_stretches")
    )
    df = df.join(broadcast_if_small(bucket_counts), "source").withColumn(
        "stretch", pmod("lot", "n_stretches")
    )
    buckets = frames.checkpoint_and_free_shuffles(
        df.groupBy("source", "stretch").agg(F.sum("size").alias("size"))
    )
    sources = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _allocate_source_targets(
        sources.join(_integrate_schedule(schedule), "source", "left"),
        budget,
        max_epochs,
    )
    buckets = buckets.select(
        "source",
        "stretch",
        _cumulative_words_before(["source"], ["stretch"]).alias("before"),
    )

    tiebreaker = xxhash64(col("row").dropFields("text").cast("string"))
    plan = df.withColumn(
        "within", _cumulative_words_before(["source", "stretch"], ["lot", tiebreaker])
    )
    plan = plan.join(
        broadcast_if_small(buckets.join(sources, "source")), ["source", "stretch"]
    )
    midpoint = col("before") + col("within") + col("size") / 2
    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: midpoint + epoch * col("source_size"),
    )
    scheduled = F.filter(
        midpoints, lambda offset: (col("size") > 0) & (offset < col("target"))
    )
    plan = plan.withColumn(
        "positions",
        transform(
            scheduled, lambda offset: _invert_cumulative_weight(offset / col("target"))
        ),
    )
    return frames.restore_input_columns(
        plan, "size", "source_size", "target", "positions"
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Return one row per document occurrence, with ``epoch`` and ``position``, globally sorted by position."""
    exploded = frames.nest_input_columns(
        plan.drop("epoch", "position"),
        posexplode("positions").alias("epoch", "position"),
    )
    return (
        frames.restore_input_columns(exploded, "epoch", "position")
        .drop("positions")
        .orderBy("position", "doc_id")
    )


def _cumulative_words_before(
    partition_by: list[str], order_by: list[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return at least two validated ``weights`` per source, with the cumulative integral at each in ``areas``."""
    by_source = schedule.groupBy("source").agg(
        count("*").alias("n_rows"), first("weights").alias("weights")
    )
    weights = col("weights").cast("array<double>")
    is_valid = (
        (col("n_rows") == 1)
        & (size(weights) > 0)
        & forall(weights, lambda w: w.between(0, 1e300))
    )
    validated = (
        when(is_valid & (size(weights) == 1), concat(weights, weights))
        .when(is_valid, weights)
        .otherwise(
            raise_error(
                "a schedule needs one row per source, with finite weights from 0 up"
            )
        )
    )
    n_segments = size("weights") - 1

    def accumulate_area(acc: Column, segment: Column) -> Column:
        segment_area = (get("weights", segment) + get("weights", segment + 1)) / (
            2 * n_segments
        )
        return array_append(acc, get(acc, segment) + segment_area)

    areas = aggregate(
        sequence(lit(0), n_segments - 1),
        array(lit(0.0)).cast("array<double>"),
        accumulate_area,
    )
    return by_source.select(
        struct("source").alias("source"), validated.alias("weights")
    ).withColumn("areas", areas)


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, iteratively redistributing the excess from capped sources."""
    sources = frames.checkpoint_and_free_shuffles(sources)
    weight = coalesce(element_at("areas", -1), lit(0.0))
    limit = max_epochs * col("source_size")
    rate = 0.0
    while True:
        is_capped = weight * rate > limit
        remaining_words = budget * F.sum("source_size") - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        (next_rate,) = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= rate:
            return sources.withColumn(
                "target", least(weight * rate, limit.cast("double"))
            )
        rate = next_rate


def _invert_cumulative_weight(fraction: Column) -> Column:
    """Return the time at which a source reaches ``fraction`` of its target, by inverting a piecewise quadratic."""
    n_segments = size("weights") - 1
    area = fraction * element_at("areas", -1)
    segment = (
        size(F.filter("areas", lambda cumulative_area: cumulative_area < area)) - 1
    )
    weight = get("weights", segment)
    remainder = (area - get("areas", segment)) * n_segments
    slope = get("weights", segment + 1) - weight
    interpolated_weight = sqrt(
        greatest(weight * weight + 2 * slope * remainder, lit(0.0))
    )
    return (segment + 2 * remainder / (weight + interpolated_weight)) / n_segments
