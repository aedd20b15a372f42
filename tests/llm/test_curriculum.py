"""Tests that the curriculum meets its per-source targets and follows its weight schedule."""

from collections import Counter, defaultdict

import pytest

from genofeat.llm.curriculum import (
    build_annealed_schedule,
    plan_curriculum,
    build_training_order,
)
from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.brute_force import split_words
from tests.llm.invented import Doc, documents


def make_schedule_df(spark, *rows):
    return spark.createDataFrame(rows, "source string, weights array<double>")


def compute_expected_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sources)
    }, {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if weight * rate > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * rate for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_edge_case_plan_meets_targets_regardless_of_partitioning(odd_docs, odd_rows):
    schedule = build_annealed_schedule(odd_docs)
    plan = collect_rows(plan_curriculum(odd_docs, schedule))
    assert_same_rows(
        collect_rows(plan_curriculum(odd_docs.repartition(5), schedule)), plan
    )
    assert len(plan) == len(odd_rows) and {row["lot"] for row in plan} == {"own"}

    by_source = defaultdict(list)
    for row in plan:
        assert row["size"] == len(split_words(row["text"])) and len(
            row["positions"]
        ) <= 3 * bool(row["size"])
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in rows
        )
        sampled_words = sum(row["size"] * len(row["positions"]) for row in rows)
        assert abs(sampled_words - target) <= max(row["size"] for row in rows) / 2


def test_source_sampling_follows_weight_schedule(spark):
    sources = ["rising", "falling", "steady", "late", "unscheduled"]
    docs = documents(spark, [Doc(n, "two words", sources[n % 5]) for n in range(2_000)])
    schedule = make_schedule_df(
        spark,
        ("rising", [0.0, 2.0]),
        ("falling", [2.0, 0.0]),
        ("steady", [1.0]),
        ("late", [0.0, 0.0, 4.0]),
    )
    ordered_df = build_training_order(plan_curriculum(docs, schedule))
    samples = collect_rows(ordered_df)
    assert [row["position"] for row in samples] == sorted(
        row["position"] for row in samples
    )
    for progress in (0.25, 0.5, 0.75, 1.0):
        counts = Counter(
            row["source"] for row in samples if row["position"] <= progress
        )
        expected_shares = [
            progress**2,
            2 * progress - progress**2,
            progress,
            max(2 * progress - 1, 0) ** 2,
            0,
        ]
        assert [counts[source] for source in sources] == pytest.approx(
            [500 * share for share in expected_shares], abs=1
        )
    assert Counter(row["epoch"] for row in samples if row["source"] == "steady") == {
        0: 400,
        1: 100,
    }

    plan = get_executed_plan(ordered_df)
    assert "rangepartitioning" in plan and not any(
        term in plan for term in ("Python", "Arrow", "SinglePartition")
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = documents(spark, [Doc(1, "a b c", "x"), Doc(2, "d", None)])
    plan = plan_curriculum(
        docs,
        make_schedule_df(spark, ("x", [1.0]), (None, [5.0])),
        budget=9,
        max_epochs=2,
    )
    assert {
        (row["doc_id"], row["target"], len(row["positions"]))
        for row in collect_rows(plan)
    } == {(1, 6, 2), (2, 2, 2)}


@pytest.mark.parametrize(
    "rows",
    [[("web", [-1.0])], [("web", [1.0, None])], [("web", [1.0]), ("web", [2.0])]],
)
def test_rejects_invalid_schedule(spark, rows):
    with pytest.raises(Exception, match="one row per source"):
        plan_curriculum(documents(spark, [Doc(1, "a")]), make_schedule_df(spark, *rows))


def test_empty_input_returns_empty_training_order(no_docs):
    assert (
        collect_rows(
            build_training_order(
                plan_curriculum(no_docs, build_annealed_schedule(no_docs))
            )
        )
        == []
    )
