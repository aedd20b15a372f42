"""Tests for broadcast and partitioned keyed matrices, using dense NumPy as the reference."""

import weakref
from contextlib import nullcontext
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, explode

from genofeat import runtime, schemas
from genofeat.functions.vectors import BUCKET_VECTOR
from genofeat.linalg import blocks, sums
from genofeat.linalg.batches import keyed_noise, there_and_back
from genofeat.linalg.matrix import (
    MATRIX_ROW_SCHEMA,
    BroadcastMatrix,
    PartitionedMatrix,
    load_matrix,
)
from tests.compare import get_executed_plan
from tests.invented import frame

RNG = np.random.default_rng(0)
KEYS = np.array([0, 2, 3, 7, 8, 11])
WEIGHTS = np.zeros((12, 3))
WEIGHTS[KEYS] = RNG.normal(size=(len(KEYS), 3))
INPUTS = RNG.normal(size=(9, 12)) * (RNG.random((9, 12)) < 0.4)
INPUTS[4], INPUTS[:, 7] = 0, 0


@pytest.fixture(params=[BroadcastMatrix, PartitionedMatrix])
def matrix(request, spark, no_broadcasts):
    weights_df = frame(
        spark,
        [{"key": key, "row": WEIGHTS[key]} for key in KEYS[::-1]],
        MATRIX_ROW_SCHEMA,
    )
    with no_broadcasts() if request.param is PartitionedMatrix else nullcontext():
        loaded = load_matrix(weights_df, 3)
        assert isinstance(loaded, request.param)
        yield loaded


@pytest.fixture
def records(spark):
    rows = [
        {
            "number": i,
            "vector": {
                "indices": np.flatnonzero(row).tolist(),
                "weights": row[row != 0],
            },
        }
        for i, row in enumerate(INPUTS)
    ]
    return frame(
        spark, rows, schemas.build_struct(number=schemas.LONG, vector=BUCKET_VECTOR)
    )


def dense(df, order_col: str, value_col: str) -> np.ndarray:
    return np.array([row[value_col] for row in df.orderBy(order_col).collect()])


def pack_records(records_df, part=None):
    vectors_df = records_df.withColumnRenamed("vector", "features").coalesce(2)
    return blocks.pack_blocks(
        vectors_df, lambda features: features, [col("number")], part
    )


def test_blocks_track_record_counts_key_counts_and_part_assignment(records):
    with blocks.cached_blocks(
        pack_records(records, col("number") % 2), pack_records(records.limit(0))
    ) as (table, empty_table):
        key_counts = dict(table.common_keys(3).collect())
        part_assignments = table.frame.select(
            "part", explode(col("inputs")[0])
        ).collect()
    assert key_counts == {
        key: count for key, count in enumerate((INPUTS != 0).sum(axis=0)) if count >= 3
    }
    assert sorted(part_assignments) == sorted((i % 2, i) for i in range(len(INPUTS)))
    assert (table.n_records, empty_table.n_records) == (len(INPUTS), 0)


def test_multiply(matrix, records):
    assert dense(
        matrix.multiply(records, "out", np.tanh), "number", "out"
    ) == pytest.approx(np.tanh(INPUTS @ WEIGHTS))


def test_multiply_does_not_use_broadcast_join(matrix, records):
    assert "BroadcastHashJoin" not in get_executed_plan(
        matrix.multiply(records, "out", np.asarray)
    )


def test_multiply_by_segments(matrix, records):
    expected = np.hstack(
        [
            INPUTS[:, start : start + 4] @ WEIGHTS[start : start + 4]
            for start in (0, 4, 8)
        ]
    )
    products_df = matrix.multiply(
        records, "out", np.asarray, segments=3, segment_size=4
    )
    assert dense(products_df, "number", "out") == pytest.approx(expected)


@pytest.mark.parametrize(
    ("cells_per_block", "dense_share"), [(blocks.CELLS_PER_BLOCK, 0.3), (8, 0)]
)
def test_feed_back_computes_gradient_and_totals(
    matrix, records, monkeypatch, cells_per_block, dense_share
):
    def compute_output_grads(products, record_ids):
        return products[:, :2] * record_ids[:, None], np.array(
            [products.sum(), record_ids.sum()]
        )

    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", cells_per_block)
    monkeypatch.setattr("genofeat.linalg.batches.DENSE_SHARE", dense_share)
    with blocks.cached_blocks(pack_records(records)) as (table,):
        gradient, totals = matrix.feed_back(table, compute_output_grads, 2, 2)
    output_grads, expected_totals = compute_output_grads(
        INPUTS @ WEIGHTS, np.arange(len(INPUTS))
    )
    assert dense(gradient.frame(), "key", "row") == pytest.approx(
        (INPUTS.T @ output_grads)[KEYS]
    )
    assert totals == pytest.approx(expected_totals)


def test_map_and_total(matrix):
    shifted = matrix.map(lambda keys, rows: rows[:, :1] + keys[:, None], 1)
    total = matrix.total(lambda _, rows, other_rows: rows.T @ other_rows, 3, shifted)
    assert total == pytest.approx(WEIGHTS[KEYS].T @ (WEIGHTS[KEYS, 0] + KEYS))


def test_plan_size_estimate_stays_bounded_across_iterations(matrix):
    for _ in range(6):
        matrix = matrix.map(
            lambda _, rows, other_rows: (rows + other_rows) / 2, 3, matrix
        )
    assert (
        int(
            str(
                matrix.frame()
                ._jdf.queryExecution()
                .optimizedPlan()
                .stats()
                .sizeInBytes()
            )
        )
        < 10**12
    )
    assert dense(matrix.frame(), "key", "row") == pytest.approx(WEIGHTS[KEYS])


def test_map_selects_broadcast_or_partitioned_by_result_size(spark, settings):
    with settings({"spark.genofeat.maxBroadcastBytes": "200"}):
        small = BroadcastMatrix(spark, KEYS, WEIGHTS[KEYS])
        wide = small.map(lambda _, rows: np.tile(rows, 4), 12)
        narrow = small.map(
            lambda _, rows, other_rows: rows - other_rows[:, 3:6], 3, wide
        )
    assert (type(wide), type(narrow)) == (PartitionedMatrix, BroadcastMatrix)
    assert not narrow.rows.any()


@pytest.mark.parametrize("max_terms", [200, np.inf])
def test_sums_match_with_and_without_shuffle(spark, max_terms):
    def compute_histogram(batch):
        yield sums.to_sparse_terms(
            np.bincount(49 - batch["id"].to_numpy() % 10).astype(float), 2
        )

    summed = sums.sum_rows(
        spark.range(200, numPartitions=5), compute_histogram, 25, 2, max_terms
    )
    assert summed.ravel().tolist() == [0] * 40 + [20] * 10


def test_partitioned_step_avoids_block_shuffle_and_evaluates_update_once(
    spark, records, no_broadcasts, monkeypatch
):
    plans = []

    def capture_plan_and_checkpoint(df, checkpoint=runtime.checkpoint):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df)

    def run_step(matrix):
        gradient_fn = partial(
            there_and_back, respond=lambda products, _: (products, np.zeros(1))
        )
        gradient, _ = matrix.visit(table, gradient_fn, 3, 1)
        return matrix.update(
            lambda _, rows, deltas: (rows + deltas, deltas.sum(axis=0)), 3, gradient
        )

    with no_broadcasts(), blocks.cached_blocks(pack_records(records)) as (table,):
        updated_matrix, totals = run_step(BroadcastMatrix(spark, KEYS, WEIGHTS[KEYS]))
        monkeypatch.setattr(runtime, "checkpoint", capture_plan_and_checkpoint)
        run_step(updated_matrix)
    assert totals == pytest.approx((INPUTS.T @ INPUTS @ WEIGHTS)[KEYS].sum(axis=0))
    gradient_plan, update_plan = plans
    assert (
        "hashpartitioning(for_block" in gradient_plan
        and "Exchange hashpartitioning(block" not in gradient_plan
    )
    assert update_plan.count("Exchange") == update_plan.count("ArrowEvalPython") == 1


def test_old_state_is_released_for_checkpoint_cleanup(spark, no_broadcasts):
    with no_broadcasts():
        delta_matrix = BroadcastMatrix(spark, KEYS, WEIGHTS[KEYS])
        state, weak_refs = delta_matrix.map(lambda _, rows: rows, 3), []
        for _ in range(3):
            state, _ = state.update(
                lambda _, rows, deltas: (rows + deltas, np.zeros(1)), 1, delta_matrix
            )
            weak_refs.append(weakref.ref(state.frame()._jdf))
    assert weak_refs[0]() is None
    assert dense(state.frame(), "key", "row") == pytest.approx(4 * WEIGHTS[KEYS])


def test_noise_depends_on_key_and_seed_but_not_block():
    noise = keyed_noise(np.arange(5_000), 4, seed=1)
    assert np.array_equal(noise[17:19], keyed_noise(np.array([17, 18]), 4, seed=1))
    assert np.cov(
        np.hstack([noise, keyed_noise(np.arange(5_000), 4, seed=2)]).T
    ) == pytest.approx(np.eye(8), abs=0.06)
