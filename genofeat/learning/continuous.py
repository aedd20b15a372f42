"""Distributed training with local SGD, where workers synchronise only between rounds.

A worker is a task with its own block of training records. In each *round* it receives the weights its
records use and runs one epoch of mini-batch SGD on the block. The workers' weight deltas are then
averaged by key, weighted by record count. An epoch therefore costs one Spark job, regardless of batch size.
"""

import math
from functools import partial

import numpy as np

from genofeat.learning.descent import block_gradient, unflattened
from genofeat.learning.examples import Examples, Schedule
from genofeat.learning.network import Layers, Network
from genofeat.linalg.blocks import Block


def steps_per_round(examples: Examples) -> int:
    """Return the number of steps per round for a worker with an average-sized block."""
    records_per_worker = examples.training.n_records / max(
        examples.training.n_blocks, 1
    )
    return max(
        math.ceil(records_per_worker / (examples.schedule.batch_size or math.inf)), 1
    )


def train_one_round(
    network: Network, examples: Examples, step: int
) -> tuple[Network, float | None]:
    """Train for one round starting at ``step``, and return the updated network and the mean training loss."""
    blocks = examples.training
    width = network.embedding.width
    num_buckets = network.architecture.layout.num_buckets
    train_block = partial(
        _run_local_sgd,
        network.dense,
        num_buckets,
        examples.schedule,
        step,
        blocks.n_records,
    )
    n_totals = 1 + sum(matrix.size for matrix in network.dense.values())
    embedding_deltas, totals = network.embedding.visit(
        blocks, train_block, width, n_totals
    )

    embedding = network.embedding.map(
        lambda _, rows, delta: rows + delta, width, embedding_deltas
    )
    network.embedding.release()
    embedding_deltas.release()
    dense = {
        layer: network.dense[layer] + delta
        for layer, delta in unflattened(totals[1:], network.dense).items()
    }
    return Network(network.architecture, embedding, dense), (
        float(totals[0]) if blocks.n_records else None
    )


def _run_local_sgd(
    start: Layers,
    num_buckets: int,
    schedule: Schedule,
    first_step: int,
    n_records: int,
    block: Block,
    keys: np.ndarray,
    rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train on one block and return its weighted contribution to the embedding deltas, loss and dense-layer deltas.

    Momentum is applied lazily, since an embedding row that a batch does not use moves only by its decaying
    velocity. Each row is stored as its limit once that velocity has fully decayed, along with its velocity
    when last used, so a step updates only the rows in its batch.
    """
    learning_rate = schedule.learning_rate
    momentum = schedule.momentum
    positions = block.positions_in(keys)
    drift_factor = learning_rate * momentum / (1 - momentum)
    is_known = positions >= 0
    limit_weights, velocities = np.zeros((2, len(positions), rows.shape[1]))
    limit_weights[is_known], last_updated = rows[positions[is_known]], np.zeros(
        len(positions)
    )
    dense = dict(start)
    dense_velocity = dict.fromkeys(start, 0.0)

    shuffled_indices = np.random.default_rng([schedule.seed, first_step]).permutation(
        len(block.lengths)
    )
    total_loss = 0.0
    batch_size = schedule.batch_size or len(shuffled_indices)
    for step, batch_indices in enumerate(
        np.split(shuffled_indices, range(batch_size, len(shuffled_indices), batch_size))
    ):
        batch, active_rows = block.take(batch_indices)
        decayed_velocities = velocities[active_rows] * momentum ** (
            step - last_updated[active_rows, None]
        )
        loss, embedding_grad, dense_grad = block_gradient(
            batch,
            limit_weights[active_rows] + drift_factor * decayed_velocities,
            dense,
            num_buckets,
        )
        limit_weights[active_rows] -= (
            (learning_rate + drift_factor) * embedding_grad / len(batch_indices)
        )
        velocities[active_rows], last_updated[active_rows] = (
            momentum * decayed_velocities + embedding_grad / len(batch_indices),
            step + 1,
        )
        for layer in dense:
            dense_velocity[layer] = momentum * dense_velocity[layer] + dense_grad[
                layer
            ] / len(batch_indices)
            dense[layer] = dense[layer] - learning_rate * dense_velocity[layer]
        total_loss += loss

    record_fraction = len(shuffled_indices) / n_records
    dense_deltas = (
        record_fraction
        * (dense[layer] - drift_factor * dense_velocity[layer] - start[layer]).ravel()
        for layer in start
    )
    embedding_deltas = record_fraction * (
        limit_weights[is_known] - rows[positions[is_known]]
    )
    return (
        positions[is_known],
        embedding_deltas,
        np.concatenate([[total_loss / n_records], *dense_deltas]),
    )
