"""Tests for training: held-out accuracy, exact gradients, restarts, exports and tuning."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from genofeat.functions.vectors import FeatureLayout
from genofeat.learning.exports import load_model
from genofeat.learning.network import Architecture, score
from genofeat.linalg.blocks import unpack_blocks
from genofeat.operators.metrics import precision_recall
from tests import invented
from tests.brute_force import DenseNetwork
from tests.compare import read_table_rows

TINY_ARCHITECTURE = Architecture(
    FeatureLayout(("variants_1", "variants_2"), 100), 4, 6, ("a", "b", "c")
)


@pytest.fixture(scope="module")
def learnable_dir(tmp_path_factory):
    return invented.write_data_dir(
        tmp_path_factory.mktemp("learnable"), invented.make_separable_tables()
    )


def compute_accuracy(predictions: list[dict], n_classes: int) -> float:
    for row in predictions:
        assert len(row["probabilities"]) == n_classes
        assert sum(row["probabilities"]) == pytest.approx(1)
        assert row["predicted"] == np.argmax(row["probabilities"])
    return np.mean(
        [
            row["predicted"] == row["label"]
            for row in predictions
            if 0 <= row["label"] < n_classes
        ]
    )


def split_panel_records(data_dir: str) -> tuple[list[dict], list[dict]]:
    panel = [
        record
        for record in read_table_rows(data_dir, "stored_examples")
        if record["cohort"] == "panel"
    ]
    return tuple(
        [record for record in panel if str(record["shard"])[-1] in digits]
        for digits in ("01234567", "89")
    )


def test_dense_gradient_matches_finite_differences(small_dir):
    network = DenseNetwork(read_table_rows(small_dir, "model_weights"))
    records = split_panel_records(small_dir)[0]
    batch = network.inputs(records), np.array(
        [record["super_population"] for record in records]
    )
    for layer, gradient in network.gradient(*batch).items():
        delta = np.random.default_rng(0).normal(0, 1e-7, gradient.shape)
        loss_before = network.loss(*batch)
        network.layers[layer] += delta
        assert network.loss(*batch) - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=0
        )


def unpack_vector_indices(table) -> list[tuple]:
    """Return the sparse vector indices of each record in a block table."""
    return [
        tuple(indices)
        for block in unpack_blocks(table.frame.toArrow())
        for indices in np.split(
            block.keys[block.key_numbers], np.cumsum(block.lengths)[:-1]
        )
    ]


def test_load_model_requires_complete_export(spark, tmp_path):
    (tmp_path / "export" / "00000001-unfinished").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
