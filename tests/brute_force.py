"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from collections import defaultdict
from functools import cache

import numpy as np

from tests.compare import query_views

AUTOSOMES = sorted(f"variants_{chromosome}" for chromosome in range(1, 23))
NO_LABELS = {
    "population": -1,
    "population_string": "NA",
    "super_population": -1,
    "super_population_string": "NA",
    "gender": -1,
    "gender_string": "NA",
}


@cache
def _farm_hash(spark):
    return spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()


@cache
def fingerprint(spark, word: str | bytes) -> int:
    """Compute a word id using the Java FarmHash implementation bundled with Spark."""
    return (
        _farm_hash(spark)
        .hashBytes(word.encode() if isinstance(word, str) else word)
        .asLong()
    )


def call_to_words(call: dict, zygosity: bool = True) -> list[str]:
    word, copies = call["word"], call["copies"]
    return (
        [word, word + ("_hom" if copies == 2 else "_het")][: 1 + zygosity]
        if copies
        else []
    )


def labels_by_name(data_dir: str, cohort: str) -> dict[str, dict]:
    rows = query_views(
        data_dir, f"SELECT * FROM sample_labels WHERE cohort = '{cohort}'"
    )
    return defaultdict(
        lambda: NO_LABELS,
        {row["sample_name"]: {name: row[name] for name in NO_LABELS} for row in rows},
    )


def encode(
    spark, calls: list[dict], labels: dict, zygosity: bool, bin_size: int | None = None
) -> list[dict]:
    bags_by_sample = defaultdict(lambda: defaultdict(list))
    for call in calls:
        bags = bags_by_sample[call["sample_name"]]
        feature = (
            f"{call['feature']}_{call['start_pos'] // bin_size}"
            if bin_size
            else call["feature"]
        )
        for word in call_to_words(call, zygosity):
            bags[feature].append(fingerprint(spark, word))
    return [
        {"sample_name": name, **labels[name], "features": bags_to_features(bags)}
        for name, bags in bags_by_sample.items()
    ]


def bags_to_features(bags: dict[str, list[int]]) -> list[dict]:
    return [
        {"feature": name, "word_ids": sorted(bags[name])}
        for name in sorted(bags)
        if bags[name]
    ]


def bags_of(record: dict) -> dict[str, list[int]]:
    bags = defaultdict(list)
    for entry in record["features"]:
        if entry and entry["feature"] is not None:
            bags[entry["feature"]] += [
                word_id for word_id in entry["word_ids"] or [] if word_id is not None
            ]
    return bags


def build_marker_matrix(records: list[dict]) -> np.ndarray:
    """Build a binary record-by-marker matrix. Markers are autosomal word ids found in at least 5% of panel records."""
    id_sets = [
        {word_id for name in AUTOSOMES for word_id in bags[name]}
        for bags in map(bags_of, records)
    ]
    panel_id_sets = [
        ids
        for ids, record in zip(id_sets, records, strict=True)
        if record["cohort"] == "panel"
    ]
    ids, record_counts = np.unique(
        np.array([word_id for ids in panel_id_sets for word_id in ids], np.int64),
        return_counts=True,
    )
    markers = ids[20 * record_counts >= len(panel_id_sets)].tolist()
    return np.array([[marker in ids for marker in markers] for ids in id_sets], float)


class DenseNetwork:
    """Reference implementation of the saved network using dense NumPy arrays."""

    def __init__(self, weight_rows: list[dict]):
        shapes = {
            "embedding": (22, 200, 16),
            "hidden": (22, 16, 20),
            "hidden_bias": (1, 20),
            "logits": (20, 5),
            "logits_bias": (1, 5),
        }
        self.layers = {layer: np.zeros(shape) for layer, shape in shapes.items()}
        for row in weight_rows:
            if row["feature"] in ("", *AUTOSOMES):
                matrix = self.layers[row["layer"]]
                matrix = (
                    matrix[AUTOSOMES.index(row["feature"])]
                    if row["feature"]
                    else matrix
                )
                matrix[row["row_num"], : len(row["weights"])] = [
                    weight or 0 for weight in row["weights"]
                ]

    @staticmethod
    def inputs(records: list[dict]) -> np.ndarray:
        inputs = np.zeros((len(records), 22, 200))
        for record_idx, bags in enumerate(map(bags_of, records)):
            for feature_idx, name in enumerate(AUTOSOMES):
                for word_id in bags[name]:
                    inputs[record_idx, feature_idx, word_id % 200] += (
                        len(bags[name]) ** -0.5
                    )
        return inputs

    def embeddings(self, inputs: np.ndarray) -> np.ndarray:
        return np.einsum(
            "rfb,fbe->rfe", inputs, self.layers["embedding"], optimize=True
        )

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        weighted_sums = np.tensordot(self.embeddings(inputs), self.layers["hidden"])
        return np.maximum(weighted_sums + self.layers["hidden_bias"], 0)

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(
            self.hidden(inputs) @ self.layers["logits"] + self.layers["logits_bias"]
        )
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def loss(self, inputs: np.ndarray, labels: np.ndarray) -> float:
        return float(
            -np.log(self.probabilities(inputs))[labels[:, None] == np.arange(5)].sum()
            / len(labels)
        )

    def gradient(self, inputs: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        one_hot = labels[:, None] == np.arange(5)
        hidden = self.hidden(inputs)
        grad_logits = (
            self.probabilities(inputs) * one_hot.any(axis=1, keepdims=True) - one_hot
        ) / len(labels)
        grad_hidden = grad_logits @ self.layers["logits"].T * (hidden > 0)
        return {
            "embedding": np.einsum(
                "rfb,ru,feu->fbe",
                inputs,
                grad_hidden,
                self.layers["hidden"],
                optimize=True,
            ),
            "hidden": np.einsum("rfe,ru->feu", self.embeddings(inputs), grad_hidden),
            "hidden_bias": grad_hidden.sum(axis=0, keepdims=True),
            "logits": hidden.T @ grad_logits,
            "logits_bias": grad_logits.sum(axis=0, keepdims=True),
        }
