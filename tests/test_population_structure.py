"""Tests for PCA, clustering and admixture estimation, using dense NumPy as the reference."""

from collections import Counter
from contextlib import nullcontext

import numpy as np
import pytest

from genofeat.learning import admixture
from genofeat.plans import populations
from tests import invented
from tests.brute_force import build_marker_matrix
from tests.compare import collect_rows, read_table_rows


def stored(data_dir: str) -> tuple[list[dict], np.ndarray, np.ndarray]:
    """Return the stored records sorted by ID, their marker matrix and a panel membership mask."""
    records = sorted(
        read_table_rows(data_dir, "stored_examples"),
        key=lambda record: record["record_id"],
    )
    return (
        records,
        build_marker_matrix(records),
        np.array([record["cohort"] == "panel" for record in records]),
    )


def collect_columns(df, *columns: str) -> np.ndarray:
    return np.array(df.orderBy("record_id").select(*columns).collect())


def write_stored_examples(tmp_path, id_lists: list[list[int]]) -> str:
    records = [
        invented.record(i, {"variants_1": word_ids})
        for i, word_ids in enumerate(id_lists)
    ]
    return invented.write_data_dir(tmp_path, {"stored_examples": records})


def check_components(spark, data_dir: str) -> None:
    _, vectors, in_panel = stored(data_dir)
    centred = vectors - vectors[in_panel].mean(axis=0)
    scores = collect_columns(
        populations.principal_components(spark, data_dir), *populations.COMPONENTS
    )
    variances = (
        np.pad(np.linalg.svd(centred[in_panel], compute_uv=False), (0, 4))[:4] ** 2
        / in_panel.sum()
    )
    assert scores[in_panel].mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert np.cov(scores[in_panel].T, bias=True) == pytest.approx(
        np.diag(variances), rel=0.005, abs=1e-9
    )
    components = np.linalg.lstsq(centred, scores)[0]
    assert centred @ components == pytest.approx(scores, abs=1e-8)
    assert np.linalg.norm(components, axis=0) == pytest.approx(
        1.0 * (variances > 1e-9), abs=0.001
    )


def check_clusters(spark, data_dir: str) -> list[dict]:
    _, vectors, in_panel = stored(data_dir)
    vectors, rows = vectors[in_panel], collect_rows(
        populations.cluster_samples(spark, data_dir).orderBy("record_id")
    )
    assignments = np.array([row["cluster_num"] for row in rows])
    n_clusters = min(5, len(np.unique(vectors, axis=0)))
    assert list(dict.fromkeys(assignments.tolist())) == list(range(n_clusters))
    centroids = np.array(
        [vectors[assignments == cluster].mean(axis=0) for cluster in range(n_clusters)]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]
    assert [row["squared_distance"] for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.98
    assert len(np.unique(np.column_stack([vectors, assignments]), axis=0)) == len(
        np.unique(vectors, axis=0)
    )
    return rows


def test_principal_components(spark, data_dir):
    check_components(spark, data_dir)


@pytest.mark.parametrize(
    "id_lists",
    [[[1, 2], [2, 3], [1, 2], [4]], [[1], [1]], [[], []]],
    ids=["two axes", "equal", "empty"],
)
def test_zero_variance_components_have_zero_scores(spark, tmp_path, id_lists):
    check_components(spark, write_stored_examples(tmp_path, id_lists))


def test_clusters_align_with_ancestry_labels(spark, medium_dir):
    labelled = [
        row for row in check_clusters(spark, medium_dir) if 0 <= row["label"] <= 4
    ]
    label_counts = [
        Counter(row["label"] for row in labelled if row["cluster_num"] == cluster)
        for cluster in range(5)
    ]
    assert sum(max(counts.values()) for counts in label_counts) >= 0.9 * len(labelled)


def test_clustering_handles_edge_case_records(spark, awkward_dir):
    check_clusters(spark, awkward_dir)


@pytest.mark.parametrize(
    "id_lists",
    [
        [[1], [2], [1], [1, 2]],
        [[], []],
        [[*range(100, 400), extra_id] for extra_id in (1, 2, 3, 4)]
        + [list(range(400, 700))] * 10,
    ],
    ids=["three vectors", "no markers", "five vectors"],
)
def test_cluster_count_is_capped_by_distinct_vector_count(spark, tmp_path, id_lists):
    check_clusters(spark, write_stored_examples(tmp_path, id_lists))


def test_pca_and_clustering_when_markers_exceed_broadcast_limit(
    spark, tmp_path, no_broadcasts
):
    input_dir = invented.write_data_dir(
        tmp_path, {"stored_examples": invented.make_separable_records(40, n_classes=5)}
    )
    with no_broadcasts():
        check_components(spark, input_dir)
        check_clusters(spark, input_dir)


@pytest.mark.parametrize("in_pieces", [False, True])
def test_admixture(spark, data_dir, no_broadcasts, monkeypatch, in_pieces):
    records, marker_matrix, in_panel = stored(data_dir)
    labels = np.array([record["super_population"] for record in records])
    vectors_by_class = [
        marker_matrix[in_panel & (labels == label)] for label in range(5)
    ]
    frequencies = np.array(
        [(1 + vectors.sum(axis=0)) / (2 + len(vectors)) for vectors in vectors_by_class]
    ).T
    likelihoods = np.where(marker_matrix[:, :, None] == 1, frequencies, 1 - frequencies)
    proportions = np.full((len(records), 5), 0.2)
    for _ in range(20):
        joint_probs = proportions[:, None] * likelihoods
        proportions = (joint_probs / joint_probs.sum(axis=2, keepdims=True)).mean(
            axis=1
        )

    if in_pieces:
        monkeypatch.setattr(admixture, "MARKERS_PER_PIECE", marker_matrix.shape[1] // 3)
    with no_broadcasts() if in_pieces else nullcontext():
        actual = collect_columns(
            populations.admixture_proportions(spark, data_dir),
            "afr",
            "amr",
            "eas",
            "eur",
            "sas",
        )
    assert actual == pytest.approx(proportions, rel=1e-9)
