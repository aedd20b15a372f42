"""Tests for the quality classifier's accuracy on held-out rows. All texts, clean and corrupted, are synthetic."""

import numpy as np
import pytest

from genofeat.llm.perceptron import fit_perceptron
from genofeat.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.compare import collect_rows
from tests.llm.invented import Doc, documents, generate_text

CORRUPTIONS = [
    lambda words: [f"{word}@@" for word in words],
    lambda words: [word.upper() for word in words],
    lambda words: [word for word in words[::10] for _ in range(10)],
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_document_text(doc_id):
    text = generate_text(30 + doc_id % 200, doc_id)
    return text if doc_id % 4 else " ".join(CORRUPTIONS[doc_id % 3](text.split()))


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [Doc(n, make_document_text(n)) for n in range(600)])


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_quality_model(
        corpus,
        make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(400)]),
        max_examples=250,
    )


def test_classifies_held_out_documents_accurately(corpus, model):
    retained_ids = {
        row["doc_id"]
        for row in collect_rows(drop_low_quality(corpus.filter("doc_id >= 400"), model))
    }
    assert len(retained_ids ^ {n for n in range(400, 600) if n % 4}) <= 2


def test_edge_case_scores_depend_only_on_text(odd_docs, odd_rows, model):
    scored = collect_rows(score_quality(odd_docs, model))
    score_by_text = {row["text"] or "": row["score"] for row in scored}
    assert len(scored) == len(odd_rows)
    assert all(
        0 < row["score"] < 1
        and row["score"] == pytest.approx(score_by_text[row["text"] or ""])
        for row in scored
    )
    assert (
        drop_low_quality(odd_docs, model).schema.simpleString()
        == odd_docs.schema.simpleString()
    )


def test_end_of_long_text_affects_score(spark, model):
    rows = [
        Doc(1, generate_text(60_000, 1)),
        Doc(2, f"{generate_text(6_000, 1)} {generate_text(54_000, 2).upper()}"),
    ]
    assert [
        row["doc_id"]
        for row in collect_rows(drop_low_quality(documents(spark, rows), model))
    ] == [1]


def test_training_handles_edge_case_labels_and_rows(spark, odd_docs):
    labels = make_labels_df(
        spark,
        [(None, 0), (1, 1), (2, None), (4, 7), (13, 1), (13, 1), (14, 1), (999, 0)],
    )
    assert all(
        row["score"] > 0.5
        for row in collect_rows(
            score_quality(odd_docs, fit_quality_model(odd_docs, labels))
        )
    )


def test_scores_default_to_half_without_training_examples(spark, no_docs, odd_docs):
    model = fit_quality_model(no_docs, make_labels_df(spark, []))
    assert {row["score"] for row in collect_rows(score_quality(odd_docs, model))} == {
        0.5
    }
    assert collect_rows(score_quality(no_docs, model)) == []


def test_temperature_scaling_calibrates_overconfident_network():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(4_000, 20))
    targets = np.eye(2)[(inputs[:, 0] + rng.normal(size=4_000) > 0).astype(int)]
    network = fit_perceptron(inputs[:200], targets[:200], 32, 400).calibrated(
        inputs[200:2_000], targets[200:2_000]
    )
    probabilities = network.probabilities(inputs[2_000:])
    accuracy = (probabilities.argmax(axis=1) == targets[2_000:].argmax(axis=1)).mean()
    assert network.temperature > 2 and probabilities.max(
        axis=1
    ).mean() == pytest.approx(accuracy, abs=0.04)
