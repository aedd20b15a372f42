"""Tests for the GRU language model: gradients, token counts, log-probabilities and held-out performance."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from genofeat.llm import gru
from genofeat.llm.gru import END, Network, NetworkShape
from genofeat.llm.language_model import score_documents, train_language_model
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import split_words
from tests.llm.invented import Doc, documents

TINY = NetworkShape(3, 4, 5)
SMALL = NetworkShape(8, 8, 16)


@pytest.fixture
def network():
    return Network(
        TINY, np.random.default_rng(0).normal(0, 0.7, len(Network(TINY).values))
    )


def compute_reference_log_probs(network, document):
    """Compute a document's log-probabilities token by token, directly from the GRU equations."""
    state, log_probs = np.zeros(TINY.width), []
    for prev_symbol, symbol in zip([END, *document], document):
        input_proj = network.embedding[prev_symbol] @ network.input + network.bias[:, 0]
        hidden_proj = state @ network.recurrent
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, TINY.class_size)
        class_scores, member_scores = (
            np.exp(weights @ [*state, 1])
            for weights in (network.class_output, network.member_output[class_id])
        )
        log_probs.append(
            math.log(
                class_scores[class_id]
                / class_scores.sum()
                * member_scores[member_id]
                / member_scores.sum()
            )
        )
    return log_probs


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    gradient = Network(TINY, np.zeros_like(network.values))
    symbols = rng.integers(TINY.n_symbols, size=(9, 4))
    state = rng.normal(size=(4, TINY.width))

    def compute_loss(delta):
        return Network(TINY, network.values + delta).backpropagate(
            symbols, state, gradient
        )[0]

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.values))
    ]
    compute_loss(0)
    assert gradient.values == pytest.approx(numerical_gradient, abs=1e-6)


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "TOKENS_PER_SCORED_WINDOW", 16)
    rng = random.Random(2)
    texts = [
        [*rng.choices(range(1, TINY.n_symbols), k=length), END]
        for length in (0, 150, 3, 40, 0, 90, 70)
    ]
    actual = network.log_probabilities(
        np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    )
    assert actual == pytest.approx(
        [
            value
            for text in texts
            for value in compute_reference_log_probs(network, text)
        ],
        rel=1e-5,
    )


@pytest.mark.parametrize("shift", [-2_000, 2_000])
def test_extreme_logits_do_not_overflow_or_underflow(network, shift):
    document = np.array([3, 7, 1, END])
    expected = compute_reference_log_probs(network, document)
    network.class_output[:, -1] += shift
    assert network.log_probabilities(document, np.array([0, 4])) == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize("lexicon_size", [20, 2**19])
def test_edge_case_counts_are_exact_for_any_broadcast_lexicon_size(
    odd_docs, odd_rows, lexicon_size
):
    model = train_language_model(
        odd_docs.filter("source = 'web'"), SMALL, rounds=1, lexicon_size=lexicon_size
    )
    counts = Counter(
        token
        for row in odd_rows
        if row.source == "web"
        for token in [*split_words(row.text), None]
    )
    total = counts.total() + len(counts) + 1
    expected = [
        {
            "doc_id": row.doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "base_score": sum(
                math.log10((counts[token] + 1) / total) for token in tokens
            ),
        }
        for row in odd_rows
        for tokens in [[*split_words(row.text), None]]
    ]
    scored = collect_rows(score_documents(odd_docs, model))
    assert all(-math.inf < row.pop("score") < 0 for row in scored)
    assert_same_rows(scored, expected)
    assert len(model.lexicon.counts) <= lexicon_size + 1
    # Symbol totals sum to the smoothed counts of all known words plus one unknown word per spelling bucket.
    assert model.lexicon.symbol_totals.sum() == total - 1 + SMALL.n_symbols // 4


def test_model_learns_word_order_regardless_of_partitioning(spark):
    def make_sequential_words(seed):
        start = random.Random(seed).randrange(30)
        return [f"w{(start + n) % 30}" for n in range(60)]

    train_rows = [Doc(n, " ".join(make_sequential_words(n))) for n in range(300)]
    model, repartitioned_model = (
        train_language_model(documents(spark, train_rows, n), SMALL, rounds=2)
        for n in (1, 4)
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)

    held_out = [
        Doc(1, " ".join(make_sequential_words("new"))),
        Doc(2, " ".join(reversed(make_sequential_words("new")))),
    ]
    forward_row, reversed_row = collect_rows(
        score_documents(documents(spark, held_out), model).orderBy("doc_id")
    )
    assert reversed_row["score"] < forward_row["base_score"] < 5 * forward_row["score"]


def test_model_trained_on_empty_input_has_no_known_tokens(spark, no_docs):
    model = train_language_model(no_docs, SMALL, rounds=1)
    (row,) = collect_rows(
        score_documents(documents(spark, [Doc(1, "two words")]), model)
    )
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (
        3,
        0,
        0,
    ) and -10 < row["score"] < 0
    assert collect_rows(score_documents(no_docs, model)) == []
