"""Test the language model against unigram counts, numerical gradients and a reference GRU forward pass."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from taktline.llm import gru, language_model
from taktline.llm.language_model import (
    LanguageModelConfig,
    score_documents,
    plan_training,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, generate_text

SMALL_SETTINGS = LanguageModelConfig(
    words=20, endings=8, phases=2, tokens_per_task=8000, common_words=100
)

FREQUENCIES = np.array([10.0, 2, 50, 1, 20, 5, 3, 8, 1])
CLASSES = gru.Classes.by_frequency(FREQUENCIES)
CLASS_MEMBERS = [[2, 4], [0, 7, 5], [6, 1, 3, 8]]


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(FREQUENCIES, CLASSES, 3, 0)
    return {
        name: values + rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }


def reference_forward_pass(weights, symbols) -> float:
    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    state, log_likelihood = np.zeros(3), 0.0
    for previous, symbol in zip([gru.END, *symbols], symbols):
        input_proj = weights["input"] @ [*weights["embedding"][previous], 1]
        hidden_proj = weights["recurrent"] @ state
        reset, update = np.split(1 / (1 + np.exp(-input_proj[:6] - hidden_proj[:6])), 2)
        state = update * state + (1 - update) * np.tanh(
            input_proj[6:] + reset * hidden_proj[6:]
        )
        class_id, members = next(
            (class_id, members)
            for class_id, members in enumerate(CLASS_MEMBERS)
            if symbol in members
        )
        log_likelihood += math.log(softmax(weights["classes"] @ [*state, 1])[class_id])
        log_likelihood += math.log(
            softmax(weights["members"][CLASSES.ranks[members]] @ [*state, 1])[
                members.index(symbol)
            ]
        )
    return log_likelihood


def test_frequent_symbols_get_small_classes():
    assert [
        members.tolist()
        for members in np.split(np.argsort(CLASSES.ranks), CLASSES.bounds[1:-1])
    ] == CLASS_MEMBERS


def test_probabilities_initialize_to_relative_frequencies_and_sum_to_one(weights):
    states = np.tile([0.3, -0.9, 0.5], (9, 1))
    symbols = np.arange(9)
    untrained = gru.FactoredSoftmax(
        gru.init_weights(FREQUENCIES, CLASSES, 3, 0), CLASSES, states, symbols
    )
    assert np.exp(untrained.log_probabilities) == pytest.approx(
        FREQUENCIES / 100, rel=1e-5
    )
    assert np.exp(
        gru.FactoredSoftmax(weights, CLASSES, states, symbols).log_probabilities
    ).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    weights, monkeypatch
):
    monkeypatch.setattr(gru, "_SCORING_TOKENS", 12)
    monkeypatch.setattr(gru, "_WINDOWS_PER_SOFTMAX", 5)
    monkeypatch.setattr(gru, "_TILE_VALUES", 20)
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(1, 9, size), gru.END] for size in (40, 0, 3, 25, 31, 7, 30)
    ]
    offsets = np.cumsum([0, *map(len, sequences)])
    actual = gru.log_likelihoods(
        weights, CLASSES, np.concatenate(sequences).astype(np.uint16), offsets
    )
    assert actual == pytest.approx(
        [reference_forward_pass(weights, sequence) for sequence in sequences], rel=1e-5
    )


@pytest.mark.parametrize("tile_values", [2, 1000])
def test_gradients_match_finite_differences(weights, monkeypatch, tile_values):
    monkeypatch.setattr(gru, "_TILE_VALUES", tile_values)
    rng = np.random.default_rng(2)
    (inputs, targets), state = rng.integers(0, 9, (2, 6, 4)), rng.normal(size=(3, 4))

    def compute_loss(flat_weights) -> float:
        perturbed_weights = gru.unflatten(flat_weights, weights)
        outputs = gru.RecurrentWindow(perturbed_weights, inputs, state).outputs
        return -gru.FactoredSoftmax(
            perturbed_weights, CLASSES, outputs, targets.ravel()
        ).log_probabilities.sum()

    window = gru.RecurrentWindow(weights, inputs, state)
    gradients, d_outputs = gru.FactoredSoftmax(
        weights, CLASSES, window.outputs, targets.ravel()
    ).gradients()
    gradients |= window.gradients(d_outputs)
    flat_weights = gru.flatten(weights)
    numerical = [
        (compute_loss(flat_weights + delta) - compute_loss(flat_weights - delta)) / 2e-6
        for delta in np.eye(len(flat_weights)) * 1e-6
    ]
    assert gru.flatten({name: gradients[name] for name in weights}) == pytest.approx(
        numerical, abs=1e-6
    )


def test_tiled_adam_matches_reference_update_rule(monkeypatch):
    monkeypatch.setattr(gru, "_TILE_VALUES", 4)
    adam, (expected, first_moment, second_moment) = gru.Adam(
        {"layer": np.zeros((5, 3))}, 0.02
    ), np.zeros((3, 5, 3))
    for step, gradient in enumerate(np.random.default_rng(3).normal(size=(6, 5, 3)), 1):
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        expected -= (
            0.02
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
            * first_moment
            / (np.sqrt(second_moment) + 0.1)
        )
        adam.descend({"layer": gradient})
    assert adam.weights["layer"] == pytest.approx(expected)


def test_edge_cases_have_exact_counts_and_base_scores(odd_docs):
    tokens = [
        [*(row.text or "").encode().lower().split(), None] for row in EDGE_CASE_DOCS
    ]
    counts = Counter(
        token
        for row, doc_tokens in zip(EDGE_CASE_DOCS, tokens)
        if row.doc_id in (1, 3, 5, 9, 10)
        for token in doc_tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for row, doc_tokens in zip(EDGE_CASE_DOCS, tokens):
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        expected.append(
            (
                row.doc_id,
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
                counts.total(),
                base_score,
            )
        )
    scored = score_documents(
        odd_docs, col("doc_id").isin(1, 3, 5, 9, 10), SMALL_SETTINGS
    )
    assert_same_rows(
        scored.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score"),
        expected,
    )
    assert all(
        -math.inf < row.score < 0 and row.training == "mine" for row in scored.collect()
    )


def test_model_learns_word_order_unlike_unigram_baseline(session):
    def make_cyclic_text(start: int, step: int) -> str:
        return " ".join(f"w{(start + step * n) % 12}" for n in range(48))

    rows = [Doc(n, make_cyclic_text(n, 1)) for n in range(400)] + [
        Doc(-1, make_cyclic_text(5, 1)),
        Doc(-2, make_cyclic_text(5, -1)),
    ]
    scored = score_documents(
        documents(session, rows), col("doc_id") >= 0, SMALL_SETTINGS
    )
    reversed_row, forward_row = scored.filter("doc_id < 0").orderBy("doc_id").collect()
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < forward_row.base_score < 4 * forward_row.score


def test_empty_input_or_training_set(session, no_docs):
    assert score_documents(no_docs, lit(True), SMALL_SETTINGS).collect() == []
    (row,) = score_documents(
        documents(session, [Doc(1, "a b")]), lit(False), SMALL_SETTINGS
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert (row.base_score, row.score) == pytest.approx((0, 3 * math.log10(1 / 9)))


def test_training_plan_scales_with_corpus_size():
    plans = [
        plan_training(n_tokens, LanguageModelConfig())
        for n_tokens in (10**6, 2 * 10**8, 2 * 10**12)
    ]
    assert plans == [(4, 1), (10, 11), (1000, 1001)]


def test_partitioning_by_phase_preserves_scores(session, monkeypatch):
    docs = documents(session, [Doc(n, generate_text(n, 30)) for n in range(40)])
    config = LanguageModelConfig(words=50, phases=2)
    full_scan_scores = score_documents(docs, lit(True), config)
    monkeypatch.setattr(language_model, "_PHASES_BY_SCAN", 0)
    assert_same_rows(score_documents(docs, lit(True), config), full_scan_scores, 1e-5)
