"""Tests for the masked language model: gradients, probabilities and training on a synthetic grammar."""

import random
from dataclasses import replace
from math import exp, isfinite

import numpy as np
import pyarrow as pa
import pytest

from salesfolio.llm.masked_scoring import (
    WordTree,
    score_documents,
    hash_tokens,
    train_masked_model,
)
from salesfolio.llm.window_network import WindowNetwork
from tests.comparing import values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, assign_ids, random_text

SENTENCE_SLOTS = [
    ["the", "a"],
    ["red", "old", "tall"],
    ["fox", "hen", "owl", "cat"],
    ["runs", "sleeps"],
    ["today.", "again."],
]
VOCABULARY = sum(SENTENCE_SLOTS, [])


def random_sentence_words(rng: random.Random, num_sentences: int) -> list[str]:
    return [rng.choice(slot) for slot in SENTENCE_SLOTS * num_sentences]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(18)
    documents = make_corpus(
        spark,
        assign_ids([" ".join(random_sentence_words(rng, 100)) for _ in range(300)]),
    )
    # The lexicon includes only the six most frequent words, so the rest exercise the rare-word path.
    return train_masked_model(documents, common_words=12)


def scores(spark, model, texts: list[str]) -> list[float]:
    scored_df = score_documents(make_corpus(spark, list(enumerate(texts))), model)
    return [score for _, score in values(scored_df, "doc_id", "log_likelihood")]


def test_gradient_matches_finite_differences():
    network = WindowNetwork(
        symbols=5, embedding=2, hidden=6, levels=3, branches=4, gates=8
    )
    weights = network.initial_weights().astype(float) * 3
    rng = np.random.default_rng(19)
    tree = WordTree.build(rng.random(30), np.arange(30), levels=3)
    contexts = rng.integers(0, 5, (30, 8))
    path = tree.path(tree.deepest_first(np.arange(30)))

    def loss(params: np.ndarray) -> float:
        return -network.log_probabilities(params, contexts, path).mean()

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, contexts, path) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_scores_match_per_token_reference(spark):
    rng = random.Random(28)
    texts = [random_text(rng, rng.randrange(1, 60), "abc") for _ in range(200)]
    model = train_masked_model(make_corpus(spark, assign_ids(texts)), averagings=1)
    lexicon, (embeddings, hidden_weights, bias, gates, levels) = (
        model.lexicon.value,
        model.network.layers(model.weights),
    )

    def reference_score(text: str) -> float:
        entries = lexicon.entries(hash_tokens(pa.array([text]))[0])
        total = 0.0
        assert len(set(lexicon.tree.leaves[entries])) == len(set(text.split()))
        for position, entry in enumerate(entries):
            context_positions = [position - 2, position - 1, position + 1, position + 2]
            symbols = [
                lexicon.symbols[entries[i]] if 0 <= i < len(entries) else [0, 0]
                for i in context_positions
            ]
            hidden = np.maximum(
                embeddings[np.ravel(symbols)].ravel() @ hidden_weights + bias, 0
            )
            node = 0
            path = np.unravel_index(
                lexicon.tree.leaves[entry], [lexicon.tree.branches] * len(levels)
            )
            for level, (branch, priors) in enumerate(zip(path, lexicon.tree.priors)):
                gate = gates[(node + len(priors)) % len(gates)] if level else 1
                odds = priors[node] * np.exp(hidden * gate @ levels[level])
                total = total + np.log(odds[branch] / odds.sum())
                node = node * len(odds) + branch
        return total

    assert scores(spark, model, texts[:20]) == pytest.approx(
        [*map(reference_score, texts[:20])], rel=1e-4
    )


def test_swapping_words_with_same_suffix_lowers_score(spark):
    rng = random.Random(29)
    phrases = [f"on{i}a word{i}ing off{i}b" for i in range(600)]
    documents = make_corpus(
        spark, assign_ids([" ".join(rng.choices(phrases, k=200)) for _ in range(300)])
    )
    model = train_masked_model(documents, averagings=2)
    swapped = [f"on{i}a word{i ^ 1}ing off{i}b" for i in range(600)]
    pairs = [
        " ".join(variant[start : start + 2])
        for variant in (phrases, swapped)
        for start in range(0, 600, 2)
    ]
    original_scores, swapped_scores = np.reshape(scores(spark, model, pairs), (2, -1))
    assert (original_scores > swapped_scores).mean() > 0.95


def test_duplicate_row_counts_twice_in_training(spark):
    model = train_masked_model(
        make_corpus(spark, [(1, "fox hen"), (1, "fox hen")]),
        averagings=1,
        common_words=1,
    )
    assert values(model.rare_counts, "n", "documents") == [(2, 2), (2, 2)]


def test_held_out_text_scores_higher_than_shuffled_and_random_text(spark, model):
    rng = random.Random(20)
    tokens = random_sentence_words(rng, 40)
    texts = [" ".join(tokens), " ".join(rng.sample(tokens, 200)), random_text(rng, 200)]
    fluent_score, shuffled_score, random_score = scores(spark, model, texts)
    optimal_score = 40 * -sum(np.log([len(slot) for slot in SENTENCE_SLOTS]))
    assert fluent_score == pytest.approx(optimal_score, rel=0.1)
    assert fluent_score > 2 * optimal_score > shuffled_score > random_score


def test_vocabulary_probabilities_sum_to_one(spark, model):
    assert sum(map(exp, scores(spark, model, VOCABULARY))) == pytest.approx(1, abs=0.05)


def test_prediction_depends_on_left_and_right_context(model):
    symbols = model.lexicon.value.symbols
    tree = model.lexicon.value.tree
    path = tree.path(tree.deepest_first(np.arange(6)))
    baseline, left_changed, right_changed = (
        model.network.log_probabilities(
            model.weights, np.tile(symbols[context].ravel(), (6, 1)), path
        )
        for context in ([0, 1, 2, 3], [4, 5, 2, 3], [0, 1, 4, 5])
    )
    assert not np.allclose(baseline, left_changed, atol=0.1) and not np.allclose(
        baseline, right_changed, atol=0.1
    )


def test_rare_word_counts_once_per_document(spark, model):
    ablated_model = replace(model, rare_counts=model.rare_counts.limit(0))
    (seen_score,), (unseen_score,) = (
        scores(spark, variant, ["owl"]) for variant in (model, ablated_model)
    )
    assert exp(seen_score - unseen_score) == pytest.approx(300)


def test_edge_case_rows_are_scored_independently_without_truncation(spark, model):
    rows = [
        *assign_ids(EDGE_CASE_TEXTS),
        (100, "The fox " * 200_000),
        *[(101, "a red fox")] * 2,
        (None, "A RED fox"),
    ]
    *edge_case_rows, long_row, first, second, null_id_row = values(
        score_documents(make_corpus(spark, rows), model)
    )
    assert [row[1:] for row in edge_case_rows[:4]] == [(0, 0.0, None)] * 4
    assert (
        all(isfinite(row[3]) for row in edge_case_rows[4:]) and long_row[1] == 400_000
    )
    assert first[1:] == pytest.approx(second[1:], rel=1e-4) and first[
        1:
    ] == pytest.approx(null_id_row[1:], rel=1e-4)


def test_handles_empty_corpus(spark):
    empty_df = make_corpus(spark, [])
    untrained_model = train_masked_model(empty_df)
    assert values(score_documents(empty_df, untrained_model)) == []
    assert isfinite(scores(spark, untrained_model, ["some words"])[0])
