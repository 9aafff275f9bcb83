"""Tests for language identification accuracy on held-out texts in synthetic languages."""

import random
import re
from collections import Counter
from itertools import combinations
from math import exp, sqrt

import numpy as np
import pyarrow as pa
import pytest

from salesfolio.llm.language import (
    OneVsOneClassifier,
    fit_linear_svm,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.comparing import values
from tests.llm.corpora import DOCUMENT_SCHEMA, make_corpus, random_text

LABELLED_SCHEMA = DOCUMENT_SCHEMA.append(pa.field("lang", pa.string()))
# Related languages differ in one letter only.
ALPHABETS = {
    "da": "aerstø",
    "sv": "aerstö",
    "en": "aerstw",
    "es": "aoilnñ",
    "pt": "aoilnã",
    "xx": "жзиклм",
}


def make_labelled_documents(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = [*ALPHABETS, "en", "en", "en"] * count
    return [
        (doc_id, random_text(rng, 40, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (-1, None, "en"),
        (-2, "123", "zz"),
        (-3, "unlabelled", None),
        (None, "waste", "en"),
    ]
    return train_language_model(
        make_corpus(
            spark, make_labelled_documents(21, 30) + invalid_rows, LABELLED_SCHEMA
        ),
        examples_per_class=50,
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert [classifier.classes for classifier in model.within] == [
        ("da", "en", "sv"),
        ("es", "pt"),
        ("xx",),
    ]
    assert [
        len(classifier.machines) for classifier in (model.family, *model.within)
    ] == [3, 3, 1, 0]
    rows = make_labelled_documents(22, 20)
    mislabelled_df = make_corpus(
        spark, [(doc_id, text, "es") for doc_id, text, _ in rows], LABELLED_SCHEMA
    )
    predicted = values(identify_languages(mislabelled_df, model))
    assert [language for _, language, _ in predicted] == [
        language for *_, language in rows
    ]
    assert all(0.5 < score <= 1 for *_, score in predicted)


def test_predictions_match_reference_implementation(spark, model):
    def extract_features(text: str) -> dict[int, float]:
        data = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text.lower()}  ".encode())
        starts = [
            offset
            for offset in range(len(data) - 2)
            if data[offset : offset + 2] != b"  "
        ]
        ngrams = [
            int.from_bytes(data[offset : offset + size], "big")
            for offset in starts
            for size in (2, 3)
        ]
        counts = Counter(ngram * 2654435761 % 2**32 >> 20 for ngram in ngrams)
        return {bucket: sqrt(count / len(ngrams)) for bucket, count in counts.items()}

    def predict(
        classifier: OneVsOneClassifier, features: dict[int, float]
    ) -> tuple[int, float]:
        margins = [[np.inf] for _ in classifier.classes]
        for (first, second), weights in zip(
            combinations(range(len(margins)), 2), classifier.machines.tolist()
        ):
            margins[first].append(
                sum(weights[bucket] * value for bucket, value in features.items())
                + weights[-1]
            )
            margins[second].append(-margins[first][-1])
        best = max(
            margins,
            key=lambda class_margins: (
                sum(margin > 0 for margin in class_margins),
                min(class_margins),
            ),
        )
        return margins.index(best), 1 / (1 + exp(-4 * min(best)))

    rng = random.Random(30)
    texts = [
        random_text(rng, 6, "".join(rng.sample([*ALPHABETS.values(), "A1,"], 2)))
        for _ in range(60)
    ]
    for text, (_, language, score) in zip(
        texts,
        values(identify_languages(make_corpus(spark, [*enumerate(texts)]), model)),
    ):
        family_idx, family_score = predict(model.family, extract_features(text))
        language_idx, language_score = predict(
            model.within[family_idx], extract_features(text)
        )
        assert language == model.within[family_idx].classes[language_idx]
        assert score == pytest.approx(family_score * language_score, abs=1e-4)


def test_linear_svm_approximates_gradient_descent_solution():
    points = np.random.default_rng(31).normal(size=(80, 5))
    points, is_positive = points / np.linalg.norm(
        points, axis=1, keepdims=True
    ), points[:, 0] > np.median(points[:, 0])
    signed_points = (
        np.column_stack((points, np.ones(80))) * np.where(is_positive, 1, -1)[:, None]
    )
    weights = np.zeros(6)
    for _ in range(20_000):
        weights -= 1e-3 * (
            weights - 8 * np.maximum(1 - signed_points @ weights, 0) @ signed_points
        )
    assert fit_linear_svm(points.astype(np.float32), is_positive) == pytest.approx(
        weights, abs=0.1 * abs(weights).max()
    )


def test_breaks_vote_ties_by_largest_min_margin_then_class_order():
    cyclic_classifier = OneVsOneClassifier(
        ("a", "b", "c"), np.array([[1, 0], [-3, 0], [2, 0]], np.float32)
    )
    predictions, confidence = cyclic_classifier.decide(np.array([[1], [0]], np.float32))
    assert predictions.tolist() == [1, 0] and confidence[1] == 0.5


def test_filter_drops_unseen_languages_and_keeps_known_languages(spark, model):
    rng = random.Random(32)
    known_rows = make_labelled_documents(33, 30)
    unseen_rows = [
        (-1, random_text(rng, 40, alphabet), None)
        for alphabet in ("aekupy", "αβγδεζ", "aoirsbm") * 10
    ]
    assert values(
        filter_by_language_score(
            make_corpus(spark, known_rows + unseen_rows, LABELLED_SCHEMA), model
        ),
        "doc_id",
    ) == [(doc_id,) for doc_id, *_ in known_rows]


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(23)
    mostly_spanish = f"{random_text(rng, 5000, ALPHABETS['en'])} {random_text(rng, 200_000, ALPHABETS['es'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 €😀!"),
        (4, mostly_spanish),
        (5, "ЖЗИ КЛМ"),
        (5, "ЖЗИ КЛМ"),
        (None, "жзи клм"),
    ]
    documents = make_corpus(spark, rows)
    assert values(
        identify_languages(documents, model), "doc_id", "lang_pred", "score > 0"
    ) == [
        *((doc_id, "und", False) for doc_id in (1, 2, 3)),
        (4, "es", True),
        *((doc_id, "xx", True) for doc_id in (5, 5, None)),
    ]
    filtered_df = filter_by_language_score(documents, model)
    assert filtered_df.columns == documents.columns
    assert values(filtered_df, "doc_id") == [(4,), (5,), (5,), (None,)]


def test_handles_single_language_and_empty_models(spark):
    documents = make_corpus(spark, [(1, "abc"), (2, "1")])
    english_model = train_language_model(
        make_corpus(spark, [(1, "xyz", "en")], LABELLED_SCHEMA)
    )
    assert values(identify_languages(documents, english_model)) == [
        (1, "en", 1.0),
        (2, "und", 0.0),
    ]
    empty_model = train_language_model(make_corpus(spark, [], LABELLED_SCHEMA))
    assert values(identify_languages(documents, empty_model)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert values(filter_by_language_score(documents, empty_model), "doc_id") == [(1,)]
    assert values(identify_languages(make_corpus(spark, []), english_model)) == []
