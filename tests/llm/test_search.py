"""Tests for BM25 search, checked against brute-force scoring of every query-document pair."""

import random
import re
from collections import Counter, defaultdict
from math import floor, log

import pyarrow as pa
import pytest

from salesfolio.llm.search import Bm25, PipelineConfig, search
from tests.comparing import assert_same_rows, collect_records, values
from tests.llm.corpora import EDGE_CASE_TEXTS, TO_LOWER, make_corpus, assign_ids, words

QUERY_SCHEMA = pa.schema([("item_id", pa.string()), ("text", pa.string())])


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(TO_LOWER)
    )


def reference_search(
    rows: list[tuple], queries: list[tuple], top_k: int, scoring: Bm25
) -> list[dict]:
    documents = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if doc_id is not None and extract_terms(text)
    ]
    doc_freq = Counter(term for _, counts in documents for term in counts)
    total_terms = sum(counts.total() for _, counts in documents)
    query_terms = defaultdict(list)
    results = []
    for item_id, text in set(queries):
        query_terms[item_id] += extract_terms(text)

    def score(counts: Counter, terms: list[str]) -> int:
        length_norm = (
            100
            - scoring.b_percent
            + scoring.b_percent * counts.total() * len(documents) // total_terms
        )
        return sum(
            floor(1000 * log((2 * len(documents) + 2) / (2 * doc_freq[term] + 1)))
            * (
                1_000_000_000
                * counts[term]
                // (1000 * counts[term] + scoring.k1_tenths * length_norm)
            )
            for term in terms
            if term in counts
        )

    for item_id, terms in query_terms.items():
        top_hits = sorted(
            (-score(counts, terms), doc_id) for doc_id, counts in documents
        )[:top_k]
        ranked = (
            (rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_hits, 1)
            if neg_score
        )
        results += [
            dict(zip(("item_id", "rank", "doc_id", "score"), (item_id, *row)))
            for row in ranked
        ]
    return results


@pytest.mark.parametrize(
    ("length", "scoring", "pipeline"),
    [
        (10, Bm25(), PipelineConfig()),
        (
            3,
            Bm25(12, 100),
            PipelineConfig(
                stages=4, bundle_queries=7, shard_documents=40, shard_occurrences=900
            ),
        ),
        (1000, Bm25(0, 0), PipelineConfig(stages=1)),
    ],
)
def test_rankings_match_brute_force(spark, length, scoring, pipeline):
    rng = random.Random(5)
    vocabulary = [*words(rng, 800), "ÄÖ", "äö", "漢字", "X1"]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]

    def generate_text(num_words: int) -> str:
        return "".join(
            word + rng.choice(" ,\n_-")
            for word in rng.choices(vocabulary, weights, k=num_words)
        )

    texts = [generate_text(rng.randrange(1, 60)) for _ in range(400)]
    rows = assign_ids(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            *["a third of the rows tie"] * 200,
            generate_text(150_000) + " lastword",
        ]
    )
    rows += [rows[0], (rows[1][0], "lonely"), (None, "lonely lonely")]
    queries = [(f"q{i}", generate_text(rng.randrange(1, 30))) for i in range(25)]
    queries += [(f"odd{i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    queries += [
        queries[0],
        ("q1", "LONELY"),
        (None, "rows tie tie"),
        ("end", "lastword"),
        ("none", "unheard0"),
    ]
    result = search(
        make_corpus(spark, rows),
        make_corpus(spark, queries, QUERY_SCHEMA),
        length,
        scoring,
        pipeline,
    )
    assert_same_rows(
        collect_records(result), reference_search(rows, queries, length, scoring)
    )


def test_score_matches_hand_computed_value(spark):
    # With two indexed documents and four tokens, "cat" has IDF floor(1000 ln(6 / 3)) = 693 and the longer document has length norm 137.
    result = search(
        make_corpus(spark, [(1, "Cat cat dog"), (2, "dog"), (3, "...")]),
        make_corpus(spark, [("q", "cat")], QUERY_SCHEMA),
    )
    assert values(result) == [("q", 1, 1, 693 * (2_000_000_000 // (2000 + 8 * 137)))]


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [("q", "a")]), ([(1, "a")], []), ([(1, None)], [("q", None)])],
)
def test_empty_corpus_or_queries_return_no_results(spark, rows, queries):
    result = search(make_corpus(spark, rows), make_corpus(spark, queries, QUERY_SCHEMA))
    assert values(result) == [] and result.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]
