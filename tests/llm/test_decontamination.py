"""Tests for phrase and proximity search against a brute-force sliding-window reference."""

import random
import re

import pyarrow as pa
import pytest

from salesfolio.llm.decontamination import (
    WORD_PATTERN,
    PositionalIndex,
    measure_contamination,
    drop_contaminated,
    find_matches,
)
from tests.comparing import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TO_LOWER,
    make_corpus,
    assign_ids,
    random_text,
    table,
)

BENCHMARK_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").translate(TO_LOWER))


def brute_force_matches(
    rows: list[tuple], items: list[tuple], window: int, slop: int
) -> set[tuple]:
    phrases = {
        (item_id, tuple(tokens[offset : offset + window]))
        for item_id, text in items
        if (tokens := extract_words(text))
        for offset in range(max(len(tokens) - window + 1, 1))
    }
    matches = set()
    for doc_id, tokens in ((doc_id, extract_words(text)) for doc_id, text in rows):
        for start, (item_id, phrase) in (
            (start, entry) for start in range(len(tokens)) for entry in phrases
        ):
            if tokens[start] == phrase[0]:
                matched = 0
                for end, word in enumerate(
                    tokens[start : start + len(phrase) + slop], start + 1
                ):
                    matched += word == phrase[matched]
                    if matched == len(phrase):
                        matches.add(
                            (doc_id, item_id, start, end, end - start == len(phrase))
                        )
                        break
    return matches


@pytest.mark.parametrize("slop, broadcasts", [(0, True), (2, False)])
def test_finds_all_occurrences(spark, request, output, slop, broadcasts):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(8)

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "c", "é", "É", "7"]) + rng.choice(" \n_-")
            for _ in range(num_words)
        )

    rows = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            make_text(3000),
            *(make_text(rng.randrange(60)) for _ in range(60)),
        ]
    )
    items = [
        *((i, make_text(i)) for i in range(9)),
        (9, None),
        (10, "a b unseen"),
        (None, "c c c"),
    ]
    documents = make_corpus(spark, [*rows, rows[0]])
    index = PositionalIndex(spark, output).build(documents)
    matches = find_matches(
        index,
        documents,
        table(spark, [*items, items[5]], BENCHMARK_SCHEMA),
        window=4,
        slop=slop,
    )
    expected = brute_force_matches(rows, items, 4, slop)
    actual = values(matches)
    assert set(actual) == expected and len(actual) == len(expected)

    def expected_summary(doc_id: int, text: str | None) -> tuple:
        doc_matches = [match for match in expected if match[0] == doc_id]
        matched_positions = {
            pos for _, _, start, end, _ in doc_matches for pos in range(start, end)
        }
        return (
            doc_id,
            len(extract_words(text)),
            len(matched_positions),
            sorted({match[1] for match in doc_matches} - {None}),
        )

    assert values(measure_contamination(index, matches)) == sorted(
        expected_summary(*row) for row in [*rows, rows[0]]
    )


def test_drops_only_contaminated_documents(spark):
    rng = random.Random(9)
    item_words = random_text(rng, 30).split()
    contaminated_text = (
        f"{random_text(rng, 100_000)} {', '.join(item_words[5:15]).upper()}!"
    )
    documents = make_corpus(
        spark,
        [
            (1, " ".join(item_words[:9])),
            (2, contaminated_text),
            (3, None),
            (None, " ".join(item_words)),
        ],
    )
    clean_df = drop_contaminated(
        documents, table(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == documents.columns
    assert values(clean_df, "doc_id") == [(1,), (3,), (None,)]


def test_empty_benchmark_matches_nothing(spark):
    assert (
        drop_contaminated(
            make_corpus(spark, [(1, "a b")]), table(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )


def test_term_lookup_scans_small_fraction_of_postings(spark, output):
    rng = random.Random(34)
    texts = [" the ".join(random_text(rng, 1500).split()) for _ in range(100)]
    index = PositionalIndex(spark, output).build(
        make_corpus(spark, assign_ids([*texts, "two needles1 needles2"]))
    )
    terms_df = spark.sql(
        "SELECT xxhash64(word) AS term FROM VALUES ('needles1'), ('needles2') AS words (word)"
    )
    postings_df = index.around(terms_df)
    assert {row.term for row in postings_df.collect()} >= {
        term for (term,) in values(terms_df)
    }
    scan = postings_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        0 < scan.metrics().apply("numOutputRows").value() < index.postings().count() / 5
    )


def test_duplicate_id_returns_matches_from_both_texts(spark, output):
    documents = make_corpus(spark, [(1, "a b x"), (1, "y y y a b")])
    benchmark = table(spark, [(5, "a b")], BENCHMARK_SCHEMA)
    matches = find_matches(
        PositionalIndex(spark, output).build(documents), documents, benchmark
    )
    assert values(matches, "start") == [(0,), (3,)]
