"""Tests for exact deduplication against a dictionary-based reference, and for its Bloom filter optimisation."""

import hashlib
import random
from collections import defaultdict

import pytest

from salesfolio.llm.bloom import RepeatFilter
from salesfolio.llm.exact_dedup import (
    BloomFilterConfig,
    drop_exact_duplicates,
    exact_duplicate_groups,
    screened_digests,
)
from tests.comparing import assert_same_rows, collect_records, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TO_LOWER,
    make_corpus,
    assign_ids,
    random_text,
)


def reference_exact_dedup(rows: list[tuple], ignore_case: bool = True) -> list[dict]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(TO_LOWER if ignore_case else {})].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep_id = max(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        group = {
            "keep_id": keep_id,
            "group_size": len(ids),
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        expected += [
            group | {"doc_id": member_id, "kept": member_id == keep_id}
            for member_id in ids
        ]
    return expected


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    texts = [random_text(rng, 5) for _ in range(600)]
    long_text = random_text(rng, 200_000)
    duplicates = [
        *texts[:40],
        *map(str.upper, texts[30:50]),
        *["a third of all rows"] * 330,
    ]
    rows = assign_ids(
        [
            *texts,
            *duplicates,
            *EDGE_CASE_TEXTS,
            "äö é ß 😀 漢字",
            long_text,
            long_text.upper(),
            long_text + ".",
        ]
    )
    same_id_rows = [(-900, texts[0]), (-900, "the other text of its id")]
    return [
        *rows,
        *same_id_rows,
        (9_000, "twice"),
        (9_000, "twice"),
        (None, texts[1]),
        (None, "no id at all"),
    ]


@pytest.mark.parametrize(
    ("ignore_case", "size"),
    [
        (True, BloomFilterConfig()),
        (False, BloomFilterConfig(bits_per_row=1)),
        (True, BloomFilterConfig(broadcast_bytes=600)),
    ],
)
def test_groups_match_reference_for_any_bloom_filter_size(
    spark, rows, ignore_case, size
):
    documents = make_corpus(spark, rows).selectExpr(
        "*", "1 AS hash", "1 AS keep_id", "1 AS text_sha256"
    )
    assert_same_rows(
        collect_records(exact_duplicate_groups(documents, ignore_case, size)),
        reference_exact_dedup(rows, ignore_case),
    )


@pytest.mark.parametrize(
    "size", [BloomFilterConfig(), BloomFilterConfig(broadcast_bytes=25_000)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, size):
    documents = spark.range(0, 40_000, 1, 7).selectExpr(
        "id AS doc_id", "string(id % 38000) AS text"
    )
    flags_df = screened_digests(documents, size=size).selectExpr(
        "doc_id % 38000 < 2000 AS copy", "int(may_repeat) AS n"
    )
    positive_rates = dict(values(flags_df.groupBy("copy").avg("n")))
    assert positive_rates[True] == 1 and positive_rates[False] < 0.02


def test_bloom_filter_negatives_skip_shuffle(spark, capsys):
    exact_duplicate_groups(make_corpus(spark, [(1, "a")])).explain()
    first_branch = capsys.readouterr().out.partition("FileScan")[0]
    assert "NOT may_repeat" in first_branch and "Exchange" not in first_branch


def test_broadcasts_stay_within_size_limit():
    limit = BloomFilterConfig().broadcast_bytes
    layout = RepeatFilter.sized(12 * 50_000_000_000, 200, limit)
    assert 64 * layout.segments * layout.segment_words >= 12 * 50_000_000_000
    assert all(
        8 * len(segments) * layout.segment_words <= limit
        for segments in layout.ranges(limit)
    )
    assert [
        segment for segments in layout.ranges(limit) for segment in segments
    ] == list(range(layout.segments))


def test_drop_exact_duplicates_preserves_all_columns(spark, rows):
    documents = make_corpus(spark, rows).selectExpr("*", "1 AS row")
    deduplicated_df = drop_exact_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    expected = [
        {"doc_id": row["doc_id"]} for row in reference_exact_dedup(rows) if row["kept"]
    ]
    assert_same_rows(collect_records(deduplicated_df.select("doc_id")), expected)


def test_empty_input_returns_no_rows(spark):
    assert values(exact_duplicate_groups(make_corpus(spark, []))) == []
