"""Tests for MinHash near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from salesfolio.llm.graph import smallest_reachable
from salesfolio.llm.minhash import (
    JaccardSimilarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from salesfolio.llm.neighbourhoods import BlockSize
from tests.comparing import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TO_LOWER,
    make_corpus,
    apply_random_edits,
    assign_ids,
    random_text,
    min_id_by_component,
    words,
)


def brute_force_near_dedup(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in sorted(rows):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))
        shingles[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    pairs = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap
        >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    groups = min_id_by_component(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in groups.items()
    ]


def make_near_duplicate_texts(rng: random.Random) -> list[str | None]:
    """Generate a large cluster of varying similarity, small clusters, a chain, and pairs at and below the threshold."""
    common_text = random_text(rng, 120)
    chain = [random_text(rng, 150)]
    boilerplate = random_text(rng, 60)
    boundary_words = words(rng, 102)
    while len(chain) < 25:
        chain.append(apply_random_edits(rng, chain[-1], 2))
    originals = [random_text(rng, rng.randrange(20, 200)) for _ in range(30)]
    return [
        *EDGE_CASE_TEXTS * 2,
        *("One two", "one\tTWO ", "one two three", "É é", "é é"),
        *(" ".join(boundary_words[:end]) for end in (102, 87, 74)),
        *(apply_random_edits(rng, common_text, rng.randrange(7)) for _ in range(150)),
        *(
            apply_random_edits(rng, original, rng.randrange(5))
            for original in originals * 3
        ),
        *(f"{boilerplate} {random_text(rng, rng.randrange(3, 15))}" for _ in range(40)),
        *rng.sample(chain, len(chain)),
    ]


@pytest.mark.parametrize(
    "size, percent, block", [(3, 85, BlockSize()), (5, 80, BlockSize(members=8))]
)
def test_groups_match_brute_force(spark, request, size, percent, block):
    if block.members == 8:
        request.getfixturevalue("without_broadcasts")
    rows = assign_ids(make_near_duplicate_texts(random.Random(size)))
    groups = near_duplicate_groups(
        make_corpus(spark, rows), JaccardSimilarity(size, percent), block
    )
    assert values(groups) == brute_force_near_dedup(rows, size, percent)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rng = random.Random(12)
    text = random_text(rng, 150_000)
    shared_prefix_text = f"{text[: len(text) // 2]} {random_text(rng, 75_000)}"
    documents = make_corpus(
        spark,
        [
            (1, text),
            (1, text),
            (2, apply_random_edits(rng, text, 50)),
            (3, shared_prefix_text),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert values(deduplicated_df, "doc_id") == [(1,), (1,), (3,), (None,)]


def test_contracts_graph_too_large_for_one_task(spark):
    rng = random.Random(13)
    nodes = rng.sample(range(-1000, 1000), 400)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], node) for node in nodes[101:250]),
    ]
    edges += zip(nodes[250::2], nodes[251::2])
    components = smallest_reachable(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=40
    )
    assert values(components, "id", "component") == sorted(
        min_id_by_component(nodes, edges).items()
    )
