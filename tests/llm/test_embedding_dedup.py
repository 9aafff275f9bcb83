"""Tests for embedding deduplication against a full cosine similarity matrix."""

import numpy as np
import pyarrow as pa
import pytest

from salesfolio.llm.embedding_dedup import CollisionSearch, embedding_groups
from salesfolio.llm.windows import find_collision_candidates, members
from tests.comparing import values
from tests.llm.corpora import make_corpus, min_id_by_component

EMBEDDING_SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float64())),
        ("label", pa.int32()),
    ]
)


@pytest.mark.parametrize("block, is_cut", [(2048, False), (200, False), (24, True)])
def test_neighbour_counts_and_groups_match_brute_force(spark, block, is_cut):
    rng = np.random.default_rng(10)
    centres = rng.standard_normal((200, 24))[
        np.maximum(rng.integers(-60, 200, 1300), 0)
    ]
    vectors = centres + rng.standard_normal(centres.shape) * rng.choice(
        [0, 0.1, 0.27, 0.4], (len(centres), 1)
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    assert (CollisionSearch(0.93, block=block).signs_for(950) > 0) == is_cut

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_ids = min_id_by_component(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    assert values(
        embedding_groups(make_corpus(spark, rows, EMBEDDING_SCHEMA), 0.93, block=block)
    ) == [
        (vec_id, adjacency[vec_id].sum(), group_id, vec_id == group_id)
        for vec_id, group_id in component_ids.items()
    ]


def test_collision_counting_keeps_similar_pairs_and_prunes_unrelated_pairs():
    rng = np.random.default_rng(11)
    queries, orthogonal = np.linalg.qr(rng.standard_normal((1000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    is_candidate = np.zeros((1000, 1000), bool)
    for pairs in CollisionSearch(0.93).colliding(
        queries, 0.93 * queries + np.sqrt(1 - 0.93**2) * orthogonal
    ):
        is_candidate[pairs] = True
    assert is_candidate.diagonal().all()
    assert is_candidate.mean() < 0.002


@pytest.mark.parametrize("required", [1, 2, 7, 8, 9, 12])
@pytest.mark.parametrize("size", [0, 1, 64, 130])
def test_collision_candidates_match_pairwise_comparison(size, required):
    rng = np.random.default_rng(size)
    queries, points = (
        rng.integers(0, 6, (count, 12)).astype(float) for count in (50, size)
    )
    counts = (np.abs(queries[:, None] - points) <= 2).sum(axis=2)
    assert np.array_equal(
        members(find_collision_candidates(queries, points, 2, required)),
        np.nonzero(counts >= required),
    )


def test_invalid_or_incomparable_vectors_have_no_neighbours(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0], 2),
        (33, [1.0, 2.0, 0.0], 1),
    ]
    similar_rows = [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1.0, 2.0], 1),
        (3, [1e300, 2e300], 1),
        (None, [1.0, 2.0], 1),
    ]
    assert values(
        embedding_groups(make_corpus(spark, rows + similar_rows, EMBEDDING_SCHEMA))
    ) == [
        *((vec_id, 2, 1, vec_id == 1) for vec_id in (1, 1, 2, 3)),
        *((vec_id, 0, vec_id, True) for vec_id, *_ in rows),
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(embedding_groups(make_corpus(spark, [], EMBEDDING_SCHEMA))) == []
