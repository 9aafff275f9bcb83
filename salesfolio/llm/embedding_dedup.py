"""Near-duplicate detection for embeddings using locality-sensitive hashing (LSH) with collision counting.

Based on Huang et al., "Query-aware locality-sensitive hashing" (VLDB 2015). Unit vectors are projected onto random
directions and sorted. Two vectors collide on a projection if one falls in a window centred on the other, which is far
more likely for similar vectors. Candidate pairs with enough collisions are verified by exact cosine similarity.

Collisions are counted per tile, a pair of bounded-size blocks. Very large labels are first bucketed into cells by
several rounds of random-hyperplane hashing, so the tile count grows only slightly faster than the label size.
Each tile emits a neighbour count and one edge per vector, never the full list of pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, erf, log, log1p, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salesfolio.llm.arrays import Batches, to_list_array
from salesfolio.llm.calibration import binomial_lower_bound
from salesfolio.llm.frames import (
    salted_shuffle_join,
    look_up,
    materialise,
    join_annotations,
)
from salesfolio.llm.graph import label_components, smallest_reachable
from salesfolio.llm.windows import find_collision_candidates, members
from salesfolio.operators.grouping import aggregate_by
from salesfolio.sources.scratch import frees_intermediates

# Window half-width, in standard deviations of the projected distance between vectors at the similarity threshold.
_PROJECTION_WINDOW = 1.8
_PAIRS_PER_BATCH = 4096
_QUERIES_PER_BATCH = 256
_IS_VALID_VECTOR = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x <> 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by an exact power of two so that squaring cannot overflow."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _random_projections(dim: int, count: int, purpose: int) -> np.ndarray:
    return np.random.default_rng(purpose).standard_normal((dim, count))


@dataclass(frozen=True)
class CollisionSearch:
    """LSH search for pairs with a cosine similarity of at least ``threshold``.

    ``miss`` bounds the false-negative probability for a pair exactly at the threshold.
    """

    threshold: float
    projections: int = 64
    miss: float = 1e-6
    block: int = 2048

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError(
                f"the threshold must lie between 0 and 1, not at {self.threshold}"
            )

    @property
    def required_collisions(self) -> int:
        return binomial_lower_bound(
            self.projections, erf(_PROJECTION_WINDOW / sqrt(2)), self.miss / 2
        )

    def cuts_needed(self, num_bits: int) -> int:
        """Return the rounds of ``num_bits``-bit hashing needed for a matching pair to share a cell at least once."""
        same_cell_prob = (1 - acos(self.threshold) / pi) ** num_bits
        return ceil(log(self.miss / 2) / log1p(-same_cell_prob)) if num_bits else 1

    def signs_for(self, num_vectors: int) -> int:
        """Return the cheapest number of sign bits, assuming shuffling a vector costs as much as scanning a block."""
        return min(
            range(48),
            key=lambda bits: self.cuts_needed(bits)
            * (num_vectors / 2**bits + self.block),
        )

    def assign_cells(self, batches: Batches) -> Batches:
        for batch in batches:
            peer_counts, inverse = np.unique(batch["peers"], return_inverse=True)
            row_bits = np.array(
                [self.signs_for(count) for count in peer_counts.tolist()]
            )[inverse]
            dims = pc.list_value_length(batch["vector"]).to_numpy()
            for bits, dim in set(zip(row_bits.tolist(), dims.tolist())):
                group = batch.filter((row_bits == bits) & (dims == dim))
                rounds = self.cuts_needed(bits)
                signs = (
                    _to_scaled_matrix(group["vector"])
                    @ _random_projections(dim, rounds * bits, purpose=1)
                    > 0
                )
                cells = signs.reshape(len(group), rounds, bits) @ (1 << np.arange(bits))
                yield group.append_column(
                    "cells",
                    to_list_array(cells.ravel(), np.arange(len(group) + 1) * rounds),
                )

    def colliding(
        self, queries: np.ndarray, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs into the unit vectors ``queries`` and ``points`` that have enough collisions."""
        directions = _random_projections(points.shape[1], self.projections, purpose=0)
        radius = _PROJECTION_WINDOW * sqrt(2 - 2 * self.threshold)
        candidates = find_collision_candidates(
            queries @ directions, points @ directions, radius, self.required_collisions
        )
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            query_idx, point_idx = members(
                candidates[start : start + _QUERIES_PER_BATCH]
            )
            yield start + query_idx, point_idx

    def link_tile(self, key: tuple, tile: pa.Table) -> pa.Table:
        """Return each matched ``id`` with its tile-local neighbour count (``links``) and component (``smallest``)."""
        tile = tile.sort_by("id")
        ids, copies, blocks = (
            tile[name].to_numpy() for name in ("id", "copies", "block")
        )
        vectors = _to_scaled_matrix(tile["vector"])
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        unit_vectors, (_, low, high) = vectors / norms[:, None], (
            part.as_py() for part in key
        )
        queries = np.flatnonzero(blocks == low)
        points = np.flatnonzero(blocks == high)
        earlier_cells = (
            pc.list_flatten(tile["earlier_cells"]).to_numpy().reshape(len(tile), -1)
        )

        def verify_pairs(
            left: np.ndarray, right: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            if low == high:
                left, right = left[left < right], right[left < right]
            is_match = np.zeros(len(left), bool)
            for start in range(0, len(is_match), _PAIRS_PER_BATCH):
                a = left[start : start + _PAIRS_PER_BATCH]
                b = right[start : start + _PAIRS_PER_BATCH]
                cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (
                    norms[a] * norms[b]
                )
                already_compared = (earlier_cells[a] == earlier_cells[b]).any(axis=1)
                is_match[start : start + _PAIRS_PER_BATCH] = (
                    cosines >= self.threshold
                ) & ~already_compared
            return left[is_match], right[is_match]

        degrees = np.zeros(len(ids))
        roots = np.arange(len(ids))
        for query_idx, point_idx in self.colliding(
            unit_vectors[queries], unit_vectors[points]
        ):
            left, right = verify_pairs(queries[query_idx], points[point_idx])
            degrees += np.bincount(left, copies[right], len(ids)) + np.bincount(
                right, copies[left], len(ids)
            )
            roots = label_components(roots[left], roots[right], len(ids))[roots]
        return pa.table(
            {"id": ids, "links": degrees.astype(np.int64), "smallest": ids[roots]}
        ).filter(degrees > 0)


def _with_group_count(df: DataFrame, key: str, count_col: str) -> DataFrame:
    return look_up(
        df,
        materialise(aggregate_by(df, [key], **{count_col: "count(*)"}), "sizes"),
        key,
    )


@frees_intermediates
def _find_tile_edges(distinct: DataFrame, search: CollisionSearch) -> DataFrame:
    counted = _with_group_count(
        distinct.select("id", "copies", "vector", "space"), "space", "peers"
    )
    bucketed = materialise(
        counted.mapInArrow(
            search.assign_cells, f"{counted.schema.toDDL()}, cells array<long>"
        ),
        "cells",
    )
    exploded = bucketed.selectExpr("*", "posexplode(cells) AS (cut, signs)").selectExpr(
        "id",
        "copies",
        "vector",
        "xxhash64(space, cut, signs) AS cell",
        "slice(cells, 1, cut) AS earlier_cells",
    )
    num_blocks_sql = f"ceil(members / {search.block})"
    block_pairs = _with_group_count(exploded, "cell", "members").selectExpr(
        "*",
        f"pmod(xxhash64(id), {num_blocks_sql}) AS block",
        f"explode(sequence(0, {num_blocks_sql} - 1)) AS partner",
    )
    tiles = block_pairs.selectExpr(
        "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
    )
    edges = tiles.groupBy("cell", "low", "high").applyInArrow(
        lambda key, tile: search.link_tile(key, tile),
        "id long, links long, smallest long",
    )
    return materialise(edges, "links")


@frees_intermediates
def embedding_groups(
    embeddings: DataFrame, threshold: float = 0.93, **tuning
) -> DataFrame:
    """Cluster near-duplicate ``embeddings`` (``vec_id``, ``embedding``, ``label``).

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row. Vectors with the same label and
    dimension match if their double-precision cosine similarity is at least ``threshold`` (inclusive).
    ``component_id`` is the minimum id in the connected component. A row matches nothing, and is kept, if its id or
    label is null or its vector is null, zero or has a null or non-finite element. Duplicate rows count once.
    ``tuning`` sets the remaining ``CollisionSearch`` fields.
    """
    df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "cast(embedding AS array<double>) AS vector",
    )
    digest_sql = "concat_ws(':', xxhash64(label, vector), xxhash64(vector, label))"
    df = df.selectExpr("*", f"if({_IS_VALID_VECTOR}, {digest_sql}, NULL) AS digest")
    distinct = aggregate_by(
        df.filter("digest IS NOT NULL"),
        ["digest"],
        id="min(vec_id)",
        copies="count(DISTINCT vec_id)",
        vector="any_value(vector)",
        space="any_value(xxhash64(label, size(vector)))",
    )
    distinct = materialise(distinct, "vectors")
    edges = _find_tile_edges(distinct, CollisionSearch(threshold, **tuning))
    components = smallest_reachable(edges.selectExpr("id AS a", "smallest AS b"))
    degrees = join_annotations(
        distinct.select("digest", "id", "copies"),
        aggregate_by(edges, ["id"], links="sum(links)"),
        "id",
    )
    component_sql = "coalesce(component, id, vec_id)"
    return salted_shuffle_join(
        df, join_annotations(degrees, components, "id"), "digest", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        f"{component_sql} AS component_id",
        f"vec_id <=> {component_sql} AS kept",
    )
