"""Clustering of similar texts from posting lists, without enumerating the pairs within a list.

Two texts can match only if they share a key. Posting lists with the same smallest id form a neighbourhood, so a text
is shuffled once for all the lists it shares with its duplicates. A task merges the lists of a neighbourhood, skips
pairs that are already in the same component, and compares the rest on their full texts.

A large neighbourhood is first hash-partitioned into small overlapping tiles, which connects a large cluster of near
duplicates in linear time. Members still outside the largest component are then compared with every other member,
block by block. No edge that could change a component is missed.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame

from salesfolio.llm.arrays import Batches, slice_batches
from salesfolio.llm.frames import (
    materialise_in_passes,
    salted_shuffle_join,
    look_up,
    materialise,
    join_annotations,
)
from salesfolio.llm.graph import smallest_reachable
from salesfolio.operators.grouping import aggregate_by
from salesfolio.sources.scratch import frees_intermediates

_EDGES_PER_BATCH = 10_000
# Per-row shuffle overhead, excluding the text.
_ROW_BYTES = 32
# Overlapping tiles of any size connect near duplicates, as long as each tile has a few members.
_TILES_PER_BLOCK, _MAX_TILES_PER_MEMBER = 8, 0.25


class SimilarityMeasure(Protocol):
    """Interface for deciding whether two texts are similar."""

    def prepare(self, texts: pa.Array) -> Sequence:
        """Convert each text to the representation used for comparison."""

    def among(self, prepared: Sequence) -> Callable[[int, int], bool]:
        """Return a similarity predicate that takes two indices into ``prepared``."""


@dataclass(frozen=True)
class BlockSize:
    """Target size of a comparison block. A task compares about two blocks at a time."""

    members: int = 512
    text_bytes: int = 2 << 20

    @property
    def share(self) -> str:
        """SQL expression for a member's fraction of a block, capped at half so even the longest texts are paired."""
        return f"least(greatest(octet_length(text) / {self.text_bytes}, 1 / {self.members}), 0.5)"


@frees_intermediates
def neighbourhoods(postings: DataFrame) -> DataFrame:
    """Group ``postings`` (``key``, ``id``) into each id's shared ``keys`` per ``hub``, a posting list's smallest id."""
    id_ranges = aggregate_by(postings, ["key"], hub="min(id)", last="max(id)")
    shared_keys = materialise(
        id_ranges.filter("hub < last").drop("last"), "shared-keys"
    )
    members = aggregate_by(
        salted_shuffle_join(postings, shared_keys, "key"),
        ["hub", "id"],
        keys="collect_list(key)",
    )
    return materialise(members, "neighbourhoods")


def _find_spanning_edges(
    components: Sequence[int],
    keys: Sequence[list],
    is_similar: Callable[[int, int], bool],
) -> Iterator:
    """Yield spanning edges between ``components`` with similar members, using union-find. Member sets are bitmasks."""
    posting_masks: dict[int, int] = {}
    member_masks: dict[int, int] = {}
    parents: dict[int, int] = {}

    def find_root(component: int) -> int:
        while component in parents:
            component = parents[component]
        return component

    for member, member_keys in enumerate(keys):
        root = find_root(components[member])
        candidates = 0
        member_masks[root] = member_masks.get(root, 0) | 1 << member
        for key in member_keys:
            posting_masks[key] = posting_masks.get(key, 0) | 1 << member
            candidates |= posting_masks[key]
        while candidates := candidates & ~member_masks[root]:
            candidate = candidates.bit_length() - 1
            candidates ^= 1 << candidate
            if is_similar(member, candidate):
                new_root = parents[root] = find_root(components[candidate])
                yield {"a": root, "b": new_root}
                member_masks[new_root] |= member_masks.pop(root)
                root = new_root


def _link_sorted_tiles(comparison: SimilarityMeasure, batches: Batches) -> Batches:
    def iter_members(batch: pa.RecordBatch) -> Iterator[tuple]:
        id_columns = (
            batch[name].to_numpy().tolist() for name in ("hub", "tile", "component")
        )
        return zip(
            *id_columns, batch["keys"].to_pylist(), comparison.prepare(batch["text"])
        )

    def find_tile_edges(tile: Iterator[tuple]) -> Iterator[dict]:
        _, _, components, keys, prepared = zip(*tile)
        return _find_spanning_edges(components, keys, comparison.among(prepared))

    tiles = groupby(
        chain.from_iterable(map(iter_members, slice_batches(batches))), itemgetter(0, 1)
    )
    edges = chain.from_iterable(find_tile_edges(tile) for _, tile in tiles)
    while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(edge_batch)


def _link_tiles(
    members: DataFrame,
    link: Callable[[Batches], Batches],
    partitions: int | None,
    bytes_at_once: int | None,
) -> DataFrame:
    tiles = members.select(
        "hub", "tile", "component", *({"keys"} & set(members.columns)), "text"
    )

    def find_edges(pass_index: int, n_passes: int) -> DataFrame:
        pass_tiles = (
            tiles.filter(f"pmod(xxhash64(hub, tile), {n_passes}) = {pass_index}")
            if n_passes > 1
            else tiles
        )
        partitioned = (
            pass_tiles.repartition(partitions, "hub", "tile")
            if partitions
            else pass_tiles.repartition("hub", "tile")
        )
        return partitioned.sortWithinPartitions("hub", "tile").mapInArrow(
            link, "a long, b long"
        )

    n_passes = (
        bytes_at_once
        and tiles.selectExpr(
            f"sum(octet_length(text) + {_ROW_BYTES}) / {bytes_at_once}"
        ).first()[0]
    )
    return materialise_in_passes(find_edges, n_passes or 1, "links")


def _build_outlier_tiles(members: DataFrame, size: BlockSize) -> DataFrame:
    """Build two-block tiles that pair each member outside its neighbourhood's largest component with all others."""
    component_sizes = aggregate_by(
        members, ["hub", "component"], share=f"sum({size.share})"
    )
    layouts = aggregate_by(
        component_sizes,
        ["hub"],
        main="max_by(component, share)",
        outside="ceil(sum(share) - max(share))",
        inside="ceil(max(share))",
    )
    block_expr = "if(component = main, outside + pmod(xxhash64(id), inside), pmod(xxhash64(id), outside)) AS block"
    blocks = look_up(
        members, materialise(layouts.filter("outside > 0"), "layouts"), "hub"
    ).selectExpr("*", block_expr)
    block_pairs = blocks.selectExpr(
        "*",
        "explode(sequence(0, outside + if(block < outside, inside, 0) - 1)) AS partner",
    )
    tile_expr = (
        "least(block, partner) * (outside + inside) + greatest(block, partner) AS tile"
    )
    return block_pairs.filter("block <> partner").selectExpr("*", tile_expr)


def find_similar_groups(
    members: DataFrame, comparison: SimilarityMeasure, size: BlockSize = BlockSize()
) -> DataFrame:
    """Return the ``component`` of each matched ``id``, given ``neighbourhoods`` rows joined with their ``text``."""
    return linked_groups(
        members.select("hub", "id", "keys", "text"),
        partial(_link_sorted_tiles, comparison),
        size,
    )


@frees_intermediates
def linked_groups(
    members: DataFrame,
    link: Callable[[Batches], Batches],
    size: BlockSize,
    partitions: int | None = None,
    bytes_at_once: int | None = None,
) -> DataFrame:
    """Return the ``component`` of each matched ``id``, using ``link`` to generate edges from sorted tiles.

    ``partitions`` sets the partition count, which otherwise depends on the data size. If the tiles exceed
    ``bytes_at_once`` in total, they are shuffled in multiple passes.
    """
    members = materialise(members, "members")
    link_tiles = partial(
        _link_tiles, link=link, partitions=partitions, bytes_at_once=bytes_at_once
    )
    tile_count_expr = (
        f"ceil(sum(least({_TILES_PER_BLOCK} * {size.share}, {_MAX_TILES_PER_MEMBER})))"
    )
    skewed_hubs = materialise(
        aggregate_by(members, ["hub"], tiles=tile_count_expr).filter("tiles > 2"),
        "crowded",
    )
    singletons = members.selectExpr("*", "id AS component")
    if skewed_hubs.isEmpty():
        return smallest_reachable(link_tiles(singletons.selectExpr("*", "0 AS tile")))

    with_tile_counts = look_up(singletons, skewed_hubs, "hub", "left")
    tile_exprs = ", ".join(
        f"coalesce(pmod(xxhash64(id, {salt}), tiles), 0)" for salt in (1, 2)
    )
    edges = link_tiles(
        with_tile_counts.selectExpr(
            "*", f"explode(array_distinct(array({tile_exprs}))) AS tile"
        )
    )
    skewed_members = join_annotations(
        with_tile_counts.filter("tiles IS NOT NULL").drop("component"),
        smallest_reachable(edges),
        "id",
    )
    skewed_members = skewed_members.selectExpr(
        "* EXCEPT (component)", "coalesce(component, id) AS component"
    )
    return smallest_reachable(
        edges.union(link_tiles(_build_outlier_tiles(skewed_members, size)))
    )
