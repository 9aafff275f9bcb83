"""Near-duplicate detection using an inverted-index join on MinHash signatures.

Each document is indexed under every (coordinate, value) pair of its signature. Two documents collide in a coordinate
with probability equal to their Jaccard similarity, so similar documents reach a match threshold of collisions. With
keys ordered by posting list length, such a pair must collide within a short prefix of each document's keys (prefix
filtering). Only those posting lists are merged; the long ones are skipped and probed only for candidate pairs.
Pairs that reach the threshold are verified against their full shingle sets.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_hexdigest

from salesfolio.llm.arrays import (
    Batches,
    sizes_to_offsets,
    combine_hashes,
    hash_words,
    split_rows,
    mix64,
    slice_batches,
    sorted_distinct,
)
from salesfolio.llm.calibration import binomial_lower_bound
from salesfolio.llm.frames import (
    select_texts_with_id,
    salted_shuffle_join,
    materialise,
    hint_shuffle_join,
    select_texts,
    join_annotations,
    exclude_documents,
)
from salesfolio.llm.neighbourhoods import BlockSize, neighbourhoods, find_similar_groups
from salesfolio.operators.grouping import union_by_name, aggregate_by
from salesfolio.sources.scratch import frees_intermediates

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest string, signature array<long>"
_SHINGLES_PER_BATCH = 512


def _to_shared_bitmasks(sets: Sequence[np.ndarray]) -> list[int]:
    """Encode each set as a bitmask over the values found in multiple sets, so an intersection is a single AND."""
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    bits = np.cumsum(is_shared) * is_shared
    masks = []
    for set_bits in split_rows(
        bits[codes], sizes_to_offsets([len(values) for values in sets])
    ):
        flags = np.zeros(set_bits.max(initial=0) + 1, bool)
        flags[set_bits] = True
        masks.append(
            int.from_bytes(np.packbits(flags[1:], bitorder="little"), "little")
        )
    return masks


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Words are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than a shingle yields one
    shingle. ``miss`` is the false negative probability for a pair whose similarity is exactly at the cutoff.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss: float = 1e-7

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and percent must be from 1 to 100"
            )

    @property
    def match_threshold(self) -> int:
        return binomial_lower_bound(self.coordinates, self.percent / 100, self.miss)

    def prepare(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct 64-bit shingle hashes and its MinHash signature."""
        words, offsets = hash_words(texts)
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        shingles = words
        padded = np.append(words, np.uint64(0))
        positions = np.arange(len(words))
        for step in range(1, self.shingle_words):
            shingles = combine_hashes(
                shingles,
                padded[np.where(positions + step < text_ends, positions + step, -1)],
            )
        permutations = (
            mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64))[:, None] | 1
        )
        prepared = []
        for text_shingles in split_rows(shingles, offsets):
            distinct = sorted_distinct(
                text_shingles[: max(len(text_shingles) - self.shingle_words + 1, 1)]
            )
            signature = np.full(self.coordinates, np.iinfo(np.uint64).max)
            for start in range(0, len(distinct), _SHINGLES_PER_BATCH):
                permuted = permutations * distinct[start : start + _SHINGLES_PER_BATCH]
                np.minimum(signature, permuted.min(axis=1), out=signature)
            prepared.append((distinct, signature))
        return prepared

    def among(
        self, prepared: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> Callable[[int, int], bool]:
        shingle_sets, signatures = zip(*prepared)
        coordinate = np.arange(self.coordinates, dtype=np.uint64)
        key_masks = _to_shared_bitmasks(
            combine_hashes(coordinate, np.stack(signatures))
        )
        shingle_masks = _to_shared_bitmasks(shingle_sets)
        sizes = [len(shingles) for shingles in shingle_sets]
        threshold = self.match_threshold

        def is_similar(left: int, right: int) -> bool:
            if (key_masks[left] & key_masks[right]).bit_count() < threshold:
                return False
            intersection_size = (shingle_masks[left] & shingle_masks[right]).bit_count()
            return 100 * intersection_size >= self.percent * (
                sizes[left] + sizes[right] - intersection_size
            )

        return is_similar

    def sketch(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            shingle_sets, signatures = zip(*self.prepare(batch["text"]))
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": pa.array(
                    [
                        xxh3_128_hexdigest(shingles) if len(shingles) else None
                        for shingles in shingle_sets
                    ],
                    pa.string(),
                ),
                "signature": [signature.view(np.int64) for signature in signatures],
            }
            yield pa.record_batch(columns)


@frees_intermediates
def _prefix_postings(
    signatures: DataFrame, resemblance: JaccardSimilarity
) -> DataFrame:
    """Return the postings in each document's prefix, excluding singleton posting lists.

    A document's prefix is all but its ``match_threshold - 1`` longest posting lists. Any pair that reaches the match
    threshold must collide within these prefixes.
    """
    coordinates = signatures.selectExpr(
        "id", "posexplode(signature) AS (coordinate, value)"
    )
    postings = coordinates.selectExpr("xxhash64(coordinate, value) AS key", "id")
    lengths = materialise(
        aggregate_by(postings, ["key"], length="count(*)").filter("length > 1"),
        "list-lengths",
    )
    shared_lists = aggregate_by(
        salted_shuffle_join(postings, lengths, "key"),
        ["id"],
        lists="sort_array(collect_list((length, key)))",
    )
    prefix_expr = f"slice(lists.key, 1, greatest(size(lists) - {resemblance.match_threshold} + 1, 0))"
    return materialise(
        shared_lists.selectExpr(f"explode({prefix_expr}) AS key", "id"), "prefixes"
    )


@frees_intermediates
def near_duplicate_groups(
    documents: DataFrame,
    resemblance: JaccardSimilarity = JaccardSimilarity(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept`` for each row.

    Documents with identical shingle sets are deduplicated first and searched once. Texts with no words match nothing.
    Rows with a null id also match nothing and are kept. Duplicate rows get identical results. Long texts are not
    truncated, and an id with multiple texts can match through any of them.
    """
    sketches = select_texts(documents).mapInArrow(resemblance.sketch, _SKETCH_SCHEMA)
    sketches = materialise(sketches, "signatures")
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND digest IS NOT NULL")
    representatives = materialise(
        aggregate_by(valid_sketches, ["digest"], id="min(doc_id)"), "originals"
    )
    signatures = valid_sketches.selectExpr("doc_id AS id", "signature")
    signatures = signatures.join(
        hint_shuffle_join(representatives.select("id")), "id", "left_semi"
    )

    candidates = neighbourhoods(_prefix_postings(signatures, resemblance))
    members = (
        select_texts_with_id(documents)
        .toDF("id", "text")
        .join(hint_shuffle_join(candidates), "id")
    )
    groups = find_similar_groups(members, resemblance, block)

    grouped = salted_shuffle_join(
        sketches.drop("signature"),
        join_annotations(representatives, groups, "id"),
        "digest",
        "left",
    )
    component_expr = "if(doc_id IS NULL, NULL, coalesce(component, id, doc_id))"
    columns = (
        "doc_id",
        "n_shingles",
        f"{component_expr} AS component_id",
        f"doc_id <=> {component_expr} AS kept",
    )
    return materialise(grouped.selectExpr(*columns), "near-duplicates")


@frees_intermediates
def drop_near_duplicates(
    documents: DataFrame,
    resemblance: JaccardSimilarity = JaccardSimilarity(),
    other_texts: DataFrame | None = None,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    ``other_texts`` is another version of the same documents, such as before a cleaning step. A document is also dropped
    if it is a near duplicate in that version. The versions are searched sequentially, which halves peak disk usage.
    """
    versions = [documents] if other_texts is None else [documents, other_texts]
    groups = union_by_name(
        near_duplicate_groups(version, resemblance) for version in versions
    )
    return exclude_documents(documents, groups.filter("NOT kept"))
