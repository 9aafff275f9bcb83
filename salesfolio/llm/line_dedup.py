"""Corpus-wide removal of exact and near-duplicate lines.

Each line is normalised once into lowercase words without punctuation, and exact duplicates are collapsed. Distinct
lines that share a SimHash block, or a segment key that covers the pairs SimHash may miss (see ``line_keys``), are
compared by edit distance over 32-bit word hashes. The first line of each connected component is kept.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from salesfolio.llm.arrays import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    combine_hashes,
    hash_words,
    to_list_array,
    offsets_to_row_indices,
    run_starts,
    slice_batches,
)
from salesfolio.llm.frames import (
    select_texts_with_id,
    materialise,
    hint_shuffle_join,
    join_annotations,
)
from salesfolio.llm.line_keys import (
    Postings,
    block_keys,
    num_blocks_for_recall,
    line_neighbourhoods,
    segment_keys,
)
from salesfolio.llm.line_links import link_lines, promising_members
from salesfolio.llm.neighbourhoods import BlockSize, linked_groups
from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.sizing import get_shuffle_partitions
from salesfolio.sources.scratch import frees_intermediates

# Latin-1 symbols, general punctuation and spaces, and ideographic and full-width punctuation.
_UNICODE_PUNCTUATION = r"[\x{a0}-\x{a9}\x{ab}\x{b7}\x{bb}\x{bf}\x{2000}-\x{206f}\x{3000}-\x{3003}\x{ff01}-\x{ff0f}]"
_LINES_SQL = r"split(text, '\n')"
_WORDS_PER_BUCKET = 1_000_000
# A shuffle that would be larger than the distinct lines themselves is split into multiple passes.
_WORD_BYTES, _LEAST_BYTES_AT_ONCE = 4, 32 << 20


@dataclass(frozen=True)
class EditSimilarity:
    """Near-duplicate settings: lines match if word-level edits preserve at least ``percent`` of the longer line.

    The number of SimHash blocks is chosen to reach the target ``recall``. If ``exhaustive`` is set, segment keys find
    the remaining pairs, at the cost of about five times as many keys.
    """

    percent: int = 80
    recall: float = 0.95
    exhaustive: bool = True

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def _by_block(self, words: np.ndarray, bounds: np.ndarray) -> list[Postings]:
        return [
            block_keys(words, bounds, num_blocks_for_recall(self.percent, self.recall))
        ]

    def _by_segment(self, words: np.ndarray, bounds: np.ndarray) -> list[Postings]:
        return [segment_keys(words, bounds, self.percent)]

    @property
    def posts(self) -> list[Callable[..., list[Postings]]]:
        """The functions that generate postings, one per type of blocking key."""
        return (
            [self._by_segment, self._by_block] if self.exhaustive else [self._by_block]
        )


def _normalise_lines(batches: Batches) -> Batches:
    """Yield one row per line that contains words. A document's first row lists all such line numbers in ``worded``."""
    for batch in slice_batches(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        line_bounds = lines.offsets.to_numpy()
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(lines.values), _UNICODE_PUNCTUATION, " "
        )
        words, bounds = hash_words(normalised, whitespace + punctuation)
        nonempty = np.flatnonzero(np.diff(bounds))
        if len(nonempty):
            bounds = np.append(bounds[nonempty], len(words))
            doc_idx = offsets_to_row_indices(line_bounds)[nonempty]
            positions = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
            line_numbers = (nonempty - line_bounds[doc_idx]).astype(np.int32)
            list_bounds = sizes_to_offsets(
                np.where(run_starts(doc_idx), np.bincount(doc_idx)[doc_idx], 0)
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "line": line_numbers,
                "digest": np.add.reduceat(
                    combine_hashes(positions.view(np.uint64), words).view(np.int64),
                    bounds[:-1],
                ),
                "text": to_binary_array(words.astype(np.uint32), bounds),
                "worded": to_list_array(line_numbers, list_bounds),
            }
            yield pa.record_batch(columns)


def _extract_lines(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the zero-based position of every ``line`` that contains words, and the distinct normalised lines.

    Each distinct line has an ``id``, the position of its first occurrence, its word count in ``size`` and its word
    hashes in ``text``. Each document's line numbers go through the same shuffle as an extra row, which avoids
    materialising the lines separately.
    """
    columns = "doc_id long, line int, digest long, text binary, worded array<int>"
    lines = select_texts_with_id(documents).mapInArrow(_normalise_lines, columns)
    rows = lines.selectExpr(
        "*", "explode(if(size(worded) > 0, array(false, true), array(false))) AS lists"
    ).selectExpr(
        "if(lists, doc_id, digest) AS key",
        "if(lists, worded, NULL) AS worded",
        "if(lists, NULL, text) AS text",
        "(doc_id, line) AS place",
    )
    rows = aggregate_by(
        rows, ["key", "worded"], first="min(place)", text="any_value(text)"
    )
    columns = (
        "first.*",
        "monotonically_increasing_id() AS id",
        "length(text) DIV 4 AS size",
        "text",
        "worded",
    )
    rows = materialise(rows.selectExpr(*columns), "wordings")
    return rows.selectExpr("doc_id", "explode(worded) AS line"), rows.filter(
        "size IS NOT NULL"
    ).drop("worded")


@frees_intermediates
def repeated_lines(
    documents: DataFrame,
    similarity: EditSimilarity = EditSimilarity(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return each ``doc_id`` that has duplicate lines to remove, with their line numbers in ``removed``.

    In each connected component of exact and near duplicates, the line with the lowest ``(doc_id, line)`` is kept.
    """
    lines, distinct_lines = _extract_lines(documents)
    percent = similarity.percent
    partitions = get_shuffle_partitions(documents)
    eligible = distinct_lines.filter(f"size * {100 - percent} >= {percent}")
    num_words = eligible.selectExpr("sum(size)").first()[0] or 0
    buckets = max(partitions, num_words // _WORDS_PER_BUCKET)
    bytes_per_pass = max(num_words * _WORD_BYTES, _LEAST_BYTES_AT_ONCE)
    neighbours = line_neighbourhoods(
        eligible, similarity.posts, percent, buckets, with_offers=True
    )
    candidates = promising_members(neighbours, eligible, percent, bytes_per_pass)
    members = eligible.select("id", "text").join(hint_shuffle_join(candidates), "id")
    components = linked_groups(
        members, partial(link_lines, percent), block, partitions, bytes_per_pass
    )
    labelled = join_annotations(
        distinct_lines.select("id", "doc_id", "line"), components, "id"
    )
    labelled = labelled.selectExpr(
        "doc_id", "line", "coalesce(component, id) AS component"
    )
    first_occurrences = aggregate_by(
        labelled, ["component"], first="min((doc_id, line))"
    ).select("first.*")
    duplicates = lines.join(first_occurrences, ["doc_id", "line"], "left_anti")
    return materialise(
        aggregate_by(duplicates, ["doc_id"], removed="collect_set(line)"),
        "repeated-lines",
    )


def _remove_lines(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """Return each row's deduplicated ``text`` and line counts, with its other columns in the ``others`` struct."""
    rows = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        "struct(* EXCEPT (text)) AS others",
    )
    with_lines = join_annotations(rows, repeats).selectExpr(
        "*", f"{_LINES_SQL} AS lines"
    )
    deduplicated_sql = r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed), line -> lines[line]), '\n')"
    return with_lines.selectExpr(
        "others",
        "doc_id",
        f"if(removed IS NULL, text, {deduplicated_sql}) AS text",
        "bigint(if(text <> '', size(lines), 0)) AS n_lines",
        "bigint(coalesce(array_size(removed), 0)) AS n_removed",
    )


def deduplicate_lines(
    documents: DataFrame, similarity: EditSimilarity = EditSimilarity()
) -> DataFrame:
    """Return each row's ``text`` without duplicate lines, its original line count ``n_lines``, and ``n_removed``.

    Text is split on line feeds. Lines without words, such as blank lines, are always kept, and null text stays null.
    Rows with a null id are returned unchanged, and a duplicated row does not make its own lines duplicates.
    Long texts and lines are not truncated. Texts that share an id keep a line number if any of them keeps it.
    """
    return _remove_lines(
        documents.select("doc_id", "text"), repeated_lines(documents, similarity)
    ).drop("others")


def drop_repeated_lines(
    documents: DataFrame, similarity: EditSimilarity = EditSimilarity()
) -> DataFrame:
    """Remove duplicate lines from ``documents``, keeping all columns and dropping rows reduced to whitespace.

    If an ``n_chars`` column is present, it is recomputed for the modified rows.
    """
    deduplicated = _remove_lines(documents, repeated_lines(documents, similarity))
    # A plain filter would be pushed below the split, which would then be re-evaluated for every line.
    filter_sql = r"filter(array(struct(text, n_removed)), row -> row.n_removed = 0 OR row.text RLIKE '\\S')"
    overrides = {
        "text": "text",
        "n_chars": "if(n_removed = 0, others.n_chars, length(text))",
    }
    columns = [
        expr(overrides[name]) if name in overrides else col("others")[name]
        for name in documents.columns
    ]
    return (
        deduplicated.selectExpr("others", f"inline({filter_sql})")
        .select(columns)
        .toDF(*documents.columns)
    )


def select_covering_originals(
    deduplicated: DataFrame, originals: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``text`` of the ``originals`` that contain every line of their ``deduplicated`` row."""
    hashes_sql = f"transform({_LINES_SQL}, line -> xxhash64(line))"
    remaining_lines = select_texts_with_id(deduplicated).selectExpr(
        "doc_id", f"{hashes_sql} AS lines_left"
    )
    joined = select_texts_with_id(originals).join(
        hint_shuffle_join(remaining_lines), "doc_id"
    )
    return materialise(
        joined.filter(f"size(array_except(lines_left, {hashes_sql})) = 0").drop(
            "lines_left"
        ),
        "uncut",
    )
