"""Ranked lexical search using pipelined term partitioning, based on Moffat, Webber, Zobel and Baeza-Yates (2007).

Each term is assigned to one pipeline stage (``owner``). Queries are processed in batches (``bundle``) with sparse
accumulators that hold the partial scores of the documents matched so far. Each stage cogroups a query batch with that
stage's posting lists for its terms and adds their integer score contributions. The rarest terms are processed first,
which keeps the accumulators sparse during shuffles; the last stage scores the most common terms and selects the top hits.

A common term's posting list would overload a task, so the corpus is split into shards of bounded size and each query
batch is replicated to every shard. Accumulators and postings of query terms are never pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData

from salesfolio.llm.arrays import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    hash_words,
    offsets_to_row_indices,
    run_starts,
    slice_batches,
    unpack_binary,
)
from salesfolio.llm.frames import select_texts_with_id, materialise, hint_shuffle_join
from salesfolio.operators.grouping import aggregate_by
from salesfolio.sources.scratch import frees_intermediates

# All non-alphanumeric ASCII characters.
SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# Size of the bitmap filter (2 MiB) that keeps non-query terms out of the posting lists.
_TERM_FILTER_BITS = 1 << 24
# Document frequency ratio between the terms of one stage and those of the previous stage.
_OWNER_STEP = 16
_DOCUMENTS_PER_LANE = 4_000_000

_POSTINGS_SCHEMA = "shard long, term long, n long, slots binary, counts binary, doc_ids binary, lengths binary, total long"
_QUERY_BATCH_SCHEMA = "shard long, bundle long, doc_ids binary, lengths binary, cells binary, scores binary"
_TOP_HITS_SCHEMA = "bundle long, place long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in integer arithmetic, so that scores do not depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    @staticmethod
    def weight(documents: int) -> str:
        """Return the SQL expression for the IDF weight of a term that occurs in ``df`` of the ``documents``."""
        return f"floor(1000 * ln({2 * documents + 2}D / double(2 * df + 1)))"

    def damping(
        self, doc_lengths: np.ndarray, documents: int, total_terms: int
    ) -> np.ndarray:
        """Return, for each document length, the term frequency (in thousandths) at which a term scores half its weight."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * documents) // total_terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)

    @staticmethod
    def saturation(term_freqs: np.ndarray, damping: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + damping)


@dataclass(frozen=True)
class PipelineConfig:
    """Partitioning settings for the search pipeline. They do not affect the results.

    A task holds about ``bundle_queries * shard_documents`` scores of eight bytes each.
    """

    stages: int = 3
    bundle_queries: int = 128
    shard_documents: int = 16_384
    shard_occurrences: int = 2_000_000

    def __post_init__(self):
        if min(self.stages, self.shard_occurrences) < 1:
            raise ValueError("a pipeline needs a stage, and a shard an occurrence")
        if not (
            0 < self.bundle_queries <= 1 << 14 and 0 < self.shard_documents <= 1 << 16
        ):
            raise ValueError(
                "a bundle has 1 to 16,384 queries, and a shard 1 to 65,536 documents"
            )


class _TokenizedDocuments(NamedTuple):
    """Filtered term ``occurrences``, with each document's term count before (``lengths``) and after (``sieved``) filtering."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    sieved: np.ndarray
    occurrences: np.ndarray


def _extract_query_terms(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        terms, offsets = hash_words(batch["text"], SEPARATORS)
        yield batch.drop_columns(["text"]).take(
            offsets_to_row_indices(offsets)
        ).append_column("term", pa.array(terms.view(np.int64)))


def _batch_queries(queries: DataFrame, batch_size: int) -> tuple[DataFrame, int]:
    """Return the deduplicated ``queries`` with each item's batch (``bundle``) and index (``place``), and the batch count."""
    queries_df = queries.selectExpr("item_id", "coalesce(string(text), '') AS text")
    num_batches = max(-(-queries_df.count() // batch_size), 1)
    batched_df = queries_df.distinct().selectExpr(
        "*", f"pmod(xxhash64(item_id), {num_batches}) AS bundle"
    )
    query_index_expr = (
        "bigint(dense_rank() OVER (PARTITION BY bundle ORDER BY item_id) - 1) AS place"
    )
    return (
        materialise(batched_df.selectExpr("*", query_index_expr), "queries"),
        num_batches,
    )


def _build_term_filter(terms_df: DataFrame) -> np.ndarray:
    bits_df = terms_df.selectExpr(f"term & {_TERM_FILTER_BITS - 1} AS bit").selectExpr(
        "bit DIV 64 AS word", "int(bit % 64) AS bit"
    )
    bitmap_words = aggregate_by(
        bits_df, ["word"], bits="bit_or(shiftleft(1L, bit))"
    ).toArrow()
    bitmap = np.zeros(_TERM_FILTER_BITS // 64, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap


def _tokenize(sieve: np.ndarray, batch: pa.RecordBatch) -> _TokenizedDocuments:
    terms, offsets = hash_words(batch["text"], SEPARATORS)
    terms = terms.view(np.int64)
    match_indices = np.flatnonzero(
        sieve[(terms & _TERM_FILTER_BITS - 1) >> 6] >> (terms & 63) & 1
    )
    lengths = np.diff(offsets)
    match_counts = np.diff(match_indices.searchsorted(offsets))
    return _TokenizedDocuments(
        *(
            column[lengths > 0]
            for column in (batch["doc_id"].to_numpy(), lengths, match_counts)
        ),
        terms[match_indices],
    )


def _shards(
    sieve: np.ndarray, pipeline: PipelineConfig, batches: Batches
) -> Iterator[_TokenizedDocuments]:
    buffer, num_docs, num_occurrences = [], 0, 0
    for batch in slice_batches(batches):
        for offset in range(0, batch.num_rows, pipeline.shard_documents):
            chunk = _tokenize(sieve, batch.slice(offset, pipeline.shard_documents))
            if (
                num_docs + len(chunk.doc_ids) > pipeline.shard_documents
                or num_occurrences >= pipeline.shard_occurrences
            ):
                yield _TokenizedDocuments(*map(np.concatenate, zip(*buffer)))
                buffer, num_docs, num_occurrences = [], 0, 0
            buffer.append(chunk)
            num_docs = num_docs + len(chunk.doc_ids)
            num_occurrences = num_occurrences + len(chunk.occurrences)
    if num_docs:
        yield _TokenizedDocuments(*map(np.concatenate, zip(*buffer)))


def _build_inverted_index(
    sieve: Broadcast, pipeline: PipelineConfig, batches: Batches
) -> Batches:
    """For each shard, yield one posting list row per ``term`` and one document metadata row with a null term."""
    for shard_id, shard in enumerate(
        _shards(sieve.value, pipeline, batches), TaskContext.get().partitionId() << 32
    ):
        encoded = pa.array(shard.occurrences).dictionary_encode()
        term_doc_pairs = np.sort(
            encoded.indices.to_numpy().astype(np.int64) << 16
            | offsets_to_row_indices(sizes_to_offsets(shard.sieved))
        )
        pair_starts = np.flatnonzero(run_starts(term_doc_pairs))
        list_offsets = (term_doc_pairs[pair_starts] >> 16).searchsorted(
            np.arange(len(encoded.dictionary) + 1)
        )
        postings = {
            "shard": np.full(len(encoded.dictionary), shard_id),
            "term": encoded.dictionary,
            "n": np.diff(list_offsets),
            "slots": to_binary_array(
                term_doc_pairs[pair_starts].astype(np.uint16), list_offsets
            ),
            "counts": to_binary_array(
                np.diff(pair_starts, append=len(term_doc_pairs)).astype(np.uint32),
                list_offsets,
            ),
        }
        doc_metadata = {
            "shard": [shard_id],
            "n": [len(shard.doc_ids)],
            "doc_ids": [shard.doc_ids.tobytes()],
            "lengths": [shard.lengths.astype(np.uint32).tobytes()],
            "total": [int(shard.lengths.sum())],
        }
        yield from pa.concat_tables(
            map(pa.table, (postings, doc_metadata)), promote_options="default"
        ).to_batches()


def _route_postings(
    lists: DataFrame, terms_df: DataFrame, documents: int, num_stages: int
) -> DataFrame:
    """Replicate each posting list to the query batches that use its term, adding ``owner``, ``places`` and ``factors``.

    The join key is salted by shard (``lane``), so that even the most common term is spread across tasks.
    """
    term_stats_df = aggregate_by(lists, ["term"], df="sum(n)").selectExpr(
        "term",
        f"{Bm25.weight(documents)} AS weight",
        f"greatest({num_stages - 1} - floor(log({_OWNER_STEP}, {documents} / df)), 0) AS owner",
    )
    weighted_df = terms_df.join(hint_shuffle_join(term_stats_df), "term")
    routes_df = aggregate_by(
        weighted_df,
        ["term", "owner", "bundle"],
        uses="collect_list((place, repeats * weight AS factor))",
    )
    routes_df = routes_df.selectExpr(
        "* EXCEPT (uses)", "uses.place AS places", "uses.factor AS factors"
    )
    num_salts = documents // _DOCUMENTS_PER_LANE + 1
    salted_postings_df = lists.selectExpr(
        "shard", "term", "slots", "counts", f"pmod(hash(shard), {num_salts}) AS lane"
    )
    salted_routes_df = materialise(routes_df, "routes").selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS lane"
    )
    return salted_postings_df.join(
        hint_shuffle_join(salted_routes_df), ["term", "lane"]
    ).drop("term", "lane")


def _group_by_batch_and_shard(df: DataFrame) -> GroupedData:
    """Group by query batch and shard, re-aliasing columns because Spark cannot disambiguate cogroup sides with shared lineage."""
    return df.toDF(*df.columns).groupBy("bundle", "shard")


@dataclass(frozen=True)
class _ScoringStage:
    """Scores one query batch against one shard. ``documents`` and ``terms`` are corpus-wide counts."""

    scoring: Bm25
    documents: int
    terms: int
    length: int

    def _accumulate(self, query_batch: pa.Table, lists: pa.Table) -> np.ndarray:
        """Return the batch's query-by-document score matrix with the contributions of the posting ``lists`` added."""
        damping = self.scoring.damping(
            unpack_binary(query_batch["lengths"], np.uint32), self.documents, self.terms
        )
        flat_indices, lists = (
            unpack_binary(query_batch["cells"], np.uint32),
            lists.to_pylist(),
        )
        max_query_index = max(
            [
                int(flat_indices.max(initial=0)) // len(damping),
                *(max(postings["places"]) for postings in lists),
            ]
        )
        scores = np.zeros((max_query_index + 1, len(damping)), np.int64)
        scores.ravel()[flat_indices] = unpack_binary(query_batch["scores"], np.int64)
        for postings in lists:
            doc_indices = np.frombuffer(postings["slots"], np.uint16).astype(np.intp)
            tf_scores = self.scoring.saturation(
                np.frombuffer(postings["counts"], np.uint32).astype(np.int64),
                damping[doc_indices],
            )
            for query_index, weight in zip(postings["places"], postings["factors"]):
                scores[query_index][doc_indices] += weight * tf_scores
        return scores

    def pass_on(self, query_batch: pa.Table, lists: pa.Table) -> pa.Table:
        scores = self._accumulate(query_batch, lists).ravel()
        flat_indices = np.flatnonzero(scores)
        sparse_scores = {
            "cells": [flat_indices.astype(np.uint32).tobytes()],
            "scores": [scores[flat_indices].tobytes()],
        }
        return pa.table(
            {
                name: sparse_scores.get(name, query_batch[name])
                for name in query_batch.column_names
            }
        )

    def select(self, query_batch: pa.Table, lists: pa.Table) -> pa.Table:
        scores = self._accumulate(query_batch, lists)
        doc_ids = unpack_binary(query_batch["doc_ids"], np.int64)
        kth = max(len(doc_ids) - self.length, 0)
        query_indices, doc_indices = np.nonzero(
            scores >= np.maximum(np.partition(scores, kth)[:, [kth]], 1)
        )
        doc_indices = doc_indices[
            np.lexsort(
                (
                    doc_ids[doc_indices],
                    -scores[query_indices, doc_indices],
                    query_indices,
                )
            )
        ]
        is_top_k = (
            np.arange(len(query_indices)) - query_indices.searchsorted(query_indices)
            < self.length
        )
        query_indices = query_indices[is_top_k]
        doc_indices = doc_indices[is_top_k]
        batch_ids = np.full(len(query_indices), query_batch["bundle"][0].as_py())
        return pa.table(
            {
                "bundle": batch_ids,
                "place": query_indices,
                "doc_id": doc_ids[doc_indices],
                "score": scores[query_indices, doc_indices],
            }
        )


@frees_intermediates
def search(
    documents: DataFrame,
    queries: DataFrame,
    length: int = 10,
    scoring: Bm25 = Bm25(),
    pipeline: PipelineConfig = PipelineConfig(),
) -> DataFrame:
    """Return the top ``length`` documents with a positive ``score`` for each query ``item_id``, with a 1-based ``rank``.

    Texts are never truncated. Terms are runs of letters, digits and non-ASCII characters, with A to Z lowercased, and
    are compared by 64-bit hash. Ties are broken by ascending ``doc_id``. Every row of ``documents`` with an id and at
    least one term is a document, so a duplicate row is counted and ranked twice. Rows of ``queries`` are deduplicated,
    different texts with the same ``item_id`` (including null) form one query, and a query with no matches returns no rows.
    """
    if length < 1:
        raise ValueError(f"a ranking needs a length of at least 1, not {length}")
    batched_df, num_batches = _batch_queries(queries, pipeline.bundle_queries)
    terms_df = batched_df.select("bundle", "place", "text").mapInArrow(
        _extract_query_terms, "bundle long, place long, term long"
    )
    terms_df = materialise(
        aggregate_by(terms_df, ["bundle", "place", "term"], repeats="count(*)"),
        "query-terms",
    )
    term_filter = documents.sparkSession.sparkContext.broadcast(
        _build_term_filter(terms_df)
    )
    index_df = materialise(
        select_texts_with_id(documents).mapInArrow(
            partial(_build_inverted_index, term_filter, pipeline), _POSTINGS_SCHEMA
        ),
        "lists",
    )
    term_filter.destroy()

    shards_df = index_df.filter("term IS NULL")
    scorer = _ScoringStage(
        scoring,
        *shards_df.selectExpr("coalesce(sum(n), 0)", "sum(total)").first(),
        length,
    )
    postings_df = _route_postings(
        index_df.filter("term IS NOT NULL"), terms_df, scorer.documents, pipeline.stages
    )
    batch_ids_expr = f"explode(sequence(0L, {num_batches - 1}L)) AS bundle"
    scores_df = shards_df.selectExpr(
        "shard", batch_ids_expr, "doc_ids", "lengths", "X'' AS cells", "X'' AS scores"
    )
    for stage_id in range(pipeline.stages):
        cogrouped = _group_by_batch_and_shard(scores_df).cogroup(
            _group_by_batch_and_shard(postings_df.filter(f"owner = {stage_id}"))
        )
        if stage_id < pipeline.stages - 1:
            scores_df = cogrouped.applyInArrow(
                lambda query_batch, postings: scorer.pass_on(query_batch, postings),
                _QUERY_BATCH_SCHEMA,
            )
        else:
            scores_df = cogrouped.applyInArrow(
                lambda query_batch, postings: scorer.select(query_batch, postings),
                _TOP_HITS_SCHEMA,
            )

    rank_expr = "row_number() OVER (PARTITION BY bundle, place ORDER BY score DESC, doc_id) AS rank"
    top_hits_df = scores_df.selectExpr("*", rank_expr).filter(f"rank <= {length:d}")
    item_ids_df = batched_df.select("bundle", "place", "item_id").distinct()
    ranked_df = top_hits_df.join(
        hint_shuffle_join(item_ids_df), ["bundle", "place"]
    ).select("item_id", "rank", "doc_id", "score")
    return materialise(ranked_df, "ranking")
