"""Packing of documents into training sequences using best-fit decreasing.

Based on Ding et al., "Fewer truncations improve language modeling" (ICML 2024). Best fit treats chunks of equal
length as interchangeable, so a histogram of chunk lengths determines the packing of the whole corpus. The plan is
computed once, at a cost that depends only on the sequence length, and tasks look up their chunks in it. The result
has as few sequences as a single pass over all chunks would produce, regardless of how the corpus is partitioned.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from salesfolio.llm.arrays import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from salesfolio.llm.frames import materialise, select_texts
from salesfolio.llm.tokenizing import Vocabulary
from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.sizing import get_shuffle_partitions

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class OpenSequences:
    """Runs of consecutive sequence ids, indexed by remaining capacity in a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def put(self, free_space: int, run: range) -> None:
        if free_space and run:
            self._runs[free_space].append(run)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Remove and return a run with the least free space that still fits ``length``, in logarithmic time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        run = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, run

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


class PackingStep(NamedTuple):
    """Assigns the chunks of ``length`` in a rank range to consecutive sequences, ``per_sequence`` chunks each."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(counts: dict[int, int], capacity: int) -> Iterator[PackingStep]:
    """Yield the best-fit decreasing packing steps for ``counts[length]`` chunks of each length.

    Each length adds at most three runs, and each step at least halves a run's free space, so there are at most about
    ``3 * capacity * log2(capacity)`` steps.
    """
    sequences, n_opened = OpenSequences(capacity), 0
    for length in sorted(counts, reverse=True):
        n_packed = 0
        while n_remaining := counts[length] - n_packed:
            new_run = range(
                n_opened, n_opened + (n_remaining - 1) // (capacity // length) + 1
            )
            free_space, run = sequences.take_tightest(length) or (capacity, new_run)
            n_opened = max(n_opened, run.stop)
            # A sequence that receives a chunk remains the best fit as long as another chunk fits.
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(len(run), n_remaining // per_sequence)
            yield PackingStep(
                length,
                n_packed,
                n_packed + n_filled * per_sequence,
                run.start,
                per_sequence,
                capacity - free_space,
            )
            sequences.put(free_space - per_sequence * length, run[:n_filled])
            sequences.put(free_space, run[n_filled:])
            n_packed += n_filled * per_sequence


def _chunk_batches(vocabulary: Vocabulary, capacity: int, batches: Batches) -> Batches:
    for doc_ids, token_ids, doc_offsets in vocabulary.encode(batches):
        sizes = np.diff(doc_offsets)
        chunk_offsets = sizes_to_offsets((sizes - 1) // capacity + 1)
        row = offsets_to_row_indices(chunk_offsets)
        chunk_index = np.arange(len(row)) - chunk_offsets[row]
        length = np.where(chunk_index == 0, (sizes[row] - 1) % capacity + 1, capacity)
        token_offsets = sizes_to_offsets(length)
        content = to_binary_array(token_ids.astype("<u4"), token_offsets)
        columns = [
            doc_ids.take(row),
            chunk_index.astype(np.int32),
            token_offsets[:-1] - doc_offsets[row],
            length,
            content,
        ]
        yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def chunk_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = 1024
) -> DataFrame:
    """Tokenize each row into numbered chunks with ``start``, ``length`` and ``ids`` (32-bit little-endian).

    Only documents longer than ``capacity`` are split; the first chunk may be shorter and the rest are full. An empty
    text yields one chunk containing only the EOS token. Rows with a null or duplicate ``doc_id`` are chunked normally,
    and long texts are encoded in full before they are split.
    """
    if capacity < 1:
        raise ValueError(f"a sequence needs room for at least 1 token, not {capacity}")
    return select_texts(documents).mapInArrow(
        partial(_chunk_batches, vocabulary, capacity), _CHUNK_SCHEMA
    )


def pack_chunks(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``chunks`` (``doc_id``, ``piece``, ``length`` and any payload).

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length are interchangeable, and are ranked
    in as many hash buckets as there are shuffle partitions, so no single task has to rank all full-length chunks.
    """
    bucket_expr = (
        f"pmod(xxhash64(doc_id, piece), {get_shuffle_partitions(chunks)}) AS lane"
    )
    bucketed = materialise(
        chunks.selectExpr("length", bucket_expr, "struct(*) AS content"), "pieces"
    )
    counts = dict(bucketed.groupBy("length").count().collect())
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    steps = np.array(list(plan_best_fit(counts, capacity)), np.int64).reshape(
        -1, len(PackingStep._fields)
    )
    plan = chunks.sparkSession.createDataFrame(
        pa.table(list(steps.T), names=PackingStep._fields)
    )

    bucket_offsets = aggregate_by(
        bucketed, ["length", "lane"], size="count(*)"
    ).selectExpr(
        "length",
        "lane",
        "sum(size) OVER (PARTITION BY length ORDER BY lane) - size AS earlier",
    )
    rank_in_bucket = "row_number() OVER (PARTITION BY length, lane ORDER BY content.doc_id, content.piece)"
    ranked = bucketed.join(bucket_offsets, ["length", "lane"]).selectExpr(
        "length", "content", f"earlier + {rank_in_bucket} - 1 AS rank"
    )
    assigned = ranked.join(broadcast(plan), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.select(
        *(
            col("content")[name].alias(name)
            for name in chunks.drop("sequence_id", "offset").columns
        ),
        expr("first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id"),
        expr("first_offset + (rank - first_rank) % per_sequence * length AS offset"),
    )


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = 1024
) -> DataFrame:
    """Split ``documents`` into chunks of token ids and assign each chunk a sequence and an offset."""
    return pack_chunks(chunk_documents(documents, vocabulary, capacity), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, and its chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    sequences = aggregate_by(
        packed,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    ids_expr = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    return sequences.selectExpr(
        "sequence_id",
        f"{ids_expr} AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
