"""Exact substring deduplication: remove every byte of a long substring that also occurs earlier in the corpus.

The suffix index resolves most duplicates on its own. Its entries tie only at match boundaries, so only those
passages are read from the texts and compared window by window.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from salesfolio.llm.arrays import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    split_rows,
    run_starts,
    slice_batches,
    get_utf8_buffers,
)
from salesfolio.llm.frames import (
    select_texts_with_id,
    materialise,
    select_texts,
    join_annotations,
)
from salesfolio.llm.suffix_index import SuffixIndex
from salesfolio.operators.grouping import union_by_name, aggregate_by
from salesfolio.operators.joins import broadcast_if_small
from salesfolio.sources.scratch import frees_intermediates

TIES_PER_TASK = 100_000

_PASSAGE_SCHEMA = (
    "doc_id long, head long, start int, lead int, windows int, passage binary"
)
_SPAN_REMOVAL_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"


def _fetch_passages(length: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        data, offsets = get_utf8_buffers(batch["text"])
        ties = pa.RecordBatch.from_struct_array(batch["ties"].flatten())
        row_indices = offsets_to_row_indices(batch["ties"].offsets.to_numpy())
        starts = offsets[row_indices] + ties["start"].to_numpy()
        ends = starts + ties["windows"].to_numpy() + length - 1
        passages = pa.array(
            [data[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary()
        )
        passage_batch = ties.add_column(
            0, "doc_id", batch["doc_id"].take(row_indices)
        ).append_column("passage", passages)
        yield passage_batch.filter(ends <= offsets[row_indices + 1])


def _rebatch_by_head(batches: Batches) -> Batches:
    """Rebatch sorted rows so that entries with the same ``head`` are never split across batches."""
    pending = []
    for batch in filter(len, batches):
        last_head_start = pc.index(batch["head"], batch["head"][-1]).as_py()
        if last_head_start or pending and pending[-1]["head"][0] != batch["head"][0]:
            yield pa.concat_batches([*pending, batch[:last_head_start]])
            pending = []
        pending.append(batch[last_head_start:])
    if pending:
        yield pa.concat_batches(pending)


def _compare_windows(length: int, batches: Batches) -> Batches:
    """Yield duplicate spans. Equal windows start the same distance before their minimizers, so each distance is compared separately."""
    for ties in _rebatch_by_head(batches):
        data, offsets = get_utf8_buffers(ties["passage"])
        doc_ids, starts, leads, window_counts = (
            ties[name].to_numpy() for name in ("doc_id", "start", "lead", "windows")
        )
        minimizers = starts + leads
        is_duplicate = np.zeros((len(ties), window_counts.max() + 2), np.int8)
        for distance in range(leads.max() + 1):
            candidates = np.flatnonzero(
                (distance <= leads) & (leads - distance < window_counts)
            )
            windows = sliding_window_view(data, length)[
                offsets[candidates] + leads[candidates] - distance
            ]
            windows = to_binary_array(
                windows.ravel(), np.arange(len(candidates) + 1) * length
            )
            codes = windows.dictionary_encode().indices.to_numpy()
            first_occurrences = candidates[run_starts(np.maximum.accumulate(codes))][
                codes
            ]
            occurs_earlier = (doc_ids[first_occurrences] != doc_ids[candidates]) | (
                minimizers[first_occurrences] != minimizers[candidates]
            )
            is_duplicate[candidates, leads[candidates] - distance + 1] = occurs_earlier
        row_indices, shifts = np.nonzero(np.diff(is_duplicate))
        boundaries = (starts[row_indices] + shifts).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[row_indices[::2]],
                "start": boundaries[::2],
                "end": boundaries[1::2] + length - 1,
            }
        )


def _compare_skewed_windows(passages_df: DataFrame, length: int) -> DataFrame:
    """Find duplicate spans for heads with too many ties for one task, using one row per window and partial aggregation."""
    exploded_df = passages_df.selectExpr(
        "*", "explode(sequence(0, windows - 1)) AS shift"
    )
    windows_df = exploded_df.selectExpr(
        "doc_id",
        "start + shift AS start",
        f"substr(passage, shift + 1, {length}) AS bytes",
    )
    first_occurrences_df = aggregate_by(
        windows_df, ["bytes"], first="min((doc_id, start))"
    ).select("first.*")
    duplicates_df = windows_df.join(
        first_occurrences_df, ["doc_id", "start"], "left_anti"
    )
    return duplicates_df.selectExpr("doc_id", "start", f"start + {length} AS end")


@frees_intermediates
def repeated_spans(
    matches: DataFrame,
    corpus: DataFrame,
    length: int,
    ties_per_task: int = TIES_PER_TASK,
) -> DataFrame:
    """Resolve suffix index ``matches`` to duplicate byte ``spans`` per ``doc_id``. Spans may overlap."""
    tied_df = matches.filter("tied").selectExpr(
        "* EXCEPT (head)", "xxhash64(head) AS head"
    )
    doc_ties_df = aggregate_by(
        tied_df, ["doc_id"], ties="collect_set((head, start, lead, windows))"
    )
    texts_df = select_texts_with_id(corpus).join(doc_ties_df, "doc_id")
    passages_df = materialise(
        texts_df.mapInArrow(partial(_fetch_passages, length), _PASSAGE_SCHEMA),
        "passages",
    )
    skewed_heads_df = aggregate_by(passages_df, ["head"], ties="count(*)").filter(
        f"ties > {ties_per_task:d}"
    )
    skewed_heads_df = broadcast_if_small(materialise(skewed_heads_df, "crowded-heads"))

    partitioned_df = passages_df.join(skewed_heads_df, "head", "left_anti").repartition(
        "head"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "head", "doc_id", partitioned_df["start"] + partitioned_df["lead"]
    )
    span_dfs = [
        matches.filter("repeat").selectExpr(
            "doc_id", "start", f"start + windows + {length - 1} AS end"
        ),
        sorted_df.mapInArrow(
            partial(_compare_windows, length), "doc_id long, start int, end int"
        ),
        _compare_skewed_windows(
            passages_df.join(skewed_heads_df, "head", "left_semi"), length
        ),
    ]
    return materialise(
        aggregate_by(
            union_by_name(span_dfs), ["doc_id"], spans="collect_list((start, end))"
        ),
        "spans",
    )


def _remove_spans_from_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        data, offsets = get_utf8_buffers(batch["text"])
        spans, row_indices = batch["spans"].flatten(), offsets_to_row_indices(
            batch["spans"].offsets.to_numpy()
        )
        boundaries = (
            offsets[row_indices] + spans.field(name).to_numpy()
            for name in ("start", "end")
        )
        starts, ends = (
            np.sort(np.minimum(positions, offsets[row_indices + 1]))
            for positions in boundaries
        )
        is_new_span = run_starts(row_indices)
        is_new_span[1:] |= starts[1:] > ends[:-1]
        starts, ends, row_indices = (
            starts[is_new_span],
            ends[np.roll(is_new_span, -1)],
            row_indices[is_new_span],
        )
        segments = split_rows(
            data,
            np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [len(data)])),
        )
        span_offsets = row_indices.searchsorted(np.arange(len(offsets)))
        merged_spans = pa.StructArray.from_arrays(
            [starts - offsets[row_indices], ends - offsets[row_indices]],
            ["start", "end"],
        )
        retained_bytes = to_binary_array(
            np.concatenate(segments[::2]),
            offsets - sizes_to_offsets(ends - starts)[span_offsets],
        )
        columns = [
            batch["doc_id"],
            np.diff(offsets),
            retained_bytes,
            to_list_array(merged_spans, span_offsets),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "kept", "removed"])


def remove_spans(documents: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Remove spans from each row, returning its original ``n_bytes``, the bytes ``kept`` and the merged spans ``removed``."""
    return join_annotations(select_texts(documents), spans_df).mapInArrow(
        _remove_spans_from_batches, _SPAN_REMOVAL_SCHEMA
    )


def _id_range_predicates(documents: DataFrame, num_batches: int) -> list[str]:
    """Return SQL predicates that split the documents into about ``num_batches`` equal batches by ascending id."""
    quantiles = ", ".join(f"{i / num_batches}D" for i in range(num_batches))
    start_ids = (
        select_texts_with_id(documents)
        .selectExpr(f"approx_percentile(doc_id, array({quantiles}))")
        .first()[0]
        or []
    )
    lower_bounds = [
        "true",
        *(f"doc_id >= {start_id}" for start_id in sorted(set(start_ids))[1:]),
        "false",
    ]
    return [
        f"{bound} AND NOT {next_bound}" for bound, next_bound in pairwise(lower_bounds)
    ]


@frees_intermediates
def remove_repeats(
    documents: DataFrame,
    index: SuffixIndex,
    batches: int = 4,
    indexed: DataFrame | None = None,
) -> DataFrame:
    """Add ``documents`` to ``index`` in ``batches`` and remove duplicate substrings. See ``remove_spans`` for the output.

    A byte is removed if it lies in a substring of ``index.length`` bytes that also starts earlier, in the same document
    or one with a smaller id. Removal may split a UTF-8 character, so ``kept`` is binary. If the index is not empty,
    ``indexed`` must hold its documents as they were added. Rows with a null id are left intact, and a duplicate row
    does not match its own copy. Very long texts are indexed in full, and different texts with the same id have
    the same byte spans removed.
    """
    if index.levels and indexed is None:
        raise ValueError("an index that holds documents needs their texts as `indexed`")
    texts_df = select_texts(documents)
    matches_df = union_by_name(
        [
            index.add(texts_df.filter(predicate))
            for predicate in _id_range_predicates(texts_df, batches)
        ]
    )
    corpus_df = texts_df if indexed is None else texts_df.union(select_texts(indexed))
    return remove_spans(texts_df, repeated_spans(matches_df, corpus_df, index.length))
