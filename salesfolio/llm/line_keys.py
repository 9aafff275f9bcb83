"""Blocking keys for near-duplicate lines, and the join that generates candidates from them.

A line's SimHash consists of 32-bit blocks. By the pigeonhole principle, two fingerprints share a block if their
Hamming distance is less than the number of blocks. The projection is sparse: each word bigram is assigned to only one
block, so an edit changes few blocks even when the line is too short for a standard SimHash to be stable.

No number of blocks guarantees a shared key for every similar pair. Segments do, by the same principle: a line that
allows k edits selects k + 1 non-overlapping word n-grams as probe keys, and any shorter similar line contains at least
one of them. Probe keys are flagged by the ``offered`` field and the ``offers`` column.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesfolio.llm.arrays import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    combine_hashes,
    offsets_to_row_indices,
    run_starts,
    mix64,
    slice_batches,
    sorted_distinct,
    unpack_binary,
    get_utf8_buffers,
)
from salesfolio.llm.frames import (
    materialise_in_passes,
    salted_shuffle_join,
    materialise,
)
from salesfolio.llm.line_links import unpack_word_hashes
from salesfolio.operators.grouping import aggregate_by
from salesfolio.sources.scratch import frees_intermediates

# With fewer features per block, all lines that share one common bigram would collide on that block.
_MIN_VOTERS = 3
_MAX_BLOCKS = 64
_LANE_MASK = np.uint64(0x0001_0001_0001_0001)
_MAX_SEGMENT_WIDTH = 4

# Posting tag layout: a probe-key flag, a hot-key flag, and the line's size class in the low bits.
_OFFERED, _CROWDED, _SIZE_CLASS = 0x80, 0x40, 0x3F
_SIZE_CLASS_RATIO = 1.1
_HOT_KEY_THRESHOLD = 64
_BYTES_PER_BATCH = 3 << 20


class Postings(NamedTuple):
    """Keys and their line indices. A pair needs comparing only on a probe key (``offered``) of the longer line."""

    keys: np.ndarray
    lines: np.ndarray
    offered: np.ndarray


def num_blocks_for_recall(percent: int, recall: float) -> int:
    """Estimate the blocks needed to reach ``recall``, assuming similarity is uniform between the threshold and 1."""
    bigram_overlap = np.linspace(percent / 100, 1, 100) ** 2
    miss_prob = 1 - (bigram_overlap / (2 - bigram_overlap)) ** _MIN_VOTERS
    return next(
        (
            blocks
            for blocks in range(1, _MAX_BLOCKS)
            if np.mean(miss_prob**blocks) <= 1 - recall
        ),
        _MAX_BLOCKS,
    )


def simhash(features: np.ndarray, bounds: np.ndarray, blocks: int) -> np.ndarray:
    """Compute each line's SimHash blocks as the bitwise majority of each block's feature hashes.

    Features are assigned to blocks by their high bits. A block with too few features also uses the line's next
    features, wrapping around. Four bit positions are counted at once, in the 16-bit lanes of a uint64.
    """
    block_ids = (offsets_to_row_indices(bounds) * blocks).view(np.uint64) + (
        (features >> 32) * np.uint64(blocks) >> 32
    )
    block_features = sorted_distinct(block_ids << 32 | features >> 32)
    block_bounds = sizes_to_offsets(
        np.bincount(
            (block_features >> 32).view(np.int64), minlength=(len(bounds) - 1) * blocks
        )
    )
    line_start = np.repeat(block_bounds[:-1:blocks], blocks)
    line_end = np.repeat(block_bounds[blocks::blocks], blocks)
    feature_counts = np.maximum(
        np.diff(block_bounds), np.minimum(line_end - line_start, _MIN_VOTERS)
    )
    end = np.minimum(block_bounds[:-1] + feature_counts, line_end)
    wrapped_end = line_start + block_bounds[:-1] + feature_counts - end
    majority_bias = (0x7FFF - np.minimum(feature_counts // 2, 0x7FFF)).view(
        np.uint64
    ) * _LANE_MASK
    hashes = mix64(block_features << 32)
    bits = np.zeros(len(feature_counts), np.uint64)
    prefix_sum = np.zeros(len(block_features) + 1, np.uint64)
    for bit in range(8):
        np.cumsum(hashes >> bit & _LANE_MASK, out=prefix_sum[1:])
        bit_counts = (
            prefix_sum[end]
            - prefix_sum[block_bounds[:-1]]
            + prefix_sum[wrapped_end]
            - prefix_sum[line_start]
        )
        bits |= ((bit_counts + majority_bias) >> 15 & _LANE_MASK) << bit
    return (bits | bits >> 24).astype(np.uint32).reshape(-1, blocks)


def block_keys(words: np.ndarray, bounds: np.ndarray, blocks: int) -> Postings:
    """Return one posting per block of each line's SimHash over word bigrams."""
    prev_words = np.roll(words, 1).astype(np.uint64)
    prev_words[bounds[:-1]] = 0
    keys = combine_hashes(
        np.arange(blocks, dtype=np.uint64),
        simhash(mix64(prev_words << 32 | words), bounds, blocks),
    ).ravel()
    return Postings(
        keys, np.arange(len(bounds) - 1).repeat(blocks), np.ones(len(keys), bool)
    )


def segment_keys(words: np.ndarray, bounds: np.ndarray, percent: int) -> Postings:
    """Return one posting per segment, marking each line's rarest non-overlapping segments as probe keys.

    Rarity is only estimated, as any choice of probe keys finds all pairs. Segments that are frequent in this batch,
    such as boilerplate, are chosen last, since probing with one would match every line that contains it.

    Lines are padded with start and end tokens that count as words. A line that still has too few segments gets extra
    end tokens, as do all shorter lines.
    """
    width = min(max(99 // max(100 - percent, 1), 1), _MAX_SEGMENT_WIDTH)
    sizes = np.diff(bounds)
    short_sizes = np.arange(101 * width)
    min_padding = (short_sizes * (100 - percent) // 100 + 1) * width - short_sizes - 1
    end_padding = np.maximum.accumulate(np.maximum(min_padding, 1)[::-1])[::-1].take(
        sizes, mode="clip"
    )
    padded_bounds = sizes_to_offsets(1 + sizes + end_padding)
    line_idx = offsets_to_row_indices(padded_bounds)
    total_size = padded_bounds[-1]
    padded = np.zeros(total_size + width, np.uint64)
    padded[
        np.arange(len(words)) + np.repeat(padded_bounds[:-1] - bounds[:-1] + 1, sizes)
    ] = words
    keys = padded[:total_size]
    within_line = np.ones(total_size, bool)
    for step in range(1, width):
        keys = (
            keys * (mix64(np.full(1, step, np.uint64)) | 1)
            + padded[step : total_size + step]
        )
        within_line[padded_bounds[1:] - step] = False

    segment_bounds = sizes_to_offsets((1 + sizes + end_padding) // width)
    segment_line = offsets_to_row_indices(segment_bounds)
    positions = np.arange(segment_bounds[-1]) - segment_bounds[segment_line]
    starts = padded_bounds[segment_line] + positions * width
    word_log_freq = np.log2(np.bincount(words & 0xFFFF, minlength=1 << 16) + 1).astype(
        np.int64
    )
    word_log_freq[0] = word_log_freq.max()
    word_freq_score = sum(
        word_log_freq[padded[starts + step] & 0xFFFF] for step in range(width)
    )
    keys = mix64(keys)
    slots = (keys >> 62 - int(total_size).bit_length()).view(np.int64)
    segment_log_freq = np.log2(np.bincount(slots)[slots[starts]]).astype(np.int64)
    rarest_first = starts[
        np.argsort(
            segment_line << 16 | segment_log_freq << 8 | word_freq_score, kind="stable"
        )
    ]
    is_probe = np.zeros(total_size, bool)
    is_probe[
        rarest_first[positions <= (sizes * (100 - percent) // 100)[segment_line]]
    ] = True
    return Postings(keys[within_line], line_idx[within_line], is_probe[within_line])


def _rebatch(batches: Batches) -> Batches:
    """Regroup rows into batches of a few megabytes, large enough to estimate segment frequencies."""
    buffered, num_bytes = [], 0
    for batch in slice_batches(batches):
        buffered.append(batch)
        num_bytes += batch.nbytes
        if num_bytes >= _BYTES_PER_BATCH:
            yield pa.concat_batches(buffered)
            buffered, num_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _tag_postings(post: Callable, batches: Batches) -> Iterator[tuple]:
    """Yield (id prefix, keys, low 16 id bits, tags) for bounded chunks of lines that share an id prefix."""
    for batch in _rebatch(batches):
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(batch["id"].to_numpy() >> 16)), batch.num_rows]
        ):
            ids, (words, bounds) = batch["id"][
                start:end
            ].to_numpy(), unpack_word_hashes(batch["text"][start:end])
            size_classes = np.minimum(
                np.log(np.diff(bounds)) / log(_SIZE_CLASS_RATIO), _SIZE_CLASS
            ).astype(np.uint8)
            keys, lines, is_probe = map(np.concatenate, zip(*post(words, bounds)))
            yield ids[0] >> 16, keys, ids.astype(np.uint16)[lines], size_classes[
                lines
            ] | is_probe.view(np.uint8) * _OFFERED


def _argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort 32-bit keys. Sorting packed key-index pairs is several times faster than argsort."""
    return (
        np.sort(keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64))
        & 0xFFFF_FFFF
    ).view(np.int64)


def _pack_postings(
    buckets: np.ndarray, bounds: np.ndarray, base: int, *postings: np.ndarray
) -> pa.RecordBatch:
    columns = [
        buckets,
        np.full(len(buckets), base),
        *(to_binary_array(values, bounds) for values in postings),
    ]
    return pa.record_batch(columns, ["bucket", "base", "keys", "lines", "tags"])


def _bucket_postings(post: Callable, buckets: int, batches: Batches) -> Batches:
    """Pack postings by bucket. Hot keys go to a separate negative bucket, each leaving one representative posting."""
    for base, keys, lines, tags in _tag_postings(post, batches):
        keys = (
            ((keys >> 32) * np.uint64(buckets) >> 32 << 32) | keys & 0xFFFF_FFFF
        ).view(np.int64)
        sorted_keys = np.sort(keys)
        if len(
            hot_keys := sorted_distinct(
                sorted_keys[_HOT_KEY_THRESHOLD:][
                    sorted_keys[_HOT_KEY_THRESHOLD:]
                    == sorted_keys[:-_HOT_KEY_THRESHOLD]
                ]
            )
        ):
            candidate_idx = np.flatnonzero(
                np.isin(
                    keys.astype(np.uint16), hot_keys.astype(np.uint16), kind="table"
                )
            )
            hot_idx = candidate_idx[np.isin(keys[candidate_idx], hot_keys)]
            keep_mask = np.ones(len(keys), bool)
            hot_bucket = np.array([-1 - (base << 16 | int(lines[0]))])
            yield _pack_postings(
                hot_bucket,
                sizes_to_offsets([len(hot_idx)]),
                base,
                keys[hot_idx],
                lines[hot_idx],
                tags[hot_idx],
            )
            tags[hot_idx] |= _CROWDED
            keep_mask[
                np.delete(hot_idx, np.unique(keys[hot_idx], return_index=True)[1])
            ] = False
            keys = keys[keep_mask]
            lines = lines[keep_mask]
            tags = tags[keep_mask]
        order = _argsort_keys(keys >> 32)
        counts = np.bincount(keys >> 32)
        nonempty = np.flatnonzero(counts)
        yield _pack_postings(
            nonempty,
            sizes_to_offsets(counts[nonempty]),
            base,
            keys.astype(np.uint32)[order],
            lines[order],
            tags[order],
        )


def _deduplicate_hot_postings(
    keys: np.ndarray, ids: np.ndarray, tags: np.ndarray
) -> pa.Table:
    rows = pa.table(
        {
            "hub": pa.nulls(len(ids), pa.int64()),
            "id": ids,
            "key": keys,
            "tag": tags.astype(np.int16),
        }
    )
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])


def _compatible_size_mask(percent: int) -> int:
    """Return a bitmask covering a line's own size class and each larger class a similar line can belong to."""
    return (2 << ceil(log(100 / percent, _SIZE_CLASS_RATIO))) - 1


def _find_bucket_candidates(percent: int, packed: pa.Table) -> pa.Table:
    """Return the candidate lines in one bucket's posting lists, with the list's ``hub``, or its ``key`` if hot."""
    if packed["bucket"][0].as_py() < 0:
        ids = packed["base"].to_numpy() << 16 | unpack_binary(
            packed["lines"], np.uint16
        )
        return _deduplicate_hot_postings(
            unpack_binary(packed["keys"], np.int64),
            ids,
            unpack_binary(packed["tags"], np.uint8),
        )
    keys = unpack_binary(packed["keys"], np.uint32)
    order = _argsort_keys(keys)
    is_first = run_starts(keys[order])
    order = order[~(is_first & np.append(is_first[1:], True))]
    keys, tags = keys[order], unpack_binary(packed["tags"], np.uint8)[order]
    row_idx = (
        get_utf8_buffers(packed["tags"].combine_chunks())[1].searchsorted(
            order, "right"
        )
        - 1
    )
    ids = (
        packed["base"].to_numpy()[row_idx] << 16
        | unpack_binary(packed["lines"], np.uint16)[order]
    )
    key_starts = np.flatnonzero(run_starts(keys))

    def aggregate_over_key(reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(
            reduction.reduceat(values, key_starts),
            np.diff(key_starts, append=len(keys)),
        )

    size_classes = (tags & _SIZE_CLASS).astype(np.uint64)
    is_hot = aggregate_over_key(np.maximum, tags & _CROWDED) > 0
    probe_size_mask = aggregate_over_key(
        np.bitwise_or, (tags & _OFFERED > 0) << size_classes
    )
    compatible = probe_size_mask >> size_classes & _compatible_size_mask(percent) > 0
    hubs = aggregate_over_key(
        np.minimum, np.where(compatible, ids, np.iinfo(np.int64).max)
    )
    matched = (
        compatible
        & ~is_hot
        & (hubs < aggregate_over_key(np.maximum, np.where(compatible, ids, -1)))
    )
    candidates = pa.table(
        {
            "hub": hubs[matched],
            "id": ids[matched],
            "tag": (tags[matched] & _OFFERED).astype(np.int16),
        }
    )
    candidates = candidates.group_by(
        candidates.column_names, use_threads=False
    ).aggregate([])
    hot_keys = keys[is_hot].astype(np.int64) | packed["bucket"][0].as_py() << 32
    return pa.concat_tables(
        [candidates, _deduplicate_hot_postings(hot_keys, ids[is_hot], tags[is_hot])],
        promote_options="default",
    )


@frees_intermediates
def line_neighbourhoods(
    lines: DataFrame,
    post: Callable | Sequence[Callable],
    percent: int,
    buckets: int,
    with_offers: bool = False,
) -> DataFrame:
    """Return each line ``id`` that shares a key from ``post``, with the posting list's minimum id as ``hub``.

    Most keys are unique, so postings are shuffled packed, at seven bytes each, rather than as rows. Keys are truncated,
    which can only merge posting lists. A key that is hot within a task stays distributed and gets its hub through a
    salted join. Multiple ``post`` functions are shuffled in separate passes. ``with_offers`` adds an ``offers`` column
    indicating whether the line has a probe key in that hub.
    """
    posting_fns = [post] if callable(post) else post

    def find_candidates(pass_idx: int, _: int) -> DataFrame:
        pack = partial(_bucket_postings, posting_fns[pass_idx], buckets)
        schema = "bucket long, base long, keys binary, lines binary, tags binary"
        bucketed = lines.select("id", "text").mapInArrow(pack, schema).groupBy("bucket")
        return bucketed.applyInArrow(
            lambda packed: _find_bucket_candidates(percent, packed),
            "hub long, id long, key long, tag short",
        )

    candidates = materialise_in_passes(find_candidates, len(posting_fns), "meetings")
    hot_postings = candidates.filter("key IS NOT NULL").selectExpr(
        "* EXCEPT (hub)", f"tag & {_SIZE_CLASS} AS class"
    )
    hubs = aggregate_by(
        hot_postings,
        ["key"],
        hub="min(id)",
        offers=f"bit_or(shiftleft(tag DIV {_OFFERED}, class))",
    )
    compatible = salted_shuffle_join(hot_postings, hubs, "key").filter(
        f"(offers >>> class) & {_compatible_size_mask(percent)} > 0"
    )
    members = (
        candidates.filter("key IS NULL")
        .select("hub", "id", "tag")
        .union(compatible.select("hub", "id", "tag"))
    )
    members = aggregate_by(members, ["hub", "id"], offers=f"max(tag) >= {_OFFERED}")
    return materialise(
        members if with_offers else members.drop("offers"), "neighbourhoods"
    )
