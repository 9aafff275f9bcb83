"""Vectorised linking of near-duplicate lines, many tiles at a time.

Within a tile, lines are sorted by size and compared with their successors in doubling windows (one, two, four, ...)
while the size difference still allows a match. Pairs already in the same component are skipped, so a large cluster of
near duplicates costs about one comparison per line. Word bitmasks prune most other pairs before edit distance is
computed. Word counts prune repetitive lines, and exact word sets prune long lines that saturate their masks.

Most lines that share a key are false positives. Compact sketches of masks and counts filter them out before any text
is shuffled. The number of lines containing a common phrase grows with the corpus, but few use it as a probe key, and
only pairs involving those need checking.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesfolio.llm.arrays import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    run_starts,
    slice_batches,
    sorted_distinct,
    get_utf8_buffers,
)
from salesfolio.llm.edit_distance import within_edit_distance
from salesfolio.llm.frames import (
    materialise_in_passes,
    look_up,
    materialise,
    hint_shuffle_join,
)
from salesfolio.llm.graph import label_components
from salesfolio.operators.grouping import aggregate_by
from salesfolio.operators.sizing import get_shuffle_partitions
from salesfolio.sources.scratch import frees_intermediates

_MASK_BITS, _COUNT_SLOTS = 512, 64
# Sketch rows are _SKETCH_ROW bytes wide: one row of counts, then a power-of-two number of mask rows sized to the line.
_SKETCH_ROW, _WORDS_PER_ROW = 32, 100
_SHUFFLED_SKETCH_BYTES = 100
_SKETCHES_PER_TASK = 4096
_BYTES_PER_BATCH = 4 << 20
_PAIRS_PER_BATCH = 1 << 17


def unpack_word_hashes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary-encoded lines into 32-bit word hashes and line offsets."""
    data, bounds = get_utf8_buffers(packed)
    return data.view(np.uint32), bounds // 4


def _build_word_masks(
    words: np.ndarray, bounds: np.ndarray, num_bits: int
) -> np.ndarray:
    """Build a bitmask for each line, in which each word sets one bit."""
    flags = np.zeros((len(bounds) - 1) * num_bits, bool)
    flags[offsets_to_row_indices(bounds) * num_bits + (words & num_bits - 1)] = True
    return np.packbits(flags).view(np.uint64).reshape(len(bounds) - 1, -1)


def _counts(
    words: np.ndarray, bounds: np.ndarray, slots: int, dtype: type
) -> np.ndarray:
    """Count each line's words per hash slot, saturating at the maximum value of ``dtype``."""
    counts = np.bincount(
        offsets_to_row_indices(bounds) * slots + (words >> 16 & slots - 1),
        minlength=(len(bounds) - 1) * slots,
    )
    return np.minimum(counts, np.iinfo(dtype).max).astype(dtype).reshape(-1, slots)


def _popcount_rows(masks: np.ndarray) -> np.ndarray:
    return np.einsum("ij->i", np.bitwise_count(masks), dtype=np.int16)


def _tile_starts(rows: pa.Table) -> np.ndarray:
    return run_starts(rows["hub"].to_numpy()) | run_starts(rows["tile"].to_numpy())


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Regroup rows into tables of a few megabytes without splitting a tile."""
    buffered = None
    for batch in batches:
        buffered = (
            pa.table(batch)
            if buffered is None
            else pa.concat_tables([buffered, pa.table(batch)]).combine_chunks()
        )
        starts = np.flatnonzero(_tile_starts(buffered))
        splits = starts[
            run_starts(
                (
                    get_utf8_buffers(buffered["text"].chunk(0))[1][starts]
                    + starts * _COUNT_SLOTS
                )
                // _BYTES_PER_BATCH
            )
        ]
        yield from (buffered[start:end] for start, end in zip(splits, splits[1:]))
        buffered = buffered[splits[-1] :]
    if buffered is not None:
        yield buffered


def _link_similar_lines(percent: int, tiles: pa.Table) -> pa.RecordBatch:
    words, bounds = unpack_word_hashes(tiles["text"].chunk(0))
    sort_keys = _tile_starts(tiles).cumsum() << 40 | np.diff(bounds)
    order = sort_keys.argsort()
    sort_keys = sort_keys[order]
    sizes = np.diff(bounds)[order]
    masks = _build_word_masks(words, bounds, _MASK_BITS)[order]
    num_candidates = (
        sort_keys.searchsorted(sort_keys + sizes * (100 - percent) // percent, "right")
        - np.arange(len(order))
        - 1
    )
    max_edits = sizes * (100 - percent) // 100
    popcounts = _popcount_rows(masks)
    counts = _counts(words, bounds, _COUNT_SLOTS, np.uint16)
    total_counts = counts.sum(axis=1)
    component_ids, component_idx = np.unique(
        tiles["component"].to_numpy()[order], return_inverse=True
    )
    get_vocabulary = cache(
        lambda line: sorted_distinct(words[bounds[line] : bounds[line + 1]])
    )
    labels = np.arange(len(component_ids))
    num_checked = 0
    while len(active := np.flatnonzero(num_candidates > num_checked)):
        steps = np.arange(
            num_checked,
            num_checked + min(num_checked + 1, _PAIRS_PER_BATCH // len(active) + 1),
        )
        rows, columns = np.nonzero(num_candidates[active, None] > steps)
        left = active[rows]
        line_labels = labels[component_idx]
        right = left + 1 + steps[columns]
        num_checked = steps[-1] + 1
        unlinked = np.flatnonzero(
            (line_labels[left] != line_labels[right]) & (max_edits[right] > 0)
        )
        left, right = left[unlinked], right[unlinked]
        # Lower bound on edit distance: each edit removes at most one word from either line, and the edits that make up
        # the size difference remove none from the shorter line.
        shared_bits = _popcount_rows(
            masks.take(left, axis=0) & masks.take(right, axis=0)
        )
        min_edits = (
            np.maximum(popcounts[right], popcounts[left] + sizes[right] - sizes[left])
            - shared_bits
        )
        pairs = np.stack((left, right))[:, min_edits <= max_edits[right]]
        shared_counts = np.minimum(*counts[order[pairs]]).sum(axis=1)
        pairs = pairs[
            :, total_counts[order[pairs[1]]] - shared_counts <= max_edits[pairs[1]]
        ]
        for pair in np.flatnonzero(2 * popcounts[pairs[1]] > _MASK_BITS):
            shorter, longer = map(get_vocabulary, order[pairs[:, pair]].tolist())
            if (
                len(longer) - len(np.intersect1d(shorter, longer, assume_unique=True))
                > max_edits[pairs[1, pair]]
            ):
                pairs[:, pair] = -1
        pairs = pairs[:, pairs[0] >= 0]
        is_similar = within_edit_distance(
            words, bounds, order[pairs], max_edits[pairs[1]]
        )
        labels = label_components(
            *line_labels[pairs[:, is_similar]], len(component_ids)
        )[labels]
    merged = np.flatnonzero(labels != np.arange(len(component_ids)))
    return pa.record_batch(
        {"a": component_ids[merged], "b": component_ids[labels[merged]]}
    )


def link_lines(percent: int, batches: Batches) -> Batches:
    """Yield the minimal ``a``-``b`` edges between ``component`` ids that connect all similar lines in sorted tiles."""
    return (_link_similar_lines(percent, tiles) for tiles in _rebatch_by_tile(batches))


def _compute_sketches(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words, bounds = unpack_word_hashes(batch["text"])
        sizes, row_bits = np.diff(bounds), 8 * _SKETCH_ROW
        mask_rows = 1 << np.ceil(np.log2(np.maximum(sizes / _WORDS_PER_ROW, 1))).astype(
            np.int64
        )
        row_bounds = sizes_to_offsets(1 + mask_rows)
        flags = np.zeros(row_bounds[-1] * row_bits, bool)
        mask_starts = np.uint32((row_bounds[:-1] + 1) * row_bits)
        max_bit_idx = np.uint32(mask_rows * row_bits - 1)
        flags[mask_starts.repeat(sizes) + (words & max_bit_idx.repeat(sizes))] = True
        rows = np.packbits(flags).reshape(-1, _SKETCH_ROW)
        rows[row_bounds[:-1]] = _counts(words, bounds, _SKETCH_ROW, np.uint8)
        sketches = to_binary_array(rows.ravel(), row_bounds * _SKETCH_ROW)
        yield pa.record_batch({"id": batch["id"], "size": sizes, "text": sketches})


class _Sketches:
    """Line sketches that rule out most dissimilar pairs without reading their text."""

    def __init__(self, packed: pa.Array):
        data, bounds = get_utf8_buffers(packed)
        self._rows = data.view(np.uint64).reshape(-1, _SKETCH_ROW // 8).copy()
        row_bounds = bounds // _SKETCH_ROW
        self._counts = self._rows[row_bounds[:-1]].view(np.uint8).astype(np.int16)
        self._rows[row_bounds[:-1]] = 0
        self._folded = np.bitwise_or.reduceat(self._rows, row_bounds[:-1])
        self._starts = row_bounds[:-1] + 1
        self._widths = np.diff(row_bounds) - 1

    def close(
        self,
        shorter: np.ndarray,
        longer: np.ndarray,
        max_edits: np.ndarray,
        size_diffs: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair, whose sizes differ by ``size_diffs``, could be within ``max_edits``."""
        # A substitution changes at most two bits or counts. Insertions that make up the size difference change one.
        max_changes = 2 * max_edits - size_diffs
        may_match = (
            _popcount_rows(
                self._folded.take(shorter, axis=0) ^ self._folded.take(longer, axis=0)
            )
            <= max_changes
        )
        may_match &= shorter != longer
        if may_match.any():
            may_match[may_match] = (
                abs(
                    self._counts[shorter[may_match]] - self._counts[longer[may_match]]
                ).sum(axis=1)
                <= max_changes[may_match]
            )
            may_match[may_match] = (
                self._lacking(shorter[may_match], longer[may_match])
                <= max_edits[may_match]
            )
        return may_match

    def _lacking(self, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Return a lower bound on the number of words only in the longer line, repeating the shorter mask to fit."""
        bounds = sizes_to_offsets(self._widths[longer])
        pair = offsets_to_row_indices(bounds)
        row = np.arange(len(pair)) - bounds[pair]
        shorter_masks = self._rows[
            self._starts[shorter][pair] + row % self._widths[shorter][pair]
        ]
        return np.bincount(
            pair,
            _popcount_rows(
                self._rows[self._starts[longer][pair] + row] & ~shorter_masks
            ),
            len(longer),
        )


def _filter_candidates(percent: int, batches: Batches) -> Batches:
    """Keep the members whose sketch may match another in their tile. Tiles must be sorted by ascending size.

    Each member scans upwards through the probe members (``offers``), which in turn scan downwards through all members.
    A scan stops at the first possible match or once the size difference is too large.
    """
    for members in _rebatch_by_tile(batches):
        tiles = np.append(_tile_starts(members).cumsum(), 0)
        sizes = np.append(members["size"].to_numpy(), 0)
        sort_keys = (tiles << 40 | sizes)[:-1]
        is_probe = members["offers"].to_numpy()
        max_edits = sizes * (100 - percent) // 100
        is_candidate = np.zeros(len(members), bool)
        sketches = _Sketches(members["text"].chunk(0))
        for step, targets in (
            (1, np.flatnonzero(is_probe)),
            (-1, np.arange(len(members))),
        ):
            active = np.flatnonzero(~is_candidate & (is_probe | (step > 0)))
            cursors = sort_keys[targets].searchsorted(
                sort_keys[active] + (step < 0)
            ) - (step < 0)
            targets = np.append(targets, -1)
            while len(active):
                shorter, longer = (active, targets[cursors])[::step]
                pair_max_edits = max_edits[longer]
                size_diffs = sizes[longer] - sizes[shorter]
                in_range = np.flatnonzero(
                    (tiles[shorter] == tiles[longer]) & (size_diffs <= pair_max_edits)
                )
                may_match = sketches.close(
                    shorter[in_range],
                    longer[in_range],
                    pair_max_edits[in_range],
                    size_diffs[in_range],
                )
                is_candidate[shorter[in_range[may_match]]] = is_candidate[
                    longer[in_range[may_match]]
                ] = True
                active = active[in_range[~may_match]]
                cursors = cursors[in_range[~may_match]] + step
        yield from members.select(["hub", "id"]).filter(is_candidate).to_batches()


@frees_intermediates
def promising_members(
    members: DataFrame, lines: DataFrame, percent: int, bytes_at_once: int
) -> DataFrame:
    """Return ``hub`` and ``id`` of ``members``, excluding those whose sketch rules out any match within their hub.

    In a matching pair of ``lines``, the longer one is a probe member (``offers``). A neighbourhood too large for one
    task is split into tiles that pair every block of probe members with every block of non-probe members. Probe members
    that exceed one block are usually near duplicates, so they bypass the filter. The non-probe members then bypass it
    too, unless they outnumber the probe members.
    """
    hub_sizes = aggregate_by(
        members, ["hub"], offering="count_if(offers)", holding="count_if(NOT offers)"
    )
    large_hubs = materialise(
        hub_sizes.filter(f"offering + holding > {_SKETCHES_PER_TASK}"),
        "large-neighbourhoods",
    )
    tile_rows_sql, tile_cols_sql = (
        f"greatest(ceil({name} / {_SKETCHES_PER_TASK}), 1)"
        for name in ("offering", "holding")
    )
    with_sizes = look_up(members, large_hubs, "hub", "left").selectExpr(
        "*", f"{tile_rows_sql} AS down", f"{tile_cols_sql} AS across"
    )
    bypass_sql = "down > 1 AND (offers OR holding <= offering)"
    replicated = with_sizes.filter(f"NOT ({bypass_sql})").selectExpr(
        "*", "explode(sequence(0, if(offers, across, down) - 1)) AS met"
    )
    tile_sql = "if(offers, pmod(xxhash64(id), down) * across + met, met * across + pmod(xxhash64(id), across)) AS tile"
    tiled = replicated.selectExpr("hub", "id", "offers", tile_sql)
    sketches = lines.select("id", "text").mapInArrow(
        _compute_sketches, "id long, size long, text binary"
    )

    def run_filter_pass(pass_idx: int, num_passes: int) -> DataFrame:
        with_sketches = tiled.filter(
            f"pmod(xxhash64(hub, tile), {num_passes}) = {pass_idx}"
        ).join(hint_shuffle_join(sketches), "id")
        partitioned = with_sketches.repartition(
            get_shuffle_partitions(members), "hub", "tile"
        )
        sorted_members = partitioned.sortWithinPartitions("hub", "tile", "size")
        return sorted_members.mapInArrow(
            partial(_filter_candidates, percent), "hub long, id long"
        )

    candidates = materialise_in_passes(
        run_filter_pass,
        tiled.count() * _SHUFFLED_SKETCH_BYTES / bytes_at_once,
        "partnered",
    )
    return materialise(
        candidates.distinct().union(with_sizes.filter(bypass_sql).select("hub", "id")),
        "promising",
    )
