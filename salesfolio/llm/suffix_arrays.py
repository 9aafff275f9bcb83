"""Executor-side steps of the suffix index: sampling suffixes, then range-partitioning and merging suffix arrays.

An entry is a fixed-size record whose bytes sort in the same order as its fields. Arrays are shuffled and stored as sorted
blocks of entries, one block per row, so merging only combines sorted runs and Spark never sorts individual entries.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from salesfolio.llm.arrays import (
    Batches,
    sliding_uint64,
    hash_spans,
    run_starts,
    mix64,
    get_utf8_buffers,
)

BLOCK_SCHEMA = "part int, size int, entries binary"
MARKED_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, kind string"
ENTRY_SCHEMA = "head binary, doc_id long, start int, lead int, windows int"
# Block kinds: a suffix array segment, entries whose full context occurred earlier, entries that share only a prefix (head).
ARRAY, REPEAT, TIED = "array", "repeat", "tied"

_WINDOWS_PER_BATCH = 1 << 16
_RUN_ENTRIES = 1 << 18
_BLOCK_ENTRIES = 1 << 15
_SIGN_BIT = np.uint64(1 << 63)
_POSITION_FIELDS = ("start", "lead", "windows")


def _head_size(length: int) -> int:
    return 8 * min(max(length // 32, 1), 3)


def _find_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimizer position, using a sliding minimum over hashes with their position in the low bits."""
    words = sliding_uint64(data).copy()
    head_size = _head_size(length)
    positions = np.arange(len(data) - head_size + 1, dtype=np.uint64)
    multipliers = mix64(np.arange(1, head_size // 8 + 1, dtype=np.uint64)) | 1
    min_hashes = sum(
        words[8 * i :][: len(positions)] * multiplier
        for i, multiplier in enumerate(multipliers)
    )
    min_hashes = min_hashes >> 32 << 32 | positions
    num_covered = 1
    num_candidates = length - head_size + 1
    while step := min(num_covered, num_candidates - num_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered = num_covered + step
    return min_hashes.astype(np.int32)


def _blocks(kind: str, arrays: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """Serialize each range's array as block rows. Blocks are byte-transposed (all first bytes, then all second) to compress well."""
    blocks = [
        (range_id, run[offset : offset + _BLOCK_ENTRIES])
        for range_id, run in arrays
        for offset in range(0, len(run), _BLOCK_ENTRIES)
    ]
    columns = {
        "part": pa.array([range_id for range_id, _ in blocks], pa.int32()),
        "size": pa.array([len(run) for _, run in blocks], pa.int32()),
        "entries": pa.array(
            [run.view(np.uint8).reshape(len(run), -1).T.tobytes() for _, run in blocks],
            pa.binary(),
        ),
        "kind": pa.array([kind] * len(blocks), pa.string()),
    }
    return pa.record_batch(columns)


class SuffixRanges:
    """Sort order and range partitioning of suffixes for duplicates of ``length`` bytes. ``part`` is the range id.

    A key is a prefix (head) and a context hash. ``bounds`` holds the start key of every range after the first.
    """

    def __init__(self, length: int, bounds: bytes = b""):
        self.length = length
        head_size = _head_size(length)
        key_fields = [("head", f"S{head_size}"), ("context", ">u8")]
        self._key_fields = np.dtype(key_fields)
        self._key = np.dtype(f"S{head_size + 8}")
        self._entry = np.dtype(
            [
                *key_fields,
                ("doc_id", ">u8"),
                *((name, ">u4") for name in _POSITION_FIELDS),
            ]
        )
        self.bounds = np.frombuffer(bounds, self._key)

    def __len__(self) -> int:
        return len(self.bounds) + 1

    def redrawn(self, sample: list[bytes], keys_per_range: int) -> "SuffixRanges":
        """Return ranges that divide a ``sample`` of keys evenly. A head is split only if it exceeds one range's share."""
        bounds = (
            np.sort(np.array(sample, self._key))[keys_per_range::keys_per_range]
            .copy()
            .view(self._key_fields)
        )
        bounds["context"][run_starts(bounds["head"])] = 0
        return SuffixRanges(self.length, bounds.tobytes())

    def sort_suffixes(self, text_batches: Batches) -> Batches:
        """Yield the suffixes of the texts as sorted runs. Duplicates within a run are resolved here to avoid hot keys."""
        for run in self._runs(text_batches):
            is_duplicate_key, is_repeat = self._copies(run)
            yield self._in_ranges(run[~is_duplicate_key])
            yield _blocks(REPEAT, [(0, run[is_repeat])])

    def sample_keys(self, sample_modulus: int, blocks: Batches) -> Batches:
        for batch in blocks:
            keys = [
                key
                for run in self._unpacked(batch)
                for key in self._keys(run[run["context"] % sample_modulus == 0])
            ]
            yield pa.record_batch({"key": pa.array(map(bytes, keys), pa.binary())})

    def recut(self, blocks: Batches) -> Batches:
        """Repartition blocks built with different bounds into these ranges."""
        return (
            self._in_ranges(run) for batch in blocks for run in self._unpacked(batch)
        )

    def merge_scan(
        self, first_new_id: int, first_level_id: int, blocks: pa.Table
    ) -> pa.Table:
        """Merge one range of the batch's suffix array with the levels' arrays and compare adjacent entries.

        Return the matches and this range of the new level. Entries whose head spans multiple ranges are marked as tied.
        """
        range_id = blocks["part"][0].as_py()
        entries = self._merged(self._unpacked(blocks))
        (is_duplicate_key, is_repeat), doc_ids = self._copies(entries), self._ids(
            entries
        )
        head_ids = np.cumsum(run_starts(entries["head"])) - 1
        is_new = doc_ids >= first_new_id
        is_tied_head = (np.bincount(head_ids, ~is_duplicate_key) > 1) & (
            np.bincount(head_ids, ~is_duplicate_key & is_new) > 0
        )
        boundary_keys = self.bounds[max(range_id - 1, 0) : range_id + 1].view(
            self._key_fields
        )
        is_tied_head[[0, -1]] |= np.isin(
            entries["head"][[0, -1]],
            boundary_keys["head"][boundary_keys["context"] > 0],
        )
        masks = {
            REPEAT: is_repeat,
            TIED: ~is_duplicate_key & is_tied_head[head_ids],
            ARRAY: ~is_duplicate_key & (doc_ids >= first_level_id),
        }
        return pa.Table.from_batches(
            [_blocks(kind, [(range_id, entries[mask])]) for kind, mask in masks.items()]
        )

    def as_rows(self, blocks: Batches) -> Batches:
        """Explode blocks into one row per entry, appending the ``ENTRY_SCHEMA`` columns to the block's other columns."""
        for batch in blocks:
            for row_index, run in enumerate(self._unpacked(batch)):
                block_metadata = batch.drop_columns(["entries"]).take(
                    np.full(len(run), row_index)
                )
                heads = pa.array(
                    run["head"].copy(), pa.binary(_head_size(self.length))
                ).cast(pa.binary())
                entry_columns = {
                    "head": heads,
                    "doc_id": self._ids(run),
                    **{name: run[name].astype(np.int32) for name in _POSITION_FIELDS},
                }
                yield pa.record_batch(
                    dict(zip(block_metadata.column_names, block_metadata.columns))
                    | entry_columns
                )

    def _suffixes(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        length, (text_bytes, text_offsets) = self.length, get_utf8_buffers(
            batch["text"]
        )
        doc_ids = batch["doc_id"].to_numpy().view(np.uint64) ^ _SIGN_BIT
        for chunk_start in range(0, len(text_bytes) - length + 1, _WINDOWS_PER_BATCH):
            data = text_bytes[
                chunk_start : chunk_start + _WINDOWS_PER_BATCH + length - 1
            ]
            offsets = text_offsets - chunk_start
            minimizers = _find_minimizers(data, length)
            is_entry_start = run_starts(minimizers)
            boundaries = np.concatenate((offsets, offsets - length + 1))
            is_entry_start[
                boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]
            ] = True
            starts = np.flatnonzero(is_entry_start)
            window_counts = np.diff(starts, append=len(minimizers))
            row_indices = offsets.searchsorted(starts, "right") - 1
            in_bounds = starts + length <= offsets[row_indices + 1]
            starts = starts[in_bounds]
            window_counts = window_counts[in_bounds]
            row_indices = row_indices[in_bounds]
            heads = sliding_window_view(data, _head_size(length))[minimizers[starts]]
            entries = np.empty(len(starts), self._entry)
            entries["head"] = heads.ravel().view(self._entry["head"])
            entries["context"] = hash_spans(data, starts, window_counts + length - 1)
            entries["doc_id"], entries["start"] = (
                doc_ids[row_indices],
                starts - offsets[row_indices],
            )
            entries["lead"], entries["windows"] = (
                minimizers[starts] - starts,
                window_counts,
            )
            yield entries

    def _runs(self, text_batches: Batches) -> Iterator[np.ndarray]:
        buffer, num_entries = [], 0
        for entries in (
            chunk for batch in text_batches for chunk in self._suffixes(batch)
        ):
            buffer.append(entries)
            num_entries += len(entries)
            if num_entries >= _RUN_ENTRIES:
                yield self._merged(buffer)
                buffer, num_entries = [], 0
        if num_entries:
            yield self._merged(buffer)

    def _merged(self, runs: Iterable[np.ndarray]) -> np.ndarray:
        """Merge ``runs`` into a sorted array. NumPy's stable sort of byte strings detects presorted runs and just merges them."""
        entries = np.concatenate([run.view(f"S{self._entry.itemsize}") for run in runs])
        entries.sort(kind="stable")
        return entries.view(self._entry)

    def _copies(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: entries with the same key as the previous entry, and the subset with a different document or start."""
        is_duplicate_key = ~(
            run_starts(entries["context"]) | run_starts(entries["head"])
        )
        return is_duplicate_key, is_duplicate_key & (
            run_starts(entries["doc_id"]) | run_starts(entries["start"])
        )

    def _in_ranges(self, run: np.ndarray) -> pa.RecordBatch:
        range_ids = self.bounds.searchsorted(self._keys(run), "right")
        slices = pairwise([*np.flatnonzero(run_starts(range_ids)), len(run)])
        return _blocks(
            ARRAY, ((range_ids[start], run[start:end]) for start, end in slices)
        )

    def _unpacked(self, blocks: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
        for block in blocks["entries"]:
            byte_planes = np.frombuffer(block.as_buffer(), np.uint8).reshape(
                self._entry.itemsize, -1
            )
            yield byte_planes.T.ravel().view(self._entry)

    def _keys(self, entries: np.ndarray) -> np.ndarray:
        return entries.getfield(self._key)

    @staticmethod
    def _ids(entries: np.ndarray) -> np.ndarray:
        return (entries["doc_id"] ^ _SIGN_BIT).view(np.int64)
