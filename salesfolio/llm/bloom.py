"""A Bloom filter for detecting hashes that may occur more than once in a table.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each hash maps to one 64-bit word and a pattern of
four bits in it. Inserting a hash sets its bits in the ``seen`` word, and any that were already set in the ``again``
word. A duplicate hash therefore has all its bits set in ``again``, while a unique hash rarely does.

The filter grows with the table, so it is partitioned into segments rather than held in one process. Each segment is
built by one task, and only the bit positions to set are shuffled to it, four bytes per hash. Word indices increase
with hash values, so probing a range of hashes needs only a range of segments.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesfolio.llm.arrays import (
    Batches,
    to_binary_array,
    run_starts,
    mix64,
    unpack_binary,
)

HASH_BITS = 60

_PATTERN_BITS = 12
_PATTERN_MASK = (1 << _PATTERN_BITS) - 1
_MAX_SEGMENT_WORDS = 1 << 32 - _PATTERN_BITS
_HASH_BATCH_SIZE = 1 << 21


def _bit_patterns(values: np.ndarray) -> np.ndarray:
    """Map the low bits of each value to a 64-bit mask with one bit set in each 16-bit lane."""
    random_bits = mix64(np.arange(1, _PATTERN_MASK + 2, dtype=np.uint64))
    return sum(
        np.uint64(1) << (random_bits >> shift & 15) + shift
        for shift in range(0, 64, 16)
    )[values & _PATTERN_MASK]


def _cap_duplicates(values: np.ndarray) -> np.ndarray:
    """Sort ``values`` and keep at most two copies of each, since further copies do not change the filter."""
    values = np.sort(values)
    return np.concatenate((values[:2], values[2:][values[2:] != values[:-2]]))


def _buffer_hashes(batches: Batches) -> Iterator[np.ndarray]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch["hash"].to_numpy())
        num_rows += batch.num_rows
        if num_rows >= _HASH_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield np.concatenate(buffer)


@dataclass(frozen=True)
class RepeatFilter:
    """Bloom filter layout: ``segments`` segments of ``segment_words`` words each, for hashes of ``HASH_BITS`` bits."""

    segments: int
    segment_words: int

    @classmethod
    def sized(
        cls, num_bits: int, min_segments: int, max_segment_bytes: int
    ) -> "RepeatFilter":
        num_words = num_bits // 64 + 1
        segment_words = max(
            min(
                num_words // min_segments + 1,
                max_segment_bytes // 8,
                _MAX_SEGMENT_WORDS,
            ),
            1,
        )
        return cls(-(-num_words // segment_words), segment_words)

    @property
    def _hashes_per_word(self) -> int:
        return (
            -(-(1 << HASH_BITS - _PATTERN_BITS) // (self.segments * self.segment_words))
            << _PATTERN_BITS
        )

    def first_hash(self, segment: int) -> int:
        return segment * self.segment_words * self._hashes_per_word

    def _places(self, batches: Batches) -> Batches:
        for hashes in map(_cap_duplicates, _buffer_hashes(batches)):
            segment_idx, word_idx = np.divmod(
                hashes // self._hashes_per_word, self.segment_words
            )
            segment_starts = np.flatnonzero(run_starts(segment_idx))
            positions = (word_idx << _PATTERN_BITS | hashes & _PATTERN_MASK).astype(
                np.uint32
            )
            packed = to_binary_array(
                positions, np.append(segment_starts, len(positions))
            )
            yield pa.record_batch(
                {"segment": segment_idx[segment_starts], "places": packed}
            )

    def _insert(self, updates: pa.Table) -> pa.Table:
        """Build one segment from its updates. Each iteration inserts the next pending hash of every word."""
        seen, again = np.zeros((2, self.segment_words), np.uint64)
        positions = _cap_duplicates(unpack_binary(updates["places"], np.uint32))
        while len(positions):
            is_next = run_starts(positions >> _PATTERN_BITS)
            word_idx = positions[is_next] >> _PATTERN_BITS
            patterns = _bit_patterns(positions[is_next])
            again[word_idx] |= seen[word_idx] & patterns
            seen[word_idx] |= patterns
            positions = positions[~is_next]
        return pa.table({"segment": updates["segment"][:1], "again": [again.tobytes()]})

    def build(self, df: DataFrame) -> DataFrame:
        """Build the filter from the ``hash`` column, returning the ``again`` words of each non-empty ``segment``."""
        updates = df.select("hash").mapInArrow(
            self._places, "segment long, places binary"
        )
        return updates.groupBy("segment").applyInArrow(
            lambda group: self._insert(group), "segment long, again binary"
        )

    def fetch(self, filter_df: DataFrame, segments: range) -> np.ndarray:
        """Collect the words of consecutive ``segments`` of ``filter_df`` to the driver."""
        words = np.zeros((len(segments), self.segment_words), np.uint64)
        for row in filter_df.filter(
            f"segment >= {segments.start} AND segment < {segments.stop}"
        ).collect():
            words[row.segment - segments.start] = np.frombuffer(row.again, np.uint64)
        return words.ravel()

    def may_repeat(
        self, hashes: np.ndarray, words: np.ndarray, segments: range
    ) -> np.ndarray:
        """Check which ``hashes`` have all their bits set in the fetched ``words``. Hashes must lie in ``segments``."""
        patterns = _bit_patterns(hashes)
        return (
            words[hashes // self._hashes_per_word - segments.start * self.segment_words]
            & patterns
            == patterns
        )

    def ranges(self, max_bytes: int) -> list[range]:
        """Split the segments into ranges of at most ``max_bytes``, with at least one segment per range."""
        step = max(max_bytes // (8 * self.segment_words), 1)
        return [
            range(*bounds)
            for bounds in pairwise([*range(0, self.segments, step), self.segments])
        ]
