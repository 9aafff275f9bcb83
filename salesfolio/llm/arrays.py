"""Arrow batches as NumPy arrays, for the work that is done inside tasks.

Ragged data is held as one flat array with ``bounds``: row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, whitespace

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

Batches = Iterator[pa.RecordBatch]

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string or binary array without nulls. The bytes are not copied."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if wide else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], (
        bounds - bounds[0]
    ).astype(np.int64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int = 1 << 19
) -> Batches:
    """The same rows in slices with about ``text_bytes`` of text, to bound the size of working arrays."""
    for batch in batches:
        if batch.num_rows:
            starts = get_utf8_buffers(batch["text"])[1][:-1]
            firsts = np.flatnonzero(run_starts(starts // text_bytes))
            yield from (
                batch[first:end] for first, end in pairwise([*firsts, batch.num_rows])
            )
    # A worker that idles between stages would otherwise hold on to its largest buffers.
    pa.default_memory_pool().release_unused()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row to which each element of the flat array belongs."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def split_rows(flat: np.ndarray | list, bounds: np.ndarray) -> list:
    return [flat[start:end] for start, end in pairwise(bounds.tolist())]


def to_list_array(flat: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The raw bytes of each row."""
    offsets = pa.array(bounds * flat.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(flat)]
    )


def unpack_binary(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The raw bytes of all rows of a binary column, as one array of ``kind``."""
    return np.concatenate([get_utf8_buffers(chunk)[0] for chunk in column.chunks]).view(
        kind
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position of ``data``, the next eight bytes as one number, with zeros beyond the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of ordered pairs of hashes."""
    return mix64(first * _GOLDEN + second)


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``. Most words fit into two numbers; longer spans are hashed singly."""
    numbers = sliding_uint64(data)
    hashes = combine_hashes(
        sizes.view(np.uint64), numbers[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    )
    longer = np.flatnonzero(sizes > 8)
    hashes[longer] = combine_hashes(
        hashes[longer], numbers[starts[longer] + sizes[longer] - 8]
    )
    longest = longer[sizes[longer] > 16]
    raw = data.tobytes()
    spans = zip(starts[longest].tolist(), sizes[longest].tolist())
    hashes[longest] = np.array(
        [xxh3_64_intdigest(raw[start : start + size]) for start, size in spans],
        np.uint64,
    )
    return hashes


def split_words(
    texts: pa.Array, separators: str = whitespace
) -> tuple[np.ndarray, ...]:
    """The bytes with A to Z in lower case, and the starts, sizes and bounds of the words between ``separators``."""
    data, bounds = get_utf8_buffers(texts)
    fold = bytes.maketrans(
        (ascii_uppercase + separators).encode(),
        (ascii_lowercase + " " * len(separators)).encode(),
    )
    data = np.frombuffer(data.tobytes().translate(fold), np.uint8)
    in_word = data != _SPACE
    breaks = np.ones(len(data) + 1, bool)
    breaks[1:-1] = in_word[1:] != in_word[:-1]
    breaks[bounds] = True
    starts = np.flatnonzero(in_word & breaks[:-1])
    lasts = np.flatnonzero(in_word & breaks[1:])
    return data, starts, lasts - starts + 1, np.searchsorted(starts, bounds)


def hash_words(
    texts: pa.Array, separators: str = whitespace
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and bounds of those words."""
    data, starts, sizes, bounds = split_words(texts, separators)
    return hash_spans(data, starts, sizes), bounds
