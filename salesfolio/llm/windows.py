"""Collision counting over query-centred windows of sorted projections, without pairwise comparisons.

A window is a contiguous range of a sorted projection, so its points are the difference of two prefix sets. Point sets
are bitmaps with 64 points per word, and each query's bitmaps are summed in bit-sliced counters (O'Neil and Quass, 1997).
"""

import numpy as np


def find_points_in_range(
    centres: np.ndarray, projection: np.ndarray, radius: float
) -> np.ndarray:
    """Return, for each of the ``centres``, a bitmap of the points in ``projection`` at most ``radius`` away."""
    order = np.argsort(projection)
    prefixes = np.zeros((len(projection) + 1, len(projection) // 64 + 1), "<u8")
    prefixes[np.arange(1, len(projection) + 1), order >> 6] = np.uint64(1) << (
        order & 63
    ).astype(np.uint64)
    np.bitwise_or.accumulate(prefixes, axis=0, out=prefixes)
    bitmaps = prefixes.take(
        projection[order].searchsorted(centres + radius, "right"), axis=0
    )
    bitmaps ^= prefixes.take(projection[order].searchsorted(centres - radius), axis=0)
    return bitmaps


def find_collision_candidates(
    queries: np.ndarray, points: np.ndarray, radius: float, min_collisions: int
) -> np.ndarray:
    """Return, for each query, a bitmap of the points in at least ``min_collisions`` of its windows.

    Each input column is a projection. The counters start ``min_collisions`` below a power of two, so they overflow
    exactly at the threshold.
    """
    num_bits = (min_collisions - 1).bit_length()
    candidates, initial_count = (
        np.zeros((len(queries), len(points) // 64 + 1), "<u8"),
        (1 << num_bits) - min_collisions,
    )
    bit_slices = [
        ~candidates if initial_count >> bit & 1 else candidates.copy()
        for bit in range(num_bits)
    ]
    next_carry = np.empty_like(candidates)
    for centres, projection in zip(queries.T, points.T):
        carry = find_points_in_range(centres, projection, radius)
        for bit_slice in bit_slices:
            np.bitwise_and(bit_slice, carry, out=next_carry)
            bit_slice ^= carry
            carry, next_carry = next_carry, carry
        candidates |= carry
    return candidates


def members(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and point indices of every set bit in ``bitmaps``. Only non-zero words are unpacked."""
    rows, words = np.nonzero(bitmaps)
    bits = np.flatnonzero(
        np.unpackbits(bitmaps[rows, words].view(np.uint8), bitorder="little")
    )
    return rows[bits >> 6], words[bits >> 6] << 6 | bits & 63
