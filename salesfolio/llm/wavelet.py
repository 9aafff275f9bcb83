"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015). All queries are vectorised over arrays of positions."""

from collections.abc import Iterable

import numpy as np

from salesfolio.llm.arrays import sizes_to_offsets


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            (packed, np.zeros(8 - len(packed) % 8, np.uint8))
        ).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


class WaveletMatrix:
    """A sequence of ``symbols`` in ``[0, alphabet_size)``, stored as one bit vector per bit position.

    Each level stores one bit of every symbol, then stably partitions the symbols by that bit, zeros first. Positions
    map to the next level by counting set bits, so a rank query takes one step per level regardless of sequence length.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for shift in reversed(range(max(alphabet_size - 1, 1).bit_length())):
            bits = (symbols >> shift & 1).astype(bool)
            self._levels.append((shift, BitVector(bits)))
            if shift:
                symbols = np.concatenate((symbols[~bits], symbols[bits]))

    def rank(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbol`` before each position."""
        level_positions = np.append(positions, 0)
        for shift, level in self._levels:
            ones = level.ones_before(level_positions)
            level_positions = (
                level.zeros + ones if symbol >> shift & 1 else level_positions - ones
            )
        return level_positions[:-1] - level_positions[-1]

    def rank_of_any(self, symbols: Iterable[int], positions: np.ndarray) -> np.ndarray:
        return sum(self.rank(symbol, positions) for symbol in symbols)

    def reach(
        self,
        symbols: Iterable[int],
        ranks: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Binary search from ``low`` for the first position where the combined rank of ``symbols`` reaches ``ranks``.

        The result is capped at ``high``.
        """
        while (is_active := low < high).any():
            mid = (low + high) // 2
            below_target = is_active & (self.rank_of_any(symbols, mid) < ranks)
            low = np.where(below_target, mid + 1, low)
            high = np.where(below_target, high, mid)
        return low
