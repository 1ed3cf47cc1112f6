"""Elias-Fano encoding of sorted integers, with vectorized search over the encoded data."""

from typing import NamedTuple

import numpy as np

from docketry.llm.arrays import changes, lengths_to_offsets

# Lookup table of the set bit positions in each byte value, in ascending order.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
).ravel()


class EliasFano(NamedTuple):
    """A sequence of n values below u, stored in 64-bit words at about 3 + log2(u / n) bits each.

    The low bits of the values are bit-packed in `lows`. The high parts are unary-coded in `highs`:
    each value is a set bit, and the total number of zero bits before it equals its high part.
    """

    low_bits: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones_before_word: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray):
        """Encode a non-decreasing sequence of non-negative integers."""
        count = len(values)
        max_value = int(values.max(initial=0))
        width = max(0, (max_value // max(count, 1)).bit_length() - 1)
        bits = np.zeros(((max_value >> width) + count) // 64 * 64 + 128, bool)
        bits[(values >> width) + np.arange(count)] = True
        highs = np.packbits(bits, bitorder="little").view("<u8")

        low_parts = (values & (1 << width) - 1).astype(np.uint64)
        word, shift = _word_and_shift(np.arange(count) * width)
        starts = np.flatnonzero(changes(word))
        lows = np.zeros(count * width // 64 + 2, np.uint64)
        lows[word[starts]] = np.bitwise_or.reduceat(low_parts << shift, starts)
        lows[word[starts] + 1] |= np.bitwise_or.reduceat(
            low_parts >> 1 >> (63 - shift), starts
        )
        rank_index = lengths_to_offsets(np.bitwise_count(highs)).astype(np.uint32)
        rank_index = np.pad(rank_index, (0, len(rank_index) % 2), "edge").view(
            np.uint64
        )
        return cls(np.array([width], np.uint64), lows, highs, rank_index)

    def take(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes."""
        high = self._select(indexes, ones=True) - indexes
        return high << int(self.low_bits[0]) | self._low(indexes)

    def successor(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each key, and whether it is an exact match."""
        width = int(self.low_bits[0])
        count = int(self.ones_before_word.view(np.uint32)[-1])
        high = np.minimum(keys >> width, 64 * len(self.highs) - count - 1)
        low = keys & (1 << width) - 1
        # Values that share a key's high part are the set bits between two successive zero bits.
        end = self._select(high, ones=False) - high
        start = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), ones=False) - high + 1, 0
        )
        stop = end.copy()
        pending = np.flatnonzero(start < end)
        while len(pending):
            middle = (start[pending] + stop[pending]) >> 1
            is_below = self._low(middle) < low[pending]
            start[pending[is_below]] = middle[is_below] + 1
            stop[pending[~is_below]] = middle[~is_below]
            pending = pending[start[pending] < stop[pending]]
        return start, (start < end) & (self._low(start) == low)

    def _low(self, indexes: np.ndarray) -> np.ndarray:
        width = int(self.low_bits[0])
        word, shift = _word_and_shift(indexes * width)
        bits = self.lows.take(word) >> shift | self.lows.take(word + 1) << 1 << (
            63 - shift
        )
        return bits.view(np.int64) & (1 << width) - 1

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions in `highs` of the set (if `ones`) or zero bits with these ranks."""
        rank_index = self.ones_before_word.view(np.uint32)[: len(self.highs)].astype(
            np.int64
        )
        if not ones:
            rank_index = 64 * np.arange(len(rank_index)) - rank_index
        word = np.searchsorted(rank_index, ranks, "right") - 1
        bits = self.highs.take(word) if ones else ~self.highs.take(word)
        remaining = (ranks - rank_index.take(word)).astype(np.uint8)
        shift = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_count = np.bitwise_count(
                bits >> shift & np.uint64((1 << half_width) - 1)
            )
            in_upper_half = remaining >= lower_count
            remaining -= lower_count * in_upper_half
            shift += np.uint8(half_width) * in_upper_half
        byte = (bits >> shift).view(np.int64) & 0xFF
        return 64 * word + shift + _SET_BIT_POSITIONS.take(8 * byte + remaining)


def _word_and_shift(bit_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bit_positions >> 6, (bit_positions & 63).astype(np.uint64)
