"""Elias-Fano coding of non-decreasing integers, with vectorised access and successor search."""

import numpy as np

from asterism.llm import bit_packing
from asterism.llm.arrays import lengths_to_offsets

# Lookup table from each byte value to the positions of its set bits, in ascending order.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)
_HEADER_BYTES = 24


def encode(values: np.ndarray) -> np.ndarray:
    """Encode in about ``2 + log2(max / count)`` bits per value: unary high bits, packed low bits."""
    count = len(values)
    max_value = int(values.max(initial=0))
    width = max(0, (max_value // max(count, 1)).bit_length() - 1)
    n_words = (count + (max_value >> width)) // 64 + 1
    high = np.zeros(64 * n_words, bool)
    high[(values >> width) + np.arange(count)] = True
    header = np.array([count, width, n_words], "<i8").view(np.uint8)
    low = bit_packing.pack(values & ((1 << width) - 1), width)
    return np.concatenate([header, np.packbits(high, bitorder="little"), low])


class EliasFano:
    """Zero-copy reader for :func:`encode` output. Only builds rank counts per 64 high bits."""

    def __init__(self, encoded: np.ndarray) -> None:
        self.count, self.width, n_words = encoded[:_HEADER_BYTES].view("<i8").tolist()
        self.high = encoded[_HEADER_BYTES : _HEADER_BYTES + 8 * n_words].view("<u8")
        self.low = encoded[_HEADER_BYTES + 8 * n_words :]
        self.ones_before = lengths_to_offsets(
            np.bitwise_count(self.high).astype(np.int64)
        )
        self.zeros_before = 64 * np.arange(n_words + 1) - self.ones_before

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        high = self._select(positions, ones=True) - positions
        return high << self.width | bit_packing.unpack(self.low, self.width, positions)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        # The zero bit of rank h terminates the bucket of values whose high part is h.
        high = np.minimum(targets >> self.width, self.zeros_before[-1] - 1)
        target_low = targets - (high << self.width)
        ends = self._select(high, ones=False) - high
        prev_zero = self._select(np.maximum(high - 1, 0), ones=False)
        left = np.where(high > 0, prev_zero + 1 - high, 0)
        right = ends.copy()

        active = np.flatnonzero(left < right)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            is_below = (
                bit_packing.unpack(self.low, self.width, mid) < target_low[active]
            )
            left[active] = new_left = np.where(is_below, mid + 1, left[active])
            right[active] = new_right = np.where(is_below, right[active], mid)
            active = active[new_left < new_right]
        return left, (left < ends) & (
            bit_packing.unpack(self.low, self.width, left) == target_low
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the one bits (or zero bits) with the given ranks."""
        cum_counts = self.ones_before if ones else self.zeros_before
        word_indices = np.searchsorted(cum_counts, ranks, "right") - 1
        words = self.high[word_indices] if ones else ~self.high[word_indices]
        ranks = (ranks - cum_counts[word_indices]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_counts = np.bitwise_count(
                words >> bit_offsets & np.uint64((1 << half_width) - 1)
            )
            in_upper_half = ranks >= lower_counts
            ranks -= lower_counts * in_upper_half
            bit_offsets += np.uint8(half_width) * in_upper_half
        offsets_in_byte = _SET_BIT_POSITIONS[
            (words >> bit_offsets).astype(np.uint8), ranks
        ]
        return 64 * word_indices + bit_offsets + offsets_in_byte
