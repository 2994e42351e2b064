"""Wu-Manber multi-pattern search over a sequence of integer symbols."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from asterism.llm.arrays import (
    equal_ranges,
    extend_hash,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)

# The text is split into lanes of this many symbols, which are scanned in one vectorised loop.
LANE_LENGTH = 128
# Limits the number of candidate matches verified per batch.
_MAX_COMPARED = 1 << 20
_LOW_32_BITS_MASK = np.uint64((1 << 32) - 1)


class WuManber:
    """Matcher for the patterns ``symbols[start : start + length]``.

    The search window has the length of the shortest pattern. The shift table maps the window's
    last block to the distance it can advance without skipping a match. When the shift is zero, the
    block's hash bucket lists the candidate patterns, ordered by a hash of their first block.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.symbols = symbols
        self.starts = starts
        self.lengths = lengths
        self.window = int(lengths.min())
        self.block = min(3, (self.window + 1) // 2)
        last_block = self.window - self.block

        self.table_bits = min(24, (16 * len(starts) * (last_block + 1)).bit_length())
        self.shifts = np.full(1 << self.table_bits, min(last_block + 1, 255), np.uint8)
        for shift in reversed(range(min(last_block + 1, 255))):
            self.shifts[self._slots(symbols, starts + last_block - shift)] = shift

        keys = self._bucket_keys(symbols, starts)
        self.bucket_patterns = np.argsort(keys)
        self.bucket_keys = keys[self.bucket_patterns]

    def search(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and pattern indices of all matches, including overlapping ones."""
        candidates = self.stops(text)
        starts, counts = equal_ranges(
            self.bucket_keys, self._bucket_keys(text, candidates)
        )
        for begin, end in pairwise(
            run_offsets(lengths_to_offsets(counts)[:-1] // _MAX_COMPARED)
        ):
            patterns = self.bucket_patterns[
                concat_ranges(starts[begin:end], counts[begin:end])
            ]
            yield self._confirm(
                text, np.repeat(candidates[begin:end], counts[begin:end]), patterns
            )

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate window positions, i.e. those with a shift of zero."""
        n_windows = len(text) - self.window + 1
        cursors = np.arange(0, n_windows, LANE_LENGTH)
        lane_ends = np.minimum(cursors + LANE_LENGTH, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(text, cursors + self.window - self.block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < lane_ends
            cursors = cursors[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.concatenate(candidates)

    def _confirm(
        self, text: np.ndarray, positions: np.ndarray, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        in_bounds = positions + self.lengths[patterns] <= len(text)
        positions = positions[in_bounds]
        patterns = patterns[in_bounds]
        for step in range(int(self.lengths[patterns].max(initial=0))):
            offsets = np.minimum(step, self.lengths[patterns] - 1)
            is_match = (
                text[positions + offsets]
                == self.symbols[self.starts[patterns] + offsets]
            )
            positions = positions[is_match]
            patterns = patterns[is_match]
        return positions, patterns

    def _block_hashes(self, text: np.ndarray, positions: np.ndarray) -> np.ndarray:
        hashes = text[positions]
        for step in range(1, self.block):
            hashes = extend_hash(hashes, text[positions + step])
        return splitmix64(hashes)

    def _slots(self, text: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._block_hashes(text, positions) >> np.uint64(64 - self.table_bits)

    def _bucket_keys(self, text: np.ndarray, positions: np.ndarray) -> np.ndarray:
        suffixes = self._block_hashes(text, positions + self.window - self.block)
        return (
            suffixes & ~_LOW_32_BITS_MASK
            | self._block_hashes(text, positions) & _LOW_32_BITS_MASK
        )
