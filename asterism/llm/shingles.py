"""Word-shingle sets, partitioned into segments of the hash space.

Two similar sets differ in only a few tokens. If there are more segments than differing tokens,
the sets must match exactly on some segments (Deng, Li, Wen and Feng, 2015).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from asterism.llm import arrays
from asterism.llm.texts import split_words

# Inclusive upper bounds of the size bands. Small sets share one band with plenty of segments.
BAND_ENDS = np.ceil(192 * 1.5 ** np.arange(40)).astype(np.int64)
# Target ratio of expected non-empty segments to required probes for the largest set in a band.
_HEADROOM = 1.25


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes, stored as a flat array with offsets."""

    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> "ShingleSets":
        """Build each text's set of lowercased ``n``-word shingles. A shorter text yields one."""
        words = split_words(pc.ascii_lower(texts))
        hashes = words.distinct_hashes()[words.codes]
        lengths = np.diff(words.offsets)
        # Zero-pad each text so that short texts still produce a full shingle.
        padded = np.insert(hashes, np.repeat(words.offsets[1:], n), 0)
        starts = words.offsets[:-1] + n * np.arange(len(texts))
        counts = np.maximum(lengths - n + 1, lengths > 0)
        return cls(
            *arrays.sorted_unique_per_range(
                arrays.window_hashes(padded, n), starts, counts
            )
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each set."""
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        return arrays.row_sums(
            arrays.splitmix64(self.tokens), self.offsets, np.uint64
        ).view(np.int64)

    def take(self, rows: np.ndarray) -> "ShingleSets":
        """Return the sets at the given row indices."""
        sizes = self.sizes[rows]
        tokens = self.tokens[arrays.concat_ranges(self.offsets[rows], sizes)]
        return ShingleSets(tokens, arrays.lengths_to_offsets(sizes))


class PartitionScheme:
    """Partitions ``n``-word shingle sets to find pairs with Jaccard similarity >= ``min_percent``.

    A pair is matched in the size band of its smaller set, so each set is also assigned to the
    lower bands that could contain a match.
    """

    def __init__(self, n: int, min_percent: int) -> None:
        if n < 1 or not 50 < min_percent <= 100:
            raise ValueError(
                "n must be positive, and min_percent above 50 and at most 100"
            )
        self.n, self.min_percent = n, min_percent
        self.n_segments = np.array(
            [self._segments_for(end) for end in BAND_ENDS.tolist()]
        )

    def max_differences(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum number of tokens by which a set can differ from any similar set."""
        return sizes * (100 - self.min_percent) // self.min_percent

    def are_similar(self, overlaps: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        """Return whether each pair of sets meets the Jaccard similarity threshold."""
        return 100 * overlaps >= self.min_percent * (total_sizes - overlaps)

    def memberships(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every (set index, band) where a set could have a match, skipping empty sets."""
        min_bands = get_size_band(-(-sizes * self.min_percent // 100))
        counts = np.where(sizes > 0, get_size_band(sizes) - min_bands + 1, 0)
        return np.repeat(np.arange(len(sizes)), counts), arrays.concat_ranges(
            min_bands, counts
        )

    def segment_numbers(
        self, sets: ShingleSets, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's segment index across all sets, and each set's segment offset."""
        counts = self.n_segments[bands]
        offsets = arrays.lengths_to_offsets(counts)
        local_idx = (sets.tokens >> np.uint64(34)).view(np.int64) * np.repeat(
            counts, sets.sizes
        ) >> 30
        return local_idx + np.repeat(offsets[:-1], sets.sizes), offsets

    def filled_segments(
        self, sets: ShingleSets, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token sum of each non-empty segment, and per-set offsets into those sums."""
        runs = arrays.run_offsets(self.segment_numbers(sets, bands)[0])
        return arrays.row_sums(sets.tokens, runs, np.uint64), np.searchsorted(
            runs, sets.offsets
        )

    def _segments_for(self, size: int) -> int:
        count = n_probes = self.max_differences(size) + 1
        while (
            -count * math.expm1(-size / count) < _HEADROOM * n_probes
            and count < 4 * size
        ):
            count = math.ceil(1.02 * count)
        return count


def get_size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band index for each set size."""
    return np.searchsorted(BAND_ENDS, sizes)
