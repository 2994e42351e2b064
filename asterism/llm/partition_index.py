"""Task-local index for candidate generation and verification in a set similarity join."""

import numpy as np

from asterism.llm import arrays
from asterism.llm.shingles import PartitionScheme, ShingleSets, get_size_band


class PartitionIndex:
    """Inverted indexes over segment subsets and their single-token deletions.

    Only sets flagged in ``is_resident`` are indexed. For each segment, a probe can skip it, look up
    equal subsets, or also look up subsets that differ by one token. A set that is not found then
    differs from the probe by at least 0, 1 or 2 tokens in that segment. Any allocation that sums to
    more differences than the threshold allows has no false negatives, so the probe picks the one
    with the shortest posting lists. Only sets in the same tile are compared.
    """

    def __init__(
        self,
        scheme: PartitionScheme,
        sets: ShingleSets,
        bands: np.ndarray,
        tiles: np.ndarray,
        is_resident: np.ndarray,
    ) -> None:
        self.scheme = scheme
        self.bands = bands
        self.is_resident = is_resident
        self.offsets = sets.offsets
        self.sizes = sets.sizes
        self.segments, self.firsts = scheme.segment_numbers(sets, bands)

        # Signatures are additive, so a token can be deleted by subtracting it.
        set_indices = arrays.offsets_to_row_indices(self.firsts)
        segment_indices = np.arange(len(set_indices)) - self.firsts[set_indices]
        self.subsets = arrays.splitmix64(
            arrays.extend_hash(tiles[set_indices], segment_indices)
        )
        np.add.at(self.subsets, self.segments, sets.tokens)
        self.deletions = self.subsets[self.segments] - sets.tokens
        self.subset_lists = _InvertedIndex(self.subsets, set_indices, is_resident)
        self.deletion_lists = _InvertedIndex(
            self.deletions, set_indices[self.segments], is_resident
        )

        vocabulary, self.tokens = np.unique(sets.tokens, return_inverse=True)
        self.marks = np.full(len(vocabulary), -1, np.int32)

    def candidates(self, probe: int) -> np.ndarray:
        """Return the indexed sets in the cheapest posting lists guaranteed to cover all matches."""
        token_slice = slice(self.offsets[probe], self.offsets[probe + 1])
        subsets = self.subsets[self.firsts[probe] : self.firsts[probe + 1]]
        segments = self.segments[token_slice] - self.firsts[probe]
        exact_ranges = self.subset_lists.locate(subsets)
        insertion_ranges = self.deletion_lists.locate(subsets)
        deletion_ranges = self.subset_lists.locate(self.deletions[token_slice])

        levels = allocate_probe_levels(
            exact_ranges[1] - self.is_resident[probe],
            insertion_ranges[1]
            + np.bincount(segments, deletion_ranges[1], len(subsets)),
            self.scheme.max_differences(self.sizes[probe]) + 1,
        )
        is_candidate = np.zeros(len(self.sizes), bool)
        for index, (starts, lengths), mask in (
            (self.subset_lists, exact_ranges, levels >= 1),
            (self.deletion_lists, insertion_ranges, levels == 2),
            (self.subset_lists, deletion_ranges, levels[segments] == 2),
        ):
            is_candidate[
                index.owners[arrays.concat_ranges(starts[mask], lengths[mask])]
            ] = True
        return np.flatnonzero(is_candidate)

    def verify(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates similar to the probe whose pair belongs to this size band."""
        probe_size = self.sizes[probe]
        min_sizes = np.minimum(self.sizes[candidates], probe_size)
        can_match = self.scheme.are_similar(
            min_sizes, self.sizes[candidates] + probe_size
        )
        candidates = candidates[
            can_match & (get_size_band(min_sizes) == self.bands[probe])
        ]

        sizes = self.sizes[candidates]
        self.marks[self.tokens[self.offsets[probe] : self.offsets[probe + 1]]] = probe
        is_shared = (
            self.marks[
                self.tokens[arrays.concat_ranges(self.offsets[candidates], sizes)]
            ]
            == probe
        )
        overlaps = arrays.row_sums(is_shared, arrays.lengths_to_offsets(sizes))
        return candidates[self.scheme.are_similar(overlaps, sizes + probe_size)]


def allocate_probe_levels(
    level1_costs: np.ndarray, level2_costs: np.ndarray, total: int
) -> np.ndarray:
    """Assign each segment a probe level of 0, 1 or 2, with the levels summing to ``total``.

    Levels are raised greedily, cheapest increment first.
    """
    marginal_costs = np.stack(
        [level1_costs, np.maximum(level1_costs, level2_costs)], axis=1
    )
    selected = np.argsort(marginal_costs.ravel(), kind="stable")[:total]
    return np.bincount(selected // 2, minlength=len(level1_costs))


class _InvertedIndex:
    def __init__(
        self, signatures: np.ndarray, set_indices: np.ndarray, is_indexed: np.ndarray
    ) -> None:
        positions = np.flatnonzero(is_indexed[set_indices])
        positions = positions[np.argsort(signatures[positions])]
        self.signatures = signatures[positions]
        self.owners = set_indices[positions]

    def locate(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return arrays.equal_ranges(self.signatures, signatures)
