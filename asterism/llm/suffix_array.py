"""Suffix arrays and longest common prefix (LCP) arrays for batches of symbol sequences."""

import numpy as np

from asterism.llm.arrays import offsets_to_row_indices, run_offsets

# Limits the number of symbol pairs read ahead in one step of a prefix comparison.
_MAX_LOOKAHEAD = 1 << 20


def longest_repeat_lengths(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position, per sequence.

    This is the depth of the innermost LCP interval containing the position's suffix, i.e. the
    larger of its LCP values with its two neighbours in the suffix array.
    """
    text, positions = _concat_sequences(symbols, offsets)
    suffixes = build_suffix_array(text)
    lcp = np.append(build_lcp_array(text, suffixes), 0)
    lengths = np.empty(len(text), np.int64)
    lengths[suffixes] = np.maximum(lcp[:-1], lcp[1:])
    return lengths[positions]


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be unique.

    Uses prefix doubling and re-sorts only the suffixes that are still tied. In natural-language
    text, very few ties remain after three iterations.
    """
    suffixes, ranks = np.empty((2, len(text)), np.int64)
    tied = slots = np.arange(len(text))
    keys, prefix_len = text, 1
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        group_offsets = run_offsets(keys[order])
        sizes = np.diff(group_offsets)
        suffixes[slots] = tied
        ranks[tied] = np.repeat(slots[group_offsets[:-1]], sizes)
        is_tied = np.repeat(sizes > 1, sizes)
        tied, slots = tied[is_tied], slots[is_tied]
        keys = ranks[tied] * len(text) + ranks[tied + prefix_len]
        prefix_len = 2 * prefix_len
    return suffixes


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each sorted suffix and its predecessor.

    If adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the
    suffixes starting one position earlier. Only the remaining (irreducible) pairs are compared,
    which takes O(n log n) steps in the worst case (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    previous, current = suffixes[:-1], suffixes[1:]
    irreducible = text[previous - 1] != text[current - 1]
    previous = previous[irreducible]
    current = current[irreducible]
    ends = np.arange(len(text))
    ends[current] += _match_lengths(text, previous, current)
    return np.maximum.accumulate(ends)[suffixes] - suffixes


def _concat_sequences(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate sequences, giving each a disjoint alphabet and a unique end sentinel.

    Returns the combined text and the position of each input symbol in it.
    """
    sequence_ids = np.arange(len(offsets) - 1)
    text = np.repeat(
        sequence_ids * (int(symbols.max(initial=0)) + 2), np.diff(offsets) + 1
    )
    positions = np.arange(len(symbols)) + offsets_to_row_indices(offsets)
    text[positions] += symbols + 1
    return text, positions


def _match_lengths(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    active, stride = np.flatnonzero(text[left] == text[right]), 1
    while len(active):
        stride = max(1, min(2 * stride, _MAX_LOOKAHEAD // len(active)))
        lookahead = lengths[active, None] + np.arange(stride)
        lhs, rhs = (
            text.take(pos[active, None] + lookahead, mode="clip")
            for pos in (left, right)
        )
        mismatches = lhs != rhs
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch]
    return lengths
