"""One shard of a trigram model as an Elias-Fano trie (after Pibiri and Venturini, 2017).

For trigrams ``(u, v, w)``, the levels are::

    words v ── bigrams: the successors w of v
            └─ contexts: the predecessors u of v ── trigrams: the successors w of (u, v)

A trigram stores ``w`` relative to its context, as its rank among the successors of ``v``, which is
far smaller than a word id. Nodes store interpolated Kneser-Ney terms, each quantized to one byte:
``p(w | context) = probability(context, w) + backoff(context) * p(w | shorter context)``.

Rare word ids are local to each file, which stores the corresponding hashes.
"""

from collections.abc import Mapping

import numpy as np

from asterism.llm import arrays, elias_fano
from asterism.llm.elias_fano import EliasFano
from asterism.llm.ngrams import Ngrams
from asterism.sources import binary_files

# 256 quantization levels for probabilities from 1 down to 1e-16, with the finest steps near 1.
_LOG10_RANGE = 16
_PROBABILITY_CODEBOOK = 10.0 ** (-_LOG10_RANGE * (np.arange(256) / 255) ** 2)

_SEQUENCE_SECTIONS = (
    "words",
    "bigram_pointers",
    "bigram_labels",
    "context_pointers",
    "context_labels",
    "trigram_pointers",
    "trigram_labels",
    "rare_totals",
)
_VALUE_SECTIONS = (
    "word_backoffs",
    "bigram_probabilities",
    "context_backoffs",
    "trigram_probabilities",
)
_SECTIONS = (*_SEQUENCE_SECTIONS, *_VALUE_SECTIONS, "rare_hashes")


def extract_bigrams(trigrams: Ngrams) -> tuple[Ngrams, np.ndarray]:
    """Return the sorted distinct bigrams ``(v, w)`` and each trigram's index into them."""
    return trigrams._replace(ids=trigrams.ids[::2]).distinct()


def bigram_sections(
    bigrams: Ngrams, counts: np.ndarray, discount: float
) -> dict[str, np.ndarray]:
    """Build the word and bigram levels from sorted distinct bigrams and continuation counts."""
    v, w = bigrams.ids
    pointers = arrays.run_offsets(v)
    probabilities, backoffs = _smooth(counts, pointers, discount)
    return {
        "rare_hashes": bigrams.rare.astype("<i8").view(np.uint8),
        "words": elias_fano.encode(v[pointers[:-1]]),
        "word_backoffs": backoffs,
        "bigram_probabilities": probabilities,
        **_level_sections("bigram", pointers, w),
    }


def trigram_sections(
    trigrams: Ngrams, counts: np.ndarray, bigram_positions: np.ndarray, discount: float
) -> dict[str, np.ndarray]:
    """Build the context and trigram levels from sorted distinct trigrams.

    ``bigram_positions`` is the inverse index returned by :func:`extract_bigrams`.
    """
    v, u, _ = trigrams.ids
    pointers = arrays.run_offsets(v, u)
    word_runs = arrays.run_offsets(v)
    probabilities, backoffs = _smooth(counts, pointers, discount)
    first_bigrams = np.minimum.reduceat(bigram_positions, word_runs[:-1])
    ranks = bigram_positions - np.repeat(first_bigrams, np.diff(word_runs))
    return {
        "context_backoffs": backoffs,
        "trigram_probabilities": probabilities,
        **_level_sections(
            "context", arrays.run_offsets(v[pointers[:-1]]), u[pointers[:-1]]
        ),
        **_level_sections("trigram", pointers, ranks),
    }


def rare_word_sections(hashes: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Build the sections of a file that stores only word counts, keyed by sorted hash."""
    return {
        "rare_hashes": hashes.astype("<i8").view(np.uint8),
        "rare_totals": elias_fano.encode(arrays.lengths_to_offsets(counts)),
    }


def write_trie(location: str, sections: Mapping[str, np.ndarray]) -> None:
    """Write an offset header followed by the sections, each aligned to eight bytes."""
    contents = [sections.get(name, np.empty(0, np.uint8)) for name in _SECTIONS]
    aligned = [np.pad(content, (0, -len(content) % 8)) for content in contents]
    offsets = 8 * (len(_SECTIONS) + 1) + arrays.lengths_to_offsets(
        [len(content) for content in aligned]
    )
    with binary_files.create(location) as sink:
        for content in (offsets.astype("<i8"), *aligned):
            sink.write(content.tobytes())


class Trie:
    """A memory-mapped trie file. Lookups return -1 for missing nodes."""

    def __init__(self, location: str) -> None:
        mapped = np.asarray(binary_files.memory_map(location))
        offsets = mapped[: 8 * (len(_SECTIONS) + 1)].view("<i8")
        self.sections = dict(
            zip(_SECTIONS, np.split(mapped, offsets)[1:-1], strict=True)
        )
        self.sequences = {
            name: EliasFano(self.sections[name])
            for name in _SEQUENCE_SECTIONS
            if len(self.sections[name])
        }
        self.rare = self.sections["rare_hashes"].view("<i8")

    def bigram_step(
        self, ids: np.ndarray, unigram: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``p(w | v) / p(w)`` and the rank of ``w`` among the successors of ``v``.

        ``ids`` holds trigrams in this file's local ids. ``unigram`` is ``p(w)``, which affects the
        ratio only where the file contains ``(v, w)``.
        """
        v, _, w = ids
        word_nodes = self._word_nodes(v)
        nodes, ranks = self._children("bigram", word_nodes, w)
        backoff = self._values("word_backoffs", word_nodes, 1.0)
        return (
            self._values("bigram_probabilities", nodes, 0.0) / unigram + backoff,
            ranks,
        )

    def trigram_step(
        self,
        ids: np.ndarray,
        unigram: np.ndarray,
        bigram: np.ndarray,
        ranks: np.ndarray,
    ) -> np.ndarray:
        """Return ``p(w | u, v) / p(w)``, given the results of :meth:`bigram_step`."""
        runs = arrays.run_offsets(*ids[:2])
        v, u = ids[:2].take(runs[:-1], axis=1)
        contexts = np.repeat(
            self._children("context", self._word_nodes(v), u)[0], np.diff(runs)
        )
        nodes, _ = self._children("trigram", np.where(ranks < 0, -1, contexts), ranks)
        backoff = self._values("context_backoffs", contexts, 1.0)
        return (
            self._values("trigram_probabilities", nodes, 0.0) / unigram
            + backoff * bigram
        )

    def rare_word_counts(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the counts stored by :func:`rare_word_sections`; 0 for any other word."""
        indices = arrays.find_sorted(self.rare, hashes)
        counts = np.zeros(len(hashes), np.int64)
        totals = self.sequences["rare_totals"]
        counts[indices >= 0] = (
            totals[indices[indices >= 0] + 1] - totals[indices[indices >= 0]]
        )
        return counts

    def _word_nodes(self, ids: np.ndarray) -> np.ndarray:
        runs = arrays.run_offsets(ids)
        nodes, is_found = self.sequences["words"].successor(ids[runs[:-1]])
        return np.repeat(np.where(is_found, nodes, -1), np.diff(runs))

    def _children(
        self, level: str, parents: np.ndarray, target_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each parent's child node with the target label, and its rank among siblings."""
        pointers = self.sequences[f"{level}_pointers"]
        labels = self.sequences[f"{level}_labels"]
        valid_indices = np.flatnonzero(parents >= 0)
        runs = arrays.run_offsets(parents[valid_indices])
        run_parents = parents[valid_indices[runs[:-1]]]
        start, end = pointers[run_parents], pointers[run_parents + 1]
        start, end, base = (
            np.repeat(part, np.diff(runs)) for part in (start, end, labels[start])
        )
        positions, is_equal = labels.successor(base + target_labels[valid_indices] + 1)

        is_found = is_equal & (positions <= end)
        nodes, ranks = np.full((2, len(parents)), -1)
        nodes[valid_indices[is_found]] = positions[is_found] - 1
        ranks[valid_indices[is_found]] = positions[is_found] - 1 - start[is_found]
        return nodes, ranks

    def _values(self, section: str, nodes: np.ndarray, default: float) -> np.ndarray:
        values = np.full(len(nodes), default)
        valid_indices = np.flatnonzero(nodes >= 0)
        values[valid_indices] = _PROBABILITY_CODEBOOK[
            self.sections[section][nodes[valid_indices]]
        ]
        return values


def _level_sections(
    level: str, pointers: np.ndarray, labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Encode the pointers and labels of one trie level.

    Each parent's sorted child labels are offset by the preceding value, so that the sequence
    stays monotonic.
    """
    gaps = np.diff(labels, prepend=0)
    gaps[pointers[:-1]] = labels[pointers[:-1]] + 1
    return {
        f"{level}_pointers": elias_fano.encode(pointers),
        f"{level}_labels": elias_fano.encode(arrays.lengths_to_offsets(gaps)),
    }


def _bigram_keys(trigrams: np.ndarray) -> np.ndarray:
    return trigrams >> 2 * ID_BITS << ID_BITS | trigrams & ID_MASK


def _smooth(
    counts: np.ndarray, pointers: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    totals = arrays.row_sums(counts, pointers)
    n_children = np.diff(pointers)
    discounted = (counts - discount) / np.repeat(totals, n_children)
    return _quantise(discounted), _quantise(discount * n_children / totals)


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    codes = 255 * np.sqrt(np.log10(probabilities) / -_LOG10_RANGE)
    return np.minimum(np.rint(codes), 255).astype(np.uint8)
