"""The frequent-word vocabulary of an n-gram model, bounded in size and held by every task.

Frequent words are used to assign trigrams to shards, and are serialized as compact ids while other
words are serialized as hashes. The choice of frequent words does not affect any score.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from asterism.llm import arrays
from asterism.llm.ngrams import Ngrams
from asterism.llm.texts import Words, split_words

# RARE never appears in an n-gram. It identifies the shard range that rare words are spread over.
START, END, RARE, FIRST_WORD = range(4)
# Maximum number of frequent words that fit in a broadcast, at 16 bytes each.
MAX_WORDS = (1 << 21) - FIRST_WORD
# Additive smoothing for the unigram distribution, applied to every token and one unknown token.
PSEUDO_COUNT = 0.1


class CorpusTotals(NamedTuple):
    """Size statistics of a training corpus. Each document's end marker counts as a token."""

    n_docs: int
    n_tokens: int
    n_types: int
    n_shards: int


def split_lowercase_words(texts: pa.Array) -> Words:
    """Tokenize texts for the model by lowercasing A-Z and splitting on ASCII whitespace."""
    return split_words(pc.ascii_lower(texts))


class Lexicon:
    """Maps words to ids and shards, given the frequent words' ``hashes`` and ``counts`` in id order."""

    def __init__(
        self, hashes: np.ndarray, counts: np.ndarray, totals: tuple[int, ...]
    ) -> None:
        n_docs, n_tokens, n_types, self.n_shards = totals
        self.by_hash = np.argsort(hashes)
        self.hashes = hashes[self.by_hash]

        n_rare = n_tokens - n_docs - int(counts.sum())
        self.counts = np.concatenate([[0, n_docs, 0], counts])
        self.first_rare = len(self.counts)
        self.mass = n_tokens + PSEUDO_COUNT * (n_types + 1)

        # Range partitioning: each word gets a range as wide as its count, and shards cover equal
        # ranges. A word too frequent for one shard is split by the preceding word.
        self.widths = np.concatenate([[n_docs, 0, n_rare], counts]).clip(min=1)
        self.places = arrays.lengths_to_offsets(self.widths)
        self.stretch = -(-int(self.places[-1]) // self.n_shards)

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return smoothed unigram probabilities for tokens with the given training counts."""
        return (counts + PSEUDO_COUNT) / self.mass

    def trigrams(self, texts: pa.Array) -> tuple[Ngrams, np.ndarray]:
        """Return the trigram ending at each word or end marker, and the index of its text."""
        words = split_lowercase_words(texts)
        hashes = words.distinct_hashes().view(np.int64)
        order = np.argsort(hashes)
        positions = arrays.find_sorted(self.hashes, hashes[order])
        ids = np.empty(len(hashes), np.int64)
        rare_indices = order[positions < 0]
        ids[rare_indices] = self.first_rare + np.arange(len(rare_indices))
        ids[order[positions >= 0]] = (
            FIRST_WORD + self.by_hash[positions[positions >= 0]]
        )
        ids = ids[words.codes]

        offsets = words.offsets + np.arange(len(texts) + 1)
        w = np.insert(ids, words.offsets[1:], END)
        v = np.roll(w, 1)
        v[offsets[:-1]] = START
        u = np.roll(v, 1)
        u[offsets[:-1]] = START
        trigrams = Ngrams(np.stack([v, u, w]), hashes[rare_indices], self.first_rare)
        return trigrams, arrays.offsets_to_row_indices(offsets)

    def shards_of(self, trigrams: Ngrams) -> np.ndarray:
        """Return each trigram's shard, co-locating those with the same context or rare ``v``."""
        runs = arrays.run_offsets(*trigrams.ids[:2])
        v, u = trigrams.ids[:2].take(runs[:-1], axis=1)
        is_rare = v >= self.first_rare
        v, seeds = np.where(is_rare, RARE, v), np.where(is_rare, v, u)
        rare_indices = np.flatnonzero(seeds >= self.first_rare)
        seeds[rare_indices] = trigrams.rare[seeds[rare_indices] - self.first_rare]
        salts = (arrays.splitmix64(seeds) >> np.uint64(1)).view(np.int64)
        return np.repeat(
            (self.places[v] + salts % self.widths[v]) // self.stretch, np.diff(runs)
        )

    def shared_words(self, shard: int) -> list[int]:
        """Return the ids of the words (at most two) whose ranges cross this shard's boundaries."""
        boundaries = self.stretch * np.array([shard, shard + 1])
        boundaries = boundaries[boundaries < self.places[-1]]
        words = np.searchsorted(self.places, boundaries, "right") - 1
        return np.unique(
            words[(self.places[words] < boundaries) & (words != RARE)]
        ).tolist()
