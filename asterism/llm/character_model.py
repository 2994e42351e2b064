"""Interpolated Kneser-Ney character models, stored as sorted arrays of n-gram hashes."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from asterism.llm import arrays
from asterism.llm.texts import code_points

_SPACE = ord(" ")
# Fallback probability for characters unseen in training: roughly uniform over all Unicode letters.
UNSEEN_PROBABILITY = 1 / 150_000


class CharNgrams(NamedTuple):
    """Dictionary-encoded n-grams, one ending at each character. ``codes`` indexes ``distinct``."""

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and non-letters to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    letters = np.flatnonzero(np.strings.isalpha(characters))
    table = np.full(len(characters), _SPACE, np.uint32)
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table


def extract_char_ngrams(
    texts: pa.Array, order: int, folding_table: np.ndarray
) -> CharNgrams:
    """Extract character n-grams, collapsing the non-letters after each word into one space.

    Texts are left-padded with spaces. A text with no letters yields no n-grams.
    """
    points, offsets = code_points(texts)
    starts = offsets[:-1]
    folded = np.insert(folding_table[points], np.repeat(starts, order), _SPACE)
    padding = arrays.concat_ranges(
        starts + order * np.arange(len(texts)), np.full(len(texts), order)
    )

    is_scored = folded != _SPACE
    is_scored[1:] |= folded[:-1] != _SPACE
    is_scored[padding] = False
    keep_mask = is_scored.copy()
    keep_mask[padding] = True
    lengths = arrays.row_sums(is_scored, np.append(padding[::order], len(folded)))
    characters = folded[keep_mask]
    positions = np.flatnonzero(is_scored[keep_mask])

    hashes = characters.astype(np.uint64)
    for lag in range(1, order):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes[lag:] += characters[:-lag]
    encoded = pa.array(hashes[positions]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    end_positions = np.empty(len(encoded.dictionary), np.int64)
    end_positions[codes] = positions
    distinct = characters[end_positions[:, None] + np.arange(1 - order, 1)]
    return CharNgrams(distinct, codes, arrays.lengths_to_offsets(lengths))


class CharacterModel(NamedTuple):
    """``p(c | context) = probability(context c) + backoff(context) * p(c | shorter context)``."""

    gram_hashes: np.ndarray
    probabilities: np.ndarray
    context_hashes: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Fit a model to distinct n-grams and their counts. Lower orders use continuation counts."""
        levels = []
        while ngrams.shape[1]:
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = np.clip(n1 / max(n1 + 2 * n2, 1), 0.1, 0.9)
            contexts, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            backoffs = discount * np.bincount(context_ids) / totals
            probs = (counts - discount) / totals[context_ids]
            levels.append((_hash_ngrams(ngrams), probs, contexts, backoffs))
            suffix_hashes = _hash_ngrams(ngrams[:, 1:])
            _, first_idx, counts = np.unique(
                suffix_hashes, return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]
        hashes, probs, contexts, backoffs = map(
            np.concatenate, zip(*levels, strict=True)
        )
        gram_order = np.argsort(hashes)
        ctx_order = np.argsort(contexts)
        return cls(
            hashes[gram_order],
            probs[gram_order],
            contexts[ctx_order],
            backoffs[ctx_order],
        )


def cross_entropies(models: list[CharacterModel], ngrams: CharNgrams) -> np.ndarray:
    """Return bits per character for each text and model, or 0 for texts with no letters."""
    levels = [
        [
            np.unique(_hash_ngrams(part), return_inverse=True)
            for part in (suffix[:, :-1], suffix)
        ]
        for suffix in (
            ngrams.distinct[:, -n:] for n in range(1, ngrams.distinct.shape[1] + 1)
        )
    ]
    bits = []
    for model in models:
        probs = np.full(len(ngrams.distinct), UNSEEN_PROBABILITY)
        for context_keys, ngram_keys in levels:
            probs *= _look_up(model.context_hashes, model.backoffs, *context_keys, 1.0)
            probs += _look_up(model.gram_hashes, model.probabilities, *ngram_keys, 0.0)
        bits.append(
            arrays.row_sums(np.log2(1 / probs)[ngrams.codes], ngrams.offsets, float)
        )
    return np.stack(bits, axis=1) / np.maximum(np.diff(ngrams.offsets), 1)[:, None]


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for characters in ngrams.T:
        hashes = arrays.extend_hash(hashes, characters)
    return hashes.view(np.int64)


def _look_up(
    keys: np.ndarray,
    values: np.ndarray,
    queries: np.ndarray,
    inverse: np.ndarray,
    default: float,
) -> np.ndarray:
    indices = arrays.find_sorted(keys, queries)
    return np.where(indices >= 0, values[indices], default)[inverse]
