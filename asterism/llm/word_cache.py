"""Per-word result cache for tokenizers whose tokens never span a word boundary."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from asterism.llm.texts import Words, text_bytes

# Cache size limit per Python worker. When exceeded, the most recently added words are evicted.
# Adding words copies the cache, so peak memory usage is a few times this limit.
MAX_CACHE_BYTES = 16 << 20


class WordCache:
    """Memoizes ``compute``, which maps an array of words to an array of values."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self.compute = compute
        self.words = pa.array([], pa.large_string())
        self.values = compute(self.words)

    def __call__(self, distinct_words: pa.LargeStringArray) -> pa.Array:
        """Return the value for each of ``distinct_words``, computing only the cache misses."""
        # Hashing the few requested words and scanning the cache is faster than the reverse.
        request_indices = (
            pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        slots = np.full(len(distinct_words), -1)
        slots[request_indices[hits]] = hits

        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self.words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self.values = pa.concat_arrays([self.values, self.compute(new_words)])
        self.words = pa.concat_arrays([self.words, new_words])
        result = self.values.take(slots)
        while (
            len(self.words) and self.words.nbytes + self.values.nbytes > MAX_CACHE_BYTES
        ):
            half = len(self.words) // 2
            self.words, self.values = self.words[:half], self.values[:half]
        return result


def split_before_spaces(texts: pa.Array, whitespace: str | None) -> Words:
    """Split texts losslessly before each space not preceded by a character in ``whitespace``.

    If ``whitespace`` is ``None``, each non-empty text is kept as a single word.
    """
    data, text_offsets = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if whitespace is not None:
        spaces = np.flatnonzero(data == ord(" "))
        is_boundary[spaces[~follows_any(data, spaces, whitespace)]] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.cut(data, boundaries, np.searchsorted(boundaries, text_offsets))


def follows_any(data: np.ndarray, positions: np.ndarray, characters: str) -> np.ndarray:
    """Return whether each position in UTF-8 bytes immediately follows one of ``characters``."""
    utf8_sequences = [character.encode() for character in characters]
    follows = np.zeros(len(positions), bool)
    preceding = np.zeros(len(positions), np.uint32)
    for width in range(1, max(map(len, utf8_sequences)) + 1):
        preceding |= data.take(positions - width, mode="clip").astype(
            np.uint32
        ) << 8 * (width - 1)
        targets = [
            int.from_bytes(seq, "big") for seq in utf8_sequences if len(seq) == width
        ]
        follows |= np.isin(preceding, np.array(targets, np.uint32))
    return follows
