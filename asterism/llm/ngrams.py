"""N-gram batches that give every word a unique id, regardless of vocabulary size.

Frequent words have global ids. Rare words are identified by a 64-bit hash and get batch-local ids
in hash order, so n-grams have the same sort order in every batch.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from asterism.llm import arrays, parcels


class Ngrams(NamedTuple):
    """A batch of n-grams encoded as word ids.

    ``ids`` has the rows ``v, u, w`` for trigrams ``(u, v, w)``, and ``v, w`` for bigrams.
    The id ``first_rare + i`` refers to the word whose hash is ``rare[i]``.
    """

    ids: np.ndarray
    rare: np.ndarray
    first_rare: int

    @classmethod
    def concatenate(cls, parts: Sequence["Ngrams"]) -> "Ngrams":
        """Concatenate one or more batches, remapping rare words to a shared id space."""
        rare, inverse = np.unique(
            np.concatenate([part.rare for part in parts]), return_inverse=True
        )
        offsets = arrays.lengths_to_offsets([len(part.rare) for part in parts])[1:-1]
        ids = list(map(cls.renumbered, parts, np.split(inverse, offsets)))
        return cls(np.concatenate(ids, axis=1), rare, parts[0].first_rare)

    @classmethod
    def unseal(cls, payload: bytes, first_rare: int) -> tuple["Ngrams", np.ndarray]:
        """Deserialize a payload from :meth:`seal` into its n-grams and values."""
        rare, values, deltas, *rest = parcels.unseal(payload)
        pairs = np.cumsum(deltas)
        width = (first_rare + len(rare)).bit_length()
        ids = np.stack([pairs >> width, pairs & ((1 << width) - 1), *rest])
        return cls(ids, rare, first_rare), values

    def seal(self, values: np.ndarray) -> bytes:
        """Serialize sorted n-grams with one value each, dropping unreferenced hashes."""
        ids = self.ids.flatten()
        rare_positions = np.flatnonzero(ids >= self.first_rare)
        referenced, inverse = np.unique(
            ids[rare_positions] - self.first_rare, return_inverse=True
        )
        ids[rare_positions] = self.first_rare + inverse
        first, second, *rest = ids.reshape(self.ids.shape)
        pairs = first << (self.first_rare + len(referenced)).bit_length() | second
        return parcels.seal(
            self.rare[referenced], values, np.diff(pairs, prepend=0), *rest
        )

    def take(self, positions: np.ndarray) -> "Ngrams":
        """Select the n-grams at ``positions``, keeping the same word ids."""
        return self._replace(ids=self.ids.take(positions, axis=1))

    def renumbered(self, rare_indices: np.ndarray) -> np.ndarray:
        """Return the ids remapped for a batch that stores ``rare[i]`` at ``rare_indices[i]``."""
        ids = self.ids.flatten()
        rare_positions = np.flatnonzero(ids >= self.first_rare)
        ids[rare_positions] = (
            self.first_rare + rare_indices[ids[rare_positions] - self.first_rare]
        )
        return ids.reshape(self.ids.shape)

    def sorted_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort indices and the offsets of each run of equal n-grams in that order."""
        keys, *rest = self.ids
        for ids in rest:
            width = int(ids.max(initial=0)).bit_length()
            # If packing another id would overflow, switch to dense ranks, which preserve order.
            if int(keys.max(initial=0)).bit_length() + width > 63:
                _, keys = np.unique(keys, return_inverse=True)
            keys = keys << width | ids
        order = np.argsort(keys)
        return order, arrays.run_offsets(keys[order])

    def distinct(self) -> tuple["Ngrams", np.ndarray]:
        """Return the sorted distinct n-grams and each input n-gram's index into them."""
        order, runs = self.sorted_runs()
        inverse = np.empty_like(order)
        inverse[order] = arrays.offsets_to_row_indices(runs)
        return self.take(order[runs[:-1]]), inverse
