"""Document scoring with a sharded trigram model. Each task loads only one shard at a time.

Each text slice sends one serialized lookup request per shard, containing that shard's trigrams.
Shards return per-document partial sums, which are then aggregated by slice.

A token's probability is ``p(w)`` times its lift, ``p(w | u, v) / p(w)``. The lift depends on the
count of ``w`` only if it followed ``v`` in training, in which case the shard has that count. For a
rare word, ``p(w)`` comes from the word's own shard, which receives the next trigram.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterism.llm import arrays, parcels
from asterism.llm.columns import select_id_and_text
from asterism.llm.lexicon import Lexicon
from asterism.llm.ngram_model import NgramModel, serialize_by_shard
from asterism.llm.ngram_trie import Trie
from asterism.llm.ngrams import Ngrams
from asterism.llm.texts import text_slices

# Approximate number of request payload bytes that a task processes at once.
ANSWER_BYTES = 1 << 19
# Broadcast the shard table (about 200 bytes per shard) if it has at most this many shards.
MAX_BROADCAST_SHARDS = 100_000

# Fixed-point units for log probabilities and log lifts, so that sums are order-independent.
_UNIGRAM_UNIT, _TRIGRAM_UNIT = 2.0**-32, 2.0**-12

_ROSTER = "array<struct<doc_id: long, n_tokens: long, n_known: long, cost: long>>"
_QUESTIONS = f"shard long, slice long, parcel binary, roster {_ROSTER}"
_ANSWERS = f"slice long, parcel binary, roster {_ROSTER}"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def score_documents(
    docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Compute the log10 probability of each document, including its end-of-text token.

    Returns one row per input row with the integer ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``base_score`` under the smoothed unigram distribution alone, and ``score``
    under the trigram model.

    A null or empty text counts as a single end-of-text token. Null and duplicate ids are
    preserved. Other columns are ignored.
    """
    lexicon = model.lexicon()
    # Sort so that a retried task produces the same slices as the failed attempt.
    sorted_df = select_id_and_text(docs, id_col, text_col).sortWithinPartitions(
        "doc_id", "text"
    )
    input_df = sorted_df.withColumn("partition", F.spark_partition_id())
    requests = input_df.mapInArrow(partial(_emit_lookup_requests, lexicon), _QUESTIONS)
    shards = model.shards()

    # Rebalancing, like a skew join, splits a shard with too many requests across several tasks.
    if model.totals.n_shards <= MAX_BROADCAST_SHARDS:
        requests = requests.hint("rebalance", "shard")
        shards = F.broadcast(shards)
    routed = requests.join(shards, "shard").sortWithinPartitions("shard")
    responses = routed.mapInArrow(
        partial(_serve_lookup_requests, lexicon, f"{model.folder}/tries"), _ANSWERS
    )
    return responses.groupBy("slice").applyInArrow(_aggregate_responses, _SCORES)


def _quantize_log_costs(probabilities: np.ndarray) -> np.ndarray:
    return (
        np.rint(np.log10(probabilities) / -_UNIGRAM_UNIT).astype(np.int64).clip(min=0)
    )


def _sum_by_row(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    sums = np.zeros(n_rows, np.int64)
    np.add.at(sums, rows, values.astype(np.int64, copy=False))
    return sums


def _emit_lookup_requests(
    lexicon: Callable[[], Lexicon], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slice_counter = count()
    for batch in batches:
        for rows in text_slices(batch["text"]):
            slice_id = batch["partition"][0].as_py() << 32 | next(slice_counter)
            yield _build_shard_requests(lexicon(), slice_id, batch[rows])


def _build_shard_requests(
    lexicon: Lexicon, slice_id: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Build one request row per shard.

    The first row's ``roster`` holds the per-document statistics that need no shard lookup.
    """
    trigrams, rows = lexicon.trigrams(docs["text"])
    is_frequent = trigrams.ids[-1] < lexicon.first_rare
    counts = lexicon.counts[trigrams.ids[-1][is_frequent]]
    frequent_rows = rows[is_frequent]
    doc_stats = {
        "doc_id": docs["doc_id"],
        "n_tokens": np.bincount(rows),
        "n_known": _sum_by_row(frequent_rows, counts > 0, len(docs)),
        "cost": _sum_by_row(
            frequent_rows, _quantize_log_costs(lexicon.unigram(counts)), len(docs)
        ),
    }
    order, _ = trigrams.sorted_runs()
    payloads = serialize_by_shard(lexicon, trigrams.take(order), rows[order])
    offsets = np.array([0] + [len(docs)] * len(payloads), np.int32)
    entries = pa.StructArray.from_arrays(list(doc_stats.values()), list(doc_stats))
    return pa.record_batch(
        {
            "shard": list(payloads),
            "slice": [slice_id] * len(payloads),
            "parcel": list(payloads.values()),
            "roster": pa.ListArray.from_arrays(offsets, entries),
        }
    )


def _serve_lookup_requests(
    lexicon: Callable[[], Lexicon], folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = None
    for batch in batches:
        chunk_ids = (
            arrays.lengths_to_offsets(pc.binary_length(batch["parcel"]).to_numpy())[:-1]
            // ANSWER_BYTES
        )
        for start, stop in pairwise(
            arrays.run_offsets(batch["shard"].to_numpy(), chunk_ids).tolist()
        ):
            chunk = batch[start:stop]
            (shard_info,) = chunk.select(["shard", "files", "word_files"])[
                :1
            ].to_pylist()
            if shard is None or shard.number != shard_info["shard"]:
                shard = _Shard(lexicon(), folder, *shard_info.values())
            partial_sums = shard.answer(chunk["parcel"].to_pylist())
            yield pa.record_batch(
                {
                    "slice": chunk["slice"],
                    "parcel": partial_sums,
                    "roster": chunk["roster"],
                }
            )


class _TrieWithCounts(Trie):
    """A trie with counts for its rare words. Those missing from ``counts`` occurred once."""

    def __init__(self, folder: str, trie: str, counts: str | None) -> None:
        super().__init__(f"{folder}/{trie}")
        self.repeated = Trie(f"{folder}/{counts}") if counts else None

    def look_up(self, trigrams: Ngrams) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigrams mapped to this trie's ids, and rare word counts (0 if absent)."""
        rare_indices = arrays.find_sorted(self.rare, trigrams.rare)
        counts = (rare_indices >= 0).astype(np.int64)
        if self.repeated:
            counts = np.maximum(counts, self.repeated.rare_word_counts(trigrams.rare))
        return (
            trigrams.renumbered(
                np.where(rare_indices < 0, len(self.rare), rare_indices)
            ),
            counts,
        )


class _Shard:
    """A shard's trie, plus the complete bigram lists of words that span multiple shards."""

    def __init__(
        self,
        lexicon: Lexicon,
        folder: str,
        number: int,
        files: dict[str, str | None],
        word_files: Sequence[tuple[int, dict[str, str | None]]] | None,
    ) -> None:
        self.lexicon, self.number = lexicon, number
        self.trie = _TrieWithCounts(folder, **files)
        self.word_tries = {
            word: _TrieWithCounts(folder, **names) for word, names in word_files or ()
        }

    def answer(self, requests: list[bytes]) -> list[bytes]:
        first_rare = self.lexicon.first_rare
        parts, rows = zip(
            *(Ngrams.unseal(payload, first_rare) for payload in requests), strict=True
        )
        distinct, inverse = Ngrams.concatenate(parts).distinct()
        offsets = arrays.lengths_to_offsets([len(part) for part in rows])[1:-1]
        lifts, counts = (
            np.split(values[inverse], offsets) for values in self._look_up(distinct)
        )
        return list(map(self._sum_up, parts, rows, lifts, counts))

    def _look_up(self, trigrams: Ngrams) -> tuple[np.ndarray, np.ndarray]:
        """Return each trigram's fixed-point log10 lift and the count of its middle word ``v``."""
        v, _, w = trigrams.ids
        ids, rare_counts = self.trie.look_up(trigrams)
        unigram = self.lexicon.unigram(self._counts(w, rare_counts))
        bigram, ranks = self.trie.bigram_step(ids, unigram)
        for word, trie in self.word_tries.items():
            indices = np.flatnonzero(v == word)
            word_ids, word_counts = trie.look_up(trigrams.take(indices))
            unigram[indices] = self.lexicon.unigram(
                self._counts(w[indices], word_counts)
            )
            bigram[indices], _ = trie.bigram_step(word_ids, unigram[indices])
        # Cap the lift so that 8-bit quantization error cannot push a probability above 1.
        lifts = np.minimum(
            self.trie.trigram_step(ids, unigram, bigram, ranks), 1 / unigram
        )
        quantized_lifts = np.rint(np.log10(lifts) / _TRIGRAM_UNIT).astype(np.int64)
        return quantized_lifts, self._counts(v, rare_counts)

    def _counts(self, ids: np.ndarray, rare_counts: np.ndarray) -> np.ndarray:
        counts = self.lexicon.counts.take(ids, mode="clip")
        rare_positions = np.flatnonzero(ids >= self.lexicon.first_rare)
        counts[rare_positions] = rare_counts[
            ids[rare_positions] - self.lexicon.first_rare
        ]
        return counts

    def _sum_up(
        self, trigrams: Ngrams, rows: np.ndarray, lifts: np.ndarray, counts: np.ndarray
    ) -> bytes:
        doc_rows = np.flatnonzero(np.bincount(rows))
        rare = np.flatnonzero(trigrams.ids[0] >= trigrams.first_rare)
        costs = _quantize_log_costs(self.lexicon.unigram(counts[rare]))
        metrics = (rows, lifts), (rows[rare], costs), (rows[rare], counts[rare] > 0)
        lifts, *sums = (
            _sum_by_row(indices, values, doc_rows[-1] + 1)[doc_rows]
            for indices, values in metrics
        )
        # Zigzag-encode the lifts so that small negative sums also take few bytes.
        return parcels.seal(
            np.diff(doc_rows, prepend=0), lifts << 1 ^ lifts >> 63, *sums
        )


def _aggregate_responses(answers: pa.Table) -> pa.Table:
    doc_stats = pc.list_flatten(answers["roster"]).combine_chunks()
    totals = np.zeros((3, len(doc_stats)), np.int64)
    for payload in answers["parcel"].to_pylist():
        row_deltas, lifts, *sums = parcels.unseal(payload)
        totals[:, np.cumsum(row_deltas)] += [lifts >> 1 ^ -(lifts & 1), *sums]
    lifts, rare_costs, rare_known = totals
    base_scores = -(doc_stats.field("cost").to_numpy() + rare_costs) * _UNIGRAM_UNIT
    return pa.table(
        {
            "doc_id": doc_stats.field("doc_id"),
            "n_tokens": doc_stats.field("n_tokens"),
            "n_known": doc_stats.field("n_known").to_numpy() + rare_known,
            "base_score": base_scores,
            "score": (base_scores + lifts * _TRIGRAM_UNIT).clip(max=0),
        }
    )
