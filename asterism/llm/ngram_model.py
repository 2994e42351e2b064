"""Training of Kneser-Ney trigram models of any size, stored as sharded Elias-Fano tries.

The first pass counts words. The second counts the trigrams in each slice of text and shuffles them
to their shards, where they are written as trie files. No n-gram is pruned, and word ids are unique.
A model folder contains::

    tries/      one file per shard, and one for the bigrams of each word that spans shards;
                each has a sidecar with the counts of its repeated rare words, if any
    words/      the hashes and counts of the frequent words
    shards/     the file names for each shard
    totals/     corpus size statistics; written last
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.frames import create_local_frame, materialize
from asterism.llm import arrays, ngram_trie
from asterism.llm.columns import clean_text
from asterism.llm.lexicon import MAX_WORDS, Lexicon, CorpusTotals, split_lowercase_words
from asterism.llm.ngrams import Ngrams
from asterism.llm.texts import cache_per_worker, text_slices
from asterism.sources import binary_files
from asterism.sources.folders import qualify_path

# A task merges its partial counts once it has buffered more than this many.
MAX_UNMERGED = 1 << 20

_WORDS = "hash long, count long"
_TOTALS = "n_docs long, n_tokens long, n_types long, n_shards long"
_FILES = "struct<trie: string, counts: string>"
_SHARDS = f"shard long, files {_FILES}, word_files map<long, {_FILES}>"
_BUILT = "shard long, file string, shared_words map<long, binary>"


@dataclass(frozen=True)
class NgramModel:
    """A model written to ``folder`` by :func:`train_ngram_model`."""

    spark: SparkSession
    folder: str
    totals: CorpusTotals

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a fully written model from ``folder``."""
        totals = spark.read.schema(_TOTALS).parquet(f"{folder}/totals").first()
        return cls(spark, qualify_path(spark, folder), CorpusTotals(*totals))

    def shards(self) -> DataFrame:
        """Return the names of each shard's files in ``tries/``."""
        return self.spark.read.schema(_SHARDS).parquet(f"{self.folder}/shards")

    def lexicon(self) -> Callable[[], Lexicon]:
        """Return a function that tasks call to get the lexicon (at most ``MAX_WORDS`` words)."""
        words = self.spark.read.schema(_WORDS).parquet(f"{self.folder}/words").toArrow()
        ranked = words.sort_by([("count", "descending"), ("hash", "ascending")])
        columns = (column.to_numpy() for column in ranked.columns)
        return cache_per_worker(self.spark, Lexicon, *columns, tuple(self.totals))


def train_ngram_model(
    docs: DataFrame,
    folder: str,
    discount: float = 0.75,
    frequent_words: int = 1 << 19,
    shard_tokens: int = 1_500_000,
    text_col: str = "text",
) -> NgramModel:
    """Train on all texts and write the model to a new ``folder``.

    A text's tokens are its lowercased words followed by an end marker. Every task holds up to
    ``frequent_words`` words, which it uses to partition trigrams evenly into shards of about
    ``shard_tokens`` tokens. Neither parameter affects any score.

    A null or empty text contributes only an end marker, and duplicate rows are counted each time.
    Empty input produces a model in which every token is unknown. Other columns are ignored.
    """
    require_at_least(1, shard_tokens=shard_tokens, frequent_words=frequent_words)
    if not 0 < discount < 1 or frequent_words > MAX_WORDS:
        raise ValueError(
            f"discount must lie between 0 and 1, and frequent_words below {MAX_WORDS}"
        )
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    texts = docs.select(clean_text(text_col).alias("text"))
    totals, repeated_rare_words = _write_lexicon(
        texts, folder, frequent_words, shard_tokens
    )
    model = NgramModel(spark, folder, totals)

    lexicon = model.lexicon()
    counts = texts.mapInArrow(
        partial(_count_trigrams, lexicon), "shard long, parcel binary"
    )
    # Add an empty payload per shard so that shards with no n-grams still get a file.
    empty = np.empty(0, np.int64)
    empty_payload = F.lit(Ngrams(empty.reshape(3, 0), empty, 0).seal(empty))
    counts = counts.union(
        spark.range(model.totals.n_shards).select("id", empty_payload)
    )
    tries_folder = f"{folder}/tries"
    build = partial(_build_shard, lexicon, tries_folder, discount)
    shard_tries = materialize(_reduce_payloads(counts, "shard", lexicon, build, _BUILT))

    word_payloads = shard_tries.selectExpr(
        "shard", "explode(shared_words) AS (word, parcel)"
    )
    build = partial(_build_word_trie, tries_folder, discount)
    word_tries = materialize(
        _reduce_payloads(
            word_payloads, "word", lexicon, build, "word long, file string"
        )
    )
    word_files = (
        word_payloads.drop("parcel")
        .join(
            _with_counts(word_tries, "word", repeated_rare_words, tries_folder), "word"
        )
        .groupBy("shard")
        .agg(
            F.expr("map_from_entries(collect_list(struct(word, files))) AS word_files")
        )
    )
    shards = _with_counts(shard_tries, "shard", repeated_rare_words, tries_folder)
    shards.join(word_files, "shard", "left").write.parquet(f"{folder}/shards")
    create_local_frame(spark, [model.totals], _TOTALS).write.parquet(f"{folder}/totals")
    return model


def serialize_by_shard(
    lexicon: Lexicon, trigrams: Ngrams, values: np.ndarray
) -> dict[int, bytes]:
    """Serialize sorted trigrams and their values into one payload per non-empty shard."""
    shards = lexicon.shards_of(trigrams)
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shard_groups = (
        order[start:stop] for start, stop in pairwise(arrays.run_offsets(shards[order]))
    )
    return {
        int(shards[idx[0]]): trigrams.take(idx).seal(values[idx])
        for idx in shard_groups
    }


def _write_lexicon(
    texts: DataFrame, folder: str, frequent_words: int, shard_tokens: int
) -> tuple[CorpusTotals, DataFrame]:
    """Write the frequent words, and return the corpus totals and the rare words with count > 1."""
    partial_counts = texts.mapInArrow(_count_words, _WORDS)
    words = materialize(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    )
    # Each distinct count covers at least one word, so the top counts suffice to find the threshold.
    histogram = words.filter("count > 1").groupBy(F.col("count").alias("value")).count()
    top_counts = histogram.orderBy(F.desc("value")).limit(frequent_words).toArrow()
    thresholds = top_counts["value"].to_numpy()[
        np.cumsum(top_counts["count"].to_numpy()) <= frequent_words
    ]
    is_frequent = (
        F.col("count") >= int(thresholds[-1]) if len(thresholds) else F.lit(False)
    )
    words.filter(is_frequent).write.parquet(f"{folder}/words")

    n_docs = texts.count()
    n_words, n_types = words.selectExpr("nvl(sum(count), 0)", "count(*)").first()
    n_shards = max(1, math.ceil((n_words + n_docs) / shard_tokens))
    totals = CorpusTotals(n_docs, n_words + n_docs, n_types + bool(n_docs), n_shards)
    return totals, words.filter(~is_frequent).filter("count > 1")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    accumulator = _CountAccumulator()
    for batch in batches:
        for rows in text_slices(batch["text"]):
            words = split_lowercase_words(batch["text"][rows])
            accumulator.add(
                words.distinct_hashes().view(np.int64), np.bincount(words.codes)
            )
            if len(accumulator) > MAX_UNMERGED // 2:
                yield pa.record_batch(list(accumulator.drain()), ["hash", "count"])
    yield pa.record_batch(list(accumulator.drain()), ["hash", "count"])


def _count_trigrams(
    lexicon: Callable[[], Lexicon], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            trigrams, _ = lexicon().trigrams(batch["text"][rows])
            order, runs = trigrams.sorted_runs()
            payloads = serialize_by_shard(
                lexicon(), trigrams.take(order[runs[:-1]]), np.diff(runs)
            )
            yield pa.record_batch(
                {"shard": list(payloads), "parcel": list(payloads.values())}
            )


def _reduce_payloads(
    rows: DataFrame,
    key_col: str,
    lexicon: Callable[[], Lexicon],
    reducer: Callable[[int, Ngrams, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``reducer`` with each key's summed counts, streaming its payloads to limit memory use."""

    def reduce_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        payloads = (payload.as_py() for batch in batches for payload in batch["parcel"])
        partial_counts = (
            Ngrams.unseal(payload, lexicon().first_rare) for payload in payloads
        )
        yield reducer(key[0].as_py(), *_sum_counts(partial_counts))

    return rows.groupBy(key_col).applyInArrow(reduce_group, schema)


def _sum_counts(
    partial_counts: Iterable[tuple[Ngrams, np.ndarray]],
) -> tuple[Ngrams, np.ndarray]:
    """Merge one or more batches of partial counts into sorted distinct n-grams and their totals."""
    parts, n_unmerged = [], 0

    def drain() -> tuple[Ngrams, np.ndarray]:
        ngrams = Ngrams.concatenate([part for part, _ in parts])
        counts = np.concatenate([part for _, part in parts])
        parts.clear()
        order, runs = ngrams.sorted_runs()
        return ngrams.take(order[runs[:-1]]), arrays.row_sums(counts[order], runs)

    for ngrams, counts in partial_counts:
        if n_unmerged > MAX_UNMERGED:
            parts, n_unmerged = [drain()], 0
        parts.append((ngrams, counts))
        n_unmerged += len(counts)
    return drain()


def _build_shard(
    lexicon: Callable[[], Lexicon],
    folder: str,
    discount: float,
    shard: int,
    trigrams: Ngrams,
    counts: np.ndarray,
) -> pa.RecordBatch:
    bigrams, positions = ngram_trie.extract_bigrams(trigrams)
    continuation_counts = np.bincount(positions)
    sections = ngram_trie.bigram_sections(bigrams, continuation_counts, discount)
    sections |= ngram_trie.trigram_sections(trigrams, counts, positions, discount)
    file_name = binary_files.unique_file_name(f"shard-{shard}", "trie")
    ngram_trie.write_trie(f"{folder}/{file_name}", sections)

    shared_payloads = []
    for word in lexicon().shared_words(shard):
        idx = np.flatnonzero(bigrams.ids[0] == word)
        shared_payloads.append((word, bigrams.take(idx).seal(continuation_counts[idx])))
    payload_map = pa.array([shared_payloads], pa.map_(pa.int64(), pa.binary()))
    return pa.record_batch(
        {"shard": [shard], "file": [file_name], "shared_words": payload_map}
    )


def _build_word_trie(
    folder: str, discount: float, word: int, bigrams: Ngrams, counts: np.ndarray
) -> pa.RecordBatch:
    file_name = binary_files.unique_file_name(f"word-{word}", "trie")
    ngram_trie.write_trie(
        f"{folder}/{file_name}", ngram_trie.bigram_sections(bigrams, counts, discount)
    )
    return pa.record_batch({"word": [word], "file": [file_name]})


def _with_counts(
    tries: DataFrame, key_col: str, words: DataFrame, folder: str
) -> DataFrame:
    """Write a counts file for the ``words`` in each trie, and return both file names as ``files``."""

    def read_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            hashes = ngram_trie.Trie(f"{folder}/{row['file']}").rare
            yield pa.record_batch(
                {key_col: np.full(len(hashes), row[key_col]), "hash": hashes}
            )

    def write_counts(key: tuple[pa.Scalar, ...], word_counts: pa.Table) -> pa.Table:
        file_name = binary_files.unique_file_name(f"{key_col}-{key[0]}", "counts")
        columns = word_counts.select(["hash", "count"]).sort_by("hash").columns
        sections = ngram_trie.rare_word_sections(
            *(column.to_numpy() for column in columns)
        )
        ngram_trie.write_trie(f"{folder}/{file_name}", sections)
        return pa.table({key_col: [key[0].as_py()], "counts": [file_name]})

    trie_files = tries.select(key_col, "file")
    # Repartition explicitly: the file list is so small that one task would otherwise read every trie.
    n_tasks = int(tries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trie_words = trie_files.repartition(n_tasks, key_col).mapInArrow(
        read_rare_words, f"{key_col} long, hash long"
    )
    # Force a sort-merge join, as both sides grow with the corpus. Spark would otherwise estimate
    # trie_words to be as small as the file list, and collect it on the driver for a broadcast.
    grouped_counts = trie_words.join(words.hint("merge"), "hash").groupBy(key_col)
    count_files = grouped_counts.applyInArrow(
        write_counts, f"{key_col} long, counts string"
    )
    files_expr = "struct(file AS trie, counts) AS files"
    return trie_files.join(count_files, key_col, "left").selectExpr(key_col, files_expr)


class _CountAccumulator:
    """Accumulates counts by integer key. Memory scales with distinct keys, not with input size."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_unmerged = 0

    def __len__(self) -> int:
        return sum(len(keys) for keys, _ in self.parts)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.n_unmerged += len(keys)
        if self.n_unmerged > MAX_UNMERGED:
            self.parts = [self.drain()]

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted keys and their totals, and reset the accumulator."""
        empty = np.empty((2, 0), np.int64)
        keys, counts = map(np.concatenate, zip(empty, *self.parts, strict=True))
        self.parts, self.n_unmerged = [], 0
        order = np.argsort(keys)
        keys = keys[order]
        runs = arrays.run_offsets(keys)
        return keys[runs[:-1]], arrays.row_sums(counts[order], runs)
