"""Detect benchmark contamination in training documents with word-level Wu-Manber search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.frames import iter_broadcast_chunks, materialize
from asterism.llm import arrays
from asterism.llm.columns import clean_text, unique_column_name
from asterism.llm.texts import (
    Fields,
    Words,
    cache_per_worker,
    split_words,
    make_text_udf,
)
from asterism.llm.wu_manber import WuManber

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Maximum bytes of benchmark text per search pass. The index is roughly ten times this size.
MAX_PIECE_BYTES = 16 << 20

_HITS = (
    "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    text_col: str = "text",
) -> DataFrame:
    """Find every occurrence in ``docs`` of an n-gram from ``benchmark`` (``item_id``, ``text``).

    A-Z are lowercased, and words are runs of letters, digits and non-ASCII characters. Each item
    is split into n-grams of ``window`` words; a shorter item is a single n-gram. Adds ``n_words``,
    ``hit_spans`` (half-open ranges of matched words), ``n_hit`` (the number of matched words),
    ``item_ids`` (sorted ids of the matched items, as strings) and ``contaminated`` (true if there
    is a hit and hits cover at least ``min_hit_percent`` of the words).

    The documents are never shuffled. A benchmark larger than ``MAX_PIECE_BYTES`` is broadcast and
    matched in chunks, with the same result.

    Null and empty texts in either input have no words, and an empty benchmark matches nothing.
    Items sharing an id count as one item; null ids are reported as the empty string. Other columns
    of ``docs`` pass through, and existing columns with the names above are overwritten.
    """
    name = unique_column_name(docs, "hits")
    hits = F.col(name)
    return (
        _with_hits(docs, benchmark, window, text_col, name)
        .withColumns(
            {
                "n_words": hits.n_words,
                "n_hit": _count_hit_words(hits),
                "hit_spans": hits.spans,
                "item_ids": F.sort_array(hits.item_ids),
                "contaminated": _is_contaminated(hits, min_hit_percent),
            }
        )
        .drop(name)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving all columns unchanged."""
    name = unique_column_name(docs, "hits")
    docs_with_hits = _with_hits(docs, benchmark, window, text_col, name)
    return docs_with_hits.filter(~_is_contaminated(F.col(name), min_hit_percent)).drop(
        name
    )


class BenchmarkIndex:
    """Search index over the distinct word n-grams of a set of benchmark items."""

    def __init__(self, items: pa.Table, window: int) -> None:
        ids = items["item_id"].combine_chunks().dictionary_encode()
        words = _tokenize(items["text"].combine_chunks())
        self.item_ids = ids.dictionary
        self.vocabulary = words.distinct

        word_counts = np.diff(words.offsets)
        n_windows = np.maximum(word_counts - window + 1, word_counts > 0)
        starts = arrays.concat_ranges(words.offsets[:-1], n_windows)
        lengths = np.repeat(np.minimum(word_counts, window), n_windows)
        # Items often share a prompt, so deduplicate n-grams into patterns that list their items.
        sort_keys = [
            words.codes[starts + np.minimum(i, lengths - 1)] for i in range(window)
        ]
        order = np.lexsort([*sort_keys, lengths])
        self.owner_offsets = arrays.run_offsets(
            *(key[order] for key in [*sort_keys, lengths])
        )
        self.owners = np.repeat(ids.indices.to_numpy(), n_windows)[order]
        distinct = order[self.owner_offsets[:-1]]
        starts, self.lengths = starts[distinct], lengths[distinct]
        self.stand_ins = _canonical_pattern_ids(self.owners, self.owner_offsets)

        # The shortest pattern caps the shift distance, so search each length bucket separately.
        buckets = np.log2(self.lengths).astype(int)
        patterns_by_bucket = [
            np.flatnonzero(buckets == bucket) for bucket in np.unique(buckets)
        ]
        self.searches = [
            (patterns, WuManber(words.codes, starts[patterns], self.lengths[patterns]))
            for patterns in patterns_by_bucket
        ]

    def hits(self, texts: pa.Array) -> Fields:
        """Return the word count, matched spans and matched item ids for each text."""
        words = _tokenize(texts)
        rows, positions, patterns = map(
            np.concatenate, zip(*self._occurrences(words), strict=True)
        )
        spans = arrays.merge_spans(positions, positions + self.lengths[patterns])
        return {
            "n_words": np.diff(words.offsets),
            "spans": arrays.group_spans_by_row(*spans, words.offsets),
            "item_ids": self._items_found(rows, patterns, len(texts)),
        }

    def _occurrences(self, words: Words) -> Iterator[np.ndarray]:
        vocab_ids = pc.index_in(words.distinct, self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        symbols = vocab_ids.to_numpy()[words.codes]
        yield np.empty((3, 0), np.int64)
        for patterns, matcher in self.searches:
            for positions, matches in matcher.search(symbols):
                rows = np.searchsorted(words.offsets, positions, "right") - 1
                within_text = (
                    positions + matcher.lengths[matches] <= words.offsets[rows + 1]
                )
                yield np.stack([rows, positions, patterns[matches]])[:, within_text]

    def _items_found(
        self, rows: np.ndarray, patterns: np.ndarray, n_rows: int
    ) -> pa.ListArray:
        rows, patterns = np.divmod(
            np.unique(rows << 32 | self.stand_ins[patterns]), 1 << 32
        )
        starts = self.owner_offsets[patterns]
        counts = self.owner_offsets[patterns + 1] - starts
        item_codes = self.owners[arrays.concat_ranges(starts, counts)]
        rows, items = np.divmod(
            np.unique(np.repeat(rows, counts) << 32 | item_codes), 1 << 32
        )
        offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.item_ids.take(items))


def _canonical_pattern_ids(item_codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Give patterns shared by the same items one id, so their item list expands once per text."""
    patterns = np.arange(len(offsets) - 1)
    canonical_ids = {}
    for pattern in np.flatnonzero(np.diff(offsets) > 1):
        items_key = item_codes[offsets[pattern] : offsets[pattern + 1]].tobytes()
        patterns[pattern] = canonical_ids.setdefault(items_key, pattern)
    return patterns


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), SEPARATORS)


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, text_col: str, name: str
) -> DataFrame:
    require_at_least(1, window=window)
    items = benchmark.select(
        clean_text("item_id").alias("item_id"), clean_text("text").alias("text")
    )
    items = items.distinct().withColumn("key", F.xxhash64("item_id", "text"))
    for chunk_index, chunk in enumerate(
        iter_broadcast_chunks(items, "key", MAX_PIECE_BYTES)
    ):
        hits = _find_benchmark_hits(
            docs.sparkSession, chunk, window, clean_text(text_col)
        )
        if chunk_index:
            # Materialize so that executors hold only one chunk at a time.
            docs = materialize(docs)
            hits = _unite(F.col(name), hits)
        # The generator blocks predicate pushdown, which would rerun the search for each filter.
        docs = docs.withColumn(name, F.explode(F.array(hits)))
    return docs


def _find_benchmark_hits(
    spark: SparkSession, items: pa.Table, window: int, text: Column
) -> Column:
    get_index = cache_per_worker(spark, BenchmarkIndex, items, window)
    return make_text_udf(lambda texts: get_index().hits(texts), _HITS)(text)


def _unite(left: Column, right: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = F.array(last.withField("end", F.greatest(last["end"], span["end"])))
        return F.when(
            span["start"] < last["end"],
            F.concat(F.slice(acc, 1, F.size(acc) - 1), extended),
        ).otherwise(F.concat(acc, F.array(span)))

    spans = F.sort_array(F.concat(left.spans, right.spans))
    return F.struct(
        left.n_words.alias("n_words"),
        F.aggregate(spans, F.slice(left.spans, 1, 0), merge_span).alias("spans"),
        F.array_union(left.item_ids, right.item_ids).alias("item_ids"),
    )


def _count_hit_words(hits: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        hits.spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def _is_contaminated(hits: Column, min_hit_percent: int) -> Column:
    return (_count_hit_words(hits) > 0) & (
        100 * _count_hit_words(hits) >= min_hit_percent * hits.n_words
    )
