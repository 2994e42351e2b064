"""Tests for Elias-Fano encoding and the sharded n-gram model against array and dict references."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from asterism.llm import elias_fano, ngram_model, ngram_scoring, parcels, queries
from asterism.llm.elias_fano import EliasFano
from asterism.llm.ngram_model import NgramModel, train_ngram_model
from asterism.llm.ngram_scoring import score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    random_text,
    with_conflicting_columns,
    words_of,
)

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKneserNeyModel:
    """Interpolated Kneser-Ney trigram model keyed directly by word strings."""

    def __init__(self, texts):
        self.counts = Counter(
            word for text in texts for word in [*words_of(text, True), END]
        )
        self.mass = self.counts.total() + 0.1 * (len(self.counts) + 1)
        self.grams = Counter(gram for text in texts for gram in self.trigrams(text))
        self.grams += Counter(gram[1:] for gram in self.grams)
        self.totals, self.types = Counter(), Counter(gram[:-1] for gram in self.grams)
        for gram, n in self.grams.items():
            self.totals[gram[:-1]] += n

    def trigrams(self, text):
        tokens = [START, START, *words_of(text, True), END]
        return zip(tokens, tokens[1:], tokens[2:])

    def probability(self, gram, quantize=lambda value: value):
        if len(gram) == 1:
            return (self.counts[gram[0]] + 0.1) / self.mass
        lower_order_prob = self.probability(gram[1:], quantize)
        total = self.totals[gram[:-1]]
        if not total:
            return lower_order_prob
        discounted_prob = (
            quantize((self.grams[gram] - 0.75) / total) if gram in self.grams else 0
        )
        return (
            discounted_prob
            + quantize(0.75 * self.types[gram[:-1]] / total) * lower_order_prob
        )

    def score(self, text):
        tokens = [*words_of(text, True), END]
        base_score = sum(
            math.log10((self.counts[word] + 0.1) / self.mass) for word in tokens
        )
        score = sum(
            math.log10(self.probability(gram, one_byte)) for gram in self.trigrams(text)
        )
        return (
            len(tokens),
            sum(word in self.counts for word in tokens),
            pytest.approx(base_score, rel=1e-9),
            pytest.approx(score, abs=2**-13 * len(tokens) + 1e-6),
        )


def one_byte(probability):
    return 10 ** (
        -16 * (round(255 * math.sqrt(math.log10(probability) / -16)) / 255) ** 2
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(10)
    texts = [
        f"{random_text(rng, 30, 12)} {random_text(rng, 10, 900)} {'of the ' * 20}"
        for _ in range(150)
    ]
    return [*EDGE_CASE_TEXTS, *texts, texts[0]]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**40)),
    st.lists(st.integers(0, 2**41)),
)
def test_elias_fano_access_and_successor_match_sorted_array(values, extra_targets):
    values = np.sort(np.array(values, np.int64))
    sequence = EliasFano(elias_fano.encode(values))
    assert np.array_equal(sequence[np.arange(len(values))], values)
    targets = np.concatenate([values, values + 1, np.array(extra_targets, np.int64)])
    positions, is_equal = sequence.successor(targets)
    assert np.array_equal(positions, np.searchsorted(values, targets))
    assert np.array_equal(is_equal, np.isin(targets, values))


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(100_000 << 10, size=100_000))
    assert 8 * len(elias_fano.encode(values)) < 12.1 * len(values)


@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)), max_size=4
    )
)
def test_column_serialization_round_trips(columns):
    serialized = parcels.seal(*(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in parcels.unseal(serialized)] == columns


def test_conditional_probabilities_sum_to_one(training):
    model = ReferenceKneserNeyModel(training)
    for context in [
        (START, START),
        ("of", "the"),
        ("w1", "w2"),
        (UNKNOWN, UNKNOWN),
        ("a", "the"),
    ]:
        grams = [(*context, word) for word in [*model.counts, UNKNOWN]]
        assert sum(map(model.probability, grams)) == pytest.approx(1)
        assert abs(sum(model.probability(gram, one_byte) for gram in grams) - 1) <= 0.04


@pytest.mark.parametrize(
    ("shard_tokens", "frequent_words"), [(10**6, 10**6), (500, 15)]
)
def test_scores_match_reference_model_regardless_of_sharding(
    spark, tmp_path, training, small_slices, monkeypatch, shard_tokens, frequent_words
):
    monkeypatch.setattr(ngram_model, "MAX_UNMERGED", 100)
    monkeypatch.setattr(ngram_scoring, "MAX_BROADCAST_SHARDS", 1)
    docs = frame(spark, enumerate(training))
    train_ngram_model(
        docs, str(tmp_path), frequent_words=frequent_words, shard_tokens=shard_tokens
    )
    reference = ReferenceKneserNeyModel(training)

    rng = random.Random(11)
    texts = dict(
        enumerate(
            [*training[:40], random_text(rng, 80, 2000), random_text(rng, 60_000, 20)]
        )
    )
    rows = [*texts.items(), (3, texts[3]), (None, "of the w1")]
    docs = with_conflicting_columns(frame(spark, rows), "score", "shard", "partition")
    actual = score_documents(docs, NgramModel.load(spark, str(tmp_path))).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for doc_id, *scores in actual:
        assert tuple(scores) == reference.score(dict(rows)[doc_id])


def test_scores_are_independent_of_frequent_word_limit(
    spark, tmp_path, training, no_broadcasts
):
    docs = frame(spark, enumerate([*training, *["red fox runs", "blue owl flies"] * 5]))
    texts = ["red fox runs", "red owl runs", "red unseen runs", *training[:40]]
    results = []
    for size in (1, 10**6):
        model = train_ngram_model(
            docs, f"{tmp_path}/{size}", frequent_words=size, shard_tokens=900
        )
        results.append(
            sorted(score_documents(frame(spark, enumerate(texts)), model).collect())
        )
    assert results[0] == results[1]
    seen, recombined, *_ = results[0]
    assert (
        seen.base_score == recombined.base_score and seen.score > recombined.score + 3
    )


def test_large_vocabulary_join_broadcasts_neither_side(
    spark, tmp_path, training, no_broadcasts, monkeypatch
):
    original_with_counts = ngram_model._with_counts
    join_strategies = set()

    def with_counts_spy(*args):
        files_df = original_with_counts(*args)
        files_df.collect()
        plan = files_df._jdf.queryExecution().executedPlan().toString()
        join_strategies.update(re.findall(r"(\w+Join) \[hash#", plan))
        return files_df

    monkeypatch.setattr(ngram_model, "_with_counts", with_counts_spy)
    train_ngram_model(
        frame(spark, enumerate(training)), str(tmp_path), frequent_words=5
    )
    assert join_strategies == {"SortMergeJoin"}


def test_supports_millions_of_distinct_words_per_document_and_shard(spark, tmp_path):
    words = [f"w{i}" for i in range(2**21 + 1000)]
    docs = frame(spark, [(0, " ".join(words))])
    model = train_ngram_model(docs, str(tmp_path), shard_tokens=10**7)
    actual = score_documents(docs, model).first()
    # Every token occurs once and is the only successor of its context.
    n_tokens = len(words) + 1
    discounted_prob = one_byte(0.25)
    backoff = one_byte(0.75)
    unigram = 1.1 / (1.1 * n_tokens + 0.1)
    expected = math.log10(
        discounted_prob + backoff * (discounted_prob + backoff * unigram)
    )
    assert actual.n_known == n_tokens
    assert actual.score / n_tokens == pytest.approx(expected, abs=2**-13)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, tmp_path):
    model = train_ngram_model(frame(spark, []), str(tmp_path))
    assert score_documents(frame(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_query_trains_on_nine_of_ten_folds(spark, data_dir, documents):
    texts = dict(documents.select("doc_id", "text").collect())
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceKneserNeyModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out]
    )
    actual = queries.language_model_scores(spark, data_dir).collect()
    assert {row.doc_id for row in actual if row.held_out} == held_out and len(
        actual
    ) == len(texts)
    for row in actual:
        assert row.train_tokens == reference.counts.total()
        scores = row.n_tokens, row.n_known, row.base_score, row.score
        assert scores == reference.score(texts[row.doc_id])
