"""Tests for suffix arrays against naive sorting, and repetition metrics against n-gram counts."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from asterism.llm import queries
from asterism.llm.arrays import lengths_to_offsets
from asterism.llm.repetition import RepetitionRules, drop_repetitive, measure_repetition
from asterism.llm.suffix_array import (
    build_lcp_array,
    longest_repeat_lengths,
    build_suffix_array,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    random_text,
    with_conflicting_columns,
    words_of,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "repeat_chars",
]


def brute_force_counts(text):
    words = words_of(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_positions = {
        i + offset
        for i, gram in enumerate(ngrams)
        if ngram_counts[gram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeat_positions),
        sum(len(words[i]) for i in repeat_positions),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    text = [*symbols, 0]
    suffix_order = sorted(range(len(text)), key=lambda i: text[i:])
    lcp_lengths = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_order, suffix_order[1:])
    ]
    assert build_suffix_array(np.array(text)).tolist() == suffix_order
    assert build_lcp_array(np.array(text), np.array(suffix_order)).tolist() == [
        0,
        *lcp_lengths,
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=4))
def test_repeats_do_not_cross_sequence_boundaries(sequences):
    expected = [
        max(
            (len(commonprefix([seq[a:], seq[b:]])) for b in range(len(seq)) if b != a),
            default=0,
        )
        for seq in sequences
        for a in range(len(seq))
    ]
    offsets = lengths_to_offsets([len(seq) for seq in sequences])
    assert (
        longest_repeat_lengths(np.array(sum(sequences, []), int), offsets).tolist()
        == expected
    )


def test_counts_match_brute_force_on_edge_case_long_and_duplicate_rows(
    spark, small_slices
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb\na\n \n \na\r\n\n\nb",
        "same " * 200_000,
        random_text(rng, 150_000, 9),
    ]
    texts += [random_text(rng, rng.randrange(200), 3) for _ in range(40)]
    rows = [*enumerate(texts), (None, texts[-1]), (4, texts[4])]
    actual = measure_repetition(frame(spark, rows)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert [row[name] for name in COUNT_COLUMNS] == brute_force_counts(row.text)
        assert sum(end - start for start, end in row.repeat_spans) == row.n_repeat_words


def test_thresholds_at_boundary_values(spark):
    def make_text_with_repeat(repeat, n_words, filler="f"):
        filler_words = [
            f"{filler}{n:03d}" for n in range(n_words - 2 * len(repeat.split()))
        ]
        return " ".join([repeat, *filler_words, repeat])

    cases = {
        "a b c d e f g h i": False,
        "a b c d e f g h i j": True,
        make_text_with_repeat("a b c d e", 50): True,
        make_text_with_repeat("a b c d e", 49): False,
        make_text_with_repeat(
            "aaaaaaaaa bbbbbbbbb ccccccccc ddddddddd eeeeeeeee", 50
        ): False,
        make_text_with_repeat("a b c d e f g h", 900): True,
        make_text_with_repeat("a b c d e f g h i", 900): False,
    }
    result_df = measure_repetition(
        frame(spark, enumerate(cases)), RepetitionRules(max_repeat=8)
    )
    rows = result_df.orderBy("doc_id").collect()
    assert {row.text: row.kept for row in rows} == cases
    assert [row.longest_repeat for row in rows] == [0, 0, 5, 5, 5, 8, 9]
    assert rows[2].repeat_spans == [(0, 5), (45, 50)]


def test_handles_conflicting_columns_and_empty_input(spark):
    clean = random_text(random.Random(2), 30)
    docs = with_conflicting_columns(
        frame(spark, [(1, clean), (2, None)]), "KEPT", "_kept", "_fields"
    )
    assert drop_repetitive(docs).collect() == docs.filter("doc_id = 1").collect()
    assert [row.kept for row in measure_repetition(docs).collect()] == [True, False]
    assert measure_repetition(frame(spark, [])).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs = spark.sql("SELECT string(X'61FF2062') AS text")
    assert measure_repetition(docs).select("n_words", "word_chars").first() == (2, 3)


def test_query_matches_brute_force_and_keeps_clean_documents(
    spark, data_dir, documents
):
    texts = dict(documents.select("doc_id", "text").collect())
    actual = queries.repetition_quality(spark, data_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert [row[name] for name in COUNT_COLUMNS] == brute_force_counts(
            texts[row.doc_id]
        )
        assert not (row.base_failed and row.kept)
        assert row.kept or row.n_words < 10 or row.n_repeat_words > 0.1 * row.n_words
