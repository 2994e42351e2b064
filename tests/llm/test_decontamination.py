"""Tests for Wu-Manber search and decontamination against a brute-force reference."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from asterism.frames import create_local_frame
from asterism.llm import decontamination
from asterism.llm.arrays import lengths_to_offsets
from asterism.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from asterism.llm.wu_manber import WuManber
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    frame,
    random_text,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return create_local_frame(spark, items, "item_id long, text string")


def brute_force_hits(text, items):
    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    ids_by_ngram = {}
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        for pos in range(max(len(item_tokens) - 12, bool(item_tokens))):
            id_str = "" if item_id is None else str(item_id)
            ids_by_ngram.setdefault(tuple(item_tokens[pos : pos + 13]), set()).add(
                id_str
            )
    words = tokenize(text)
    hits = set()
    matched_ids = set()
    for length in set(map(len, ids_by_ngram)):
        for pos in range(len(words) - length + 1):
            if ids := ids_by_ngram.get(tuple(words[pos : pos + length])):
                hits.update(range(pos, pos + length))
                matched_ids |= ids
    return (
        len(words),
        len(hits),
        sorted(matched_ids),
        bool(hits) and 20 * len(hits) >= len(words),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=7), min_size=1, max_size=6
    ),
    st.randoms(use_true_random=False),
    st.integers(0, 400),
)
def test_search_matches_brute_force(patterns, rng, length):
    text = [rng.randrange(3) for _ in range(length)]
    lengths = np.array([len(pattern) for pattern in patterns])
    matcher = WuManber(
        np.array(sum(patterns, [])), lengths_to_offsets(lengths)[:-1], lengths
    )
    matches = [
        pair for batch in matcher.search(np.array(text, int)) for pair in zip(*batch)
    ]
    assert sorted(matches) == [
        (pos, pattern_id)
        for pos in range(length)
        for pattern_id, pattern in enumerate(patterns)
        if text[pos : pos + len(pattern)] == pattern
    ]


def test_shift_table_skips_most_positions_in_unrelated_text():
    rng = np.random.default_rng(0)
    matcher = WuManber(
        rng.integers(1000, size=1300), np.arange(0, 1300, 13), np.full(100, 13)
    )
    assert len(matcher.stops(rng.integers(1000, size=100_000))) < 200


@pytest.mark.parametrize("piece_bytes", [1 << 20, 500])
def test_find_contamination_matches_brute_force(
    spark, small_slices, monkeypatch, piece_bytes
):
    monkeypatch.setattr(decontamination, "MAX_PIECE_BYTES", piece_bytes)
    rng = random.Random(3)
    prompt = random_text(rng, 15)
    items = [(n, f"{prompt} {random_text(rng, 10)}") for n in (2, 9, 10)]
    items += [(20 + n, random_text(rng, n, 2)) for n in (6, 9, 12, 13, 14, 30)]
    items += [
        (1, "X"),
        (1, "one, TWO!"),
        (None, "漢字"),
        (5, None),
        (6, "?!"),
        items[0],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 300, 2) for _ in range(10)),
        items[1][1].upper(),
    ]
    texts += [
        f"{random_text(rng, 200_000)} {prompt}",
        *" ".join(prompt.split()[:13]).rsplit(" ", 1),
    ]
    rows = [*enumerate(texts), (None, prompt), (3, "x")]

    results = find_contamination(
        frame(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        actual = row.n_words, row.n_hit, row.item_ids, row.contaminated
        assert actual == brute_force_hits(row.text, items)


def test_drops_docs_at_five_percent_overlap_and_preserves_columns(spark):
    rng = random.Random(4)
    item_text = random_text(rng, 13)
    rows = [(n, f"{random_text(rng, n)} {item_text}") for n in (247, 248)]
    docs = with_conflicting_columns(
        frame(spark, rows), "contaminated", "item_id", "_hits"
    )
    benchmark = make_benchmark_df(spark, [(7, item_text)])
    assert (
        drop_contaminated(docs, benchmark).collect()
        == docs.filter("doc_id = 248").collect()
    )
    assert find_contamination(docs, benchmark).first().hit_spans == [(247, 260)]


def test_peak_memory_is_bounded_when_items_share_a_prompt():
    prompt = random_text(random.Random(5), 200)
    ids = [f"{n:03}" for n in range(500)]
    index = BenchmarkIndex(
        pa.table({"item_id": ids, "text": [f"{prompt} q{n}" for n in ids]}), 13
    )
    tracemalloc.start()
    try:
        matched_ids = index.hits(pa.array([prompt] * 100))["item_ids"]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matched_ids.to_pylist() == [ids] * 100
    assert peak_bytes < 20 << 20


def test_empty_tables(spark):
    (row,) = find_contamination(
        frame(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
    assert (
        find_contamination(
            frame(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
