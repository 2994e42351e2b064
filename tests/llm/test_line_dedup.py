"""Tests for line deduplication against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from asterism.frames import create_local_frame
from asterism.llm import line_dedup
from asterism.llm.line_dedup import deduplicate_lines
from asterism.llm.minhash import MinHashScheme
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    frame,
    connected_component_labels,
    random_text,
    with_conflicting_columns,
    words_of,
)


def shingles_of(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def make_lines_df(spark, lines):
    return create_local_frame(spark, enumerate(lines), "line_id long, line string")


def brute_force_dedup(rows):
    sets = {
        line: shingles_of(line) for _, text in rows for line in (text or "").split("\n")
    }
    links = [
        (a, b)
        for a, b in combinations(filter(words_of, sets), 2)
        if 9 * len(sets[a] & sets[b]) >= 4 * (len(sets[a]) + len(sets[b]))
    ]
    roots = connected_component_labels(sets, links)
    seen = set()
    results = {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            if words_of(line) and roots[line] in seen:
                removed.append(line_no)
            seen.add(roots[line])
        deduplicated_text = "\n".join(
            lines[line_no] for line_no in sorted(set(range(len(lines))) - set(removed))
        )
        results[doc_id, text] = doc_id, text and deduplicated_text, len(lines), removed
    return [results[row] for row in rows]


def test_set_sizes_bitmaps_and_similarity_use_unicode_character_shingles(spark):
    lines = [
        "a",
        "a\x00",
        "12345678",
        "short 🙂",
        "ha " * 30,
        "🙂é漢 of any\rkind 🙂🙂\u2028.",
    ]
    lines += [lines[-1] + "+123"[:n] for n in range(1, 5)]
    scheme = MinHashScheme()
    sets = list(map(shingles_of, lines))
    sketches = np.array(sorted(scheme.bitmaps(make_lines_df(spark, lines)).collect()))
    sizes, bitmaps = sketches[:, 1], sketches[:, 2:]
    rows = [(a, b, lines[a], lines[b]) for a, b in combinations(range(len(lines)), 2)]
    pairs_df = create_local_frame(spark, rows, "a int, b int, one string, other string")
    similar = scheme.similar(pairs_df, "one", "other", 80).collect()
    assert sizes.tolist() == list(map(len, sets))
    for a, b in combinations(range(len(lines)), 2):
        hamming_distance = np.bitwise_count(
            (bitmaps[a] ^ bitmaps[b]).view(np.uint64)
        ).sum()
        assert 0 < hamming_distance <= len(sets[a] ^ sets[b])
        is_similar = (a, b) in similar
        assert is_similar == (5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]))


def test_default_bands_give_99_percent_recall_at_threshold(spark):
    rng = random.Random(15)
    lines = []
    for _ in range(3000):
        n_shingles = rng.choice([10, 25, 45, 200, 900])
        line = "".join(rng.choices("abcdefghé🙂 ", k=n_shingles + 7))
        lines += [line, line[: -n_shingles // 5]]
    signatures = sorted(MinHashScheme().buckets(make_lines_df(spark, lines)).collect())
    buckets = [set(row.buckets) for row in signatures]
    assert (
        sum(bool(buckets[n] & buckets[n + 1]) for n in range(0, 6000, 2)) > 0.985 * 3000
    )
    assert not any(buckets[n] & buckets[n + 2] for n in range(5998))


def test_dedup_matches_brute_force_with_high_recall_bands(
    spark, monkeypatch, no_broadcasts
):
    """Single-row bands make even weakly similar lines candidates, so verification sets the result."""
    monkeypatch.setattr(line_dedup, "MEMBERS_PER_BLOCK", 16)
    rng = random.Random(16)
    bases = [random_text(rng, length) for length in (6, 15, 30, 30, 60)]
    pool = [
        apply_random_edits(rng, rng.choice(bases), rng.randrange(5)) for _ in range(300)
    ]
    pool += ["", " ", "hot line"] * 30 + [random_text(rng, 20) for _ in range(50)]
    texts = ["\n".join(rng.sample(pool, rng.randint(1, 6))) for _ in range(120)]
    long_text = random_text(rng, 20_000)
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 30),
        "ha " * 900,
        "ha " * 9,
        "é🙂" * 9 + "\r",
    ]
    texts += ["again\n" * 100_000]
    rows = [*enumerate(texts), (None, f"{pool[0]}\nits own"), (5, texts[5])]

    docs = with_conflicting_columns(
        frame(spark, rows), "line", "_gone", "n_lines", "root"
    )
    actual = deduplicate_lines(docs, scheme=MinHashScheme(bands=16, rows=1)).collect()
    assert {(row.line, row["_gone"], row.root) for row in actual} == {
        ("line", "_gone", "root")
    }
    assert_same_rows(
        [(row.doc_id, row.text, row.n_lines, row.removed_lines) for row in actual],
        brute_force_dedup(rows),
    )


def test_physical_plans_contain_no_python_udfs(spark, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    plans = []

    def parquet_spy(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    line = random_text(random.Random(17), 40)
    result_df = deduplicate_lines(frame(spark, [(1, line), (2, f"{line}!\nits own")]))
    assert sorted(result_df.select("doc_id", "text").collect()) == [
        (1, line),
        (2, "its own"),
    ]
    assert plans
    plans.append(result_df._jdf.queryExecution().executedPlan().toString())
    assert not re.findall("EvalPython|InArrow|InPandas", "".join(plans))


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="min_percent"):
        deduplicate_lines(frame(spark, []), min_percent=0)
