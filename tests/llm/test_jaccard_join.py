"""Tests for the partition-based Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from asterism.frames import create_local_frame
from asterism.llm import jaccard_join as joining
from asterism.llm import shared_segments, shingles
from asterism.llm.components import connected_components
from asterism.llm.jaccard_join import drop_near_duplicates, jaccard_join
from asterism.llm.partition_index import PartitionIndex, allocate_probe_levels
from asterism.llm.shingles import PartitionScheme, ShingleSets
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


def shingle_set(text, n):
    words = words_of(text, lower=True)
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_links(texts, n=5, percent=80):
    sets = [shingle_set(text, n) for text in texts]
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= percent * (len(set_a) + len(set_b) - overlap)
    ]


def brute_force_join(texts):
    links = brute_force_links(texts)
    roots = connected_component_labels(range(len(texts)), links)
    endpoints = [node for link in links for node in link]
    return [
        (n, len(shingle_set(text, 5)), roots[n], endpoints.count(n))
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def texts():
    """Near-duplicates around the threshold and band bounds, a large cluster, and a shared passage."""
    rng = random.Random(5)
    corpus = [*EDGE_CASE_TEXTS, None, "x"]
    for length in (8, 12, 40, 190, 200, 235, 290, 440):
        base = random_text(rng, length)
        corpus += [base, base]
        corpus += [
            apply_random_edits(rng, base, rng.randint(1, 1 + length // 25))
            for _ in range(8)
        ]
        corpus += [
            f"{base} {random_text(rng, (length - 4) // 4 + extra)}" for extra in (0, 1)
        ]
    cluster_base = random_text(rng, 120)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 60_000)
    corpus += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 6)) for _ in range(150)
    ]
    corpus += [f"{random_text(rng, rng.randint(1, 60))} {passage}" for _ in range(60)]
    return [*corpus, long_text, apply_random_edits(rng, long_text, 100)]


@pytest.fixture
def tiny_tiles(monkeypatch, small_slices):
    monkeypatch.setattr(joining, "TILE_LOAD", 5000)
    monkeypatch.setattr(shared_segments, "HOT_HOLDERS", 3)
    monkeypatch.setattr(shared_segments, "MIN_BUCKETS", 5)


def test_probe_allocation_picks_lowest_cost_increments_in_order():
    assert allocate_probe_levels(
        np.array([0, 9, 1, 5]), np.array([0, 0, 7, 0]), 5
    ).tolist() == [2, 0, 1, 2]


@pytest.mark.parametrize("percent", [55, 80, 100])
def test_index_finds_all_matches_with_half_the_segments(percent):
    """With so few segments every probe depends on the one-deletion neighbourhoods."""
    rng = random.Random(percent)
    base = random_text(rng, 150, 10**6)
    corpus = [apply_random_edits(rng, base, rng.randrange(70)) for _ in range(120)] + [
        base,
        base,
    ]
    sets = ShingleSets.of(pa.array(corpus), 1)
    scheme = PartitionScheme(1, percent)
    scheme.n_segments[0] = scheme.max_differences(sets.sizes.max()) // 2 + 1
    zeros = np.zeros(len(corpus), int)
    index = PartitionIndex(scheme, sets, zeros, zeros, zeros == 0)
    matches = [
        (a, b) for a in range(len(corpus)) for b in index.verify(a, index.candidates(a))
    ]
    assert [(a, b) for a, b in matches if a < b] == brute_force_links(
        corpus, 1, percent
    )


def test_join_matches_brute_force_with_tiling_and_salting(
    spark, texts, tiny_tiles, no_broadcasts
):
    result_df = jaccard_join(frame(spark, enumerate(texts)))
    assert_same_rows(result_df.collect(), brute_force_join(texts))


def test_join_finds_all_links_for_sets_with_too_few_nonempty_segments(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(shingles, "_HEADROOM", 0)
    result_df = jaccard_join(frame(spark, enumerate(texts)))
    assert_same_rows(result_df.collect(), brute_force_join(texts))


def test_drop_near_duplicates_keeps_one_unmodified_row_per_component(
    spark, texts, tiny_tiles
):
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[20])]
    docs = with_conflicting_columns(
        frame(spark, rows), "_row_key", "set_id", "root", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    root_ids = {root for _, _, root, _ in brute_force_join(texts)}
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.collect(),
        {row for row in docs.collect() if row.doc_id in root_ids},
    )


def test_join_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (7, "A  b"),
        (7, "c"),
        (7, "c"),
        (None, "d"),
        (None, None),
        (2, ""),
    ]
    expected = [(None, 1, 7, 1), *[(7, 1, 7, 1)] * 3]
    expected += [(None, 1, None, 0), (None, 0, None, 0), (2, 0, 2, 0)]
    assert_same_rows(jaccard_join(frame(spark, rows)).collect(), expected)


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(6)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    roots_df = connected_components(
        create_local_frame(spark, edges + edges[:5], "a long, b long")
    ).frame
    expected = connected_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    non_root_rows = [(node, root) for node, root in expected.items() if node != root]
    assert_same_rows(roots_df.select("node", "root").collect(), non_root_rows)
