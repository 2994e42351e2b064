"""Tests for apportionment against seat-by-seat allocation, and for mixes against their targets."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from asterism.frames import materialize
from asterism.llm.apportionment import allocate_capped_shares, sainte_lague
from asterism.llm.mixing import apply_mix, plan_mix
from asterism.llm.queries import cycling_weights
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    random_text,
    with_conflicting_columns,
    words_of,
)

BLOCK, SHARD = 16, 50


def brute_force_allocation(n_seats, weights, caps):
    winners, seats = [], [0] * len(weights)
    for _ in range(n_seats):
        eligible = [
            i for i, weight in enumerate(weights) if weight and seats[i] < caps[i]
        ]
        if eligible:
            winners.append(min(eligible, key=lambda i: (2 * seats[i] + 1) / weights[i]))
            seats[winners[-1]] += 1
    return winners, seats


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    sources = ["big"] * 150 + ["B"] * 30 + ["é"] * 12 + [None] * 25
    records = [
        (n, random_text(rng, rng.randrange(120)), source)
        for n, source in enumerate(sources)
    ]
    records += [(500 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    records += [
        (600, "one", "tiny"),
        (601, "", "wordless"),
        (None, random_text(rng, 9000), "big"),
    ]
    return records + [records[160]] * 3


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_conflicting_columns(
        frame(spark, rows, ", source string"), "size", "start", "_cut", "_row_key"
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, cycling_weights, block_words=BLOCK, shard_blocks=SHARD)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 90),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 40)), max_size=6),
)
def test_sainte_lague_matches_brute_force(n_seats, parties):
    weights = [Fraction(weight) for weight, _ in parties]
    caps = [cap for _, cap in parties]
    _, expected = brute_force_allocation(n_seats, weights, caps)
    assert sainte_lague(n_seats, weights, caps) == expected


def test_excess_is_redistributed_until_no_share_exceeds_its_cap():
    weights = [Fraction(weight) for weight in (1, 2, 3, 0)]
    assert allocate_capped_shares(600, weights, [1000, 300, 60, 99]) == [
        240,
        300,
        60,
        0,
    ]
    assert allocate_capped_shares(600, weights, [10, 20, 30, 99]) == [10, 20, 30, 0]


def test_mix_approximates_source_targets_and_caps_documents_at_three_epochs(mix, rows):
    sources = mix.sources.collect()
    documents = mix.documents.collect()
    assert [(row.source, row.weight) for row in sources] == list(
        zip(["B", "big", "odd", "tiny", "wordless", "é", None], [1, 2, 3, 1, 2, 3, 1])
    )
    assert_same_rows(
        [(row.doc_id, row.size) for row in documents],
        [(doc_id, len(words_of(text))) for doc_id, text, _ in rows],
    )
    assert sum(row.target for row in sources) == pytest.approx(
        sum(row.size for row in documents)
    )
    assert all(0 <= row.taken <= 3 * row.size for row in documents)
    for source in sources:
        source_docs = [row for row in documents if row.source == source.source]
        assert {row.source_size for row in source_docs} == {
            sum(row.size for row in source_docs)
        }
        assert source.target <= 3 * source.source_size
        assert abs(sum(row.taken for row in source_docs) - source.target) <= BLOCK
        assert sum(row.taken % row.size > 0 for row in source_docs if row.size) <= 3


def test_shard_quotas_follow_highest_quotient_order(mix):
    sources = mix.sources.collect()
    block_counts = [row.n_blocks for row in sources]
    winners, _ = brute_force_allocation(
        sum(block_counts), [row.target for row in sources], block_counts
    )
    quotas = Counter(
        (seat // SHARD, sources[source_idx].source)
        for seat, source_idx in enumerate(winners)
    )
    assert {(shard, source): n for shard, source, n in mix.quotas.collect()} == quotas
    for shard, source, n_words in (
        mix.pieces.groupBy("shard", "source").sum("n_words").collect()
    ):
        assert 0 <= BLOCK * quotas[shard, source] - n_words < BLOCK


def test_apply_mix_outputs_exactly_the_planned_word_counts(docs, mix, rows):
    mixed_df = apply_mix(docs, mix)
    word_counts = Counter()
    assert mixed_df.columns == docs.columns
    texts = {doc_id: text for doc_id, text, _ in rows}
    for row in mixed_df.collect():
        assert row.text in texts[row.doc_id] and row.size == "size"
        word_counts[row.doc_id] += len(words_of(row.text))
    assert word_counts == Counter(
        dict(mix.documents.groupBy("doc_id").sum("taken").collect())
    )


@pytest.mark.parametrize(
    ("seed", "block_words", "total_words"), [(1, 1, 900), (2, 700, 50_000)]
)
def test_only_documents_at_range_boundaries_change_partition(
    spark, seed, block_words, total_words
):
    rng = random.Random(seed)
    sources = ["a", "a", "b", None]
    rows = [
        (n, random_text(rng, rng.randrange(40)) + " ", sources[n % 4])
        for n in range(1000)
    ]
    docs = frame(spark, rows + rows[:100] * 2, ", source string")
    docs = materialize(docs).withColumn("partition", F.spark_partition_id())
    mix = plan_mix(
        docs, cycling_weights, total_words, block_words=block_words, seed=seed
    )
    ranges_per_source = Counter(row.source for row in mix.stretches.collect())
    assert max(ranges_per_source.values()) <= 3 * 3

    word_counts, moved_ids = Counter(), set()
    for row in apply_mix(docs, mix).withColumn("now", F.spark_partition_id()).collect():
        assert words_of(row.text)
        word_counts[row.doc_id] += len(words_of(row.text))
        if row.now != row.partition:
            moved_ids.add(row.doc_id)
    assert word_counts == Counter(
        dict(mix.documents.groupBy("doc_id").sum("taken").collect())
    )
    assert len(moved_ids) <= 2 * ranges_per_source.total()


def test_mix_depends_on_seed_but_not_partitioning(docs, mix):
    def plan_with_seed(seed):
        options = {"block_words": BLOCK, "shard_blocks": SHARD, "seed": seed}
        return plan_mix(
            docs.repartition(5), cycling_weights, **options
        ).documents.collect()

    assert (
        Counter(plan_with_seed(0))
        == Counter(mix.documents.collect())
        != Counter(plan_with_seed(1))
    )


def test_excludes_unweighted_sources_and_rejects_invalid_weights(docs):
    mix = plan_mix(
        docs, {"big": 0.75, "B": 0.25, "absent": 5}, total_words=1600, block_words=BLOCK
    )
    source_totals_df = mix.documents.filter("taken > 0").groupBy("source").sum("taken")
    assert dict(source_totals_df.collect()) == {"big": 1200, "B": 400}
    with pytest.raises(ValueError, match="weights"):
        plan_mix(docs, {"big": -1})


def test_default_block_size_handles_tiny_corpus_and_tiny_source(spark):
    for n_words, expected in ((4, {"a": 2, "b": 4}), (60_000, {"a": 59_996, "b": 6})):
        docs = frame(
            spark,
            [(1, "word " * n_words, "a"), (2, "two words", "b")],
            ", source string",
        )
        word_counts = dict(
            plan_mix(docs, cycling_weights)
            .documents.select("source", "taken")
            .collect()
        )
        assert word_counts == pytest.approx(expected, rel=0.001)
