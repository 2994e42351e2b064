"""Tests for rating normalization, rankings and the underlying skew-handling operators."""

from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from asterism.frames import create_local_frame
from asterism.operators import bias, products, ranking, ratings, skew
from asterism.queries import inputs
from asterism.queries import ratings as queries
from asterism.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql

# Product ID, user ID, rating and hand-computed normalized rating.
REVIEWS = [
    ("P1", "U1", 5.0, 2.0),
    ("P2", "U1", 3.0, 0.0),
    ("P3", "U1", 1.0, -2.0),
    ("P1", "U2", 2.0, -1.5),
    ("P2", "U2", 5.0, 1.5),
    ("P4", "U3", 4.0, 0.0),
    ("P5", "U4", 5.0, 1.5),
    ("P5", "U4", 2.0, -1.5),
]


@pytest.fixture
def reviews(spark):
    rows = [row[:3] for row in REVIEWS]
    return create_local_frame(
        spark, rows, "product_id string, user_id string, rating double"
    )


def test_normalization_subtracts_user_mean(reviews):
    normalized_df = ratings.normalize_ratings(reviews).drop(
        "rating_count", "avg_rating"
    )
    assert_same_rows(normalized_df.collect(), REVIEWS)


def test_ranking_breaks_ties_by_id_and_keeps_negative_scores(reviews):
    expected = [
        (1, "P1", 2.0),
        (2, "P2", 1.5),
        (3, "P5", 1.5),
        (4, "P4", 0.0),
        (5, "P3", -2.0),
    ]
    assert products.top_products(reviews, 9).collect() == expected
    assert products.top_products(reviews, 2).collect() == expected[:2]


def test_keeps_all_ties_at_rank_cutoff(reviews):
    ranked_df = products.top_products_with_ties(reviews, 2)
    assert_same_rows(
        ranked_df.collect(), [("P1", 1, 2.0), ("P2", 2, 1.5), ("P5", 2, 1.5)]
    )


@pytest.mark.parametrize("shortlist", [1, 11, 40, 80])
def test_top_products_are_independent_of_shortlist_size(
    spark, odd_dir, monkeypatch, shortlist
):
    monkeypatch.setattr(products, "MAX_SHORTLIST", shortlist)
    assert_matches_sql(
        queries.top_products(spark, odd_dir), queries.TOP_PRODUCTS_SQL, odd_dir
    )
    with_ties_df = queries.top_products_with_ties(spark, odd_dir)
    assert_matches_sql(with_ties_df, queries.TOP_PRODUCTS_WITH_TIES_SQL, odd_dir)


@pytest.mark.parametrize("n", [0, -1, 2.5, True])
def test_top_products_rejects_invalid_n(reviews, n):
    with pytest.raises(ValueError, match="n must be"):
        products.top_products(reviews, n)


def test_rating_quantiles_are_within_rank_error(spark, odd_dir):
    by_rating = defaultdict(list)
    for _, _, rating, _, _, norm_rating in run_sql(
        queries.NORMALIZED_RATINGS_SQL, odd_dir
    )[1]:
        by_rating[rating].append(norm_rating)
    rows = queries.normalized_rating_quantiles(spark, odd_dir).collect()
    assert {row.rating: row.n_reviews for row in rows} == {
        r: len(v) for r, v in by_rating.items()
    }
    for rating, n, *quantiles in rows:
        values = np.sort(by_rating[rating])
        ranks = np.arange(1, n + 1)
        for q, actual in zip([0.05, 0.5, 0.95], quantiles, strict=True):
            assert np.isclose(values[abs(ranks - q * n) <= 0.001 * n + 1], actual).any()


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_batch_counts_are_exact_and_distinct_counts_within_tolerance(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    raw_reviews = read_table(spark, input_dir, "reviews").collect()
    valid_reviews = inputs.reviews(spark, input_dir).collect()
    rows = queries.review_delivery_counts(spark, input_dir).collect()
    assert {row.batch_no for row in rows} == {review.batch_no for review in raw_reviews}
    for row in rows:
        assert row.n_rows == sum(
            review.batch_no == row.batch_no for review in raw_reviews
        )
        assert row.n_usable == sum(
            review.batch_no == row.batch_no for review in valid_reviews
        )
        for estimate, column in (
            (row.users_so_far, "user_id"),
            (row.products_so_far, "product_id"),
        ):
            exact = len(
                {
                    review[column]
                    for review in valid_reviews
                    if review.batch_no <= row.batch_no
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_salting_distributes_duplicate_rows_of_skewed_key(spark):
    df = spark.range(0, 900_000, 1, 30).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key"
    )
    skewed_keys_df = skew.find_skewed_keys(df.groupBy("key").count(), ["key"], "count")
    salt_counts_df = (
        skew.salt_rows(df, skewed_keys_df, ["key"]).groupBy("key", skew.SALT).count()
    )
    assert skewed_keys_df.collect() == [(-1, 30)]
    assert salt_counts_df.agg(F.max("count")).first()[0] <= skew.HEAVY_ROWS


@pytest.mark.usefixtures("as_if_huge")
def test_salts_all_skewed_keys_when_too_many_to_broadcast(spark):
    df = spark.range(0, 3000, 1, 4).selectExpr(
        "if(id < 2900, id % 29, id) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    skewed_keys_df = skew.find_skewed_keys(counts_df, ["key"], "count")
    assert not skewed_keys_df.isLocal() and {
        row.key for row in skewed_keys_df.collect()
    } == set(range(29))
    salted_df = (
        skew.salt_rows(df, skewed_keys_df, ["key"], ["id"])
        .select("key", skew.SALT)
        .distinct()
    )
    replicated_df = skew.replicate_per_salt(counts_df, skewed_keys_df, ["key"]).select(
        "key", skew.SALT
    )
    assert_same_rows(replicated_df.collect(), salted_df.collect())
    assert skew.lookup_join(df, counts_df, ["key"], "count", ["id"]).count() == 3000


@pytest.mark.usefixtures("as_if_huge")
def test_running_totals_span_blocks_and_full_bigint_range(spark):
    positions = sorted(
        {sign * 2**bit - 1 for bit in range(63) for sign in (1, -1)} | {-(2**63)}
    )
    amounts = range(len(positions))
    df = create_local_frame(
        spark, zip(positions, amounts, strict=True), "at bigint, n bigint"
    )
    totals_df = ranking.running_totals(df, [], "at", ["n"])
    assert_same_rows(
        totals_df.collect(), zip(positions, amounts, accumulate(amounts), strict=True)
    )


@pytest.mark.parametrize("n", [3, 1200])
def test_top_rows_per_group_with_small_and_large_n(spark, n):
    df = spark.range(0, 6000, 1, 3).selectExpr("id < 2 AS is_rare", "id")
    top_df = ranking.top_rows_per_group(df, ["is_rare"], [F.desc("id")], n)
    expected = [
        (True, 1, 1),
        (True, 0, 2),
        *((False, 5999 - i, i + 1) for i in range(n)),
    ]
    assert_same_rows(top_df.collect(), expected)


def test_product_effects_match_hand_computed_values(spark):
    rows = [("A", "U", 5.0), ("B", "U", 3.0), ("B", "V", 1.0)]
    df = create_local_frame(
        spark, rows, "product_id string, user_id string, rating double"
    )
    # User baselines 4 and 1 give product effects 1 and -1/2; then 15/4 and 3/2 give 5/4 and -5/8.
    effects_df = bias.fit_product_effects(df, iterations=2)
    assert_same_rows(effects_df.collect(), [("A", 1, 3 + 5 / 4), ("B", 2, 3 - 5 / 8)])
