"""Product scores and rankings. A product's score is its maximum normalized rating.

Scores are compared to nine decimal places, and ties are ordered by ``product_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.frames import collect_or_materialize, materialize
from asterism.functions.scores import to_fixed_point, utc_day
from asterism.operators.ranking import (
    top_ranks,
    top_rows,
    top_rows_per_group,
    with_ranks,
)
from asterism.operators.ratings import (
    attach_user_stats,
    normalize_ratings,
    rating_totals,
    with_avg_rating,
    with_norm_rating,
)

# Users to shortlist per requested product, and the overall cap. Their mean ratings are broadcast.
SHORTLIST_PER_PRODUCT = 25
MAX_SHORTLIST = 10_000


def product_scores(normalized: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``max_norm_rating`` per product, optionally within each ``group_cols`` group."""
    return normalized.groupBy(*group_cols, "product_id").agg(
        F.max("norm_rating").alias("max_norm_rating")
    )


def select_top_products(
    scores: DataFrame, n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` products by score with their ``position``, overall or per group."""
    order = [_score_sort_key().desc(), "product_id"]
    top_n = (
        top_rows_per_group(scores, group_cols, order, n)
        if group_cols
        else top_rows(scores, order, n)
    )
    return top_n.select(*group_cols, "position", "product_id", "max_norm_rating")


def max_normalized_ratings(reviews: DataFrame) -> DataFrame:
    """Score every product. A score is negative if all its ratings are below their users' means."""
    return product_scores(normalize_ratings(reviews))


def user_totals_and_max(reviews: DataFrame) -> DataFrame:
    """Compute ``rating_sum``, ``rating_count`` and ``max_rating`` per user."""
    return reviews.groupBy("user_id").agg(
        *rating_totals(), F.max("rating").alias("max_rating")
    )


def top_candidate_scores(
    reviews: DataFrame, n: int, user_totals: DataFrame | None = None
) -> DataFrame:
    """Return scores for at least the top ``n`` products, including ties.

    A user's ``peak`` (maximum rating minus mean) is an upper bound on their normalized ratings.
    Users with the highest peaks are shortlisted. Any score above the shortlist's lowest peak must
    come from a shortlisted user, so it can be found without shuffling the reviews. If fewer than
    ``n`` scores exceed that threshold, fall back to scoring all products.

    Pass the result of :func:`user_totals_and_max` as ``user_totals`` if it is already stored.
    """
    require_at_least(1, n=n)
    users = with_avg_rating(
        user_totals_and_max(reviews) if user_totals is None else user_totals
    )
    upper_bound = to_fixed_point(F.expr("max_rating - avg_rating")).alias("peak")
    user_stats = users.select("user_id", "rating_count", "avg_rating", upper_bound)
    ratings = reviews.select("product_id", "user_id", "rating")

    shortlist_limit = min(n * SHORTLIST_PER_PRODUCT, MAX_SHORTLIST)
    shortlist = user_stats.orderBy(F.desc("peak")).limit(shortlist_limit).toArrow()
    shortlist_df = F.broadcast(
        reviews.sparkSession.createDataFrame(shortlist, user_stats.schema)
    )
    # Stored ratings are indexed by user, so filter on user_id to benefit from predicate pushdown.
    candidate_ratings = ratings
    if user_totals is not None:
        candidate_ratings = ratings.filter(
            F.col("user_id").isin(shortlist["user_id"].to_pylist())
        )
    scores = product_scores(
        with_norm_rating(candidate_ratings.join(shortlist_df, "user_id"))
    )
    if shortlist.num_rows < shortlist_limit:
        return scores
    exact_scores = collect_or_materialize(
        scores.filter(_score_sort_key() > min(shortlist["peak"].to_pylist()))
    )
    if len(exact_scores.head(n)) == n:
        return exact_scores
    return product_scores(
        with_norm_rating(attach_user_stats(ratings, user_stats.drop("peak")))
    )


def top_products(reviews: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products as ``position``, ``product_id`` and ``max_norm_rating``."""
    return select_top_products(top_candidate_scores(reviews, n), n)


def top_products_with_ties(reviews: DataFrame, n: int) -> DataFrame:
    """Return every product with a ``score_rank`` of at most ``n``. Tied products share a rank."""
    ranked = top_ranks(
        top_candidate_scores(reviews, n), _score_sort_key(), n, "score_rank"
    )
    return ranked.select("product_id", "score_rank", "max_norm_rating")


def top_products_by_month(reviews: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products for each review month (UTC).

    A review without a valid ``ts`` is excluded from every month but counts toward its user's mean.
    """
    dated_reviews = (
        normalize_ratings(reviews)
        .withColumn("review_month", F.trunc(utc_day(F.col("ts")), "month"))
        .filter(F.col("review_month").isNotNull())
    )
    top_n = select_top_products(
        product_scores(dated_reviews, ["review_month"]), n, ["review_month"]
    )
    return top_n.withColumn(
        "review_month", F.col("review_month").cast("string").substr(1, 7)
    )


def best_reviews(reviews: DataFrame) -> DataFrame:
    """Return each product's score and top-scoring review. Ties go to the lowest ``user_id``."""
    sort_key = F.struct(
        -to_fixed_point(F.col("norm_rating")), "user_id", "rating", "rating_count"
    )
    best_review = F.min(sort_key)
    return (
        normalize_ratings(reviews)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.max("norm_rating").alias("max_norm_rating"),
            best_review["user_id"].alias("best_user_id"),
            best_review["rating"].alias("best_rating"),
            best_review["rating_count"].alias("best_user_reviews"),
        )
    )


def adjusted_ranking(reviews: DataFrame) -> DataFrame:
    """Rank all products by mean rating, and by mean normalized rating plus the overall mean."""
    product_stats = materialize(
        normalize_ratings(reviews)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.sum("rating").alias("rating_sum"),
            F.avg("norm_rating").alias("effect"),
        )
    )
    overall_mean = product_stats.agg(F.sum("rating_sum") / F.sum("n_reviews")).first()[
        0
    ]
    product_ratings = product_stats.select(
        "product_id",
        "n_reviews",
        (F.col("rating_sum") / F.col("n_reviews")).alias("raw_rating"),
        (F.col("effect") + F.lit(overall_mean)).alias("adjusted_rating"),
    )
    sort_keys = {
        f"{kind}_rank": to_fixed_point(F.col(f"{kind}_rating"))
        for kind in ("raw", "adjusted")
    }
    return with_ranks(product_ratings, sort_keys)


def _score_sort_key() -> Column:
    return to_fixed_point(F.col("max_norm_rating"))
