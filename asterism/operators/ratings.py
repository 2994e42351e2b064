"""Ratings normalized for per-user rating bias.

A review has ``product_id``, ``user_id`` and ``rating``. Its normalized rating is its rating minus
its user's mean rating. Reviews are not deduplicated, and ids are compared exactly.

User statistics grow with the data and one shared account may hold a third of all reviews, so a
window partitioned by user would be skewed. Instead, the statistics are aggregated first and their
size is checked, then they are joined back with a broadcast join if small or a salted join if not.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asterism.frames import broadcast_if_local, materialize
from asterism.functions.validity import is_valid_review
from asterism.operators.ranking import running_totals
from asterism.operators.skew import find_skewed_keys, lookup_join


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return only valid reviews, which the other operators expect as input."""
    return reviews.filter(is_valid_review())


def with_avg_rating(totals: DataFrame) -> DataFrame:
    """Add ``avg_rating`` to rows with ``rating_sum`` and ``rating_count``."""
    return totals.withColumn("avg_rating", F.try_divide("rating_sum", "rating_count"))


def with_norm_rating(reviews: DataFrame) -> DataFrame:
    """Add ``norm_rating`` to reviews that have their user's ``avg_rating``."""
    return reviews.withColumn("norm_rating", F.col("rating") - F.col("avg_rating"))


def rating_totals() -> list[Column]:
    """Return the aggregate expressions for ``rating_sum`` and ``rating_count``."""
    return [F.sum("rating").alias("rating_sum"), F.count("*").alias("rating_count")]


def user_rating_stats(reviews: DataFrame) -> DataFrame:
    """Compute ``rating_sum``, ``rating_count`` and ``avg_rating`` for each user."""
    return with_avg_rating(reviews.groupBy("user_id").agg(*rating_totals()))


def attach_user_stats(reviews: DataFrame, stats: DataFrame) -> DataFrame:
    """Join user statistics to each review, dropping reviews whose user has no statistics."""
    return lookup_join(
        reviews, stats, ["user_id"], "rating_count", spread_by=["product_id"]
    )


def normalize_ratings(reviews: DataFrame) -> DataFrame:
    """Add ``norm_rating`` and the user's ``rating_count`` and ``avg_rating`` to each review."""
    stats = user_rating_stats(reviews).drop("rating_sum")
    return with_norm_rating(attach_user_stats(reviews, stats))


def normalize_against_history(reviews: DataFrame, is_new: Column) -> DataFrame:
    """Normalize the reviews matching ``is_new`` by each user's mean over the remaining reviews.

    New reviews from users with no history are dropped.
    """
    historical_rating = F.when(~is_new, F.col("rating"))
    totals = reviews.groupBy("user_id").agg(
        F.sum(historical_rating).alias("rating_sum"),
        F.count(historical_rating).alias("rating_count"),
        F.count_if(is_new).alias("n_new"),
    )
    stats = with_avg_rating(totals.filter("rating_count > 0 AND n_new > 0")).drop(
        "rating_sum"
    )
    joined = lookup_join(
        reviews.filter(is_new), stats, ["user_id"], "n_new", ["product_id"]
    )
    return with_norm_rating(joined.drop("n_new"))


def normalize_point_in_time(reviews: DataFrame) -> DataFrame:
    """Normalize each review by its user's running mean up to and including its ``ts``.

    Reviews with a null ``ts`` are dropped. Most users are handled by a window partitioned by user.
    The few skewed users are aggregated per timestamp and accumulated in time buckets instead.
    """
    timestamped = reviews.filter(F.col("ts").isNotNull())
    skewed_keys = find_skewed_keys(
        timestamped.groupBy("user_id").count(), ["user_id"], "count"
    )

    window = Window.partitionBy("user_id").orderBy("ts")
    with_totals = timestamped.join(
        broadcast_if_local(skewed_keys), "user_id", "anti"
    ).withColumns(
        {
            "rating_sum": F.sum("rating").over(window),
            "rating_count": F.count("*").over(window),
        }
    )
    if not skewed_keys.isEmpty():
        skewed_reviews = timestamped.join(
            broadcast_if_local(skewed_keys), "user_id", "semi"
        )
        with_totals = with_totals.unionByName(_with_running_totals(skewed_reviews))
    return with_norm_rating(
        with_avg_rating(with_totals).select(
            *reviews.columns, "rating_count", "avg_rating"
        )
    )


def normalized_rating_quantiles(
    reviews: DataFrame, quantiles: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Compute ``n_reviews`` and the named quantiles of ``norm_rating`` for each star rating.

    Quantiles are approximate, with a rank error of at most ``n_reviews / accuracy``.
    """
    percentiles = F.percentile_approx("norm_rating", list(quantiles.values()), accuracy)
    cols = (percentiles[index].alias(name) for index, name in enumerate(quantiles))
    return (
        normalize_ratings(reviews)
        .groupBy("rating")
        .agg(F.count("*").alias("n_reviews"), *cols)
    )


def _with_running_totals(reviews: DataFrame) -> DataFrame:
    keys = ["user_id", "ts"]
    per_timestamp = materialize(
        reviews.groupBy(*keys).agg(
            F.sum("rating").alias("stars"), F.count("*").alias("n")
        )
    )
    totals = running_totals(
        per_timestamp, ["user_id"], "ts", ["stars", "n"]
    ).selectExpr(*keys, "n", "running_stars AS rating_sum", "running_n AS rating_count")
    return lookup_join(reviews, totals, keys, "n", ["product_id"]).drop("n")
