"""Persisted review aggregates needed to recompute product scores."""

from pyspark.sql import DataFrame, SparkSession

from asterism.operators.products import user_totals_and_max
from asterism.sources.stored import MergeSpec, StoredTable

_SUM_AGGREGATES = {"rating_sum": "sum(rating_sum)", "rating_count": "sum(rating_count)"}
# Aggregate expressions for merging partial user statistics.
RATING_AGGREGATES = _SUM_AGGREGATES | {
    "avg_rating": "sum(rating_sum) / sum(rating_count)"
}


class RatingHistory:
    """Per-user totals and the maximum rating per product and user, with lookup by user.

    A user's lower ratings of the same product can never be its maximum, so they are not stored.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.ratings = StoredTable(
            spark,
            f"{output}/ratings",
            "product_id string, user_id string, rating double",
            MergeSpec(["product_id", "user_id"], {"rating": "max(rating)"}),
            lookup_col="user_id",
        )
        self.users = StoredTable(
            spark,
            f"{output}/users",
            "user_id string, rating_sum double, rating_count bigint, max_rating double",
            MergeSpec(["user_id"], _SUM_AGGREGATES | {"max_rating": "max(max_rating)"}),
        )

    def add_ratings(self, reviews: DataFrame, label: int) -> None:
        """Merge new reviews into ``ratings``. Idempotent per ``label``."""
        self.ratings.merge(reviews.select("product_id", "user_id", "rating"), label)

    def add_users(self, reviews: DataFrame, label: int) -> None:
        """Merge new reviews into ``users``. Idempotent per ``label``."""
        self.users.merge(user_totals_and_max(reviews), label)
