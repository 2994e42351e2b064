"""Streaming jobs for review data.

Each job writes to an output directory and exposes its stored tables as attributes. ``start`` takes
the input stream. Restarting with the same directory resumes from the checkpoint with exactly-once
semantics. Late reviews are never dropped, so there are no watermarks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from asterism.arguments import require_at_least
from asterism.frames import SizedFrame, cached_sized
from asterism.functions.scores import utc_day
from asterism.operators.products import select_top_products, top_candidate_scores
from asterism.operators.ratings import (
    rating_totals,
    filter_valid_reviews,
    with_avg_rating,
    with_norm_rating,
)
from asterism.operators.skew import lookup_join
from asterism.plans.rating_history import RATING_AGGREGATES, RatingHistory
from asterism.sources import text
from asterism.sources.stored import MergeSpec, StoredTable, upsert_by_max
from asterism.streaming.sink import start_aggregation, start_stream

_REVIEW_SCHEMA = "product_id string, user_id string, rating double, ts bigint"
_USER_STATS_SCHEMA = (
    "user_id string, rating_sum double, rating_count bigint, avg_rating double"
)


class ReviewIngest:
    """Appends valid lines from incoming review files to a table and maintains user statistics."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self.reviews = StoredTable(spark, f"{output}/reviews", _REVIEW_SCHEMA)
        self.quarantine = StoredTable(
            spark, f"{output}/quarantine", text.QUARANTINE_SCHEMA
        )
        self.user_stats = _user_stats_table(spark, output)

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream with ``file_name`` and ``raw_line`` columns."""
        return start_stream(
            text.parse_review_lines(lines), self.apply, self.output, interval
        )

    def apply(self, parsed: DataFrame, batch_id: int) -> None:
        """Quarantine invalid lines, append valid reviews and update the user statistics."""
        self.quarantine.append(text.rejected(parsed), batch_id)
        self.reviews.append(
            text.filter_valid_lines(parsed).select(*text.REVIEW_COLUMNS), batch_id
        )
        self.user_stats.merge(
            _as_user_stats(self.reviews.read_label(batch_id)), batch_id
        )


class TopProducts:
    """Refreshes the top ``n`` products after each micro-batch.

    A new review changes its user's mean rating, so any earlier score can fall or rise. Per-user
    aggregates identify whose ratings can reach the top ``n``, and only those users are looked up
    in the history.
    """

    def __init__(self, spark: SparkSession, output: str, n: int) -> None:
        require_at_least(1, n=n)
        self.output, self.n = output, n
        self.history = RatingHistory(spark, output)
        self.top = StoredTable(
            spark,
            f"{output}/top",
            "position int, product_id string, max_norm_rating double",
        )

    def start(self, reviews: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of reviews."""
        ratings = filter_valid_reviews(reviews).select(
            "product_id", "user_id", "rating"
        )
        return start_stream(ratings, self.apply, self.output, interval)

    def apply(self, ratings: DataFrame, batch_id: int) -> None:
        """Add one micro-batch to the rating history and recompute the top products."""
        self.history.add_ratings(ratings, batch_id)
        self.history.add_users(ratings, batch_id)
        stored_ratings = self.history.ratings.read(combined=False)
        scores = top_candidate_scores(stored_ratings, self.n, self.history.users.read())
        self.top.replace(select_top_products(scores, self.n), batch_id)


class NormalizedReviews:
    """Appends each review, normalized by its user's mean up to and including its delivery.

    Deliveries must arrive complete and in ascending ``batch_no`` order. A micro-batch may contain
    several deliveries.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        schema = (
            f"{_REVIEW_SCHEMA}, batch_no int, rating_count bigint, norm_rating double"
        )
        self.normalized = StoredTable(spark, f"{output}/normalized", schema)
        self.user_stats = _user_stats_table(spark, output)

    def start(self, reviews: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of reviews."""
        return start_stream(
            filter_valid_reviews(reviews), self.apply, self.output, interval
        )

    def apply(self, reviews: DataFrame, batch_id: int) -> None:
        """Normalize and append one micro-batch.

        User statistics are updated last, so a retried batch is normalized against the same history.
        """
        keys = ["user_id", "batch_no"]
        with (
            cached_sized(reviews.groupBy(*keys).agg(*rating_totals())) as batch_totals,
            cached_sized(self._running_totals(batch_totals)) as running_totals,
        ):
            joined = lookup_join(
                reviews, running_totals, keys, "n_arrived", ["product_id"]
            )
            columns = [*reviews.columns, "rating_count", "norm_rating"]
            self.normalized.append(with_norm_rating(joined).select(*columns), batch_id)
            self.user_stats.merge(
                with_avg_rating(batch_totals.frame.drop("batch_no")), batch_id
            )

    def _running_totals(self, batch_totals: SizedFrame) -> DataFrame:
        """Return running means per delivery for the batch's users. Other users are unaffected."""
        stored_stats = self.user_stats.read(combined=False).drop("avg_rating")
        history = stored_stats.join(batch_totals.joinable, "user_id", "semi")
        # History rows have a null batch_no and sort first, followed by one row per delivery.
        user_window = Window.partitionBy("user_id").orderBy(
            F.asc_nulls_first("batch_no")
        )
        totals = batch_totals.frame.unionByName(
            history, allowMissingColumns=True
        ).select(
            "user_id",
            "batch_no",
            F.col("rating_count").alias("n_arrived"),
            F.sum("rating_sum").over(user_window).alias("rating_sum"),
            F.sum("rating_count").over(user_window).alias("rating_count"),
        )
        return with_avg_rating(totals.filter("batch_no IS NOT NULL")).drop("rating_sum")


class DailyRatings:
    """Maintains the count and mean rating per UTC review date, including late-arriving reviews.

    The state is one row per day between 1970 and 2099, so it never needs to be evicted.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self.days = StoredTable(
            spark,
            f"{output}/days",
            "review_day date, n_reviews bigint, avg_rating double, first_batch_no int,"
            " last_batch_no int",
            upsert_by_max(
                ["review_day"],
                "n_reviews",
                "avg_rating",
                "first_batch_no",
                "last_batch_no",
            ),
        )

    def start(self, reviews: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of reviews, upserting the days each micro-batch changes."""
        daily_stats = (
            filter_valid_reviews(reviews)
            .withColumn("review_day", utc_day(F.col("ts")))
            .filter(F.col("review_day").isNotNull())
            .groupBy("review_day")
            .agg(
                F.count("*").alias("n_reviews"),
                F.avg("rating").alias("avg_rating"),
                F.min("batch_no").alias("first_batch_no"),
                F.max("batch_no").alias("last_batch_no"),
            )
        )
        return start_aggregation(
            daily_stats, self.days.merge, self.output, interval, "update"
        )


def _user_stats_table(spark: SparkSession, output: str) -> StoredTable:
    merge_spec = MergeSpec(["user_id"], RATING_AGGREGATES)
    return StoredTable(spark, f"{output}/user_stats", _USER_STATS_SCHEMA, merge_spec)


def _as_user_stats(reviews: DataFrame) -> DataFrame:
    return reviews.selectExpr(
        "user_id", "rating AS rating_sum", "1L AS rating_count", "rating AS avg_rating"
    )
