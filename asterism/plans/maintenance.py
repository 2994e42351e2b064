"""Incremental, restart-safe batch updates of the stored review tables."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.frames import materialize_with_size
from asterism.operators.products import product_scores
from asterism.operators.ratings import (
    attach_user_stats,
    filter_valid_reviews,
    with_avg_rating,
    with_norm_rating,
)
from asterism.plans.rating_history import RATING_AGGREGATES, RatingHistory
from asterism.sources.archive import delivery_folders
from asterism.sources.stored import MergeSpec, StoredTable, upsert_by_max
from asterism.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

# Scores within this tolerance are treated as unchanged.
SCORE_TOLERANCE = 1e-9


def user_stats_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of each user's rating statistics and first and last contributing batch."""
    schema = (
        "user_id string, rating_sum double, rating_count bigint, avg_rating double,"
        " first_batch_no int, last_batch_no int"
    )
    batch_aggs = {
        "first_batch_no": "min(first_batch_no)",
        "last_batch_no": "max(last_batch_no)",
    }
    return StoredTable(
        spark, folder, schema, MergeSpec(["user_id"], RATING_AGGREGATES | batch_aggs)
    )


def merge_user_stats(
    table: StoredTable, deliveries: Mapping[int, DataFrame]
) -> list[int]:
    """Merge unprocessed batches into ``table`` and return their batch numbers."""

    def to_user_stats(reviews: DataFrame, batch_no: int) -> DataFrame:
        return reviews.selectExpr(
            "user_id",
            "rating AS rating_sum",
            "1L AS rating_count",
            "rating AS avg_rating",
            f"{batch_no} AS first_batch_no",
            f"{batch_no} AS last_batch_no",
        )

    return _merge_new_deliveries(table, deliveries, to_user_stats)


def latest_reviews_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table holding the latest review for each product and user.

    Keeps the row with the greatest ``ts``, breaking ties by later batch, then higher rating. Taking
    a maximum is order-independent, so late-arriving reviews and out-of-order batches are safe.
    """
    schema = "product_id string, user_id string, rating double, ts bigint, batch_no int"
    merge_spec = upsert_by_max(["product_id", "user_id"], "ts", "batch_no", "rating")
    return StoredTable(spark, folder, schema, merge_spec)


def upsert_latest_reviews(
    table: StoredTable, deliveries: Mapping[int, DataFrame]
) -> list[int]:
    """Upsert unprocessed batches into ``table`` and return their batch numbers."""

    def to_upserts(reviews: DataFrame, batch_no: int) -> DataFrame:
        return reviews.selectExpr(
            "product_id", "user_id", "rating", "ts", f"{batch_no} AS batch_no"
        )

    return _merge_new_deliveries(table, deliveries, to_upserts)


def run_merge_deliveries(spark: SparkSession, path: str, output: str) -> None:
    """Merge new ``batch_no=N`` Parquet partitions from ``path``; each must appear atomically.

    Updates ``user_stats`` and ``latest_reviews`` under ``output``.
    """
    reader = spark.read.schema(SCHEMAS["reviews"])
    folders = delivery_folders(spark, path)
    if not folders:
        raise FileNotFoundError(f"there are no batch_no=N folders in {path}")
    for table, merge in (
        (user_stats_table(spark, f"{output}/user_stats"), merge_user_stats),
        (
            latest_reviews_table(spark, f"{output}/latest_reviews"),
            upsert_latest_reviews,
        ),
    ):
        pending = set(folders) - set(table.labels())
        merge(
            table,
            {
                batch_no: filter_valid_reviews(reader.parquet(folders[batch_no]))
                for batch_no in pending
            },
        )


def product_scores_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the scores table that :func:`refresh_product_scores` maintains under ``output``."""
    schema = "product_id string, max_norm_rating double, batch_no int"
    merge_spec = upsert_by_max(["product_id"], "batch_no", "max_norm_rating")
    return StoredTable(spark, f"{output}/scores", schema, merge_spec)


def store_product_scores(reviews: DataFrame, batch_no: int, output: str) -> None:
    """Write a full snapshot of product scores as of ``batch_no``, unless already stored."""
    history = _update_history(reviews, batch_no, output)
    scores = _compute_scores(history.ratings.read(combined=False), history.users.read())
    table = product_scores_table(reviews.sparkSession, output)
    table.replace(scores.withColumn("batch_no", F.lit(batch_no)), batch_no)


def refresh_product_scores(reviews: DataFrame, batch_no: int, output: str) -> DataFrame:
    """Incrementally refresh scores up to ``batch_no`` and return the rows written to ``changes``.

    A new review changes its user's mean rating, which affects every product that user has rated.
    Only those products are rescored from the stored history, and only changed scores are written.
    Only batches since the last refresh are read from ``reviews``.
    """
    spark = reviews.sparkSession
    table = product_scores_table(spark, output)
    if batch_no < max(table.labels(), default=batch_no):
        raise ValueError(f"the stored scores are newer than delivery {batch_no}")

    old, new = F.col("old_score"), F.col("new_score")
    old_scores = table.read().selectExpr("product_id", "max_norm_rating AS old_score")
    history = _update_history(reviews, batch_no, output)
    rescored = _recompute_affected_scores(
        _filter_unprocessed_reviews(table, reviews, batch_no), history
    )
    new_scores = rescored.withColumnRenamed("max_norm_rating", "new_score")
    change_type = F.when(old.isNull(), "new").when(new > old, "up").otherwise("down")
    changes = (
        old_scores.join(new_scores, "product_id", "right")
        .filter(old.isNull() | (F.abs(new - old) > SCORE_TOLERANCE))
        .withColumn("change", change_type)
    )
    # Commit the changes first so a retry can recover them after a failure between the two writes.
    changes_table = StoredTable(spark, f"{output}/changes", changes.schema)
    changes_table.replace(changes, batch_no)
    upserts = changes_table.read().select(
        "product_id", new.alias("max_norm_rating"), F.lit(batch_no).alias("batch_no")
    )
    table.merge(upserts, batch_no)
    return changes_table.read()


def _merge_new_deliveries(
    table: StoredTable,
    deliveries: Mapping[int, DataFrame],
    transform: Callable[[DataFrame, int], DataFrame],
) -> list[int]:
    pending = sorted(set(deliveries) - set(table.labels()))
    for batch_no in pending:
        table.merge(transform(deliveries[batch_no], batch_no), batch_no)
        logger.info("merged delivery %d into %s", batch_no, table.folder)
    return pending


def _filter_unprocessed_reviews(
    table: StoredTable, reviews: DataFrame, batch_no: int
) -> DataFrame:
    eligible = reviews.filter(F.col("batch_no") <= batch_no)
    return (
        eligible.filter(F.col("batch_no") > max(table.labels()))
        if table.labels()
        else eligible
    )


def _update_history(reviews: DataFrame, batch_no: int, output: str) -> RatingHistory:
    history = RatingHistory(reviews.sparkSession, output)
    history.add_ratings(
        _filter_unprocessed_reviews(history.ratings, reviews, batch_no), batch_no
    )
    history.add_users(
        _filter_unprocessed_reviews(history.users, reviews, batch_no), batch_no
    )
    return history


def _recompute_affected_scores(
    new_reviews: DataFrame, history: RatingHistory
) -> DataFrame:
    def semi_join(key: str, left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(
            materialize_with_size(right.select(key).distinct()).joinable, key, "semi"
        )

    ratings = history.ratings.read(combined=False)
    affected = semi_join(
        "product_id", ratings, semi_join("user_id", ratings, new_reviews)
    )
    return _compute_scores(
        affected, semi_join("user_id", history.users.read(), affected)
    )


def _compute_scores(ratings: DataFrame, users: DataFrame) -> DataFrame:
    user_stats = with_avg_rating(users).select("user_id", "rating_count", "avg_rating")
    return product_scores(with_norm_rating(attach_user_stats(ratings, user_stats)))
