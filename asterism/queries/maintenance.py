"""Queries that incrementally build stored review tables, batch by batch, across multiple runs."""

from collections.abc import Callable, Mapping
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.operators.deliveries import get_latest_delivery
from asterism.plans import maintenance
from asterism.queries import definitions as sql
from asterism.queries import inputs
from asterism.sources.archive import split_deliveries
from asterism.sources.folders import work_folder
from asterism.sources.stored import StoredTable
from asterism.sources.tables import read_table


def merge_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches into the stored user statistics and return the result."""
    reviews = inputs.reviews(spark, data_dir).select("user_id", "rating", "batch_no")
    return _build_with_restart(
        reviews, maintenance.user_stats_table, maintenance.merge_user_stats
    )


MERGE_USER_STATS_SQL = f"""
WITH {sql.VALID_REVIEWS}
SELECT user_id, sum(rating) AS rating_sum, count(*) AS rating_count, avg(rating) AS avg_rating,
       min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no
FROM counted GROUP BY ALL"""


def upsert_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches and return the latest review per user and product."""
    return _build_with_restart(
        inputs.reviews(spark, data_dir),
        maintenance.latest_reviews_table,
        maintenance.upsert_latest_reviews,
    )


UPSERT_LATEST_REVIEWS_SQL = f"""
WITH {sql.VALID_REVIEWS}
SELECT * FROM counted QUALIFY row_number() OVER (
    PARTITION BY product_id, user_id ORDER BY ts DESC NULLS LAST, batch_no DESC, rating DESC) = 1"""


def refresh_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product scores changed by the latest batch, directly or through a user's mean."""
    reviews = inputs.reviews(spark, data_dir)
    output = work_folder(spark, "scores")
    latest_batch_no = get_latest_delivery(read_table(spark, data_dir, "reviews")) or 0
    maintenance.store_product_scores(reviews, latest_batch_no - 1, output)
    return maintenance.refresh_product_scores(reviews, latest_batch_no, output)


REFRESH_PRODUCT_SCORES_SQL = f"""
WITH earlier AS (
    WITH counted AS (
        SELECT * FROM reviews
        WHERE {sql.VALID_REVIEW_PREDICATE} AND batch_no < (SELECT max(batch_no) FROM reviews)),
    {sql.NORMALIZED} SELECT product_id, max_norm_rating AS old_score FROM scores),
latest AS (
    WITH {sql.VALID_REVIEWS}, {sql.NORMALIZED}
    SELECT product_id, max_norm_rating AS new_score FROM scores)
SELECT product_id, old_score, new_score,
       if(old_score IS NULL, 'new', if(new_score > old_score, 'up', 'down')) AS change
FROM latest LEFT JOIN earlier USING (product_id)
WHERE old_score IS NULL OR abs(new_score - old_score) > 1e-9"""


def _build_with_restart(
    reviews: DataFrame,
    open_table: Callable[[SparkSession, str], StoredTable],
    merge: Callable[[StoredTable, Mapping[int, DataFrame]], list[int]],
) -> DataFrame:
    """Simulate a restart: merge half the batches, then reopen the table and replay all of them."""
    spark = reviews.sparkSession
    table_dir = work_folder(spark, "table")
    batches = {
        batch_no: spark.read.schema(reviews.schema).parquet(path)
        for batch_no, path in split_deliveries(reviews, F.col("batch_no")).items()
    }
    merge(
        open_table(spark, table_dir), dict(islice(batches.items(), len(batches) // 2))
    )
    reopened_table = open_table(spark, table_dir)
    merge(reopened_table, batches)
    return reopened_table.read()
