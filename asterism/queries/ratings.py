"""Queries on the review table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.operators import backtest, bias, deliveries, products, ratings, segments
from asterism.queries import definitions as sql
from asterism.queries import inputs
from asterism.sources.tables import read_table

_REVIEW = ("product_id", "user_id", "rating", "ts")
_WITH_NORMALIZED = f"WITH {sql.VALID_REVIEWS}, {sql.NORMALIZED}"


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, count and mean of each user's ratings."""
    return ratings.user_rating_stats(inputs.reviews(spark, data_dir))


USER_RATING_STATS_SQL = f"WITH {sql.VALID_REVIEWS} {sql.USER_STATS}"


def attach_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its user's rating statistics."""
    reviews = inputs.reviews(spark, data_dir)
    return ratings.attach_user_stats(reviews, ratings.user_rating_stats(reviews))


ATTACH_USER_STATS_SQL = f"""
WITH {sql.VALID_REVIEWS} SELECT * FROM counted JOIN ({sql.USER_STATS}) USING (user_id)"""


def normalized_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each rating by subtracting the user's mean rating."""
    normalized = ratings.normalize_ratings(inputs.reviews(spark, data_dir))
    return normalized.select(*_REVIEW, "avg_rating", "norm_rating")


NORMALIZED_RATINGS_SQL = f"""{_WITH_NORMALIZED}
SELECT product_id, user_id, rating, ts, avg_rating, norm_rating FROM normalized"""


def normalize_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the latest batch of reviews using user means from earlier batches only."""
    latest_batch_no = deliveries.get_latest_delivery(
        read_table(spark, data_dir, "reviews")
    )
    is_new = F.col("batch_no") == latest_batch_no
    normalized = ratings.normalize_against_history(
        inputs.reviews(spark, data_dir), is_new
    )
    return normalized.drop("batch_no")


NORMALIZE_NEW_REVIEWS_SQL = f"""
WITH {sql.VALID_REVIEWS},
history AS (
    SELECT user_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM counted
    WHERE batch_no < (SELECT max(batch_no) FROM reviews) GROUP BY ALL)
SELECT product_id, user_id, rating, ts, rating_count, avg_rating, rating - avg_rating AS norm_rating
FROM counted JOIN history USING (user_id) WHERE batch_no = (SELECT max(batch_no) FROM reviews)"""


def point_in_time_normalized_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the user's point-in-time mean from each rating, so later reviews have no effect."""
    return ratings.normalize_point_in_time(
        inputs.reviews(spark, data_dir).select(*_REVIEW)
    )


POINT_IN_TIME_NORMALIZED_RATINGS_SQL = f"""
WITH {sql.VALID_REVIEWS}
SELECT product_id, user_id, rating, ts, count(*) OVER so_far AS rating_count,
       avg(rating) OVER so_far AS avg_rating, rating - avg(rating) OVER so_far AS norm_rating
FROM counted WHERE ts IS NOT NULL WINDOW so_far AS (PARTITION BY user_id ORDER BY ts)"""


def normalized_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the normalized ratings for each star rating."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return ratings.normalized_rating_quantiles(
        inputs.reviews(spark, data_dir), quantiles
    )


def review_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's size and approximate cumulative distinct user and product counts."""
    return deliveries.review_delivery_counts(read_table(spark, data_dir, "reviews"))


def max_normalized_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's maximum normalized rating with the corresponding user and rating."""
    return products.best_reviews(inputs.reviews(spark, data_dir))


MAX_NORMALIZED_RATINGS_SQL = f"""{_WITH_NORMALIZED}
SELECT product_id, count(*) OVER product AS n_reviews,
       max(norm_rating) OVER product AS max_norm_rating,
       user_id AS best_user_id, rating AS best_rating, rating_count AS best_user_reviews
FROM normalized WINDOW product AS (PARTITION BY product_id)
QUALIFY row_number() OVER (product ORDER BY round(norm_rating, 9) DESC, user_id) = 1"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by maximum normalized rating."""
    return products.top_products(inputs.reviews(spark, data_dir), 10)


TOP_PRODUCTS_SQL = f"{_WITH_NORMALIZED} {sql.TOP_TEN}"


def top_products_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 products, including ties at the cutoff."""
    return products.top_products_with_ties(inputs.reviews(spark, data_dir), 100)


TOP_PRODUCTS_WITH_TIES_SQL = f"""{_WITH_NORMALIZED}
SELECT product_id, (rank() OVER (ORDER BY round(max_norm_rating, 9) DESC))::INT AS score_rank,
       max_norm_rating
FROM scores QUALIFY score_rank <= 100"""


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products for each calendar month."""
    return products.top_products_by_month(inputs.reviews(spark, data_dir), 10)


TOP_PRODUCTS_BY_MONTH_SQL = f"""{_WITH_NORMALIZED},
monthly AS (
    SELECT strftime(DATE '1970-01-01' + (ts // 86400)::INT, '%Y-%m') AS review_month, product_id,
           max(norm_rating) AS max_norm_rating
    FROM normalized WHERE ts BETWEEN 0 AND 4102444799 GROUP BY ALL)
SELECT review_month,
       (row_number() OVER (PARTITION BY review_month {sql.ORDER_BY_SCORE}))::INT AS position,
       product_id, max_norm_rating
FROM monthly QUALIFY position <= 10"""


def product_adjusted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by raw and by adjusted rating to expose user leniency bias."""
    return products.adjusted_ranking(inputs.reviews(spark, data_dir))


PRODUCT_ADJUSTED_RANKING_SQL = f"""{_WITH_NORMALIZED},
rated AS (
    SELECT product_id, count(*) AS n_reviews, avg(rating) AS raw_rating,
           avg(norm_rating) + (SELECT avg(rating) FROM counted) AS adjusted_rating
    FROM normalized GROUP BY product_id)
SELECT *, rank() OVER (ORDER BY round(raw_rating, 9) DESC) AS raw_rank,
       rank() OVER (ORDER BY round(adjusted_rating, 9) DESC) AS adjusted_rank
FROM rated"""


def product_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well prior product scores predict each batch's normalized ratings."""
    return backtest.backtest_product_scores(inputs.reviews(spark, data_dir))


def _correlation_sql(score: str) -> str:
    has_variance = " AND ".join(
        f"count(DISTINCT round({col}, 9)) > 1" for col in ("normalized", score)
    )
    return f"if({has_variance}, corr(normalized, {score}), NULL) AS {score}_corr"


PRODUCT_SCORE_BACKTEST_SQL = f"""
WITH {sql.VALID_REVIEWS},
deliveries AS (SELECT batch_no, count(*) AS n_reviews FROM counted GROUP BY ALL),
history AS (
    SELECT d.batch_no, user_id, product_id, rating,
           avg(rating) OVER (PARTITION BY d.batch_no, user_id) AS mean
    FROM deliveries d JOIN counted c ON c.batch_no < d.batch_no),
means AS (SELECT DISTINCT batch_no, user_id, mean FROM history),
scores AS (
    SELECT batch_no, product_id, max(rating - mean) AS max_score, avg(rating - mean) AS mean_score
    FROM history GROUP BY ALL),
tested AS (
    SELECT *, rating - mean AS normalized FROM counted NATURAL JOIN means NATURAL JOIN scores)
SELECT batch_no, n_reviews, count(normalized) AS n_tested,
       {_correlation_sql("max_score")}, {_correlation_sql("mean_score")}
FROM deliveries LEFT JOIN tested USING (batch_no) GROUP BY batch_no, n_reviews"""


def user_product_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjusted product ratings after ten alternating fits of user and product biases."""
    return bias.fit_product_effects(inputs.reviews(spark, data_dir), iterations=10)


_ALTERNATING_MEANS = ",".join(f"""
levels_{i} AS MATERIALIZED (
    SELECT user_id, avg(rating - effect) AS level
    FROM counted JOIN effects_{i - 1} USING (product_id) GROUP BY ALL),
effects_{i} AS MATERIALIZED (
    SELECT product_id, count(*) AS n_reviews, avg(rating - level) AS effect
    FROM counted JOIN levels_{i} USING (user_id) GROUP BY ALL)""" for i in range(1, 11))
USER_PRODUCT_BIAS_FIT_SQL = f"""
WITH {sql.VALID_REVIEWS}, effects_0 AS (SELECT DISTINCT product_id, 0 AS effect FROM counted),
{_ALTERNATING_MEANS}
SELECT product_id, n_reviews, effect + (SELECT avg(rating) FROM counted) AS adjusted_rating
FROM effects_10"""


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by rating distribution, choosing the k from 2 to 6 with the best separation."""
    return segments.segment_users(inputs.reviews(spark, data_dir), ks=range(2, 7))


def top_products_by_leniency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products for user segments with low, medium and high mean ratings."""
    reviews = inputs.reviews(spark, data_dir)
    return segments.top_products_by_leniency(
        reviews, [1.0, 3.0, 5.0], iterations=10, n=10
    )


TOP_PRODUCTS_BY_LENIENCY_SQL = f"""{_WITH_NORMALIZED},
points AS MATERIALIZED (
    SELECT user_id AS point_id, [avg(rating)] AS features FROM counted GROUP BY user_id),
centers_0 AS (
    SELECT 3 AS k, i::INT AS cluster_id, [2 * i + 1::DOUBLE] AS center FROM range(3) r(i)),
{sql.lloyd(10)},
segments AS (
    SELECT cluster_id AS segment_id, center[1] AS center, count(*) AS n_users
    FROM labels_10 JOIN centers_10 USING (cluster_id) GROUP BY ALL),
segment_scores AS (
    SELECT cluster_id AS segment_id, product_id, max(norm_rating) AS max_norm_rating
    FROM normalized JOIN labels_10 ON point_id = user_id GROUP BY ALL)
SELECT segment_id, (row_number() OVER (PARTITION BY segment_id {sql.ORDER_BY_SCORE}))::INT AS position,
       product_id, max_norm_rating, center, n_users
FROM segment_scores JOIN segments USING (segment_id) QUALIFY position <= 10"""
