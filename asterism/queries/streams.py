"""Queries that replay an input table through a streaming job and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.queries import definitions as sql
from asterism.queries import inputs
from asterism.sources.folders import work_folder
from asterism.sources.tables import read_table
from asterism.streaming import clusters, reviews
from asterism.streaming.replay import (
    DEFAULT_STREAM_RUNS,
    replay_deliveries,
    replay_text_files,
)

_PICKUP_SHAPE = inputs.PICKUP_DIMENSION, inputs.PICKUP_CLUSTERS


def stream_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all review files and return the user statistics."""
    job = reviews.ReviewIngest(spark, work_folder(spark, "ingest"))
    replay_text_files(read_table(spark, data_dir, "review_lines"), job.start)
    return job.user_stats.read()


STREAM_REVIEW_FILES_SQL = f"WITH {sql.REVIEW_LINES} {sql.USER_STATS}"


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products from the latest published ranking."""
    job = reviews.TopProducts(spark, work_folder(spark, "top-products"), n=10)
    replay_deliveries(
        read_table(spark, data_dir, "reviews"), F.col("batch_no"), job.start
    )
    return job.top.read()


STREAM_TOP_PRODUCTS_SQL = f"WITH {sql.VALID_REVIEWS}, {sql.NORMALIZED} {sql.TOP_TEN}"


def stream_normalized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review normalized against its user's running mean at ingestion time."""
    job = reviews.NormalizedReviews(spark, work_folder(spark, "normalized"))
    replay_deliveries(
        read_table(spark, data_dir, "reviews"), F.col("batch_no"), job.start
    )
    return job.normalized.read()


STREAM_NORMALIZED_REVIEWS_SQL = f"""
WITH {sql.VALID_REVIEWS}
SELECT *, count(*) OVER so_far AS rating_count, rating - avg(rating) OVER so_far AS norm_rating
FROM counted WINDOW so_far AS (PARTITION BY user_id ORDER BY batch_no)"""


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean rating per event date, including late-arriving reviews."""
    job = reviews.DailyRatings(spark, work_folder(spark, "daily"))
    replay_deliveries(
        read_table(spark, data_dir, "reviews"), F.col("batch_no"), job.start
    )
    return job.days.read()


STREAM_DAILY_RATINGS_SQL = f"""
WITH {sql.VALID_REVIEWS}
SELECT DATE '1970-01-01' + (ts // 86400)::INT AS review_day, count(*) AS n_reviews,
       avg(rating) AS avg_rating, min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no
FROM counted WHERE ts BETWEEN 0 AND 4102444799 GROUP BY ALL"""


def stream_cluster_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, centroid and scatter of each pickup cluster after the last delivery."""
    job = clusters.ClusterMoments(spark, work_folder(spark, "moments"), *_PICKUP_SHAPE)
    replay_deliveries(
        read_table(spark, data_dir, "pickups"), F.col("batch_no"), job.start
    )
    return job.moments.read()


STREAM_CLUSTER_MOMENTS_SQL = f"""
WITH {sql.PICKUPS}, {sql.CENTERED}
SELECT cluster_id, cluster_size, centroid, sum(sq_distance) AS scatter FROM centered GROUP BY ALL"""


def stream_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sample about 20 points from each high-dimensional cluster."""
    job = clusters.StratifiedSample(
        spark, work_folder(spark, "sample"), 20, inputs.WIDE_DIMENSION
    )
    # This table has no arrival order, so hash-partition its rows evenly across deliveries.
    delivery = F.pmod(F.xxhash64("point_id"), DEFAULT_STREAM_RUNS)
    replay_deliveries(read_table(spark, data_dir, "wide_points"), delivery, job.start)
    return job.sample.read()


STREAM_STRATIFIED_SAMPLE_SQL = f"""
WITH {sql.WIDE_CLUSTERING}
SELECT point_id, cluster_id, features, cluster_size
FROM points WHERE {sql.draw()} < 20 / cluster_size"""


def stream_assign_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all point files using twelve fixed centres and return each cluster's size and cost."""
    model = inputs.start_centers(spark, data_dir, 12)
    output_dir = work_folder(spark, "labelling")
    job = clusters.PointFileLabeller(model, inputs.FEATURE_DIMENSION, output_dir)
    replay_text_files(read_table(spark, data_dir, "point_lines"), job.start)
    return job.clusters.read()


STREAM_ASSIGN_POINT_FILES_SQL = f"""
WITH {sql.POINT_LINES},
points AS MATERIALIZED (SELECT line_id AS point_id, features FROM readable WHERE len(features) = 8),
{sql.start_centers("k = 12")}, {sql.lloyd(0)}
SELECT cluster_id, count(*) AS cluster_size, sum(sq_distance) AS cost,
       max(sq_distance) AS max_sq_distance
FROM labels_0 GROUP BY ALL"""


def stream_silhouette_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure silhouette drift in later pickup deliveries, using the first as the baseline."""
    pickups = read_table(spark, data_dir, "pickups")
    delivery = F.col("batch_no")
    is_baseline = (
        delivery == inputs.pickups(spark, data_dir).agg(F.min(delivery)).first()[0]
    )
    output_dir = work_folder(spark, "drift")
    job = clusters.SilhouetteDrift(
        pickups.filter(is_baseline), output_dir, *_PICKUP_SHAPE
    )
    replay_deliveries(pickups.filter(~is_baseline), delivery, job.start)
    return job.drift.read()


STREAM_SILHOUETTE_DRIFT_SQL = f"""
WITH {sql.PICKUPS},
baseline AS (SELECT * FROM points WHERE batch_no = (SELECT min(batch_no) FROM points)),
means AS (
    SELECT p.batch_no, p.point_id, p.cluster_id, q.cluster_id AS other,
           avg({sql.squared_euclidean("p.features", "q.features")}) AS d
    FROM points p JOIN baseline q ON p.batch_no > q.batch_no GROUP BY ALL),
scored AS (
    SELECT batch_no, point_id, cluster_id, min(d) FILTER (other = cluster_id) AS a,
           min(d) FILTER (other <> cluster_id) AS b
    FROM means GROUP BY ALL)
SELECT batch_no, cluster_id, count(*) AS n_points, avg({sql.score()}) AS mean_silhouette,
       count(*) FILTER (b < a) AS n_negative
FROM scored GROUP BY ALL"""


def stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update six stored centres with streaming k-means over all deliveries and return them."""
    centers = inputs.start_centers(spark, data_dir, 6)
    job = clusters.StreamingKMeans(
        centers, work_folder(spark, "kmeans"), inputs.FEATURE_DIMENSION
    )
    replay_deliveries(
        read_table(spark, data_dir, "feature_points"), F.col("batch_no"), job.start
    )
    return job.model.read().drop("batch_id")
