"""Queries that validate, sample and summarize existing clusterings."""

from pyspark.sql import DataFrame, SparkSession

from asterism.functions import vectors
from asterism.operators import diagnostics, moments, points, sampling, silhouette
from asterism.queries import definitions as sql
from asterism.queries import inputs
from asterism.sources.tables import read_table

_DISTANCE_SUM = ("point_id", "to_cluster_id", "cluster_id", "n_sampled", "dist_sum")


def validate_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the pickups for empty clusters, null or out-of-range labels and invalid vectors."""
    pickups = read_table(spark, data_dir, "pickups")
    return points.validate_clustering(
        pickups, inputs.PICKUP_CLUSTERS, inputs.PICKUP_DIMENSION
    )


VALIDATE_CLUSTERING_SQL = f"""
WITH classed AS (
    SELECT cluster_id, CASE WHEN features IS NULL THEN 'missing'
                            WHEN len(features) <> 2 THEN 'wrong_dimension'
                            WHEN {sql.all_finite("features")} THEN 'sound'
                            ELSE 'not_finite' END AS kind
    FROM pickups UNION ALL SELECT i::INT, NULL FROM range(10) r(i))
SELECT cluster_id, count(kind) AS n_rows, count(*) FILTER (kind = 'missing') AS n_missing,
       count(*) FILTER (kind = 'wrong_dimension') AS n_wrong_dimension,
       count(*) FILTER (kind = 'not_finite') AS n_not_finite,
       count(*) FILTER (kind = 'sound') AS n_sound,
       CASE WHEN cluster_id IS NULL THEN 'unlabelled'
            WHEN cluster_id NOT BETWEEN 0 AND 9 THEN 'out_of_range'
            WHEN n_sound = 0 THEN 'empty' ELSE 'ok' END AS status
FROM classed GROUP BY cluster_id"""


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups in each cluster."""
    return sampling.cluster_sizes(inputs.pickups(spark, data_dir))


CLUSTER_SIZES_SQL = (
    f"WITH {sql.PICKUPS} SELECT DISTINCT cluster_id, cluster_size FROM points"
)


def cluster_sampling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling rates that yield about 20 points per high-dimensional cluster."""
    return sampling.sampling_rates(inputs.wide_clustering(spark, data_dir), t=20)


CLUSTER_SAMPLING_RATES_SQL = f"""
WITH {sql.WIDE_CLUSTERING}
SELECT DISTINCT cluster_id, cluster_size, least(20 / cluster_size, 1) AS probability FROM points"""


def attach_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each pickup's inclusion probability for a sample of about 100 points per cluster."""
    pickups = inputs.pickups(spark, data_dir).select("point_id", "cluster_id")
    return sampling.attach_cluster_stats(
        pickups, sampling.sampling_rates(pickups, t=100)
    )


ATTACH_CLUSTER_STATS_SQL = f"""
WITH {sql.PICKUPS}
SELECT point_id, cluster_id, cluster_size, least(100 / cluster_size, 1) AS probability
FROM points"""


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 100 pickups per cluster, deterministically by point ID."""
    pickups = inputs.pickups(spark, data_dir).select(
        "point_id", "cluster_id", "features"
    )
    return sampling.stratified_sample(pickups, t=100)


STRATIFIED_SAMPLE_SQL = f"""
WITH {sql.PICKUPS}
SELECT point_id, cluster_id, features, cluster_size, least(100 / cluster_size, 1) AS probability
FROM points WHERE {sql.draw()} < 100 / cluster_size"""


def budget_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 1,000 pickups, split evenly across the three coarse clusters."""
    pickups = inputs.coarse_pickups(spark, data_dir)
    sample = sampling.budget_sample(pickups, budget=1000, k=inputs.COARSE_CLUSTERS)
    return sample.select(
        "point_id", "coarse_id", "features", "cluster_size", "probability"
    )


BUDGET_SAMPLE_SQL = f"""
WITH {sql.COARSE_PICKUPS}
SELECT point_id, coarse_id, features, cluster_size, least(333 / cluster_size, 1) AS probability
FROM points WHERE {sql.draw()} < 333 / cluster_size"""


def fixed_size_cluster_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample exactly 100 pickups per cluster, with sampling weights."""
    pickups = inputs.pickups(spark, data_dir).select(
        "point_id", "cluster_id", "features"
    )
    return sampling.fixed_size_sample(pickups, t=100)


FIXED_SIZE_CLUSTER_SAMPLE_SQL = f"""
WITH {sql.PICKUPS}
SELECT point_id, cluster_id, features, (row_number() OVER by_draw)::INT AS draw_no,
       cluster_size / least(cluster_size, 100) AS weight
FROM points WINDOW by_draw AS (PARTITION BY cluster_id ORDER BY {sql.draw()}, point_id)
QUALIFY draw_no <= 100"""


def cluster_distance_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the squared distances from each pickup to each cluster's sample of about 100 points."""
    pickups = inputs.pickups(spark, data_dir).select(
        "point_id", "cluster_id", "features"
    )
    summary = moments.sample_and_summarize(pickups, t=100)
    return silhouette.distance_sums(pickups, summary).select(*_DISTANCE_SUM)


CLUSTER_DISTANCE_SUMS_SQL = f"""
WITH {sql.PICKUPS}, {sql.sampled_scores(100)} SELECT * EXCLUDE (n_expected) FROM sums"""


def sample_distance_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum squared distances by point and cluster within a sample of about 5 points per cluster."""
    clustering = inputs.wide_clustering(spark, data_dir)
    return silhouette.sample_distance_sums(clustering, t=5).select(*_DISTANCE_SUM)


SAMPLE_DISTANCE_SUMS_SQL = f"""
WITH {sql.WIDE_CLUSTERING}, {sql.sampled_scores(5, scored="drawn")}
SELECT * EXCLUDE (n_expected) FROM sums"""


def cluster_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, centroid, scatter and squared radius of each high-dimensional cluster."""
    return moments.cluster_extents(
        inputs.wide_clustering(spark, data_dir), inputs.WIDE_DIMENSION
    )


CLUSTER_MOMENTS_SQL = f"""
WITH {sql.WIDE_CLUSTERING}, {sql.CENTERED}
SELECT cluster_id, cluster_size, centroid, sum(sq_distance) AS scatter,
       max(sq_distance) AS max_sq_distance
FROM centered GROUP BY ALL"""


def squared_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pickup's squared distance to its cluster centroid."""
    pickups = inputs.pickups(spark, data_dir)
    distance = vectors.squared_distance("features", "centroid", inputs.PICKUP_DIMENSION)
    with_centroid = sampling.attach_cluster_stats(
        pickups, moments.cluster_moments(pickups)
    )
    return with_centroid.select("point_id", "cluster_id", distance.alias("sq_distance"))


SQUARED_DISTANCE_SQL = f"""
WITH {sql.PICKUPS}, {sql.CENTERED} SELECT point_id, cluster_id, sq_distance FROM centered"""


def cluster_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five pickups nearest to the centroid in each cluster."""
    pickups = inputs.pickups(spark, data_dir).select(
        "point_id", "cluster_id", "features"
    )
    return diagnostics.cluster_representatives(pickups, 5, inputs.PICKUP_DIMENSION)


CLUSTER_REPRESENTATIVES_SQL = f"""
WITH {sql.PICKUPS}, {sql.CENTERED}
SELECT point_id, cluster_id, features, sq_distance, (row_number() OVER nearest)::INT AS position
FROM centered WINDOW nearest AS (PARTITION BY cluster_id ORDER BY sq_distance::FLOAT, point_id)
QUALIFY position <= 5"""


def centroid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each pickup cluster's centroid drift per batch, relative to sampling noise."""
    return diagnostics.centroid_drift(inputs.pickups(spark, data_dir))


CENTROID_DRIFT_SQL = f"""
WITH {sql.PICKUPS}, {sql.CENTERED},
spread AS (SELECT *, avg(sq_distance) OVER (PARTITION BY cluster_id) AS variance FROM centered)
SELECT cluster_id, batch_no, count(*) AS n_points,
       {sql.squared_euclidean("[favg(features[1]), favg(features[2])]", "centroid")} AS sq_shift,
       sq_shift * n_points / nullif(variance, 0) AS drift_ratio
FROM spread GROUP BY cluster_id, batch_no, centroid, variance"""


def cluster_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared distance for each cluster pair to find poorly separated clusters."""
    return diagnostics.cluster_distance_matrix(inputs.wide_clustering(spark, data_dir))


CLUSTER_DISTANCE_MATRIX_SQL = f"""
WITH {sql.WIDE_CLUSTERING}
SELECT p.cluster_id, q.cluster_id AS to_cluster_id, p.cluster_size,
       q.cluster_size AS to_cluster_size,
       avg({sql.squared_euclidean("p.features", "q.features")}) AS mean_sq_distance
FROM points p, points q GROUP BY ALL"""
