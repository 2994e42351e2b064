"""Queries that fit and apply k-means. Output is written to a new working directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.operators import kmeans, selection
from asterism.operators.deliveries import get_latest_delivery
from asterism.plans import models, sweeps
from asterism.queries import definitions as sql
from asterism.queries import inputs
from asterism.sources.folders import work_folder
from asterism.sources.tables import read_table


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to the nearest of the 64 stored centres."""
    points = inputs.feature_points(spark, data_dir).select("point_id", "features")
    labelled = kmeans.assign_clusters(points, inputs.start_centers(spark, data_dir, 64))
    return labelled.drop("features")


ASSIGN_CLUSTERS_SQL = f"""
WITH {sql.FEATURE_POINTS}, {sql.start_centers("k = 64")}, {sql.lloyd(0)}
SELECT point_id, cluster_id, sq_distance FROM labels_0"""


def lloyd_from_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten Lloyd iterations from the eight stored centres and return the updated centres."""
    centers = inputs.start_centers(spark, data_dir, 8)
    return kmeans.lloyd_from_centers(
        inputs.feature_points(spark, data_dir), centers, iterations=10
    )


LLOYD_FROM_CENTERS_SQL = f"""
WITH {sql.FEATURE_POINTS}, {sql.start_centers("k = 8")}, {sql.lloyd(10)}
SELECT cluster_id, center, count(point_id) AS cluster_size, coalesce(sum(sq_distance), 0) AS cost
FROM centers_10 LEFT JOIN labels_10 USING (cluster_id) GROUP BY ALL"""


def lloyd_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace convergence from the seven stored centres to show how many iterations a sweep needs."""
    centers = inputs.start_centers(spark, data_dir, 7)
    return kmeans.convergence_trace(
        inputs.feature_points(spark, data_dir), centers, max_iter=20
    )


_ALL_LABELS = " UNION ALL ".join(
    f"SELECT {i + 1} AS round_no, * FROM labels_{i}" for i in range(20)
)
LLOYD_CONVERGENCE_TRACE_SQL = f"""
WITH {sql.FEATURE_POINTS}, {sql.start_centers("k = 7")}, {sql.lloyd(19)},
history AS (
    SELECT *, lag(cluster_id) OVER (PARTITION BY point_id ORDER BY round_no) AS earlier_id
    FROM ({_ALL_LABELS})),
trace AS (
    SELECT round_no, sum(sq_distance) AS cost,
           count(*) FILTER (cluster_id IS DISTINCT FROM earlier_id) AS n_changed,
           ((SELECT count(*) FROM centers_0) - count(DISTINCT cluster_id))::INT AS n_empty
    FROM history GROUP BY round_no)
SELECT * FROM trace
WHERE round_no <= (SELECT coalesce(min(round_no), 20) FROM trace WHERE n_changed = 0)"""


def best_k_of_stored_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost and exact silhouette of each stored set of centres and flag the best."""
    points = inputs.feature_points(spark, data_dir)
    return selection.score_stored_models(points, inputs.start_centers(spark, data_dir))


BEST_K_OF_STORED_CENTERS_SQL = f"""
WITH {sql.FEATURE_POINTS}, {sql.start_centers("true")}, {sql.model_scores(0)}
SELECT k, n_clusters, cost, silhouette,
       row_number() OVER (ORDER BY silhouette DESC NULLS LAST, k) = 1 AS is_best
FROM models"""


def kmeans_sweep_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep k = 4 to 7 from stored centres, stopping after k = 5 and then resuming."""
    points = inputs.feature_points(spark, data_dir)
    output = work_folder(spark, "sweep")
    centers = inputs.start_centers(spark, data_dir, 4, 5, 6, 7)
    sweeps.run_resumable_sweep(
        points, centers, output, iterations=10, should_stop=lambda k: k >= 5
    )
    return sweeps.run_resumable_sweep(points, centers, output, iterations=10).drop(
        "centers"
    )


KMEANS_SWEEP_RESUME_SQL = f"""
WITH {sql.FEATURE_POINTS}, {sql.start_centers("k BETWEEN 4 AND 7")}, {sql.model_scores(10)}
SELECT * FROM models"""


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k = 8 to 10 on the pickups and report estimated silhouettes and timings."""
    pickups = inputs.pickups(spark, data_dir)
    return selection.kmeans_sweep(
        pickups, k_start=8, n_values=3, max_iter=20, budget=3000
    )


def best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best k from 2 to 10 for the unlabelled points by exact silhouette."""
    scores = selection.fit_and_score(
        inputs.feature_points(spark, data_dir), ks=range(2, 11)
    )
    return selection.best_k(scores).select("k", "silhouette")


def kmeans_parallel_seeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize and save 100 well-separated centres for the high-dimensional points."""
    points = inputs.wide_points(spark, data_dir)
    return models.train_model(points, 100, work_folder(spark, "seeds"), max_iter=0)


def fit_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k = 50 on the high-dimensional points and return the saved centres."""
    return models.train_model(
        inputs.wide_points(spark, data_dir), 50, work_folder(spark, "model")
    )


def kmeans_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k = 6 with five random initializations and save the lowest-cost model."""
    points = inputs.feature_points(spark, data_dir)
    return models.train_with_restarts(
        points, 6, n_runs=5, model_folder=work_folder(spark, "model")
    )


def kmeans_fit_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k = 6 on about 3,000 sampled points and compute cluster sizes and costs on all points."""
    return kmeans.fit_on_sample(
        inputs.feature_points(spark, data_dir), k=6, sample_size=3000
    )


def kmeans_label_new_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a k = 6 model on earlier batches, then use it to label the latest batch."""
    points = inputs.feature_points(spark, data_dir)
    output = work_folder(spark, "labelling")
    is_new = F.col("batch_no") == get_latest_delivery(
        read_table(spark, data_dir, "feature_points")
    )
    models.train_model(points.filter(~is_new), 6, f"{output}/model")
    labelled = models.label_points(
        points.filter(is_new), f"{output}/model", f"{output}/points"
    )
    return labelled.select("point_id", "cluster_id", "center", "sq_distance")


def recluster_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster the pickups with k = 10 and report which original clusters split or merge."""
    return models.recluster(inputs.pickups(spark, data_dir), inputs.PICKUP_CLUSTERS)
