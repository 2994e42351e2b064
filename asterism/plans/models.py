"""Jobs that fit, save and apply k-means models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.frames import cached, collect_or_materialize, create_local_frame
from asterism.operators.blocks import cached_blocks
from asterism.operators.kmeans import (
    DEFAULT_MAX_ITER,
    MODEL_SCHEMA,
    assign_clusters,
    fit_kmeans,
    fit_models,
    fit_restarts,
    create_model_frame,
    with_centers,
)
from asterism.operators.sampling import DEFAULT_SEED
from asterism.plans.loading import load_point_files
from asterism.sources.results import read_result, write_result
from asterism.sources.text import format_clustered_lines

_RUNS_SCHEMA = "run_no int, n_points bigint, centers array<array<double>>, cost double, is_best boolean"


def train_model(
    points: DataFrame,
    k: int,
    model_folder: str,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit and save a model, and return the saved model with the total ``n_points``.

    With ``max_iter=0`` the model holds only the initial centers, for later Lloyd iterations.
    """
    require_at_least(1, k=k)
    with cached_blocks(points) as blocks:
        (fit,) = fit_models(blocks, [k], max_iter, seed)
    model = write_result(create_model_frame(points.sparkSession, fit), model_folder)
    return model.withColumn("n_points", F.lit(blocks.n_points).cast("bigint"))


def train_with_restarts(
    points: DataFrame,
    k: int,
    n_runs: int,
    model_folder: str,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit from ``n_runs`` random initializations in shared scans and save the lowest-cost model.

    Returns one row per run.
    """
    require_at_least(1, k=k, n_runs=n_runs)
    spark = points.sparkSession
    with cached_blocks(points) as blocks:
        fits = fit_restarts(blocks, k, n_runs, max_iter, seed)
    best_fit = min(fits, key=lambda fit: fit.cost)
    write_result(create_model_frame(spark, best_fit), model_folder)
    rows = [
        (run_no, blocks.n_points, fit.centers.tolist(), fit.cost, fit is best_fit)
        for run_no, fit in enumerate(fits, start=1)
    ]
    return create_local_frame(spark, rows, _RUNS_SCHEMA)


def load_model(spark: SparkSession, model_folder: str) -> DataFrame:
    """Load the latest model saved in ``model_folder``."""
    return collect_or_materialize(read_result(spark, model_folder, schema=MODEL_SCHEMA))


def label_points(points: DataFrame, model_folder: str, output: str) -> DataFrame:
    """Label points using a saved model, write them, and return them with their ``center``."""
    model = load_model(points.sparkSession, model_folder)
    return with_centers(write_result(assign_clusters(points, model), output), model)


def run_fit_model(
    spark: SparkSession,
    path: str,
    output: str,
    k: int,
    max_iter: int = DEFAULT_MAX_ITER,
    num_partitions: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit ``k`` centers to plain or gzipped point files using :func:`train_model`.

    Writes under ``output``: ``input`` (parsed points and quarantined lines) and ``model``.
    """
    require_at_least(1, k=k)
    require_at_least(0, max_iter=max_iter, seed=seed)
    load = load_point_files(spark, path, f"{output}/input", num_partitions)
    return train_model(load.table, k, f"{output}/model", max_iter, seed)


def run_label_files(
    spark: SparkSession,
    path: str,
    output: str,
    model: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Label point files using the model that :func:`run_fit_model` saved under ``model``.

    Lines that do not match the model's dimension are quarantined. Writes under ``output``:
    ``input``, ``clustering`` (text input for the silhouette report) and ``clusters`` (the size
    and cost of each non-empty cluster). Returns ``clusters``.
    """
    centers = load_model(spark, f"{model}/model")
    dimension = centers.agg(F.max(F.size("center"))).first()[0]
    load = load_point_files(
        spark, path, f"{output}/input", num_partitions, dimension=dimension
    )
    with cached(assign_clusters(load.table, centers)) as labelled:
        write_result(format_clustered_lines(labelled), f"{output}/clustering", "text")
        cluster_stats = labelled.groupBy("cluster_id").agg(
            F.count("*").alias("cluster_size"), F.sum("sq_distance").alias("cost")
        )
        return write_result(cluster_stats, f"{output}/clusters")


def recluster(
    clustering: DataFrame,
    k: int,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means to clustered points and return a contingency table of old and new clusters."""
    model = fit_kmeans(clustering, k, max_iter, seed)
    contingency = (
        assign_clusters(
            clustering.selectExpr("cluster_id AS given_id", "features"), model
        )
        .groupBy("given_id", "cluster_id")
        .agg(F.count("*").alias("n_points"), F.sum("sq_distance").alias("cost"))
    )
    return with_centers(contingency, model).select(
        F.col("given_id").alias("cluster_id"),
        F.col("cluster_id").alias("new_cluster_id"),
        "center",
        "n_points",
        "cost",
        F.sum("n_points").over(Window.partitionBy("given_id")).alias("given_size"),
    )
