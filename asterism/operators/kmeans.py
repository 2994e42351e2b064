"""K-means on DataFrames. A model is a DataFrame with ``cluster_id`` and ``center`` columns."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.frames import (
    broadcast_if_local,
    collect_or_materialize,
    create_local_frame,
)
from asterism.operators.blocks import PointBlocks, cached_blocks
from asterism.operators.distances import measure
from asterism.operators.lloyd import Tally, run_lloyd, trace_lloyd
from asterism.operators.sampling import DEFAULT_SEED
from asterism.operators.seeding import seed_restart_centers, seed_centers

DEFAULT_MAX_ITER = 20
# A fit has converged once updating the centers would reduce the cost by at most this fraction.
FIT_TOLERANCE = 1e-4

MODEL_SCHEMA = "cluster_id int, center array<double>, cluster_size bigint, cost double"


class Centers(NamedTuple):
    """A model collected to the driver: ascending cluster ids and one coordinate row per id."""

    ids: list[int]
    coordinates: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[dict]) -> "Centers":
        """Build an instance from rows with ``cluster_id`` and ``center``."""
        rows = sorted(rows, key=lambda row: row["cluster_id"])
        coordinates = (
            np.array([row["center"] for row in rows]) if rows else np.empty((0, 0))
        )
        return cls([row["cluster_id"] for row in rows], coordinates)


def collect_centers(model: DataFrame) -> Centers:
    """Collect a model's centers to update them. The result scales with k, not the data size."""
    return Centers.of(model.select("cluster_id", "center").toArrow().to_pylist())


def collect_center_sets(models: DataFrame) -> dict[int, Centers]:
    """Collect the centers of several models, keyed by their ``k`` column in ascending order."""
    table = models.select("k", "cluster_id", "center").toArrow()
    rows_by_k: dict[int, list[dict]] = {}
    for row in table.sort_by("k").to_pylist():
        rows_by_k.setdefault(row["k"], []).append(row)
    return {k: Centers.of(rows) for k, rows in rows_by_k.items()}


def create_model_frame(
    spark: SparkSession, stats: Tally, ids: Sequence[int] | None = None
) -> DataFrame:
    """Create a model DataFrame with each cluster's size and cost. ``ids`` defaults to 0..k-1."""
    ids = range(len(stats.centers)) if ids is None else ids
    columns = (ids, stats.centers.tolist(), stats.sizes.tolist(), stats.costs.tolist())
    return create_local_frame(spark, zip(*columns, strict=True), MODEL_SCHEMA)


def fit_models(
    blocks: PointBlocks,
    k_values: Sequence[int],
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
) -> list[Tally]:
    """Initialize and fit one model per entry of ``k_values``, sharing scans between models."""
    require_at_least(0, max_iter=max_iter)
    return run_lloyd(
        blocks, seed_centers(blocks, k_values, seed), max_iter, FIT_TOLERANCE
    )


def fit_restarts(
    blocks: PointBlocks,
    k: int,
    n_runs: int,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
) -> list[Tally]:
    """Fit ``k`` centers from each of ``n_runs`` random initializations, sharing scans."""
    return run_lloyd(
        blocks, seed_restart_centers(blocks, k, n_runs, seed), max_iter, FIT_TOLERANCE
    )


def fit_kmeans(
    points: DataFrame,
    k: int,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit ``k`` centers, capped at the distinct point count. ``max_iter=0`` only initializes."""
    require_at_least(1, k=k)
    with cached_blocks(points) as blocks:
        (stats,) = fit_models(blocks, [k], max_iter, seed)
    return create_model_frame(points.sparkSession, stats)


def lloyd_from_centers(
    points: DataFrame,
    initial_model: DataFrame,
    iterations: int,
    weight_col: str | None = None,
) -> DataFrame:
    """Run a fixed number of iterations from ``initial_model``, preserving its cluster ids."""
    ids, coordinates = collect_centers(initial_model)
    with cached_blocks(points, weight_col) as blocks:
        (stats,) = run_lloyd(blocks, [coordinates], iterations)
    return create_model_frame(points.sparkSession, stats, ids)


def convergence_trace(
    points: DataFrame, initial_model: DataFrame, max_iter: int
) -> DataFrame:
    """Return one row per iteration from ``initial_model``, until no point changes cluster."""
    coordinates = collect_centers(initial_model).coordinates
    with cached_blocks(points) as blocks:
        history = list(trace_lloyd(blocks, coordinates, max_iter))
    rows = [(iteration, *stats) for iteration, stats in enumerate(history, start=1)]
    schema = "round_no int, cost double, n_changed bigint, n_empty int"
    return create_local_frame(points.sparkSession, rows, schema)


def assign_clusters(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add the nearest center's ``cluster_id`` and the ``sq_distance`` to that center.

    Ties go to the lowest id. The result is empty if the model has no centers.
    """
    targets = model.selectExpr("cluster_id", "center", "1D AS weight", "0D AS offset")
    unlabeled = points.drop("cluster_id")
    labeled = measure(unlabeled, targets).select(
        *unlabeled.columns,
        F.col("nearest_id").alias("cluster_id"),
        F.col("nearest_distance").alias("sq_distance"),
    )
    return labeled.filter(F.lit(not model.isEmpty()))


def with_centers(clustering: DataFrame, model: DataFrame) -> DataFrame:
    """Left join each row to its ``center`` on ``cluster_id``. Supports models of any size."""
    centers = collect_or_materialize(model.select("cluster_id", "center"))
    return clustering.join(broadcast_if_local(centers), "cluster_id", "left")


def fit_on_sample(
    points: DataFrame,
    k: int,
    sample_size: int,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
    id_col: str = "point_id",
) -> DataFrame:
    """Fit on a uniform sample of about ``sample_size`` points, then evaluate on all points.

    Scans the points three times in total. Returns one row per center with ``cluster_size``,
    ``n_sampled``, ``cost`` and the overall ``n_points``.
    """
    require_at_least(1, k=k)
    require_at_least(k, sample_size=sample_size)
    n_points = points.count()
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 11) / 2.0**53
    flagged = points.select(
        "features", (uniform * n_points < sample_size).alias("is_sampled")
    )
    model = fit_kmeans(
        flagged.filter("is_sampled").hint("rebalance"), k, max_iter, seed
    )
    cluster_stats = (
        assign_clusters(flagged, model)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("cluster_size"),
            F.count_if("is_sampled").alias("n_sampled"),
            F.sum("sq_distance").alias("cost"),
        )
    )
    return (
        model.select("cluster_id", "center")
        .join(cluster_stats, "cluster_id", "left")
        .fillna(0)
        .withColumn("n_points", F.lit(n_points).cast("bigint"))
    )
