"""Model selection for k-means: choose the number of clusters by silhouette score."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.arguments import require_at_least, require_one_of, require_partition_count
from asterism.frames import create_local_frame
from asterism.functions.geometry import DistanceTargets
from asterism.operators.blocks import Block, PointBlocks, cached_blocks
from asterism.operators.diagnostics import with_is_best
from asterism.operators.kmeans import DEFAULT_MAX_ITER, collect_center_sets, fit_models
from asterism.operators.lloyd import Tally, group_center_sets, compute_cluster_stats
from asterism.operators.sampling import DEFAULT_SEED, budget_per_cluster
from asterism.operators.silhouette import DENOMINATORS
from asterism.timing import Stopwatch

SWEEP_SCHEMA = (
    "k int, n_points bigint, centers array<array<double>>, cost double, silhouette double,"
    " clustering_ms bigint, silhouette_ms bigint"
)
MODELS_SCHEMA = (
    "k int, n_points bigint, n_clusters int, cost double, silhouette double,"
    " centers array<array<double>>"
)


class SweepRow(NamedTuple):
    """Sweep result for one k. ``silhouette_ms`` includes sampling time."""

    k: int
    n_points: int
    centers: list[list[float]]
    cost: float
    silhouette: float | None
    clustering_ms: int
    silhouette_ms: int


def sweep_range(
    k_start: int, n_values: int, max_iter: int, budget: int, seed: int
) -> range:
    """Return the k values for a sweep, after validating that each can be scored."""
    require_at_least(2, k_start=k_start)
    require_at_least(1, n_values=n_values, max_iter=max_iter)
    require_at_least(0, seed=seed)
    ks = range(k_start, k_start + n_values)
    budget_per_cluster(budget, ks[-1])
    return ks


def model_silhouettes(
    blocks: PointBlocks,
    fits: Sequence[Tally],
    sample_sizes: Sequence[int] | None = None,
    denominator: str = "expected",
    seed: int = DEFAULT_SEED,
) -> list[float | None]:
    """Return each fitted model's mean silhouette, or ``None`` if it has fewer than two clusters.

    A ``Tally`` already holds the cluster moments, so exact scoring takes one scan for all models.
    Scoring against a Poisson sample takes one more; ``sample_sizes`` sets each model's target
    sample size per cluster.
    """
    require_one_of(DENOMINATORS, denominator=denominator)
    sample_stats, expected = fits, [fit.sizes for fit in fits]
    if sample_sizes is not None:
        expected = [
            fit.sizes.clip(max=t) for fit, t in zip(fits, sample_sizes, strict=True)
        ]
        rates = [
            sizes / fit.sizes.clip(min=1)
            for fit, sizes in zip(fits, expected, strict=True)
        ]
        sample_stats = compute_cluster_stats(
            blocks, [fit.centers for fit in fits], rates, seed
        )
    scorers = [
        _Scorer(stats, sizes if denominator == "expected" else stats.sizes)
        for stats, sizes in zip(sample_stats, expected, strict=True)
    ]
    groups = group_center_sets([fit.centers for fit in fits])
    return [
        mean
        for group in groups
        for mean in _compute_mean_scores(blocks, [scorers[i] for i in group])
    ]


def best_index(silhouettes: Sequence[float | None]) -> int:
    """Return the index of the highest silhouette. Ties go to the first, and ``None`` ranks last."""
    return int(
        np.argmax([-np.inf if value is None else value for value in silhouettes])
    )


def best_k(sweep: DataFrame) -> DataFrame:
    """Return the sweep row with the highest ``silhouette``, breaking ties by smallest ``k``."""
    return sweep.orderBy(F.desc_nulls_last("silhouette"), "k").limit(1)


def sweep_blocks(
    blocks: PointBlocks,
    ks: Sequence[int],
    max_iter: int,
    budget: int,
    seed: int = DEFAULT_SEED,
) -> list[SweepRow]:
    """Fit and score each k separately so that timings can be reported per k."""
    rows = []
    for k in ks:
        with Stopwatch() as fit_timer:
            (fit,) = fit_models(blocks, [k], max_iter, seed)
        with Stopwatch() as score_timer:
            (score,) = model_silhouettes(
                blocks, [fit], [budget_per_cluster(budget, k)], seed=seed
            )
        timings = (fit_timer.milliseconds, score_timer.milliseconds)
        rows.append(
            SweepRow(
                k, blocks.n_points, fit.centers.tolist(), fit.cost, score, *timings
            )
        )
    return rows


def kmeans_sweep(
    points: DataFrame,
    k_start: int,
    n_values: int,
    max_iter: int,
    budget: int,
    seed: int = DEFAULT_SEED,
    num_partitions: int | None = None,
) -> DataFrame:
    """Fit k-means and estimate its silhouette for ``n_values`` values of k from ``k_start``.

    Each estimate samples about ``budget // k`` points per cluster.
    """
    ks = sweep_range(k_start, n_values, max_iter, budget, seed)
    require_partition_count(num_partitions)
    partitioned = (
        points.select("features").repartition(num_partitions)
        if num_partitions
        else points
    )
    with cached_blocks(partitioned, keep_partitions=bool(num_partitions)) as blocks:
        rows = sweep_blocks(blocks, ks, max_iter, budget, seed)
    return create_local_frame(points.sparkSession, rows, SWEEP_SCHEMA)


def build_models_df(
    spark: SparkSession,
    ks: Sequence[int],
    fits: Sequence[Tally],
    silhouettes: Sequence[float | None],
) -> DataFrame:
    """Build a DataFrame with one row per scored model."""
    rows = [
        (
            k,
            int(fit.sizes.sum()),
            fit.n_clusters,
            fit.cost,
            silhouette,
            fit.centers.tolist(),
        )
        for k, fit, silhouette in zip(ks, fits, silhouettes, strict=True)
    ]
    return create_local_frame(spark, rows, MODELS_SCHEMA)


def fit_and_score(
    points: DataFrame,
    ks: Sequence[int],
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit every k and score it exactly, in shared scans. This is the fastest way to sweep."""
    require_at_least(2, k=min(ks))
    with cached_blocks(points) as blocks:
        fits = fit_models(blocks, ks, max_iter, seed)
        return build_models_df(
            points.sparkSession, ks, fits, model_silhouettes(blocks, fits)
        )


def score_stored_models(points: DataFrame, models: DataFrame) -> DataFrame:
    """Compute exact scores for stored models, keyed by ``k``, without refitting their centres."""
    center_sets = collect_center_sets(models)
    with cached_blocks(points) as blocks:
        fits = compute_cluster_stats(
            blocks, [centers.coordinates for centers in center_sets.values()]
        )
        scores = model_silhouettes(blocks, fits)
    scored = build_models_df(points.sparkSession, list(center_sets), fits, scores)
    return with_is_best(scored.drop("n_points", "centers"))


class _Scorer:
    """Assigns points to their nearest centre and scores them against the sample statistics."""

    def __init__(self, sample_stats: Tally, divisors: np.ndarray) -> None:
        valid_mask = divisors > 0
        self.centers = DistanceTargets(sample_stats.centers)
        self.cluster_of_center = np.where(valid_mask, np.cumsum(valid_mask) - 1, -1)
        self.clusters = DistanceTargets(
            sample_stats.means[valid_mask],
            sample_stats.sizes[valid_mask] / divisors[valid_mask],
            sample_stats.scatters[valid_mask] / divisors[valid_mask],
        )

    def total_and_count(self, block: Block) -> tuple[float, float]:
        if len(self.clusters.centers) < 2:
            return 0.0, 0.0
        cluster_indices = self.cluster_of_center[self.centers.nearest(block.points)]
        scores = self.clusters.silhouettes(block.points, cluster_indices)
        return np.nansum(scores * block.copies), (cluster_indices >= 0) @ block.copies


def _compute_mean_scores(
    blocks: PointBlocks, scorers: Sequence[_Scorer]
) -> list[float | None]:
    def score_block(block: Block) -> np.ndarray:
        return np.array([scorer.total_and_count(block) for scorer in scorers])

    totals = blocks.total(score_block, (len(scorers), 2))
    return [total / count if count else None for total, count in totals.tolist()]
