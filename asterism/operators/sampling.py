"""Stratified sampling by cluster. ``t`` is the target sample size per cluster.

With an id column, a sample is deterministic given the ids, the cluster sizes and the seed, and
increasing ``t`` only adds points. The points themselves are not shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.frames import collect_or_materialize, materialize
from asterism.functions.draws import draw, sampling_threshold
from asterism.operators.ranking import top_rows_per_group
from asterism.operators.skew import lookup_join

DEFAULT_SEED = 42


def cluster_sizes(clustering: DataFrame) -> DataFrame:
    """Return one row per cluster with its ``cluster_size``."""
    return clustering.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))


def with_probability(sizes: DataFrame, t: int | Column) -> DataFrame:
    """Add the inclusion ``probability`` of each point, ``min(t / cluster_size, 1)``."""
    if not isinstance(t, Column):
        require_at_least(1, t=t)
    return sizes.withColumn(
        "probability", F.least(F.lit(t) / F.col("cluster_size"), F.lit(1.0))
    )


def sampling_rates(clustering: DataFrame, t: int) -> DataFrame:
    """Return one row per cluster with its ``cluster_size`` and sampling ``probability``."""
    return with_probability(cluster_sizes(clustering), t)


def attach_cluster_stats(clustering: DataFrame, stats: DataFrame) -> DataFrame:
    """Join per-cluster ``stats``, which must include ``cluster_size``, to each point.

    Uses a broadcast join if the statistics pass the size check, and a salted join otherwise.
    """
    stats = collect_or_materialize(stats)
    if not stats.isLocal():
        return lookup_join(clustering, stats, ["cluster_id"], "cluster_size")
    stat_cols = [name for name in stats.columns if name != "cluster_id"]
    return clustering.join(F.broadcast(stats), "cluster_id").select(
        *clustering.columns, *stat_cols
    )


def sample_at_rates(
    clustering: DataFrame,
    rates: DataFrame,
    seed: int | Column = DEFAULT_SEED,
    id_col: str | None = "point_id",
) -> DataFrame:
    """Sample points independently at their cluster's ``probability`` and add the rate columns.

    Without ``id_col`` the sample depends on row order, so materialize it before reusing it.
    """
    if id_col is None:
        return attach_cluster_stats(clustering, rates).filter(
            F.rand(seed) < F.col("probability")
        )
    thresholds = rates.withColumn("_limit", sampling_threshold(F.col("probability")))
    joined = attach_cluster_stats(clustering, thresholds)
    return joined.filter(draw(id_col, seed) < F.col("_limit")).drop("_limit")


def stratified_sample(
    clustering: DataFrame,
    t: int,
    seed: int = DEFAULT_SEED,
    id_col: str | None = "point_id",
) -> DataFrame:
    """Draw a Poisson sample of about ``t`` points per cluster, keeping smaller clusters in full."""
    return sample_at_rates(clustering, sampling_rates(clustering, t), seed, id_col)


def budget_per_cluster(budget: int, k: int) -> int:
    """Return each cluster's share of the total sample size, rounded down."""
    require_at_least(1, k=k)
    require_at_least(k, budget=budget)
    return budget // k


def budget_sample(
    clustering: DataFrame,
    budget: int,
    k: int,
    seed: int = DEFAULT_SEED,
    id_col: str | None = "point_id",
) -> DataFrame:
    """Draw a Poisson sample, splitting a total ``budget`` of points evenly over ``k`` clusters."""
    return stratified_sample(clustering, budget_per_cluster(budget, k), seed, id_col)


def fixed_size_sample(
    clustering: DataFrame, t: int, seed: int = DEFAULT_SEED, id_col: str = "point_id"
) -> DataFrame:
    """Select the ``t`` points with the lowest draws per cluster, keeping smaller clusters in full.

    Adds the 1-based rank ``draw_no`` and ``weight``, the number of points each row represents.
    Only an oversampled Poisson sample is sorted, since it contains the lowest draws. If a cluster
    gets too few candidates (probability below 1e-9), all of its points are sorted instead.
    """
    require_at_least(1, t=t)
    rates = collect_or_materialize(
        sampling_rates(clustering, t + 7 * math.isqrt(t) + 25)
    )
    candidates = materialize(
        sample_at_rates(clustering, rates, seed, id_col).hint("rebalance")
    )
    counts = rates.join(candidates.groupBy("cluster_id").count(), "cluster_id", "left")
    undersampled = collect_or_materialize(
        counts.filter(f"nvl(count, 0) < least(cluster_size, {t})").select(
            *rates.columns
        )
    )
    if not undersampled.isEmpty():
        fully_sampled = candidates.join(undersampled, "cluster_id", "anti")
        candidates = fully_sampled.unionByName(
            attach_cluster_stats(clustering, undersampled)
        )
    ranked = top_rows_per_group(
        candidates, ["cluster_id"], [draw(id_col, seed), id_col], t
    )
    weight = F.expr(f"cluster_size / least(cluster_size, {t}) AS weight")
    return ranked.select(
        *clustering.columns, F.col("position").alias("draw_no"), weight
    )
