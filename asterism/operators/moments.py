"""Cluster moments, used to compute the silhouette without pairwise distances.

For ``m`` points with mean ``centroid``, whose squared distances to it sum to ``scatter``, the
squared distances from any point ``p`` to all of them sum to ``m * |p - centroid|^2 + scatter``.
This centered form is numerically stable for tight clusters far from the origin.

A *summary* has one row per cluster: ``cluster_size`` and ``probability``, and the ``n_sampled``,
``centroid`` and ``scatter`` of the cluster's sample. An empty sample has no centroid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asterism.frames import collect_or_materialize
from asterism.functions.vectors import squared_distance
from asterism.operators.sampling import (
    DEFAULT_SEED,
    attach_cluster_stats,
    sample_at_rates,
    sampling_rates,
)

# Splits off the leading 24 bits of a double (Dekker, 1971). These high parts sum exactly, whereas
# a naive sum of millions of equal coordinates accumulates rounding error and biases the mean.
_VELTKAMP_SPLIT_FACTOR = 2**29 + 1


def axis_moments(clustering: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean and scatter per cluster and axis. Supports streaming DataFrames."""
    # Constant input must give exactly that value as the mean, and zero scatter. Summing leaves a
    # rounding residual, and a silhouette that divides one residual by another would be arbitrary.
    return (
        clustering.select(
            *group_cols, "cluster_id", F.posexplode("features").alias("axis", "x")
        )
        .selectExpr(
            "*",
            f"x * {_VELTKAMP_SPLIT_FACTOR} - (x * {_VELTKAMP_SPLIT_FACTOR} - x) AS high",
        )
        .groupBy(*group_cols, "cluster_id", "axis")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                "if(min(x) = max(x), min(x), (sum(high) + sum(x - high)) / count(*)) AS mean"
            ),
            F.expr("if(min(x) = max(x), 0D, var_pop(x) * count(*)) AS scatter"),
        )
    )


def pool_axis_moments(
    axis_stats: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Combine the :func:`axis_moments` of disjoint subsets of the clusters, such as batches."""
    keys = [*group_cols, "cluster_id", "axis"]
    window = Window.partitionBy(*keys)
    mean = F.col("mean")
    is_constant = F.min("mean").over(window) == F.max("mean").over(window)
    weighted_mean = F.sum(F.col("n") * mean).over(window) / F.sum("n").over(window)
    return (
        axis_stats.withColumn(
            "pooled", F.when(is_constant, mean).otherwise(weighted_mean)
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("min(pooled) AS mean"),
            F.expr("sum(scatter + n * pow(mean - pooled, 2)) AS scatter"),
        )
    )


def assemble_moments(
    axis_stats: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate :func:`axis_moments` into ``cluster_size``, ``centroid`` and ``scatter``."""
    return axis_stats.groupBy(*group_cols, "cluster_id").agg(
        F.expr("max(n) AS cluster_size"),
        F.expr("sort_array(collect_list(struct(axis, mean))).mean AS centroid"),
        F.expr("sum(scatter) AS scatter"),
    )


def cluster_moments(clustering: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``cluster_size``, ``centroid`` and ``scatter`` per cluster within each group.

    Scans once and shuffles only partial aggregates, so skewed cluster sizes add no cost.
    """
    return assemble_moments(axis_moments(clustering, group_cols), group_cols)


def cluster_extents(clustering: DataFrame, dimension: int | None = None) -> DataFrame:
    """Return each cluster's moments and the ``max_sq_distance`` from its centroid to its points."""
    moments = collect_or_materialize(cluster_moments(clustering))
    max_distances = (
        attach_cluster_stats(clustering, moments)
        .groupBy("cluster_id")
        .agg(
            F.max(squared_distance("features", "centroid", dimension)).alias(
                "max_sq_distance"
            )
        )
    )
    return moments.join(max_distances, "cluster_id")


def moments_to_full_summary(moments: DataFrame) -> DataFrame:
    """Convert full-cluster moments to a summary with a sampling probability of 1."""
    return moments.selectExpr("*", "1D AS probability", "cluster_size AS n_sampled")


def summarize_all_points(
    clustering: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Summarize each cluster using all of its points."""
    return moments_to_full_summary(cluster_moments(clustering, group_cols))


def summarize_sample(
    sample: DataFrame, rates: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Summarize each cluster from a sample drawn at ``rates``."""
    moments = cluster_moments(sample, group_cols).withColumnRenamed(
        "cluster_size", "n_sampled"
    )
    return rates.join(moments, [*group_cols, "cluster_id"], "left").fillna(
        0, ["n_sampled", "scatter"]
    )


def sample_and_summarize(
    clustering: DataFrame,
    t: int,
    seed: int = DEFAULT_SEED,
    id_col: str | None = "point_id",
) -> DataFrame:
    """Draw a Poisson sample of about ``t`` points per cluster and materialize its summary."""
    rates = collect_or_materialize(sampling_rates(clustering, t))
    return collect_or_materialize(
        summarize_sample(sample_at_rates(clustering, rates, seed, id_col), rates)
    )
