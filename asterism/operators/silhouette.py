"""The silhouette coefficient under squared Euclidean distance.

A point's score is ``(b - a) / max(a, b)``, where ``a`` is the distance to its own cluster and ``b``
is the distance to the nearest other cluster. The distance to a cluster is the sum of squared
distances to the cluster's sample, including the point itself, divided by one of two denominators:

``expected``
    The expected sample size, ``min(cluster_size, t)``. An empty sample gives 0. With a small ``t``
    and overlapping clusters the score is biased low, because ``b`` favours whichever cluster
    happened to be undersampled.
``realized``
    The actual sample size. The distance to an empty sample is undefined.

Without sampling the two agree. Distances come from cluster moments, so scoring takes one scan and
costs the same for any sample size. A point that lacks ``a`` or ``b`` has a null score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asterism.arguments import require_one_of
from asterism.frames import collect_or_materialize, materialize
from asterism.functions.scores import silhouette_score
from asterism.operators.distances import distance_table, measure, measure_euclidean
from asterism.operators.moments import (
    sample_and_summarize,
    summarize_sample,
    summarize_all_points,
)
from asterism.operators.sampling import (
    DEFAULT_SEED,
    attach_cluster_stats,
    sample_at_rates,
    sampling_rates,
)

DENOMINATORS = ("expected", "realized")

_EXPECTED_SIZE = "round(cluster_size * probability)"


def distance_sums(points: DataFrame, summary: DataFrame) -> DataFrame:
    """Sum the squared distances to each cluster's sample, per point and ``to_cluster_id``."""
    targets = summary.selectExpr(
        "cluster_id",
        "n_sampled",
        "centroid AS center",
        "double(n_sampled) AS weight",
        "scatter AS offset",
    )
    return distance_table(points, targets).withColumnRenamed("distance", "dist_sum")


def silhouette_targets(
    summary: DataFrame, denominator: str, *extra_cols: str
) -> DataFrame:
    """Convert a cluster summary to distance targets, passing through ``extra_cols``."""
    require_one_of(DENOMINATORS, denominator=denominator)
    divisor = _EXPECTED_SIZE if denominator == "expected" else "n_sampled"
    return summary.filter(f"{divisor} > 0").selectExpr(
        *extra_cols,
        "cluster_id",
        "centroid AS center",
        f"n_sampled / {divisor} AS weight",
        f"scatter / {divisor} AS offset",
    )


def point_silhouettes(
    points: DataFrame,
    summary: DataFrame,
    denominator: str = "expected",
    label_col: str = "cluster_id",
) -> DataFrame:
    """Score points against a summary, adding ``a``, ``b``, ``nearest_id`` and ``silhouette``."""
    return _with_score(
        measure(points, silhouette_targets(summary, denominator), label_col)
    )


def with_silhouette(
    points: DataFrame,
    output_col: str,
    summary: DataFrame,
    denominator: str = "expected",
    label_col: str = "cluster_id",
) -> DataFrame:
    """Add only the score, as ``output_col``, so that several scores can share one scan."""
    scored = point_silhouettes(points, summary, denominator, label_col)
    return scored.select(*points.columns, F.col("silhouette").alias(output_col))


def exact_silhouettes(clustering: DataFrame) -> DataFrame:
    """Compute :func:`point_silhouettes` for the full clustering, without sampling."""
    return point_silhouettes(clustering, summarize_all_points(clustering))


def mean_silhouette(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_points`` and the mean ``silhouette`` over points; larger clusters weigh more."""
    return scores.groupBy(*group_cols).agg(
        F.count("*").alias("n_points"), F.avg("silhouette").alias("silhouette")
    )


def silhouette_totals() -> list[Column]:
    """Return the aggregate expressions for ``n_points``, ``mean_silhouette`` and ``n_negative``."""
    return [
        F.expr("count(*) AS n_points"),
        F.expr("avg(silhouette) AS mean_silhouette"),
        F.expr("count_if(silhouette < 0) AS n_negative"),
    ]


def approx_silhouette(
    clustering: DataFrame,
    t: int,
    seed: int = DEFAULT_SEED,
    id_col: str | None = "point_id",
    denominators: Sequence[str] = DENOMINATORS,
) -> DataFrame:
    """Score all points against a sample.

    Returns ``n_scored`` and the mean ``silhouette`` for each denominator.
    """
    summary = sample_and_summarize(clustering, t, seed, id_col)
    return _mean_per_denominator(clustering, summary, denominators)


def sample_silhouette(
    clustering: DataFrame,
    t: int,
    seed: int = DEFAULT_SEED,
    id_col: str | None = "point_id",
    denominators: Sequence[str] = DENOMINATORS,
) -> DataFrame:
    """Score a sample against itself.

    Returns ``n_scored`` and the mean ``silhouette`` for each denominator.
    """
    sample, rates = _materialize_sample(clustering, t, seed, id_col)
    return _mean_per_denominator(
        sample, collect_or_materialize(summarize_sample(sample, rates)), denominators
    )


def sample_distance_sums(
    clustering: DataFrame,
    t: int,
    seed: int = DEFAULT_SEED,
    id_col: str | None = "point_id",
) -> DataFrame:
    """Compute :func:`distance_sums` for a sample against itself."""
    sample, rates = _materialize_sample(clustering, t, seed, id_col)
    # Repartition first: the sample is small, but each point expands to one row per cluster.
    repartitioned = sample.repartition(
        clustering.sparkSession.sparkContext.defaultParallelism
    )
    return distance_sums(repartitioned, summarize_sample(sample, rates))


def full_silhouette(clustering: DataFrame) -> DataFrame:
    """Compute the exact mean silhouette and its textbook variant.

    Returns one row with ``n_points``, ``n_clusters``, ``silhouette`` and ``textbook_silhouette``.
    In the textbook definition (Rousseeuw, 1987), ``a`` excludes the point itself and points in
    singleton clusters score 0. This matches Spark's ``ClusteringEvaluator``.
    """
    summary = collect_or_materialize(summarize_all_points(clustering))
    scored = point_silhouettes(clustering.select("cluster_id", "features"), summary)
    size, b = F.col("cluster_size"), F.col("b")
    textbook_a = F.when(size > 1, F.col("a") * size / (size - 1)).otherwise(b)
    per_cluster = (
        attach_cluster_stats(scored, summary)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("silhouette").alias("total"),
            F.sum(silhouette_score(textbook_a, b)).alias("textbook_total"),
        )
    )
    return per_cluster.selectExpr(
        "nvl(sum(n), 0) AS n_points",
        "int(count(*)) AS n_clusters",
        "sum(total) / sum(n) AS silhouette",
        "sum(textbook_total) / sum(n) AS textbook_silhouette",
    )


def euclidean_silhouette(
    clustering: DataFrame,
    t: int,
    seed: int = DEFAULT_SEED,
    id_col: str | None = "point_id",
) -> DataFrame:
    """Estimate each cluster's ``silhouette`` using unsquared Euclidean distance.

    Moments do not apply here: each point is compared with every sampled point, so the cost
    grows with ``t``. Sums are divided by the expected sample size.
    """
    sample, rates = _materialize_sample(clustering, t, seed, id_col)
    sample_with_rates = rates.join(
        sample.select("cluster_id", "features"), "cluster_id", "left"
    )
    targets = sample_with_rates.selectExpr(
        "cluster_id",
        "features AS center",
        f"if(features IS NULL, 0D, pow({_EXPECTED_SIZE}, -2)) AS weight",
        "0D AS offset",
    )
    scored = _with_score(
        measure_euclidean(clustering.select("cluster_id", "features"), targets)
    )
    sample_sizes = sample.groupBy("cluster_id").agg(F.count("*").alias("n_sampled"))
    return (
        mean_silhouette(scored, ["cluster_id"])
        .join(sample_sizes, "cluster_id", "left")
        .selectExpr(
            "cluster_id",
            "n_points AS cluster_size",
            "nvl(n_sampled, 0) AS n_sampled",
            "silhouette",
        )
    )


def _materialize_sample(
    clustering: DataFrame, t: int, seed: int, id_col: str | None
) -> tuple[DataFrame, DataFrame]:
    """Draw and materialize a sample for reuse, and return it with its sampling rates."""
    rates = collect_or_materialize(sampling_rates(clustering, t))
    sample = sample_at_rates(clustering, rates, seed, id_col).select(
        *clustering.columns
    )
    return materialize(sample.hint("rebalance")), rates


def _with_score(distances: DataFrame) -> DataFrame:
    renamed = distances.withColumnsRenamed(
        {"own_distance": "a", "nearest_distance": "b"}
    )
    return renamed.withColumn("silhouette", silhouette_score(F.col("a"), F.col("b")))


def _mean_per_denominator(
    points: DataFrame, summary: DataFrame, denominators: Sequence[str]
) -> DataFrame:
    scored = points.select("cluster_id", "features")
    for denominator in denominators:
        scored = with_silhouette(scored, denominator, summary, denominator)
    struct_exprs = (
        f"struct('{name}' AS denominator, count({name}) AS n_scored, avg({name}) AS silhouette)"
        for name in denominators
    )
    return scored.selectExpr(f"array({', '.join(struct_exprs)}) AS means").select(
        F.inline("means")
    )
