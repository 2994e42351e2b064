"""Clustering quality diagnostics: per cluster, per point, over time, and across clusterings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.frames import collect_or_materialize
from asterism.functions.vectors import squared_distance
from asterism.operators.deliveries import list_delivery_numbers
from asterism.operators.distances import distance_table
from asterism.operators.moments import (
    moments_to_full_summary,
    assemble_moments,
    axis_moments,
    cluster_moments,
    pool_axis_moments,
    summarize_sample,
    summarize_all_points,
)
from asterism.operators.ranking import top_rows_per_group
from asterism.operators.sampling import (
    DEFAULT_SEED,
    attach_cluster_stats,
    sample_at_rates,
    with_probability,
)
from asterism.operators.silhouette import (
    exact_silhouettes,
    silhouette_totals,
    with_silhouette,
)
from asterism.operators.variants import Values, variant_silhouettes


def cluster_profile(clustering: DataFrame) -> DataFrame:
    """Return each cluster's size, mean, min and max exact silhouette, and negative score count."""
    return (
        exact_silhouettes(clustering)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("cluster_size"),
            F.avg("silhouette").alias("mean_silhouette"),
            F.min("silhouette").alias("min_silhouette"),
            F.max("silhouette").alias("max_silhouette"),
            F.count_if(F.col("silhouette") < 0).alias("n_negative"),
        )
    )


def silhouette_quantiles(
    clustering: DataFrame, quantiles: Mapping[str, float], accuracy: int = 500
) -> DataFrame:
    """Estimate the named quantiles of each cluster's exact silhouettes, for a silhouette plot.

    The rank error of each quantile is at most ``cluster_size / accuracy``.
    """
    percentiles = F.percentile_approx("silhouette", list(quantiles.values()), accuracy)
    quantile_cols = (
        percentiles[index].alias(name) for index, name in enumerate(quantiles)
    )
    scores = exact_silhouettes(clustering).groupBy("cluster_id")
    return scores.agg(F.count("*").alias("cluster_size"), *quantile_cols)


def misplaced_points(clustering: DataFrame) -> DataFrame:
    """Return the points that are closer to another cluster, given as ``better_cluster_id``."""
    return (
        exact_silhouettes(clustering)
        .filter(F.col("b") < F.col("a"))
        .select(
            *clustering.columns,
            F.col("nearest_id").alias("better_cluster_id"),
            "silhouette",
        )
    )


def cluster_neighbours(clustering: DataFrame) -> DataFrame:
    """Aggregate exact silhouettes by cluster and ``neighbour_id``, the cluster that defines ``b``.

    A pair with many points and a low ``mean_silhouette`` is a candidate for merging.
    """
    return (
        exact_silhouettes(clustering)
        .groupBy("cluster_id", F.col("nearest_id").alias("neighbour_id"))
        .agg(*silhouette_totals())
    )


def cluster_representatives(
    clustering: DataFrame,
    n: int,
    dimension: int | None = None,
    id_col: str = "point_id",
) -> DataFrame:
    """Return each cluster's ``n`` points nearest to its centroid, ranked by 1-based ``position``.

    These have the lowest ``a`` in their cluster, so the first is its medoid under squared distance.
    """
    distance = squared_distance("features", "centroid", dimension).alias("sq_distance")
    with_centroid = attach_cluster_stats(clustering, cluster_moments(clustering))
    with_distance = with_centroid.select(*clustering.columns, distance)
    # Cast to float so equidistant points tie despite rounding error, then break ties by id.
    return top_rows_per_group(
        with_distance, ["cluster_id"], [F.expr("float(sq_distance)"), id_col], n
    )


def centroid_drift(clustering: DataFrame) -> DataFrame:
    """Measure how far each cluster's per-delivery centroid is from its overall centroid.

    ``sq_shift`` is the squared distance between the two centroids. ``drift_ratio`` divides it by
    the value expected from sampling noise, the cluster's variance over ``n_points``. The ratio is
    near 1 for a stable cluster and null for one with zero variance. Requires one scan.
    """
    moments = collect_or_materialize(axis_moments(clustering, ["batch_no"]))
    overall = pool_axis_moments(moments).selectExpr(
        "cluster_id", "axis", "mean AS overall_mean", "scatter / n AS variance"
    )
    return (
        moments.join(overall, ["cluster_id", "axis"])
        .groupBy("cluster_id", "batch_no")
        .agg(
            F.expr("max(n) AS n_points"),
            F.expr("sum(pow(mean - overall_mean, 2)) AS sq_shift"),
            F.expr("sum(variance) AS variance"),
        )
        .withColumn("drift_ratio", F.expr("try_divide(sq_shift * n_points, variance)"))
        .drop("variance")
    )


def cluster_distance_matrix(clustering: DataFrame) -> DataFrame:
    """Compute ``mean_sq_distance`` between the points of each ordered pair of clusters.

    This equals the squared distance between the centroids plus both clusters' variances, which
    avoids a cross join of the points.
    """
    moments = collect_or_materialize(cluster_moments(clustering))
    sources = moments.selectExpr(
        "cluster_id",
        "cluster_size",
        "scatter / cluster_size AS variance",
        "centroid AS features",
    )
    targets = moments.selectExpr(
        "cluster_id",
        "cluster_size AS to_cluster_size",
        "scatter / cluster_size AS to_variance",
        "centroid AS center",
        "1D AS weight",
        "0D AS offset",
    )
    return distance_table(sources, targets).selectExpr(
        "cluster_id",
        "to_cluster_id",
        "cluster_size",
        "to_cluster_size",
        "distance + (variance + to_variance) AS mean_sq_distance",
    )


def compare_sampled_and_exact_by_cluster(
    clustering: DataFrame,
    t: int,
    seed: int = DEFAULT_SEED,
    id_col: str | None = "point_id",
) -> DataFrame:
    """Return the sampled ``approx_silhouette`` and exact ``full_silhouette`` for each cluster."""
    full_summary = collect_or_materialize(summarize_all_points(clustering))
    rates = with_probability(full_summary.select("cluster_id", "cluster_size"), t)
    sample_summary = collect_or_materialize(
        summarize_sample(sample_at_rates(clustering, rates, seed, id_col), rates)
    )
    scored = with_silhouette(
        clustering.select("cluster_id", "features"), "approx", sample_summary
    )
    means = (
        with_silhouette(scored, "full", full_summary)
        .groupBy("cluster_id")
        .agg(
            F.avg("approx").alias("approx_silhouette"),
            F.avg("full").alias("full_silhouette"),
        )
    )
    return sample_summary.select("cluster_id", "cluster_size", "n_sampled").join(
        means, "cluster_id"
    )


def compare_clusterings(points: DataFrame, label_cols: Mapping[int, str]) -> DataFrame:
    """Compare clusterings of the same points, given as ``{k: label column}``, by exact silhouette.

    Returns one row per ``k`` with the mean ``silhouette``, ``n_better`` (the number of points that
    score higher in this clustering than in all others), and ``is_best``.
    """
    require_at_least(2, clusterings=len(label_cols))
    score_cols = {k: f"score_{k}" for k in label_cols}
    labels = F.create_map(
        *(part for k, name in label_cols.items() for part in (F.lit(k), name))
    )
    labelled = points.select(F.explode(labels).alias("k", "cluster_id"), "features")
    summary = collect_or_materialize(summarize_all_points(labelled, ["k"]))

    scored = points
    for k, label_col in label_cols.items():
        scored = with_silhouette(
            scored, score_cols[k], summary.filter(f"k = {k}"), label_col=label_col
        )

    def build_metrics_sql(k: int) -> str:
        is_better = " AND ".join(
            f"{score_cols[k]} > {score_cols[other]}"
            for other in score_cols
            if other != k
        )
        return (
            f"struct({k} AS k, count(*) AS n_points, avg({score_cols[k]}) AS silhouette,"
            f" count_if({is_better}) AS n_better)"
        )

    metrics = scored.selectExpr(
        f"array({', '.join(map(build_metrics_sql, score_cols))}) AS rows"
    )
    return with_is_best(metrics.select(F.inline("rows")))


def with_is_best(sweep: DataFrame) -> DataFrame:
    """Given one row per ``k``, flag the highest ``silhouette``, breaking ties by smallest ``k``."""
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("silhouette"), "k"))
    return sweep.withColumn("is_best", rank == 1)


def silhouette_by_delivery(clustering: DataFrame) -> DataFrame:
    """Compute the exact per-delivery and cumulative silhouette for each ``batch_no``.

    Requires two scans. The first computes per-delivery moments, which are then pooled. The second
    scores each point within its own delivery and within every cumulative period that includes it.
    """
    moments = collect_or_materialize(axis_moments(clustering, ["batch_no"]))
    # Variant 2n covers only delivery n; variant 2n + 1 covers all deliveries up to and including n.
    own_variant = 2 * F.col("batch_no").cast("bigint")
    cumulative_variants = F.lit(
        [2 * batch_no + 1 for batch_no in list_delivery_numbers(moments)]
    ).cast("array<bigint>")
    matching_variants = F.slice(
        cumulative_variants,
        F.array_position(cumulative_variants, own_variant + 1).cast("int"),
        F.size(cumulative_variants),
    )
    variants = F.array_append(matching_variants, own_variant)
    pooled = pool_axis_moments(
        moments.withColumn("variant", F.explode(variants)), ["variant"]
    )
    summaries = moments_to_full_summary(assemble_moments(pooled, ["variant"]))
    return (
        variant_silhouettes(clustering, summaries, "batch_no", _is_in_period)
        .selectExpr(
            "*", "int(shiftright(variant, 1)) AS batch_no", "variant & 1 = 1 AS so_far"
        )
        .groupBy("batch_no")
        .agg(
            F.expr("max(n_points) FILTER (WHERE NOT so_far) AS n_points"),
            F.expr("max(silhouette) FILTER (WHERE NOT so_far) AS silhouette"),
            F.expr("max(n_points) FILTER (WHERE so_far) AS n_points_so_far"),
            F.expr("max(silhouette) FILTER (WHERE so_far) AS silhouette_so_far"),
        )
    )


def _is_in_period(variant: int, batch_no: Values) -> Values:
    return batch_no <= variant >> 1 if variant & 1 else batch_no == variant >> 1
