"""User segmentation by rating behaviour.

Most users have few reviews, so many share the same feature vector. The vectors are deduplicated
first, and k-means runs on the distinct vectors, weighted by their counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.frames import create_local_frame, materialize
from asterism.functions.validity import VALID_RATINGS
from asterism.operators.blocks import cached_blocks
from asterism.operators.kmeans import (
    DEFAULT_MAX_ITER,
    assign_clusters,
    fit_models,
    lloyd_from_centers,
    create_model_frame,
    with_centers,
)
from asterism.operators.products import select_top_products, product_scores
from asterism.operators.ratings import (
    attach_user_stats,
    user_rating_stats,
    with_norm_rating,
)
from asterism.operators.sampling import DEFAULT_SEED
from asterism.operators.selection import best_index, model_silhouettes


def user_rating_distributions(reviews: DataFrame) -> DataFrame:
    """Compute each user's ``n_reviews`` and ``features``, the fractions of 1- to 5-star ratings."""
    fractions_sql = ", ".join(
        f"count_if(rating = {star}) / count(*)" for star in VALID_RATINGS
    )
    return reviews.groupBy("user_id").agg(
        F.count("*").alias("n_reviews"), F.expr(f"array({fractions_sql}) AS features")
    )


def segment_users(
    reviews: DataFrame,
    ks: Sequence[int],
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster users by rating distribution, using the k with the highest exact silhouette.

    Returns one row per user, with ``segment_id``, its ``center``, and the ``silhouettes`` in
    ascending order of k.
    """
    ks = sorted(ks)
    require_at_least(2, k=ks[0])
    users = materialize(user_rating_distributions(reviews))
    with cached_blocks(_deduplicate_with_counts(users), "count") as blocks:
        fits = fit_models(blocks, ks, max_iter, seed)
        silhouettes = model_silhouettes(blocks, fits)
    best_idx = best_index(silhouettes)
    model = create_model_frame(reviews.sparkSession, fits[best_idx])
    return with_centers(assign_clusters(users, model), model).select(
        "user_id",
        "n_reviews",
        F.col("features").alias("profile"),
        F.lit(ks[best_idx]).alias("best_k"),
        F.col("cluster_id").alias("segment_id"),
        "center",
        F.lit(silhouettes).cast("array<double>").alias("silhouettes"),
    )


def top_products_by_leniency(
    reviews: DataFrame, initial_means: Sequence[float], iterations: int, n: int
) -> DataFrame:
    """Cluster users by mean rating from ``initial_means`` and return top products per segment."""
    stats = materialize(user_rating_stats(reviews).drop("rating_sum"))
    users = stats.withColumn("features", F.array("avg_rating"))
    initial_centers = create_local_frame(
        reviews.sparkSession,
        [(segment_id, [mean]) for segment_id, mean in enumerate(initial_means)],
        "cluster_id int, center array<double>",
    )
    model = lloyd_from_centers(
        _deduplicate_with_counts(users), initial_centers, iterations, "count"
    )

    assignments = assign_clusters(users, model).drop("features", "sq_distance")
    segmented = with_norm_rating(attach_user_stats(reviews, assignments))
    top_products = select_top_products(
        product_scores(segmented, ["cluster_id"]), n, ["cluster_id"]
    )
    return top_products.join(F.broadcast(model), "cluster_id", "left").selectExpr(
        "cluster_id AS segment_id",
        "position",
        "product_id",
        "max_norm_rating",
        "center[0] AS center",
        "cluster_size AS n_users",
    )


def _deduplicate_with_counts(points: DataFrame) -> DataFrame:
    """Return distinct points with their ``count``, materialized to produce a few large blocks."""
    return materialize(points.groupBy("features").count())
