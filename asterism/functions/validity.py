"""Validation predicates for reviews and points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.functions.vectors import is_finite

VALID_RATINGS = (1, 2, 3, 4, 5)


def is_valid_review() -> Column:
    """Check whether a review has non-null product and user ids and an integer rating of 1 to 5."""
    return F.expr(
        f"product_id IS NOT NULL AND user_id IS NOT NULL AND rating IN {VALID_RATINGS}"
    )


def is_valid_vector(dimension: int, vector_col: str = "features") -> Column:
    """Check whether the vector consists of exactly ``dimension`` finite numbers."""
    require_at_least(1, dimension=dimension)
    vector = F.col(vector_col)
    return (F.size(vector) == dimension) & is_finite(vector)


def has_cluster_id(k: int | None = None) -> Column:
    """Check whether ``cluster_id`` is non-null and, if ``k`` is given, in the range 0..k-1."""
    if k is None:
        return F.col("cluster_id").isNotNull()
    require_at_least(1, k=k)
    return F.col("cluster_id").between(0, k - 1)


def is_valid_clustered_point(dimension: int, k: int | None = None) -> Column:
    """Check whether a point has a valid feature vector and cluster id."""
    return has_cluster_id(k) & is_valid_vector(dimension)
