"""Point filtering and validation.

A point set has a ``features`` column of ``array<double>``; a clustering also has an integer
``cluster_id``. The other operators expect rows that pass :func:`filter_valid_points` or
:func:`filter_valid_clustering`. Duplicate points are always counted separately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.functions.validity import (
    has_cluster_id,
    is_valid_vector,
    is_valid_clustered_point,
)
from asterism.functions.vectors import vector_status

_CONDITIONS = ("missing", "wrong_dimension", "not_finite", "sound")


def filter_valid_points(
    points: DataFrame, dimension: int, vector_col: str = "features"
) -> DataFrame:
    """Return the rows that have a valid vector."""
    return points.filter(is_valid_vector(dimension, vector_col))


def filter_valid_clustering(
    points: DataFrame, dimension: int, k: int | None = None
) -> DataFrame:
    """Return the rows that have a valid vector and cluster id."""
    return points.filter(is_valid_clustered_point(dimension, k))


def validate_clustering(points: DataFrame, k: int, dimension: int) -> DataFrame:
    """Count rows by vector status for every expected or observed cluster.

    ``status`` is ``unlabelled``, ``out_of_range``, ``empty`` (no valid points) or ``ok``.
    """
    require_at_least(1, k=k, dimension=dimension)
    cluster_id = F.col("cluster_id")
    observed = points.select(
        cluster_id, vector_status(F.col("features"), dimension).alias("condition")
    )
    # Add a null-condition row per expected cluster so missing clusters appear with zero counts.
    expected = points.sparkSession.range(0, k, 1, 1).selectExpr("int(id) AS cluster_id")
    counts = (
        observed.unionByName(expected, allowMissingColumns=True)
        .groupBy("cluster_id")
        .agg(
            F.count("condition").alias("n_rows"),
            *(
                F.count_if(F.col("condition") == name).alias(f"n_{name}")
                for name in _CONDITIONS
            ),
        )
    )
    status = (
        F.when(cluster_id.isNull(), "unlabelled")
        .when(~has_cluster_id(k), "out_of_range")
        .when(F.col("n_sound") == 0, "empty")
        .otherwise("ok")
    )
    return counts.withColumn("status", status)
