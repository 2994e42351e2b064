"""Readers that return the valid rows of each input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.operators.points import filter_valid_clustering, filter_valid_points
from asterism.operators.ratings import filter_valid_reviews
from asterism.sources.archive import restore_text_files
from asterism.sources.tables import read_table

PICKUP_DIMENSION = 2
PICKUP_CLUSTERS = 10
COARSE_CLUSTERS = 3
WIDE_DIMENSION = 48
FEATURE_DIMENSION = 8
EMBEDDING_DIMENSION = 64


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews with non-null product and user IDs and an integer rating from 1 to 5."""
    return filter_valid_reviews(read_table(spark, data_dir, "reviews"))


def pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ride pickups, each assigned to one of ten clusters."""
    table = read_table(spark, data_dir, "pickups")
    return filter_valid_clustering(table, PICKUP_DIMENSION, PICKUP_CLUSTERS)


def coarse_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ride pickups, using the three coarse clusters as ``cluster_id``."""
    table = read_table(spark, data_dir, "pickups").withColumn(
        "cluster_id", F.col("coarse_id")
    )
    return filter_valid_clustering(table, PICKUP_DIMENSION, COARSE_CLUSTERS)


def wide_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both labelled and unlabelled high-dimensional points."""
    return filter_valid_points(
        read_table(spark, data_dir, "wide_points"), WIDE_DIMENSION
    )


def wide_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the high-dimensional points that have a cluster assignment."""
    return filter_valid_clustering(
        read_table(spark, data_dir, "wide_points"), WIDE_DIMENSION
    )


def feature_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled feature points."""
    return filter_valid_points(
        read_table(spark, data_dir, "feature_points"), FEATURE_DIMENSION
    )


def start_centers(spark: SparkSession, data_dir: str, *k_values: int) -> DataFrame:
    """Read the feature points' initial centres for ``k_values``, or for every k if omitted."""
    table = read_table(spark, data_dir, "start_centers")
    centers = filter_valid_points(table, FEATURE_DIMENSION, "center")
    return centers.filter(F.col("k").isin(*k_values)) if k_values else centers


def labelled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read embeddings cast to double arrays, using each label as ``cluster_id``."""
    table = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id AS point_id",
        "CAST(embedding AS array<double>) AS features",
        "label AS cluster_id",
    )
    return filter_valid_clustering(table, EMBEDDING_DIMENSION)


def prepare_text_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Restore text files from a table of archived lines and return their directory."""
    return restore_text_files(read_table(spark, data_dir, table_name))
