"""Parquet input tables. Explicit schemas avoid running a Spark job for schema inference."""

from pyspark.sql import DataFrame, SparkSession

from asterism.arguments import require_one_of

_LINES = "line_id bigint, file_name string, raw_line string"

SCHEMAS = {
    "reviews": "product_id string, user_id string, rating double, ts bigint, batch_no int",
    "review_lines": _LINES,
    "clustered_lines": _LINES,
    "point_lines": _LINES,
    "pickups": (
        "point_id bigint, features array<double>, cluster_id int, coarse_id int, batch_no int"
    ),
    "wide_points": "point_id bigint, features array<double>, cluster_id int",
    "feature_points": "point_id bigint, features array<double>, batch_no int",
    "start_centers": "k int, cluster_id int, center array<double>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``<data_dir>/<name>.parquet``, including invalid rows."""
    require_one_of(SCHEMAS, name=name)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
