"""Queries that load, audit and export files. Output is written to a new working directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.functions import parsing
from asterism.functions.validity import (
    is_valid_vector,
    is_valid_clustered_point,
    is_valid_review,
)
from asterism.operators import audit
from asterism.plans import exports, loading
from asterism.queries import definitions as sql
from asterism.queries import inputs
from asterism.sources import text
from asterism.sources.folders import work_folder
from asterism.sources.tables import read_table


def load_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review files into a typed table."""
    input_dir = inputs.prepare_text_files(spark, data_dir, "review_lines")
    return loading.load_review_files(
        spark, input_dir, work_folder(spark, "reviews")
    ).table


LOAD_REVIEW_FILES_SQL = f"WITH {sql.REVIEW_LINES} SELECT * FROM counted"


def load_clustered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clustered point files into a typed table."""
    input_dir = inputs.prepare_text_files(spark, data_dir, "clustered_lines")
    output = work_folder(spark, "clustering")
    return loading.load_clustered_files(
        spark, input_dir, output, inputs.PICKUP_CLUSTERS
    ).table


LOAD_CLUSTERED_FILES_SQL = f"""
WITH {sql.CLUSTERED_LINES}
SELECT features, cluster_id FROM readable WHERE len(features) = {sql.MOST_COMMON_DIMENSION}"""


def load_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uncompressed and gzipped point files into a typed table."""
    input_dir = inputs.prepare_text_files(spark, data_dir, "point_lines")
    table = loading.load_point_files(
        spark, input_dir, work_folder(spark, "points")
    ).table
    return table.withColumn("dimension", F.size("features"))


LOAD_POINT_FILES_SQL = f"""
WITH {sql.POINT_LINES}
SELECT features, len(features)::INT AS dimension
FROM readable WHERE len(features) = {sql.MOST_COMMON_DIMENSION}"""


def parse_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived point line into a vector of any dimension, or null if malformed."""
    lines = read_table(spark, data_dir, "point_lines")
    return lines.select(
        "line_id", parsing.parse_vector(F.col("raw_line")).alias("features")
    )


PARSE_VECTOR_SQL = f"""
WITH {sql.POINT_LINES}
SELECT line_id, features FROM point_lines LEFT JOIN readable USING (line_id)"""


def review_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each review file by validation status."""
    lines = read_table(spark, data_dir, "review_lines")
    return audit.line_status_counts(text.parse_review_lines(lines))


REVIEW_FILE_AUDIT_SQL = f"""
WITH {sql.REVIEW_LINES}
SELECT file_name, status, count(*) AS n_lines, min(line_id) AS first_line_id
FROM parsed GROUP BY ALL"""


def clustered_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each clustered pickup file by validation status."""
    lines = read_table(spark, data_dir, "clustered_lines")
    parsed = text.parse_clustered_lines(lines, inputs.PICKUP_CLUSTERS)
    return audit.line_status_counts(
        text.enforce_dimension(parsed, inputs.PICKUP_DIMENSION)
    )


CLUSTERED_FILE_AUDIT_SQL = f"""
WITH {sql.CLUSTERED_LINES}
SELECT file_name, if(status = 'ok' AND len(features) <> 2, 'wrong_dimension', status) AS status,
       count(*) AS n_lines, min(line_id) AS first_line_id
FROM parsed GROUP BY ALL"""


def point_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the dimensions, malformed line counts and value range of each point file."""
    return audit.profile_point_files(read_table(spark, data_dir, "point_lines"))


POINT_FILE_AUDIT_SQL = f"""
WITH {sql.POINT_LINES}, judged AS (SELECT *, {sql.all_finite("features")} AS fine FROM typed)
SELECT file_name, len(features)::INT AS n_tokens, count(*) AS n_lines,
       count(*) FILTER (NOT fine) AS n_bad_lines,
       min(list_min(features)) FILTER (fine) AS min_value,
       max(list_max(features)) FILTER (fine) AS max_value
FROM judged GROUP BY ALL"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and valid rows in each typed table."""
    predicates = {
        "reviews": is_valid_review(),
        "pickups": is_valid_clustered_point(
            inputs.PICKUP_DIMENSION, inputs.PICKUP_CLUSTERS
        ),
        "wide_points": is_valid_clustered_point(inputs.WIDE_DIMENSION),
        "feature_points": is_valid_vector(inputs.FEATURE_DIMENSION),
    }
    counts = (
        audit.row_count(read_table(spark, data_dir, name), is_valid).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, is_valid in predicates.items()
    )
    return reduce(DataFrame.unionByName, counts)


ROW_COUNT_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, count(*) AS n_rows, count(*) FILTER ({is_valid}) AS n_usable
FROM {name}"""
    for name, is_valid in {
        "reviews": sql.VALID_REVIEW_PREDICATE,
        "pickups": f"cluster_id BETWEEN 0 AND 9 AND {sql.sound('features', 2)}",
        "wide_points": f"cluster_id IS NOT NULL AND {sql.sound('features', 48)}",
        "feature_points": sql.sound("features", 8),
    }.items()
)


def export_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export product scores to CSV, JSON and Parquet, then read back and union the exports."""
    exported = exports.export_product_scores(
        inputs.reviews(spark, data_dir),
        work_folder(spark, "scores"),
        ["csv", "json", "parquet"],
    )
    tagged = (
        df.select(F.lit(fmt).alias("file_format"), "*") for fmt, df in exported.items()
    )
    return reduce(DataFrame.unionByName, tagged)


EXPORT_PRODUCT_SCORES_SQL = f"""
WITH {sql.VALID_REVIEWS}, {sql.NORMALIZED}
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, * FROM scores"""


def export_clustering_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the high-dimensional clustering to text files and read it back."""
    points = read_table(spark, data_dir, "wide_points")
    export = exports.export_clustering(
        points, inputs.WIDE_DIMENSION, work_folder(spark, "export")
    )
    return text.read_clustered_points(
        spark, export.folder, dimension=inputs.WIDE_DIMENSION
    )


EXPORT_CLUSTERING_FILES_SQL = (
    f"WITH {sql.WIDE_CLUSTERING} SELECT features, cluster_id FROM points"
)
