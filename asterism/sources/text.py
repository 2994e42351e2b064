"""Text files of reviews, clustered points and points: no header, no quoting, one record per line.

=================  ==================================================
reviews            ``product,user,rating[,timestamp]``
clustered points   ``x1,...,xd,cluster``
points             ``x1 x2 ... xd``, separated by spaces or tabs
=================  ==================================================

The ``parse_*`` functions keep every line and add its typed columns and a reject ``reason``, which
is null for a valid line. They support both batch and streaming DataFrames.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.arguments import require_partition_count
from asterism.functions.barrier import with_pushdown_barrier
from asterism.functions.parsing import (
    is_blank,
    parse_decimal,
    parse_integer,
    parse_numbers,
    split_fields,
)
from asterism.functions.validity import VALID_RATINGS, has_cluster_id
from asterism.functions.vectors import is_finite

REVIEW_COLUMNS = ("product_id", "user_id", "rating", "ts")
CLUSTERING_COLUMNS = ("features", "cluster_id")
POINT_COLUMNS = ("features",)
QUARANTINE_SCHEMA = "file_name string, raw_line string, reason string"


def read_lines(
    spark: SparkSession, path: str, num_partitions: int | None = None
) -> DataFrame:
    """Read a file, glob, folder tree or published result as ``file_name`` and ``raw_line``.

    Compression is detected from the file extension. Gzip files are not splittable, so pass
    ``num_partitions`` if there are only a few of them.
    """
    require_partition_count(num_partitions)
    try:
        lines = _select_line_columns(spark.read.text(path, recursiveFileLookup=True))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"there is no input at {path}") from error
    return lines.repartition(num_partitions) if num_partitions else lines


def stream_lines(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from files arriving in a folder tree, up to ``max_files`` per micro-batch."""
    reader = spark.readStream.options(
        **({"maxFilesPerTrigger": max_files} if max_files else {})
    )
    return _select_line_columns(reader.text(folder, recursiveFileLookup=True))


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Parse reviews, keeping ids verbatim. Bad timestamps become null; extra fields are ignored."""
    line, fields = F.col("raw_line"), F.col("_fields")
    parsed = lines.withColumn("_fields", split_fields(line, ",")).withColumns(
        {
            "product_id": F.get(fields, 0),
            "user_id": F.get(fields, 1),
            "rating": parse_decimal(F.get(fields, 2)),
            "ts": parse_integer(F.get(fields, 3)),
        }
    )
    reason = (
        F.when(
            F.size(fields) < 3,
            F.when(is_blank(line), "blank").otherwise("too_few_fields"),
        )
        .when((F.col("product_id") == "") | (F.col("user_id") == ""), "empty_id")
        .when(~F.col("rating").isin(*VALID_RATINGS).eqNullSafe(True), "bad_rating")
    )
    return _with_reject_reason(parsed, reason).drop("_fields")


def parse_clustered_lines(lines: DataFrame, k: int | None = None) -> DataFrame:
    """Parse lines of finite coordinates and an integer cluster id (0..k-1 if ``k`` is given)."""
    line = F.col("raw_line")
    numbers = F.col("_numbers")
    parsed = lines.withColumn("_numbers", parse_numbers(line, ",")).withColumns(
        {
            "features": F.slice(numbers, 1, F.array_size(numbers) - 1),
            "cluster_id": parse_integer(F.substring_index(line, ",", -1)).try_cast(
                "int"
            ),
        }
    )
    reason = (
        F.when(
            ~line.contains(","),
            F.when(is_blank(line), "blank").otherwise("too_few_fields"),
        )
        .when(~has_cluster_id(k).eqNullSafe(True), "bad_cluster_id")
        .when(~is_finite(F.col("features")), "bad_number")
    )
    return _with_reject_reason(parsed, reason).drop("_numbers")


def parse_point_lines(lines: DataFrame) -> DataFrame:
    """Parse point lines. A valid line consists of one or more finite numbers."""
    features = F.col("features")
    reason = F.when(F.size(features) == 0, "blank").when(
        ~is_finite(features), "bad_number"
    )
    parsed = lines.withColumn("features", parse_numbers(F.col("raw_line")))
    return _with_reject_reason(parsed, reason)


def infer_dimension(parsed: DataFrame) -> int | None:
    """Return the most common dimension among valid lines, or ``None`` if no line is valid.

    Ties resolve to the smallest dimension.
    """
    dimension = F.when(F.col("reason").isNull(), F.size("features")).alias("dimension")
    counts = parsed.groupBy(dimension).count()
    most_common = counts.orderBy(
        F.isnull("dimension"), F.desc("count"), "dimension"
    ).first()
    return most_common["dimension"] if most_common else None


def enforce_dimension(parsed: DataFrame, dimension: int | None = None) -> DataFrame:
    """Mark lines as rejected if they do not match ``dimension`` (default: the most common one)."""
    is_mismatch = F.size("features") != F.lit(dimension or infer_dimension(parsed))
    return parsed.withColumn(
        "reason", F.coalesce("reason", F.when(is_mismatch, "wrong_dimension"))
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that have no reject reason."""
    return parsed.filter(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their source file and reject reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "raw_line", "reason"
    )


def read_reviews(
    spark: SparkSession, path: str, num_partitions: int | None = None
) -> DataFrame:
    """Read review files that should be clean: the query fails at a malformed line."""
    parsed = parse_review_lines(read_lines(spark, path, num_partitions))
    return _fail_on_rejects(parsed).select(*REVIEW_COLUMNS)


def read_clustered_points(
    spark: SparkSession,
    path: str,
    num_partitions: int | None = None,
    dimension: int | None = None,
) -> DataFrame:
    """Read clustered points, failing on malformed lines. Pass ``dimension`` to save a scan."""
    parsed = parse_clustered_lines(read_lines(spark, path, num_partitions))
    return _fail_on_rejects(enforce_dimension(parsed, dimension)).select(
        *CLUSTERING_COLUMNS
    )


def read_points(
    spark: SparkSession,
    path: str,
    num_partitions: int | None = None,
    dimension: int | None = None,
) -> DataFrame:
    """Read point files, failing on malformed lines. Pass ``dimension`` to save a scan."""
    parsed = parse_point_lines(read_lines(spark, path, num_partitions))
    return _fail_on_rejects(enforce_dimension(parsed, dimension)).select(*POINT_COLUMNS)


def format_clustered_lines(clustering: DataFrame) -> DataFrame:
    """Format a clustering as ``x1,...,xd,cluster`` lines. Every double round-trips exactly."""
    coordinates = F.col("features").cast("array<string>")
    return clustering.select(F.concat_ws(",", coordinates, "cluster_id").alias("value"))


def _with_reject_reason(parsed: DataFrame, reason: Column) -> DataFrame:
    return parsed.select("*", with_pushdown_barrier(reason.alias("reason")))


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr("_metadata.file_path AS file_name", "value AS raw_line")


def _fail_on_rejects(parsed: DataFrame) -> DataFrame:
    error_expr = F.raise_error(
        F.format_string("malformed line (%s) in %s", "reason", "file_name")
    )
    return parsed.filter(F.when(F.col("reason").isNull(), True).otherwise(error_expr))
