"""Data quality metrics for auditing input before a job uses it.

Line DataFrames need ``file_name`` and ``raw_line``, plus ``line_id`` to report first occurrences.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asterism.functions.parsing import split_fields
from asterism.sources.text import parse_point_lines


def row_count(df: DataFrame, is_usable: Column) -> DataFrame:
    """Return one row with the total (``n_rows``) and usable (``n_usable``) row counts."""
    return df.agg(F.count("*").alias("n_rows"), F.count_if(is_usable).alias("n_usable"))


def line_status_counts(parsed: DataFrame) -> DataFrame:
    """Return the line count and first line id per file and status (``ok`` or rejection reason)."""
    status = F.coalesce("reason", F.lit("ok")).alias("status")
    return parsed.groupBy("file_name", status).agg(
        F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )


def profile_point_files(lines: DataFrame) -> DataFrame:
    """Profile point files, grouped by file and token count.

    Reports the line count, the count of lines with invalid numbers, and the valid value range.
    """
    features = F.col("features")
    n_tokens = F.coalesce(
        F.array_size(features), F.size(split_fields(F.col("raw_line")))
    )
    valid_features = F.when(F.col("reason").isNull(), features)
    return (
        parse_point_lines(lines)
        .groupBy("file_name", n_tokens.alias("n_tokens"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("reason") == "bad_number").alias("n_bad_lines"),
            F.min(F.array_min(valid_features)).alias("min_value"),
            F.max(F.array_max(valid_features)).alias("max_value"),
        )
    )
