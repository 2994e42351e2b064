"""Restore archived tables to their original files and deliveries for reprocessing."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.sources.folders import list_names, work_folder
from asterism.sources.formats import PARQUET_OPTIONS


def restore_text_files(lines: DataFrame) -> str:
    """Write a table of ``file_name`` and ``raw_line`` as text files, and return the new folder.

    Each file becomes a subfolder of part files, so a large file is not written by a single task.
    Files with a ``.gz`` extension are gzipped.
    """
    folder = work_folder(lines.sparkSession, "text")
    is_gzipped = F.col("file_name").endswith(".gz")
    for predicate, compression in ((~is_gzipped, "none"), (is_gzipped, "gzip")):
        writer = lines.filter(predicate).select("file_name", "raw_line").write
        writer.partitionBy("file_name").mode("append").text(
            folder, compression=compression
        )
    return folder


def split_deliveries(df: DataFrame, delivery: Column) -> dict[int, str]:
    """Write ``df`` as Parquet partitioned by ``delivery``; return the folders in ascending order.

    The input is scanned once, after which each delivery can be read without scanning the others.
    """
    spark = df.sparkSession
    folder = work_folder(spark, "deliveries")
    writer = df.withColumn("delivery", delivery).write.options(**PARQUET_OPTIONS)
    writer.partitionBy("delivery").parquet(folder)
    return delivery_folders(spark, folder, "delivery")


def delivery_folders(
    spark: SparkSession, folder: str, column: str = "batch_no"
) -> dict[int, str]:
    """Return a table's ``<column>=N`` partition folders, keyed by N in ascending order."""
    matches = (
        re.fullmatch(rf"{column}=(-?\d+)", name) for name in list_names(spark, folder)
    )
    return dict(
        sorted((int(match[1]), f"{folder}/{match[0]}") for match in matches if match)
    )
