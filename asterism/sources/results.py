"""Results published as plain files at ``<folder>/current``, which any tool can read.

Each run writes to a staging folder, so a failed write leaves the previous result intact. Once the
write completes, the previous result is moved into ``<folder>/_superseded``, which Spark and PyArrow
ignore, and the staging folder is renamed to ``current``. Nothing is deleted, and each folder
supports only one writer at a time.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from asterism.arguments import require_one_of
from asterism.sources import folders
from asterism.sources.formats import FILE_FORMATS, read_files, write_files
from asterism.sources.stored import StoredTable


def result_path(folder: str) -> str:
    """Return the path of the current result in ``folder``."""
    return f"{folder}/current"


def write_result(df: DataFrame, folder: str, file_format: str = "parquet") -> DataFrame:
    """Publish ``df`` to ``folder``, replacing any previous result, and return the stored rows."""
    require_one_of(FILE_FORMATS, file_format=file_format)
    spark = df.sparkSession
    current_path = result_path(folder)
    staging_path = f"{folder}/_staged-{uuid.uuid4().hex}"
    write_files(df, staging_path, file_format)
    if folders.is_folder(spark, current_path):
        ids = map(int, folders.list_names(spark, f"{folder}/_superseded"))
        folders.move(
            spark, current_path, f"{folder}/_superseded/{max(ids, default=0) + 1:08d}"
        )
    folders.move(spark, staging_path, current_path)
    return read_files(spark, [current_path], file_format, df.schema)


def read_result(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read the latest result in ``folder``, or the stored table that a job maintains there."""
    if folders.is_folder(spark, result_path(folder)):
        return read_files(spark, [result_path(folder)], file_format, schema)
    table = StoredTable(spark, folder, schema)
    if not table.paths():
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return table.read()


def published_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the data folders of a result or stored table, or an empty list for any other path."""
    if folders.is_folder(spark, result_path(folder)):
        return [result_path(folder)]
    return StoredTable(spark, folder).paths()


def superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return old version paths, which a retention policy may delete once they have no readers."""
    names = folders.list_names(spark, f"{folder}/_superseded")
    old_result_paths = [f"{folder}/_superseded/{name}" for name in names]
    return old_result_paths + StoredTable(spark, folder).superseded_paths()
