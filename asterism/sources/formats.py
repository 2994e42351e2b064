"""Reader and writer options for lossless round trips through each file format."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FILE_FORMATS = ("parquet", "orc", "json", "csv", "text")

# A row group cannot be split across tasks. At the default of 128 MB, a table of a few
# million rows would be read by a single task in the next stage.
PARQUET_OPTIONS = {"parquet.block.size": 8 << 20}

# Escape quotes by doubling them so backslashes stay literal, preserve surrounding whitespace, and
# set the line separator explicitly so line breaks inside values are not normalized.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_files(
    df: DataFrame, path: str, file_format: str, lookup_col: str | None = None
) -> None:
    """Write ``df`` to a folder that does not exist yet. A local DataFrame produces a single file.

    With ``lookup_col``, cluster rows by that column and add a Bloom filter for row group skipping.
    """
    options = {"csv": _CSV_DIALECT, "parquet": PARQUET_OPTIONS}.get(file_format, {})
    if lookup_col:
        df = df.hint("rebalance", lookup_col).sortWithinPartitions(lookup_col)
        bloom_flags = ("adaptive.enabled", f"enabled#{lookup_col}")
        options = options | {
            f"parquet.bloom.filter.{flag}": True for flag in bloom_flags
        }
    if df.isLocal():
        df = df.coalesce(1)
    df.write.format(file_format).options(**options).save(path)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: StructType | str | None,
) -> DataFrame:
    """Read the output of :func:`write_files`. CSV and JSON need a schema to preserve types."""
    options = {}
    if file_format == "csv":
        # Empty strings are read as null by default, so use a sentinel that no stored value matches.
        options = {**_CSV_DIALECT, "multiLine": True, "nullValue": uuid.uuid4().hex}
    return spark.read.load(list(paths), file_format, schema, **options)
