"""Column expressions and naming helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_text(text_col: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` normalized by :func:`clean_text`."""
    doc_id = F.col(id_col).cast("long")
    return docs.select(doc_id.alias("doc_id"), clean_text(text_col).alias("text"))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a hashed join key that tolerates null or duplicate ids. Duplicate rows share a key."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
