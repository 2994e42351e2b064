"""Parquet tables of a text corpus. Explicit schemas avoid a schema inference job on read."""

from pyspark.sql import DataFrame, SparkSession

from asterism.arguments import require_one_of

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    require_one_of(SCHEMAS, name=name)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
