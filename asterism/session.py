"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Let AQE avoid a sort with a shuffled hash join when the build-side partitions fit in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterative jobs reuse more generated classes than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # With artifact isolation enabled, each streaming query recompiles all of its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    app_name: str = "asterism", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, memory and ``spark.checkpoint.dir`` come from the deployment."""
    spark_conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=spark_conf).getOrCreate()
