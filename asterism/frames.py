"""Helpers to cache, materialize and collect intermediate DataFrames within size limits."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from typing import NamedTuple

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from asterism.sources.folders import work_folder
from asterism.sources.formats import PARQUET_OPTIONS

# A DataFrame is collected directly if it has at most this many rows and none exceeds
# 1 / PROBE_ROWS of the broadcast limit. Otherwise it is materialized and measured first.
PROBE_ROWS = 4096
# Maximum size of a single collect or broadcast.
MAX_BROADCAST_BYTES = 32 << 20


class SizedFrame(NamedTuple):
    """A materialized or cached DataFrame with its estimated in-memory size in bytes."""

    frame: DataFrame
    n_bytes: int

    @property
    def can_broadcast(self) -> bool:
        """Whether the DataFrame is within the broadcast limit."""
        return self.n_bytes <= MAX_BROADCAST_BYTES

    @property
    def joinable(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small enough, else left to shuffle."""
        return F.broadcast(self.frame) if self.can_broadcast else self.frame


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, which Spark reads without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, struct), struct)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def with_spark_conf(frame: DataFrame, settings: Mapping[str, str | int]) -> DataFrame:
    """Bind the logical plan to a cloned session, so that ``settings`` affect no other query."""
    spark = frame.sparkSession
    cloned_spark = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        cloned_spark.conf.set(key, value)
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_cls.ofRows(cloned_spark._jsparkSession, frame._jdf.logicalPlan()),
        cloned_spark,
    )


def materialize(
    frame: DataFrame, settings: Mapping[str, str | int] | None = None
) -> DataFrame:
    """Materialize ``frame`` in shared storage to truncate its lineage and survive executor loss.

    Any Spark ``settings`` apply to this computation only.
    """
    spark = frame.sparkSession
    path = work_folder(spark, "intermediate")
    configured = with_spark_conf(frame, settings) if settings else frame
    configured.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_size(frame: DataFrame) -> SizedFrame:
    """Run :func:`materialize` and estimate the size of the rows during the write."""
    observation = Observation()
    materialized = materialize(frame.observe(observation, _total_bytes(frame)))
    return SizedFrame(materialized, observation.get["n_bytes"])


@contextmanager
def cached_sized(frame: DataFrame) -> Iterator[SizedFrame]:
    """Apply :func:`cached` and estimate the size. Unlike materializing, this leaves no files."""
    with cached(frame):
        yield measured(frame)


def measured(frame: DataFrame) -> SizedFrame:
    """Return ``frame`` with its estimated size. It should be cheap to scan again."""
    return SizedFrame(frame, frame.agg(_total_bytes(frame)).first().n_bytes)


def collect_or_materialize(frame: DataFrame) -> DataFrame:
    """Compute a typically small DataFrame of numbers, strings and arrays once, for reuse.

    The result ``isLocal()``, and is safe to broadcast, only if it passed the size check. Otherwise
    it is materialized in shared storage.
    """
    if frame.isLocal():
        return frame
    result = _collect_or_store(frame, MAX_BROADCAST_BYTES)
    if isinstance(result, SizedFrame):
        return result.frame
    return frame.sparkSession.createDataFrame(result, frame.schema)


def broadcast_if_local(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint to a :func:`collect_or_materialize` result if it is local."""
    return F.broadcast(frame) if frame.isLocal() else frame


def iter_broadcast_chunks(
    frame: DataFrame, key: str, max_bytes: int | None = None
) -> Iterator[pa.Table]:
    """Yield ``frame`` in chunks of about ``max_bytes``, which defaults to the broadcast limit.

    There is one chunk unless the size check fails. Rows with the same ``key`` share a chunk.
    """
    max_bytes = max_bytes or MAX_BROADCAST_BYTES
    result = _collect_or_store(frame, max_bytes)
    if isinstance(result, pa.Table):
        yield result
        return
    n_chunks = math.ceil(result.n_bytes / max_bytes)
    for chunk_id in range(n_chunks):
        yield result.frame.where(
            F.pmod(F.xxhash64(key), n_chunks) == chunk_id
        ).toArrow()


def collect_at_most(frame: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a table of job parameters, such as centres; raise if it exceeds ``max_rows``."""
    rows = frame.head(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return _to_arrow_table(rows, frame.schema)


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _collect_or_store(frame: DataFrame, max_bytes: int) -> pa.Table | SizedFrame:
    """Compute ``frame`` once, collecting it if it fits in ``max_bytes``, else materializing it."""
    is_small_row = F.expr(_row_bytes_sql(frame)) <= max_bytes // PROBE_ROWS
    with nullcontext() if frame.isLocal() else cached(frame):
        small_rows = frame.select(F.when(is_small_row, F.struct("*")))
        head = [row for (row,) in small_rows.head(PROBE_ROWS + 1)]
        if len(head) <= PROBE_ROWS and None not in head:
            return _to_arrow_table(head, frame.schema)
        materialized = materialize_with_size(frame)
    return (
        materialized.frame.toArrow()
        if materialized.n_bytes <= max_bytes
        else materialized
    )


def _total_bytes(frame: DataFrame) -> Column:
    return F.expr(f"nvl(sum({_row_bytes_sql(frame)}), 0) AS n_bytes")


def _row_bytes_sql(frame: DataFrame) -> str:
    return " + ".join(
        _value_bytes_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )


def _value_bytes_sql(value: str, kind: DataType) -> str:
    """Build SQL to estimate the bytes in a number, string, numeric array or struct of these."""
    if isinstance(kind, StringType):
        return f"12L + nvl(octet_length({value}), 0)"
    if isinstance(kind, ArrayType):
        return f"24L + 8L * nvl(array_size({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            _value_bytes_sql(f"{value}.`{field.name}`", field.dataType)
            for field in kind
        )
    return "8L"
