"""Loading text files into a typed table, with malformed lines set aside.

Each job publishes ``<output>/table`` and ``<output>/quarantine``, whose rows add up to the lines
read. In ``strict`` mode a bad line fails the job: the quarantine is published to show why, and the
table stays as it was.

The text is shuffled at most once and parsed once. Both tables are written from a cache of the typed
rows, which keeps the text of bad lines only.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from statistics import mode
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.arguments import require_partition_count
from asterism.frames import cached
from asterism.sources import text
from asterism.sources.results import write_result

logger = logging.getLogger(__name__)

_DIMENSION_INFERENCE_LINES = 25


class MalformedInputError(ValueError):
    """Raised when a strict-mode load encounters malformed lines."""


@dataclass(frozen=True)
class LoadResult:
    """The output and quarantine tables, with their row counts."""

    table: DataFrame
    quarantine: DataFrame
    n_loaded: int
    n_rejected: int


def load_review_files(
    spark: SparkSession,
    path: str,
    output: str,
    num_partitions: int | None = None,
    strict: bool = False,
) -> LoadResult:
    """Load ``product,user,rating,timestamp`` lines."""
    parsed = text.parse_review_lines(text.read_lines(spark, path, num_partitions))
    with _validate_lines(parsed, text.REVIEW_COLUMNS) as validation:
        return _publish(validation, output, strict)


def load_clustered_files(
    spark: SparkSession,
    path: str,
    output: str,
    k: int,
    num_partitions: int | None = None,
    strict: bool = False,
) -> LoadResult:
    """Load ``x1,...,xd,cluster`` lines of the most common dimension, with cluster IDs in 0..k-1."""
    require_partition_count(num_partitions)
    lines = text.read_lines(spark, path)
    parse = partial(text.parse_clustered_lines, k=k)
    with _validate_point_lines(
        lines, parse, text.CLUSTERING_COLUMNS, num_partitions
    ) as validation:
        return _publish(validation, output, strict)


def load_point_files(
    spark: SparkSession,
    path: str,
    output: str,
    num_partitions: int | None = None,
    strict: bool = False,
    dimension: int | None = None,
) -> LoadResult:
    """Load plain or gzipped ``x1 x2 ... xd`` lines; ``dimension`` defaults to the most common."""
    with loading_point_files(
        spark, path, output, num_partitions, strict, dimension
    ) as (load, _):
        return load


@contextmanager
def loading_point_files(
    spark: SparkSession,
    path: str,
    output: str,
    num_partitions: int | None = None,
    strict: bool = False,
    dimension: int | None = None,
) -> Iterator[tuple[LoadResult, DataFrame]]:
    """Like :func:`load_point_files`, but also yield the cached points with their partitioning."""
    require_partition_count(num_partitions)
    lines = text.read_lines(spark, path)
    parse = text.parse_point_lines
    with _validate_point_lines(
        lines, parse, text.POINT_COLUMNS, num_partitions, dimension
    ) as validation:
        yield _publish(validation, output, strict), validation.valid


class _ValidationResult(NamedTuple):
    valid: DataFrame
    rejects: DataFrame
    n_valid: int
    n_rejected: int
    n_wrong_dimension: int


@contextmanager
def _validate_lines(
    parsed: DataFrame, columns: Sequence[str]
) -> Iterator[_ValidationResult]:
    quarantine_exprs = (
        f"if(reason IS NULL, NULL, {name}) AS {name}"
        for name in ("file_name", "raw_line")
    )
    with cached(parsed.selectExpr(*columns, "reason", *quarantine_exprs)) as df:
        counts = df.selectExpr(
            "count_if(reason IS NULL)",
            "count(reason)",
            "count_if(reason = 'wrong_dimension')",
        )
        yield _ValidationResult(
            text.filter_valid_lines(df).select(*columns),
            text.rejected(df),
            *counts.first(),
        )


@contextmanager
def _validate_point_lines(
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
    num_partitions: int | None,
    dimension: int | None = None,
) -> Iterator[_ValidationResult]:
    """Validate lines against ``dimension``, or the most common dimension if none is given.

    The dimension is inferred from the first valid lines before the shuffle. This is almost always
    correct, and is confirmed if an absolute majority of lines match. Only otherwise are all
    dimensions counted and the text read again.
    """
    parsed = parse(lines.repartition(num_partitions) if num_partitions else lines)
    dims = text.filter_valid_lines(parse(lines)).select(F.size("features"))
    sampled_dims = [] if dimension else dims.head(_DIMENSION_INFERENCE_LINES)
    expected_dim = mode(sampled_dims)[0] if sampled_dims else dimension or 1
    with _validate_lines(
        text.enforce_dimension(parsed, expected_dim), columns
    ) as validation:
        if not sampled_dims or validation.n_valid > validation.n_wrong_dimension:
            yield validation
            return
    with _validate_lines(text.enforce_dimension(parsed), columns) as validation:
        yield validation


def _publish(validation: _ValidationResult, output: str, strict: bool) -> LoadResult:
    valid_df, rejected_df, n_valid, n_rejected, _ = validation
    logger.info(
        "read %d lines, of which %d are malformed", n_valid + n_rejected, n_rejected
    )
    quarantine = write_result(rejected_df, f"{output}/quarantine")
    if strict and n_rejected:
        raise MalformedInputError(
            f"{n_rejected} malformed lines; see {output}/quarantine"
        )
    return LoadResult(
        write_result(valid_df, f"{output}/table"), quarantine, n_valid, n_rejected
    )
