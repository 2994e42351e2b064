"""Lossless export of scores and clusterings for downstream tools."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from asterism.frames import create_local_frame, materialize
from asterism.functions.validity import is_valid_clustered_point
from asterism.operators.points import filter_valid_clustering
from asterism.operators.products import max_normalized_ratings
from asterism.sources.results import result_path, write_result
from asterism.sources.text import format_clustered_lines

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClusteringExportResult:
    """Output directory of an export, with counts of rows written and invalid rows skipped."""

    folder: str
    n_written: int
    n_left_out: int


def export_product_scores(
    reviews: DataFrame, output: str, file_formats: Sequence[str]
) -> dict[str, DataFrame]:
    """Write product scores to ``<output>/<format>/current`` and read each format back."""
    scores = materialize(max_normalized_ratings(reviews))
    return {fmt: write_result(scores, f"{output}/{fmt}", fmt) for fmt in file_formats}


def export_clustering(
    points: DataFrame, dimension: int, output: str
) -> ClusteringExportResult:
    """Write valid rows as text to ``<output>/lines`` and row counts to ``<output>/summary``."""
    metrics = Observation()
    n_valid = F.count_if(is_valid_clustered_point(dimension))
    observed = points.observe(
        metrics, F.count("*").alias("rows"), n_valid.alias("usable")
    )
    lines = format_clustered_lines(filter_valid_clustering(observed, dimension))
    write_result(lines, f"{output}/lines", "text")

    counts = (metrics.get["usable"], metrics.get["rows"] - metrics.get["usable"])
    summary = create_local_frame(
        points.sparkSession, [counts], "n_written bigint, n_left_out bigint"
    )
    write_result(summary, f"{output}/summary", "json")
    logger.info("wrote %d points and left out %d rows", *counts)
    return ClusteringExportResult(result_path(f"{output}/lines"), *counts)
