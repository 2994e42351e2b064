"""Compute multiple mean silhouettes in a single scan of the points.

A *variant* is one summary to score against, such as a different seed, sample size or period.
Variants are identified by an integer column. Points are not replicated per variant; each task
scores its batch for every variant that includes those points, and emits only partial aggregates.
"""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterism.frames import (
    iter_broadcast_chunks,
    collect_or_materialize,
    create_local_frame,
)
from asterism.functions.geometry import to_column_matrix
from asterism.operators.distances import TargetSet, find_oversized_keys
from asterism.operators.silhouette import (
    mean_silhouette,
    point_silhouettes,
    silhouette_targets,
)

Values = TypeVar("Values")
VariantPredicate = Callable[[int, Values], Values]

_TOTALS_COLUMN_TYPES = {
    "variant": "bigint",
    "n_points": "bigint",
    "n_scored": "bigint",
    "total": "double",
}


def variant_silhouettes(
    clustering: DataFrame,
    summaries: DataFrame,
    filter_col: str = "cluster_id",
    predicate: VariantPredicate | None = None,
) -> DataFrame:
    """Compute ``n_points`` and the mean ``silhouette`` for each ``variant`` in ``summaries``.

    ``predicate(variant, values)`` selects a variant's points based on ``filter_col``, which it
    receives as a NumPy array or a Spark column. By default all points are included. Distances
    are divided by expected sample sizes. There is one scan for each group of variants that fits in
    a broadcast.
    """
    summaries = collect_or_materialize(summaries)
    targets = silhouette_targets(summaries, "expected", "variant")
    oversized = [] if summaries.isLocal() else find_oversized_keys(targets, "variant")
    points = clustering.select("features", "cluster_id", F.col(filter_col).alias("by"))

    rows = []
    for chunk in iter_broadcast_chunks(
        targets.filter(~F.col("variant").isin(oversized)), "variant"
    ):
        rows += _score_in_single_scan(points, chunk, predicate) if len(chunk) else []
    for variant in oversized:
        variant_points = (
            points.filter(predicate(variant, F.col("by"))) if predicate else points
        )
        scored = point_silhouettes(
            variant_points, summaries.filter(F.col("variant") == variant)
        )
        rows.append((variant, *mean_silhouette(scored).first()))
    schema = "variant bigint, n_points bigint, silhouette double"
    return create_local_frame(clustering.sparkSession, rows, schema)


def _score_in_single_scan(
    points: DataFrame, targets: pa.Table, predicate: VariantPredicate | None
) -> list:
    targets = targets.sort_by("variant")
    variant_runs = np.unique(
        targets["variant"].to_numpy(), return_index=True, return_counts=True
    )
    target_sets = {
        int(variant): TargetSet.of(targets.slice(start, length))
        for variant, start, length in zip(*variant_runs, strict=True)
    }

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if totals := list(_batch_totals(batch, target_sets, predicate)):
                yield pa.record_batch(
                    list(zip(*totals, strict=True)), list(_TOTALS_COLUMN_TYPES)
                )

    return (
        points.mapInArrow(
            score_batches,
            ", ".join(
                f"{name} {dtype}" for name, dtype in _TOTALS_COLUMN_TYPES.items()
            ),
        )
        .groupBy("variant")
        .agg(F.sum("n_points"), F.expr("try_divide(sum(total), sum(n_scored))"))
        .collect()
    )


def _batch_totals(
    batch: pa.RecordBatch,
    target_sets: dict[int, TargetSet],
    predicate: VariantPredicate | None,
) -> Iterator[tuple]:
    points = to_column_matrix(batch["features"])
    labels = batch["cluster_id"].to_numpy()
    filter_values = batch["by"].to_numpy()
    all_indices = np.arange(len(batch))
    for variant, target_set in target_sets.items():
        row_indices = (
            all_indices[predicate(variant, filter_values)] if predicate else all_indices
        )
        if len(row_indices):
            cluster_indices = target_set.slots_of(labels[row_indices])
            coordinates = target_set.project(points).take(row_indices, axis=1)
            scores = target_set.targets.silhouettes(coordinates, cluster_indices)
            valid_scores = scores[~np.isnan(scores)]
            yield variant, len(row_indices), len(valid_scores), valid_scores.sum()
