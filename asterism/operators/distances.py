"""Compute distances from points to a table of targets without joining or shuffling the points.

A target row has ``cluster_id``, ``center``, ``weight`` and ``offset``. Its distance from a point
``p`` is ``weight * |p - center|^2 + offset``. This covers k-means centers as well as the summed or
mean squared distance to a whole cluster. A target with weight 0 does not need a center.

The execution strategy depends on the size of the target table:

* a few low-dimensional targets are inlined as SQL expressions for whole-stage codegen;
* larger sets are evaluated by matrix multiplication in an Arrow UDF;
* a table too large to broadcast is processed in bounded chunks, with the same result.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from asterism import frames
from asterism.frames import iter_broadcast_chunks, materialize
from asterism.functions.barrier import with_pushdown_barrier
from asterism.functions.geometry import (
    DistanceTargets,
    to_column_matrix,
    iter_batch_slices,
)

# Maximum number of values inlined in generated code; the JVM would not JIT-compile larger methods.
MAX_COMPILED_VALUES = 80

_MEASURES = {
    "own_distance": "double",
    "nearest_distance": "double",
    "nearest_id": "int",
}


class TargetSet(NamedTuple):
    """Collected targets, sorted by ascending id."""

    ids: np.ndarray
    targets: DistanceTargets

    @classmethod
    def of(cls, rows: pa.Table) -> "TargetSet":
        """Build a target set from one or more collected target rows."""
        rows = rows.sort_by("cluster_id")
        non_null = rows["center"].combine_chunks().drop_null()
        valid_centers = (
            to_column_matrix(non_null).T if len(non_null) else np.empty((0, 0))
        )
        centers = np.zeros((rows.num_rows, valid_centers.shape[1]))
        centers[rows["center"].is_valid().to_numpy()] = valid_centers
        targets = DistanceTargets(
            centers, rows["weight"].to_numpy(), rows["offset"].to_numpy()
        )
        return cls(rows["cluster_id"].to_numpy(), targets)

    @property
    def dimension(self) -> int:
        """The dimension of the centers, or 0 if no target has one."""
        return self.targets.centers.shape[1]

    def project(self, points: np.ndarray) -> np.ndarray:
        """Return ``points`` unchanged, or with no coordinates if no target has a center."""
        return points if self.dimension else points[:0]

    def slots_of(self, labels: np.ndarray) -> np.ndarray:
        """Return the index of each label in ``ids``, or -1 if it is missing."""
        indices = np.searchsorted(self.ids, labels).clip(max=len(self.ids) - 1)
        return np.where(self.ids[indices] == labels, indices, -1)


def measure(
    points: DataFrame, targets: DataFrame, own_col: str | None = None
) -> DataFrame:
    """Add ``own_distance``, ``nearest_distance`` and ``nearest_id`` to each point.

    ``own_col`` holds the id of the point's own target. The nearest target is chosen from all the
    others, with ties broken by lowest id. Values are null when there is no such target.
    """
    own = f"`{own_col}`" if own_col else "int(NULL)"

    def measure_chunk(piece: TargetSet, frame: DataFrame) -> DataFrame:
        if _can_use_codegen(piece):
            return _measure_with_codegen(frame, piece, own)
        return _measure_in_arrow(frame, piece, own, _nearest_target)

    return _measure_incrementally(
        points,
        (partial(measure_chunk, piece) for piece in _iter_target_chunks(targets)),
    )


def measure_euclidean(clustering: DataFrame, members: DataFrame) -> DataFrame:
    """Add the same columns as :func:`measure` to a clustering, using several targets per cluster.

    The distance to a cluster is the sum of the square roots of the distances to its rows. This sum
    has no closed form, so the cost grows with the number of rows. Clusters that exceed the
    broadcast limit are summed in chunks.
    """
    oversized_ids = find_oversized_keys(members, "cluster_id")
    chunks = _iter_target_chunks(
        members.filter(~F.col("cluster_id").isin(oversized_ids))
    )
    steps = chain(
        (partial(_measure_euclidean_chunk, piece, "cluster_id") for piece in chunks),
        (partial(_measure_large_cluster, members, label) for label in oversized_ids),
    )
    return _measure_incrementally(clustering, steps)


def find_oversized_keys(targets: DataFrame, key: str) -> list[int]:
    """Return each value of ``key`` whose target rows exceed the broadcast size limit."""
    sizes = targets.groupBy(key).agg(
        F.expr("sum(48 + 8 * nvl(array_size(center), 0)) AS n_bytes")
    )
    return [
        row[key]
        for row in sizes.filter(sizes.n_bytes > frames.MAX_BROADCAST_BYTES).collect()
    ]


def distance_table(points: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``to_cluster_id``, ``distance`` and passthrough columns for each point-target pair."""
    first, *others = (
        (
            materialize(_distance_rows(points, rows))
            if index
            else _distance_rows(points, rows)
        )
        for index, rows in enumerate(iter_broadcast_chunks(targets, "cluster_id"))
    )
    return reduce(DataFrame.unionByName, others, first)


def _iter_target_chunks(
    targets: DataFrame, key: str = "cluster_id"
) -> Iterator[TargetSet]:
    return (
        TargetSet.of(rows) for rows in iter_broadcast_chunks(targets, key) if len(rows)
    )


def _measure_euclidean_chunk(
    piece: TargetSet, own: str, points: DataFrame
) -> DataFrame:
    return _measure_in_arrow(points, piece, own, _nearest_sum_of_roots)


def _measure_large_cluster(
    members: DataFrame, label: int, points: DataFrame
) -> DataFrame:
    # Deduplicate so identical rows cannot overflow a chunk, using n * sqrt(d) = sqrt(n^2 * d).
    distinct = (
        members.filter(F.col("cluster_id") == label).groupBy(*members.columns).count()
    )
    scaled = {name: F.col(name) * F.pow("count", 2) for name in ("weight", "offset")}
    summed = points.withColumn("_sum", F.lit(0.0))
    for piece in _iter_target_chunks(
        distinct.withColumns(scaled).drop("count"), "center"
    ):
        measured = _measure_euclidean_chunk(piece, f"int({label})", summed)
        summed = materialize(
            measured.select(*points.columns, F.expr("_sum + own_distance AS _sum"))
        )
    is_own = F.col("cluster_id") == label
    return summed.select(
        *points.columns,
        F.when(is_own, F.col("_sum")).alias("own_distance"),
        F.when(~is_own, F.col("_sum")).alias("nearest_distance"),
        F.when(~is_own, label).alias("nearest_id"),
    )


def _measure_incrementally(
    points: DataFrame, steps: Iterator[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Compute distances one target chunk at a time, keeping the nearest target found so far."""
    first_step = next(steps, None)
    if first_step is None:
        return points.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in _MEASURES.items()}
        )

    old_is_nearer = (
        "nearest_id IS NULL OR _old.nearest_distance < nearest_distance"
        " OR (_old.nearest_distance = nearest_distance AND _old.nearest_id < nearest_id)"
    )
    measured = first_step(points)
    for step in steps:
        # Materialize the previous pass so each executor holds only one chunk at a time.
        previous = measured if measured.isStreaming else materialize(measured)
        previous = previous.select(*points.columns, F.struct(*_MEASURES).alias("_old"))
        best = {
            name: F.expr(f"if({old_is_nearer}, _old.{name}, {name})")
            for name in _MEASURES
        }
        best["own_distance"] = F.coalesce("own_distance", "_old.own_distance")
        measured = step(previous).withColumns(best).drop("_old")
    return measured


def _distance_rows(points: DataFrame, rows: pa.Table) -> DataFrame:
    piece = TargetSet.of(rows)
    if _can_use_codegen(piece):
        frame, distance_cols = _with_codegen_distances(points, piece)
        distances = F.array(*distance_cols).cast("array<double>")
    else:
        frame = _with_all_distances(points, piece)
        distances = F.col("_all")
    target_lookup = (
        rows.sort_by("cluster_id")
        .drop_columns(["center", "weight", "offset"])
        .rename_columns({"cluster_id": "to_cluster_id"})
        .append_column("_slot", pa.array(range(len(rows)), pa.int32()))
    )
    passthrough_cols = (name for name in points.columns if name != "features")
    return (
        frame.select(
            *passthrough_cols, F.posexplode(distances).alias("_slot", "distance")
        )
        .join(
            F.broadcast(points.sparkSession.createDataFrame(target_lookup)),
            "_slot",
            "left",
        )
        .drop("_slot")
    )


def _can_use_codegen(piece: TargetSet) -> bool:
    return len(piece.ids) * (piece.dimension + 3) <= MAX_COMPILED_VALUES


def _with_codegen_distances(
    points: DataFrame, piece: TargetSet
) -> tuple[DataFrame, list[str]]:
    """Add one distance column per target and return the DataFrame and the new column names."""

    def build_distance_sql(center: np.ndarray, weight: float, offset: float) -> str:
        diffs = (f"(_x{axis} - double('{coord}'))" for axis, coord in enumerate(center))
        squares = " + ".join(f"{diff} * {diff}" for diff in diffs)
        return f"double('{weight}') * ({squares or 0}) + double('{offset}')"

    # Non-nullable coordinates avoid null checks in the generated code.
    checked = f"if(size(features) = {piece.dimension}, features, raise_error('wrong dimension'))"
    axes = (
        f"nvl({checked}[{axis}], double('nan')) AS _x{axis}"
        for axis in range(piece.dimension)
    )
    targets = piece.targets
    distances = map(
        build_distance_sql, targets.centers, targets.weights, targets.offsets
    )
    sql_by_name = {f"_d{index}": sql for index, sql in enumerate(distances)}
    columns = (f"{sql} AS {name}" for name, sql in sql_by_name.items())
    return points.selectExpr("*", *axes).selectExpr("*", *columns), list(sql_by_name)


def _measure_with_codegen(points: DataFrame, piece: TargetSet, own: str) -> DataFrame:
    measured, distance_cols = _with_codegen_distances(points, piece)
    distances = dict(zip(piece.ids, distance_cols, strict=True)).items()
    other_dists = ", ".join(
        f"if({own} = {label}, NULL, {name})" for label, name in distances
    )
    own_cases = " ".join(
        f"WHEN {own} = {label} THEN {name}" for label, name in distances
    )
    nearest_cases = " ".join(
        f"WHEN {name} = nearest_distance AND NOT {own} <=> {label} THEN {label}"
        for label, name in distances
    )
    measures = with_pushdown_barrier(
        F.expr(f"CASE {own_cases} END AS own_distance"),
        "nearest_distance",
        F.expr(f"int(CASE {nearest_cases} END) AS nearest_id"),
    )
    nearest = measured.selectExpr(
        "*", f"least({other_dists}, NULL) AS nearest_distance"
    )
    return nearest.select(*points.columns, measures)


def _measure_in_arrow(
    points: DataFrame, piece: TargetSet, own: str, kernel: Callable
) -> DataFrame:
    @F.arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in _MEASURES.items()))
    def compute_distances(features: pa.Array, own_ids: pa.Array) -> pa.Array:
        matrix = piece.project(to_column_matrix(features))
        labels = np.asarray(own_ids)
        own_dists, nearest_dists, nearest_ids = kernel(piece, matrix, labels)
        fields = [
            pa.array(own_dists, mask=np.isnan(own_dists)),
            pa.array(nearest_dists, mask=np.isnan(nearest_dists)),
            pa.array(nearest_ids, pa.int32(), mask=np.isnan(nearest_dists)),
        ]
        return pa.StructArray.from_arrays(fields, list(_MEASURES))

    # Marked non-deterministic only to stop Spark from duplicating the UDF call in later filters.
    result_col = compute_distances.asNondeterministic()("features", F.expr(own))
    return points.withColumn("_found", result_col).select(*points.columns, "_found.*")


def _with_all_distances(points: DataFrame, piece: TargetSet) -> DataFrame:
    """Replace ``features`` with the distance array ``_all``, slicing batches to bound memory."""

    def append_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = piece.project(to_column_matrix(batch["features"]))
            passthrough = batch.drop_columns("features")
            for batch_slice in iter_batch_slices(len(batch), len(piece.ids)):
                distances = piece.targets.distances(matrix[:, batch_slice]).T.ravel()
                offsets = np.arange(0, len(distances) + 1, len(piece.ids), np.int32)
                yield passthrough[batch_slice].append_column(
                    "_all", pa.ListArray.from_arrays(offsets, distances)
                )

    fields = [field for field in points.schema if field.name != "features"]
    return points.mapInArrow(
        append_distances, StructType(fields).add("_all", ArrayType(DoubleType()))
    )


def _nearest_target(piece: TargetSet, points: np.ndarray, labels: np.ndarray) -> tuple:
    own_dists, nearest_dists, indices = piece.targets.own_and_nearest(
        points, piece.slots_of(labels)
    )
    return own_dists, nearest_dists, piece.ids[indices]


def _nearest_sum_of_roots(
    piece: TargetSet, points: np.ndarray, labels: np.ndarray
) -> tuple:
    ids, starts = np.unique(piece.ids, return_index=True)
    results = []
    for batch_slice in iter_batch_slices(len(labels), len(piece.ids)):
        sums = np.add.reduceat(
            np.sqrt(piece.targets.distances(points[:, batch_slice])), starts
        )
        is_own = ids[:, None] == labels[batch_slice]
        own_dists = np.fmin.reduce(np.where(is_own, sums, np.nan))
        nearest_dists = np.fmin.reduce(np.where(is_own, np.nan, sums))
        results.append(
            (
                own_dists,
                nearest_dists,
                ids[np.where(is_own, np.inf, sums).argmin(axis=0)],
            )
        )
    return tuple(map(np.concatenate, zip(*results, strict=True)))
