"""Distributed Ward linkage, for more clusters than one machine should hold or compare.

Ward linkage is reducible: a merged cluster is never nearer, by merge cost, than the nearer of its
two inputs. Mutual nearest neighbors therefore merge eventually, so one pass can merge all of them.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterism.frames import materialize
from asterism.functions.geometry import (
    DistanceTargets,
    to_column_matrix,
    iter_batch_slices,
)
from asterism.sources import binary_files
from asterism.sources.folders import work_folder


class MomentsChunk:
    """The moments of a bounded number of clusters, stored in a file that tasks memory-map."""

    def __init__(self, location: str, n_clusters: int) -> None:
        self.location = location
        self.n_clusters = n_clusters

    @cached_property
    def contents(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cluster ids, sizes and centroids, in ascending order of id."""
        buffer = np.asarray(binary_files.memory_map(self.location))
        matrix = buffer.view("<f8").reshape(-1, self.n_clusters)
        return matrix[0], matrix[1], matrix[2:].T


def write_moment_chunks(moments: DataFrame) -> list[MomentsChunk]:
    """Write each batch of cluster moments from the executors to the shared work directory."""
    output_dir = work_folder(moments.sparkSession, "centroids")

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            location = f"{output_dir}/{binary_files.unique_file_name('piece', 'bin')}"
            with binary_files.create(location) as sink:
                sink.write(
                    np.vstack(
                        _batch_to_arrays(batch.sort_by("cluster_id")), dtype="<f8"
                    ).tobytes()
                )
            yield pa.record_batch({"location": [location], "n_clusters": [len(batch)]})

    manifest = moments.mapInArrow(write_batches, "location string, n_clusters long")
    return [MomentsChunk(*row) for row in manifest.collect()]


def compute_ward_merges(
    moments: DataFrame, n_clusters: int
) -> list[tuple[int, int, float]]:
    """Merge until at most two clusters remain, returning (target id, source id, added cost) tuples.

    Merges are in dependency order, not cost order: each follows the merges that formed its inputs.
    """
    n_partitions = moments.sparkSession.sparkContext.defaultParallelism
    merges = []
    while n_clusters - len(merges) > 2:
        find_neighbors = partial(_find_nearest_neighbors, write_moment_chunks(moments))
        neighbors = moments.repartition(n_partitions, "cluster_id").mapInArrow(
            find_neighbors, "cluster_id long, partner long, cost double"
        )
        merge_pairs = _select_mutual_pairs(materialize(neighbors))
        new_merges = sorted(map(tuple, merge_pairs.collect()))
        if not new_merges:
            raise ValueError("the squared distances between centroids must be finite")
        merges += new_merges
        moments = materialize(_merge_moments(moments, merge_pairs))
    return merges


def _batch_to_arrays(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, sizes = (batch[name].to_numpy() for name in ("cluster_id", "cluster_size"))
    return (
        ids.astype(np.int64),
        sizes.astype(float),
        to_column_matrix(batch["centroid"]),
    )


def _find_nearest_neighbors(
    pieces: Sequence[MomentsChunk], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find each cluster's nearest neighbor by merge cost. Ties go to the lowest id."""
    for ids, sizes, centroids in map(_batch_to_arrays, filter(len, batches)):
        neighbors = ids.copy()
        costs = np.full(len(ids), np.inf)
        for chunk in pieces:
            other_ids, other_sizes, other_centroids = chunk.contents
            targets = DistanceTargets(other_centroids)
            for s in iter_batch_slices(len(ids), len(other_ids)):
                weights = (
                    other_sizes[:, None] * sizes[s] / (other_sizes[:, None] + sizes[s])
                )
                merge_costs = weights * targets.distances(centroids[:, s])
                merge_costs[other_ids[:, None] == ids[s]] = np.inf
                best_ids = other_ids[merge_costs.argmin(axis=0)]
                min_costs = merge_costs.min(axis=0)
                is_better = (min_costs < costs[s]) | (min_costs == costs[s]) & (
                    best_ids < neighbors[s]
                )
                neighbors[s][is_better], costs[s][is_better] = (
                    best_ids[is_better],
                    min_costs[is_better],
                )
        yield pa.record_batch({"cluster_id": ids, "partner": neighbors, "cost": costs})


def _select_mutual_pairs(neighbors: DataFrame) -> DataFrame:
    """Select mutual nearest neighbors. Equal centroids all merge into their lowest id at once."""
    targets = neighbors.filter("cluster_id < partner").toDF(
        "kept", "choice", "own_cost"
    )
    candidate_pairs = neighbors.toDF("merged", "kept", "cost").join(targets, "kept")
    merge_pairs = candidate_pairs.filter(
        "kept < merged AND (choice = merged OR cost = 0)"
    )
    return merge_pairs.select("kept", "merged", "cost")


def _merge_moments(moments: DataFrame, merge_pairs: DataFrame) -> DataFrame:
    id_mapping = merge_pairs.selectExpr("merged AS cluster_id", "kept")
    joined = moments.join(id_mapping, "cluster_id", "left")
    aggregated = joined.groupBy(F.expr("nvl(kept, cluster_id) AS id")).agg(
        F.expr("sum(cluster_size) AS size"),
        F.expr("sum(if(kept IS NULL, 0, cluster_size)) AS added"),
        F.expr("min_by(centroid, cluster_id) AS own"),
        F.expr("max_by(centroid, cluster_id) AS other"),
    )
    return aggregated.selectExpr(
        "id AS cluster_id",
        "size AS cluster_size",
        "zip_with(own, other, (x, y) -> x + (y - x) * added / size) AS centroid",
    )
