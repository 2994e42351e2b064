"""Agglomerative cluster merging by Ward's criterion, with a silhouette score for every step.

Both are derived from cluster moments, so the points are scanned twice regardless of the number of
merges: once for the moments, and once for the silhouettes of all the resulting clusterings.

Centroids are collected to the driver only for small clusterings. Otherwise they stay in a
DataFrame, which :mod:`asterism.operators.partners` searches on Spark.
"""

import heapq
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from asterism.frames import collect_or_materialize
from asterism.functions.geometry import (
    DistanceTargets,
    to_column_matrix,
    iter_batch_slices,
)
from asterism.operators.blocks import Block, uncached_blocks
from asterism.operators.moments import cluster_moments
from asterism.operators.partners import compute_ward_merges, write_moment_chunks

# The search compares all pairs, so beyond this many clusters it always runs on Spark.
MAX_LOCAL_CLUSTERS = 4096
# Enlarge point slices by this factor, because each slice loops over all the merges.
_SLICE_FACTOR = 16


class Clusters(NamedTuple):
    """The moments of each cluster, in ascending order of id.

    ``centroids`` is a matrix if within the local count and size limits, else the moments DataFrame.
    """

    ids: np.ndarray
    sizes: np.ndarray
    centroids: np.ndarray | DataFrame
    scatters: np.ndarray

    @classmethod
    def of(cls, clustering: DataFrame) -> "Clusters":
        """Compute the moments. Always collects three values per cluster, the size of a merge."""
        moments = collect_or_materialize(cluster_moments(clustering))
        table = moments.select("cluster_id", "cluster_size", "scatter").toArrow()
        ids, sizes, scatters = (
            column.to_numpy() for column in table.sort_by("cluster_id").columns
        )
        if not moments.isLocal() or len(ids) > MAX_LOCAL_CLUSTERS:
            return cls(ids, sizes, moments, scatters)
        table = moments.toArrow().sort_by("cluster_id")
        centroids = (
            to_column_matrix(table["centroid"].combine_chunks())
            if len(table)
            else np.empty((0, 0))
        )
        return cls(ids, sizes, centroids.T, scatters)


class Merge(NamedTuple):
    """The indices of two clusters, lower first, and the cost increase from merging them."""

    kept: int
    merged: int
    added_cost: float


def ward_merges(clusters: Clusters) -> Iterator[Merge]:
    """Yield the lowest-cost merge until two clusters remain. Ties go to the first pair."""
    if isinstance(clusters.centroids, np.ndarray):
        return _local_merges(clusters)
    index_by_id = {
        cluster_id: index for index, cluster_id in enumerate(clusters.ids.tolist())
    }
    id_merges = compute_ward_merges(clusters.centroids, len(clusters.ids))
    merges = [
        Merge(index_by_id[target], index_by_id[source], cost)
        for target, source, cost in id_merges
    ]
    return _order_merges_by_cost(merges, len(clusters.ids) - 2)


def _order_merges_by_cost(merges: Sequence[Merge], n_merges: int) -> Iterator[Merge]:
    """Yield merges in topological order, prioritized by lowest cost, then by cluster indices."""
    last_merge = {}
    successors = {}
    in_degree = [0] * len(merges)
    for index, (target, source, _) in enumerate(merges):
        for cluster in (target, source):
            if cluster in last_merge:
                successors[last_merge[cluster]] = index
                in_degree[index] += 1
        last_merge[target] = index

    ready = sorted(
        (m.added_cost, m, index)
        for index, m in enumerate(merges)
        if not in_degree[index]
    )
    for _ in range(n_merges):
        _, merge, merge_index = heapq.heappop(ready)
        yield merge
        if (index := successors.get(merge_index)) is not None:
            in_degree[index] -= 1
            if not in_degree[index]:
                heapq.heappush(ready, (merges[index].added_cost, merges[index], index))


def _local_merges(clusters: Clusters) -> Iterator[Merge]:
    """Merge locally in O(k) memory by tracking only each cluster's best higher-index neighbor."""
    sizes = clusters.sizes.astype(float)
    centroids = clusters.centroids.copy()
    neighbors = np.zeros(len(sizes), int)
    costs = np.full(len(sizes), np.inf)

    def compute_merge_costs(index: int) -> np.ndarray:
        sq_distances = np.square(centroids - centroids[index]).sum(axis=1)
        return np.where(
            sizes > 0,
            sizes * sizes[index] / (sizes + sizes[index]) * sq_distances,
            np.inf,
        )

    stale_indices = np.arange(len(sizes))
    for _ in range(len(sizes) - 2):
        for index in stale_indices:
            candidate_costs = np.where(
                np.arange(len(sizes)) > index, compute_merge_costs(index), np.inf
            )
            neighbors[index], costs[index] = (
                candidate_costs.argmin(),
                candidate_costs.min(),
            )
        target = int(costs.argmin())
        source = int(neighbors[target])
        yield Merge(target, source, float(costs[target]))

        sizes[target] += sizes[source]
        centroids[target] += (
            (centroids[source] - centroids[target]) * sizes[source] / sizes[target]
        )
        sizes[source], costs[source] = 0, np.inf
        is_affected = np.isin(neighbors, [target, source]) | (
            compute_merge_costs(target) <= costs
        )
        stale_indices = np.flatnonzero(is_affected & (sizes > 0))


def positions_after_merges(n_clusters: int, merges: Sequence[Merge]) -> np.ndarray:
    """Map each original cluster to the index of the cluster that contains it after ``merges``."""
    positions = np.arange(n_clusters)
    for merge in reversed(merges):
        positions[merge.merged] = positions[merge.kept]
    return positions


def merge_silhouettes(
    clustering: DataFrame, clusters: Clusters, merges: Sequence[Merge]
) -> np.ndarray:
    """Return the exact mean silhouette of two or more clusters, initially and after each merge."""
    ids = clusters.ids
    sizes = clusters.sizes
    mean_distance_fn = _make_mean_distance_fn(clusters)

    def aggregate_block(block: Block) -> np.ndarray:
        points = block.points[:-1]
        labels = np.searchsorted(ids, block.points[-1])
        slices = iter_batch_slices(len(labels), max(1, len(ids) // _SLICE_FACTOR))
        return sum(
            _sum_silhouettes(mean_distance_fn(points[:, s]), labels[s], sizes, merges)
            for s in slices
        )

    # Append the cluster id as an extra coordinate so that it is available in each block.
    labeled = clustering.selectExpr(
        "array_append(features, double(cluster_id)) AS features"
    )
    return (
        uncached_blocks(labeled).total(aggregate_block, (len(merges) + 1,))
        / clusters.sizes.sum()
    )


def _make_mean_distance_fn(clusters: Clusters) -> Callable[[np.ndarray], np.ndarray]:
    """Build an executor-side function for each point's mean distance to each cluster's points."""
    ids = clusters.ids.astype(float)
    offsets = clusters.scatters / clusters.sizes
    if isinstance(clusters.centroids, np.ndarray):
        return DistanceTargets(clusters.centroids, offsets=offsets).distances
    chunks = write_moment_chunks(clusters.centroids)

    def compute_distances_by_chunk(points: np.ndarray) -> np.ndarray:
        mean_dists = np.empty((len(ids), points.shape[1]))
        for chunk in chunks:
            chunk_ids, _, centroids = chunk.contents
            indices = np.searchsorted(ids, chunk_ids)
            mean_dists[indices] = DistanceTargets(
                centroids, offsets=offsets[indices]
            ).distances(points)
        return mean_dists

    return compute_distances_by_chunk


def _sum_silhouettes(
    mean_dists: np.ndarray,
    labels: np.ndarray,
    sizes: np.ndarray,
    merges: Sequence[Merge],
) -> np.ndarray:
    """Sum the points' silhouette scores, initially and after each merge.

    ``mean_dists`` holds each point's mean distance to each cluster, with one column per point.
    The mean distance to a merged cluster lies between those to its two inputs, so a merge only
    changes the scores of points whose own or nearest other cluster is involved.
    """
    sizes = sizes.astype(float)
    nearest = np.zeros_like(labels)
    scores = np.zeros(len(labels))

    def update_scores(indices: np.ndarray) -> float:
        distances = mean_dists[:, indices]
        own_cluster_index = (labels[indices], np.arange(len(indices)))
        a = distances[own_cluster_index]
        distances[own_cluster_index] = np.inf
        nearest[indices], b = distances.argmin(axis=0), distances.min(axis=0)
        scores[indices] = np.divide(
            b - a, np.maximum(a, b), out=np.zeros_like(a), where=a != b
        )
        return scores.sum()

    score_sums = [update_scores(np.arange(len(labels)))]
    for target, source, _ in merges:
        sizes[target] += sizes[source]
        mean_dists[target] += (
            (mean_dists[source] - mean_dists[target]) * sizes[source] / sizes[target]
        )
        mean_dists[source] = np.inf
        labels[labels == source] = target
        score_sums.append(
            update_scores(
                np.flatnonzero((labels == target) | np.isin(nearest, [target, source]))
            )
        )
    return np.array(score_sums)
