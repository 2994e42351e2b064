"""Distances from a batch of points to a bounded set of targets, for use inside Spark tasks.

A batch is a matrix with one column per point, so NumPy operations are vectorized over points.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Approximate number of distance matrix cells per slice of points, sized to fit in the CPU cache.
_CELLS_PER_SLICE = 1 << 16
# Conservative bound on the relative error of a squared distance computed by matrix product.
_DOT_PRODUCT_TOLERANCE = 1e-11


def to_column_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length vectors to a matrix of column vectors."""
    lengths = vectors.value_lengths()
    if lengths.null_count or len(lengths.unique()) > 1:
        raise ValueError(
            "points must be present and have one dimension; see sound_points"
        )
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T, float
    )


def iter_batch_slices(n_points: int, cells_per_point: int) -> Iterator[slice]:
    """Split a batch into slices so that memory use does not grow with the number of targets."""
    slice_size = max(16, _CELLS_PER_SLICE // cells_per_point)
    return (
        slice(start, start + slice_size) for start in range(0, n_points, slice_size)
    )


class DistanceTargets:
    """Targets whose distance from point ``p`` is ``weights[i] * |p - centers[i]|^2 + offsets[i]``."""

    def __init__(
        self,
        centers: np.ndarray,
        weights: np.ndarray | None = None,
        offsets: np.ndarray | None = None,
    ) -> None:
        self.centers = centers
        self.weights = np.ones(len(centers)) if weights is None else weights
        self.offsets = np.zeros(len(centers)) if offsets is None else offsets
        # With the origin at the mean of the centres, each distance is the dot product of a row of
        # factors and (p, |p|^2, 1).
        self._origin = centers.sum(axis=0) / max(1, len(centers))
        shifted = centers - self._origin
        constants = self.weights * np.square(shifted).sum(axis=1) + self.offsets
        self._factors = np.c_[
            -2 * self.weights[:, None] * shifted, self.weights, constants
        ]

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the distance matrix, with one row per target and one column per point."""
        sq_distances = np.zeros((len(self.centers), points.shape[1]))
        diffs = np.empty_like(sq_distances)
        for point_coords, center_coords in zip(points, self.centers.T, strict=True):
            np.subtract(point_coords, center_coords[:, None], out=diffs)
            sq_distances += np.square(diffs, out=diffs)
        sq_distances *= self.weights[:, None]
        sq_distances += self.offsets[:, None]
        return sq_distances

    def distance_to(self, points: np.ndarray, target_indices: np.ndarray) -> np.ndarray:
        """Return the distance from each point to its target in ``target_indices``."""
        sq_distances = np.zeros(points.shape[1])
        for point_coords, center_coords in zip(points, self.centers.T, strict=True):
            diffs = point_coords - center_coords.take(target_indices)
            sq_distances += np.square(diffs, out=diffs)
        return self.weights.take(target_indices) * sq_distances + self.offsets.take(
            target_indices
        )

    def nearest(self, points: np.ndarray, skip: np.ndarray | None = None) -> np.ndarray:
        """Return the index of each point's nearest target, breaking ties by lowest index.

        ``skip`` holds a target index to exclude for each point, or -1 to exclude none.
        """
        skip = np.full(points.shape[1], -1) if skip is None else skip
        chunks = iter_batch_slices(points.shape[1], sum(self.centers.shape))
        return np.concatenate(
            [self._nearest(points[:, chunk], skip[chunk]) for chunk in chunks]
        )

    def own_and_nearest(
        self, points: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the distances to the assigned and nearest other targets, and the latter's index.

        A distance is NaN where there is no such target.
        """
        is_assigned = labels >= 0
        nearest_other = self.nearest(points, skip=labels)
        return (
            np.where(is_assigned, self.distance_to(points, labels), np.nan),
            np.where(
                len(self.centers) > is_assigned,
                self.distance_to(points, nearest_other),
                np.nan,
            ),
            nearest_other,
        )

    def silhouettes(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each point's silhouette score with the targets as clusters, or NaN if undefined."""
        a, b, _ = self.own_and_nearest(points, labels)
        return np.divide(b - a, np.maximum(a, b), out=np.zeros_like(a), where=a != b)

    def _nearest(self, points: np.ndarray, skip: np.ndarray) -> np.ndarray:
        """Find nearest targets with one matrix product, using exact distances for near-ties."""
        shifted = points - self._origin[:, None]
        sq_norms = np.einsum("ij,ij->j", shifted, shifted)
        terms = np.vstack([shifted, sq_norms, np.ones_like(sq_norms)])
        estimates = _mask_distances(self._factors @ terms, skip)

        error_bound = (
            _DOT_PRODUCT_TOLERANCE * self._factors[:, -2:].max(axis=0) @ terms[-2:]
        )
        candidates = estimates <= estimates.min(axis=0) + error_bound
        target_indices = candidates.argmax(axis=0)
        ambiguous = np.flatnonzero(candidates.sum(axis=0, dtype=np.int32) != 1)
        if ambiguous.size:
            exact = _mask_distances(
                self.distances(points[:, ambiguous]), skip[ambiguous]
            )
            target_indices[ambiguous] = exact.argmin(axis=0)
        return target_indices


def _mask_distances(distances: np.ndarray, skip: np.ndarray) -> np.ndarray:
    point_indices = np.flatnonzero(skip >= 0)
    distances[skip[point_indices], point_indices] = np.inf
    return distances
