"""Brute-force reference implementations for small inputs."""

import hashlib

import numpy as np
from pyspark.sql import DataFrame


def columns(df: DataFrame, *names: str) -> list[np.ndarray]:
    """Collect the named columns of a small DataFrame as NumPy arrays."""
    rows = df.select(*names).collect()
    return [np.array([row[name] for row in rows]) for name in names]


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, with one row per point and one column per target."""
    return np.square(points[:, None] - np.asarray(targets)[None]).sum(axis=2)


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return squared_distances(points, centers).argmin(axis=1)


def cost(points: np.ndarray, centers: np.ndarray) -> float:
    return squared_distances(points, centers).min(axis=1).sum()


def lloyd_step(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    labels = nearest(points, centers)
    new_centers = np.array(centers)
    for label in set(labels):
        new_centers[label] = points[labels == label].mean(axis=0)
    return new_centers


def next_cost_reduction(points: np.ndarray, centers: np.ndarray) -> float:
    """Return the relative cost reduction from one more Lloyd iteration."""
    return 1 - cost(points, lloyd_step(points, centers)) / cost(points, centers)


def is_sampled(
    ids: np.ndarray, labels: np.ndarray, t: int, seed: int = 42
) -> np.ndarray:
    digests = (
        hashlib.md5(f"{seed}:{point_id}".encode()).hexdigest() for point_id in ids
    )
    draws = np.array([int(digest[:8], 16) / 2**32 for digest in digests])
    return draws < t / (labels[:, None] == labels).sum(axis=1)


def silhouettes(
    points: np.ndarray,
    labels: np.ndarray,
    sample: tuple | None = None,
    t: int | None = None,
) -> np.ndarray:
    """Score points against a ``(points, labels)`` sample, using expected sizes if ``t`` is set."""
    sampled_points, sampled_labels = sample or (points, labels)
    clusters, sizes = np.unique(labels, return_counts=True)
    membership = sampled_labels[:, None] == clusters
    divisors = np.minimum(sizes, t) if t else membership.sum(axis=0)
    means = squared_distances(points, sampled_points) @ membership / divisors
    is_own_cluster = labels[:, None] == clusters
    a = means[is_own_cluster]
    b = np.where(is_own_cluster, np.inf, means).min(axis=1)
    return np.divide(b - a, np.maximum(a, b), out=np.zeros_like(a), where=a != b)


def estimate(
    ids: np.ndarray, points: np.ndarray, labels: np.ndarray, t: int
) -> tuple[int, float]:
    """Return the size of the reproducible sample and the mean silhouette estimated from it."""
    mask = is_sampled(ids, labels, t)
    return (
        int(mask.sum()),
        silhouettes(points, labels, (points[mask], labels[mask]), t).mean(),
    )
