"""Lloyd's algorithm (Lloyd, 1982) for several center sets at once.

Each iteration assigns every point to its nearest center (the first on a tie), then updates each
center to the mean of its points; centers of empty clusters are unchanged. One scan of the cached
points covers as many center sets as fit in a broadcast and returns only a few sums per center.

Spark ML's ``KMeans`` can neither start from given centers nor share scans between fits, and warm
starts, restarts and sweeps over k all need one or the other.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from asterism import frames
from asterism.arguments import require_at_least
from asterism.functions.geometry import DistanceTargets
from asterism.operators.blocks import Block, PointBlocks


@dataclass(frozen=True)
class Tally:
    """A set of centers with the count, cost and coordinate sums of the points assigned to each."""

    centers: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, centers: np.ndarray, totals: np.ndarray) -> "Tally":
        """Unpack the rows produced by :func:`compute_block_stats`."""
        return cls(centers, totals[:, 0].astype(np.int64), totals[:, 1], totals[:, 2:])

    @property
    def cost(self) -> float:
        """The sum of squared distances from all points to their assigned centers."""
        return float(self.costs.sum())

    @property
    def n_clusters(self) -> int:
        """The number of non-empty clusters."""
        return int(np.count_nonzero(self.sizes))

    @property
    def means(self) -> np.ndarray:
        """The next centers: each cluster's mean, or its current center if it is empty."""
        sizes = self.sizes[:, None]
        return np.where(sizes > 0, self.sums / sizes.clip(min=1), self.centers)

    @property
    def gains(self) -> np.ndarray:
        """Each cluster's cost reduction from updating its center to its mean."""
        return self.sizes * np.square(self.means - self.centers).sum(axis=1)

    @property
    def scatters(self) -> np.ndarray:
        """Each cluster's sum of squared distances to its own mean."""
        return (self.costs - self.gains).clip(min=0)


class IterationStats(NamedTuple):
    """Statistics for one iteration, measured before the centers are updated."""

    cost: float
    n_changed: int
    n_empty: int


def compute_block_stats(
    block: Block, centers: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return one row per center with the count, cost and coordinate sums of its points."""
    distances = DistanceTargets(centers).distance_to(block.points, labels)
    weights = block.copies.astype(float)
    values = (1.0, distances, *block.points)
    return np.column_stack(
        [np.bincount(labels, weights * value, len(centers)) for value in values]
    )


def group_center_sets(center_sets: Sequence[np.ndarray]) -> list[list[int]]:
    """Group center set indices to fit the broadcast limit. An oversized set gets its own group."""
    groups, remaining_bytes = [], 0
    for index, centers in enumerate(center_sets):
        if not groups or centers.nbytes > remaining_bytes:
            groups.append([])
            remaining_bytes = frames.MAX_BROADCAST_BYTES
        groups[-1].append(index)
        remaining_bytes -= centers.nbytes
    return groups


def compute_cluster_stats(
    blocks: PointBlocks,
    center_sets: Sequence[np.ndarray],
    rates: Sequence[np.ndarray] | None = None,
    seed: int = 0,
) -> list[Tally]:
    """Compute statistics for each center set, with one scan per :func:`group_center_sets` group.

    If ``rates`` is given (one probability per center), use only a Poisson sample of each cluster.
    """
    stats = []
    for group in group_center_sets(center_sets):
        group_sets = {index: center_sets[index] for index in group}
        stats += _compute_stats_in_one_scan(
            blocks, group_sets, rates and {i: rates[i] for i in group}, seed
        )
    return stats


def run_lloyd(
    blocks: PointBlocks,
    center_sets: Sequence[np.ndarray],
    max_iter: int,
    tolerance: float = 0.0,
) -> list[Tally]:
    """Update each center set up to ``max_iter`` times and return the final cluster statistics.

    A set stops early once an update would reduce its cost by at most the fraction ``tolerance``.
    At 0 it stops only at a fixed point, so the result matches running all ``max_iter`` iterations.
    """
    require_at_least(0, max_iter=max_iter)
    stats = compute_cluster_stats(blocks, center_sets)
    for _ in range(max_iter):
        active_sets = {
            index: current.means
            for index, current in enumerate(stats)
            if current.gains.sum() > tolerance * current.cost
        }
        if not active_sets:
            break
        for index, updated in zip(
            active_sets,
            compute_cluster_stats(blocks, list(active_sets.values())),
            strict=True,
        ):
            stats[index] = updated
    return stats


def trace_lloyd(
    blocks: PointBlocks, initial_centers: np.ndarray, max_iter: int
) -> Iterator[IterationStats]:
    """Yield per-iteration statistics until no point changes cluster or ``max_iter`` is reached."""
    require_at_least(1, max_iter=max_iter)
    (stats,) = compute_cluster_stats(blocks, [initial_centers])
    n_changed = int(stats.sizes.sum())
    for iteration in range(1, max_iter + 1):
        yield IterationStats(
            stats.cost, n_changed, len(initial_centers) - stats.n_clusters
        )
        if n_changed == 0 or iteration == max_iter:
            return
        stats, n_changed = _run_lloyd_step(blocks, stats)


def _compute_stats_in_one_scan(
    blocks: PointBlocks,
    center_sets: dict[int, np.ndarray],
    rates: dict[int, np.ndarray] | None,
    seed: int,
) -> list[Tally]:
    def aggregate_block(block: Block) -> np.ndarray:
        block_stats = []
        for index, centers in center_sets.items():
            if len(centers):
                labels = DistanceTargets(centers).nearest(block.points)
                sampled_block = block
                if rates is not None:
                    sample_counts = block.random(seed, index, 1).binomial(
                        block.copies, rates[index][labels]
                    )
                    sampled_block = block._replace(copies=sample_counts)
                block_stats.append(compute_block_stats(sampled_block, centers, labels))
        return np.vstack(block_stats)

    offsets = np.cumsum([0, *map(len, center_sets.values())])
    shape = (
        int(offsets[-1]),
        2 + max(centers.shape[1] for centers in center_sets.values()),
    )
    totals = blocks.total(aggregate_block, shape) if offsets[-1] else np.zeros(shape)
    return [
        Tally.of(centers, totals[start : start + len(centers), : 2 + centers.shape[1]])
        for centers, start in zip(center_sets.values(), offsets[:-1], strict=True)
    ]


def _run_lloyd_step(blocks: PointBlocks, prev_stats: Tally) -> tuple[Tally, int]:
    """Run one iteration and return the new statistics and the number of reassigned points.

    Previous labels are recomputed from the old centers to avoid storing a label per point.
    """
    old_centers = prev_stats.centers
    new_centers = prev_stats.means

    def aggregate_block(block: Block) -> np.ndarray:
        labels = DistanceTargets(new_centers).nearest(block.points)
        changed = block.copies * (
            labels != DistanceTargets(old_centers).nearest(block.points)
        )
        return np.c_[
            compute_block_stats(block, new_centers, labels),
            np.bincount(labels, changed, len(new_centers)),
        ]

    totals = blocks.total(aggregate_block, (len(new_centers), new_centers.shape[1] + 3))
    return Tally.of(new_centers, totals[:, :-1]), int(totals[:, -1].sum())
