"""Centre initialization with parallel k-means++ (Bahmani et al., "Scalable K-Means++", 2012).

A few scans sample a candidate pool whose size is a small multiple of k, favouring points far from
the existing candidates. Each candidate is weighted by the number of points nearest to it, and
k-means++ selects centres from the pool. Running several initializations on the pool has negligible
cost compared with a scan, and avoids most poor local optima.
"""

import math
from collections.abc import Callable, Sequence
from itertools import count

import numpy as np

from asterism.arguments import require_at_least
from asterism.functions.geometry import DistanceTargets
from asterism.operators.blocks import Block, PointBlocks
from asterism.operators.lloyd import Tally, compute_cluster_stats, compute_block_stats

# Each step samples about OVERSAMPLING * k candidates, with a minimum target of MIN_DRAWS.
OVERSAMPLING = 2
MIN_DRAWS = 32
# Initialization repeats until this many centres have been tried, up to MAX_ATTEMPTS times.
CENTER_TRIAL_BUDGET = 100
MAX_ATTEMPTS = 8
# Number of Lloyd iterations to run on the candidate pool per initialization.
POOL_ITERATIONS = 4


def seed_centers(
    blocks: PointBlocks, ks: Sequence[int], seed: int, steps: int = 2
) -> list[np.ndarray]:
    """Select initial centres for each k from a shared candidate pool.

    Returns fewer than k centres only if there are fewer than k distinct points.
    """
    require_at_least(1, k=min(ks), steps=steps)
    require_at_least(0, seed=seed)
    if not blocks.n_points:
        return [np.empty((0, 0)) for _ in ks]
    (pool,) = _sample_candidate_pools(blocks, max(ks), 1, seed, steps)
    return [
        _select_best_centers(pool, k, np.random.default_rng([seed, i]))
        for i, k in enumerate(ks)
    ]


def seed_restart_centers(
    blocks: PointBlocks, k: int, n_starts: int, seed: int, steps: int = 2
) -> list[np.ndarray]:
    """Initialize each restart with one k-means++ run on its own pool. Only scans are shared."""
    require_at_least(1, k=k, n_starts=n_starts, steps=steps)
    require_at_least(0, seed=seed)
    if not blocks.n_points:
        return [np.empty((0, 0))] * n_starts
    return [
        _weighted_kmeans_plus_plus(
            pool.centers, pool.sizes, k, np.random.default_rng([seed, i])
        )
        for i, pool in enumerate(
            _sample_candidate_pools(blocks, k, n_starts, seed, steps)
        )
    ]


def _sample_candidate_pools(
    blocks: PointBlocks, k: int, n_pools: int, seed: int, steps: int
) -> list[Tally]:
    """Sample each pool for at least ``steps`` steps, continuing until it has k candidates.

    A pool stops early once it contains every distinct point.
    """
    n_draws = max(MIN_DRAWS, OVERSAMPLING * k)
    pools: list[Tally | None] = [None] * n_pools
    active: dict[int, list[np.ndarray]] = {i: [] for i in range(n_pools)}
    for step in count(1):
        probability_fns = [
            _make_probability_fn(pools[i], n_draws, blocks.n_points) for i in active
        ]
        for i, points in zip(
            active, blocks.draw(probability_fns, seed, step), strict=True
        ):
            active[i] += points
        candidates = {
            i: np.unique(points, axis=0) for i, points in active.items() if points
        }
        for i, pool in zip(
            candidates,
            compute_cluster_stats(blocks, list(candidates.values())),
            strict=True,
        ):
            if not math.isfinite(pool.cost):
                raise OverflowError(
                    "squared distances exceed the range of a double; rescale first"
                )
            pools[i] = pool
            if pool.cost == 0 or (step >= steps and pool.n_clusters >= k):
                del active[i]
        if not active:
            return pools


def _make_probability_fn(
    pool: Tally | None, n_draws: int, n_points: int
) -> Callable[[Block], np.ndarray]:
    """Build a sampling probability function that selects about ``n_draws`` points.

    Probabilities are uniform at first, then proportional to the squared distance to the pool.
    """
    if pool is None:
        return lambda block: block.copies * (n_draws / n_points)

    targets = DistanceTargets(pool.centers)
    rate = n_draws / pool.cost

    def compute_probabilities(block: Block) -> np.ndarray:
        distances = targets.distance_to(block.points, targets.nearest(block.points))
        return block.copies * distances * rate

    return compute_probabilities


def _select_best_centers(pool: Tally, k: int, rng: np.random.Generator) -> np.ndarray:
    """Return the lowest-cost centres from several k-means runs on the weighted pool alone."""
    pool_block = Block(0, pool.means.T, pool.sizes)

    def fit_on_pool() -> Tally:
        centers = _weighted_kmeans_plus_plus(pool.means, pool.sizes, k, rng)
        for _ in range(POOL_ITERATIONS):
            labels = DistanceTargets(centers).nearest(pool_block.points)
            fit = Tally.of(centers, compute_block_stats(pool_block, centers, labels))
            centers = fit.means
        return fit

    fits = (
        fit_on_pool()
        for _ in range(min(math.ceil(CENTER_TRIAL_BUDGET / k), MAX_ATTEMPTS))
    )
    return min(fits, key=lambda fit: fit.cost).means


def _weighted_kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy weighted k-means++, keeping the lowest-cost of a few trials for each centre."""
    chosen = [rng.choice(len(candidates), p=weights / weights.sum())]
    costs = weights * DistanceTargets(candidates[chosen]).distances(candidates.T)[0]
    while len(chosen) < k and costs.sum() > 0:
        trials = rng.choice(
            len(candidates), 2 + int(math.log(k)), p=costs / costs.sum()
        )
        trial_costs = np.minimum(
            costs, weights * DistanceTargets(candidates[trials]).distances(candidates.T)
        )
        best_trial = trial_costs.sum(axis=1).argmin()
        chosen.append(trials[best_trial])
        costs = trial_costs[best_trial]
    return candidates[chosen]
