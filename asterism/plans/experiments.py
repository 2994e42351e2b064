"""Benchmarks for silhouette accuracy and scalability.

Each configuration runs in isolation because its runtime is part of the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.frames import collect_or_materialize, create_local_frame
from asterism.operators.blocks import PointBlocks
from asterism.operators.kmeans import DEFAULT_MAX_ITER, fit_models
from asterism.operators.moments import summarize_sample, summarize_all_points
from asterism.operators.sampling import (
    DEFAULT_SEED,
    budget_per_cluster,
    sample_at_rates,
    with_probability,
)
from asterism.operators.selection import model_silhouettes, sweep_range
from asterism.operators.silhouette import mean_silhouette, point_silhouettes
from asterism.plans.sweeps import read_point_files
from asterism.sources.results import write_result
from asterism.sources.stored import StoredTable
from asterism.timing import Stopwatch

_ACCURACY_SCHEMA = (
    "k int, t int, n_points bigint, n_sampled bigint, approx_silhouette double,"
    " full_silhouette double, approx_ms bigint"
)
_SCALABILITY_SCHEMA = (
    "application_id string, executors int, parallelism int, num_partitions int, n_points bigint,"
    " n_rejected bigint, read_ms bigint, k int, clustering_ms bigint, budget int,"
    " silhouette double, silhouette_ms bigint"
)


def run_accuracy_experiment(
    spark: SparkSession,
    clusterings: Mapping[int, DataFrame],
    sample_sizes: Sequence[int],
    output: str,
    seed: int = DEFAULT_SEED,
    id_col: str | None = "point_id",
) -> DataFrame:
    """Write the approximate and exact silhouette for each clustering ``k`` and sample size ``t``.

    ``approx_ms`` covers drawing the sample and scoring all points against it.
    """
    rows = []
    for k, clustering in clusterings.items():
        full_summary = collect_or_materialize(summarize_all_points(clustering))
        n_points, exact = mean_silhouette(
            point_silhouettes(clustering, full_summary)
        ).first()
        for t in sample_sizes:
            with Stopwatch() as timer:
                rates = with_probability(
                    full_summary.select("cluster_id", "cluster_size"), t
                )
                sample = sample_at_rates(clustering, rates, seed, id_col)
                summary = collect_or_materialize(summarize_sample(sample, rates))
                _, estimate = mean_silhouette(
                    point_silhouettes(clustering, summary)
                ).first()
            n_sampled = summary.agg(F.sum("n_sampled")).first()[0] or 0
            rows.append(
                (k, t, n_points, n_sampled, estimate, exact, timer.milliseconds)
            )
    return write_result(
        create_local_frame(spark, rows, _ACCURACY_SCHEMA), output, "csv"
    )


def run_scalability_experiment(
    spark: SparkSession,
    path: str,
    output: str,
    k_start: int,
    n_values: int,
    partition_counts: Sequence[int],
    budgets: Sequence[int],
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Benchmark the sweep over point files for each partition count, k and sample budget.

    Results include the application's executor count and default parallelism, and are appended
    to ``<output>/times``. To compare executor counts, submit the job once for each count.
    Returns the results of all runs so far.
    """
    k_values = sweep_range(k_start, n_values, max_iter, min(budgets), seed)
    require_at_least(1, partitions=min(partition_counts))

    rows = []
    for num_partitions in partition_counts:
        with read_point_files(spark, path, output, num_partitions) as (
            load,
            blocks,
            read_ms,
        ):
            run_info = (
                *_resources(spark),
                num_partitions,
                load.n_loaded,
                load.n_rejected,
                read_ms,
            )
            for k in k_values:
                timings = _time_fit(blocks, k, budgets, max_iter, seed)
                rows += [(*run_info, k, *row) for row in timings]
    table = StoredTable(spark, f"{output}/times", _SCALABILITY_SCHEMA)
    table.append(create_local_frame(spark, rows, _SCALABILITY_SCHEMA))
    return table.read()


def _resources(spark: SparkSession) -> tuple[str, int, int]:
    """Return the application ID, executor count (1 in local mode) and default parallelism."""
    sc = spark.sparkContext
    n_processes = len(sc._jsc.sc().statusTracker().getExecutorInfos())
    return sc.applicationId, max(1, n_processes - 1), sc.defaultParallelism


def _time_fit(
    blocks: PointBlocks, k: int, budgets: Sequence[int], max_iter: int, seed: int
) -> list[tuple]:
    with Stopwatch() as fit_timer:
        fits = fit_models(blocks, [k], max_iter, seed)
    rows = []
    for budget in budgets:
        with Stopwatch() as score_timer:
            (score,) = model_silhouettes(
                blocks, fits, [budget_per_cluster(budget, k)], seed=seed
            )
        rows.append((fit_timer.milliseconds, budget, score, score_timer.milliseconds))
    return rows
