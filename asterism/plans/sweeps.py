"""Jobs that fit k-means over a range of k and evaluate each model by silhouette score."""

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.frames import create_local_frame
from asterism.operators.blocks import PointBlocks, cached_blocks
from asterism.operators.kmeans import (
    assign_clusters,
    collect_center_sets,
    fit_models,
    create_model_frame,
)
from asterism.operators.lloyd import run_lloyd
from asterism.operators.sampling import DEFAULT_SEED, budget_per_cluster
from asterism.operators.selection import (
    MODELS_SCHEMA,
    SWEEP_SCHEMA,
    best_index,
    model_silhouettes,
    build_models_df,
    sweep_blocks,
    sweep_range,
)
from asterism.plans.loading import LoadResult, loading_point_files
from asterism.sources.results import write_result
from asterism.sources.stored import StoredTable
from asterism.sources.text import format_clustered_lines
from asterism.timing import Stopwatch

logger = logging.getLogger(__name__)


def run_kmeans_sweep(
    spark: SparkSession,
    path: str,
    output: str,
    k_start: int,
    n_values: int,
    max_iter: int,
    budget: int,
    num_partitions: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit, score and time k-means on point files for ``n_values`` values of k from ``k_start``.

    Each silhouette is estimated from about ``budget`` sampled points. Writes under ``output``:
    ``input``, ``summary`` (line counts and read time), and ``sweep`` as JSON.
    """
    k_values = sweep_range(k_start, n_values, max_iter, budget, seed)
    with read_point_files(spark, path, output, num_partitions) as (_, blocks, _):
        rows = sweep_blocks(blocks, k_values, max_iter, budget, seed)
    return write_result(
        create_local_frame(spark, rows, SWEEP_SCHEMA), f"{output}/sweep", "json"
    )


def run_choose_k(
    spark: SparkSession,
    path: str,
    output: str,
    k_start: int,
    n_values: int,
    max_iter: int,
    budget: int,
    num_partitions: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select the k with the highest estimated silhouette and return one row per model center.

    Scans are shared across all values of k. Estimates divide by realized sample sizes so that
    random variation in sample size does not affect the comparison. Writes under ``output``:
    ``input``, ``summary``, ``models`` (every k) and ``clustering`` (the best model's assignments,
    as text input for the silhouette report).
    """
    k_values = sweep_range(k_start, n_values, max_iter, budget, seed)
    with read_point_files(spark, path, output, num_partitions) as (load, blocks, _):
        fits = fit_models(blocks, k_values, max_iter, seed)
        sample_sizes = [budget_per_cluster(budget, k) for k in k_values]
        silhouettes = model_silhouettes(blocks, fits, sample_sizes, "realized", seed)

    write_result(
        build_models_df(spark, k_values, fits, silhouettes), f"{output}/models"
    )
    best_idx = best_index(silhouettes)
    best_model = create_model_frame(spark, fits[best_idx])
    lines = format_clustered_lines(assign_clusters(load.table, best_model))
    write_result(lines, f"{output}/clustering", "text")
    return best_model.drop("cost").withColumns(
        {
            "best_k": F.lit(k_values[best_idx]),
            "silhouettes": F.lit(silhouettes).cast("array<double>"),
            "n_points": F.lit(blocks.n_points).cast("bigint"),
        }
    )


def run_resumable_sweep(
    points: DataFrame,
    starts: DataFrame,
    output: str,
    iterations: int,
    should_stop: Callable[[int], bool] = lambda k: False,
) -> DataFrame:
    """Run Lloyd iterations from the initial centers in ``starts`` and compute exact silhouettes.

    Each k is checkpointed to ``output`` with its centers as it finishes. A later call resumes at
    the first k that is not fully committed. ``should_stop`` is called after each k so a run can
    exit gracefully before a timeout. Returns all results stored so far.
    """
    spark = points.sparkSession
    results = StoredTable(spark, output, MODELS_SCHEMA)
    completed = results.labels()
    pending = {
        k: centers
        for k, centers in collect_center_sets(starts).items()
        if k not in completed
    }
    if not pending:
        return results.read()

    with cached_blocks(points) as blocks:
        for k, centers in pending.items():
            fits = run_lloyd(blocks, [centers.coordinates], iterations)
            results.append(
                build_models_df(spark, [k], fits, model_silhouettes(blocks, fits)),
                label=k,
            )
            logger.info("stored k=%d in %s", k, output)
            if should_stop(k):
                break
    return results.read()


@contextmanager
def read_point_files(
    spark: SparkSession, path: str, output: str, num_partitions: int | None
) -> Iterator[tuple[LoadResult, PointBlocks, int]]:
    """Load points, write a summary, and yield the load result, cached blocks and elapsed ms."""
    load_context = loading_point_files(spark, path, f"{output}/input", num_partitions)
    with ExitStack() as stack:
        with Stopwatch() as read_timer, load_context as (load, points):
            blocks_context = cached_blocks(points, keep_partitions=bool(num_partitions))
            blocks = stack.enter_context(blocks_context)
        row = (load.n_loaded, load.n_rejected, read_timer.milliseconds)
        summary = create_local_frame(
            spark, [row], "n_points bigint, n_rejected bigint, read_ms bigint"
        )
        write_result(summary, f"{output}/summary", "json")
        logger.info("read %d points and rejected %d lines in %d ms", *row)
        yield load, blocks, read_timer.milliseconds
