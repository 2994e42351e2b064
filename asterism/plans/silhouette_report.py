"""Report two silhouette estimates of clustering quality from a single sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.frames import collect_or_materialize, create_local_frame
from asterism.operators.moments import summarize_sample
from asterism.operators.sampling import DEFAULT_SEED, sample_at_rates, sampling_rates
from asterism.operators.silhouette import mean_silhouette, point_silhouettes
from asterism.plans.loading import load_clustered_files
from asterism.sources.results import write_result
from asterism.timing import Stopwatch

_SCHEMA = (
    "n_points bigint, n_sampled bigint, approx_silhouette double, approx_ms bigint,"
    " sample_silhouette double, sample_ms bigint"
)


def silhouette_report(
    clustering: DataFrame,
    t: int,
    sample_folder: str,
    seed: int = DEFAULT_SEED,
    id_col: str | None = "point_id",
) -> DataFrame:
    """Write a sample of about ``t`` points per cluster and compute two silhouette estimates.

    ``approx_silhouette`` scores all points against the sample, dividing by expected sample sizes.
    ``sample_silhouette`` is the exact silhouette of the sample alone. Both need the sample's
    moments, so both timings include computing them; neither includes sampling.
    """
    rates = collect_or_materialize(sampling_rates(clustering, t))
    sampled_points = sample_at_rates(clustering, rates, seed, id_col).select(
        *clustering.columns
    )
    sample = write_result(sampled_points.hint("rebalance"), sample_folder)
    with Stopwatch() as summary_timer:
        summary = collect_or_materialize(summarize_sample(sample, rates))

    def score_points(
        points: DataFrame, denominator: str
    ) -> tuple[int, float | None, int]:
        with Stopwatch() as score_timer:
            scores = point_silhouettes(points, summary, denominator)
            n_points, mean = mean_silhouette(scores).first()
        return n_points, mean, summary_timer.milliseconds + score_timer.milliseconds

    n_points, *approx_metrics = score_points(clustering, "expected")
    n_sampled, *sample_metrics = score_points(sample, "realized")
    row = (n_points, n_sampled, *approx_metrics, *sample_metrics)
    return create_local_frame(clustering.sparkSession, [row], _SCHEMA)


def run_silhouette_report(
    spark: SparkSession,
    path: str,
    output: str,
    k: int,
    t: int,
    seed: int = DEFAULT_SEED,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run the silhouette report on ``x1,...,xd,cluster`` text files with cluster IDs in 0..k-1.

    Writes under ``output``: ``input`` (parsed points and quarantined lines), ``sample``, and
    ``report`` as JSON.
    """
    require_at_least(1, k=k, t=t)
    load = load_clustered_files(spark, path, f"{output}/input", k, num_partitions)
    report = silhouette_report(load.table, t, f"{output}/sample", seed, id_col=None)
    n_rejected = F.lit(load.n_rejected).cast("bigint").alias("n_rejected")
    n_points, *other_cols = report.columns
    return write_result(
        report.select(n_points, n_rejected, *other_cols), f"{output}/report", "json"
    )
