"""Stability of the approximate silhouette across seeds and sample sizes.

The variants of an experiment share scans of the points instead of running sequentially.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.frames import collect_or_materialize, create_local_frame
from asterism.functions.draws import draw, sampling_threshold
from asterism.operators.moments import summarize_sample
from asterism.operators.sampling import (
    DEFAULT_SEED,
    cluster_sizes,
    sample_at_rates,
    sampling_rates,
    with_probability,
)
from asterism.operators.variants import variant_silhouettes

# Number of doublings of t evaluated per pair of scans.
DOUBLINGS_PER_SCAN = 5


def silhouette_seed_spread(
    clustering: DataFrame, t: int, seeds: Sequence[int], id_col: str = "point_id"
) -> DataFrame:
    """Compute ``n_sampled`` and ``silhouette`` for each ``seed``.

    Each row also has the mean and standard deviation of the silhouette across seeds.
    """
    require_at_least(1, seeds=len(seeds))
    variants = F.lit(sorted(set(seeds)))
    rates = collect_or_materialize(sampling_rates(clustering, t))
    samples = sample_at_rates(
        _explode_variants(clustering, variants), rates, F.col("variant"), id_col
    )
    per_variant = _estimate_per_variant(
        clustering, samples, _explode_variants(rates, variants)
    )
    seeds_df = create_local_frame(clustering.sparkSession, zip(set(seeds)), "seed int")
    estimates = seeds_df.join(per_variant, F.expr("seed = variant"), "left").selectExpr(
        "seed", "nvl(n_sampled, 0) AS n_sampled", "silhouette"
    )
    global_window = Window.partitionBy()
    return estimates.withColumns(
        {
            "mean_silhouette": F.avg("silhouette").over(global_window),
            "sd_silhouette": F.stddev_samp("silhouette").over(global_window),
        }
    )


def adaptive_silhouette(
    clustering: DataFrame,
    first_t: int,
    tolerance: float,
    seed: int = DEFAULT_SEED,
    id_col: str = "point_id",
) -> DataFrame:
    """Double ``t`` until the estimate changes by less than ``tolerance`` or all points are sampled.

    Returns one row per evaluated ``t``, with ``n_sampled``, ``silhouette`` and ``is_last``. The
    result is empty if there are fewer than two clusters.
    """
    require_at_least(1, first_t=first_t)
    sizes = collect_or_materialize(cluster_sizes(clustering))
    n_clusters, max_size = sizes.agg(F.count("*"), F.max("cluster_size")).first()
    schedule = [first_t] if n_clusters > 1 else []
    while schedule and schedule[-1] < max_size:
        schedule.append(2 * schedule[-1])

    rows, previous = [], None
    for t, n_sampled, silhouette in _iter_estimates(
        clustering, sizes, schedule, seed, id_col
    ):
        is_last = t >= max_size or (
            previous is not None and abs(silhouette - previous) < tolerance
        )
        rows.append((t, n_sampled, silhouette, is_last))
        if is_last:
            break
        previous = silhouette
    schema = "t bigint, n_sampled bigint, silhouette double, is_last boolean"
    return create_local_frame(clustering.sparkSession, rows, schema)


def _iter_estimates(
    clustering: DataFrame, sizes: DataFrame, schedule: list[int], seed: int, id_col: str
) -> Iterator[Row]:
    """Lazily yield an estimate per ``t``, filtering smaller samples from each batch's largest."""
    for start in range(0, len(schedule), DOUBLINGS_PER_SCAN):
        t_values = schedule[start : start + DOUBLINGS_PER_SCAN]
        variants, t = F.lit(t_values), F.col("variant")
        largest = sample_at_rates(
            clustering, with_probability(sizes, t_values[-1]), seed, id_col
        )
        samples = with_probability(_explode_variants(largest, variants), t)
        samples = samples.filter(
            draw(id_col, seed) < sampling_threshold(F.col("probability"))
        )
        rates = with_probability(_explode_variants(sizes, variants), t)
        yield from sorted(_estimate_per_variant(clustering, samples, rates).collect())


def _explode_variants(df: DataFrame, variants: Column) -> DataFrame:
    return df.withColumn("variant", F.explode(variants))


def _estimate_per_variant(
    clustering: DataFrame, samples: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute ``n_sampled`` and the mean ``silhouette`` of all points for each ``variant``."""
    summaries = collect_or_materialize(summarize_sample(samples, rates, ["variant"]))
    sizes = summaries.groupBy("variant").agg(F.sum("n_sampled").alias("n_sampled"))
    means = variant_silhouettes(clustering, summaries).drop("n_points")
    return sizes.join(means, "variant")
