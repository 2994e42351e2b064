"""Compute the top-rated products from review text files."""

from pyspark.sql import DataFrame, SparkSession

from asterism.arguments import require_at_least
from asterism.frames import create_local_frame
from asterism.operators.products import select_top_products, product_scores
from asterism.operators.ratings import normalize_ratings
from asterism.plans.loading import load_review_files
from asterism.sources.results import write_result


def run_top_products(
    spark: SparkSession,
    path: str,
    output: str,
    n: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rank products by maximum normalized rating and return the top ``n``.

    Writes under ``output``: ``input`` (parsed reviews and quarantined lines), ``summary`` (line
    counts), ``normalized_ratings``, ``product_scores``, and ``top_products`` as CSV.
    """
    require_at_least(1, n=n)
    load = load_review_files(spark, path, f"{output}/input", num_partitions)
    counts = (load.n_loaded + load.n_rejected, load.n_loaded, load.n_rejected)
    summary = create_local_frame(
        spark, [counts], "n_lines bigint, n_reviews bigint, n_rejected bigint"
    )
    write_result(summary, f"{output}/summary", "json")

    normalized = write_result(
        normalize_ratings(load.table), f"{output}/normalized_ratings"
    )
    scores = write_result(product_scores(normalized), f"{output}/product_scores")
    return write_result(select_top_products(scores, n), f"{output}/top_products", "csv")
