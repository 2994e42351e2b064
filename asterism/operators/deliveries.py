"""Operators for deliveries: batches of rows that arrived together and share a ``batch_no``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asterism.frames import collect_at_most
from asterism.functions.validity import is_valid_review

# Enough for more than ten years of hourly deliveries.
MAX_DELIVERIES = 100_000
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def list_delivery_numbers(df: DataFrame) -> list[int]:
    """Return the distinct ``batch_no`` values in arrival order."""
    batch_numbers = collect_at_most(
        df.select("batch_no").distinct(), MAX_DELIVERIES, "deliveries"
    )
    return sorted(batch_numbers["batch_no"].to_pylist())


def get_latest_delivery(df: DataFrame) -> int | None:
    """Return the highest ``batch_no``, or ``None`` if there is none.

    Filtering on this value as a literal lets later scans prune the other deliveries.
    """
    return df.agg(F.max("batch_no")).first()[0]


def review_delivery_counts(reviews: DataFrame) -> DataFrame:
    """Count total and valid rows per delivery, and estimate cumulative distinct users and products.

    One scan builds two small HyperLogLog sketches per delivery, and only the sketches are merged.
    """
    is_valid = is_valid_review()
    id_cols = {"users_so_far": "user_id", "products_so_far": "product_id"}
    # Ids are hashed first because a sketch would ignore the empty string.
    sketches = reviews.groupBy("batch_no").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_valid).alias("n_usable"),
        *(
            F.hll_sketch_agg(F.when(is_valid, F.xxhash64(id_col)), _SKETCH_BITS).alias(
                name
            )
            for name, id_col in id_cols.items()
        ),
    )
    running_window = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.withColumns(
        {
            name: F.hll_sketch_estimate(F.hll_union_agg(name).over(running_window))
            for name in id_cols
        }
    )
