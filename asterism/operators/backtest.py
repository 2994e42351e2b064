"""Backtest product scores against the ratings in later deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asterism.frames import broadcast_if_local, collect_or_materialize, materialize
from asterism.functions.scores import to_fixed_point
from asterism.operators.deliveries import list_delivery_numbers
from asterism.operators.ratings import rating_totals
from asterism.operators.skew import SALT, find_skewed_keys, lookup_join, salt_rows

_SCORE_COLUMNS = ("max_score", "mean_score")


def backtest_product_scores(reviews: DataFrame) -> DataFrame:
    """Evaluate how well scores from all earlier deliveries predict each delivery's ratings.

    Scores and ratings are both normalized by each user's historical mean. A review is tested only
    if its user and product appear in earlier deliveries. Returns ``n_reviews``, ``n_tested``, and
    the Pearson correlations of the normalized rating with the product's maximum and mean normalized
    ratings. A correlation is null if either variable is constant to nine decimal places.

    Each delivery changes the user means, so scores are recomputed per delivery. Reviews are still
    shuffled only once by user and once by product, and are exploded per delivery afterwards.
    """
    counts = materialize(
        reviews.groupBy("batch_no").agg(F.count("*").alias("n_reviews"))
    )
    deliveries = list_delivery_numbers(counts)
    position = F.array_position(
        F.lit(deliveries).cast("array<int>"), F.col("batch_no")
    ).cast("int")
    ratings = reviews.select(
        "user_id", "product_id", "rating", position.alias("position")
    )

    means = _user_means(ratings, len(deliveries))
    with_means = lookup_join(
        ratings, means, ["user_id"], "n_by_user", ["product_id"]
    ).selectExpr(
        "product_id",
        "rating",
        "position",
        f"slice(means, position - first_position + 1, {len(deliveries)}) AS means",
    )
    skewed_keys = find_skewed_keys(
        ratings.groupBy("product_id").count(), ["product_id"], "count"
    )
    correlations = _correlations_by_delivery(
        _score_products(with_means.dropna(subset="product_id"), skewed_keys)
    )
    joined = counts.withColumn("position", position).join(
        correlations, "position", "left"
    )
    return joined.drop("position").fillna(0, ["n_tested"])


def _user_means(ratings: DataFrame, n_deliveries: int) -> DataFrame:
    """Compute each user's cumulative mean rating before each delivery.

    The ``means`` array starts at ``first_position``, where it is null as there is no history yet.
    """
    user_window = Window.partitionBy("user_id").orderBy("position")
    mean = F.sum("rating_sum").over(user_window) / F.sum("rating_count").over(
        user_window
    )
    n_repeats = F.lead("position", 1, n_deliveries).over(user_window) - F.col(
        "position"
    )
    runs = F.sort_array(F.collect_list(F.struct("position", "means")))
    return (
        ratings.groupBy("user_id", "position")
        .agg(*rating_totals())
        .withColumn("means", F.array_repeat(mean, n_repeats))
        .groupBy("user_id")
        .agg(
            F.min("position").alias("first_position"),
            F.concat(F.expr("array(double(NULL))"), F.flatten(runs["means"])).alias(
                "means"
            ),
            F.sum("rating_count").alias("n_by_user"),
        )
    )


def _score_products(ratings: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Compute scores and the moments of the ``n`` tested ratings per product, delivery and salt."""
    # Spark would prune a constant salt from the groupBy but not the repartition, adding a shuffle.
    keys = ["product_id"] if skewed_keys.isEmpty() else ["product_id", SALT]
    normalized = (
        salt_rows(ratings, skewed_keys, ["product_id"], ["position", "means"])
        .repartition(*keys)
        .selectExpr(*keys, "rating", "position", "posexplode(means) AS (age, mean)")
        .selectExpr(
            *keys,
            "position + age AS position",
            "if(age = 0, rating - mean, NULL) AS tested",
            "if(age > 0, rating - mean, NULL) AS past",
        )
    )
    partials = materialize(
        normalized.groupBy(*keys, "position")
        .agg(
            F.expr("count(past) AS n_past"),
            F.expr("max(past) AS max_score"),
            F.expr("sum(past) AS past_sum"),
            F.expr("count(tested) AS n"),
            F.expr("avg(tested) AS rating"),
            F.expr("var_pop(tested) AS variance"),
            F.expr("min(tested) AS lowest"),
            F.expr("max(tested) AS highest"),
        )
        .join(broadcast_if_local(skewed_keys), "product_id", "left")
        .withColumn("heavy_id", F.expr("if(n_salts IS NULL, NULL, product_id)"))
        .filter("heavy_id IS NOT NULL OR n > 0 AND n_past > 0")
        .drop(*keys, "n_salts")
    )
    # Only skewed products need their historical aggregates merged across salts.
    product_window = Window.partitionBy("heavy_id", "position")
    agg_funcs = {"n_past": F.sum, "max_score": F.max, "past_sum": F.sum}
    merged = partials.filter("heavy_id IS NOT NULL").withColumns(
        {
            name: agg_func(name).over(product_window)
            for name, agg_func in agg_funcs.items()
        }
    )
    return (
        partials.filter("heavy_id IS NULL")
        .unionByName(merged.filter("n > 0 AND n_past > 0"))
        .withColumn("mean_score", F.expr("past_sum / n_past"))
    )


def _correlations_by_delivery(scored: DataFrame) -> DataFrame:
    """Compute correlations per delivery, centering first to avoid catastrophic cancellation."""
    value_cols = ("rating", *_SCORE_COLUMNS)
    mean_exprs = (
        F.expr(f"sum(n * {name}) / sum(n) AS avg_{name}") for name in value_cols
    )
    means = collect_or_materialize(scored.groupBy("position").agg(*mean_exprs))
    return (
        scored.join(broadcast_if_local(means), "position")
        .withColumns(
            {f"{name}_gap": F.col(name) - F.col(f"avg_{name}") for name in value_cols}
        )
        .groupBy("position")
        .agg(F.sum("n").alias("n_tested"), *map(_correlation, _SCORE_COLUMNS))
    )


def _correlation(score: str) -> Column:
    n = F.col("n")
    x = F.col("rating_gap")
    y = F.col(f"{score}_gap")
    x_varies = to_fixed_point(F.min("lowest")) < to_fixed_point(F.max("highest"))
    y_varies = to_fixed_point(F.min(score)) < to_fixed_point(F.max(score))
    denominator = F.sqrt(F.sum(n * (x * x + F.col("variance"))) * F.sum(n * y * y))
    return F.when(x_varies & y_varies, F.sum(n * x * y) / denominator).alias(
        f"{score}_corr"
    )
