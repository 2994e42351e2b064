"""Ranks, top-N queries and running totals that never send an unbounded group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.frames import materialize
from asterism.operators.skew import lookup_join

# Running totals use blocks of 2^BLOCK_BITS positions to bound the size of each window partition.
BLOCK_BITS = 17
MAX_WINDOW_ROWS = 1 << BLOCK_BITS


def top_rows(rows: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``. Each task emits at most ``n`` rows."""
    require_at_least(1, n=n)
    position = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(position.alias("position"), "*")


def top_rows_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``position``.

    Each partition is limited to ``n`` rows per group before the final shuffle. Spark does this
    automatically up to ``windowGroupLimitThreshold``; for a larger ``n`` it is done explicitly.
    """
    require_at_least(1, n=n)

    def limit_per_group(df: DataFrame, *group_cols: str) -> DataFrame:
        position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        return df.withColumn("position", position).filter(F.col("position") <= n)

    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = rows.withColumn("_share", F.spark_partition_id())
        rows = limit_per_group(with_partition_id, *keys, "_share").drop(
            "_share", "position"
        )
    return limit_per_group(rows, *keys)


def top_ranks(rows: DataFrame, value: Column, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows by descending ``value``, including ties, with their rank.

    Ranks are computed from only the ``n`` highest values and broadcast, so the input is not
    shuffled regardless of how many rows tie at the cutoff.
    """
    with_value = rows.withColumn("_value", value)
    top_values = top_rows(with_value.select("_value"), [F.desc("_value")], n)
    ranks = top_values.groupBy("_value").agg(F.min("position").alias(rank_col))
    return with_value.join(F.broadcast(ranks), "_value").drop("_value")


def running_totals(
    totals: DataFrame, keys: Sequence[str], position_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<name>``, the inclusive cumulative sum per key, for each of ``sum_cols``.

    ``totals`` must be materialized, with one row per key and integer position, none of them null.
    If a group is too large for one window, positions are split into blocks summed in parallel.
    Each block is then offset by the total of the preceding blocks, which is computed recursively.
    """

    def add_running_sums(df: DataFrame, *group_cols: str) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(position_col)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumns(
            {f"running_{name}": F.sum(name).over(window) for name in sum_cols}
        )

    if totals.groupBy(*keys).count().filter(f"count > {MAX_WINDOW_ROWS}").isEmpty():
        return add_running_sums(totals, *keys)

    block_col = f"{position_col}_block"
    with_block = totals.withColumn(block_col, F.shiftright(position_col, BLOCK_BITS))
    block_totals = with_block.groupBy(*keys, block_col).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    block_offsets = running_totals(
        materialize(block_totals), keys, block_col, sum_cols
    ).selectExpr(
        *keys,
        block_col,
        *(f"running_{name} - {name} AS earlier_{name}" for name in sum_cols),
    )
    return (
        add_running_sums(with_block, *keys, block_col)
        .join(block_offsets, [*keys, block_col])
        .selectExpr(
            *totals.columns,
            *(
                f"earlier_{name} + running_{name} AS running_{name}"
                for name in sum_cols
            ),
        )
    )


def with_ranks(rows: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add a descending rank column, as in SQL ``RANK``, for each named integer expression.

    Ranks are running totals over the distinct values, so any number of rows may tie.
    ``rows`` is read twice, so pass a materialized DataFrame.
    """
    keys = ["_ranking", "_place"]
    sort_keys = rows.select(
        F.posexplode(F.array(*(-value for value in values.values()))).alias(*keys)
    )
    counts = materialize(sort_keys.groupBy(*keys).agg(F.count("*").alias("n_tied")))
    running_counts = running_totals(counts, ["_ranking"], "_place", ["n_tied"])

    ranked = rows
    for index, (rank_col, value) in enumerate(values.items()):
        ranks = running_counts.filter(f"_ranking = {index}").selectExpr(
            "_place", "n_tied", f"running_n_tied - n_tied + 1 AS {rank_col}"
        )
        with_join_key = ranked.withColumn("_place", -value)
        joined = lookup_join(
            with_join_key, ranks, ["_place"], "n_tied", spread_by=rows.columns
        )
        ranked = joined.drop("_place", "n_tied")
    return ranked
