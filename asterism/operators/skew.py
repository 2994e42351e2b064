"""Salted joins for skewed data, where one join key holds a large share of the rows.

A skewed key gets a number of salts proportional to its row count, and its lookup row is replicated
once per salt. All other keys use only salt 0, so the lookup table barely grows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterism.frames import (
    SizedFrame,
    broadcast_if_local,
    collect_or_materialize,
    materialize_with_size,
)

SALT = "_salt"
# Keys with more rows than this are skewed and split into salt buckets of about ROWS_PER_SALT rows.
# Both values scale up for large tables, so a key is skewed if it fills 1/KEYS_PER_TASK of a task.
HEAVY_ROWS = 50_000
ROWS_PER_SALT = 10_000
KEYS_PER_TASK = 4
# Maximum lookup table bytes per task for a shuffle hash join.
MAX_HASHED_BYTES = 32 << 20


def find_skewed_keys(
    lookup: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return the skewed keys and their ``n_salts``, via :func:`collect_or_materialize`.

    There are at most ``KEYS_PER_TASK`` skewed keys per shuffle partition, regardless of table size.
    """
    candidates = collect_or_materialize(
        lookup.filter(F.col(count_col) > HEAVY_ROWS).select(*keys, count_col)
    )
    total_rows = (
        0 if candidates.isEmpty() else candidates.agg(F.sum(count_col)).first()[0]
    )
    scale = max(
        1, total_rows / (KEYS_PER_TASK * shuffle_partitions(lookup) * HEAVY_ROWS)
    )
    n_salts = (
        F.ceil(F.col(count_col) / (scale * ROWS_PER_SALT)).cast("int").alias("n_salts")
    )
    return collect_or_materialize(
        candidates.filter(F.col(count_col) > scale * HEAVY_ROWS).select(*keys, n_salts)
    )


def salt_rows(
    rows: DataFrame,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Assign each row one of its key's salts.

    The salt is a hash of the partition id, which also distributes exact duplicates, and the
    ``spread_by`` columns. It does not depend on row order, so it is stable across task retries.
    """
    hash_expr = f"xxhash64({', '.join(['spark_partition_id()', *spread_by])})"
    return (
        rows.join(broadcast_if_local(skewed_keys), list(keys), "left")
        .selectExpr("*", f"nvl(int(pmod({hash_expr}, n_salts)), 0) AS {SALT}")
        .drop("n_salts")
    )


def replicate_per_salt(
    lookup: DataFrame, skewed_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each lookup row for every salt that :func:`salt_rows` may assign to its key."""
    return (
        lookup.join(broadcast_if_local(skewed_keys), list(keys), "left")
        .selectExpr("*", f"explode(sequence(0, nvl(n_salts, 1) - 1)) AS {SALT}")
        .drop("n_salts")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | SizedFrame,
    keys: Sequence[str],
    count_col: str,
    spread_by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to a lookup table with one row per key. Both may be large.

    A lookup of unknown size is eagerly materialized and sized. A small lookup is broadcast.
    Otherwise the join is salted, and :func:`with_join_hint` selects the join strategy.

    The lookup's ``count_col`` estimates how many of ``rows`` have each key. It affects only how
    the join is partitioned, never its result.
    """
    sized = lookup if isinstance(lookup, SizedFrame) else materialize_with_size(lookup)
    if sized.can_broadcast:
        joined = rows.join(with_join_hint(sized), list(keys), how)
    else:
        skewed_keys = find_skewed_keys(sized.frame, keys, count_col)
        replicated = with_join_hint(
            sized._replace(frame=replicate_per_salt(sized.frame, skewed_keys, keys))
        )
        joined = salt_rows(rows, skewed_keys, keys, spread_by).join(
            replicated, [*keys, SALT], how
        )
    return joined.select(
        *rows.columns, *(name for name in sized.frame.columns if name not in keys)
    )


def with_join_hint(table: SizedFrame) -> DataFrame:
    """Add a join hint based on the table's size.

    Uses broadcast if it is small, shuffle hash if its partitions fit in memory, else sort-merge.
    """
    if table.can_broadcast:
        return F.broadcast(table.frame)
    can_hash = table.n_bytes / shuffle_partitions(table.frame) <= MAX_HASHED_BYTES
    return table.frame.hint("shuffle_hash" if can_hash else "merge")


def shuffle_partitions(frame: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
