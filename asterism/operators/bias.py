"""Separate user bias from product quality using alternating means.

The model is ``rating = user level + product effect``. A single normalization overestimates the
level of a user who bought only good products; fitting levels and effects alternately corrects that.

Users are hash-partitioned into user blocks (``block``) and products into product blocks
(``shelf``). Both sides sort their shared products by id, so they exchange numeric arrays only.

Each skewed user gets a dedicated block with a negative id. That user's reviews stay distributed
across the product blocks, which send only their totals and receive the user's level.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterism import frames
from asterism.arguments import require_at_least
from asterism.operators import skew
from asterism.operators.ratings import rating_totals

# Size limits for the reviews in a block. Within these limits, use two blocks per core.
MIN_PARTITION_BYTES = 1 << 20
MAX_PARTITION_BYTES = 64 << 20

_BLOCKS = "block long, users array<int>, products array<int>, rating_sums array<double>"
_SHELVES = (
    "shelf long, product_ids array<string>, n_reviews array<long>, blocks array<long>, "
    "starts array<long>, products array<int>, rating_sums array<double>, rating_counts array<long>"
)
_MESSAGES = "block long, shelf long, values array<double>"
_EFFECTS = "shelf long, effects array<double>"


def fit_product_effects(reviews: DataFrame, iterations: int) -> DataFrame:
    """Return ``n_reviews`` and ``adjusted_rating`` (effect plus overall mean) for each product.

    Effects start at 0. Each iteration fits the user levels, then the product effects, and
    materializes the effects to keep query plans short and limit recomputation after a failure.

    Reviews are partitioned once. Each iteration then shuffles one value in each direction per
    product and user block that reviewed it, or at most 16 bytes per review.
    """
    require_at_least(1, iterations=iterations)
    reviews = reviews.selectExpr("user_id", "product_id", "double(rating) AS rating")
    overall_mean = reviews.agg(F.avg("rating")).first()[0]
    n_parts = _count_blocks(reviews)
    assigned = _assign_partitions(reviews.dropna(), n_parts)
    by_user_block = assigned.filter("block >= 0").groupBy("block")
    by_product_block = (
        assigned.groupBy("shelf", "block", "product_id")
        .agg(*rating_totals())
        .groupBy("shelf")
    )

    def group_messages(messages: DataFrame, dst_col: str, src_col: str) -> DataFrame:
        agg_expr = F.expr(
            f"sort_array(collect_list(struct({src_col} AS sender, values))) AS inbox"
        )
        return (
            messages.repartition(n_parts, dst_col)
            .groupBy(dst_col)
            .agg(agg_expr)
            .hint("merge")
        )

    with (
        _cache_sorted_partitions(
            by_user_block.applyInArrow(_pack_user_block, _BLOCKS), "block", n_parts
        ) as user_blocks,
        _cache_sorted_partitions(
            by_product_block.applyInArrow(_pack_product_block, _SHELVES),
            "shelf",
            n_parts,
        ) as product_blocks,
    ):
        fitted = product_blocks.withColumn(
            "effects", F.expr("array_repeat(0D, size(n_reviews))")
        )
        for _ in range(iterations):
            effect_messages = _map_rows(
                fitted.drop("product_ids"), _emit_product_effects, _MESSAGES
            )
            user_inputs = group_messages(effect_messages, "block", "shelf").join(
                user_blocks, "block", "left"
            )
            level_sums = group_messages(
                _map_rows(user_inputs, _update_user_levels, _MESSAGES), "shelf", "block"
            )
            product_inputs = product_blocks.drop("product_ids").join(
                level_sums, "shelf"
            )
            effects = frames.materialize(
                _map_rows(product_inputs, _update_product_effects, _EFFECTS)
            )
            fitted = product_blocks.join(
                effects.repartition(n_parts, "shelf").hint("merge"), "shelf"
            )

        products = fitted.select(
            F.inline(F.arrays_zip("product_ids", "n_reviews", "effects"))
        )
        return frames.materialize(
            products.select(
                F.col("product_ids")
                .cast(reviews.schema[1].dataType)
                .alias("product_id"),
                "n_reviews",
                (F.col("effects") + F.lit(overall_mean)).alias("adjusted_rating"),
            )
        )


def _count_blocks(reviews: DataFrame) -> int:
    n_bytes = frames.measured(reviews).n_bytes
    n_cores = reviews.sparkSession.sparkContext.defaultParallelism
    target_blocks = min(2 * n_cores, 1 + n_bytes // MIN_PARTITION_BYTES)
    return max(target_blocks, math.ceil(n_bytes / MAX_PARTITION_BYTES))


def _assign_partitions(reviews: DataFrame, n_parts: int) -> DataFrame:
    """Assign each review to a user block (``block``) and a product block (``shelf``)."""
    skewed_users = (
        reviews.groupBy("user_id").count().filter(F.col("count") > skew.HEAVY_ROWS)
    )
    skewed_blocks = frames.materialize_with_size(
        skewed_users.selectExpr(
            "user_id", "-1 - monotonically_increasing_id() AS block"
        )
    )
    return reviews.join(
        skew.with_join_hint(skewed_blocks), "user_id", "left"
    ).selectExpr(
        f"nvl(block, pmod(xxhash64(user_id), {n_parts})) AS block",
        f"pmod(xxhash64(product_id), {n_parts}) AS shelf",
        "user_id",
        "string(product_id) AS product_id",
        "rating",
    )


@contextmanager
def _cache_sorted_partitions(
    packed: DataFrame, key: str, n_parts: int
) -> Iterator[DataFrame]:
    """Cache rows partitioned and sorted for a sort-merge join on ``key``."""
    with frames.cached(
        packed.repartition(n_parts, key).sortWithinPartitions(key)
    ) as cached_df:
        # Spark only uses a cached table's partitioning once the cache is populated.
        cached_df.count()
        yield cached_df


def _pack_user_block(reviews: pa.Table) -> pa.Table:
    """Pack into one row each review's user index and its index into the incoming effects."""
    users = _dense_ranks(reviews["user_id"])
    products = _dense_ranks(reviews["product_id"])
    _, effect_indices = np.unique(
        reviews["shelf"].to_numpy() << 32 | products, return_inverse=True
    )
    return pa.table(
        {
            "block": reviews["block"][:1],
            "users": _to_list_array(users),
            "products": _to_list_array(effect_indices.astype(np.int32)),
            "rating_sums": _to_list_array(
                np.bincount(users, reviews["rating"].to_numpy())
            ),
        }
    )


def _pack_product_block(totals: pa.Table) -> pa.Table:
    """Pack into one row the products, sorted by id, and their rating totals per user block."""
    totals = totals.append_column(
        "product", pa.array(_dense_ranks(totals["product_id"]))
    )
    totals = totals.sort_by([("block", "ascending"), ("product", "ascending")])
    products = totals["product"].to_numpy()
    counts = totals["rating_count"].to_numpy()
    blocks, starts = np.unique(totals["block"].to_numpy(), return_index=True)
    _, first_indices = np.unique(products, return_index=True)
    return pa.table(
        {
            "shelf": totals["shelf"][:1],
            "product_ids": _to_list_array(
                totals["product_id"].take(first_indices).combine_chunks()
            ),
            "n_reviews": _to_list_array(np.bincount(products, counts).astype(np.int64)),
            "blocks": _to_list_array(blocks),
            "starts": _to_list_array(starts),
            "products": _to_list_array(products),
            "rating_sums": _to_list_array(totals["rating_sum"].to_numpy()),
            "rating_counts": _to_list_array(counts),
        }
    )


def _emit_product_effects(shelf: pa.RecordBatch) -> pa.RecordBatch:
    """Emit product effects to each user block, or the residual sum and count for a skewed user."""
    blocks, starts, products, effects = _to_numpy_arrays(
        shelf, "blocks", "starts", "products", "effects"
    )
    columns = effects[products], *_to_numpy_arrays(
        shelf, "rating_sums", "rating_counts"
    )
    by_block = zip(
        blocks, *(np.split(column, starts[1:]) for column in columns), strict=True
    )
    payloads = [
        values if block >= 0 else [(sums - counts * values).sum(), counts.sum()]
        for block, values, sums, counts in by_block
    ]
    values = pa.array(payloads, pa.list_(pa.float64()))
    senders = np.full(len(blocks), shelf["shelf"][0].as_py())
    return pa.record_batch({"block": blocks, "shelf": senders, "values": values})


def _update_user_levels(block: pa.RecordBatch) -> pa.RecordBatch:
    """Refit user levels and emit their sum over each product's reviews in this block.

    For a skewed user, emit only that user's level to each product block.
    """
    block_id = block["block"][0].as_py()
    product_blocks, messages = block["inbox"].flatten().flatten()
    received = messages.flatten().to_numpy()
    if block_id < 0:
        residual, count = received.reshape(-1, 2).sum(axis=0)
        values = _to_list_array(
            np.full(len(product_blocks), residual / count),
            np.arange(len(product_blocks) + 1),
        )
    else:
        users, products, sums = _to_numpy_arrays(
            block, "users", "products", "rating_sums"
        )
        levels = (sums - np.bincount(users, received[products])) / np.bincount(users)
        offsets = messages.offsets.to_numpy()
        values = _to_list_array(
            np.bincount(products, levels[users]), offsets - offsets[0]
        )
    senders = np.full(len(product_blocks), block_id)
    return pa.record_batch(
        {"block": senders, "shelf": product_blocks, "values": values}
    )


def _update_product_effects(shelf: pa.RecordBatch) -> pa.RecordBatch:
    """Refit each product's effect as the mean of its ratings minus their users' levels."""
    starts, products, n_reviews = _to_numpy_arrays(
        shelf, "starts", "products", "n_reviews"
    )
    sums, counts = _to_numpy_arrays(shelf, "rating_sums", "rating_counts")
    blocks, messages = shelf["inbox"].flatten().flatten()
    by_block = zip(
        blocks.to_numpy(), messages, np.split(counts, starts[1:]), strict=True
    )
    levels = [
        message.values.to_numpy() * (n if block < 0 else 1)
        for block, message, n in by_block
    ]
    effects = np.bincount(products, sums - np.concatenate(levels)) / n_reviews
    return pa.record_batch(
        {"shelf": shelf["shelf"], "effects": _to_list_array(effects)}
    )


def _map_rows(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    return rows.mapInArrow(
        lambda batches: (
            func(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
        ),
        schema,
    )


def _dense_ranks(ids: pa.ChunkedArray) -> np.ndarray:
    """Return the zero-based dense rank of each id."""
    encoded = ids.combine_chunks().dictionary_encode()
    return (pc.rank(encoded.dictionary).to_numpy().astype(np.int32) - 1)[
        encoded.indices.to_numpy()
    ]


def _to_numpy_arrays(row: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [row[name].flatten().to_numpy() for name in names]


def _to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.ListArray:
    """Wrap ``values`` in a single list, or split them into lists at ``offsets`` if given."""
    list_offsets = [0, len(values)] if offsets is None else offsets
    return pa.ListArray.from_arrays(np.asarray(list_offsets, np.int32), values)
