"""Weighted source mixing using Sainte-Lague apportionment of fixed-size blocks of words.

Each source's documents are concatenated in a seeded order, repeated up to ``max_epochs`` times,
and split into blocks of ``block_words``. Each block slot in the mix is an apportionment seat,
allocated to the source with the highest quotient. A shard is a range of consecutive seats, so every
shard, and every prefix of shards, holds whole blocks in nearly the target proportions. A source
fills its seats epoch by epoch, cycling through each epoch's blocks from a seeded offset. Adjacent
blocks are therefore selected together, and only a few documents per source are split.
"""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.frames import (
    collect_at_most,
    create_local_frame,
    materialize,
    materialize_with_size,
)
from asterism.llm.apportionment import allocate_capped_shares, sainte_lague
from asterism.llm.columns import clean_text, row_key, unique_column_name
from asterism.llm.texts import WHITESPACE, count_words, make_text_udf
from asterism.operators.ranking import running_totals
from asterism.operators.skew import shuffle_partitions

# Weights are given per source, so sources are job parameters. This limits their broadcast size.
MAX_SOURCES = 100_000
# The default block size gives the average source this many blocks, and is capped at MAX_BLOCK_WORDS.
BLOCKS_PER_SOURCE = 1024
MAX_BLOCK_WORDS = 2048
# Approximate number of a source's documents sorted in one window partition.
DOCS_PER_WINDOW = 100_000
MIN_WINDOWS = 256

Weights = Mapping[str | None, float]

# Zero-width match at the start of a word that follows whitespace.
_WORD_START_PATTERN = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
_SOURCES_SCHEMA = (
    "source string, source_no int, weight double, source_size long, target double, "
    "n_blocks long, n_windows long"
)


class MixPlan(NamedTuple):
    """The sampling plan for a mix.

    * ``sources``: each ``source`` with ``weight``, ``source_size``, ``target`` and ``n_blocks``.
    * ``quotas``: the ``n_blocks`` of each ``source`` in each ``shard``.
    * ``pieces``: the document spans selected for each ``shard`` and ``epoch``: ``n_words`` starting
      at ``first_word``.
    * ``documents``: every input row with ``size``, ``source_size``, ``target`` and ``taken``.
    * ``stretches``: the contiguous key ranges selected from each ``source``, from ``first_key`` to
      ``last_key`` in the order determined by ``seed``.
    """

    sources: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    documents: DataFrame
    stretches: DataFrame
    seed: int


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    total_words: int | None = None,
    max_epochs: int = 3,
    block_words: int | None = None,
    shard_blocks: int = 8192,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of ``total_words`` (by default the corpus size) without shuffling any text.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sources
    in code point order. Each target is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed by weight. Each source ends up within about one block of its target; by
    default, a block is at most a thousandth of the average target. The result depends only on the
    rows and the ``seed``, and tied quotients go to the earlier source.

    Words are split on ASCII whitespace; a null or blank text has size 0 and is never selected.
    Null is a valid source and sorts last. Sources without a weight are excluded. Duplicate rows
    are treated as separate documents. Other columns are ignored.
    """
    require_at_least(1, max_epochs=max_epochs, shard_blocks=shard_blocks)
    require_at_least(0, total_words=total_words or 0, block_words=block_words or 0)
    word_count_udf = make_text_udf(
        lambda texts: {"size": count_words(texts)}, "size long"
    )
    doc_sizes = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            _mix_key(id_col, text_col, source_col, seed).alias("row_key"),
            word_count_udf(clean_text(text_col))["size"].alias("size"),
        )
    )
    sources, block_words = _allocate_source_blocks(
        doc_sizes, weights, total_words, max_epochs, block_words
    )
    doc_offsets = materialize(_with_word_offsets(doc_sizes, sources))
    quotas = materialize(_shard_quotas(sources, shard_blocks))
    selected_blocks = _select_blocks(doc_offsets, max_epochs, block_words, seed)
    spans = _assign_shards(selected_blocks, quotas, shard_blocks)

    join_keys = ["source_no", "start", "size"]
    selected_counts = spans.groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
    non_empty_docs = doc_offsets.filter("size > 0").join(
        selected_counts, join_keys, "left"
    )
    documents = non_empty_docs.unionByName(
        doc_offsets.filter("size = 0"), allowMissingColumns=True
    )
    key_ranges = selected_blocks.groupBy("source", "epoch", "lap", "run").agg(
        F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key")
    )
    return MixPlan(
        sources.drop("source_no", "n_windows"),
        quotas.select("shard", "source", "n_blocks"),
        spans.drop("source_no"),
        documents.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
        ),
        key_ranges.select("source", "first_key", "last_key"),
        seed,
    )


def apply_mix(
    docs: DataFrame,
    plan: MixPlan,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the rows selected by a plan built for ``docs``, once per epoch that selects them.

    A partially selected text is trimmed to the selected words, producing two rows if they are not
    contiguous. Other columns are unchanged. Rows with the same id, text and source are treated as
    interchangeable.

    Rows are matched to key ranges by broadcast join, so texts stay in their partitions. Only the
    few rows at range boundaries are shuffled.
    """
    key_col = unique_column_name(docs, "row_key")
    range_col = unique_column_name(docs, "stretch")
    keyed_docs = docs.withColumn(
        key_col, _mix_key(id_col, text_col, source_col, plan.seed)
    )
    # A source has at most three key ranges per epoch, which bounds the size of both broadcasts.
    key_ranges = materialize(plan.stretches)
    boundary_keys = F.broadcast(
        key_ranges.select(F.explode(F.array("first_key", "last_key")).alias(key_col))
    )
    in_range = (
        F.col(source_col).cast("string").eqNullSafe(F.col(range_col)["source"])
        & F.col(key_col).between(
            F.col(range_col)["first_key"], F.col(range_col)["last_key"]
        )
        & (F.btrim(F.col(text_col), F.lit(WHITESPACE.decode())) != "")
    )
    full_docs = keyed_docs.join(boundary_keys, key_col, "anti").join(
        F.broadcast(key_ranges.select(F.struct("*").alias(range_col))), in_range
    )
    boundary_docs = keyed_docs.join(boundary_keys, key_col, "semi").dropDuplicates(
        [key_col]
    )
    spans = plan.pieces.join(boundary_keys.toDF("row_key"), "row_key", "semi")
    return (
        full_docs.drop(range_col)
        .union(_extract_word_spans(boundary_docs, spans, key_col, text_col))
        .drop(key_col)
    )


def _extract_word_spans(
    keyed_docs: DataFrame, spans: DataFrame, key_col: str, text_col: str
) -> DataFrame:
    """Return one row per contiguous span of words selected from a document in an epoch."""
    window = Window.partitionBy("source", "start", "epoch").orderBy("first_word")
    # Gaps and islands: adjacent spans have the same number of skipped words before them.
    n_skipped = F.col("first_word") + F.col("n_words") - F.sum("n_words").over(window)
    span_col = unique_column_name(keyed_docs, "cut")
    merged_spans = materialize_with_size(
        spans.withColumn("skipped", n_skipped)
        .groupBy(
            "source",
            "start",
            "epoch",
            "skipped",
            "size",
            F.col("row_key").alias(key_col),
        )
        .agg(
            F.expr(
                f"struct(min(first_word) AS first, sum(n_words) AS n, size) AS {span_col}"
            )
        )
        .select(key_col, span_col)
    )
    trimmed = F.regexp_replace(clean_text(text_col), r"^[\x20\x09-\x0D]+", "")
    first_word, n_words = (F.col(span_col)[name].cast("int") for name in ("first", "n"))
    span_text = F.array_join(
        F.slice(F.split(trimmed, _WORD_START_PATTERN), first_word + 1, n_words), ""
    )
    text = F.when(n_words == F.col(span_col)["size"], F.col(text_col)).otherwise(
        span_text
    )
    return (
        keyed_docs.join(merged_spans.joinable, key_col)
        .withColumn(text_col, text)
        .drop(span_col)
    )


def _mix_key(id_col: str, text_col: str, source_col: str, seed: int) -> Column:
    """Return a seeded row hash, used as a join key and as the sort key within a source."""
    return F.xxhash64(F.lit(seed), row_key(id_col, text_col), F.col(source_col))


def _allocate_source_blocks(
    doc_sizes: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    total_words: int | None,
    max_epochs: int,
    block_words: int | None,
) -> tuple[DataFrame, int]:
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("n_docs")
    )
    source_stats = (
        collect_at_most(totals, MAX_SOURCES, "sources").sort_by("source").to_pydict()
    )
    names = source_stats["source"]
    sizes = source_stats["size"]
    source_weights = weights(names) if callable(weights) else weights
    if not all(0 <= weight < math.inf for weight in source_weights.values()):
        raise ValueError("weights must be finite and not negative")

    exact_weights = [Fraction(source_weights.get(name, 0)) for name in names]
    total = sum(sizes) if total_words is None else total_words
    targets = allocate_capped_shares(
        total, exact_weights, [max_epochs * size for size in sizes]
    )
    auto_block_words = sum(targets) // (BLOCKS_PER_SOURCE * max(len(names), 1))
    block_words = block_words or min(max(auto_block_words, 1), MAX_BLOCK_WORDS)
    block_caps = [math.ceil(Fraction(max_epochs * size, block_words)) for size in sizes]
    # An exhausted source ends in a partial block, which still takes a whole seat.
    n_seats = sum(
        cap if target == max_epochs * size else target / block_words
        for size, target, cap in zip(sizes, targets, block_caps, strict=True)
    )
    n_blocks = sainte_lague(round(n_seats), exact_weights, block_caps)
    n_windows = [
        max(MIN_WINDOWS, n_docs // DOCS_PER_WINDOW) for n_docs in source_stats["n_docs"]
    ]
    columns = (
        names,
        range(len(names)),
        map(float, exact_weights),
        sizes,
        map(float, targets),
        n_blocks,
    )
    sources = create_local_frame(
        doc_sizes.sparkSession, zip(*columns, n_windows, strict=True), _SOURCES_SCHEMA
    )
    return sources, block_words


def _with_word_offsets(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``start``, the document's word offset in its source's seeded order."""
    source_lookup = F.broadcast(sources.withColumnRenamed("source", "name"))
    bucketed_docs = doc_sizes.join(
        source_lookup, F.col("source").eqNullSafe(F.col("name"))
    ).withColumn(
        "window", F.shiftright(F.shiftright("row_key", 32) * F.col("n_windows"), 32)
    )
    keys = ["source_no", "window"]
    window_sizes = materialize(
        bucketed_docs.groupBy(*keys).agg(F.sum("size").alias("words"))
    )
    window_offsets = running_totals(
        window_sizes, ["source_no"], "window", ["words"]
    ).selectExpr(*keys, "running_words - words AS earlier")
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("row_key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_docs.withColumn(
            "within", F.sum("size").over(running_window) - F.col("size")
        )
        .join(window_offsets, keys)
        .withColumn("start", F.col("earlier") + F.col("within"))
        .select(
            *doc_sizes.columns,
            "source_no",
            "source_size",
            "target",
            "n_blocks",
            "start",
        )
    )


def _shard_quotas(sources: DataFrame, shard_blocks: int) -> DataFrame:
    """Rank all seats by quotient and return ``first_seat`` and ``n_blocks`` per shard and source.

    Quotients use the targets instead of the weights, so a capped source lasts until the final shard.
    Seats are ranked within bands of the inverse quotient, each holding about one shard of seats.
    """
    band_width = (
        2 * shard_blocks / (sum(source.target for source in sources.collect()) or 1)
    )
    seats = (
        sources.filter("n_blocks > 0")
        .selectExpr("*", f"explode(sequence(0L, n_blocks - 1, {shard_blocks})) AS lot")
        .repartition(shuffle_partitions(sources), "source_no", "lot")
        .selectExpr(
            "*",
            f"explode(sequence(lot, least(lot + {shard_blocks}, n_blocks) - 1)) seat",
        )
        .withColumn("inverse", (2 * F.col("seat") + 1) / F.col("target"))
        .withColumns({"band": F.floor(F.col("inverse") / band_width), "mix": F.lit(0)})
    )
    band_counts = materialize(
        seats.groupBy("mix", "band").agg(F.count("*").alias("seats"))
    )
    cumulative_counts = running_totals(band_counts, ["mix"], "band", ["seats"])
    rank_in_band = F.row_number().over(
        Window.partitionBy("band").orderBy("inverse", "source_no")
    )
    return (
        seats.withColumn("within", rank_in_band)
        .join(cumulative_counts, "band")
        .withColumn(
            "shard", F.expr(f"(running_seats - seats + within - 1) div {shard_blocks}")
        )
        .groupBy("shard", "source_no", "source")
        .agg(F.min("seat").alias("first_seat"), F.count("*").alias("n_blocks"))
    )


def _select_blocks(
    doc_offsets: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Return one row per overlap between a document and a block that is assigned a ``seat``.

    A ``lap`` groups the blocks that start in the same epoch. They map to an equal number of seats,
    rotated by a seeded offset.
    """
    blocks = f"sequence(begin div {block_words}, (begin + size - 1) div {block_words})"
    rotation = f"shiftrightunsigned(xxhash64({seed}L, source, lap), 2)"
    return (
        doc_offsets.filter("size > 0 AND n_blocks > 0")
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .selectExpr("*", "epoch * source_size + start AS begin")
        .filter(f"epoch * source_size < n_blocks * {block_words} + source_size")
        .selectExpr("*", f"explode({blocks}) AS block")
        .selectExpr("*", f"block * {block_words} div source_size AS lap")
        .selectExpr(
            "*",
            f"(lap * source_size + {block_words - 1}) div {block_words} AS low",
            f"((lap + 1) * source_size + {block_words - 1}) div {block_words} AS high",
        )
        .selectExpr("*", f"low + (block - low + {rotation}) % (high - low) AS seat")
        .filter("seat < n_blocks")
        .selectExpr(
            *(
                "doc_id",
                "row_key",
                "source",
                "source_no",
                "start",
                "size",
                "epoch",
                "seat",
            ),
            "lap",
            "block - seat AS run",
            f"greatest(block * {block_words} - begin, 0) AS first_word",
            f"least((block + 1) * {block_words} - begin, size) AS end_word",
        )
    )


def _assign_shards(
    selected_blocks: DataFrame, quotas: DataFrame, shard_blocks: int
) -> DataFrame:
    """Assign each seat to its shard, and merge a document's consecutive blocks within a shard."""
    bucket_bounds = (
        f"first_seat div {shard_blocks}, (first_seat + n_blocks - 1) div {shard_blocks}"
    )
    bucketed_quotas = quotas.drop("source").selectExpr(
        "*", f"explode(sequence({bucket_bounds})) AS lot"
    )
    doc_cols = ["doc_id", "row_key", "source", "source_no", "start", "size"]
    return (
        selected_blocks.selectExpr("*", f"seat div {shard_blocks} AS lot")
        .join(materialize_with_size(bucketed_quotas).joinable, ["source_no", "lot"])
        .filter("seat >= first_seat AND seat < first_seat + n_blocks")
        .groupBy("shard", *doc_cols, "epoch", "run")
        .agg(
            F.expr("min(first_word) AS first_word"),
            F.expr("sum(end_word - first_word) n_words"),
        )
        .drop("run")
    )
