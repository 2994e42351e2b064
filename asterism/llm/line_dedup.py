"""Exact and near-duplicate line removal across a corpus.

Uses only DataFrame operations. Distinct lines are shuffled once to compute their signatures, and
again only if they share a MinHash band with a different line.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asterism.frames import SizedFrame, materialize, materialize_with_size
from asterism.llm.columns import clean_text, row_key, unique_column_name
from asterism.llm.components import connected_components, with_root
from asterism.llm.minhash import BITMAP_WORDS, MinHashScheme
from asterism.operators.skew import lookup_join

DEFAULT_SCHEME = MinHashScheme()
# A task compares a line outside a bucket's largest component with about this many bucket members.
MEMBERS_PER_BLOCK = 256
# Small partitions and a larger first-level hash map keep most bands of a task in that faster map.
SIGNING_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": 20,
}


def deduplicate_lines(
    docs: DataFrame,
    min_percent: int = 80,
    scheme: MinHashScheme = DEFAULT_SCHEME,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping one line per cluster of similar lines.

    Lines are linked if they are equal, or share a MinHash band and their character shingles have
    an exact Jaccard similarity of at least ``min_percent``. Each connected component keeps its
    first line in the document with the lowest id. Rewrites the text column, and adds ``n_lines``
    and ``removed_lines``, the zero-based indices of the removed lines.

    Lines are split on line feeds. Whitespace-only lines are always kept. A null text stays null
    and has no lines. Null ids sort last. Rows with the same id and text are treated as one document
    and get the same result. Other columns pass through; the two added ones are overwritten if present.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    lines = (
        docs.select(
            F.col(id_col).alias("doc_id"),
            row_key(id_col, text_col).alias("row_key"),
            clean_text(text_col).alias("text"),
        )
        .select(
            "doc_id",
            "row_key",
            F.posexplode(F.split("text", "\n")).alias("number", "line"),
        )
        .filter(F.btrim("line", F.lit(" \t\v\f\r")) != "")
        .withColumn("line_id", F.xxhash64("line"))
    )
    members = _bucket_members(lines.select("line_id", "line"), scheme)
    candidate_ids = materialize_with_size(
        members.selectExpr("line_id", "true AS is_involved").distinct()
    )
    occurrences = materialize(
        lines.join(candidate_ids.joinable, "line_id", "left")
        .withColumn("line", F.when(F.col("is_involved"), F.col("line")))
        .drop("is_involved")
    )
    texts = materialize(_distinct_lines(occurrences.select("line_id", "line").dropna()))
    roots = _SimilarLineLinker(members, texts, scheme, min_percent).components()
    removed = _find_lines_to_remove(
        with_root(occurrences.drop("line"), roots, "line_id", "component")
    )

    key_col = unique_column_name(docs, "row_key")
    removed_col = unique_column_name(docs, "gone")
    keyed_docs = docs.withColumn(key_col, row_key(id_col, text_col))
    joined = keyed_docs.join(
        materialize_with_size(removed.toDF(key_col, removed_col)).joinable,
        key_col,
        "left",
    )
    text = F.col(text_col)
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return joined.withColumns(
        {
            text_col: F.when(F.isnull(removed_col), text).otherwise(
                _remove_lines(text, F.col(removed_col))
            ),
            "n_lines": F.coalesce(n_newlines + 1, F.lit(0)),
            "removed_lines": F.coalesce(removed_col, F.array().cast("array<int>")),
        }
    ).drop(key_col, removed_col)


def _bucket_members(lines: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return ``(line_id, bucket, n)`` for LSH buckets with ``n`` > 1 distinct lines."""
    signatures = materialize(scheme.buckets(_distinct_lines(lines)), SIGNING_SETTINGS)
    entries = signatures.selectExpr("line_id", "explode(buckets) AS bucket")
    shared_buckets = (
        entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    )
    return materialize(
        lookup_join(entries, shared_buckets, ["bucket"], "n", ["line_id"])
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    # Wrap in a single-element array so the text is split once instead of once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def _find_lines_to_remove(occurrences: DataFrame) -> DataFrame:
    with_sort_key = occurrences.withColumn(
        "place", F.expr("struct(doc_id IS NULL AS is_unnamed, doc_id, row_key, number)")
    )
    first_lines = with_sort_key.groupBy("component").agg(
        F.min("place").alias("kept"), F.count("*").alias("n")
    )
    return (
        lookup_join(
            with_sort_key,
            first_lines.filter("n > 1"),
            ["component"],
            "n",
            ["row_key", "number"],
        )
        .filter("row_key <> kept.row_key OR number <> kept.number")
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("number")))
    )


@dataclass(frozen=True)
class _SimilarLineLinker:
    """Clusters all similar lines that share a bucket, without enumerating every pair in it.

    Each member is first compared with its bucket's most central line, which resolves most buckets.
    Where several components remain, members outside the largest are compared with the rest: first
    with their best candidate, then with all members that are still in another component.
    """

    members: DataFrame
    texts: DataFrame
    scheme: MinHashScheme
    min_percent: int

    def components(self) -> SizedFrame:
        centrality = F.sum("n").over(Window.partitionBy("line_id"))
        centers = (
            self.members.withColumn("n_mates", centrality)
            .groupBy("bucket", "n")
            .agg(F.expr("max(struct(n_mates, line_id)).line_id AS other_id"))
        )
        with_center = lookup_join(
            self.members.drop("n"), centers, ["bucket"], "n", ["line_id"]
        )
        center_pairs = with_center.filter("line_id <> other_id")
        roots = connected_components(self._verify(center_pairs))

        pending_members = with_root(
            center_pairs.filter("n > 2"), roots, "line_id", "root"
        )
        pairs = materialize(
            self._remaining_pairs(pending_members.select("bucket", "line_id", "root"))
        )
        best_pairs = pairs.groupBy("line_id").agg(
            F.expr("min(struct(gap, other_id)) AS best")
        )
        best_pairs = best_pairs.select("line_id", "best.other_id")
        roots = self._unite(roots, best_pairs)

        remaining = pairs.join(best_pairs, ["line_id", "other_id"], "anti")
        remaining = with_root(
            with_root(remaining, roots, "line_id", "root"),
            roots,
            "other_id",
            "other_root",
        )
        return self._unite(roots, remaining.filter("root <> other_root"))

    def _unite(self, roots: SizedFrame, candidates: DataFrame) -> SizedFrame:
        if candidates.isEmpty():
            return roots
        return connected_components(self._verify(candidates), roots)

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Return distinct ``(line_id, other_id)`` pairs whose exact similarity meets the threshold."""
        pairs = materialize(candidates.select("line_id", "other_id").distinct())
        line_ids = materialize_with_size(
            pairs.select(F.explode(F.array("*")).alias("line_id")).distinct()
        )
        texts = self.texts.join(line_ids.joinable, "line_id", "semi")
        text_pairs = pairs.join(texts.toDF("other_id", "other"), "other_id").join(
            texts, "line_id"
        )
        return materialize(
            self.scheme.similar(text_pairs, "line", "other", self.min_percent)
        )

    def _remaining_pairs(self, members: DataFrame) -> DataFrame:
        component_sizes = members.groupBy("bucket", "root").count()
        buckets = component_sizes.groupBy("bucket").agg(
            F.expr("max(struct(count, root)).root AS main_root"),
            F.expr("sum(count) AS n"),
            F.expr("count(*) AS n_roots"),
        )
        unresolved = materialize(
            lookup_join(
                members, buckets.filter("n_roots > 1"), ["bucket"], "n", ["line_id"]
            )
            .withColumn("n_blocks", F.ceil(F.col("n") / MEMBERS_PER_BLOCK))
            .selectExpr(
                "bucket", "line_id", "root", "root = main_root AS in_main", "n_blocks"
            )
        )
        line_buckets = unresolved.groupBy("line_id").agg(
            F.collect_list("bucket").alias("buckets")
        )
        bitmaps = self.scheme.bitmaps(self.texts.join(line_buckets, "line_id"))
        with_bitmaps = materialize(
            unresolved.join(line_buckets, "line_id").join(bitmaps, "line_id")
        )

        # Flat, non-nullable columns keep the pair predicate's generated code small enough to compile.
        def prefix_columns(side: str) -> list[str]:
            numeric_cols = ["size", *(f"w{i}" for i in range(BITMAP_WORDS))]
            aliases = [
                f"{name} AS {side}_{name}" for name in ("line_id", "root", "buckets")
            ]
            return aliases + [
                f"nvl({name}, 0) AS {side}_{name}" for name in numeric_cols
            ]

        non_main_members = with_bitmaps.filter("NOT in_main").selectExpr(
            "bucket",
            "explode(sequence(0L, n_blocks - 1)) AS block",
            *prefix_columns("one"),
        )
        all_members = with_bitmaps.selectExpr(
            "bucket",
            "pmod(line_id, n_blocks) AS block",
            "in_main",
            *prefix_columns("other"),
        )
        # The bitmaps' Hamming distance is a lower bound on the shingles found in only one line.
        # To avoid duplicates, each candidate pair is emitted only by its lowest shared bucket.
        hamming = " + ".join(
            f"bit_count(one_w{i} ^ other_w{i})" for i in range(BITMAP_WORDS)
        )
        percent = self.min_percent
        return (
            non_main_members.join(all_members, ["bucket", "block"])
            .filter("in_main OR one_root < other_root")
            .filter(
                f"{100 + percent} * ({hamming}) <= {100 - percent} * (one_size + other_size)"
            )
            .filter("bucket = array_min(array_intersect(one_buckets, other_buckets))")
            .selectExpr(
                "one_line_id AS line_id",
                "other_line_id AS other_id",
                f"{hamming} AS gap",
            )
        )


def _distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["line_id"])
