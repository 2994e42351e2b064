"""An exact Jaccard self-join on word shingles, by partitioning the universe of shingle hashes.

1. Deduplicate identical sets. Each set is split into the segments of its size band, and one shuffle
   finds the segment subsets that sets share (:mod:`asterism.llm.shared_segments`).
2. Prune the posting lists. By the pigeonhole principle a set may skip some of its lists, and it
   skips the longest. Most sets have none left, and so provably no match. This filters out widely
   shared passages.
3. Assign the remaining sets to *tiles* of bounded size, co-located with their likely matches. Each
   set probes only the tiles that its remaining posting lists reference.
4. Each task indexes its tiles' subsets and one-deletion neighbourhoods, allocates each set's probes
   by cost, and verifies the candidates (:mod:`asterism.llm.partition_index`). It returns a spanning
   forest and link counts, so the matching pairs are never materialized as rows.

Shingles and sets are identified by 64-bit hashes. Nothing else is approximate.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asterism.frames import SizedFrame, materialize, materialize_with_size
from asterism.llm.columns import clean_text, row_key, unique_column_name
from asterism.llm.components import connected_components, with_root
from asterism.llm.partition_index import PartitionIndex
from asterism.llm.shared_segments import count_shared_segments
from asterism.llm.shingles import PartitionScheme, ShingleSets
from asterism.llm.texts import Fields, with_text_fields
from asterism.operators.skew import lookup_join

# Target load for a tile, for one batch of its probes, and for an average task.
TILE_LOAD = 200_000
# A set's load is its shingle count plus this fixed overhead, as even a tiny set has segments.
_BASE_LOAD = 64

_PROFILE = "set_id long, n_shingles long, bands array<struct<band: long, spare: long>>"
_LINKS = "set_id long, linked_to long, n_links long"
_IN_BAND = ["set_id", "band"]


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link documents whose ``n``-word shingle sets have Jaccard similarity >= ``min_percent``%.

    A-Z are lower-cased, and words are split on ASCII whitespace. For every input row, returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected component,
    including its own) and ``n_links``, the number of other rows that it is linked to.

    A text of fewer than ``n`` words is one shingle. A text that is null or has no words has no
    shingles and no links. Duplicate rows are linked to each other. Null ids are ignored when
    choosing ``component_id``. Other columns are ignored.

    Counting links requires verifying every link between distinct sets. :func:`drop_near_duplicates`
    needs only the components, and skips that work within large ones.
    """
    tables = _JoinTables(docs, PartitionScheme(n, min_percent), id_col, text_col)
    links = tables.all_links()
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    sets = tables.grouped_sets(connected_components(links.drop("n_links")))
    set_stats = sets.join(link_counts, "set_id", "left").selectExpr(
        "set_id",
        "n_rows",
        "leader.doc_id AS leader_id",
        "nvl(n_links, 0) + n_rows - 1 AS n_links",
    )
    return lookup_join(
        tables.rows, set_stats, ["set_id"], "n_rows", ["row_key"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(leader_id, doc_id) AS component_id",
        "nvl(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per :func:`jaccard_join` component, with all its columns unchanged.

    The row with the minimum id is kept, and only one if several share that id. Rows without words
    have no links, so they are all kept.
    """
    tables = _JoinTables(docs, PartitionScheme(n, min_percent), id_col, text_col)
    sets = tables.grouped_sets(tables.components())
    grouped = lookup_join(tables.rows, sets, ["set_id"], "n_rows", ["row_key"])

    key = unique_column_name(docs, "row_key")
    duplicate_keys = materialize_with_size(
        grouped.select(F.col("row_key").alias(key)).distinct()
    )
    canonical_keys = materialize_with_size(
        sets.select(F.col("leader.row_key").alias(key)).distinct()
    )
    keyed = docs.withColumn(key, row_key(id_col, text_col))
    singletons = keyed.join(duplicate_keys.joinable, key, "anti")
    return singletons.union(
        keyed.join(canonical_keys.joinable, key, "semi").dropDuplicates([key])
    ).drop(key)


class _JoinTables:
    """The materialized tables of one join: rows, distinct sets, posting lists and tiles."""

    def __init__(
        self, docs: DataFrame, scheme: PartitionScheme, id_col: str, text_col: str
    ) -> None:
        self.scheme = scheme
        self.texts = docs.select(
            F.col(id_col).alias("doc_id"),
            row_key(id_col, text_col).alias("row_key"),
            clean_text(text_col).alias("text"),
        )
        profiled = with_text_fields(
            self.texts, "text", partial(_profile_shingle_sets, scheme), _PROFILE
        )
        self.rows = materialize(profiled.drop("text"))
        self.sets = materialize(
            self.rows.filter("n_shingles > 0")
            .groupBy("set_id", "n_shingles", "bands")
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr(
                    "min(struct(doc_id IS NULL AS is_unnamed, doc_id, row_key)) AS first"
                ),
            )
        )
        total_shingles = self.sets.selectExpr("nvl(sum(n_shingles), 0)").first()[0]
        self.lists = self._choose_lists(
            count_shared_segments(self.texts.select("text"), scheme, total_shingles)
        )
        self.residents = self._assign_tiles()

    def all_links(self) -> DataFrame:
        """Return a spanning forest of the links between sets, with each link counted once."""
        return self._compare(self.residents)

    def components(self) -> SizedFrame:
        """Find the sets' connected components, avoiding all-pairs comparison within large ones.

        When a ``home`` group spans several tiles, the sets in its first tile probe all of them.
        That merges most of a large component, which then gets the highest rank and need not probe.
        """
        multi_tile_sets = self.residents.filter("n_parts > 1")
        if multi_tile_sets.isEmpty():
            return connected_components(self.all_links().drop("n_links"))

        seed_probes = multi_tile_sets.filter("part = 0").withColumn(
            "part", F.expr(_explode_range_sql("n_parts"))
        )
        seed_links = self._run_tiles(
            multi_tile_sets, seed_probes.withColumn("tile", _tile_key()), by_rank=False
        )
        roots = connected_components(seed_links.drop("n_links"))
        sizes = materialize_with_size(roots.frame.groupBy("root").count())
        labeled = with_root(self.residents, roots, "set_id", "root")
        rank = F.coalesce((1 << 62) + _rank("count", "root"), "rank")
        ranked = materialize(
            labeled.join(sizes.joinable, "root", "left").withColumn("rank", rank)
        )
        return connected_components(self._compare(ranked).drop("n_links"), roots)

    def grouped_sets(self, roots: SizedFrame) -> DataFrame:
        """Return ``(set_id, n_rows, leader)`` for sets whose component has more than one row."""
        sets = with_root(self.sets, roots, "set_id", "root")
        groups = sets.groupBy("root").agg(
            F.min("first").alias("leader"),
            F.count("*").alias("n_sets"),
            F.sum("n_rows").alias("n"),
        )
        with_leader = lookup_join(
            sets, groups.filter("n > 1"), ["root"], "n_sets", ["set_id"]
        )
        return with_leader.select("set_id", "n_rows", "leader")

    def _choose_lists(self, postings: DataFrame) -> DataFrame:
        """Return the posting lists of sets that may have a match, flagging the lists to probe."""
        set_bands = self.sets.selectExpr(
            "set_id", f"n_shingles + {_BASE_LOAD} load", "inline(bands)"
        )
        # A set with too few non-empty segments cannot prune any candidates. Give it a placeholder
        # posting list so that it is not filtered out.
        placeholder_postings = set_bands.filter("spare < 0").selectExpr(
            *_IN_BAND, "xxhash64(set_id, band) AS list_id", "0L AS n_segments"
        )
        set_window = Window.partitionBy(*_IN_BAND)
        candidate_postings = materialize(
            postings.union(placeholder_postings)
            .join(set_bands, _IN_BAND)
            .withColumn("n_shared", F.sum("n_segments").over(set_window))
            .filter("n_shared > spare")
        )
        list_stats = candidate_postings.groupBy("list_id").agg(
            F.count("*").alias("n_holders"), F.min("set_id").alias("anchor")
        )
        longest_first = set_window.orderBy(F.desc("n_holders"), "list_id")
        may_match = F.expr("is_probed AND (n_holders > 1 OR spare < 0)")
        return materialize(
            lookup_join(
                candidate_postings, list_stats, ["list_id"], "n_holders", ["set_id"]
            )
            .withColumn(
                "is_probed", F.sum("n_segments").over(longest_first) > F.col("spare")
            )
            .withColumn(
                "home", F.min(F.when(may_match, F.col("anchor"))).over(set_window)
            )
            .withColumn(
                "longest", F.max(F.when(may_match, F.col("n_holders"))).over(set_window)
            )
            .filter("home IS NOT NULL")
            .select(
                *_IN_BAND, "load", "spare", "home", "longest", "list_id", "is_probed"
            )
        )

    def _assign_tiles(self) -> DataFrame:
        # In each pair, the set with the shorter posting lists is the probe side, as it is cheaper.
        rank = _rank("longest", "set_id").alias("rank")
        ranked = self.lists.select(*_IN_BAND, "load", "spare", "home", rank).distinct()
        group_sizes = ranked.groupBy("band", "home").agg(
            F.count("*").alias("n_sets"), _num_splits_for_load().alias("n_parts")
        )
        with_sizes = lookup_join(
            ranked, group_sizes, ["band", "home"], "n_sets", ["set_id"]
        )
        return materialize(
            with_sizes.withColumn("part", F.pmod("set_id", "n_parts")).withColumn(
                "tile", _tile_key()
            )
        )

    def _compare(self, ranked: DataFrame) -> DataFrame:
        """Find all links between sets of different ``rank``. The lower rank is the probe side."""
        postings = self.lists.join(ranked.select(*_IN_BAND, "tile", "rank"), _IN_BAND)
        tile_lookup = postings.groupBy("list_id", "tile").agg(
            F.max("rank").alias("top_rank")
        )
        probes = postings.filter("is_probed").select(
            *_IN_BAND, "list_id", "load", "rank"
        )
        return self._run_tiles(
            ranked, probes.join(tile_lookup, "list_id").filter("rank < top_rank")
        )

    def _run_tiles(
        self, ranked: DataFrame, probes: DataFrame, by_rank: bool = True
    ) -> DataFrame:
        cols = [*_IN_BAND, "load", "rank", "tile"]
        unfiltered = ranked.filter("spare < 0").drop("tile")
        full_band_probes = unfiltered.join(
            ranked.select("band", "tile").distinct(), "band"
        )
        probes = materialize(
            probes.select(*cols).union(full_band_probes.select(*cols)).distinct()
        )

        # Split each tile's probes into batches of bounded load (the `shift` column), and replicate
        # the tile's build side to every batch.
        batch_counts = materialize_with_size(
            probes.groupBy("tile").agg(_num_splits_for_load().alias("n_shifts"))
        )
        probe_side = probes.join(batch_counts.joinable, "tile").selectExpr(
            *cols, "pmod(xxhash64(set_id), n_shifts) AS shift", "false AS at_home"
        )
        build_side = ranked.join(batch_counts.joinable, "tile").selectExpr(
            *cols, f"{_explode_range_sql('n_shifts')} AS shift", "true AS at_home"
        )
        total_load = (
            probe_side.union(build_side).selectExpr("nvl(sum(load), 1)").first()[0]
        )
        task_id = F.pmod(
            F.xxhash64("tile", "shift"), F.lit(math.ceil(total_load / TILE_LOAD))
        )
        assignments = materialize_with_size(
            probe_side.union(build_side)
            .groupBy(task_id.alias("task"), "tile", *_IN_BAND, "rank")
            .agg(
                F.expr("any(at_home) AS is_resident"),
                F.expr("any(NOT at_home) AS is_visitor"),
            )
            .join(self.sets.select("set_id", "n_rows", "first.row_key"), "set_id")
        )
        assigned_texts = self.texts.drop("doc_id").join(assignments.joinable, "row_key")
        tasks = assigned_texts.dropDuplicates(["task", "tile", "set_id"]).groupBy(
            "task"
        )
        link_sets = partial(_link_similar_sets, self.scheme, by_rank)
        return materialize(tasks.applyInArrow(lambda rows: link_sets(rows), _LINKS))


def _tile_key() -> Column:
    return F.xxhash64("band", "home", "part")


def _rank(count_col: str, id_col: str) -> Column:
    """Build a sort key below 2^62 that orders by ``floor(log2(count))``, then by a hashed id."""
    return F.shiftleft(F.floor(F.log2(count_col)), 56) + F.shiftrightunsigned(id_col, 8)


def _num_splits_for_load() -> Column:
    return F.ceil(F.sum("load") / TILE_LOAD)


def _explode_range_sql(count_col: str) -> str:
    return f"explode(sequence(0L, {count_col} - 1))"


def _profile_shingle_sets(scheme: PartitionScheme, texts: pa.Array) -> Fields:
    """Compute each set's id, size and, per band, how many segments it may skip (``spare``)."""
    sets = ShingleSets.of(texts, scheme.n)
    set_indices, bands = scheme.memberships(sets.sizes)
    _, segment_offsets = scheme.filled_segments(sets.take(set_indices), bands)
    spare = (
        np.diff(segment_offsets) - scheme.max_differences(sets.sizes[set_indices]) - 1
    )
    band_offsets = np.searchsorted(set_indices, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    band_structs = pa.StructArray.from_arrays([bands, spare], ["band", "spare"])
    return {
        "set_id": sets.fingerprints(),
        "n_shingles": sets.sizes,
        "bands": pa.ListArray.from_arrays(band_offsets, band_structs),
    }


def _link_similar_sets(
    scheme: PartitionScheme, by_rank: bool, seats: pa.Table
) -> pa.Table:
    columns = {
        name: seats[name].to_numpy() for name in seats.column_names if name != "text"
    }
    sets = ShingleSets.of(seats["text"].combine_chunks(), scheme.n)
    index = PartitionIndex(
        scheme, sets, columns["band"], columns["tile"], columns["is_resident"]
    )

    roots = np.arange(len(seats))
    n_links = np.zeros(len(seats), np.int64)
    for probe_idx in np.flatnonzero(columns["is_visitor"]):
        candidates = index.candidates(probe_idx)
        if by_rank:
            candidates = candidates[
                columns["rank"][candidates] > columns["rank"][probe_idx]
            ]
        matches = index.verify(probe_idx, candidates)
        n_links[probe_idx] += columns["n_rows"][matches].sum()
        n_links[matches] += columns["n_rows"][probe_idx]
        if (roots[matches] != roots[probe_idx]).any():
            roots[np.isin(roots, roots[matches])] = roots[probe_idx]

    linked = np.flatnonzero(n_links)
    set_ids = columns["set_id"]
    output_arrays = [set_ids[linked], set_ids[roots[linked]], n_links[linked]]
    return pa.table(output_arrays, ["set_id", "linked_to", "n_links"])
