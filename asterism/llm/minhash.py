"""MinHash bands, bitmaps and exact Jaccard similarity for the character shingles of lines.

Uses one-permutation hashing: shingles are hashed into bins, and each bin keeps its minimum hash.
Empty bins are densified from the others in a fixed random order (Li, Owen and Zhang, 2012;
Shrivastava, 2017). Two lines match in a bin with probability equal to their Jaccard similarity.

Uses only DataFrame operations, so the executors do not need Python.
"""

import random
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asterism.arguments import require_at_least
from asterism.functions.barrier import with_pushdown_barrier

# Size, in 64-bit words, of the bitmap that gives a lower bound on how much two lines differ.
BITMAP_WORDS = 32

_MAX_LONG_SQL = f"{2**63 - 1}L"


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash LSH with ``shingle_chars``-character shingles and ``bands`` bands of ``rows`` hashes.

    A line shorter than a shingle is treated as a single shingle. With the defaults, a pair with a
    similarity of 0.8 shares a band with probability 0.99. Increase ``rows`` and ``bands`` together
    if unrelated lines collide too often.
    """

    shingle_chars: int = 8
    bands: int = 10
    rows: int = 4

    def __post_init__(self) -> None:
        require_at_least(
            1, shingle_chars=self.shingle_chars, bands=self.bands, rows=self.rows
        )

    def sets(self, line: Column) -> Column:
        """Return the distinct shingle hashes of a line."""

        def hash_shingles(encoded: Column) -> Column:
            return F.transform(
                self._starts(encoded), lambda start: self._hash(encoded, start)
            )

        return F.array_distinct(_bind_once(_encode_utf32(line), hash_shingles))

    def buckets(self, lines: DataFrame) -> DataFrame:
        """Return ``(line_id, buckets)``, with one bucket hash per band of each ``line``.

        No shuffle is needed if ``lines`` is partitioned by ``line_id``.
        """
        rows, bands = range(self.rows), range(self.bands)
        binned_shingles = self._shingles(lines).selectExpr(
            "*",
            f"shiftright((hash & 65535) * {self.bands}, 16) AS band",
            f"shiftright((shiftright(hash, 16) & 65535) * {self.rows}, 16) AS row",
        )
        min_hashes = [
            F.expr(f"min(if(row = {row}, hash, {_MAX_LONG_SQL})) AS r{row}")
            for row in rows
        ]
        bins = {
            f"c{b}_{r}": f"min(if(band = {b}, r{r}, NULL))" for b in bands for r in rows
        }
        signatures = (
            binned_shingles.groupBy("line_id", "band")
            .agg(*min_hashes)
            .groupBy("line_id")
            .agg(
                *(
                    F.expr(f"nullif({min_sql}, {_MAX_LONG_SQL}) AS {name}")
                    for name, min_sql in bins.items()
                )
            )
        )

        def densify(bin_col: str) -> str:
            rng = random.Random(bin_col)
            return f"coalesce({bin_col}, {', '.join(sorted(bins, key=lambda _: rng.random()))})"

        band_hashes = (
            f"xxhash64({', '.join(densify(f'c{b}_{r}') for r in rows)})" for b in bands
        )
        buckets = f"transform(array({', '.join(band_hashes)}), (key, band) -> xxhash64(key, band))"
        return signatures.selectExpr("line_id", f"{buckets} AS buckets")

    def bitmaps(self, lines: DataFrame) -> DataFrame:
        """Return the shingle count ``size`` and XOR bitmap words ``w0, ...`` for each ``line_id``.

        Each shingle flips one bit. Shingles shared by two lines cancel out, so every bit in which
        their bitmaps differ implies a shingle that only one of them has.
        """
        hashes = lines.select(
            "line_id", F.explode(self.sets(F.col("line"))).alias("hash")
        )
        bits = hashes.selectExpr(
            "line_id",
            f"pmod(shiftright(hash, 6), {BITMAP_WORDS}) AS word",
            "shiftleft(1L, int(hash & 63)) AS bit",
        )
        words = (
            F.expr(f"bit_xor(if(word = {i}, bit, 0)) AS w{i}")
            for i in range(BITMAP_WORDS)
        )
        return bits.groupBy("line_id").agg(F.count("*").alias("size"), *words)

    def similar(
        self, pairs: DataFrame, left_col: str, right_col: str, min_percent: int
    ) -> DataFrame:
        """Filter to pairs with Jaccard similarity >= ``min_percent``, dropping both text columns."""
        shingle_sets = (
            self.sets(F.col(name)).alias(name) for name in (left_col, right_col)
        )
        total_size = F.size(left_col).cast("long") + F.size(right_col)
        intersection_size = F.size(F.array_intersect(left_col, right_col)).cast("long")
        return (
            pairs.select(
                *pairs.drop(left_col, right_col).columns,
                with_pushdown_barrier(*shingle_sets),
            )
            .filter((100 + min_percent) * intersection_size >= min_percent * total_size)
            .drop(left_col, right_col)
        )

    def _shingles(self, lines: DataFrame) -> DataFrame:
        encoded = F.col("wide")
        return (
            lines.select("line_id", _encode_utf32(F.col("line")).alias("wide"))
            .withColumn("start", F.explode(self._starts(encoded)))
            .select("line_id", self._hash(encoded, F.col("start")).alias("hash"))
        )

    def _starts(self, encoded: Column) -> Column:
        last_start = F.greatest(
            F.length(encoded) - 4 * self.shingle_chars + 1, F.lit(1)
        )
        return F.sequence(F.lit(1), last_start, F.lit(4))

    def _hash(self, encoded: Column, start: Column) -> Column:
        return F.xxhash64(F.substring(encoded, start, 4 * self.shingle_chars))


def _encode_utf32(line: Column) -> Column:
    """Encode as UTF-32 so shingles can be sliced by byte offset without rescanning the string."""
    return F.encode(line, "UTF-32")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` through a single-element array so that ``value`` is evaluated only once."""
    return F.transform(F.array(value), func)[0]
