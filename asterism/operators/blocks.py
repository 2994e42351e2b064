"""Pack points into dense blocks for algorithms that scan them repeatedly.

Serializing rows to Python costs more than running a k-means iteration on them. Each Arrow batch is
therefore converted once into a single row holding a matrix, and those rows are cached.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterism.frames import cached
from asterism.functions.geometry import to_column_matrix

# Below this row count, task startup overhead exceeds the processing time.
MIN_ROWS_PER_TASK = 25_000
# Above this many values across all tasks, aggregate partial sums in a shuffle before collecting.
MAX_COLLECTED_PARTIALS = 1 << 20

_SCHEMA = (
    "block_id bigint, n_rows bigint, n_points bigint, coordinates binary, copies binary"
)


class Block(NamedTuple):
    """A matrix with one point per column, and each point's multiplicity in ``copies``."""

    block_id: int
    points: np.ndarray
    copies: np.ndarray

    def random(self, *seed: int) -> np.random.Generator:
        """Return a random generator determined only by the seed and the block id."""
        return np.random.default_rng([*seed, self.block_id])


@dataclass(frozen=True)
class PointBlocks:
    """A packed point set; see :func:`cached_blocks`."""

    frame: DataFrame
    n_points: int | None
    n_tasks: int

    def on_tasks(self, n_tasks: int) -> "PointBlocks":
        """Coalesce the blocks to at most ``n_tasks`` partitions."""
        if n_tasks >= self.n_tasks:
            return self
        return PointBlocks(self.frame.coalesce(n_tasks), self.n_points, n_tasks)

    def total(
        self, summand: Callable[[Block], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum ``summand(block)``, an array of the given shape, over all blocks in one scan."""
        size = math.prod(shape)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(map(summand, _read_blocks(batches)), np.zeros(shape))
            yield pa.record_batch({"cell": np.arange(size), "value": total.ravel()})

        partials = self.frame.mapInArrow(sum_partition, "cell bigint, value double")
        if size * self.n_tasks > MAX_COLLECTED_PARTIALS:
            partials = partials.groupBy("cell").agg(F.sum("value").alias("value"))
        cells, values = (column.to_numpy() for column in partials.toArrow().columns)
        return np.bincount(cells, values, size).reshape(shape).astype(float)

    def draw(
        self, probability_funcs: Sequence[Callable[[Block], np.ndarray]], *seed: int
    ) -> list[list[np.ndarray]]:
        """Draw an independent sample for each probability function in one scan.

        Samples are collected to the driver, so the sum of the probabilities must be small.
        """

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _read_blocks(batches):
                rng = block.random(*seed)
                for sample_id, probability_func in enumerate(probability_funcs):
                    mask = rng.random(len(block.copies)) < probability_func(block)
                    if points := block.points[:, mask].T.tolist():
                        yield pa.record_batch(
                            {"number": [sample_id] * len(points), "point": points}
                        )

        table = self.frame.mapInArrow(
            sample_partition, "number bigint, point array<double>"
        ).toArrow()
        sample_ids, points = (column.to_numpy() for column in table.columns)
        return [
            list(points[sample_ids == sample_id])
            for sample_id in range(len(probability_funcs))
        ]


def uncached_blocks(points: DataFrame) -> PointBlocks:
    """Return blocks that are built during each scan, without caching or counting the points."""
    frame = points.select("features")
    return PointBlocks(frame, None, frame.rdd.getNumPartitions())


@contextmanager
def cached_blocks(
    points: DataFrame, copies_col: str | None = None, keep_partitions: bool = False
) -> Iterator[PointBlocks]:
    """Pack and cache ``points`` for the duration of a ``with`` block.

    ``copies_col`` holds the number of identical points each row represents. The number of tasks per
    scan scales with the row count, unless ``keep_partitions`` preserves the caller's partitioning.
    """
    rows = points.select("features", *([copies_col] if copies_col else []))
    with cached(rows.mapInArrow(_pack_blocks, _SCHEMA)) as frame:
        sizes = frame.selectExpr("nvl(sum(n_rows), 0)", "nvl(sum(n_points), 0)")
        n_rows, n_points = sizes.first()
        blocks = PointBlocks(frame, n_points, frame.rdd.getNumPartitions())
        max_tasks = max(1, n_rows // MIN_ROWS_PER_TASK)
        target_tasks = min(
            max_tasks, points.sparkSession.sparkContext.defaultParallelism
        )
        if keep_partitions:
            yield blocks
        elif 2 * blocks.n_tasks > target_tasks:
            yield blocks.on_tasks(max_tasks)
        else:
            # Few or unsplittable input files would leave most cores idle in every scan.
            with cached(frame.repartition(target_tasks)) as repartitioned:
                yield PointBlocks(repartitioned, n_points, target_tasks)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Yield one task's blocks from either raw or packed rows."""
    first_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(filter(len, batches), start=first_id):
        if "features" in batch.column_names:
            features, *count_cols = batch.columns
            copies = count_cols[0].cast(pa.int64()).to_numpy() if count_cols else None
            yield _block(block_id, to_column_matrix(features), copies)
        else:
            yield from map(_unpack_block, *batch.columns)


def _block(block_id: int, points: np.ndarray, copies: np.ndarray | None) -> Block:
    return Block(
        block_id,
        points,
        np.ones(points.shape[1], np.int64) if copies is None else copies,
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_id, points, copies in _read_blocks(batches):
        counts = None if (copies == 1).all() else copies.tobytes()
        yield pa.record_batch(
            {
                "block_id": [block_id],
                "n_rows": [len(copies)],
                "n_points": [copies.sum()],
                "coordinates": [points.tobytes()],
                "copies": pa.array([counts], pa.binary()),
            }
        )


def _unpack_block(*row: pa.Scalar) -> Block:
    block_id, n_rows, _, coordinates, copies = row
    points = np.frombuffer(coordinates.as_buffer()).reshape(-1, n_rows.as_py())
    counts = np.frombuffer(copies.as_buffer(), np.int64) if copies.is_valid else None
    return _block(block_id.as_py(), points, counts)
