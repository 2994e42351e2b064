"""Streaming jobs for point data.

Each job writes to an output directory and exposes its stored tables as attributes. ``start`` takes
the raw input stream and filters out rows that do not have exactly ``dimension`` finite features or,
where required, a cluster ID in 0..k-1. Restarting with the same directory resumes from the
checkpoint with exactly-once semantics.
"""

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from asterism.arguments import require_at_least
from asterism.frames import cached, collect_or_materialize, create_local_frame
from asterism.operators.blocks import uncached_blocks
from asterism.operators.deliveries import list_delivery_numbers
from asterism.operators.kmeans import Centers, assign_clusters
from asterism.operators.lloyd import Tally, compute_cluster_stats
from asterism.operators.moments import (
    assemble_moments,
    axis_moments,
    summarize_all_points,
)
from asterism.operators.points import filter_valid_clustering, filter_valid_points
from asterism.operators.sampling import (
    DEFAULT_SEED,
    cluster_sizes,
    sample_at_rates,
    with_probability,
)
from asterism.operators.silhouette import point_silhouettes, silhouette_totals
from asterism.sources import text
from asterism.sources.stored import MergeSpec, StoredTable, upsert_by_max
from asterism.streaming.sink import start_aggregation, start_stream


class ClusterMoments:
    """Maintains each cluster's size, centroid and scatter without storing its points.

    The state is a running mean and variance per cluster and axis.
    """

    def __init__(
        self, spark: SparkSession, output: str, dimension: int, k: int | None = None
    ) -> None:
        self.output = output
        self.dimension = dimension
        self.k = k
        schema = "cluster_id int, cluster_size bigint, centroid array<double>, scatter double"
        self.moments = StoredTable(spark, f"{output}/moments", schema)

    def start(
        self, clustering: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of labelled points."""
        axis_stats = axis_moments(
            filter_valid_clustering(clustering, self.dimension, self.k)
        )
        return start_aggregation(
            axis_stats, self.apply, self.output, interval, "complete"
        )

    def apply(self, axis_stats: DataFrame, batch_id: int) -> bool:
        """Write the state after a micro-batch, unless that batch is already committed."""
        return self.moments.replace(assemble_moments(axis_stats), batch_id)


class StratifiedSample:
    """Maintains a reproducible Poisson sample of about ``t`` points per cluster.

    A point's random draw is fixed and its cluster's sampling rate never increases, so an evicted
    point is never sampled again. Each micro-batch therefore only needs the previous sample and the
    new points.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        t: int,
        dimension: int,
        k: int | None = None,
        seed: int = DEFAULT_SEED,
    ) -> None:
        require_at_least(1, t=t)
        self.output = output
        self.t = t
        self.dimension = dimension
        self.k = k
        self.seed = seed
        merge_spec = MergeSpec(["cluster_id"], {"cluster_size": "sum(cluster_size)"})
        self.sizes = StoredTable(
            spark, f"{output}/sizes", "cluster_id int, cluster_size bigint", merge_spec
        )
        schema = "point_id bigint, cluster_id int, features array<double>, cluster_size bigint"
        self.sample = StoredTable(spark, f"{output}/sample", schema)

    def start(
        self, clustering: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of labelled points with a ``point_id`` column."""
        valid_points = filter_valid_clustering(clustering, self.dimension, self.k)
        points = valid_points.select("point_id", "cluster_id", "features")
        return start_stream(points, self.apply, self.output, interval)

    def apply(self, points: DataFrame, batch_id: int) -> None:
        """Update the cluster sizes and the sample with one micro-batch."""
        self.sizes.merge(cluster_sizes(points), batch_id)
        rates = with_probability(self.sizes.read(), self.t)
        candidates = self.sample.read().drop("cluster_size").unionByName(points)
        sample = sample_at_rates(candidates, rates, self.seed).drop("probability")
        self.sample.replace(sample.hint("rebalance"), batch_id)


class PointFileLabeller:
    """Assigns points from incoming text files to fixed centres and aggregates them by cluster."""

    def __init__(self, model: DataFrame, dimension: int, output: str) -> None:
        spark = model.sparkSession
        self.output = output
        self.model = collect_or_materialize(model)
        self.dimension = dimension
        self.quarantine = StoredTable(
            spark, f"{output}/quarantine", text.QUARANTINE_SCHEMA
        )
        self.points = StoredTable(
            spark,
            f"{output}/points",
            "features array<double>, cluster_id int, sq_distance double",
        )
        schema = (
            "cluster_id int, cluster_size bigint, cost double, max_sq_distance double"
        )
        sums = {"cluster_size": "sum(cluster_size)", "cost": "sum(cost)"}
        merge_spec = MergeSpec(
            ["cluster_id"], sums | {"max_sq_distance": "max(max_sq_distance)"}
        )
        self.clusters = StoredTable(spark, f"{output}/clusters", schema, merge_spec)

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream with ``file_name`` and ``raw_line`` columns."""
        parsed = text.enforce_dimension(text.parse_point_lines(lines), self.dimension)
        return start_stream(parsed, self.apply, self.output, interval)

    def apply(self, parsed: DataFrame, batch_id: int) -> None:
        """Quarantine invalid lines, append labelled points and update the cluster statistics."""
        self.quarantine.append(text.rejected(parsed), batch_id)
        points = text.filter_valid_lines(parsed).select("features")
        self.points.append(assign_clusters(points, self.model), batch_id)
        point_stats = self.points.read_label(batch_id).selectExpr(
            "cluster_id",
            "1L AS cluster_size",
            "sq_distance AS cost",
            "sq_distance AS max_sq_distance",
        )
        self.clusters.merge(point_stats, batch_id)


class SilhouetteDrift:
    """Scores incoming labelled points against fixed baseline clusters, per delivery and cluster.

    A falling mean silhouette or a rising number of negative scores indicates cluster drift.
    """

    def __init__(
        self, baseline: DataFrame, output: str, dimension: int, k: int | None = None
    ) -> None:
        spark = baseline.sparkSession
        self.output = output
        self.dimension = dimension
        self.k = k
        summary = summarize_all_points(filter_valid_clustering(baseline, dimension, k))
        # The fixed label makes the write idempotent, so restarts reuse the original baseline.
        self.baseline = StoredTable(spark, f"{output}/baseline", summary.schema)
        self.baseline.replace(summary, label=0)
        self.drift = StoredTable(
            spark,
            f"{output}/drift",
            "batch_no int, cluster_id int, n_points bigint, mean_silhouette double,"
            " n_negative bigint",
            upsert_by_max(
                ["batch_no", "cluster_id"], "n_points", "mean_silhouette", "n_negative"
            ),
        )

    def start(
        self, clustering: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of labelled points with a ``batch_no`` column."""
        valid_points = filter_valid_clustering(clustering, self.dimension, self.k)
        scored = point_silhouettes(valid_points, self.baseline.read())
        drift = scored.groupBy("batch_no", "cluster_id").agg(*silhouette_totals())
        return start_aggregation(
            drift, self.drift.merge, self.output, interval, "update"
        )


class StreamingKMeans:
    """Updates k-means centres incrementally with each delivery, processing every point once.

    A delivery's points are assigned to their nearest centres, then each centre becomes the mean of
    all points ever assigned to it. A micro-batch may contain several deliveries, and the model is
    saved after each one with that micro-batch's ID. Deliveries must arrive complete and in
    ascending ``batch_no`` order: the query fails if new rows arrive for a closed delivery.
    """

    _SCHEMA = "cluster_id int, center array<double>, n_points bigint, batch_id bigint"

    def __init__(self, start: DataFrame, output: str, dimension: int) -> None:
        self.output, self.dimension = output, dimension
        self.model = StoredTable(start.sparkSession, f"{output}/model", self._SCHEMA)
        if not self.model.paths():
            centers = filter_valid_points(start, dimension, "center").select(
                "cluster_id", "center"
            )
            self.model.replace(
                centers.selectExpr("*", "0L AS n_points", "-1L AS batch_id")
            )

    def start(self, points: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of points with a ``batch_no`` column."""
        valid_points = filter_valid_points(points, self.dimension).select(
            "batch_no", "features"
        )
        return start_stream(valid_points, self.apply, self.output, interval)

    def apply(self, points: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch's deliveries, skipping those committed by an earlier attempt."""
        model_table = self.model.read().toArrow().sort_by("cluster_id")
        ids, centers = Centers.of(model_table.to_pylist())
        sizes = model_table["n_points"].to_numpy()
        with cached(points):
            for batch_no in self._open_deliveries(
                list_delivery_numbers(points), batch_id
            ):
                blocks = uncached_blocks(points.filter(f"batch_no = {batch_no}"))
                centers, sizes = _update_centers(
                    *compute_cluster_stats(blocks, [centers]), sizes
                )
                rows = zip(ids, centers.tolist(), sizes.tolist(), repeat(batch_id))
                self.model.replace(
                    create_local_frame(self.model.spark, rows, self._SCHEMA), batch_no
                )

    def _open_deliveries(self, delivery_numbers: list[int], batch_id: int) -> list[int]:
        applied = self.model.labels()
        closed = [
            batch_no
            for batch_no in delivery_numbers
            if applied and batch_no <= max(applied)
        ]
        is_other_batch = F.col("batch_id") != batch_id
        for batch_no in closed:
            if batch_no not in applied or self.model.read_label(batch_no).filter(
                is_other_batch
            ).head(1):
                raise ValueError(
                    f"new points arrived for delivery {batch_no}, which is closed"
                )
        return delivery_numbers[len(closed) :]


def _update_centers(
    new_stats: Tally, previous_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the updated centres and sizes, weighting the old and new means by point count."""
    sizes = previous_sizes + new_stats.sizes
    weights = (new_stats.sizes / sizes.clip(min=1))[:, None]
    return (1 - weights) * new_stats.centers + weights * new_stats.means, sizes
