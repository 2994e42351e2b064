"""Reduce the number of clusters by agglomerative merging."""

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from asterism.frames import create_local_frame
from asterism.operators.merging import (
    Clusters,
    merge_silhouettes,
    positions_after_merges,
    ward_merges,
)
from asterism.operators.sampling import attach_cluster_stats
from asterism.sources.results import write_result

# Silhouette scores within this tolerance are treated as tied.
SILHOUETTE_TOLERANCE = 1e-12

_STAGES_SCHEMA = "n_clusters int, kept_id int, merged_id int, cost double, silhouette double, is_best boolean"


def run_merge_clusters(clustering: DataFrame, output: str) -> DataFrame:
    """Merge clusters until two remain, and select the stage with the highest silhouette.

    Uses Ward linkage: each step merges the pair that least increases the within-cluster sum of
    squares, keeping the smaller ID. Silhouette ties go to the stage with fewer clusters.
    Returns one row per stage, starting with the input clustering, or no rows if the input has
    fewer than two clusters.

    Writes under ``output``: ``stages``, ``mapping`` (input ``cluster_id`` to ``best_id``) and
    ``points`` (the relabelled clustering).
    """
    spark = clustering.sparkSession
    clusters = Clusters.of(clustering)
    ids, merges, rows, best_stage = (
        clusters.ids.tolist(),
        list(ward_merges(clusters)),
        [],
        0,
    )
    if len(ids) >= 2:
        silhouettes = merge_silhouettes(clustering, clusters, merges)
        best_stage = int(
            np.flatnonzero(silhouettes >= silhouettes.max() - SILHOUETTE_TOLERANCE)[-1]
        )
        pairs = [
            (None, None),
            *((ids[merge.kept], ids[merge.merged]) for merge in merges),
        ]
        costs = accumulate(
            (merge.added_cost for merge in merges), initial=clusters.scatters.sum()
        )
        rows = [
            (
                len(ids) - stage,
                *pairs[stage],
                cost,
                silhouettes[stage],
                stage == best_stage,
            )
            for stage, cost in enumerate(costs)
        ]

    best_ids = clusters.ids[
        positions_after_merges(len(ids), merges[:best_stage])
    ].tolist()
    mapping = create_local_frame(
        spark,
        zip(ids, clusters.sizes.tolist(), best_ids, strict=True),
        "cluster_id int, cluster_size bigint, best_id int",
    )
    write_result(mapping, f"{output}/mapping")
    mapped = attach_cluster_stats(clustering, mapping)
    relabelled = mapped.withColumn("cluster_id", mapped.best_id).select(
        *clustering.columns
    )
    write_result(relabelled, f"{output}/points")
    return write_result(
        create_local_frame(spark, rows, _STAGES_SCHEMA), f"{output}/stages"
    )
