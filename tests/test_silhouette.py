"""Silhouette tests: known values, degenerate clusterings and queries without reference SQL."""

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from asterism import frames
from asterism.frames import create_local_frame
from asterism.functions.vectors import squared_distance
from asterism.operators import diagnostics, moments, sampling, silhouette, stability
from asterism.queries import inputs, jobs
from asterism.queries import silhouettes as queries
from tests import brute_force
from tests.comparison import assert_same_rows

TWO_CLUSTERS = {3: [0, 2, 4], 7: [10, 12, 14]}


def make_1d_clustering(spark, clusters):
    labelled = [(label, [float(x)]) for label, xs in clusters.items() for x in xs]
    rows = [(point_id, *row) for point_id, row in enumerate(labelled)]
    return create_local_frame(
        spark, rows, "point_id bigint, cluster_id int, features array<double>"
    )


def scores(scored_df):
    return [row.silhouette for row in sorted(scored_df.collect())]


@pytest.mark.usefixtures("each_distance_path")
@pytest.mark.parametrize(
    ("n_sampled", "denominator", "expected"),
    [
        (4, "expected", [0.8, 0.875, 0.444444, 1, 0.987013, 0.963636]),
        (4, "realized", [0.933333, 0.958333, 0.814815, 1, 0.961039, 0.890909]),
        (2, "expected", [-1, -1, -1, 1, 1, 1]),
        (2, "realized", [None] * 6),
        (0, "expected", [0] * 6),
        (0, "realized", [None] * 6),
    ],
)
def test_point_silhouettes_from_fixed_sample(spark, n_sampled, denominator, expected):
    points_df = make_1d_clustering(spark, TWO_CLUSTERS)
    sample_df = points_df.filter(F.col("point_id") < n_sampled)
    summary = moments.summarize_sample(sample_df, sampling.sampling_rates(points_df, 2))
    actual = scores(silhouette.point_silhouettes(points_df, summary, denominator))
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("clusters", "expected"),
    [
        (TWO_CLUSTERS, (6, 2, 0.942857, 0.914286)),
        ({0: [0, 2], 1: [10]}, (3, 2, 0.982917, 0.6325)),
        ({0: [0.1] * 23, 1: [0.1] * 7}, (30, 2, 0, 0)),
        ({0: [1, 2]}, (2, 1, None, None)),
        ({0: [1]}, (1, 1, None, None)),
        ({}, (0, 0, None, None)),
    ],
)
def test_exact_mean_silhouettes(spark, clusters, expected):
    actual = silhouette.full_silhouette(make_1d_clustering(spark, clusters)).first()
    assert tuple(actual) == pytest.approx(expected, abs=1e-6)


def test_cluster_moments_are_numerically_stable_with_millions_of_duplicates(spark):
    n = 3_000_000
    points_df = spark.range(0, n, 1, 1).selectExpr(
        "0 AS cluster_id", "array(if(id = 0, 119.3668D, 118.3668D)) AS features"
    )
    actual = moments.cluster_moments(points_df).first()
    assert actual.centroid[0] == pytest.approx(118.3668 + 1 / n, abs=1e-13)
    assert actual.scatter == pytest.approx(1 - 1 / n, abs=1e-9)


def test_textbook_silhouette_matches_spark_ml(spark, odd_dir):
    pickups_df = inputs.pickups(spark, odd_dir)
    evaluator = ClusteringEvaluator(predictionCol="cluster_id")
    expected = evaluator.evaluate(
        pickups_df.withColumn("features", array_to_vector("features"))
    )
    actual = silhouette.full_silhouette(pickups_df).first().textbook_silhouette
    assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.usefixtures("each_distance_path")
def test_scores_are_invariant_to_large_translation_scaling_and_relabelling(spark):
    clusters = {0: [0, 1, 5], 1: [4, 6], 2: [7, 9, 30]}
    transformed = {-label: [1e9 + x / 8 for x in xs] for label, xs in clusters.items()}
    points, labels = brute_force.columns(
        make_1d_clustering(spark, clusters), "features", "cluster_id"
    )
    actual = scores(
        silhouette.exact_silhouettes(make_1d_clustering(spark, transformed))
    )
    assert actual == pytest.approx(brute_force.silhouettes(points, labels), abs=1e-6)


@pytest.mark.usefixtures("each_distance_path")
def test_per_batch_and_cumulative_silhouettes(spark):
    clusters = {3: [0.1, 0.1, 0.1, 2, 4], 7: [0.1, 0.1, 12, 14], 9: [5]}
    batch_no = F.lit([-2, 0, 0, 6, 6, 0, 0, 6, 6, 6])[F.col("point_id").cast("int")]
    points_df = make_1d_clustering(spark, clusters).withColumn("batch_no", batch_no)
    per_batch, cumulative = (
        brute_force.silhouettes(
            *brute_force.columns(df, "features", "cluster_id")
        ).mean()
        for df in (points_df.filter("batch_no = 6"), points_df)
    )
    expected = [
        (-2, 1, None, 1, None),
        (0, 4, 0, 5, 0),
        pytest.approx((6, 5, per_batch, 10, cumulative)),
    ]
    assert sorted(diagnostics.silhouette_by_delivery(points_df).collect()) == expected


@pytest.mark.usefixtures("each_distance_path")
def test_misassigned_point_breaks_ties_by_lowest_cluster_id(spark):
    points_df = make_1d_clustering(spark, {9: [-1], 5: [0, 100], 2: [1]})
    (misassigned,) = diagnostics.misplaced_points(points_df).collect()
    assert (misassigned.features, misassigned.better_cluster_id) == ([0.0], 2)


@pytest.mark.usefixtures("each_distance_path")
def test_euclidean_silhouette_matches_hand_computed_values(spark):
    rows = silhouette.euclidean_silhouette(
        make_1d_clustering(spark, TWO_CLUSTERS), t=3
    ).collect()
    expected = np.mean([1 - 6 / 36, 1 - 4 / 30, 1 - 6 / 24])
    assert sorted(rows) == [
        pytest.approx((label, 3, 3, expected)) for label in TWO_CLUSTERS
    ]


def test_silhouette_is_undefined_for_single_cluster(spark):
    points_df = make_1d_clustering(spark, {4: [0, 1, 2]})
    assert diagnostics.cluster_profile(points_df).collect() == [
        (4, 3, None, None, None, 0)
    ]
    assert diagnostics.silhouette_quantiles(points_df, {"p50": 0.5}).collect() == [
        (4, 3, None)
    ]
    assert silhouette.euclidean_silhouette(points_df, 5).collect() == [(4, 3, 3, None)]
    assert stability.silhouette_seed_spread(points_df, 5, [1]).collect() == [
        (1, 3, None, None, None)
    ]
    assert stability.adaptive_silhouette(points_df, 1, 0.1).isEmpty()
    assert diagnostics.misplaced_points(points_df).isEmpty()


@pytest.mark.parametrize("dimension", [None, 2])
def test_squared_distance_is_null_for_unequal_lengths(spark, dimension):
    rows = [([0.0, 0.0], [3.0, -4.0]), ([1.0], [1.0, 2.0]), (None, [1.0, 2.0])]
    pairs_df = create_local_frame(spark, rows, "p array<double>, q array<double>")
    actual = pairs_df.select(squared_distance("p", "q", dimension)).collect()
    assert actual == [(25.0,), (None,), (None,)]


@pytest.mark.parametrize(
    ("first_t", "tolerance"), [(25, 0.005), (2, 0.0), (1000, 0.005)]
)
def test_adaptive_silhouette_stops_on_convergence_or_full_sample(
    spark, odd_dir, first_t, tolerance
):
    pickups_df = inputs.pickups(spark, odd_dir)
    ids, points, labels = brute_force.columns(
        pickups_df, "point_id", "features", "cluster_id"
    )
    expected = []
    t = first_t
    previous_mean = np.inf
    is_last = False
    while not is_last:
        n_sampled, mean = brute_force.estimate(ids, points, labels, t)
        is_last = bool(
            abs(mean - previous_mean) < tolerance or t >= np.bincount(labels).max()
        )
        expected.append(pytest.approx((t, n_sampled, mean, is_last)))
        t, previous_mean = 2 * t, mean
    assert (
        stability.adaptive_silhouette(pickups_df, first_t, tolerance).collect()
        == expected
    )


def test_silhouette_quantiles_are_within_rank_error(spark, odd_dir):
    points_df = inputs.wide_clustering(spark, odd_dir)
    points, labels = brute_force.columns(points_df, "features", "cluster_id")
    exact = brute_force.silhouettes(points, labels)
    rows = queries.silhouette_quantiles(spark, odd_dir).collect()
    assert {row.cluster_id for row in rows} == set(labels)
    for label, n, *quantiles in rows:
        values = np.sort(exact[labels == label])
        ranks = np.arange(1, n + 1)
        for q, actual in zip([0.1, 0.5, 0.9], quantiles, strict=True):
            assert np.isclose(values[abs(ranks - q * n) <= 0.01 * n + 1], actual).any()


def test_accuracy_table_matches_brute_force(spark, odd_dir):
    rows = {
        (row.k, row.t): row
        for row in jobs.silhouette_accuracy_table(spark, odd_dir).collect()
    }
    assert len(rows) == 8
    for k, loader in ((10, inputs.pickups), (3, inputs.coarse_pickups)):
        arrays = brute_force.columns(
            loader(spark, odd_dir), "point_id", "features", "cluster_id"
        )
        exact = brute_force.silhouettes(*arrays[1:])
        for t in (20, 100, 500, 2500):
            expected = (
                k,
                t,
                len(exact),
                *brute_force.estimate(*arrays, t),
                exact.mean(),
            )
            assert rows[k, t][:6] == pytest.approx(expected)
            assert rows[k, t].approx_ms > 0


def test_report_on_typed_table_matches_brute_force(spark, odd_dir):
    report = jobs.silhouette_report(spark, odd_dir).first()
    pickups_df = inputs.coarse_pickups(spark, odd_dir)
    arrays = brute_force.columns(pickups_df, "point_id", "features", "cluster_id")
    expected = brute_force.estimate(*arrays, 500)
    assert (report.n_sampled, report.approx_silhouette) == pytest.approx(expected)


def test_euclidean_silhouette_handles_sample_above_broadcast_limit(spark, monkeypatch):
    points_df = make_1d_clustering(
        spark, {1: [0, 1, 1, 1, 3, 4, 6], 2: [9, 11], 3: [20, 21, 25, 26, 30]}
    )
    expected = silhouette.euclidean_silhouette(points_df, t=10).collect()
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 150)
    assert_same_rows(
        silhouette.euclidean_silhouette(points_df, t=50_000).collect(), expected
    )


@pytest.mark.parametrize("max_bytes", [100, 300, 10**6])
def test_batch_silhouettes_are_independent_of_broadcast_limit(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", max_bytes)
    points_df = make_1d_clustering(spark, {1: [0, 2], 2: [10, 12]})
    scores_df = diagnostics.silhouette_by_delivery(
        points_df.withColumn("batch_no", F.expr("int(point_id % 2 - 1)"))
    )
    cumulative = 1 - (2 / 122 + 2 / 82) / 2
    assert_same_rows(
        scores_df.collect(), [(-1, 2, 1.0, 2, 1.0), (0, 2, 1.0, 4, cumulative)]
    )


def test_neighbours_and_representatives_match_hand_computed_values(spark):
    points_df = make_1d_clustering(spark, {1: [0], 2: [4, 6, 11], 3: [16]})
    # The point at 4 has a = (0 + 4 + 49) / 3 and b = 16; the point at 6 has a = 29 / 3 and b = 36.
    mean_score = ((16 - 53 / 3) / (53 / 3) + (36 - 29 / 3) / 36) / 2
    assert_same_rows(
        diagnostics.cluster_neighbours(points_df).collect(),
        [
            (1, 2, 1, 1.0, 0),
            (2, 1, 2, mean_score, 1),
            (2, 3, 1, 1 / 75, 0),
            (3, 2, 1, 1.0, 0),
        ],
    )
    nearest_df = diagnostics.cluster_representatives(points_df, n=2)
    assert_same_rows(
        nearest_df.select(
            "cluster_id", "position", "features", "sq_distance"
        ).collect(),
        [
            (1, 1, [0.0], 0.0),
            (2, 1, [6.0], 1.0),
            (2, 2, [4.0], 9.0),
            (3, 1, [16.0], 0.0),
        ],
    )


def test_centroid_drift_matches_hand_computed_values(spark):
    points_df = make_1d_clustering(spark, {1: [0, 2, 4, 6], 2: [9, 9]})
    drift_df = diagnostics.centroid_drift(
        points_df.selectExpr("*", "int(point_id / 2) AS batch_no")
    )
    # The first cluster has mean 3 and variance 5; its batch means are 1 and 5.
    expected = [(1, 0, 2, 4.0, 1.6), (1, 1, 2, 4.0, 1.6), (2, 2, 2, 0.0, None)]
    assert_same_rows(drift_df.collect(), expected)
