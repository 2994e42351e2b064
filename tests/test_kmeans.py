"""Test k-means seeding, fitting and cluster assignment against brute force and Spark ML."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from asterism import frames
from asterism.frames import create_local_frame
from asterism.operators import kmeans, seeding, selection, silhouette
from asterism.operators.blocks import cached_blocks
from asterism.queries import inputs
from asterism.queries import kmeans as queries
from asterism.queries.ratings import user_segments
from tests import brute_force


def make_1d_points(spark, xs):
    return create_local_frame(
        spark, [([float(x)],) for x in xs], "features array<double>"
    )


def make_model_df(spark, centers):
    rows = [(cluster_id, [float(x)]) for cluster_id, x in centers.items()]
    return create_local_frame(spark, rows, "cluster_id int, center array<double>")


def features(df):
    return brute_force.columns(df, "features")[0]


def check_model(rows, points):
    """Assert that cluster sizes and costs match brute force, and return the centers."""
    rows = sorted(rows)
    centers = np.array([row.center for row in rows])
    distances = brute_force.squared_distances(points, centers)
    labels = distances.argmin(axis=1)
    assert [row.cluster_id for row in rows] == list(range(len(rows)))
    assert [row.cluster_size for row in rows] == np.bincount(
        labels, None, len(rows)
    ).tolist()
    costs = np.bincount(labels, distances.min(axis=1), len(rows))
    assert [row.cost for row in rows] == pytest.approx(costs, abs=1e-9)
    assert {row.n_points for row in rows} == {len(points)}
    return centers


@pytest.mark.usefixtures("each_distance_path")
def test_assignment_breaks_ties_by_lowest_cluster_id(spark):
    model_df = make_model_df(spark, {7: 0, 4: 2, 9: 2, 1: 50})
    labelled_df = kmeans.assign_clusters(make_1d_points(spark, [0, 1, 3]), model_df)
    assert sorted(labelled_df.collect()) == [
        ([0.0], 7, 0.0),
        ([1.0], 4, 1.0),
        ([3.0], 4, 1.0),
    ]


def test_empty_model_returns_no_assignments(spark):
    assert kmeans.assign_clusters(
        make_1d_points(spark, [1]), make_model_df(spark, {})
    ).isEmpty()


def test_empty_cluster_keeps_its_center(spark):
    initial_df = make_model_df(spark, {3: 0, 5: 1, 8: 99})
    fitted_df = kmeans.lloyd_from_centers(
        make_1d_points(spark, [0, 2, 10, 12]), initial_df, 5
    )
    assert fitted_df.collect() == [
        (3, [1.0], 2, 2.0),
        (5, [11.0], 2, 2.0),
        (8, [99.0], 0, 0.0),
    ]


@pytest.mark.parametrize(
    ("xs", "k", "expected"),
    [
        ([], 3, []),
        ([5] * 9, 3, [5]),
        ([1, 2, 6], 1, [3]),
        ([0] * 3000 + [1, 1e3, 1e6, 1e9], 5, [0, 1, 1e3, 1e6, 1e9]),
    ],
)
def test_fit_returns_k_centers_capped_by_distinct_points(spark, xs, k, expected):
    model_df = kmeans.fit_kmeans(make_1d_points(spark, xs), k)
    assert sorted(row.center[0] for row in model_df.collect()) == expected


def test_weighted_points_are_equivalent_to_duplicate_rows(spark):
    points_df = make_1d_points(spark, [0] * 5 + [1, 4, 4, 9, 9, 9, 10])
    results = []
    for df, weight_col in (
        (points_df, None),
        (points_df.groupBy("features").count(), "count"),
    ):
        with cached_blocks(df, weight_col) as blocks:
            fits = kmeans.fit_models(blocks, [3])
            (score,) = selection.model_silhouettes(blocks, fits)
            results.append((blocks.n_points, fits[0].cost, score))
    assert results[0] == pytest.approx(results[1])


def test_fit_is_unchanged_after_cache_eviction(spark, odd_dir):
    repartitioned_df = inputs.feature_points(spark, odd_dir).repartition(3)
    with cached_blocks(repartitioned_df, keep_partitions=True) as blocks:
        (before,) = kmeans.fit_models(blocks, [4])
        spark.catalog.clearCache()
        (after,) = kmeans.fit_models(blocks, [4])
    assert after.centers == pytest.approx(before.centers)


def test_training_cost_is_comparable_to_spark_ml(spark, data_dir):
    points_df = inputs.pickups(spark, data_dir)
    vectors_df = points_df.withColumn("features", array_to_vector("features"))
    spark_ml_model = KMeans(k=10, seed=1, tol=0).fit(vectors_df)
    actual_cost = sum(row.cost for row in kmeans.fit_kmeans(points_df, 10).collect())
    assert actual_cost <= 1.1 * spark_ml_model.summary.trainingCost


def test_model_silhouette_matches_silhouette_of_labelled_points(spark, odd_dir):
    points_df = inputs.feature_points(spark, odd_dir)
    with cached_blocks(points_df) as blocks:
        fits = kmeans.fit_models(blocks, [4])
        scores = [
            selection.model_silhouettes(blocks, fits, sizes)[0]
            for sizes in (None, [10**6])
        ]
    labelled_df = kmeans.assign_clusters(
        points_df, kmeans.create_model_frame(spark, fits[0])
    )
    assert scores == pytest.approx(
        [silhouette.full_silhouette(labelled_df).first().silhouette] * 2
    )


def test_best_index_picks_first_on_tie_and_ranks_missing_scores_last():
    assert selection.best_index([None, -0.5, 0.3, 0.3]) == 2
    assert selection.best_index([None, None]) == 0


def test_fit_kmeans(spark, odd_dir):
    points = features(inputs.wide_points(spark, odd_dir))
    centers = check_model(queries.fit_kmeans(spark, odd_dir).collect(), points)
    assert len(centers) == 50
    assert brute_force.next_cost_reduction(points, centers) < 0.02


def test_initial_centers_are_distinct_and_outperform_uniform_sampling(spark, odd_dir):
    points = features(inputs.wide_points(spark, odd_dir))
    centers = check_model(
        queries.kmeans_parallel_seeding(spark, odd_dir).collect(), points
    )
    assert len(np.unique(centers, axis=0)) == 100
    uniform_samples = [
        np.random.default_rng(seed).permutation(points)[:100] for seed in range(5)
    ]
    assert brute_force.cost(points, centers) < min(
        brute_force.cost(points, sample) for sample in uniform_samples
    )


def test_restarts_flag_lowest_cost_run_as_best(spark, odd_dir):
    points = features(inputs.feature_points(spark, odd_dir))
    runs = queries.kmeans_restarts(spark, odd_dir).collect()
    assert [(run.run_no, len(run.centers)) for run in runs] == [
        (run_no, 6) for run_no in range(1, 6)
    ]
    assert [run for run in runs if run.is_best] == [min(runs, key=lambda run: run.cost)]
    for run in runs:
        assert run.cost == pytest.approx(brute_force.cost(points, run.centers))
        assert brute_force.next_cost_reduction(points, run.centers) < 0.02


def test_fit_on_sample_generalizes_to_full_dataset(spark, odd_dir):
    df = inputs.feature_points(spark, odd_dir)
    rows = kmeans.fit_on_sample(df, k=6, sample_size=300).collect()
    assert (
        brute_force.next_cost_reduction(features(df), check_model(rows, features(df)))
        < 0.05
    )
    assert sum(row.n_sampled for row in rows) == pytest.approx(300, abs=60)
    full_fit_rows = queries.kmeans_fit_on_sample(spark, odd_dir).collect()
    assert [row.n_sampled for row in full_fit_rows] == [
        row.cluster_size for row in full_fit_rows
    ]


def test_new_points_are_labelled_by_model_trained_on_earlier_batches(spark, odd_dir):
    df = inputs.feature_points(spark, odd_dir)
    ids, new_points = brute_force.columns(
        df.filter("batch_no = 3"), "point_id", "features"
    )
    rows = {
        row.point_id: row
        for row in queries.kmeans_label_new_points(spark, odd_dir).collect()
    }
    centers = np.unique([row.center for row in rows.values()], axis=0)
    assert set(rows) == set(ids)
    distances = brute_force.squared_distances(new_points, centers).min(axis=1)
    assert [rows[point_id].sq_distance for point_id in ids] == pytest.approx(distances)
    train_points = features(df.filter("batch_no < 3"))
    assert brute_force.lloyd_step(train_points, centers) == pytest.approx(
        centers, abs=0.05
    )


def test_reclustering_cross_tabulates_original_and_new_clusters(spark, odd_dir):
    points, original_labels = brute_force.columns(
        inputs.pickups(spark, odd_dir), "features", "cluster_id"
    )
    rows = queries.recluster_pickups(spark, odd_dir).collect()
    centers = {row.new_cluster_id: row.center for row in rows}
    new_labels = brute_force.nearest(
        points, [centers[cluster_id] for cluster_id in range(10)]
    )
    assert {row[:2]: row.n_points for row in rows} == Counter(
        zip(original_labels, new_labels, strict=True)
    )
    assert {row.cluster_id: row.given_size for row in rows} == Counter(original_labels)


def test_sweep_on_typed_table(spark, odd_dir):
    points = features(inputs.pickups(spark, odd_dir))
    rows = queries.kmeans_sweep(spark, odd_dir).collect()
    assert [(row.k, len(row.centers)) for row in rows] == [(8, 8), (9, 9), (10, 10)]
    for row in rows:
        exact_scores = brute_force.silhouettes(
            points, brute_force.nearest(points, row.centers)
        )
        assert row.silhouette == pytest.approx(exact_scores.mean())


def test_best_k_recovers_true_cluster_count(spark, odd_dir):
    assert queries.best_k(spark, odd_dir).first().k == 6


def test_user_segmentation_uses_best_k(spark, odd_dir):
    rating_counts = Counter(
        row[1:3] for row in inputs.reviews(spark, odd_dir).collect()
    )
    rows = user_segments(spark, odd_dir).collect()
    assert sorted(row.user_id for row in rows) == sorted(
        {user for user, _ in rating_counts}
    )
    for row in rows:
        assert row.profile == [
            rating_counts[row.user_id, rating] / row.n_reviews for rating in range(1, 6)
        ]

    profiles = np.array([r.profile for r in rows])
    labels = np.array([r.segment_id for r in rows])
    centers = [
        center for _, center in sorted({r.segment_id: r.center for r in rows}.items())
    ]
    best_k = rows[0].best_k
    silhouettes = rows[0].silhouettes
    assert brute_force.nearest(profiles, centers).tolist() == labels.tolist()
    assert best_k == 2 + np.argmax(silhouettes)
    assert max(silhouettes) == pytest.approx(
        brute_force.silhouettes(profiles, labels).mean()
    )
    assert brute_force.next_cost_reduction(profiles, centers) < 0.02


def test_restarts_use_distinct_initializations_and_can_reach_different_optima(
    spark, data_dir
):
    with cached_blocks(inputs.feature_points(spark, data_dir)) as blocks:
        initializations = seeding.seed_restart_centers(blocks, k=6, n_starts=5, seed=42)
    assert len({frozenset(map(tuple, centers)) for centers in initializations}) == 5

    uniform_rows = np.random.default_rng(0).random((600, 1, 2)).tolist()
    with cached_blocks(
        create_local_frame(spark, uniform_rows, "features array<double>")
    ) as blocks:
        assert (
            len({round(fit.cost, 6) for fit in kmeans.fit_restarts(blocks, 12, 5)}) == 5
        )


def test_sweep_is_unchanged_when_centers_are_batched(spark, odd_dir, monkeypatch):
    points_df = inputs.feature_points(spark, odd_dir)
    expected = selection.fit_and_score(points_df, range(2, 6), max_iter=2).collect()
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 330)
    assert (
        selection.fit_and_score(points_df, range(2, 6), max_iter=2).collect()
        == expected
    )


def test_number_of_centers_is_not_capped(spark):
    points_df = make_1d_points(spark, range(30))
    assert selection.fit_and_score(points_df, range(1000, 1011)).count() == 11
    model_df = make_model_df(spark, {x: x for x in range(12_000)})
    labelled_df = kmeans.with_centers(
        kmeans.assign_clusters(points_df, model_df), model_df
    )
    assert all(row.center == row.features for row in labelled_df.collect())
