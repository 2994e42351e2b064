"""Quality checks for the built-in k-means fits and silhouette estimates on the supplied tables."""

from unittest import mock

import numpy as np
import pytest

from asterism.plans import sweeps
from asterism.queries import files, inputs, jobs, kmeans
from tests import brute_force


def scatter(points):
    return brute_force.cost(points, [points.mean(axis=0)])


def exact_silhouette(points, labels):
    clusters = [points[labels == label] for label in np.unique(labels)]
    mean_sq_dists = brute_force.squared_distances(
        points, [cluster.mean(axis=0) for cluster in clusters]
    )
    mean_sq_dists += [cluster.var(axis=0).sum() for cluster in clusters]
    is_assigned = labels[:, None] == np.unique(labels)
    a = mean_sq_dists[is_assigned]
    b = np.where(is_assigned, np.inf, mean_sq_dists).min(axis=1)
    return np.mean((b - a) / np.maximum(a, b))


def spy_on(module, name):
    return mock.patch.object(module, name, wraps=getattr(module, name))


@pytest.fixture(scope="module")
def line_points(spark, larger_data_dir):
    return brute_force.columns(
        files.load_point_files(spark, larger_data_dir), "features"
    )[0]


@pytest.mark.parametrize(
    ("query", "table", "total", "share"),
    [
        (kmeans.fit_kmeans, inputs.wide_points, sum, 0.4),
        (kmeans.kmeans_restarts, inputs.feature_points, min, 0.3),
        (kmeans.recluster_pickups, inputs.pickups, sum, 0.2),
    ],
)
def test_fit_cost_is_well_below_single_cluster_cost(
    spark, larger_data_dir, query, table, total, share
):
    (points,) = brute_force.columns(table(spark, larger_data_dir), "features")
    (costs,) = brute_force.columns(query(spark, larger_data_dir), "cost")
    assert total(costs) < share * scatter(points)


def test_model_generalizes_to_new_points(spark, larger_data_dir):
    points_df = inputs.feature_points(spark, larger_data_dir)
    points, batch_nos = brute_force.columns(points_df, "features", "batch_no")
    is_new = batch_nos == batch_nos.max()
    labelled_df = kmeans.kmeans_label_new_points(spark, larger_data_dir)
    baseline_cost = brute_force.cost(points[is_new], [points[~is_new].mean(axis=0)])
    assert (
        brute_force.columns(labelled_df, "sq_distance")[0].sum() < 0.8 * baseline_cost
    )


def test_report_samples_500_per_cluster_and_approximates_exact_silhouette(
    spark, larger_data_dir
):
    points_df = files.load_clustered_files(spark, larger_data_dir)
    points, labels = brute_force.columns(points_df, "features", "cluster_id")
    report = jobs.silhouette_report_job(spark, larger_data_dir).first()
    assert report.n_points == len(points)
    assert report.n_sampled == pytest.approx(
        np.bincount(labels).clip(max=500).sum(), abs=200
    )
    assert report.approx_silhouette == pytest.approx(
        exact_silhouette(points, labels), abs=0.03
    )


def test_sweep_converges_with_accurate_silhouettes_for_k_5_to_7(
    spark, larger_data_dir, line_points
):
    with spy_on(sweeps, "sweep_blocks") as sweep_blocks_spy:
        rows = jobs.kmeans_sweep_job(spark, larger_data_dir).collect()
    assert (
        sweep_blocks_spy.call_args.args[1:4] == (range(5, 8), 20, 3000)
        and len(rows) == 3
    )
    for row in rows:
        exact = exact_silhouette(
            line_points, brute_force.nearest(line_points, row.centers)
        )
        assert row.silhouette == pytest.approx(exact, abs=0.08)
        assert brute_force.next_cost_reduction(line_points, row.centers) < 0.02


def test_selected_model_converges_with_accurate_silhouette(
    spark, larger_data_dir, line_points
):
    with spy_on(sweeps, "sweep_range") as sweep_range_spy:
        rows = jobs.choose_k_job(spark, larger_data_dir).collect()
    assert sweep_range_spy.call_args.args[:4] == (2, 7, 20, 3000)
    centers = [row.center for row in rows]
    exact = exact_silhouette(line_points, brute_force.nearest(line_points, centers))
    assert max(rows[0].silhouettes) == pytest.approx(exact, abs=0.08)
    assert brute_force.next_cost_reduction(line_points, centers) < 0.02


def test_training_and_new_files_cover_all_points(spark, larger_data_dir, line_points):
    rows = sorted(jobs.fit_and_label_job(spark, larger_data_dir).collect())
    centers = [row.center for row in rows]
    sizes = np.bincount(brute_force.nearest(line_points, centers), minlength=6)
    assert [row.train_size + row.new_size for row in rows] == sizes.tolist()
    assert rows[0].n_new == sum(row.new_size for row in rows) > 0
    assert rows[0].n_train == len(line_points) - rows[0].n_new
    cost = sum(row.train_cost + row.new_cost for row in rows)
    assert cost == pytest.approx(brute_force.cost(line_points, centers))
    assert cost < scatter(line_points) / 2
