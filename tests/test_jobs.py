"""End-to-end job tests covering return values, published outputs and argument validation."""

from itertools import combinations

import numpy as np
import pytest

from asterism import cli, frames
from asterism.frames import create_local_frame
from asterism.operators import merging
from asterism.plans import experiments, maintenance, sweeps
from asterism.plans.merge_clusters import run_merge_clusters
from asterism.plans.silhouette_report import run_silhouette_report
from asterism.plans.top_products import run_top_products
from asterism.queries import inputs, jobs
from asterism.queries.clusters import CLUSTER_SIZES_SQL
from asterism.queries.kmeans import KMEANS_SWEEP_RESUME_SQL
from asterism.queries.maintenance import MERGE_USER_STATS_SQL, UPSERT_LATEST_REVIEWS_SQL
from asterism.sources.results import read_result
from asterism.sources.stored import StoredTable
from asterism.sources.tables import read_table
from asterism.sources.text import read_clustered_points
from tests import brute_force
from tests.comparison import assert_matches_sql
from tests.failures import SimulatedCrash, crash_at_commit


@pytest.fixture(scope="module")
def point_files(spark, odd_dir):
    return inputs.prepare_text_files(spark, odd_dir, "point_lines")


def test_top_products_publishes_every_stage(spark, odd_dir, tmp_path):
    input_path = inputs.prepare_text_files(spark, odd_dir, "review_lines")
    top_products = run_top_products(
        spark, input_path, str(tmp_path), n=3, num_partitions=2
    ).collect()
    summary = read_result(spark, f"{tmp_path}/summary", "json").first()
    scores = read_result(spark, f"{tmp_path}/product_scores").collect()
    assert summary.n_lines == read_table(spark, odd_dir, "review_lines").count()
    assert (
        summary.n_reviews
        == read_result(spark, f"{tmp_path}/normalized_ratings").count()
    )
    assert (
        summary.n_rejected == read_result(spark, f"{tmp_path}/input/quarantine").count()
    )
    assert [row[1:] for row in top_products] == sorted(
        scores, key=lambda row: (-row[1], row[0])
    )[:3]


def test_both_silhouette_scores_use_published_sample(spark, odd_dir, tmp_path):
    input_path = inputs.prepare_text_files(spark, odd_dir, "clustered_lines")
    report = run_silhouette_report(spark, input_path, str(tmp_path), k=10, t=40).first()
    population, sample = (
        brute_force.columns(
            read_result(spark, f"{tmp_path}/{name}"), "features", "cluster_id"
        )
        for name in ("input/table", "sample")
    )
    n_lines = read_table(spark, odd_dir, "clustered_lines").count()
    assert report[:3] == (
        len(population[0]),
        n_lines - len(population[0]),
        len(sample[0]),
    )
    assert report.n_sampled == pytest.approx(201, abs=60)
    expected_approx = brute_force.silhouettes(*population, sample, t=40).mean()
    assert report.approx_silhouette == pytest.approx(expected_approx)
    assert report.sample_silhouette == pytest.approx(
        brute_force.silhouettes(*sample).mean()
    )
    assert min(report.approx_ms, report.sample_ms) > 0


def test_sweep_fits_scores_and_times_every_k(spark, point_files, tmp_path):
    sweep = sweeps.run_kmeans_sweep(
        spark, point_files, str(tmp_path), 5, 3, 20, 420, 3
    ).collect()
    (points,) = brute_force.columns(
        read_result(spark, f"{tmp_path}/input/table"), "features"
    )
    assert [(row.k, len(row.centers)) for row in sweep] == [(5, 5), (6, 6), (7, 7)]
    assert read_result(spark, f"{tmp_path}/summary", "json").first().read_ms > 0
    for row in sweep:
        exact_scores = brute_force.silhouettes(
            points, brute_force.nearest(points, row.centers)
        )
        assert row.n_points == len(points)
        assert row.cost == pytest.approx(brute_force.cost(points, row.centers))
        assert row.silhouette == pytest.approx(exact_scores.mean(), abs=0.08)
        assert brute_force.next_cost_reduction(points, row.centers) < 0.02
        assert min(row.clustering_ms, row.silhouette_ms) > 0


def test_choose_k_output_is_valid_silhouette_report_input(spark, point_files, tmp_path):
    best_model = sweeps.run_choose_k(
        spark, point_files, str(tmp_path), 2, 7, 20, 3000
    ).collect()
    best_k = best_model[0].best_k
    silhouettes = best_model[0].silhouettes
    assert best_k == len(best_model) == 2 + np.argmax(silhouettes)
    models = sorted(read_result(spark, f"{tmp_path}/models").collect())
    assert [row.silhouette for row in models] == silhouettes

    clustering_path = f"{tmp_path}/clustering"
    clustering_df = read_clustered_points(spark, clustering_path)
    points, labels = brute_force.columns(clustering_df, "features", "cluster_id")
    assert (
        brute_force.nearest(points, [row.center for row in best_model]).tolist()
        == labels.tolist()
    )
    assert np.bincount(labels).tolist() == [row.cluster_size for row in best_model]
    report = run_silhouette_report(
        spark, clustering_path, f"{tmp_path}/check", best_k, t=3000
    ).first()
    assert (report.n_points, report.n_rejected) == (best_model[0].n_points, 0)
    assert report.approx_silhouette == pytest.approx(max(silhouettes))


def test_sweep_resumes_after_partial_write(spark, odd_dir, tmp_path):
    initial_centers = inputs.start_centers(spark, odd_dir, 4, 5, 6, 7)
    args = (inputs.feature_points(spark, odd_dir), initial_centers, str(tmp_path), 10)
    with crash_at_commit(commit=3), pytest.raises(SimulatedCrash):
        sweeps.run_resumable_sweep(*args)
    table = StoredTable(spark, str(tmp_path))
    committed_paths = table.paths()
    assert table.labels() == [4, 5]

    results_df = sweeps.run_resumable_sweep(*args)
    assert (table.labels(), table.paths()[:2]) == ([4, 5, 6, 7], committed_paths)
    assert_matches_sql(results_df.drop("centers"), KMEANS_SWEEP_RESUME_SQL, odd_dir)


def test_scalability_table_has_one_row_per_configuration(spark, odd_dir):
    rows = jobs.sweep_scalability_table(spark, odd_dir).collect()
    n_lines = read_table(spark, odd_dir, "point_lines").count()
    assert (
        len({(row.num_partitions, row.k, row.budget) for row in rows})
        == len(rows)
        == 12
    )
    assert {(row.executors, row.n_points + row.n_rejected) for row in rows} == {
        (1, n_lines)
    }
    assert len({row.n_points for row in rows}) == 1
    assert all(
        min(row.read_ms, row.clustering_ms, row.silhouette_ms) > 0 for row in rows
    )
    assert all(0.5 < row.silhouette <= 1 for row in rows)


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("top-products", "there is no input"),
        ("top-products --top 0", "n must be"),
        ("top-products --partitions 0", "num_partitions must be"),
        ("silhouette-report --k 0 --t 5", "k must be"),
        ("silhouette-report --k 3 --t 0", "t must be"),
        ("kmeans-sweep --k-start 1 --n-values 3", "k_start must be"),
        ("kmeans-sweep --k-start 5 --n-values 3 --budget 6", "budget must be"),
        ("kmeans-sweep --k-start 5 --n-values 3 --seed -1", "seed must be"),
        ("choose-k --k-start 2 --n-values 0", "n_values must be"),
    ],
)
@pytest.mark.usefixtures("spark")
def test_cli_fails_fast_on_invalid_arguments(tmp_path, capsys, command, complaint):
    with pytest.raises(SystemExit, match="2"):
        cli.main([*command.split(), f"{tmp_path}/absent", f"{tmp_path}/output"])
    assert complaint in capsys.readouterr().err
    assert not any(tmp_path.iterdir())


@pytest.mark.usefixtures("spark")
def test_cli_runs_job_and_locates_result(tmp_path, capsys):
    (tmp_path / "reviews.csv").write_text("good,U,5\npoor,U,1\n")
    cli.main(
        ["top-products", f"{tmp_path}/reviews.csv", f"{tmp_path}/output", "--top", "1"]
    )
    stdout = capsys.readouterr().out
    assert "good" in stdout and "poor" not in stdout
    cli.main(["locate", f"{tmp_path}/output/top_products"])
    (file,) = tmp_path.joinpath(capsys.readouterr().out.strip()).glob("*.csv")
    assert file.read_text() == "position,product_id,max_norm_rating\n1,good,2.0\n"


def test_sweep_with_zero_time_budget_commits_one_k_per_run(spark, odd_dir, tmp_path):
    command = ["resumable-sweep", f"{odd_dir}/feature_points.parquet", str(tmp_path)]
    command += [
        "--starts",
        f"{odd_dir}/start_centers.parquet",
        "--dimension=8",
        "--minutes=0",
    ]
    for expected_k_values in ([2], [2, 4]):
        cli.main(command)
        assert StoredTable(spark, str(tmp_path)).labels() == expected_k_values


@pytest.mark.usefixtures("as_if_huge")
def test_batch_partitions_are_merged_incrementally(spark, odd_dir, tmp_path):
    reviews_df = read_table(spark, odd_dir, "reviews")
    landing_dir = f"{tmp_path}/inbox"
    for batch_filter in ("batch_no > 0", "batch_no <= 0"):
        reviews_df.filter(batch_filter).write.partitionBy("batch_no").parquet(
            landing_dir, mode="append"
        )
        cli.main(["merge-deliveries", landing_dir, str(tmp_path)])
    stats_table = maintenance.user_stats_table(spark, f"{tmp_path}/user_stats")
    latest_table = maintenance.latest_reviews_table(spark, f"{tmp_path}/latest_reviews")
    assert_matches_sql(stats_table.read(), MERGE_USER_STATS_SQL, odd_dir)
    assert_matches_sql(latest_table.read(), UPSERT_LATEST_REVIEWS_SQL, odd_dir)
    assert len(stats_table.paths()) > 1 and len(latest_table.paths()) > 1
    assert_matches_sql(
        read_result(spark, stats_table.folder), MERGE_USER_STATS_SQL, odd_dir
    )
    assert_matches_sql(
        read_result(spark, latest_table.folder), UPSERT_LATEST_REVIEWS_SQL, odd_dir
    )


def test_cli_publishes_catalog_query_result(spark, odd_dir, tmp_path):
    cli.main(["query", "cluster_sizes", odd_dir, str(tmp_path)])
    assert_matches_sql(read_result(spark, str(tmp_path)), CLUSTER_SIZES_SQL, odd_dir)


def test_each_scalability_run_appends_rows(spark, point_files, tmp_path):
    for n_rows in (1, 2):
        args = (spark, point_files, str(tmp_path), 2, 1, [2], [100])
        assert experiments.run_scalability_experiment(*args).count() == n_rows


@pytest.mark.usefixtures("spark")
def test_cli_prints_top_products_without_truncation(tmp_path, capsys):
    products = [f"{'long' * 20}{number:03d}" for number in range(150)]
    (tmp_path / "reviews.csv").write_text(
        "".join(f"{product},U,5\n" for product in products)
    )
    cli.main(
        [
            "top-products",
            f"{tmp_path}/reviews.csv",
            f"{tmp_path}/output",
            "--top",
            "130",
        ]
    )
    lines = capsys.readouterr().out.splitlines()[1:]
    assert [line.split("\t")[1] for line in lines] == products[:130]


def test_saved_model_labels_new_points_with_matching_dimension(spark, tmp_path):
    (tmp_path / "train.txt").write_text("0 0\n0 2\n10 0\n10 2\n")
    # Most of the new lines deliberately do not match the model's dimension.
    (tmp_path / "new.txt").write_text("1 1\n9 1\n1\n2\n3\n")
    cli.main(["fit", f"{tmp_path}/train.txt", f"{tmp_path}/saved", "--k", "2"])
    cli.main(
        [
            "label",
            f"{tmp_path}/new.txt",
            f"{tmp_path}/out",
            "--model",
            f"{tmp_path}/saved",
        ]
    )
    centers = dict(
        row[:2] for row in read_result(spark, f"{tmp_path}/saved/model").collect()
    )
    output_rows = read_clustered_points(spark, f"{tmp_path}/out/clustering").collect()
    assert [(row.features, centers[row.cluster_id]) for row in output_rows] == [
        ([1, 1], [0, 1]),
        ([9, 1], [10, 1]),
    ]
    assert read_result(spark, f"{tmp_path}/out/input/quarantine").count() == 3


def test_cluster_merging_matches_brute_force_at_every_stage(spark, tmp_path):
    rng = np.random.default_rng(0)
    labels = np.repeat([-3, 2, 5, *range(10, 22)], [2, 1, 3, *rng.integers(1, 9, 12)])
    points = rng.normal(size=(len(labels), 3)) + 9 * (labels % 3)[:, None]
    points[:6] = 0
    rows = zip(points.tolist(), labels.tolist(), strict=True)
    clustering_df = create_local_frame(
        spark, rows, "features array<double>, cluster_id int"
    )
    stages = run_merge_clusters(clustering_df, str(tmp_path)).collect()

    def compute_cost(assignments):
        return sum(
            points[assignments == label].var(axis=0).sum() * sum(assignments == label)
            for label in np.unique(assignments)
        )

    assert [stage.n_clusters for stage in stages] == list(range(15, 1, -1))
    best_pair = (None, None)
    for stage in stages:
        assert (stage.kept_id, stage.merged_id) == best_pair
        assert stage.cost == pytest.approx(compute_cost(labels))
        assert stage.silhouette == pytest.approx(
            brute_force.silhouettes(points, labels).mean()
        )
        assert stage.is_best == (
            stage.silhouette == max(row.silhouette for row in stages)
        )
        if stage.is_best:
            output_rows = read_result(spark, f"{tmp_path}/points").collect()
            assert sorted(output_rows) == sorted(
                zip(points.tolist(), labels.tolist(), strict=True)
            )
        pairs = combinations(np.unique(labels), 2)
        best_pair = min(
            pairs,
            key=lambda pair: compute_cost(np.where(labels == pair[1], pair[0], labels)),
        )
        labels = np.where(labels == best_pair[1], best_pair[0], labels)


@pytest.mark.parametrize("has_ties", [False, True])
def test_distributed_merge_above_broadcast_limit_matches_driver_merge(
    spark, tmp_path, monkeypatch, has_ties
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 3))
    labels = rng.integers(-4, 10, 60)
    if has_ties:
        points = np.array(
            [[0], [0], [0], [0], [8], [9], [10], [11], [30], [31], [50], [50]], float
        )
        labels = rng.permutation(len(points)) - 4
    rows = zip(points.tolist(), labels.tolist(), strict=True)
    clustering_df = create_local_frame(
        spark, rows, "features array<double>, cluster_id int"
    )
    expected = run_merge_clusters(clustering_df, f"{tmp_path}/small").collect()

    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 150)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}
    clustering_df = frames.with_spark_conf(clustering_df, small_batch_conf)
    assert not isinstance(merging.Clusters.of(clustering_df).centroids, np.ndarray)
    stages = run_merge_clusters(clustering_df, f"{tmp_path}/large").collect()
    assert sorted(map(tuple, stages)) == [
        pytest.approx(tuple(row)) for row in sorted(expected)
    ]
    driver_df, distributed_df = (
        read_result(spark, f"{tmp_path}/{run}/points") for run in ("small", "large")
    )
    assert sorted(driver_df.collect()) == sorted(distributed_df.collect())
