"""Tests for the physical plan properties that job scalability depends on."""

import re
import uuid
from unittest import mock

import pytest

from asterism import frames
from asterism.operators import backtest, bias, skew
from asterism.plans import sweeps
from asterism.plans.rating_history import RatingHistory
from asterism.queries import clusters, files, kmeans, ratings, silhouettes
from asterism.sources import formats, stored
from tests.comparison import assert_matches_sql


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        silhouettes.point_silhouettes,
        silhouettes.silhouette_score,
        silhouettes.misplaced_points,
        clusters.cluster_distance_sums,
        clusters.stratified_sample,
        kmeans.assign_clusters,
    ],
)
def test_points_are_scored_in_one_scan_without_shuffle_or_cross_join(
    spark, data_dir, query
):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert not any(
        node in plan for node in ("ShuffleQueryStage", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    "query",
    [
        ratings.max_normalized_ratings,
        files.review_file_audit,
        files.point_file_audit,
        silhouettes.point_silhouettes,
        silhouettes.compare_clusterings,
    ],
)
def test_plan_has_no_python_udfs_or_higher_order_functions(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert "Python" not in plan and "lambdafunction" not in plan


@pytest.mark.parametrize(
    ("broadcast_bytes", "hashed_bytes", "join"),
    [
        (10**6, 0, "BroadcastHashJoin"),
        (0, 10**6, "ShuffledHashJoin"),
        (0, 0, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_measured_user_stats_size(
    spark, data_dir, monkeypatch, broadcast_bytes, hashed_bytes, join
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "MAX_HASHED_BYTES", hashed_bytes)
    normalized_df = ratings.normalized_ratings(spark, data_dir)
    plan = get_executed_plan(normalized_df)
    assert re.search(r"\w+Join", plan).group() == join
    assert "Window" not in plan
    assert_matches_sql(normalized_df, ratings.NORMALIZED_RATINGS_SQL, data_dir)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_executed_plan(ratings.user_rating_stats(spark, data_dir))
    assert "In(rating" in plan.split("PushedFilters")[1]
    assert "ReadSchema: struct<product_id:string,user_id:string,rating:double>" in plan


def test_monthly_top_products_apply_group_limit_before_shuffle(spark, data_dir):
    plan = get_executed_plan(ratings.top_products_by_month(spark, data_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_max_normalized_ratings_use_one_join_and_partial_aggregation(spark, data_dir):
    plan = get_executed_plan(ratings.max_normalized_ratings(spark, data_dir))
    assert len(re.findall(r"\w+Join", plan)) == 1 and "partial_min" in plan


def test_merge_on_read_does_not_sort_or_shuffle_unchanged_rows(spark, tmp_path):
    table = stored.StoredTable(
        spark, str(tmp_path), combine=stored.upsert_by_max(["id"], "value")
    )
    with mock.patch.object(stored, "SMALL_TABLE_BYTES", 0):
        for label, n in enumerate([5000, 3]):
            table.merge(spark.range(n).selectExpr("id", f"{label} AS value"), label)
    unchanged_plan, _, changed_plan = get_executed_plan(table.read()).partition(
        "Aggregate"
    )
    assert "LeftAnti" in unchanged_plan and "LeftSemi" in changed_plan
    assert "Sort " not in unchanged_plan and "ShuffleQueryStage" not in unchanged_plan


def test_user_lookup_skips_most_rating_history_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(formats.PARQUET_OPTIONS, "parquet.block.size", 20_000)
    history = RatingHistory(spark, str(tmp_path))
    columns = (
        "string(id % 7) AS product_id",
        "md5(string(id)) AS user_id",
        "5D AS rating",
    )
    reviews_df = spark.range(100_000).selectExpr(*columns)
    history.add_ratings(reviews_df, label=0)
    ratings_df = history.ratings.read()
    matched_df = ratings_df.filter(
        ratings_df.user_id.isin([row.user_id for row in reviews_df.head(20)])
    )
    assert len(matched_df.collect()) == 20
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 30_000


def test_loading_point_files_for_sweep_shuffles_once(spark, tmp_path):
    (tmp_path / "points.txt").write_text("1 2\n" * 1234)
    sc = spark.sparkContext
    sc.setJobGroup(str(tmp_path), "load")
    try:
        with sweeps.read_point_files(
            spark, f"{tmp_path}/points.txt", f"{tmp_path}/out", 3
        ) as loaded:
            assert loaded[1].n_tasks == 3
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(tmp_path)))
    stages = {stage for job in jobs for stage in job.stageIds}
    assert (
        1234
        <= sum(store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages)
        < 1300
    )


def measure_shuffle_writes(spark, action):
    """Run ``action`` and return the total shuffle bytes and rows written by its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    attempts = [store.lastStageAttempt(stage) for stage in stages]
    return {
        "bytes": sum(attempt.shuffleWriteBytes() for attempt in attempts),
        "rows": sum(attempt.shuffleWriteRecords() for attempt in attempts),
    }


def make_sparse_reviews(spark, n_reviews, n_deliveries=1):
    """Generate synthetic reviews with long IDs, about five per user and ten per product."""
    return spark.range(n_reviews).selectExpr(
        f"md5(string(pmod(xxhash64(id, 1), {n_reviews // 10}))) AS product_id",
        f"md5(string(pmod(xxhash64(id, 2), {n_reviews // 5}))) AS user_id",
        "double(1 + pmod(xxhash64(id, 3), 5)) AS rating",
        f"int(id % {n_deliveries}) AS batch_no",
    )


def test_bias_fit_iteration_shuffles_at_most_16_bytes_per_review(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 10_000)
    reviews_df = make_sparse_reviews(spark, 30_000)
    one_iter_bytes, two_iter_bytes = (
        measure_shuffle_writes(
            spark, lambda n=n: bias.fit_product_effects(reviews_df, n).collect()
        )["bytes"]
        for n in (1, 2)
    )
    assert 0 < two_iter_bytes - one_iter_bytes <= 16 * 30_000


def test_backtest_does_not_reshuffle_reviews_per_batch(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 10_000)
    reviews_df = make_sparse_reviews(spark, 30_000, n_deliveries=24)
    metrics = measure_shuffle_writes(
        spark, lambda: backtest.backtest_product_scores(reviews_df).collect()
    )
    # Allow two shuffles of the reviews and four of aggregates with at most one row per review.
    assert 0 < metrics["rows"] <= 6 * 30_000
