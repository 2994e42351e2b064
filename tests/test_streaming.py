"""Tests for exactly-once processing when a stream is interrupted between writes."""

from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.conf import RuntimeConfig

from asterism.frames import create_local_frame
from asterism.queries import inputs
from asterism.queries import streams as queries
from asterism.sources.text import stream_lines
from asterism.streaming import clusters, reviews, sink
from tests import brute_force
from tests.comparison import assert_matches_sql
from tests.failures import crash_at_commit


@pytest.fixture
def restarts(monkeypatch):
    """Restart each failed stream once and return the list that records the failures."""
    failures, start_stream = [], sink.start_stream

    def start_with_retry(*args):
        query = start_stream(*args)
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            failures.append(exc)
            return start_stream(*args)
        return query

    for module in (reviews, clusters, sink):
        monkeypatch.setattr(module, "start_stream", start_with_retry)
    return failures


@pytest.mark.parametrize(
    ("name", "commit"),
    [
        ("stream_review_files", 6),
        ("stream_top_products", 4),
        ("stream_normalized_reviews", 4),
        ("stream_daily_ratings", 2),
        ("stream_cluster_moments", 2),
        ("stream_stratified_sample", 4),
        ("stream_assign_point_files", 6),
        ("stream_silhouette_drift", 3),
    ],
)
@pytest.mark.parametrize("is_recorded", [False, True])
def test_recovers_from_crash_at_last_commit_of_batch(
    spark, odd_dir, restarts, name, commit, is_recorded
):
    with crash_at_commit(commit, is_recorded):
        result_df = getattr(queries, name)(spark, odd_dir)
    assert len(restarts) == 1
    assert_matches_sql(result_df, getattr(queries, f"{name.upper()}_SQL"), odd_dir)


def test_streaming_kmeans_recovers_from_mid_batch_crash(spark, odd_dir, restarts):
    points_df = inputs.feature_points(spark, odd_dir)
    points, batch_nos = brute_force.columns(points_df, "features", "batch_no")
    centers_df = inputs.start_centers(spark, odd_dir, 6).orderBy("cluster_id")
    (centers,) = brute_force.columns(centers_df, "center")
    labels = np.full(len(points), -1)
    for batch_no in np.unique(batch_nos):
        labels[batch_nos == batch_no] = brute_force.nearest(
            points[batch_nos == batch_no], centers
        )
        for label in set(labels) - {-1}:
            centers[label] = points[labels == label].mean(axis=0)

    with crash_at_commit(commit=5):
        model = sorted(queries.stream_kmeans(spark, odd_dir).collect())
    assert len(restarts) == 1
    assert np.array([row.center for row in model]) == pytest.approx(centers)
    assert [row.n_points for row in model] == np.bincount(labels, minlength=6).tolist()


def test_running_ingest_processes_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = reviews.ReviewIngest(spark, str(tmp_path / "output"))
    query = job.start(
        stream_lines(spark, str(input_dir), max_files=1), interval="0 seconds"
    )
    try:
        # The second line is deliberately malformed.
        for file_index, content in enumerate(["P,U,5\nP;U;4\n", "Q,U,2\n"]):
            (tmp_path / "upload").write_text(content)
            (tmp_path / "upload").rename(input_dir / f"{file_index}.csv")
            query.processAllAvailable()
    finally:
        query.stop()
    job.start(stream_lines(spark, str(input_dir))).awaitTermination()
    assert job.user_stats.read().collect() == [("U", 7.0, 2, 3.5)]
    assert job.reviews.read().count() == 2
    assert [row.reason for row in job.quarantine.read().collect()] == ["too_few_fields"]


def test_closed_batch_rejects_late_points_but_allows_replay(spark, tmp_path):
    def make_batch(batch_no, value):
        return create_local_frame(
            spark, [(batch_no, [value])], "batch_no int, features array<double>"
        )

    centers_df = create_local_frame(
        spark, [(0, [0.0])], "cluster_id int, center array<double>"
    )
    job = clusters.StreamingKMeans(centers_df, str(tmp_path), dimension=1)
    for _ in range(2):
        job.apply(make_batch(5, 2.0), batch_id=0)
    for batch_no in (5, 4):
        with pytest.raises(ValueError, match=f"delivery {batch_no}, which is closed"):
            job.apply(make_batch(batch_no, 8.0).union(make_batch(6, 8.0)), batch_id=1)
    assert job.model.read().select("center", "n_points").collect() == [([2.0], 1)]


def test_single_review_joins_only_its_user_and_leaks_no_temp_tables(
    spark, odd_dir, tmp_path
):
    job = reviews.NormalizedReviews(spark, str(tmp_path))
    history_df = inputs.reviews(spark, odd_dir)
    job.apply(history_df, batch_id=0)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    lookup_sizes = []
    lookup_join = reviews.lookup_join

    def spy_lookup_join(df, lookup, *args):
        lookup_sizes.append(lookup.frame.count())
        return lookup_join(df, lookup, *args)

    review_df = create_local_frame(
        spark, [("P", history_df.first().user_id, 5.0, 0, 99)], history_df.schema
    )
    with mock.patch.object(reviews, "lookup_join", spy_lookup_join):
        job.apply(review_df, batch_id=1)
    assert lookup_sizes == [1] and set(checkpoint_dir.iterdir()) == paths_before


def test_streaming_aggregation_does_not_modify_caller_session_config(spark, odd_dir):
    partition_counts = []
    original_set = RuntimeConfig.set

    def spy_set(conf, key, value):
        original_set(conf, key, value)
        partition_counts.append(spark.conf.get("spark.sql.shuffle.partitions"))

    with mock.patch.object(RuntimeConfig, "set", spy_set):
        queries.stream_daily_ratings(spark, odd_dir)
    assert set(partition_counts) == {"8"}
