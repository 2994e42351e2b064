"""Tests for published results and stored tables, including failure recovery and idempotency."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from asterism import frames
from asterism.frames import collect_or_materialize, create_local_frame, materialize
from asterism.operators.products import max_normalized_ratings
from asterism.plans import maintenance
from asterism.queries import inputs
from asterism.queries.maintenance import UPSERT_LATEST_REVIEWS_SQL
from asterism.sources import folders, stored
from asterism.sources.results import (
    read_result,
    result_path,
    superseded_paths,
    write_result,
)
from asterism.sources.stored import StoredTable, upsert_by_max
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.failures import SimulatedCrash, crash_at_commit
from tests.odd_tables import EDGE_CASE_IDS

SCHEMA = "key string, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), SCHEMA, upsert_by_max(["key"], "value"))


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_edge_case_values_round_trip_in_every_format(spark, tmp_path, file_format):
    rows = [(value, 1 / 3, value) for value in EDGE_CASE_IDS] + [
        (None, None, "after nulls")
    ]
    df = create_local_frame(spark, rows, "first string, score double, last string")
    assert write_result(df, str(tmp_path), file_format).collect() == rows


def test_uncommitted_write_leaves_previous_version_readable(spark, table):
    table.merge(create_local_frame(spark, [("a", 1)], SCHEMA), label=1)
    updates_df = create_local_frame(spark, [("a", 2), ("b", 3)], SCHEMA)
    with crash_at_commit(commit=1), pytest.raises(SimulatedCrash):
        table.merge(updates_df, label=2)
    assert (table.labels(), table.read().collect()) == ([1], [("a", 1)])
    assert table.merge(updates_df, label=2)
    assert sorted(table.read().collect()) == [("a", 2), ("b", 3)]


def test_writes_are_idempotent_per_label(spark, table):
    assert table.append(create_local_frame(spark, [("a", 1)], SCHEMA), label=-7)
    for write in (table.append, table.merge, table.replace):
        assert not write(create_local_frame(spark, [("a", 9)], SCHEMA), label=-7)
    assert table.read().collect() == [("a", 1)]


def test_large_table_defers_compaction_until_deltas_reach_threshold(
    spark, table, monkeypatch
):
    monkeypatch.setattr(stored, "SMALL_TABLE_BYTES", 0)
    path_counts = []
    for label, n in enumerate([9000, 10, 6000, 10]):
        df = spark.range(n).select(
            F.md5(F.col("id").cast("string")), F.lit(label).cast("bigint")
        )
        table.merge(df.toDF("key", "value"), label)
        assert table.read().filter(F.col("value") == label).count() == n
        assert table.read().count() == 9000
        path_counts.append(len(table.paths()))
    assert (path_counts, len(table.superseded_paths())) == ([1, 2, 3, 1], 3)


def test_write_result_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for n in (1, 2):
        write_result(spark.range(n), str(tmp_path))
    assert read_result(spark, str(tmp_path)).count() == 2
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_reading_unpublished_result_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_result(spark, str(tmp_path))


def test_upsert_handles_out_of_order_batches(spark, odd_dir, tmp_path):
    reviews_df = inputs.reviews(spark, odd_dir)
    table = maintenance.latest_reviews_table(spark, str(tmp_path))
    applied_batches = [
        maintenance.upsert_latest_reviews(
            table, {batch_no: reviews_df.filter(f"batch_no = {batch_no}")}
        )
        for batch_no in (9, 0, 4, 9, -1, 3)
    ]
    assert applied_batches == [[9], [0], [4], [], [-1], [3]]
    assert_matches_sql(table.read(), UPSERT_LATEST_REVIEWS_SQL, odd_dir)


@pytest.mark.parametrize("commit", [2, 4])
def test_refresh_recovers_from_crash_and_is_idempotent(
    spark, odd_dir, tmp_path, commit
):
    reviews_df = inputs.reviews(spark, odd_dir)
    output_dir = str(tmp_path)
    maintenance.store_product_scores(reviews_df, 4, output_dir)
    with crash_at_commit(commit), pytest.raises(SimulatedCrash):
        maintenance.refresh_product_scores(reviews_df, 9, output_dir)
    # The retry does not need the earlier batches as input.
    changes = maintenance.refresh_product_scores(
        reviews_df.filter("batch_no > 4"), 9, output_dir
    ).collect()
    scores_table = maintenance.product_scores_table(spark, output_dir)
    expected = max_normalized_ratings(reviews_df).collect()
    assert_same_rows(scores_table.read().drop("batch_no").collect(), expected)

    paths = scores_table.paths()
    assert_same_rows(
        maintenance.refresh_product_scores(reviews_df, 9, output_dir).collect(), changes
    )
    assert scores_table.paths() == paths
    with pytest.raises(ValueError, match="newer"):
        maintenance.refresh_product_scores(reviews_df, 4, output_dir)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_non_local_master_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


@pytest.mark.usefixtures("as_if_huge")
def test_collects_only_dataframes_within_size_limit(spark):
    assert [collect_or_materialize(spark.range(n)).isLocal() for n in (2, 10, 100)] == [
        True,
        True,
        False,
    ]


def test_summary_with_few_oversized_rows_is_not_collected(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 1 << 20)
    for length, is_local in ((100, True), (100_000, False)):
        summary_df = spark.range(3).select(F.array_repeat("id", length).alias("center"))
        assert collect_or_materialize(summary_df).isLocal() == is_local


def test_summary_with_many_rows_is_computed_once(spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    assert (
        collect_or_materialize(
            spark.range(10_000).mapInArrow(count_rows, "id bigint")
        ).count()
        == 10_000
    )
    assert n_computed.value == 10_000


def test_external_readers_see_only_latest_run(spark, tmp_path):
    table_dir = f"{tmp_path}/table"
    text_dir = f"{tmp_path}/lines"
    for df in (spark.range(5), spark.range(6), spark.range(7, 9)):
        write_result(df, table_dir)
        write_result(df.selectExpr("string(id)"), text_dir, "text")
    assert sorted(pq.read_table(table_dir)["id"].to_pylist()) == [7, 8]
    assert sorted(spark.read.parquet(result_path(table_dir)).collect()) == [(7,), (8,)]
    assert spark.read.text(result_path(text_dir)).count() == 2
    assert spark.read.text(text_dir, recursiveFileLookup=True).count() == 2
    assert [
        spark.read.parquet(path).count() for path in superseded_paths(spark, table_dir)
    ] == [5, 6]


def test_failed_run_preserves_previous_result(spark, tmp_path):
    write_result(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="made to fail"):
        failing_df = spark.range(2).selectExpr(
            "bigint(raise_error('made to fail')) AS id"
        )
        write_result(failing_df, str(tmp_path))
    assert read_result(spark, str(tmp_path)).count() == 2
