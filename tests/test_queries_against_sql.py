"""Compare query results with their reference SQL, where defined, executed in DuckDB."""

import inspect

import pytest

from asterism.queries.catalog import all_queries
from tests.comparison import assert_matches_sql

QUERIES = {
    name: (query, sql)
    for name, query in all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
SUPPLIED_TABLE_QUERIES = [
    "top_products_job",
    "load_clustered_files",
    "load_point_files",
    "max_normalized_ratings",
    "point_silhouettes",
    "approx_silhouette",
    "embedding_label_silhouette",
    "lloyd_from_centers",
]
SIZE_DEPENDENT_PLAN_QUERIES = [
    "normalized_ratings",
    "normalize_new_reviews",
    "point_in_time_normalized_ratings",
    "top_products",
    "product_adjusted_ranking",
    "user_product_bias_fit",
    "merge_user_stats",
    "upsert_latest_reviews",
    "stratified_sample",
    "cluster_distance_sums",
    "point_silhouettes",
    "misplaced_points",
    "lloyd_from_centers",
    "product_score_backtest",
    "refresh_product_scores",
    "stream_top_products",
    "stream_normalized_reviews",
    "stream_silhouette_drift",
]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name", SUPPLIED_TABLE_QUERIES)
def test_matches_sql_on_supplied_tables(spark, data_dir, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_PLAN_QUERIES)
def test_matches_sql_above_size_thresholds(spark, odd_dir, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
