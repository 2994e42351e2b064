"""Test that every query handles empty tables and leaves nothing cached."""

import pytest

from asterism.queries.catalog import all_queries

QUERIES = all_queries()
# These reports return one row per configuration, even when the input is empty.
ROW_COUNTS = {
    "approx_silhouette": 2,
    "best_k": 1,
    "compare_clusterings": 2,
    "full_silhouette": 1,
    "kmeans_restarts": 5,
    "kmeans_sweep": 3,
    "kmeans_sweep_job": 3,
    "lloyd_convergence_trace": 1,
    "mean_silhouette": 1,
    "row_count": 4,
    "sample_silhouette": 2,
    "silhouette_accuracy_table": 8,
    "silhouette_report": 1,
    "silhouette_report_job": 1,
    "silhouette_seed_spread": 10,
    "sweep_scalability_table": 12,
    "validate_clustering": 10,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == ROW_COUNTS.get(name, 0)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
