"""Tests for stratified sampling by cluster."""

import math

import pytest
from pyspark.sql import functions as F

from asterism.frames import create_local_frame
from asterism.functions.draws import draw, sampling_threshold
from asterism.operators import sampling


@pytest.fixture
def clustering(spark):
    return spark.range(0, 9000, 1, 4).selectExpr(
        "id AS point_id",
        "if(id < 7, 5, int(id % 3 = 0)) AS cluster_id",
        "array(1D) AS features",
    )


def ids(sample_df):
    return {row.point_id for row in sample_df.collect()}


def test_draws_match_documented_values(spark):
    hex_draws = [row[0] for row in spark.range(3).select(draw("id", 42)).collect()]
    expected = pytest.approx([0.660529, 0.347867, 0.468102], abs=1e-6)
    assert [int(hex_draw, 16) / 2**32 for hex_draw in hex_draws] == expected


def test_hex_threshold_comparison_matches_numeric_comparison(spark):
    values = [0, 1, 9, 10, 2**31 - 1, 2**31, 2**32 - 2, 2**32 - 1]
    boundaries = [value / 2**32 for value in values]
    rates = [
        1.0,
        *boundaries,
        *(math.nextafter(boundary, 2) for boundary in boundaries),
    ]
    rows = [
        (f"{value:08x}", rate, value / 2**32 < rate)
        for value in values
        for rate in rates
    ]
    cases_df = create_local_frame(
        spark, rows, "digits string, rate double, expected boolean"
    )
    assert cases_df.filter(
        (F.col("digits") < sampling_threshold(F.col("rate"))) != F.col("expected")
    ).isEmpty()


def test_sample_is_independent_of_partitioning_and_monotonic_in_t(clustering):
    sampled_ids = ids(sampling.stratified_sample(clustering, 20))
    assert sampled_ids == ids(sampling.stratified_sample(clustering.repartition(7), 20))
    assert set(range(7)) < sampled_ids < ids(sampling.stratified_sample(clustering, 60))
    assert sampled_ids != ids(sampling.stratified_sample(clustering, 20, seed=1))


@pytest.mark.parametrize("id_col", ["point_id", None])
def test_sample_budget_is_split_by_integer_division(clustering, id_col):
    sample_df = sampling.budget_sample(clustering, 1000, 3, id_col=id_col)
    for size, probability, n in (
        sample_df.groupBy("cluster_size", "probability").count().collect()
    ):
        assert probability == min(333 / size, 1)
        assert n == size if size <= 333 else abs(n - 333) < 5 * math.sqrt(333)


def test_rejects_sample_budget_below_k(clustering):
    with pytest.raises(ValueError, match="budget"):
        sampling.budget_sample(clustering, 2, 3)


def test_fixed_size_sample_reaches_target_size_when_all_draws_are_high(clustering):
    high_draws_df = clustering.filter(
        (draw("point_id", 42) > "8") | (F.col("cluster_id") != 0)
    )
    sample = sampling.fixed_size_sample(high_draws_df, 10).collect()
    draws = sorted(
        high_draws_df.select(draw("point_id", 42), "point_id", "cluster_id").collect()
    )
    for cluster in (0, 1, 5):
        member_ids = [row.point_id for row in draws if row.cluster_id == cluster]
        rows = sorted(
            (row for row in sample if row.cluster_id == cluster),
            key=lambda r: r.draw_no,
        )
        assert [row.point_id for row in rows] == member_ids[:10]
        assert sum(row.weight for row in rows) == pytest.approx(len(member_ids))
