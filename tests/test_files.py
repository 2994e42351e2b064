"""Loading and reading text files. The malformed lines are made up for the tests."""

import gzip
import sys

import pytest
from pyspark.errors import SparkRuntimeException

from asterism.frames import create_local_frame
from asterism.plans import exports, loading
from asterism.sources import text
from asterism.sources.archive import restore_text_files
from asterism.sources.results import read_result
from tests.comparison import assert_same_rows


@pytest.fixture
def write_lines(tmp_path):
    def write(*lines, name="input.txt"):
        file = tmp_path / "input" / name
        file.parent.mkdir(exist_ok=True)
        content = "".join(f"{line}\n" for line in lines).encode()
        file.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
        return str(file.parent)

    return write


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def get_reject_reasons(result):
    return {row.raw_line: row.reason for row in result.quarantine.collect()}


def test_malformed_review_lines_are_quarantined_with_reason(spark, write_lines, output):
    expected_rejects = {
        " ": "blank",
        "P,U": "too_few_fields",
        ",U,5": "empty_id",
        "p,u,rating": "bad_rating",
    }
    path = write_lines("P, U,5.0, 7\r", "P,U,+4", *expected_rejects)
    result = loading.load_review_files(spark, path, output, num_partitions=3)
    assert_same_rows(
        result.table.collect(), [("P", " U", 5.0, 7), ("P", "U", 4.0, None)]
    )
    assert (result.n_loaded, result.n_rejected, get_reject_reasons(result)) == (
        2,
        4,
        expected_rejects,
    )
    assert result.quarantine.first().file_name.endswith("input.txt")


def test_infers_smaller_dimension_on_tie(spark, write_lines, output):
    expected_rejects = {
        "1,2,0": "wrong_dimension",
        "1,2,3": "bad_cluster_id",
        "1,1e999,0": "bad_number",
    }
    result = loading.load_clustered_files(
        spark, write_lines(*expected_rejects, "-2.7,1"), output, k=3
    )
    assert (result.table.collect(), get_reject_reasons(result)) == (
        [([-2.7], 1)],
        expected_rejects,
    )


def test_infers_most_frequent_dimension_regardless_of_row_order(
    spark, write_lines, output
):
    path = write_lines(*["1"] * 60, *["1 2"] * 61, *["1 2 3"] * 60)
    result = loading.load_point_files(spark, path, output)
    assert (result.table.collect(), result.n_rejected) == ([([1.0, 2.0],)] * 61, 120)


def test_gzipped_input_is_repartitioned_to_requested_count(spark, write_lines):
    write_lines(*["1  2 "] * 40, name="a.txt.gz")
    points_df = text.read_points(spark, write_lines("\t3 4"), num_partitions=5)
    assert points_df.rdd.getNumPartitions() == 5
    assert_same_rows(points_df.collect(), [([1.0, 2.0],)] * 40 + [([3.0, 4.0],)])


def test_rerun_overwrites_table_unless_strict_validation_fails(
    spark, write_lines, output
):
    loading.load_point_files(spark, write_lines("1"), output)
    loading.load_point_files(spark, write_lines("2"), output, strict=True)
    with pytest.raises(loading.MalformedInputError, match="1 malformed"):
        loading.load_point_files(spark, write_lines("3", "NaN"), output, strict=True)
    assert read_result(spark, f"{output}/table").collect() == [([2.0],)]
    assert read_result(spark, f"{output}/quarantine").first().raw_line == "NaN"


@pytest.mark.parametrize(
    ("read", "good", "row", "bad"),
    [
        (text.read_reviews, "P,U,5.0,1", ("P", "U", 5.0, 1), "P,U,five"),
        (text.read_clustered_points, "1.5,-2,3", ([1.5, -2.0], 3), "1,2,3,4"),
        (text.read_points, "0.5 -1.25", ([0.5, -1.25],), ""),
    ],
)
def test_text_readers_raise_on_malformed_line(spark, write_lines, read, good, row, bad):
    assert read(spark, write_lines(good)).collect() == [row]
    with pytest.raises(SparkRuntimeException, match="malformed line"):
        read(spark, write_lines(good, bad)).collect()


def test_export_round_trips_extreme_coordinates(spark, output):
    extremes = [0.1 + 0.2, 2e23, 1e-7, 5e-324, sys.float_info.max, -1 / 3]
    rows = [(extremes, -4), (extremes, -4), (extremes, None), ([1.0], 0)]
    points_df = create_local_frame(
        spark, rows, "features array<double>, cluster_id int"
    )
    exports.export_clustering(points_df.limit(1), len(extremes), output)
    result = exports.export_clustering(points_df, len(extremes), output)
    assert (result.n_written, result.n_left_out) == (2, 2)
    assert text.read_clustered_points(spark, result.folder).collect() == rows[:2]


def test_restored_files_are_gzipped_based_on_extension(spark):
    lines_df = create_local_frame(
        spark, [("a", ""), ("b.gz", "x")], "file_name string, raw_line string"
    )
    restored = text.read_lines(spark, restore_text_files(lines_df)).collect()
    assert {row.raw_line: row.file_name.endswith(".gz") for row in restored} == {
        "": 0,
        "x": 1,
    }
