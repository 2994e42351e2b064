"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from asterism import frames
from asterism.operators import bias, blocks, distances, products, ranking, skew
from asterism.session import create_session
from asterism.sources import stored
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_session(
        "asterism-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the smallest test dataset."""
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    """Return the directory of the test dataset at ten times the smallest scale factor."""
    return _test_data_dir("sf0.01")


def _test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables containing edge-case rows."""
    return odd_tables.write(odd_tables.build_tables(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every input table is empty."""
    return odd_tables.write({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower every size threshold so that small inputs exercise the large-input code paths."""
    monkeypatch.setattr(frames, "PROBE_ROWS", 2)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 150)
    monkeypatch.setattr(skew, "HEAVY_ROWS", 5)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 8)
    monkeypatch.setattr(products, "MAX_SHORTLIST", 4)
    monkeypatch.setattr(bias, "MIN_PARTITION_BYTES", 1)
    monkeypatch.setattr(blocks, "MIN_ROWS_PER_TASK", 50)
    monkeypatch.setattr(blocks, "MAX_COLLECTED_PARTIALS", 1)
    monkeypatch.setattr(stored, "SMALL_TABLE_BYTES", 0)


@pytest.fixture(params=["compiled", "arrow", "pieces"])
def each_distance_path(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test once for each code path that computes distances to a target table."""
    if request.param == "arrow":
        monkeypatch.setattr(distances, "MAX_COMPILED_VALUES", 0)
    if request.param == "pieces":
        monkeypatch.setattr(frames, "PROBE_ROWS", 1)
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 70)
