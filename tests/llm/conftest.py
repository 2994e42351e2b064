"""Test data and size limit overrides for the text operator tests."""

import pytest
from pyspark.sql import DataFrame

from asterism import frames
from asterism.llm import texts
from asterism.llm.tables import read_table
from asterism.operators import skew


@pytest.fixture(scope="session")
def documents(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "documents")


@pytest.fixture
def small_slices(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the slice size so that tasks split even a small table into many slices."""
    monkeypatch.setattr(texts, "SLICE_BYTES", 3000)


@pytest.fixture
def no_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the broadcast and skew thresholds to force salted shuffle joins."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(skew, "HEAVY_ROWS", 20)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
