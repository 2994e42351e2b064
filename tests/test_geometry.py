"""Test that the matrix-based nearest-target search matches a brute-force search."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from asterism.functions.geometry import DistanceTargets, to_column_matrix
from tests import brute_force


@settings(deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 2**32),
    dimension=st.integers(1, 40),
    n_targets=st.integers(2, 300),
    shift=st.sampled_from([0.0, 1e3, -1e9]),
    outlier=st.sampled_from([0.0, 1e7]),
)
def test_nearest_matches_brute_force_with_ties(
    seed, dimension, n_targets, shift, outlier
):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, 3, (400, dimension)) + shift
    centers = rng.integers(0, 3, (n_targets, dimension)) + shift
    centers[-1] += outlier
    weights, offsets = rng.integers(0, 3, (2, n_targets)).astype(float)
    excluded_indices = rng.integers(-1, n_targets, len(points))

    exact_distances = weights * brute_force.squared_distances(points, centers) + offsets
    exact_distances[excluded_indices[:, None] == np.arange(n_targets)] = np.inf
    targets = DistanceTargets(centers, weights, offsets)
    nearest_indices = targets.nearest(points.T, excluded_indices)
    assert nearest_indices.tolist() == exact_distances.argmin(axis=1).tolist()
    assert targets.distance_to(points.T, nearest_indices) == pytest.approx(
        exact_distances.min(axis=1)
    )


def test_to_column_matrix_respects_arrow_slice_offset():
    vectors = pa.array([[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]])[1:]
    assert to_column_matrix(vectors).tolist() == [[3.0, 5.0], [4.0, 6.0]]


@pytest.mark.parametrize("vectors", [[[1.0], [1.0, 2.0, 3.0]], [[1.0, 2.0], None]])
def test_to_column_matrix_rejects_ragged_batches(vectors):
    with pytest.raises(ValueError, match="one dimension"):
        to_column_matrix(pa.array(vectors))
