"""Search within a tile matches brute force on inputs with many ties and extreme magnitudes."""

from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearvote.operators.search import CHEBYSHEV, EUCLIDEAN, MANHATTAN, tiles
from nearvote.operators.search.distances import Minkowski

DISTRIBUTIONS = {
    "grid": lambda rng, size: rng.integers(0, 4, size) / 10,
    "heavy tail": lambda rng, size: rng.lognormal(10, 4, size).round(-3)
    * rng.integers(0, 2, size),
    "far from the origin": lambda rng, size: 1e12 + rng.integers(0, 50, size) / 64,
    "underflowing": lambda rng, size: rng.normal(size=size) * 1e-162,
    "overflowing": lambda rng, size: rng.choice(
        [-1e308, -1e160, -0.0, 0.0, 1.0, 1e154, 1e308], size
    ),
}
given_search_cases = given(
    seed=st.integers(0, 2**32),
    shape=st.sampled_from(sorted(DISTRIBUTIONS)),
    width=st.integers(1, 12),
    count=st.integers(1, 200),
    k=st.integers(1, 7),
    distance=st.sampled_from(
        [EUCLIDEAN, MANHATTAN, CHEBYSHEV, Minkowski(1, offset=0.01)]
    ),
)


@pytest.fixture(autouse=True, scope="module")
def small_blocks():
    with patch.multiple(
        tiles, LEAF_POINTS=8, BLOCK_VALUES=128, PENDING_PAIRS=50
    ), np.errstate(all="ignore"):
        yield


def _generate_inputs(seed, distribution, n_features, count, distance):
    rng = np.random.default_rng(seed)
    points = DISTRIBUTIONS[distribution](rng, (n_features, count))
    queries = DISTRIBUTIONS[distribution](rng, (n_features, 25))
    return points, queries, distance.between(queries[:, :, None], points[:, None, :])


def _run_search(points, queries, k, distance, tolerance=0.0):
    _, point_indices, distances = tiles.TileSearch(
        points, queries, np.full(queries.shape[1], np.inf), k, distance
    ).run(tolerance)
    return point_indices.reshape(queries.shape[1], -1), distances.reshape(
        queries.shape[1], -1
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given_search_cases
def test_nearest_points_match_brute_force(seed, shape, width, count, k, distance):
    points, queries, distance_matrix = _generate_inputs(
        seed, shape, width, count, distance
    )
    point_indices, distances = _run_search(points, queries, k, distance)
    assert np.array_equal(
        point_indices, distance_matrix.argsort(axis=1, kind="stable")[:, :k]
    )
    assert np.array_equal(distances, np.sort(distance_matrix, axis=1)[:, :k])


@settings(max_examples=100, deadline=None, derandomize=True)
@given_search_cases
def test_sum_weights_within_radius_matches_brute_force(
    seed, shape, width, count, k, distance
):
    points, queries, distance_matrix = _generate_inputs(
        seed, shape, width, count, distance
    )
    weights = np.arange(count) % k + 1
    radius = np.sort(distance_matrix, axis=None)[distance_matrix.size // 2]
    totals = tiles.sum_weights_within_radius(points, weights, queries, radius, distance)
    assert np.array_equal(totals, (distance_matrix <= radius) @ weights)


@pytest.mark.parametrize("tolerance", [0.5, 4.0])
def test_tolerance_bounds_approximation_error(tolerance):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6, 500))
    queries = rng.normal(size=(6, 100)) * 3
    exact, approximate = (
        _run_search(points, queries, 5, EUCLIDEAN, tol)[1] for tol in (0.0, tolerance)
    )
    assert (approximate <= exact * (1 + tolerance)).all() and (
        approximate > exact
    ).any()
