"""Test that queries with missing features get exact results without reprocessing all points per pattern or pass."""

from itertools import product

import numpy as np
import pytest

from nearvote.operators.search import (
    NEAREST,
    OverKnownFeatures,
    cells,
    index,
    nearest,
    tiles,
)
from nearvote.roles import Roles
from nearvote.workspace import create_small_df
from tests import brute_force as brute
from tests.test_worker_memory import neighbor_ids, make_tile_tables


def mask_features(queries):
    """Return the queries masked with NaN, cycling through every pattern from no features missing to all missing."""
    patterns = np.array(list(product([False, True], repeat=len(queries)))).T
    return np.where(
        patterns.take(np.arange(queries.shape[1]), axis=1, mode="wrap"), np.nan, queries
    )


def nearest_ids(points, ids, query, k, distance=OverKnownFeatures()):
    is_known = ~np.isnan(query)
    if not is_known.any():
        return []
    with np.errstate(over="ignore"):
        return ids[
            brute.top_k_indices(
                distance.between(query[is_known, None], points[is_known]), ids, k
            )
        ].tolist()


def test_rare_patterns_do_not_build_tree_over_entire_cell(monkeypatch):
    rng = np.random.default_rng(0)
    tree_sizes = []
    original_search_tree = index.search_tree
    monkeypatch.setattr(
        index,
        "search_tree",
        lambda *args: tree_sizes.append(args[0].shape[1])
        or original_search_tree(*args),
    )
    points = rng.random((5, 20_000))
    ids = rng.permutation(20_000)
    queries = mask_features(rng.random((5, 64)))
    result = index._search_tile(
        *make_tile_tables(queries, points, ids), 3, OverKnownFeatures(), ["row"]
    )
    assert [neighbor_ids(result, row) for row in range(64)] == [
        nearest_ids(points, ids, query, 3) for query in queries.T
    ]
    assert sum(tree_sizes) < 20_000


def test_tree_for_small_query_batch_has_few_bounding_boxes(monkeypatch):
    rng = np.random.default_rng(3)
    box_calls = []
    original_box = tiles.Box
    monkeypatch.setattr(
        tiles, "Box", lambda *args: box_calls.append(args) or original_box(*args)
    )
    points = rng.random((3, 40_000))
    ids = rng.permutation(40_000)
    queries = rng.random((3, 200))
    queries[0] = np.nan
    result = index._search_tile(
        *make_tile_tables(queries, points, ids), 3, OverKnownFeatures(), ["row"]
    )
    assert [neighbor_ids(result, row) for row in range(200)] == [
        nearest_ids(points, ids, query, 3) for query in queries.T
    ]
    assert len(box_calls) < 100


@pytest.mark.parametrize("order", [1, 2, np.inf])
@pytest.mark.parametrize("unit", [0.1, 1e-162, 1e160])
def test_candidate_pruning_is_exact_with_ties_and_extreme_values(order, unit):
    rng = np.random.default_rng(1)
    distance = OverKnownFeatures(order)
    points = rng.integers(15, size=(3, 3000)) * (rng.random(3000) > 0.3) * unit
    ids = rng.permutation(3000)
    queries = mask_features(rng.integers(-1, 8, size=(3, 40)) * unit)
    result = index._search_tile(
        *make_tile_tables(queries, points, ids), 4, distance, ["row"]
    )
    for row, query in enumerate(queries.T):
        assert neighbor_ids(result, row) == nearest_ids(points, ids, query, 4, distance)


@pytest.mark.usefixtures("scalable_plans")
def test_small_query_batch_across_cells_shuffles_points_about_once(
    spark, limits, monkeypatch
):
    limits(cell_bytes=30_000)
    rng = np.random.default_rng(2)
    shuffled_counts = []
    original_apply = cells.apply_to_tiles
    monkeypatch.setattr(
        cells,
        "apply_to_tiles",
        lambda *args, **kwargs: shuffled_counts.append(args[1].count())
        or original_apply(*args, **kwargs),
    )
    points = rng.integers(40, size=(3, 3000)) * (rng.random(3000) > 0.2) / 4
    ids = rng.permutation(3000)
    queries = mask_features(rng.integers(40, size=(3, 64)) / 4)
    query_rows = [*enumerate(queries.T), (1, queries[:, 1]), (None, queries[:, 2])]

    def to_df(rows):
        rows = [
            (row_id, *[None if np.isnan(value) else value for value in point])
            for row_id, point in rows
        ]
        return create_small_df(spark, rows, "id long, x double, y double, z double")

    input_dfs = to_df(zip(ids.tolist(), points.T)), to_df(query_rows)
    neighbors_df = nearest(
        *input_dfs, Roles("id", ["x", "y", "z"]), 4, OverKnownFeatures()
    ).select("id", f"{NEAREST}.id")
    expected = [
        (query_id, nearest_ids(points, ids, query, 4)) for query_id, query in query_rows
    ]
    assert sorted(map(tuple, neighbors_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert sum(shuffled_counts) < 1.2 * max(shuffled_counts)
