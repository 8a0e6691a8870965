"""Point-in-time search matches a replay of the change feed and shuffles each row only a few times."""

import tracemalloc

import numpy as np
import pytest

from nearvote.operators.search import (
    EUCLIDEAN,
    NEAREST,
    NeighborIndex,
    nearest,
    temporal,
)
from nearvote.operators.search.tiles import TileSearch
from nearvote.roles import Roles
from nearvote.workspace import create_small_df
from tests import brute_force as brute

pytestmark = pytest.mark.usefixtures("scalable_plans")

ROLES = Roles("id", ["x", "y"], "label")
RECORD_SCHEMA = "id long, x double, y double, label string"
QUERY_SCHEMA = "id long, x double, y double, asked long"


def history(n_initial, n_changes, n_queries):
    """Generate skewed initial records, changes and queries.

    A fifth of all rows share one point, a fifth of the changes target one record, and some changes are deletes.
    """
    rng = np.random.default_rng(0)

    def random_point():
        return (rng.integers(100, size=2) * float(rng.random() > 0.2)).tolist()

    def random_record_id():
        return int(rng.integers(n_initial + 200)) * (rng.random() > 0.2)

    initial = [(key, *random_point(), "a") for key in range(n_initial)]
    changes = [
        (random_record_id(), *random_point(), "b" if n % 9 else None, n // 2, n)
        for n in range(n_changes)
    ]
    queries = [
        (key, *random_point(), int(rng.integers(-5, n_changes // 2 + 5)))
        for key in range(n_queries)
    ]
    return initial, changes, queries


def search(spark, initial, changes, queries, k):
    schemas = RECORD_SCHEMA, f"{RECORD_SCHEMA}, time long, number long", QUERY_SCHEMA
    dfs = [
        create_small_df(spark, *rows_and_schema)
        for rows_and_schema in zip((initial, changes, queries), schemas)
    ]
    as_of_options = {
        "change_order": ["time", "number"],
        "query_id": "id",
        "query_time": "asked",
    }
    return sorted(
        temporal.nearest_as_of(*dfs, ROLES, k, **as_of_options)
        .select("id", f"{NEAREST}.id")
        .collect()
    )


def nearest_ids(records, point, k, within=np.inf):
    if not records:
        return []
    ids = np.array([row[0] for row in records])
    distances = brute.euclidean(point, [row[1:3] for row in records])
    return [
        ids[i] for i in brute.top_k_indices(distances, ids, k) if distances[i] <= within
    ]


def point_in_time_neighbors(initial, changes, queries, k):
    for query_id, *point, query_time in queries:
        snapshot = {
            row[0]: row
            for row in [
                *initial,
                *(change for change in changes if change[4] <= query_time),
            ]
        }
        yield query_id, nearest_ids(
            [row for row in snapshot.values() if row[3]], point, k
        )


def test_long_change_feed_keeps_query_and_neighbor_fanout_bounded(
    spark, limits, monkeypatch
):
    limits(slab_changes=16)
    search_calls = []
    original_search = NeighborIndex.search

    def spy_search(index, *args, **kwargs):
        search_calls.append(
            (index.cells.n_points, original_search(index, *args, **kwargs))
        )
        return search_calls[-1][1]

    monkeypatch.setattr(NeighborIndex, "search", spy_search)
    inputs = history(2000, 1000, 200)
    assert search(spark, *inputs, 4) == list(point_in_time_neighbors(*inputs, 4))
    neighbor_counts = [
        len(row[NEAREST])
        for _, result_df in search_calls
        for row in result_df.collect()
    ]
    assert len(neighbor_counts) <= 3 * 200 and sum(neighbor_counts) < 2 * 4 * 200
    assert sum(n_points for n_points, _ in search_calls) < 2000 + 1000


@pytest.mark.parametrize("n_initial", [0, 400, 1500])
def test_search_is_exact_across_cells_for_any_fraction_of_unchanged_records(
    spark, limits, n_initial
):
    limits(
        slab_changes=5, shard_rows=100, broadcast_bytes=32 << 20 if n_initial else 20
    )
    inputs = history(n_initial, 600, 150)
    assert search(spark, *inputs, 4) == list(point_in_time_neighbors(*inputs, 4))


def test_handles_nulls_and_duplicate_rows(spark, limits):
    limits(slab_changes=1)
    initial = [
        (1, 0.0, 0.0, "a"),
        (1, 0.0, 0.0, "a"),
        (2, None, 0.0, "a"),
        (3, 1.0, 0.0, None),
        (4, 9.0, 0.0, "a"),
    ]
    changes = [
        (5, 2.0, 0.0, "b", None, 0),
        (1, np.nan, 0.0, "b", 10, 1),
        (2, 1.0, 0.0, "b", 20, 2),
    ]
    queries = [
        (0, 0.0, 0.0, None),
        (1, 0.0, 0.0, 10),
        (2, 0.0, 0.0, 20),
        (2, 0.0, 0.0, 20),
    ]
    assert search(spark, initial, changes, queries, 3) == [
        (0, [1, 5, 4]),
        (1, [5, 4]),
        (2, [2, 2, 5]),
    ]


def test_handles_empty_tables(spark):
    record = (1, 0.0, 0.0, "a")
    query = (7, 0.0, 0.0, 0)
    assert search(spark, [], [], [query], 2) == [(7, [])]
    assert search(spark, [record], [], [query], 2) == [(7, [1])]
    assert search(spark, [record], [], [], 2) == []


def test_excludes_neighbors_beyond_max_distance(spark, limits):
    limits(cell_bytes=5000)
    records, _, queries = history(300, 0, 60)
    query_df = create_small_df(spark, queries, QUERY_SCHEMA)
    result_df = nearest(
        create_small_df(spark, records, RECORD_SCHEMA),
        query_df,
        ROLES,
        4,
        within=query_df["x"] / 8,
    )
    expected = {
        query_id: nearest_ids(records, (x, y), 4, within=x / 8)
        for query_id, x, y, _ in queries
    }
    assert dict(result_df.select("id", f"{NEAREST}.id").collect()) == expected


def test_memory_stays_bounded_for_queries_near_expired_versions():
    rng = np.random.default_rng(1)
    active = np.vstack([rng.random((2, 20_000)), np.zeros(20_000), np.full(20_000, 9)])
    expired = np.vstack([0.3 + rng.random((2, 40)) / 1e6, np.zeros(40), np.ones(40)])
    queries = np.vstack([expired[:2], np.full((2, 40), 5)])
    tile_search = TileSearch(
        np.hstack([active, expired]),
        queries,
        np.full(40, np.inf),
        3,
        temporal._ValidityIntervalDistance(EUCLIDEAN),
    )
    tracemalloc.start()
    try:
        (_, point_indices, _), (_, peak_bytes) = (
            tile_search.run(),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert (
        point_indices[:3].tolist()
        == EUCLIDEAN.between(queries[:2, :1], active[:2]).argsort()[:3].tolist()
    )
    assert peak_bytes < 4 * active.nbytes
