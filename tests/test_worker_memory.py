"""A Python worker's memory overhead beyond its input stays small, regardless of the number of rows in a task."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from nearvote.functions.vectors import to_list_array
from nearvote.operators import prototypes
from nearvote.operators.search import (
    COSINE,
    EUCLIDEAN,
    NEAREST,
    OverKnownFeatures,
    index,
)
from nearvote.operators.search.cells import POINT


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_batched_table(matrix, **columns):
    return pa.Table.from_batches(
        pa.table({POINT: to_list_array(matrix), **columns}).to_batches(1000)
    )


def make_tile_tables(queries, points, ids):
    n_queries = queries.shape[1]
    query_table = make_batched_table(
        queries,
        row=np.arange(n_queries),
        _radius=np.full(n_queries, np.inf),
        _tolerance=np.zeros(n_queries),
    )
    return query_table, make_batched_table(points, _id=ids)


def neighbor_ids(result, row):
    return [neighbor["id"] for neighbor in result[NEAREST][row].as_py()]


def test_peak_memory_does_not_scale_with_query_count():
    rng, peaks = np.random.default_rng(0), []
    points = rng.normal(size=(32, 120))
    ids = rng.permutation(120)
    for n_queries in (10_000, 40_000):
        queries = rng.normal(size=(32, n_queries))
        result, peak_bytes = measure_peak_memory(
            index._search_tile,
            *make_tile_tables(queries, points, ids),
            1,
            EUCLIDEAN,
            ["row"],
        )
        assert result["row"].to_pylist() == list(range(n_queries))
        for row in range(0, n_queries, 499):
            assert neighbor_ids(result, row) == [
                ids[EUCLIDEAN.between(queries[:, [row]], points).argmin()]
            ]
        peaks.append(peak_bytes)
    assert peaks[1] < 1.25 * peaks[0]


def test_cell_of_high_dimensional_vectors_is_copied_only_once():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(64, 30_020))
    ids = rng.permutation(30_000)
    queries, points = np.split(
        np.vstack([vectors / np.linalg.norm(vectors, axis=0), vectors]), [20], axis=1
    )
    result, peak_bytes = measure_peak_memory(
        index._search_tile, *make_tile_tables(queries, points, ids), 5, COSINE, ["row"]
    )
    for row in range(20):
        assert (
            neighbor_ids(result, row)
            == ids[COSINE.between(queries[:, [row]], points).argsort()[:5]].tolist()
        )
    assert peak_bytes < 1.5 * points.nbytes


@pytest.mark.parametrize("unknown_share", [0.0, 0.3])
def test_sliced_search_matches_unsliced_search(monkeypatch, unknown_share):
    rng = np.random.default_rng(1)
    points, queries = rng.integers(0, 4, (2, 3, 300)).astype(float)
    queries[rng.random(queries.shape) < unknown_share] = np.nan
    args = (
        *make_tile_tables(queries, points, rng.permutation(300)),
        4,
        OverKnownFeatures(),
        ["row"],
    )
    unsliced = index._search_tile(*args)
    monkeypatch.setattr(index, "SLICE_VALUES", 1)
    sliced = index._search_tile(*args)
    assert sliced[NEAREST].num_chunks > 1 and sliced.equals(unsliced)


def test_k_means_does_not_materialize_full_distance_matrix(monkeypatch):
    points = np.random.default_rng(2).normal(size=(8, 20_000))
    weights = np.ones(20_000, int)
    (centers, cluster_weights), peak_bytes = measure_peak_memory(
        prototypes._k_means, points, weights, 100, 0
    )
    assert (
        peak_bytes < 20_000 * 100 * points.itemsize / 2
        and cluster_weights.sum() == 20_000
    )
    monkeypatch.setattr(prototypes, "LLOYD_ROWS", 20_000)
    assert np.array_equal(centers, prototypes._k_means(points, weights, 100, 0)[0])
