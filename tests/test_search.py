"""Distributed search matches brute force with split cells, salted shards and tables too large to broadcast."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearvote.operators.projection import PrincipalAxes
from nearvote.operators.search import (
    CHEBYSHEV,
    COSINE,
    EUCLIDEAN,
    MANHATTAN,
    Distance,
    NeighborIndex,
    RotatedEuclidean,
    WithCategory,
    blocks,
    nearest,
    nearest_others,
)
from nearvote.operators.search.radius import vote_within_radius
from nearvote.operators.search.temporal import nearest_as_of
from nearvote.roles import Roles
from nearvote.sources.indexes import StoredIndex
from nearvote.workspace import create_small_df

pytestmark = pytest.mark.usefixtures("scalable_plans")

ROLES = Roles("id", ["x", "y", "z"], "label")
SCHEMA = "id long, x double, y double, z double, label string, part string"
ROW_BYTES = 72


def euclidean(a, b):
    return math.sqrt(
        (a.x - b.x) * (a.x - b.x)
        + (a.y - b.y) * (a.y - b.y)
        + (a.z - b.z) * (a.z - b.z)
    )


def manhattan(a, b):
    return abs(a.x - b.x) + abs(a.y - b.y) + abs(a.z - b.z)


def chebyshev(a, b):
    return max(abs(a.x - b.x), abs(a.y - b.y), abs(a.z - b.z))


def cosine(a, b):
    def dot(u, v):
        return u.x * v.x + u.y * v.y + u.z * v.z

    return 1 - dot(a, b) / (math.sqrt(dot(a, a)) * math.sqrt(dot(b, b)))


class LastDigitsDistance(Distance):
    """A distance unrelated to spatial position, so it provides no bound for pruning."""

    def between(self, queries, points):
        return np.abs(queries[0] % 3 - points[0] % 3)


def make_skewed_df(spark, count, seed, first_id=0):
    """Build skewed test data with frequent distance ties.

    A third of the rows are duplicates of one point, and most rows share the same `part` value.
    """
    rng = np.random.default_rng(seed)
    rows = []
    for key in rng.permutation(count).tolist():
        point = (
            float(round(rng.lognormal(2, 1.5))),
            float(rng.integers(1, 4)),
            round(rng.normal(), 1),
        )
        part = ["big", "big", "big", "big", "small", f"only-{seed}", None][
            rng.integers(7)
        ]
        rows.append(
            (
                first_id + key,
                *(point if key % 3 else (0.0, 1.0, 0.0)),
                "abc"[rng.integers(3)],
                part,
            )
        )
    return create_small_df(spark, rows, SCHEMA)


def assert_exact_neighbors(
    result_df,
    training,
    query_df,
    k,
    distance=euclidean,
    allowed=lambda query, row: True,
):
    training = training.collect()
    expected = [
        (
            query.id,
            sorted(
                (distance(query, row), row.id, row.label)
                for row in training
                if allowed(query, row)
            )[:k],
        )
        for query in query_df.collect()
    ]
    assert sorted((row.id, row.nearest) for row in result_df.collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "distance, expected",
    [
        (EUCLIDEAN, euclidean),
        (CHEBYSHEV, chebyshev),
        (COSINE, cosine),
        (RotatedEuclidean(((0.6, 0.8, 0.0), (0.0, 0.0, 1.0))), euclidean),
        (
            WithCategory(MANHATTAN, "part", 0.7),
            lambda a, b: manhattan(a, b) + 0.7 * (not a.part or a.part != b.part),
        ),
        (LastDigitsDistance(), lambda a, b: abs(a.x % 3 - b.x % 3)),
    ],
    ids=["euclidean", "chebyshev", "cosine", "rotated", "with category", "custom"],
)
def test_search_is_exact_across_cells_for_each_distance(
    spark, limits, distance, expected
):
    limits(cell_bytes=80 * ROW_BYTES, shard_rows=40)
    training_df = make_skewed_df(spark, 400, 1)
    query_df = make_skewed_df(spark, 150, 2)
    assert_exact_neighbors(
        nearest(training_df, query_df, ROLES, 4, distance),
        training_df,
        query_df,
        4,
        expected,
    )


def test_grouped_search_is_exact_on_multilevel_index_without_broadcast(spark, limits):
    limits(cell_bytes=40 * ROW_BYTES, cell_fanout=3, shard_rows=60, broadcast_bytes=100)
    training_df = make_skewed_df(spark, 500, 3)
    query_df = make_skewed_df(spark, 200, 4)
    index = NeighborIndex.build(training_df, ROLES, 3, by=["part"])
    assert index.cells.depth >= 2
    assert (
        index.cells.points.groupBy(*index.cells.keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 40
    )
    assert_exact_neighbors(
        index.search(query_df),
        training_df,
        query_df,
        3,
        allowed=lambda a, b: a.part and a.part == b.part,
    )


def test_cosine_search_is_exact_when_parallel_vectors_span_cells(spark, limits):
    limits(cell_bytes=40 * ROW_BYTES)
    df = create_small_df(
        spark, [(key, 200.0 - key, 0.0, 0.0, "a", None) for key in range(120)], SCHEMA
    )
    index = NeighborIndex.build(df, ROLES, 2, COSINE)
    assert index.cells.boxes.count() > 3
    assert_exact_neighbors(index.search(df), df, df, 2, cosine)


def test_block_nested_loop_is_exact_when_parallelism_sets_block_count(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "SMALLEST_SHARD", 50)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 9)
    training_df = make_skewed_df(spark, 400, 1)
    query_df = make_skewed_df(spark, 60, 2)
    assert blocks._choose_block_count(training_df, ROLES) == 3
    assert_exact_neighbors(
        blocks.block_nested_loop_knn(training_df, query_df, ROLES, 4, COSINE),
        training_df,
        query_df,
        4,
        cosine,
    )


def test_principal_axes_are_robust_to_single_outlier(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 10)) @ np.linalg.qr(rng.normal(size=(32, 10)))[0].T
    vectors[7] = rng.normal(size=32) * 1e5
    df = create_small_df(
        spark, list(enumerate(vectors.tolist())), "id long, vector array<double>"
    )
    assert len(
        PrincipalAxes.fit(df, Roles("id", "vector"), 32).euclidean().directions
    ) in (10, 11)


def test_search_is_exact_when_k_exceeds_cell_size(spark, limits):
    limits(cell_bytes=10 * ROW_BYTES)
    training_df = make_skewed_df(spark, 60, 5)
    query_df = make_skewed_df(spark, 20, 6)
    assert_exact_neighbors(
        nearest(training_df, query_df, ROLES, 70), training_df, query_df, 70
    )


@pytest.mark.parametrize("count", [300, 1200])
def test_cell_replication_grows_no_faster_than_query_count(spark, limits, count):
    limits(shard_rows=50)
    training_df = spark.range(count).selectExpr("id", "array(double(id)) AS point")
    cells = NeighborIndex.build(training_df, Roles("id", "point"), 1).cells
    tiles = cells.scan(
        cells.place(spark.range(3 * count)),
        "id",
        lambda queries, points: pa.table(
            {"queries": [len(queries)], "points": [len(points)]}
        ),
        StructType.fromDDL("queries long, points long"),
    ).collect()
    assert [tile.points for tile in tiles] == [count] * 3
    assert (
        sum(tile.queries for tile in tiles) == 3 * count
        and max(tile.queries for tile in tiles) < 1.2 * count
    )


def test_index_keeps_at_most_k_duplicates_of_a_point(spark):
    index = NeighborIndex.build(
        make_skewed_df(spark, 300, 1).filter("id % 3 = 0"), ROLES, 4
    )
    assert sorted(row["_id"] for row in index.cells.points.collect()) == [0, 3, 6, 9]


def test_nearest_others_excludes_self_but_includes_duplicate_points(spark):
    df = make_skewed_df(spark, 120, 7)
    assert_exact_neighbors(
        nearest_others(df, ROLES, 3), df, df, 3, allowed=lambda a, b: a.id != b.id
    )


def test_handles_empty_training_or_query_set(spark):
    df = make_skewed_df(spark, 5, 8)
    assert [row.nearest for row in nearest(df.limit(0), df, ROLES, 2).collect()] == [
        []
    ] * 5
    assert nearest(df, df.limit(0), ROLES, 2).collect() == []


def test_string_ids_break_ties_by_code_point(spark):
    training_df = create_small_df(
        spark, [("é", 1), ("b", 1), ("B", -1), ("far", 9)], "name string, x int"
    )
    query_df = create_small_df(spark, [("query", 0)], "name string, x int")
    assert [
        neighbor.id
        for neighbor in nearest(training_df, query_df, Roles("name", ["x"]), 3)
        .first()
        .nearest
    ] == ["B", "b", "é"]


def test_query_columns_pass_through_unchanged_in_any_time_zone(spark):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    extra_columns = [
        "timestamp_micros(id) AS time",
        "double('NaN') IS NULL AS flag",
        "array(part) AS list",
        "1.50 AS exact",
    ]
    df = make_skewed_df(non_utc_session, 5, 8).selectExpr("*", *extra_columns)
    assert sorted(nearest(df, df, ROLES, 1).drop("nearest").collect()) == sorted(
        df.collect()
    )


def test_rejects_invalid_arguments_and_missing_features(spark):
    df = make_skewed_df(spark, 5, 8)
    with pytest.raises(ValueError, match="at least 1"):
        nearest(df, df, ROLES, 0)
    with pytest.raises(PythonException, match="null or NaN"):
        nearest(df, df.withColumn("x", F.lit(None).cast("double")), ROLES, 1).collect()
    short_vector_df, long_vector_df = (
        df.select("id", F.array(*columns).alias("vector")) for columns in ("xy", "xyz")
    )
    with pytest.raises(PythonException, match="differ in length"):
        nearest(short_vector_df, long_vector_df, Roles("id", "vector"), 1).collect()


def test_radius_vote_counts_all_duplicate_points(spark, limits):
    limits(cell_bytes=60 * ROW_BYTES, shard_rows=40)
    training_df = make_skewed_df(spark, 400, 9)
    query_df = make_skewed_df(spark, 100, 10)
    training_rows = training_df.collect()
    expected = []
    for query in query_df.collect():
        votes = Counter(
            sorted(row.label for row in training_rows if euclidean(query, row) <= 3)
        )
        expected.append(
            (query.id, votes.total(), *(votes.most_common(1) or [(None, 0)])[0])
        )
    result_df = vote_within_radius(training_df, query_df, ROLES, 3.0).select(
        "id", "n_neighbors", "prediction", "votes"
    )
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.mark.parametrize("slab", [1, 7, 1000])
def test_point_in_time_search_matches_change_replay(spark, limits, slab):
    limits(slab_changes=slab, shard_rows=64)
    initial_df = make_skewed_df(spark, 25, 11)
    changes_df = make_skewed_df(spark, 140, 12).selectExpr(
        "id AS number",
        "if(id % 3 = 1, 0, pmod(hash(id), 40)) AS id",
        *ROLES.features,
        "if(id % 5 = 0, NULL, label) AS label",
        "pmod(hash(id, 1), 30) AS time",
    )
    query_df = make_skewed_df(spark, 60, 13).selectExpr(
        "id", *ROLES.features, "id % 34 - 2 AS asked"
    )
    as_of_options = {
        "change_order": ["time", "number"],
        "query_id": "id",
        "query_time": "asked",
    }
    result_df = nearest_as_of(
        initial_df, changes_df, query_df, ROLES, 4, **as_of_options
    )

    initial_rows = initial_df.collect()
    change_rows = changes_df.orderBy("time", "number").collect()
    expected = {}
    for query in query_df.collect():
        snapshot = {
            row.id: row
            for row in [
                *initial_rows,
                *(change for change in change_rows if change.time <= query.asked),
            ]
        }
        active_rows = [row for row in snapshot.values() if row.label]
        expected[query.id] = sorted(
            (euclidean(query, row), row.id, row.label) for row in active_rows
        )[:4]
    assert {
        row.id: [tuple(neighbor) for neighbor in row.nearest]
        for row in result_df.collect()
    } == expected


def test_extending_stored_index_does_not_rewrite_existing_files(
    spark, limits, tmp_path
):
    limits(cell_bytes=60 * ROW_BYTES)
    first_df = make_skewed_df(spark, 120, 14)
    second_df = make_skewed_df(spark, 400, 15, first_id=-1000)
    query_df = make_skewed_df(spark, 80, 16)
    StoredIndex.save(NeighborIndex.build(first_df, ROLES, 3), str(tmp_path))
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    original = StoredIndex.open(spark, str(tmp_path))
    extended = original.extend(second_df, "second")

    assert extended.index.cells.depth > original.index.cells.depth > 0
    assert extended.extend(second_df, "second") is extended
    assert mtimes_before == {path: path.stat().st_mtime_ns for path in mtimes_before}
    for query_subset_df in (query_df, query_df.filter("id = 1")):
        result_df = extended.index.search(query_subset_df)
        assert_exact_neighbors(result_df, first_df.union(second_df), query_subset_df, 3)
