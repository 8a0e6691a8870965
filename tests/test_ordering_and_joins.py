from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearvote.operators.graphs import connected_components, propagate_labels
from nearvote.operators.joins import (
    SHARD_COLUMN,
    LookupTable,
    apply_to_tiles,
    cross_join_variants,
    shard_hot_keys,
)
from nearvote.operators.ordering import (
    with_running_totals,
    with_row_index,
    with_next_position,
)
from nearvote.operators.ranking import with_rank
from nearvote.roles import Roles
from nearvote.workspace import create_small_df


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame (half the rows share a key, some keys are null) with AQE partition coalescing off."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield spark.range(600, numPartitions=3).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 7) END AS key",
        "hash(id) % 9 AS value",
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def same(actual_df, expected_df):
    return Counter(actual_df.collect()) == Counter(
        expected_df.select(*actual_df.columns).collect()
    )


def test_row_index_matches_window_row_number(rows):
    expected_df = rows.withColumn(
        "n", F.row_number().over(Window.orderBy("key", "id")) - 1
    )
    assert same(with_row_index(rows, ["key", "id"], "n"), expected_df)
    assert with_row_index(rows.limit(0), ["id"], "n").collect() == []


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_window_sum(rows, by):
    expected_df = rows.withColumn(
        "total", F.sum("value").over(Window.partitionBy(*by).orderBy(F.desc("id")))
    )
    assert same(
        with_running_totals(rows, by, [F.desc("id")], total="value"), expected_df
    )


@pytest.mark.parametrize("broadcast_bytes", [100, 1 << 20])
def test_rank_matches_window_rank(rows, limits, broadcast_bytes):
    limits(broadcast_bytes=broadcast_bytes, shard_rows=20)
    expected_df = rows.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("value")))
    )
    assert same(with_rank(rows, "value", "rank"), expected_df)


def test_next_position_matches_window_lead(rows, limits):
    limits(shard_rows=10)
    rows = rows.dropna()
    expected_df = rows.withColumn(
        "next", F.lead("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert same(with_next_position(rows, "key", "id", "next"), expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_above_broadcast_threshold_uses_sort_merge_join(rows, limits, how):
    limits(broadcast_bytes=100, shard_rows=20)
    lookup_df = rows.filter("key != '3'").groupBy("key").count()
    joined_df = LookupTable.of(lookup_df).join(rows, ["key"], how)
    assert "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert same(joined_df, rows.join(lookup_df, "key", how))


def test_hot_key_is_split_into_bounded_tiles_with_right_side_replicated(rows, limits):
    limits(shard_rows=50)
    tiles = apply_to_tiles(
        rows,
        rows.select("key").distinct(),
        9,
        ["key"],
        ["id"],
        lambda left, right: pa.table({"rows": [len(left)], "partners": [len(right)]}),
        StructType.fromDDL("rows long, partners long"),
    ).collect()
    assert (
        sum(tile.rows for tile in tiles) == 600
        and max(tile.rows for tile in tiles) < 75
    )
    assert {tile.partners for tile in tiles} == {1}


def test_cross_join_repeats_rows_once_per_variant(rows):
    variants_df = rows.select(F.col("value").alias("variant")).distinct()
    assert Counter(
        row.variant for row in cross_join_variants(rows, variants_df).collect()
    ) == dict.fromkeys(range(-8, 9), 600)
    assert cross_join_variants(rows, variants_df.limit(0)).count() == 0


@pytest.mark.parametrize("shard_rows", [40, 10_000])
def test_connected_components_of_long_chain_star_and_pair(spark, limits, shard_rows):
    limits(shard_rows=shard_rows)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1050, n) for n in range(1000, 1050)]
        + [(2001, 2000)]
    )
    grouped = connected_components(
        create_small_df(spark, edges, "a long, b long")
    ).groupBy("component")
    components = grouped.agg(F.sort_array(F.collect_list("node"))).collect()
    assert sorted(nodes for _, nodes in components) == [
        list(range(301)),
        list(range(1000, 1051)),
        [2000, 2001],
    ]


def test_labels_propagate_along_chain_but_not_to_disconnected_component(
    spark, monkeypatch
):
    monkeypatch.setattr("nearvote.operators.graphs.UNION_WIDTH", 3)
    chain = [(n, float(n * n), None if n else "seed") for n in range(7)]
    df = create_small_df(
        spark,
        [*chain, (20, 900.0, None), (21, 901.0, None)],
        "id long, x double, label string",
    )
    propagated = sorted(
        map(tuple, propagate_labels(df, Roles("id", ["x"], "label"), 1).collect())
    )
    assert propagated == [
        *((n, "seed", n) for n in range(7)),
        (20, None, None),
        (21, None, None),
    ]


def test_less_frequent_hot_keys_excluded_from_broadcast_are_still_sharded(
    spark, limits
):
    limits(broadcast_bytes=100, shard_rows=50)
    df = spark.range(4000).selectExpr("id", "if(id < 2000, 0, id % 10) AS key")
    left_df, right_df, _ = shard_hot_keys(
        df, spark.range(10).toDF("key"), ["key"], ["id"]
    )
    shard_sizes = [
        size
        for *_, size in left_df.join(right_df, ["key", SHARD_COLUMN])
        .groupBy("key", SHARD_COLUMN)
        .count()
        .collect()
    ]
    assert sum(shard_sizes) == 4000 and max(shard_sizes) < 80
