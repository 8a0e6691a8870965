"""Tests for the joins, array expressions and union-find shared by the operators."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from nearvote.llm.arrays import prefix_sums
from nearvote.llm.shuffles import salted_join, apply_bloom_filter
from nearvote.llm.union_find import find_roots
from nearvote.workspace import create_small_df
from tests.llm.brute_force import connected_components


def test_prefix_sums(spark):
    df = create_small_df(
        spark,
        [(list(range(3, 3 + size)),) for size in (0, 1, 2, 3, 8, 9, 1000)],
        "numbers array<int>",
    )
    for numbers, sums in df.select("numbers", prefix_sums(F.col("numbers"))).collect():
        assert sums == list(accumulate(numbers))


def test_salted_join_matches_plain_join_with_skewed_and_null_keys(spark):
    df = spark.range(300).selectExpr("id", "if(id % 3 = 0, 0, nullif(id, 1)) AS key")
    lookup_df = spark.range(100).selectExpr("id div 2 AS key", "-id AS value")
    for how in ("inner", "left"):
        assert set(salted_join(df, lookup_df, "key", ["id"], how).collect()) == set(
            df.join(lookup_df, "key", how).collect()
        )


@pytest.mark.parametrize(
    "filter_bytes, most_rows", [(1 << 20, 510), (64, 5000)], ids=["roomy", "overfull"]
)
def test_bloom_filter_has_no_false_negatives(spark, limits, filter_bytes, most_rows):
    limits(broadcast_bytes=filter_bytes)
    df = spark.range(5000).withColumn("key", F.xxhash64("id"))
    passed_ids = {
        row.id for row in apply_bloom_filter(df, df.filter("id < 500"), "key").collect()
    }
    assert passed_ids >= set(range(500)) and len(passed_ids) <= most_rows


def test_find_roots_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(60)] + [
        (300, node) for node in range(100, 300)
    ]
    edges += [
        (rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(160)
    ] + [(700, 700), (1, 0), (1, 0)]
    expected = connected_components({node for edge in edges for node in edge}, edges)
    roots = find_roots(create_small_df(spark, edges, "a long, b long")).collect()
    assert sorted(roots) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
