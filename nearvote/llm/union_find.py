"""Distributed union-find using only DataFrame operations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearvote.llm.shuffles import SALT_COLUMN, compute_salt, store
from nearvote.workspace import LoopCheckpointer, materialize_with_metrics


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge table to its `root`, the smallest node in its connected component.

    Roots have no row of their own. Each iteration hooks every node to its smallest neighbour, applies path halving
    to the hooks, and rewires all other edges to the hooks of their endpoints (Liu and Tarjan, 2019). The edge
    count never grows, and a chain converges in a number of iterations logarithmic in its length.
    """
    checkpoint = partial(store, write=LoopCheckpointer())
    edges = edges.toDF("a", "b").select(*_orient_edge(F.col("a"), F.col("b")))
    edges, metrics = materialize_with_metrics(edges, checkpoint, moved=F.count("*"))
    while metrics["moved"]:
        edges, metrics = materialize_with_metrics(
            _hook_and_compress(edges.filter("node != parent")),
            checkpoint,
            moved=F.count_if("moved"),
        )
    return edges.select("node", F.col("parent").alias("root"))


def _orient_edge(a: Column, b: Column) -> list[Column]:
    return [F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")]


def _hook_and_compress(edges: DataFrame) -> DataFrame:
    node, parent = F.col("node"), F.col("parent")
    endpoints = edges.select(
        node,
        parent,
        F.explode(F.array(node, parent)).alias("end"),
        compute_salt(edges, ["node", "parent"]),
    )
    # A node's hook is the minimum of itself and its neighbours. Salting limits skew: only per-salt minima are merged.
    min_parent = F.min(F.min(parent)).over(Window.partitionBy("end"))
    hooked = (
        endpoints.join(
            endpoints.groupBy("end", SALT_COLUMN).agg(min_parent.alias("hook")),
            ["end", SALT_COLUMN],
        )
        .groupBy(node, parent)
        .agg(
            F.min(F.when(F.col("end") == node, F.col("hook"))).alias("hook"),
            F.min(F.when(F.col("end") == parent, F.col("hook"))).alias("grandparent"),
        )
    )
    is_hook = F.col("hook") == parent
    return hooked.select(
        *_orient_edge(
            F.when(is_hook, node).otherwise(F.col("hook")), F.col("grandparent")
        ),
        (~is_hook | (F.col("grandparent") != parent)).alias("moved"),
    )
