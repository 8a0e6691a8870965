"""Convert reply trees into formatted conversations using native DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearvote.functions.columns import evaluate_once
from nearvote.llm.chat_template import render
from nearvote.llm.shuffles import salted_join, store
from nearvote.workspace import materialize_with_metrics


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Select the top `branches` root-to-leaf paths of each conversation and format each as a single text.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`; other columns are ignored.
    Returns `conv_id`, `rank`, `leaf_id`, `score`, `formatted` and `loss_mask`. A path's score is the mean of its
    non-null message scores. Unscored paths rank last, and ties go to the longer path, then the lower leaf id.

    A message with a null or missing parent is a root, and a null `conv_id` is treated as a regular conversation.
    Null roles and texts are treated as empty. Rows are deduplicated by message id, keeping the highest score.
    A path that enters a cycle includes each message once, and a cycle with no leaf produces no path.
    """
    nodes = store(_build_nodes(messages))
    path_nodes = store(_build_ancestor_paths(nodes))
    paths = salted_join(
        path_nodes, nodes.select("node", "score"), "node", ["leaf"]
    ).groupBy("leaf")
    # Sum the scores in sorted order so that floating-point ties do not depend on partitioning.
    scores = F.sort_array(F.collect_list("score"))
    mean_score = F.try_divide(
        F.aggregate(scores, F.lit(0.0), lambda acc, score: acc + score),
        F.count("score"),
    )
    rank_window = Window.partitionBy("leaf.conv_id").orderBy(
        F.desc_nulls_last("score"), F.desc("length"), "leaf"
    )
    top_paths = (
        paths.agg(mean_score.alias("score"), F.count("*").alias("length"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= branches)
    )
    turns = salted_join(
        store(path_nodes.join(top_paths, "leaf")),
        nodes.select("node", "role", "text"),
        "node",
        ["leaf"],
    )
    ordered_turns = F.sort_array(
        F.collect_list(F.struct("height", "role", "text")), asc=False
    )
    return (
        turns.groupBy("leaf", "rank", "score")
        .agg(ordered_turns.alias("turns"))
        .withColumn("chat", evaluate_once(render(F.col("turns"))))
        .select(
            "leaf.conv_id", "rank", F.col("leaf.id").alias("leaf_id"), "score", "chat.*"
        )
    )


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into messages that each reply to the previous one.

    Every row becomes a message, including duplicates. Ties on `turn` are broken by role, then text, with nulls last.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(F.asc_nulls_last, ("turn", "role", "text"))
    )
    numbered = turns.select(
        "conv_id", F.row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    parent_id = F.nullif(F.col("message_id") - 1, F.lit(0))
    return numbered.withColumns(
        {"parent_id": parent_id, "score": F.lit(None).cast("double")}
    )


def _build_nodes(messages: DataFrame) -> DataFrame:
    """Deduplicate messages into one row per `node`, with its `score`, `parent`, `role` and `text`."""
    id_type = messages.schema["message_id"].dataType
    node, parent = (
        F.struct("conv_id", F.col(name).cast(id_type).alias("id"))
        for name in ("message_id", "parent_id")
    )
    score = F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score")
    content = F.struct(
        score,
        F.when(F.col("parent_id").isNotNull(), parent).alias("parent"),
        "role",
        "text",
    )
    deduplicated = messages.groupBy("conv_id", "message_id").agg(
        F.max(content).alias("content")
    )
    return deduplicated.select(node.alias("node"), "content.*")


def _build_ancestor_paths(nodes: DataFrame) -> DataFrame:
    """Return every `node` on the path from each `leaf` to its root, with its `height` above the leaf.

    Uses pointer jumping: `jumps` maps each node to its ancestor `stride` levels up. Each self-join doubles
    both the stride and the resolved length of every path, so a depth of n takes log n joins.
    """
    jumps = nodes.filter("parent IS NOT NULL").select(
        "node", F.col("parent").alias("ancestor")
    )
    leaves = nodes.select("node").join(
        jumps.select(F.col("ancestor").alias("node")).distinct(), "node", "left_anti"
    )
    path_nodes = store(
        leaves.select(
            F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height")
        )
    )
    max_tree_size = (
        nodes.groupBy("node.conv_id").count().agg(F.max("count")).first()[0] or 0
    )
    stride, has_jumps = 1, True
    while has_jumps and stride < max_tree_size:
        paths_and_jumps = path_nodes.unionByName(
            jumps.toDF("leaf", "node"), allowMissingColumns=True
        )
        ancestors = salted_join(paths_and_jumps, jumps, "node", ["leaf"]).select(
            "leaf",
            F.col("ancestor").alias("node"),
            (F.col("height") + stride).alias("height"),
        )
        ancestors, metrics = materialize_with_metrics(
            ancestors, store, jumps=F.count_if(F.col("height").isNull())
        )
        path_nodes = path_nodes.unionByName(ancestors.filter("height IS NOT NULL"))
        jumps = (
            ancestors.filter("height IS NULL")
            .select("leaf", "node")
            .toDF("node", "ancestor")
        )
        stride = 2 * stride
        has_jumps = metrics["jumps"] > 0
    return path_nodes.groupBy("leaf", "node").agg(F.min("height").alias("height"))
