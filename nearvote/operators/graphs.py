"""k-NN graph construction, connected components, clustering and label propagation."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearvote.operators.joins import LookupTable
from nearvote.operators.search import (
    EUCLIDEAN,
    NEAREST,
    Distance,
    nearest_others,
    ranked_neighbors,
)
from nearvote.operators.voting import winner
from nearvote.roles import Roles
from nearvote.settings import Limits
from nearvote.workspace import (
    LoopCheckpointer,
    materialize,
    materialize_with_metrics,
    write_out,
)

# Number of per-round results to union before compacting them into a single stored DataFrame.
UNION_WIDTH = 32


def build_knn_graph(df: DataFrame, roles: Roles, k: int) -> DataFrame:
    """Return edges from each row to its `k` nearest neighbours: id, `rank`, `neighbor_id`, `distance`, `is_mutual`."""
    edges = ranked_neighbors(nearest_others(df, roles, k), roles.id).select(
        roles.id, "rank", F.col("neighbor.id").alias("neighbor_id"), "neighbor.distance"
    )
    # A pair occurs at most twice, so this window avoids the skew a self-join would have on high-degree nodes.
    pair_window = Window.partitionBy(
        F.least(roles.id, "neighbor_id"), F.greatest(roles.id, "neighbor_id")
    )
    return edges.withColumn("is_mutual", F.count("*").over(pair_window) == 2)


def find_mutual_knn_clusters(df: DataFrame, roles: Roles, k: int) -> DataFrame:
    """Return each row's id with the minimum id (`cluster_id`) and row count (`cluster_size`) of its mutual k-NN cluster.

    Rows with identical features are treated as one point, so that duplicates do not fill each other's neighbour lists.
    """
    features = roles.feature_columns
    points = materialize(
        df.groupBy(*features).agg(
            F.min(roles.id).alias(roles.id), F.count("*").alias("_copies")
        )
    )
    graph = build_knn_graph(points, Roles(roles.id, roles.features), k)
    edges = graph.filter(
        F.col("is_mutual") & (F.col(roles.id) < F.col("neighbor_id"))
    ).select(roles.id, "neighbor_id")
    joined = points.join(
        connected_components(edges).toDF(roles.id, "_component"), roles.id, "left"
    )
    members = materialize(
        joined.withColumn("_component", F.coalesce("_component", roles.id))
    )
    clusters = LookupTable.of(
        members.groupBy("_component").agg(
            F.min(roles.id).alias("cluster_id"), F.sum("_copies").alias("cluster_size")
        )
    )
    point_clusters = LookupTable.of(
        clusters.join(members, ["_component"]).select(
            *features, "cluster_id", "cluster_size"
        )
    )
    return point_clusters.join(df, features).select(
        roles.id, "cluster_id", "cluster_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge table to `component`, a representative node of its connected component.

    Each iteration contracts every node into the neighbour with the lowest hash, which shrinks the graph by a
    constant factor regardless of its diameter (Bögeholz, Brand and Todor, 2020). Once the measured
    edge count fits in one shard, the remaining graph is solved in a single task.
    """
    max_local_edges = Limits.of(edges.sparkSession).shard_rows
    edges, metrics = materialize_with_metrics(edges.toDF("a", "b"), edges=F.count("*"))
    contractions = []
    checkpoint_edges = LoopCheckpointer()
    checkpoint_components = LoopCheckpointer()
    while metrics["edges"] > max_local_edges:
        hashed_endpoints = [
            F.struct(
                F.xxhash64(end, F.lit(len(contractions))).alias("lot"),
                F.col(end).alias("id"),
            )
            for end in "ab"
        ]
        min_endpoint = F.least(*hashed_endpoints)
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lowest")
        )
        leaders = materialize(
            endpoints.groupBy("node").agg(
                F.min_by("lowest.id", "lowest.lot").alias("leader")
            )
        )
        contractions.append(leaders)
        contracted = (
            edges.join(leaders.toDF("a", "leader_a"), "a")
            .join(leaders.toDF("b", "leader_b"), "b")
            .filter("leader_a != leader_b")
            .select(
                F.least("leader_a", "leader_b").alias("a"),
                F.greatest("leader_a", "leader_b").alias("b"),
            )
        )
        edges, metrics = materialize_with_metrics(
            contracted.distinct(), checkpoint_edges, edges=F.count("*")
        )

    components = edges.coalesce(1).mapInArrow(
        _find_local_components, edges.toDF("node", "component").schema
    )
    for leaders in reversed(contractions):
        expanded = leaders.join(
            components.toDF("leader", "component"), "leader", "left"
        )
        components = checkpoint_components(
            expanded.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return components


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[end] for end in "ab" for batch in batches]
    ).dictionary_encode()
    a, b = endpoints.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(endpoints.dictionary))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
    )


def propagate_labels(
    df: DataFrame, roles: Roles, k: int, distance: Distance = EUCLIDEAN
) -> DataFrame:
    """Return each row's id, propagated label and the `round_no` that set it (0 if given, null if never reached).

    In each round, every unlabelled row takes the majority label of the labelled rows among its `k` nearest neighbours.
    Only the previous round's rows (the frontier) are joined, since a row with an earlier labelled neighbour
    would already have a label.
    """
    unlabelled = df.filter(F.col(roles.label).isNull())
    neighbors = nearest_others(
        df, Roles(roles.id, roles.features), k, distance, queries=unlabelled
    )
    edges = write_out(
        neighbors.select(
            roles.id, F.posexplode(f"{NEAREST}.id").alias("_rank", "_link")
        )
    )
    seeds = df.filter(F.col(roles.label).isNotNull()).select(
        roles.id, roles.label, F.lit(0).alias("round_no")
    )
    frontier = LookupTable.of(seeds.withColumnRenamed(roles.id, "_link"))
    round_results = []
    for round_no in count(1):
        ranked_labels = F.sort_array(
            F.collect_list(F.struct("_rank", roles.label))
        ).alias("_ballots")
        votes = frontier.join(edges, ["_link"])
        if round_results:
            votes = votes.join(
                reduce(DataFrame.unionByName, round_results), roles.id, "left_anti"
            )
        majority_label = winner(F.col("_ballots")[roles.label])["label"].alias(
            roles.label
        )
        newly_labelled = (
            votes.groupBy(F.col(roles.id).alias("_link"))
            .agg(ranked_labels)
            .select("_link", majority_label)
        )
        frontier = LookupTable.of(newly_labelled, write_out)
        round_results.append(
            frontier.frame.toDF(roles.id, roles.label).withColumn(
                "round_no", F.lit(round_no)
            )
        )
        if len(round_results) == UNION_WIDTH:
            round_results = [
                write_out(
                    reduce(DataFrame.unionByName, round_results).hint("rebalance")
                )
            ]
        if not frontier.stats["rows"]:
            propagated = reduce(DataFrame.unionByName, round_results)
            return seeds.unionByName(
                unlabelled.select(roles.id).join(propagated, roles.id, "left")
            )
