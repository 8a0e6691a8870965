"""Exact point-in-time nearest neighbor search over a training set that changes over time.

Changes get sequence numbers in time order and are split into equal-sized buckets, the leaves of a segment tree.
Each record version is assigned, with its validity interval, to the widest nodes that accept it. A query searches
its own leaf and that leaf's ancestors, which together contain every version valid at the query time exactly once.

A node accepts a version whose validity interval fully covers it. It also accepts a partial overlap, provided that
queries have few invalid versions to skip as a result. Unless the changes outnumber the unchanged records, most
versions are therefore stored once, in the root. The root is searched first, and its k-th neighbor distance bounds
the search of the other nodes. Row replication is at most logarithmic, however often a single record changes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearvote.functions.columns import explode_literals
from nearvote.operators.joins import LookupTable
from nearvote.operators.ordering import with_running_totals, with_next_position
from nearvote.operators.search.distances import EUCLIDEAN, Distance, Minkowski
from nearvote.operators.search.exact import answered, nearest
from nearvote.operators.search.index import NEAREST, NeighborIndex, top_k_neighbors
from nearvote.roles import Roles
from nearvote.settings import Limits
from nearvote.workspace import materialize, materialize_with_metrics

# Maximum number of children per node.
FANOUT = 8
# Approximate cap on partially overlapping versions in a non-leaf node, per record or per distinct feature vector.
CROWD = 64


@dataclass(frozen=True)
class _ValidityIntervalDistance(Distance):
    """A distance that is NaN unless the point is valid at the query time.

    A point's last two coordinates are its validity interval, [from, until). A query's last coordinate is its time.
    """

    base: Minkowski

    @property
    def order(self):
        return self.base.order

    def axes(self, width):
        return width - 2

    def between(self, queries, points):
        is_valid = (points[-2] <= queries[-1]) & (queries[-1] < points[-1])
        return np.where(is_valid, self.base.between(queries[:-2], points[:-2]), np.nan)

    def reach(self, radius, queries):
        return self.base.reach(radius, queries)


def nearest_as_of(
    initial: DataFrame,
    changes: DataFrame,
    queries: DataFrame,
    roles: Roles,
    k: int,
    distance: Minkowski = EUCLIDEAN,
    *,
    change_order: Sequence[str],
    query_id: str,
    query_time: str,
) -> DataFrame:
    """Return each query's id and its `k` nearest neighbors among the usable records as of `query_time`.

    A change is a full-record upsert, effective from its timestamp. A change that is not usable acts as a delete.
    `change_order` is the timestamp column of `changes`, followed by tie-breakers that make the ordering unique.
    """
    change_time, *tie_breakers = change_order
    events = changes.select(
        *roles.columns, *change_order, F.lit(1).alias("_is_change")
    ).unionByName(
        queries.select(
            F.col(query_id).alias("_query"),
            *roles.features,
            F.col(query_time).alias(change_time),
            F.lit(0).alias("_is_change"),
        ),
        allowMissingColumns=True,
    )
    # An event's sequence number is the running count of changes. Initial records are valid from sequence number 0.
    events = with_running_totals(
        events,
        [],
        [change_time, F.desc("_is_change"), *tie_breakers],
        _from="_is_change",
    )
    events, metrics = materialize_with_metrics(events, changes=F.sum("_is_change"))
    end_seq = (metrics["changes"] or 0) + 1

    history = initial.select(*roles.columns, F.lit(0).alias("_from")).unionByName(
        events.filter("_is_change = 1").select(*roles.columns, "_from")
    )
    versions = with_next_position(history, roles.id, "_from", "_until").fillna(
        end_seq, ["_until"]
    )
    is_unchanged = F.col("_until") - F.col("_from") == end_seq
    versions, metrics = materialize_with_metrics(
        versions.filter(roles.usable()).filter("_from < _until"),
        unchanged=F.count_if(is_unchanged),
    )
    limits = Limits.of(events.sparkSession)
    tree = _TimeSegmentTree(limits.slab_changes, end_seq, metrics["unchanged"])
    versions = tree.with_widest(versions, roles.features)
    in_root = is_unchanged | (F.col("_widest") >= end_seq)

    temporal_roles = replace(roles, features=[*roles.features, "_from", "_until"])
    temporal_distance = _ValidityIntervalDistance(distance)
    query_points = events.filter("_is_change = 0").select(
        "_query", *roles.features, "_from", F.col("_from").alias("_until")
    )
    # Every query searches the root, so split it: a single large cell would be replicated in full to each query shard.
    root_index = NeighborIndex.build(
        versions.filter(in_root), temporal_roles, k, temporal_distance
    )
    root_index = replace(
        root_index, cells=root_index.cells.divided(2 * limits.shard_rows)
    )
    root_neighbors = materialize(root_index.search(query_points, "_query"))
    candidates = root_neighbors.select("_query", NEAREST)
    if tree.widths:
        radius = F.coalesce(F.get(NEAREST, k - 1)["distance"], F.lit(math.inf))
        search_inputs = tree.filed(
            versions.filter(~in_root)
        ), root_neighbors.withColumn("_node", tree.nodes_at("_from"))
        node_neighbors = nearest(
            *search_inputs,
            temporal_roles,
            k,
            temporal_distance,
            by=["_node"],
            query_id="_query",
            keep=["_query"],
            within=radius,
        )
        candidates = candidates.unionByName(answered(node_neighbors))
    merged_neighbors = top_k_neighbors(F.flatten(F.collect_list(NEAREST)), k)
    return candidates.groupBy(F.col("_query").alias(query_id)).agg(
        merged_neighbors.alias(NEAREST)
    )


@dataclass(frozen=True)
class _TimeSegmentTree:
    """A segment tree over the sequence numbers [0, `end`), with leaves of width `slab`.

    `n_unchanged` is the number of records that do not change anywhere in that range.
    """

    slab: int
    end: int
    n_unchanged: int

    @property
    def widths(self) -> list[int]:
        """The node width, in sequence numbers, at each level below the root, from the leaves up.

        Nodes that are too wide to accept any partial overlap have only two children, which limits replication.
        """
        widths, width = [], self.slab
        while width < self.end:
            widths.append(width)
            width *= FANOUT if min(width * FANOUT, self.end) <= self.n_unchanged else 2
        return widths

    def with_widest(self, versions: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add `_widest`, the maximum width of a node that accepts the version as a partial overlap.

        Each change accounts for at most one invalid version at any point in time, so the invalid versions in a node
        never outnumber the unchanged records.
        """
        interval_length = F.col("_until") - F.col("_from")
        hashed_versions = versions.withColumn("_position", F.xxhash64(*features))
        version_counts = (
            hashed_versions.filter(interval_length < self.end)
            .groupBy("_position")
            .agg(F.count("*").alias("_versions"))
        )
        hot_keys = LookupTable.of(version_counts.filter(F.col("_versions") > CROWD))
        max_width = F.least(
            F.lit(self.n_unchanged),
            CROWD * interval_length,
            CROWD * self.end / F.col("_versions"),
        )
        max_width = F.greatest(max_width, F.lit(self.slab))
        return hot_keys.join(hashed_versions, ["_position"], "left").select(
            *versions.columns, max_width.alias("_widest")
        )

    def filed(self, versions: DataFrame) -> DataFrame:
        """Assign each non-root version to every `_node` that accepts it and whose parent does not."""
        level, index = F.col("_level"), F.col("_index")
        widths = F.lit([*self.widths, self.end])
        candidates = versions.withColumn(
            "_level", explode_literals(range(len(self.widths)))
        )
        candidates = candidates.withColumns(
            {"_width": widths[level], "_parent_width": widths[level + 1]}
        )
        candidates = candidates.filter("_parent_width > _widest")

        # Only nodes near either end of a validity interval can have a parent that the interval does not cover.
        first_index = F.expr("_from div _width")
        last_index = F.expr("(_until - 1) div _width")
        leading = F.sequence(first_index, F.least(last_index, first_index + FANOUT - 1))
        trailing = F.sequence(
            F.greatest(first_index, last_index - FANOUT + 1), last_index
        )
        candidates = candidates.withColumn(
            "_index", F.explode(F.array_union(leading, trailing))
        )
        covers_start, covers_end = self._covered_ends(
            index * F.col("_width"), F.col("_width")
        )
        covers_parent_start, covers_parent_end = self._covered_ends(
            index * F.col("_width"), F.col("_parent_width")
        )
        is_accepted = (covers_start & covers_end) | F.expr("_width <= _widest")
        # Normalize interval bounds outside the node, so that versions with equal features become identical points.
        return candidates.filter(
            is_accepted & ~(covers_parent_start & covers_parent_end)
        ).withColumns(
            {
                "_node": self._node(level, index),
                "_from": F.when(covers_start, 0).otherwise(F.col("_from")),
                "_until": F.when(covers_end, self.end).otherwise(F.col("_until")),
            }
        )

    def nodes_at(self, seq_col: str) -> Column:
        """Explode to one row per non-root node that contains the sequence number in `seq_col`."""
        indexes = [F.expr(f"{seq_col} div {width}") for width in self.widths]
        return F.explode(
            F.array(*[self._node(level, index) for level, index in enumerate(indexes)])
        )

    def _node(self, level: Column | int, index: Column) -> Column:
        return index * len(self.widths) + level

    def _covered_ends(self, seq: Column, width: Column) -> tuple[Column, Column]:
        """Return whether the validity interval covers the start, and the end, of the `width`-wide node at `seq`."""
        node_start = seq - seq % width
        return F.col("_from") <= node_start, F.col("_until") >= F.least(
            node_start + width, F.lit(self.end)
        )
