"""Exact kNN joins of queries against training rows, and self-joins of the training rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearvote.functions.columns import unique
from nearvote.operators.search.distances import EUCLIDEAN, Distance, WithCategory
from nearvote.operators.search.index import (
    NEAREST,
    NeighborIndex,
    top_k_neighbors,
    validate_neighbor_count,
)
from nearvote.roles import Roles
from nearvote.workspace import materialize


def nearest(
    training: DataFrame,
    queries: DataFrame,
    roles: Roles,
    k: int,
    distance: Distance | WithCategory = EUCLIDEAN,
    *,
    by: Sequence[str] = (),
    query_id: str | None = None,
    keep: Sequence[str] | None = None,
    within: Column | float = math.inf,
    thinned: bool = False,
) -> DataFrame:
    """Return each query's `keep` columns (all by default) and its `k` nearest training rows as `NEAREST`.

    Both inputs need finite features with the same column names. Set `query_id` if the query id column
    differs from the training id column. A query only matches rows with the same values in the `by` columns.
    Neighbours farther than `within` are excluded; it must be the same for duplicate queries in a group.
    Set `thinned` to skip a shuffle if no group has more than `k` training rows with identical features.
    """
    if not isinstance(distance, WithCategory):
        index = NeighborIndex.build(training, roles, k, distance, by, thinned)
        return index.search(queries, query_id, keep, within=within)

    # A true neighbour is in the top k of the query's category, or in the top k with the penalty applied to all rows.
    keep = list(keep or queries.columns)
    options = {"query_id": query_id, "within": within, "thinned": thinned}
    same_category = nearest(
        training,
        queries,
        roles,
        k,
        distance.numeric,
        by=[*by, distance.column],
        **options,
    )
    same_category = materialize(same_category.withColumnRenamed(NEAREST, "_own"))
    penalized_distance = replace(
        distance.numeric, offset=distance.numeric.offset + distance.penalty
    )
    candidates = nearest(
        training,
        same_category,
        roles,
        k,
        penalized_distance,
        by=by,
        keep=[*keep, "_own"],
        **options,
    )
    other_neighbors = F.filter(
        NEAREST, lambda neighbor: ~F.array_contains("_own.id", neighbor["id"])
    )
    return candidates.select(
        *keep, top_k_neighbors(F.concat("_own", other_neighbors), k).alias(NEAREST)
    )


def nearest_others(
    df: DataFrame,
    roles: Roles,
    k: int,
    distance: Distance | WithCategory = EUCLIDEAN,
    *,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
    queries: DataFrame | None = None,
) -> DataFrame:
    """Return each row's id, `keep` columns and `k` nearest other rows. `queries` optionally gives a subset of `df`."""
    validate_neighbor_count(k)
    queries = df if queries is None else queries
    neighbors_df = nearest(
        df, queries, roles, k + 1, distance, by=by, keep=unique([roles.id, *by, *keep])
    )
    return exclude_self_matches(neighbors_df, roles.id, k)


def exclude_self_matches(neighbors_df: DataFrame, id_column: str, k: int) -> DataFrame:
    """Remove each row from its own list of `k + 1` neighbours and keep the first `k`."""
    other_neighbors = F.filter(
        NEAREST, lambda neighbor: neighbor["id"] != F.col(id_column)
    )
    return neighbors_df.withColumn(NEAREST, F.slice(other_neighbors, 1, k))


def answered(neighbors_df: DataFrame) -> DataFrame:
    """Filter to queries with at least one neighbour."""
    return neighbors_df.filter(F.size(NEAREST) > 0)


def ranked_neighbors(neighbors_df: DataFrame, *keep: str) -> DataFrame:
    """Explode to one row per query and neighbour, with the `keep` columns, a 1-based `rank` and a `neighbor` struct."""
    exploded = neighbors_df.select(
        *keep, F.posexplode(NEAREST).alias("rank", "neighbor")
    )
    return exploded.withColumn("rank", F.col("rank") + 1)
