"""Fixed-radius neighbour voting without materializing the query-neighbour pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from nearvote.functions.vectors import to_matrix
from nearvote.operators.joins import LookupTable
from nearvote.operators.search.cells import POINT, REACH, Cells
from nearvote.operators.search.distances import EUCLIDEAN, Minkowski
from nearvote.operators.search.tiles import sum_weights_within_radius
from nearvote.roles import Roles
from nearvote.workspace import materialize


def vote_within_radius(
    training: DataFrame,
    queries: DataFrame,
    roles: Roles,
    radius: float,
    distance: Minkowski = EUCLIDEAN,
) -> DataFrame:
    """Add `n_neighbors` within `radius` (inclusive), their most frequent label as `prediction`, and its `votes`.

    Ties go to the lowest label. Rows with identical features are processed once, on both sides of the join.
    """
    queries = queries.withColumn(POINT, roles.point())
    weighted_points = training.groupBy(
        roles.point().alias(POINT), F.col(roles.label).alias("label")
    ).count()
    query_points = materialize(queries.select(POINT).distinct())
    vote_counts = _count_votes(
        Cells.of(weighted_points, (), distance), query_points, radius, distance
    )
    predictions = vote_counts.groupBy(POINT).agg(
        F.sum("votes").alias("n_neighbors"),
        F.min_by("label", F.struct(-F.col("votes"), "label")).alias("prediction"),
        F.max("votes").alias("votes"),
    )
    return (
        LookupTable.of(predictions)
        .join(queries, [POINT], "left")
        .drop(POINT)
        .fillna(0, ["n_neighbors", "votes"])
    )


def _count_votes(
    cells: Cells, query_points: DataFrame, radius: float, distance: Minkowski
) -> DataFrame:
    """Sum the `votes` across all cells for each query point and `label`."""

    def count_tile_votes(tile_probes: pa.Table, points: pa.Table) -> pa.Table:
        labels = points["label"].combine_chunks().dictionary_encode()
        results = [np.empty((3, 0), np.int64)]
        if len(tile_probes) and len(points):
            queries = to_matrix(tile_probes[POINT])
            positions = to_matrix(points[POINT])
            codes = labels.indices.to_numpy()
            weights = points["count"].to_numpy()
            for code in range(len(labels.dictionary)):
                totals = sum_weights_within_radius(
                    positions[:, codes == code],
                    weights[codes == code],
                    queries,
                    radius,
                    distance,
                )
                matched_idx = np.flatnonzero(totals)
                results.append(
                    np.stack(
                        [
                            matched_idx,
                            np.full(len(matched_idx), code),
                            totals[matched_idx],
                        ]
                    )
                )
        probe_idx, code, votes = np.concatenate(results, axis=1)
        return pa.table(
            {
                POINT: tile_probes[POINT].take(probe_idx),
                "label": labels.dictionary.take(code),
                "votes": votes,
            }
        )

    probes = query_points.withColumn(REACH, F.lit(distance.reach(radius, None)))
    schema = StructType(
        [
            query_points.schema[POINT],
            cells.points.schema["label"],
            StructField("votes", LongType()),
        ]
    )
    partial_counts = cells.scan(
        cells.within_reach(probes, distance.order), POINT, count_tile_votes, schema
    )
    return partial_counts.groupBy(POINT, "label").agg(F.sum("votes").alias("votes"))
