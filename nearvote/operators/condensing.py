"""Nearest-neighbour condensing: select a training subset that preserves every training row's 1-NN label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearvote.operators.joins import LookupTable
from nearvote.operators.ordering import first_rows
from nearvote.operators.search import EUCLIDEAN, NEAREST, Distance, nearest
from nearvote.operators.voting import NEIGHBOR_LABELS
from nearvote.roles import Roles
from nearvote.workspace import materialize


def condense(
    training: DataFrame,
    roles: Roles,
    distance: Distance = EUCLIDEAN,
    max_candidates: int = 16,
) -> DataFrame:
    """Return each row's id and label, with a `kept` flag marking a subset that preserves all rows' 1-NN labels.

    A row is covered by any kept row that ranks ahead of its nearest neighbour of another class, including itself.
    From up to `max_candidates` such prototypes, each row selects the one that could cover the most rows.
    This takes a single search, whereas iteratively adding misclassified rows takes one search per addition.
    """
    deduplicated = materialize(first_rows(training, [roles.point()], [roles.id]))
    neighbors = nearest(
        deduplicated, deduplicated, roles, max_candidates, distance, keep=[roles.id]
    )
    first_mismatch = F.array_position(
        F.transform(NEIGHBOR_LABELS, lambda label: label != F.get(NEIGHBOR_LABELS, 0)),
        True,
    )
    n_candidates = F.when(first_mismatch > 0, first_mismatch - 1).otherwise(
        max_candidates
    )
    candidates = materialize(
        neighbors.select(
            roles.id,
            F.explode(F.slice(f"{NEAREST}.id", 1, n_candidates)).alias("_guard"),
        )
    )

    # The second pass favours the prototypes selected most often in the first, so rarely selected ones can be dropped.
    assignments = candidates
    for _ in range(2):
        coverage = LookupTable.of(
            assignments.groupBy("_guard").agg(F.count("*").alias("_demand"))
        )
        best_prototype = F.max(F.struct("_demand", "_guard"))["_guard"]
        assignments = (
            coverage.join(candidates, ["_guard"])
            .groupBy(roles.id)
            .agg(best_prototype.alias("_guard"))
        )
    prototypes = assignments.select(
        F.col("_guard").alias(roles.id), F.lit(True).alias("kept")
    ).distinct()
    return (
        training.select(roles.id, roles.label)
        .join(prototypes, roles.id, "left")
        .fillna(False, ["kept"])
    )
