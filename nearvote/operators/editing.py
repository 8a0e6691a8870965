"""Repeated edited nearest neighbours: remove examples that their neighbours misclassify (Tomek, 1976)."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearvote.operators.joins import LookupTable
from nearvote.operators.search import NEAREST, nearest_others
from nearvote.operators.voting import (
    NEIGHBOR_LABELS,
    PREDICTION,
    count_label_votes,
    majority_vote,
)
from nearvote.roles import Roles
from nearvote.workspace import LoopCheckpointer


def edit(examples: DataFrame, roles: Roles, k: int) -> DataFrame:
    """Return each example's id and label, plus `removed_round` and the winning label `outvoted_by` if it was removed.

    Each round removes all outvoted rows at once, until none remain. Only rows that lost a neighbour are searched again.
    """
    checkpoint = LoopCheckpointer()
    removed_frames = []
    remaining = pending = examples.select(*roles.columns)
    unaffected = None
    for round_no in count(1):
        predictions = majority_vote(
            nearest_others(remaining, roles, k, keep=roles.columns, queries=pending)
        )
        is_outvoted = F.col("votes") > count_label_votes(
            F.col(NEIGHBOR_LABELS), F.col(roles.label)
        )
        outvoted_by = F.when(is_outvoted, F.col(PREDICTION)).alias("outvoted_by")
        evaluated = predictions.select(
            *roles.columns, F.col(f"{NEAREST}.id").alias("_neighbors"), outvoted_by
        )
        state = checkpoint(
            evaluated if unaffected is None else evaluated.unionByName(unaffected)
        )

        outvoted = state.filter("outvoted_by IS NOT NULL").withColumn(
            "removed_round", F.lit(round_no)
        )
        removed = LookupTable.of(
            outvoted.select(roles.id, roles.label, "removed_round", "outvoted_by")
        )
        removed_frames.append(removed.frame)
        remaining = state.filter("outvoted_by IS NULL")
        if not removed.stats["rows"]:
            retained = remaining.select(roles.id, roles.label)
            return reduce(DataFrame.unionByName, removed_frames).unionByName(
                retained, allowMissingColumns=True
            )

        edges = remaining.select(
            F.col(roles.id).alias("_row"), F.explode("_neighbors").alias(roles.id)
        )
        affected_ids = LookupTable.of(
            removed.join(edges, [roles.id])
            .select(F.col("_row").alias(roles.id))
            .distinct()
        )
        pending, unaffected = (
            affected_ids.join(remaining, [roles.id], how)
            for how in ("left_semi", "left_anti")
        )
