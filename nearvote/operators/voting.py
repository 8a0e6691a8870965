"""Voting rules that turn neighbor lists into predictions. Ties always go to the label with the best-ranked neighbor.

Each query's neighbors are stored in one array column, so a vote is a row-level expression and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearvote.functions.columns import explode_literals, evaluate_once, let
from nearvote.functions.numbers import safe_divide
from nearvote.operators.joins import LookupTable
from nearvote.operators.search import NEAREST

PREDICTION = "prediction"
NEIGHBORS = "neighbors"
NEIGHBOR_LABELS = f"{NEAREST}.label"


def winner(labels: Column) -> Column:
    """Return a struct with the most frequent `label` in a ranked array and its `votes`, or null if it is empty."""

    def select_top_label(ranked_labels: Column) -> Column:
        candidates = F.array_distinct(ranked_labels)
        return F.array_max(
            F.transform(
                candidates,
                lambda label, i: _vote_sort_key(
                    count_label_votes(ranked_labels, label), i, label
                ),
            )
        )

    return let(labels, select_top_label)


def count_label_votes(labels: Column, label: Column) -> Column:
    return F.size(labels) - F.size(F.array_remove(labels, label))


def _vote_sort_key(votes: Column, first_position: Column, label: Column) -> Column:
    """Build a struct whose maximum is the label with the most votes, breaking ties by earliest position."""
    return F.struct(
        votes.alias("votes"),
        (-first_position).alias("precedence"),
        label.alias("label"),
    )


def majority_vote(neighbors_df: DataFrame) -> DataFrame:
    """Add `PREDICTION` and its `votes`; both are null for a query without neighbors."""
    voted_df = neighbors_df.withColumn(
        "_winner", evaluate_once(winner(F.col(NEIGHBOR_LABELS)))
    )
    return voted_df.select(
        *neighbors_df.columns, F.col("_winner.label").alias(PREDICTION), "_winner.votes"
    )


def votes_by_count(neighbors_df: DataFrame, counts: Sequence[int]) -> DataFrame:
    """Return one row per query and `NEIGHBORS` value in `counts`, with the `PREDICTION` from that many neighbors."""

    # Key each neighbor by its label's running vote count. The maximum of the first k keys is the winner for that k.
    def build_running_keys(ranked_labels: Column) -> Column:
        def build_key(label, index):
            prefix_votes = F.filter(
                ranked_labels,
                lambda other, position: (position <= index) & (other == label),
            )
            return _vote_sort_key(
                F.size(prefix_votes), F.array_position(ranked_labels, label), label
            )

        return F.transform(ranked_labels, build_key)

    keyed_df = neighbors_df.withColumn(
        "_standings", let(F.col(NEIGHBOR_LABELS), build_running_keys)
    )
    keyed_df = keyed_df.withColumn(NEIGHBORS, explode_literals(sorted(set(counts))))
    max_key = F.array_max(F.slice("_standings", 1, F.col(NEIGHBORS)))
    return keyed_df.withColumn(PREDICTION, max_key["label"]).drop(NEAREST, "_standings")


def tallies(neighbors_df: DataFrame, *keep: str) -> DataFrame:
    """Return one row per query and distinct neighbor `label`, with `votes`, `share`, `best_rank` and `is_winner`."""
    labels = F.col(NEIGHBOR_LABELS)
    label = F.col("label")
    votes = count_label_votes(labels, label)
    return (
        majority_vote(neighbors_df)
        .withColumn("label", F.explode(F.array_distinct(labels)))
        .select(
            *keep,
            "label",
            votes.alias("votes"),
            (votes / F.size(labels)).alias("share"),
            F.array_position(labels, label).cast("int").alias("best_rank"),
            (label == F.col(PREDICTION)).alias("is_winner"),
        )
    )


def distance_weighted_vote(neighbors_df: DataFrame) -> DataFrame:
    """Add `PREDICTION` and its `share` of the total weight, weighting each neighbor by inverse distance.

    If a query has exact matches (distance 0), only those neighbors are counted.
    """
    has_exact_match = F.get(NEAREST, 0)["distance"] == 0

    def to_weighted_vote(neighbor):
        distance = neighbor["distance"]
        weight = F.when(has_exact_match, (distance == 0).cast("double")).otherwise(
            1 / distance
        )
        return F.struct(neighbor["label"].alias("label"), weight.alias("weight"))

    def build_key(vote, index):
        label_weight = _sum_in_order(
            F.filter("_ballots", lambda other: other["label"] == vote["label"])[
                "weight"
            ]
        )
        return _vote_sort_key(label_weight, index, vote["label"])

    voted_df = neighbors_df.withColumn(
        "_ballots", F.transform(NEAREST, to_weighted_vote)
    )
    voted_df = voted_df.withColumn(
        "_winner", F.array_max(F.transform("_ballots", build_key))
    )
    share = safe_divide("_winner.votes", _sum_in_order(F.col("_ballots.weight")))
    return voted_df.select(
        *neighbors_df.columns,
        F.col("_winner.label").alias(PREDICTION),
        share.alias("share"),
    )


def class_balanced_vote(
    neighbors_df: DataFrame, query_id: str, train_df: DataFrame, label: str
) -> DataFrame:
    """Return each query's `PREDICTION`: the label with the most `votes` relative to its class size in `train_df`."""
    class_sizes = LookupTable.of(
        train_df.groupBy(F.col(label).alias("label")).agg(
            F.count("*").alias("class_size")
        )
    )
    sort_key = F.struct(
        F.col("votes") / F.col("class_size"), -F.col("best_rank"), "label", "votes"
    )
    winners_df = (
        class_sizes.join(tallies(neighbors_df, query_id), ["label"])
        .groupBy(query_id)
        .agg(F.max(sort_key).alias("winner"))
    )
    return winners_df.select(
        query_id, F.col("winner.label").alias(PREDICTION), "winner.votes"
    )


def voter_influence(neighbors_df: DataFrame, label: str, k: int) -> DataFrame:
    """For each `voter` among the top `k` neighbors, count its `n_votes` and the predictions it made right or wrong.

    `neighbors_df` must list `k + 1` neighbors, so that the next nearest can replace a voter that is left out.
    """
    labels = F.col(NEIGHBOR_LABELS)
    position = F.col("place")

    def is_correct(voter_labels: Column) -> Column:
        return winner(voter_labels)["label"].eqNullSafe(F.col(label))

    baseline_df = neighbors_df.withColumn("with_it", is_correct(F.slice(labels, 1, k)))
    votes_df = baseline_df.select(
        "*", F.posexplode(F.slice(f"{NEAREST}.id", 1, k)).alias("place", "voter")
    )
    votes_df = votes_df.withColumn(
        "without_it",
        is_correct(
            F.concat(F.slice(labels, 1, position), F.slice(labels, position + 2, k))
        ),
    )
    return votes_df.groupBy("voter").agg(
        F.count("*").alias("n_votes"),
        F.expr("count_if(with_it AND NOT without_it) AS n_helped"),
        F.expr("count_if(without_it AND NOT with_it) AS n_harmed"),
    )


def mean_neighbor_label() -> Column:
    """Return the unweighted mean of the neighbors' numeric labels, for k-NN regression."""
    return F.try_divide(_sum_in_order(F.col(NEIGHBOR_LABELS)), F.size(NEAREST))


def _sum_in_order(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
