"""Split conformal prediction of the plausible labels for each query (Papadopoulos et al., 2002)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearvote.operators.joins import LookupTable, cross_join_variants
from nearvote.operators.ordering import with_running_totals
from nearvote.operators.search import NEAREST, NeighborIndex
from nearvote.roles import Roles
from nearvote.workspace import materialize, materialize_with_metrics


def compute_p_values(
    training: DataFrame,
    calibration: DataFrame,
    queries: DataFrame,
    roles: Roles,
    query_id: str,
) -> DataFrame:
    """Compute the conformal `p_value` for each query and training label.

    The p-value is roughly the fraction of calibration rows whose nonconformity score for their true label is at
    least as high. The score is s / (s + o), where s is the distance to the nearest training row with that label
    and o to the nearest with any other. With fewer than two training labels it is undefined and the result is empty.
    """
    index = NeighborIndex.build(
        training, Roles(roles.id, roles.features), 1, by=[roles.label]
    )
    labels = materialize(training.select(roles.label).distinct())
    query_scores = materialize(
        _compute_nonconformity_scores(
            index, cross_join_variants(queries, labels), query_id, roles.label
        )
    )

    calibration_scores = _compute_nonconformity_scores(
        index,
        cross_join_variants(calibration.drop(roles.label), labels),
        roles.id,
        roles.label,
    )
    true_label_scores = calibration.join(
        calibration_scores, [roles.id, roles.label], "left"
    ).fillna(1.0, ["score"])
    all_scores = true_label_scores.select("score", F.lit(1).alias("n")).union(
        query_scores.select("score", F.lit(0))
    )
    score_counts, metrics = materialize_with_metrics(
        all_scores.groupBy("score").agg(F.sum("n").alias("n")), n=F.sum("n")
    )
    p_value = (1 + F.col("no_better")) / (1 + (metrics["n"] or 0))
    p_values = with_running_totals(
        score_counts, [], [F.desc("score")], no_better="n"
    ).select("score", p_value.alias("p_value"))
    return (
        LookupTable.of(p_values)
        .join(query_scores, ["score"])
        .select(query_id, roles.label, "p_value")
    )


def _compute_nonconformity_scores(
    index: NeighborIndex, queries: DataFrame, id_col: str, label_col: str
) -> DataFrame:
    distances = index.search(queries, id_col, keep=[id_col, label_col]).withColumn(
        "own", F.get(f"{NEAREST}.distance", 0)
    )
    window = (
        Window.partitionBy(id_col)
        .orderBy("own")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = distances.withColumns(
        {
            "best": F.min("own").over(window),
            "second": F.nth_value("own", 2).over(window),
        }
    )
    score = F.expr(
        "coalesce(try_divide(own, own + if(own = best, second, best)), 0.5D) AS score"
    )
    return ranked.filter("second IS NOT NULL").select(id_col, label_col, score)
