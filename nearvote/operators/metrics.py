"""Classification metrics. Each one first aggregates the rows into a table of counts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearvote.functions.numbers import safe_divide
from nearvote.operators.joins import LookupTable
from nearvote.operators.ordering import with_running_totals
from nearvote.operators.voting import NEIGHBOR_LABELS, PREDICTION, count_label_votes
from nearvote.workspace import materialize, materialize_with_metrics

CLASS_METRICS = ("precision", "recall", "f1")
METRICS = (*CLASS_METRICS, "accuracy")


class Score(NamedTuple):
    n_tested: int = 0
    n_correct: int = 0
    accuracy: float = 0.0


class UnmatchedIdError(ValueError):
    """Raised when predictions and true labels do not match one-to-one by id."""


def validate_metrics(names: Sequence[str]) -> None:
    unknown = [name for name in names if name not in METRICS]
    if unknown:
        raise ValueError(
            f"unknown metric {unknown[0]!r}; choose from {', '.join(METRICS)}"
        )


def align_predictions(
    predictions: DataFrame, true_labels: DataFrame, id_column: str
) -> DataFrame:
    """Match each prediction to its true label. Raises unless every id occurs exactly once on each side.

    A single aggregation both matches and validates the rows.
    """
    combined = predictions.withColumn("_side", F.lit(1)).unionByName(
        true_labels.withColumn("_side", F.lit(-1)), allowMissingColumns=True
    )
    first_values = [
        F.first(name, ignorenulls=True).alias(name)
        for name in combined.drop(id_column, "_side").columns
    ]
    is_unmatched = (F.count("*") != 2) | (F.sum("_side") != 0)
    aligned, unmatched_stats = materialize_with_metrics(
        combined.groupBy(id_column).agg(
            *first_values, is_unmatched.alias("_is_unmatched")
        ),
        count=F.count_if("_is_unmatched"),
        lowest=F.min(F.when(F.col("_is_unmatched"), F.col(id_column))),
    )
    _raise_on_unmatched_count(id_column, **unmatched_stats)
    return aligned.drop("_is_unmatched")


def raise_if_unmatched(unmatched: DataFrame, id_column: str) -> None:
    """Raise `UnmatchedIdError`, reporting the lowest id, if `unmatched` is not empty."""
    _raise_on_unmatched_count(
        id_column, *unmatched.agg(F.count("*"), F.min(id_column)).first()
    )


def _raise_on_unmatched_count(id_column: str, count: int, lowest: object) -> None:
    if count:
        raise UnmatchedIdError(
            f"{count} predictions or labels do not pair up; the first has {id_column} {lowest}"
        )


def confusion_counts(
    rows: DataFrame, label: str, by: Sequence[str] = (), prediction: str = PREDICTION
) -> DataFrame:
    """Count rows per group, true label and prediction as `n_pairs`. Rows with a null prediction are excluded."""
    counts = rows.groupBy(*by, label, prediction).agg(
        F.count(prediction).alias("n_pairs")
    )
    return counts.filter("n_pairs > 0")


def class_scores(
    rows: DataFrame,
    label: str,
    by: Sequence[str] = (),
    prediction: str = PREDICTION,
    f1_undefined: float = 0.0,
) -> DataFrame:
    """Compute `support`, `predicted`, `tp`, `precision`, `recall` and `f1` per group and true label.

    Classes that appear only in the predictions are omitted. With no true positives, `f1` is `f1_undefined`.
    """
    # Each confusion matrix cell counts towards two classes. Emitting both avoids joining two aggregates of `rows`.
    n, zero = F.col("n_pairs"), F.lit(0).cast("long")
    true_positives = F.when(F.col(label) == F.col(prediction), n).otherwise(zero)
    actual_entry = F.struct(
        label, n.alias("support"), zero.alias("predicted"), true_positives.alias("tp")
    )
    predicted_entry = F.struct(
        F.col(prediction).alias(label),
        zero.alias("support"),
        n.alias("predicted"),
        zero.alias("tp"),
    )
    counts = (
        confusion_counts(rows, label, by, prediction)
        .select(*by, F.inline(F.array(actual_entry, predicted_entry)))
        .groupBy(*by, label)
        .agg(*[F.sum(name).alias(name) for name in ("support", "predicted", "tp")])
        .filter("support > 0")
    )
    f1 = F.when(F.col("tp") > 0, F.expr("2 * tp / (support + predicted)")).otherwise(
        f1_undefined
    )
    return counts.withColumns(
        {
            "precision": safe_divide("tp", "predicted"),
            "recall": safe_divide("tp", "support"),
            "f1": f1,
        }
    )


def class_report(
    rows: DataFrame, label: str, prediction: str = PREDICTION, f1_undefined: float = 0.0
) -> DataFrame:
    """Compute `class_scores` over all rows, and add the overall `accuracy` to each class's row."""
    scores = class_scores(rows, label, (), prediction, f1_undefined)
    scores, stats = materialize_with_metrics(
        scores, accuracy=safe_divide(F.sum("tp"), F.sum("support"))
    )
    return scores.withColumn("accuracy", F.lit(stats["accuracy"]))


def accuracy(
    rows: DataFrame, label: str, by: Sequence[str] = (), prediction: str = PREDICTION
) -> DataFrame:
    """Compute `n_tested`, `n_correct` and `accuracy` per group. A null prediction counts as incorrect."""
    n_correct = F.count_if(F.col(label) == F.col(prediction))
    return with_accuracy(
        rows.groupBy(*by).agg(
            F.count("*").alias("n_tested"), n_correct.alias("n_correct")
        )
    )


def accuracy_by_setting(
    rows: DataFrame, label: str, settings: Sequence[str]
) -> dict[tuple, Score]:
    """Collect `accuracy` into a dict keyed by the low-cardinality `settings` columns. Missing keys score 0."""
    scores = accuracy(rows, label, settings).collect()
    return defaultdict(
        Score, {row[: len(settings)]: Score(*row[len(settings) :]) for row in scores}
    )


def with_accuracy(counts: DataFrame, total_column: str = "n_tested") -> DataFrame:
    return counts.withColumn("accuracy", safe_divide("n_correct", total_column))


def unpivot_scores(
    scores: DataFrame, keys: Sequence[str], metrics: Sequence[str] = CLASS_METRICS
) -> DataFrame:
    """Unpivot scores to long format: `keys`, `metric` and `value`."""
    return scores.unpivot(list(keys), list(metrics), "metric", "value")


def vote_auc(neighbors: DataFrame, label: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC per true label, using its vote count as the score. Ties count as half.

    Scores are small integers, so positive-negative pairs are counted from a histogram rather than enumerated.
    """
    labels = F.col(NEIGHBOR_LABELS)
    candidate = F.col("_class")
    exploded = neighbors.withColumn(
        "_class", F.explode(F.array_union(labels, F.array(label)))
    )
    histogram, stats = materialize_with_metrics(
        exploded.groupBy(
            "_class", count_label_votes(labels, candidate).alias("score")
        ).agg(
            F.count_if(candidate == F.col(label)).alias("positives"),
            F.count_if(candidate != F.col(label)).alias("negatives"),
        ),
        tested=F.coalesce(F.sum("positives"), F.lit(0)),
    )
    # Negatives with no votes are not in the histogram; their count is all negatives minus those scoring above 0.
    class_window = Window.partitionBy("_class")
    higher_score_window = class_window.orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    negatives_above = F.coalesce(F.sum("negatives").over(higher_score_window), F.lit(0))
    cumulative = histogram.withColumns(
        {
            "n_negative": stats["tested"] - F.sum("positives").over(class_window),
            "above": negatives_above,
        }
    )
    negatives_tied = F.when(F.col("score") > 0, F.col("negatives")).otherwise(
        F.col("n_negative") - F.col("above")
    )
    concordant_pairs = F.col("positives") * (
        F.col("n_negative") - F.col("above") - negatives_tied / 2
    )
    totals = cumulative.groupBy(candidate.alias(label)).agg(
        F.sum("positives").alias("n_positive"),
        F.max("n_negative").alias("n_negative"),
        F.sum(concordant_pairs).alias("wins"),
    )
    auc = F.expr("try_divide(wins, double(n_positive) * n_negative)")
    return totals.filter("n_positive > 0").select(
        label, "n_positive", "n_negative", auc.alias("auc")
    )


def precision_recall_curves(
    rows: DataFrame, label: str, by: Sequence[str], prediction: str, confidence: str
) -> DataFrame:
    """Compute precision and recall per group and true label, with each distinct confidence as an inclusive `threshold`."""
    counts = materialize(
        rows.groupBy(*by, label, prediction, confidence).agg(F.count("*").alias("n"))
    )
    support = LookupTable.of(
        counts.groupBy(*by, label).agg(F.sum("n").alias("support"))
    )
    threshold_counts = (
        counts.withColumn(
            "hits", F.when(F.col(label) == F.col(prediction), F.col("n")).otherwise(0)
        )
        .select(
            *by,
            F.col(prediction).alias(label),
            F.col(confidence).alias("threshold"),
            "n",
            "hits",
        )
        .groupBy(*by, label, "threshold")
        .agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    )
    with_support = support.join(threshold_counts, [*by, label])
    curve = with_running_totals(
        with_support, [*by, label], [F.desc("threshold")], predicted="n", tp="hits"
    )
    scores = [
        safe_divide("tp", "predicted").alias("precision"),
        safe_divide("tp", "support").alias("recall"),
    ]
    return curve.select(*by, label, "threshold", "predicted", "tp", *scores)


def mcnemar_statistic(wins: Column, losses: Column) -> Column:
    """Compute McNemar's statistic, without continuity correction, from two classifiers' discordant pair counts."""
    difference = (wins - losses).cast("double")
    return safe_divide(difference * difference, wins + losses)
