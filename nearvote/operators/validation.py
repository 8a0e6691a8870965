"""Holdout evaluation and cross-validation.

A trial is one train/test split. A single neighbor search covers all trials and all values of k: neighbors are
totally ordered, so the k nearest are a prefix of any longer neighbor list.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearvote.functions.columns import unique
from nearvote.functions.hashing import DEFAULT_SEED
from nearvote.functions.numbers import mean_score, safe_divide
from nearvote.operators.metrics import (
    CLASS_METRICS,
    validate_metrics,
    class_scores,
    unpivot_scores,
)
from nearvote.operators.sampling import FOLD, IS_TEST, hash_folds, holdout, range_folds
from nearvote.operators.scaling import fit_scaler
from nearvote.operators.search import EUCLIDEAN, NEAREST, Distance, answered, nearest
from nearvote.operators.search.index import validate_neighbor_count
from nearvote.operators.voting import NEIGHBORS, majority_vote, votes_by_count
from nearvote.roles import Roles
from nearvote.workspace import materialize, create_small_df

DEFAULT_NEIGHBOR_COUNTS = tuple(range(1, 11))
FOLD_SCHEMES = ("hash", "id_range")


def scale_trials(
    trials_df: DataFrame,
    roles: Roles,
    by: Sequence[str] = (),
    scale: bool | Column = True,
) -> DataFrame:
    """Min-max scale each trial, fitting on its own training rows. `scale` may be a predicate on the `by` columns."""
    if scale is False:
        return trials_df
    return fit_scaler(
        trials_df.filter(~F.col(IS_TEST) & F.lit(scale)), roles.features, by
    ).transform(trials_df)


def search_trials(
    trials_df: DataFrame,
    roles: Roles,
    k: int,
    by: Sequence[str] = (),
    *,
    scale: bool | Column = True,
    distance: Distance = EUCLIDEAN,
    keep: Sequence[str] = (),
    thinned: bool = False,
) -> DataFrame:
    """Return each test row's `by`, label and `keep` columns, with its nearest training rows from the same trial.

    Set `thinned` if no trial has more than `k` training rows with identical features, to avoid shuffling all trials.
    """
    trials_df = scale_trials(trials_df, roles, by, scale)
    keep = unique([*by, *keep, roles.label])
    train_test_dfs = trials_df.filter(~F.col(IS_TEST)), trials_df.filter(IS_TEST)
    return nearest(
        *train_test_dfs, roles, k, distance, by=by, keep=keep, thinned=thinned
    )


def holdout_predictions(
    labeled_df: DataFrame,
    roles: Roles,
    k: int = 5,
    train_share: float = 0.5,
    *,
    scale: bool = True,
    distance: Distance = EUCLIDEAN,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the test rows with their features (scaled if `scale` is set), a `prediction` and its `votes`."""
    split_df = holdout(labeled_df, roles.id, train_share, seed)
    neighbors_df = search_trials(
        split_df, roles, k, scale=scale, distance=distance, keep=labeled_df.columns
    )
    return majority_vote(answered(neighbors_df)).drop(NEAREST)


def fold_scores(
    labeled_df: DataFrame,
    roles: Roles,
    counts: Sequence[int] = (5,),
    folds: int = 5,
    *,
    fold_scheme: str = "hash",
    scale: bool = True,
    distance: Distance = EUCLIDEAN,
    f1_undefined: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """`class_scores` per fold and neighbour count. Folds without training rows are skipped."""
    validate_neighbor_count(min(counts, default=0))
    if fold_scheme == "hash":
        trials_df = hash_folds(labeled_df, roles.id, folds, seed)
    elif fold_scheme == "id_range":
        trials_df = range_folds(labeled_df, roles.id, folds)
    else:
        raise ValueError(
            f"unknown fold scheme {fold_scheme!r}; choose 'hash' or 'id_range'"
        )
    neighbors_df = search_trials(
        trials_df, roles, max(counts), [FOLD], scale=scale, distance=distance
    )
    return class_scores(
        votes_by_count(neighbors_df, counts),
        roles.label,
        [FOLD, NEIGHBORS],
        f1_undefined=f1_undefined,
    )


def fold_means(
    scores_df: DataFrame,
    label: str,
    by: Sequence[str],
    metrics: Sequence[str] = CLASS_METRICS,
) -> DataFrame:
    """Aggregate fold scores per group and class into `n_folds`, total `support` and each metric's unweighted mean.

    Only folds whose test set contains the class are counted. `accuracy` is not a per-class metric: it is averaged
    over all folds and repeated for every class.
    """
    mean_exprs = [
        mean_score(name).alias(name) for name in metrics if name != "accuracy"
    ]
    count_exprs = [
        F.count("*").cast("int").alias("n_folds"),
        F.sum("support").alias("support"),
    ]
    if "accuracy" not in metrics:
        return scores_df.groupBy(*by, label).agg(*count_exprs, *mean_exprs)
    scores_df = materialize(scores_df)
    fold_accuracy_df = scores_df.groupBy(*by, FOLD).agg(
        safe_divide(F.sum("tp"), F.sum("support")).alias("accuracy")
    )
    mean_accuracy_df = fold_accuracy_df.groupBy(*by).agg(
        mean_score("accuracy").alias("accuracy")
    )
    return (
        scores_df.groupBy(*by, label)
        .agg(*count_exprs, *mean_exprs)
        .join(mean_accuracy_df, list(by))
    )


def cross_validate(
    labeled_df: DataFrame,
    roles: Roles,
    counts: Sequence[int] = (5,),
    folds: int = 5,
    metrics: Sequence[str] = CLASS_METRICS,
    **options,
) -> DataFrame:
    """Compute `fold_means` for every neighbor count in `counts`. `options` are passed to `fold_scores`."""
    validate_metrics(metrics)
    return fold_means(
        fold_scores(labeled_df, roles, counts, folds, **options),
        roles.label,
        [NEIGHBORS],
        metrics,
    )


def metric_curves(
    cv_results_df: DataFrame,
    label: str,
    classes: Sequence,
    counts: Sequence[int],
    metrics: Sequence[str] = CLASS_METRICS,
) -> DataFrame:
    """Pivot `cross_validate` results to one row per metric and neighbor count, and one column per class in `classes`.

    A class that appears in no test fold has null values. All rows are returned even if no class was tested.
    """
    grid_df = create_small_df(
        cv_results_df.sparkSession,
        list(product(metrics, counts)),
        f"metric string, {NEIGHBORS} int",
    )
    unpivoted_df = unpivot_scores(
        cv_results_df, [NEIGHBORS, label], metrics
    ).unionByName(grid_df, allowMissingColumns=True)
    return (
        unpivoted_df.groupBy("metric", NEIGHBORS)
        .pivot(label, list(classes))
        .agg(F.max("value"))
    )
