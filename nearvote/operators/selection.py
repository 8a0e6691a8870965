"""Feature selection and feature weighting based on classifier accuracy."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearvote.functions.columns import explode_literals, quoted
from nearvote.operators.metrics import Score, accuracy_by_setting
from nearvote.operators.search import nearest_others
from nearvote.operators.validation import search_trials
from nearvote.operators.voting import majority_vote
from nearvote.roles import Roles

log = logging.getLogger(__name__)

Weights = Sequence[float]
"""One weight per feature. A weight of 0 is exactly equivalent to excluding the feature from the distance."""

VARIANT_COLUMN = "_variant"
WEIGHT_STEP = 4.0


def holdout_scores(
    split_df: DataFrame, roles: Roles, k: int, variants: Sequence[Weights]
) -> list[Score]:
    """Score each weight vector on a scaled holdout split, using a single neighbor search for all of them."""
    neighbors_df = search_trials(
        *_weighted(split_df, roles, variants), k, [VARIANT_COLUMN], scale=False
    )
    return _score_variants(neighbors_df, roles, len(variants))


def leave_one_out_scores(
    scaled_df: DataFrame, roles: Roles, k: int, variants: Sequence[Weights]
) -> list[Score]:
    """Score each weight vector by leave-one-out cross-validation on scaled rows."""
    neighbors_df = nearest_others(
        *_weighted(scaled_df, roles, variants),
        k,
        by=[VARIANT_COLUMN],
        keep=[roles.label],
    )
    return _score_variants(neighbors_df, roles, len(variants))


def select_features(
    split_df: DataFrame, roles: Roles, k: int
) -> list[tuple[str, Score]]:
    """Run greedy forward feature selection until accuracy stops improving. Ties go to the earlier feature."""
    selected: dict[str, Score] = {}
    best_score = Score()
    while remaining := [name for name in roles.features if name not in selected]:
        variants = [
            [float(name in selected or name == candidate) for name in roles.features]
            for candidate in remaining
        ]
        name, score = max(
            zip(remaining, holdout_scores(split_df, roles, k, variants)),
            key=lambda pair: pair[1].n_correct,
        )
        if score.n_correct <= best_score.n_correct:
            break
        log.info("added %s, for an accuracy of %.4f", name, score.accuracy)
        selected[name] = best_score = score
    return list(selected.items())


def learn_weights(
    train_df: DataFrame, roles: Roles, k: int, refinements: int = 1
) -> list[float]:
    """Learn feature weights that sum to 1 by hill climbing on the leave-one-out accuracy of scaled training rows.

    The initial candidates are uniform weights, uniform weights with one feature dropped, and inverse standard
    deviation weights. Each refinement then tries increasing one weight of the best candidate so far.
    """

    def select_best(candidates):
        variants = [
            (weights / weights.sum()).tolist()
            for weights in candidates
            if weights.sum() > 0
        ]
        scores = leave_one_out_scores(train_df, roles, k, variants)
        return max(zip(variants, scores), key=lambda pair: pair[1].n_correct)

    n_features = len(roles.features)
    (stddevs,) = train_df.agg(
        *[F.stddev_pop(name) for name in roles.features]
    ).collect()
    inverse_stddevs = np.array([1 / stddev if stddev else 0.0 for stddev in stddevs])
    weights, score = select_best(
        [np.ones(n_features), *(1 - np.eye(n_features)), inverse_stddevs]
    )
    for _ in range(refinements):
        perturbed_weights = np.array(weights) * (
            1 + (WEIGHT_STEP - 1) * np.eye(n_features)
        )
        candidate_weights, candidate_score = select_best(
            perturbed_weights[np.array(weights) > 0]
        )
        if candidate_score.n_correct <= score.n_correct:
            break
        weights, score = candidate_weights, candidate_score
    return weights


def _weighted(
    df: DataFrame, roles: Roles, variants: Sequence[Weights]
) -> tuple[DataFrame, Roles]:
    """Replicate the rows per variant, weighting its nonzero-weight features and packing them into a compact array."""
    variant_exprs = [
        [
            f"{quoted(name)} * {float(weight)!r}D"
            for name, weight in zip(roles.features, weights, strict=True)
            if weight
        ]
        for weights in variants
    ]
    array_size = max(map(len, variant_exprs))
    cases = [
        f"WHEN {i} THEN array({', '.join(exprs + ['0D'] * (array_size - len(exprs)))})"
        for i, exprs in enumerate(variant_exprs)
    ]
    replicated_df = df.withColumn(
        VARIANT_COLUMN, explode_literals(range(len(variants)))
    )
    weighted_df = replicated_df.withColumn(
        "_weighted", F.expr(f"CASE {VARIANT_COLUMN} {' '.join(cases)} END")
    )
    return weighted_df, replace(roles, features="_weighted")


def _score_variants(
    neighbors_df: DataFrame, roles: Roles, n_variants: int
) -> list[Score]:
    scores = accuracy_by_setting(
        majority_vote(neighbors_df), roles.label, [VARIANT_COLUMN]
    )
    return [scores[(variant,)] for variant in range(n_variants)]
