"""Model evaluation and hyperparameter tuning jobs on the labeled companies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.classifier import DEFAULT_NEIGHBORS
from nearvote.functions.columns import explode_literals
from nearvote.functions.hashing import is_drawn
from nearvote.functions.numbers import mean_score
from nearvote.operators import selection
from nearvote.operators.baseline import predict_random_forest
from nearvote.operators.editing import edit
from nearvote.operators.metrics import (
    CLASS_METRICS,
    accuracy,
    accuracy_by_setting,
    class_scores,
    vote_auc,
)
from nearvote.operators.sampling import FOLD, IS_TEST, hash_folds, holdout
from nearvote.operators.scaling import GroupScaler, fit_scaler
from nearvote.operators.search import (
    CHEBYSHEV,
    EUCLIDEAN,
    MANHATTAN,
    NEAREST,
    NeighborIndex,
    answered,
    nearest_others,
)
from nearvote.operators.validation import (
    DEFAULT_NEIGHBOR_COUNTS,
    cross_validate,
    scale_trials,
    search_trials,
)
from nearvote.operators.voting import (
    NEIGHBORS,
    PREDICTION,
    majority_vote,
    voter_influence,
    votes_by_count,
)
from nearvote.plans.inputs import load_training_companies
from nearvote.sources.catalog import COMPANY_ROLES, FUNDING_FEATURES, WIDE_COMPANY_ROLES
from nearvote.workspace import create_small_df

LEARNING_PERCENTS = (1, 10, 50, 100)
SCALINGS = ("none", "minmax")
DISTANCES = {"euclidean": EUCLIDEAN, "manhattan": MANHATTAN, "chebyshev": CHEBYSHEV}
SCORE_COLUMNS = "n_tested bigint, n_correct bigint, accuracy double"


def _split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout(load_training_companies(spark, data_dir), "company_id")


def cross_validation_report(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NEIGHBORS,
    folds: int = 5,
    metrics: Sequence[str] = CLASS_METRICS,
) -> DataFrame:
    """Report precision, recall and F1 per status, averaged across folds. The scaler is refit for each fold."""
    return cross_validate(
        load_training_companies(spark, data_dir), COMPANY_ROLES, [k], folds, metrics
    ).drop(NEIGHBORS)


def out_of_fold_predictions(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS, folds: int = 5
) -> DataFrame:
    """Return an out-of-fold prediction for every labeled company, for row-level error analysis."""
    trials_df = hash_folds(
        load_training_companies(spark, data_dir), "company_id", folds
    )
    predictions_df = majority_vote(
        search_trials(trials_df, COMPANY_ROLES, k, [FOLD], keep=["company_id"])
    )
    return predictions_df.select(
        "company_id",
        FOLD,
        "status",
        PREDICTION,
        F.get(f"{NEAREST}.id", 0).alias("nearest_id"),
    )


def best_k_holdout(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Select k by cross-validation on the training set, then evaluate it once on the test set."""
    split_df = _split_holdout(spark, data_dir)
    cv_folds_df = hash_folds(split_df.filter(~F.col(IS_TEST)), "company_id", folds)
    predictions_df = votes_by_count(
        search_trials(cv_folds_df, COMPANY_ROLES, max(DEFAULT_NEIGHBOR_COUNTS), [FOLD]),
        DEFAULT_NEIGHBOR_COUNTS,
    )
    cv_scores = accuracy_by_setting(predictions_df, "status", [NEIGHBORS])
    best_k = max(DEFAULT_NEIGHBOR_COUNTS, key=lambda k: cv_scores[(k,)].n_correct)
    test_score = accuracy_by_setting(
        majority_vote(search_trials(split_df, COMPANY_ROLES, best_k)), "status", []
    )[()]
    rows = [
        (
            k,
            cv_scores[(k,)].accuracy,
            k == best_k,
            test_score.accuracy if k == best_k else None,
        )
        for k in DEFAULT_NEIGHBOR_COUNTS
    ]
    return create_small_df(
        spark,
        rows,
        "neighbors int, cv_accuracy double, is_best boolean, test_accuracy double",
    )


def leave_one_out_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score k from 1 to 10 by leave-one-out cross-validation, which does not depend on a random split."""
    companies_df = load_training_companies(spark, data_dir)
    scaled_df = fit_scaler(companies_df, FUNDING_FEATURES).transform(companies_df)
    neighbors_df = nearest_others(
        scaled_df, COMPANY_ROLES, max(DEFAULT_NEIGHBOR_COUNTS), keep=["status"]
    )
    return class_scores(
        votes_by_count(neighbors_df, DEFAULT_NEIGHBOR_COUNTS), "status", [NEIGHBORS]
    ).drop("precision", "recall")


def repeated_holdout(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS, repeats: int = 5
) -> DataFrame:
    """Summarize F1 per status over repeated holdout splits, to show how much it varies with the split."""
    replicated_df = load_training_companies(spark, data_dir).withColumn(
        "repeat", explode_literals(range(1, repeats + 1))
    )
    neighbors_df = search_trials(
        holdout(replicated_df, "company_id", seed=F.col("repeat")),
        COMPANY_ROLES,
        k,
        ["repeat"],
    )
    return (
        class_scores(majority_vote(neighbors_df), "status", ["repeat"])
        .groupBy("status")
        .agg(
            F.count("*").cast("int").alias("n_repeats"),
            mean_score("f1").alias("mean_f1"),
            F.min("f1").alias("min_f1"),
            F.max("f1").alias("max_f1"),
        )
    )


def learning_curve(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Report accuracy using 1% to 100% of the training set, to show the cost of downsampling."""
    replicated_df = _split_holdout(spark, data_dir).withColumn(
        "percent", explode_literals(LEARNING_PERCENTS)
    )
    trials_df = replicated_df.filter(
        F.col(IS_TEST) | is_drawn("sample", "company_id", F.col("percent") / 100)
    )
    train_sizes = dict(
        trials_df.filter(~F.col(IS_TEST)).groupBy("percent").count().collect()
    )
    scores = accuracy_by_setting(
        majority_vote(search_trials(trials_df, COMPANY_ROLES, k, ["percent"])),
        "status",
        ["percent"],
    )
    rows = [
        (percent, train_sizes.get(percent, 0), *scores[(percent,)])
        for percent in LEARNING_PERCENTS
    ]
    return create_small_df(spark, rows, f"percent int, n_train bigint, {SCORE_COLUMNS}")


def scaling_distance_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over feature scaling, three distance metrics and k from 1 to 10 on one holdout split."""
    replicated_df = _split_holdout(spark, data_dir).withColumn(
        "scaling", explode_literals(SCALINGS)
    )
    trials_df = scale_trials(
        replicated_df, COMPANY_ROLES, ["scaling"], F.col("scaling") == "minmax"
    )
    # Index cells do not depend on the norm, so the three searches share one index.
    index = NeighborIndex.build(
        trials_df.filter(~F.col(IS_TEST)),
        COMPANY_ROLES,
        max(DEFAULT_NEIGHBOR_COUNTS),
        by=["scaling"],
    )
    neighbor_dfs = [
        replace(index, distance=distance)
        .search(trials_df.filter(IS_TEST), keep=["scaling", "status"])
        .withColumn("distance_name", F.lit(name))
        for name, distance in DISTANCES.items()
    ]
    predictions_df = votes_by_count(
        reduce(DataFrame.unionByName, neighbor_dfs), DEFAULT_NEIGHBOR_COUNTS
    )
    scores = accuracy_by_setting(
        predictions_df, "status", ["scaling", "distance_name", NEIGHBORS]
    )
    rows = [
        (*params, *scores[params])
        for params in product(SCALINGS, DISTANCES, DEFAULT_NEIGHBOR_COUNTS)
    ]
    return create_small_df(
        spark,
        rows,
        f"scaling string, distance_name string, neighbors int, {SCORE_COLUMNS}",
    )


def feature_ablation(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Measure each feature's contribution to accuracy by excluding it from the distance."""
    dropped_features = ["none", *FUNDING_FEATURES]
    variants = [
        [float(name != dropped) for name in FUNDING_FEATURES]
        for dropped in dropped_features
    ]
    scores = selection.holdout_scores(
        scale_trials(_split_holdout(spark, data_dir), COMPANY_ROLES),
        COMPANY_ROLES,
        k,
        variants,
    )
    rows = [
        (name, *score, scores[0].n_correct - score.n_correct)
        for name, score in zip(dropped_features, scores)
    ]
    return create_small_df(spark, rows, f"dropped string, {SCORE_COLUMNS}, lost bigint")


def forward_feature_selection(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Run greedy forward selection over nine features until holdout accuracy stops improving."""
    split_df = holdout(
        load_training_companies(spark, data_dir, roles=WIDE_COMPANY_ROLES), "company_id"
    )
    steps = selection.select_features(
        scale_trials(split_df, WIDE_COMPANY_ROLES), WIDE_COMPANY_ROLES, k
    )
    rows = [
        (step, name, score.n_correct, score.accuracy)
        for step, (name, score) in enumerate(steps, 1)
    ]
    return create_small_df(
        spark, rows, "step int, feature string, n_correct bigint, accuracy double"
    )


def learned_distance_weights(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Learn feature weights on the training set and evaluate them on the test set."""
    split_df = scale_trials(_split_holdout(spark, data_dir), COMPANY_ROLES)
    weights = selection.learn_weights(
        split_df.filter(~F.col(IS_TEST)), COMPANY_ROLES, k
    )
    (score,) = selection.holdout_scores(split_df, COMPANY_ROLES, k, [weights])
    rows = [
        (name, weight, score.accuracy)
        for name, weight in zip(FUNDING_FEATURES, weights)
    ]
    return create_small_df(
        spark, rows, "feature string, weight double, test_accuracy double"
    )


def learned_baseline_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test set with a small random forest baseline, to check whether k-NN justifies its cost."""
    split_df = _split_holdout(spark, data_dir)
    predictions_df = predict_random_forest(
        split_df.filter(~F.col(IS_TEST)), split_df.filter(IS_TEST), COMPANY_ROLES
    )
    return predictions_df.select("company_id", "status", PREDICTION)


def yearly_backtest(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Run an expanding-window backtest, predicting each year's newly funded companies from earlier years only."""
    funded_df = load_training_companies(spark, data_dir, "first_funded").filter(
        "first_funded IS NOT NULL"
    )
    funding_year = F.year("first_funded")
    # Skip the earliest year, which has no training data.
    test_years = sorted(
        year for (year,) in funded_df.select(funding_year).distinct().collect()
    )[1:]
    replicated_df = funded_df.withColumn(
        "year", F.explode(F.lit(test_years).cast("array<int>"))
    ).filter(funding_year <= F.col("year"))
    trials_df = replicated_df.withColumn(IS_TEST, funding_year == F.col("year"))
    scaler = GroupScaler.fit(
        trials_df.filter(~F.col(IS_TEST)), FUNDING_FEATURES, ["year"]
    )
    scaled_df = scaler.transform(trials_df, count_as="n_train")
    neighbors_df = search_trials(
        scaled_df, COMPANY_ROLES, k, ["year"], scale=False, keep=["n_train"]
    )
    return accuracy(majority_vote(neighbors_df), "status", ["year", "n_train"])


def holdout_roc_auc(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Compute one-vs-rest ROC AUC per status from vote counts, a metric that is insensitive to class imbalance."""
    return vote_auc(
        answered(search_trials(_split_holdout(spark, data_dir), COMPANY_ROLES, k)),
        "status",
    )


def training_row_influence(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Count each training company's votes on the test set, and the correct and incorrect predictions it decides."""
    split_df = _split_holdout(spark, data_dir)
    influence_df = voter_influence(
        search_trials(split_df, COMPANY_ROLES, k + 1), "status", k
    )
    train_df = split_df.filter(~F.col(IS_TEST)).select("company_id", "status")
    return train_df.join(
        influence_df.withColumnRenamed("voter", "company_id"), "company_id", "left"
    ).fillna(0)


def edited_classifier(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Iteratively remove companies misclassified by their neighbors (edited k-NN) and list them for review."""
    companies_df = load_training_companies(spark, data_dir)
    return edit(
        fit_scaler(companies_df, FUNDING_FEATURES).transform(companies_df),
        COMPANY_ROLES,
        k,
    )
