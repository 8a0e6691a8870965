"""Deterministic sampling, train/test splits and cross-validation folds.

A *trial* is one train/test split of the rows. The functions that create trials add `IS_TEST` and, where
there are several, replicate each row per trial, so that a single neighbor search covers all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearvote.functions.columns import explode_literals
from nearvote.functions.hashing import DEFAULT_SEED, draw, is_drawn
from nearvote.operators.ordering import first_rows, with_row_index
from nearvote.workspace import materialize

IS_TEST = "is_test"
FOLD = "fold"


class TrainTestSplit(NamedTuple):
    train_features: DataFrame
    train_labels: DataFrame
    test_features: DataFrame
    test_labels: DataFrame


def attach_labels(features: DataFrame, labels: DataFrame, id_column: str) -> DataFrame:
    """Inner join features to their labels. Unmatched rows on either side are dropped."""
    return features.join(labels, id_column)


def filter_by_ids(rows: DataFrame, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Return the rows whose id occurs in `ids_df`."""
    return rows.join(ids_df, id_column, "left_semi")


def exclude_by_ids(rows: DataFrame, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Return the rows whose id does not occur in `ids_df`."""
    return rows.join(ids_df, id_column, "left_anti")


def sample(
    rows: DataFrame, id_column: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample approximately `fraction` of the rows, without replacement."""
    return (
        rows
        if fraction == 1
        else rows.filter(is_drawn("sample", id_column, fraction, seed))
    )


def sample_with_labels(
    features: DataFrame,
    labels: DataFrame,
    id_column: str,
    fraction: float,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return a sample of the features and the matching labels. Both sides are sampled before the join."""
    sampled = sample(features, id_column, fraction, seed)
    return sampled, filter_by_ids(
        sample(labels, id_column, fraction, seed), sampled, id_column
    )


def train_test_split(
    features: DataFrame,
    labels: DataFrame,
    id_column: str,
    train_share: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> TrainTestSplit:
    """Split features and labels by id. Labels without features cannot be used for training, so they go to the test set."""
    is_train = is_drawn("split", id_column, train_share, seed)
    train_features = features.filter(is_train)
    unmatched_labels = exclude_by_ids(
        labels.filter(is_train), train_features, id_column
    )
    return TrainTestSplit(
        train_features,
        filter_by_ids(labels.filter(is_train), train_features, id_column),
        features.filter(~is_train),
        labels.filter(~is_train).unionByName(unmatched_labels),
    )


def holdout(
    rows: DataFrame,
    id_column: str,
    train_share: float = 0.5,
    seed: int | Column = DEFAULT_SEED,
) -> DataFrame:
    """Create a single trial with approximately `train_share` of the rows in the training set."""
    return rows.withColumn(IS_TEST, ~is_drawn("split", id_column, train_share, seed))


def validate_fold_count(folds: int) -> None:
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {folds}")


def hash_folds(
    rows: DataFrame, id_column: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Create one trial per `FOLD` by hashing the id. Every row is in the test set of exactly one fold."""
    validate_fold_count(folds)
    trials = rows.withColumn(
        "_own_fold", draw("fold", id_column, seed) % folds
    ).withColumn(FOLD, explode_literals(range(folds)))
    return trials.withColumn(IS_TEST, F.col("_own_fold") == F.col(FOLD)).drop(
        "_own_fold"
    )


def range_folds(
    rows: DataFrame,
    id_column: str,
    folds: int = 5,
    *,
    features: Sequence[str] = (),
    thin_to: int | None = None,
) -> DataFrame:
    """Create one trial per `FOLD`, testing ids from `fold_size * fold` to `fold_size * (fold + 1)` inclusive.

    `fold_size` is the row count divided by `folds`. Boundary ids are tested twice and high ids never, so
    prefer `hash_folds` unless scores must be comparable with ones computed this way.

    With `thin_to`, each trial keeps at most that many training rows with identical `features`, lowest ids first. A
    search for that many neighbors could not return the others, so they are pruned before rows are replicated per trial.
    """
    validate_fold_count(folds)
    fold_size = rows.count() // folds

    def is_in_test_range(fold: Column) -> Column:
        start = fold.cast("long") * fold_size
        return F.col(id_column).between(start, start + fold_size)

    def explode_folds(df: DataFrame) -> DataFrame:
        return df.withColumn(FOLD, explode_literals(range(folds))).withColumn(
            IS_TEST, is_in_test_range(F.col(FOLD))
        )

    if thin_to is None:
        return explode_folds(rows)
    train_flags = [~is_in_test_range(F.lit(fold)) for fold in range(folds)]
    # Limiting duplicates with the same training folds first keeps the second window's partitions small.
    candidates = first_rows(rows, [*features, *train_flags], [id_column], thin_to)
    running_window = (
        Window.partitionBy(*features)
        .orderBy(id_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = materialize(
        candidates.withColumn(
            "_ranks",
            F.array(*[F.count_if(flag).over(running_window) for flag in train_flags]),
        )
    )
    train_df = (
        explode_folds(ranked)
        .filter(~F.col(IS_TEST) & (F.get("_ranks", FOLD) <= thin_to))
        .drop("_ranks")
    )
    test_df = explode_folds(rows).filter(IS_TEST)
    # With `IS_TEST` a literal in each branch of the union, a filter on it prunes the other branch.
    return train_df.withColumn(IS_TEST, F.lit(False)).unionByName(
        test_df.withColumn(IS_TEST, F.lit(True))
    )


def stratified_folds(
    rows: DataFrame,
    id_column: str,
    label: str,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each row a `FOLD` round-robin, with the rows sorted by class and shuffled within each class."""
    validate_fold_count(folds)
    with_random_key = rows.withColumn("_draw", draw("fold", id_column, seed))
    indexed = with_row_index(with_random_key, [label, "_draw", id_column], "_turn")
    return indexed.select(
        *rows.columns, (F.col("_turn") % folds).cast("int").alias(FOLD)
    )
