"""Test metrics, scalers and voting against hand-computed and brute-force results, without reference SQL."""

import numpy as np
import pytest

from nearvote.operators.metrics import (
    mcnemar_statistic,
    precision_recall_curves,
    vote_auc,
)
from nearvote.operators.profiles import compute_drift
from nearvote.operators.scaling import GroupScaler, bounds_with_ids
from nearvote.operators.validation import cross_validate, fold_means, metric_curves
from nearvote.operators.voting import class_balanced_vote, voter_influence
from nearvote.plans import inputs, investments, scoring, steps
from nearvote.sources.catalog import COMPANY_ROLES, FUNDING_FEATURES
from nearvote.workspace import create_small_df
from tests import brute_force as brute


def make_neighbor_lists(spark, *queries):
    """Build a DataFrame from (true label, string of neighbor labels) pairs. Each neighbor's id is its 0-based rank."""
    rows = [
        (query_id, true_label, [(0.0, *neighbor) for neighbor in enumerate(labels)])
        for query_id, (true_label, labels) in enumerate(queries)
    ]
    neighbor_type = "struct<distance double, id int, label string>"
    return create_small_df(
        spark, rows, f"id int, truth string, nearest array<{neighbor_type}>"
    )


def assert_cross_validated(rows, ids, points, labels, k):
    expected = brute.cross_validation(ids, points, labels, k)
    actual = {
        row.status: [row.precision, row.recall, row.f1]
        for row in rows
        if row.neighbors == k
    }
    assert actual == {
        label: pytest.approx(list(scores)) for label, scores in expected.items()
    }


def test_k_sweep_matches_brute_force_and_single_k_cross_validation(spark, small_data):
    sweep = steps.sweep_k(spark, small_data).collect()
    companies = list(brute.companies(small_data, FUNDING_FEATURES))
    for k in range(1, 11):
        assert_cross_validated(sweep, *companies, k)
    single_k_df = cross_validate(
        inputs.load_training_companies(spark, small_data), COMPANY_ROLES, [4]
    )
    assert sorted(single_k_df.collect()) == sorted(
        row for row in sweep if row.neighbors == 4
    )
    assert {
        row.status for row in steps.metric_curves(spark, small_data).collect()
    } == set(companies[2])


def test_sampled_run_matches_brute_force(spark, medium_data):
    rows = (
        investments.investments_sampled_run(spark, medium_data, percent=10)
        .where("percent = 10")
        .collect()
    )
    records = inputs.read_export_records(spark, medium_data).toPandas()
    records = records[brute.hash_ids("sample", records.record_id) < 0.1 * 2**32]
    ids, points, labels = (
        records[name].to_numpy()
        for name in ("record_id", list(FUNDING_FEATURES), "status")
    )
    for k in (1, 6):
        assert_cross_validated(
            [row for row in rows if row.stage == "sweep"], ids, points, labels, k
        )
    is_train = brute.training_mask(ids)
    scaled = brute.scaled(points, points[is_train])
    accuracy = np.mean(
        brute.predictions(
            scaled[is_train], ids[is_train], labels[is_train], scaled[~is_train]
        )
        == labels[~is_train]
    )
    assert {row.accuracy for row in rows if row.stage == "holdout"} == {accuracy}


def test_pairs_are_sorted_by_distance(spark, small_data):
    pairs = scoring.pairs_by_distance(spark, small_data).collect()
    sort_keys = [(row.distance, row.watch_id, row.company_id) for row in pairs]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_class_mean_excludes_folds_without_test_rows_for_class(spark):
    rows = [(1, 0, "a", 4, 4, 1.0), (1, 1, "a", 2, 1, 0.5), (1, 1, "b", 8, 2, 0.25)]
    scores_df = create_small_df(
        spark,
        rows,
        "k int, fold int, label string, support long, tp long, recall double",
    )
    means_df = fold_means(scores_df, "label", ["k"], ["recall", "accuracy"])
    assert sorted(means_df.collect()) == [
        (1, "a", 2, 6, 0.75, 0.65),
        (1, "b", 1, 8, 0.25, 0.65),
    ]


def test_group_scaler_fits_each_group_independently(spark):
    train_df = create_small_df(
        spark,
        [(0, 0.0), (0, 10.0), (1, 100.0), (1, 104.0), (2, 7.0)],
        "fold int, x double",
    )
    test_df = create_small_df(
        spark, [(0, 20.0), (1, 99.0), (2, 9.0), (3, 5.0)], "fold int, x double"
    )
    scaled_df = GroupScaler.fit(train_df, ["x"], ["fold"]).transform(test_df)
    assert sorted(scaled_df.collect()) == [(0, 2.0), (1, -0.25), (2, 0.0), (3, 5.0)]


def test_min_max_ties_break_by_lowest_id(spark):
    df = create_small_df(
        spark, [(4, -1.0), (2, -1.0), (9, 5.0), (7, 5.0), (1, 0.0)], "id int, x double"
    )
    assert bounds_with_ids(df, ["x"], "id").collect() == [("x", 5, -1.0, 5.0, 2, 7)]


def test_metric_curves_have_one_row_per_k(spark):
    sweep_df = create_small_df(
        spark,
        [(1, "a", 0.5), (1, "c", 0.1), (2, "b", 0.25)],
        "neighbors int, label string, f1 double",
    )
    curves_df = metric_curves(sweep_df, "label", ["a", "b"], [1, 2, 3], ["f1"])
    assert sorted(curves_df.collect()) == [
        ("f1", 1, 0.5, None),
        ("f1", 2, None, 0.25),
        ("f1", 3, None, None),
    ]


def test_auc_gives_ties_half_credit(spark):
    neighbors_df = make_neighbor_lists(
        spark, ("a", "aa"), ("a", "ab"), ("b", "ab"), ("b", "cc"), ("c", "bb")
    )
    expected = [("a", 2, 3, 5.5 / 6), ("b", 2, 3, 2 / 6), ("c", 1, 4, 1.5 / 4)]
    assert sorted(vote_auc(neighbors_df, "truth").collect()) == expected


def test_balanced_vote_weights_by_inverse_class_frequency(spark):
    train_df = create_small_df(
        spark, [(label,) for label in "aaaaaabbc"], "label string"
    )
    neighbors_df = make_neighbor_lists(
        spark, ("", "aab"), ("", "aaab"), ("", "baaa"), ("", "bbc")
    )
    predictions_df = class_balanced_vote(neighbors_df, "id", train_df, "label")
    assert sorted(predictions_df.collect()) == [
        (0, "b", 1),
        (1, "a", 3),
        (2, "b", 1),
        (3, "b", 2),
    ]


def test_voter_influence_counts_outcomes_flipped_by_substituting_next_neighbor(spark):
    neighbors_df = make_neighbor_lists(spark, ("a", "aabb"), ("b", "abab"), ("a", "a"))
    assert sorted(voter_influence(neighbors_df, "truth", 3).collect()) == [
        (0, 3, 2, 1),
        (1, 2, 1, 0),
        (2, 2, 0, 1),
    ]


def test_precision_and_recall_at_each_threshold(spark):
    rows = [
        ("a", "a", 0.9),
        ("b", "a", 0.9),
        ("a", "a", 0.5),
        ("a", "b", 0.7),
        ("a", "never true", 0.1),
    ]
    predictions_df = create_small_df(
        spark, rows, "truth string, guess string, confidence double"
    )
    assert sorted(
        precision_recall_curves(
            predictions_df, "truth", [], "guess", "confidence"
        ).collect()
    ) == [
        ("a", 0.5, 3, 2, 2 / 3, 0.5),
        ("a", 0.9, 2, 1, 0.5, 0.25),
        ("b", 0.7, 1, 0, 0.0, 0.0),
    ]


def test_mcnemar_statistic(spark):
    df = create_small_df(spark, [(0, 0), (2, 8), (5, 5)], "wins long, losses long")
    assert df.select(mcnemar_statistic(df.wins, df.losses)).collect() == [
        (0.0,),
        (3.6,),
        (0.0,),
    ]


def test_drift_is_kolmogorov_smirnov_statistic(spark):
    baseline_df = create_small_df(spark, [(1.0,), (2.0,), (2.0,), (4.0,)], "x double")
    recent_df = create_small_df(
        spark, [(1, 0.0), (1, 2.0), (2, 4.0), (2, 9.0)], "month int, x double"
    )
    drift_df = compute_drift(baseline_df, recent_df, ["x"], "month").select(
        "month", "n_rows", "n_below", "n_above", "max_gap"
    )
    assert sorted(drift_df.collect()) == [(1, 2, 1, 0, 0.5), (2, 2, 0, 1, 0.75)]
