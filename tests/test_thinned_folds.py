"""Capping duplicate points before rows are replicated per trial gives the same neighbors with less shuffle."""

import numpy as np
import pytest

from nearvote.operators import ordering, sampling
from nearvote.operators.sampling import FOLD, IS_TEST, range_folds
from nearvote.operators.search import index
from nearvote.operators.validation import search_trials
from nearvote.plans.investments import investments_range_fold_sweep
from nearvote.roles import Roles
from nearvote.sources.catalog import load
from nearvote.workspace import create_small_df

pytestmark = pytest.mark.usefixtures("scalable_plans")

ROLES = Roles("id", ["x", "y"], "label")
SCHEMA = "id long, x double, y double, label string"


def make_rows_with_ties():
    """Build rows where a third share the same features, plus one outlier.

    The outlier is in the test set of exactly one fold and determines the feature bounds of the others.
    """
    rng = np.random.default_rng(0)
    rows = [
        (key, *(rng.integers(6, size=2) * float(key % 3 > 0)).tolist(), "ab"[key % 2])
        for key in range(330)
    ]
    return [(0, 500.0, -9.0, "a"), *(row for row in rows if row[0] % 11)]


EDGE_CASE_ROWS = [
    (None, 0.0, 0.0, "a"),
    *[(key, [0.0, -0.0, None][key % 3], 1.0, None) for key in range(-2, 45)],
    *[(7, 5.0, 5.0, "b")] * 4,
]


@pytest.mark.parametrize(
    "rows",
    [make_rows_with_ties(), EDGE_CASE_ROWS, EDGE_CASE_ROWS[:4], []],
    ids=["crowded", "odd", "few", "none"],
)
def test_capping_duplicates_early_matches_capping_per_trial(spark, rows):
    df = create_small_df(spark, rows, SCHEMA)
    uncapped_df = range_folds(df, "id")
    training_df = ordering.first_rows(
        uncapped_df.filter(f"NOT {IS_TEST}"), [FOLD, *ROLES.features], ["id"], 3
    )
    capped_df = range_folds(df, "id", features=ROLES.features, thin_to=3)
    assert sorted(capped_df.collect(), key=repr) == sorted(
        training_df.union(uncapped_df.filter(IS_TEST)).collect(), key=repr
    )


def test_capping_duplicates_preserves_bounds_and_neighbors(spark):
    df = create_small_df(spark, make_rows_with_ties(), SCHEMA)
    capped_df = range_folds(df, "id", features=ROLES.features, thin_to=3)
    result_df = search_trials(capped_df, ROLES, 3, [FOLD], keep=["id"], thinned=True)
    expected_df = search_trials(range_folds(df, "id"), ROLES, 3, [FOLD], keep=["id"])
    assert sorted(result_df.collect()) == sorted(expected_df.collect())


def test_sweep_caps_duplicates_before_replicating_records(
    spark, small_data, monkeypatch
):
    row_counts = []

    def spy_first_rows(df, *args):
        row_counts.append(df.count())
        return ordering.first_rows(df, *args)

    for module in (index, sampling):
        monkeypatch.setattr(module, "first_rows", spy_first_rows, raising=False)
    investments_range_fold_sweep(spark, small_data)
    assert 0 < sum(row_counts) <= load(spark, small_data, "investment_lines").count()
