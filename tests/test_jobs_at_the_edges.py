"""The exact jobs on the paths that large tables take, without training rows, and with a third of all rows equal."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from nearvote.operators import prototypes
from nearvote.operators.search import NEAREST, OverKnownFeatures, nearest
from nearvote.plans.registry import JOBS
from nearvote.roles import Roles
from nearvote.sources import stores
from nearvote.sources.catalog import SCHEMAS, table_path
from nearvote.sources.tables import Table
from nearvote.workspace import run_concurrently, create_small_df
from tests import brute_force as brute
from tests.comparison import REFERENCE_QUERIES, assert_same_table, run_sql

pytestmark = pytest.mark.usefixtures("scalable_plans")

ROLES = Roles("id", ["x", "y", "z"], "label")
COLUMNS = "id long, x double, y double, z double, label string"
EXACT_JOBS = [
    "nearest_neighbors",
    "cross_validation_report",
    "investments_holdout_report",
    "custom_distance_full_run",
    "specimen_metric_curves",
    "request_prediction_sets",
    "training_row_influence",
    "vector_classification",
    "embedding_cosine_classification",
]
LOOKUP_JOBS = [
    "prediction_alignment",
    "run_leaderboard",
    "run_comparison",
    "euclidean_distance",
]


def assert_jobs_match_sql(spark, data_dir, job_names=EXACT_JOBS):
    results = run_concurrently(
        spark,
        *[lambda job=JOBS[name]: job(spark, data_dir).toArrow() for name in job_names],
    )
    for name, result in zip(job_names, results):
        assert_same_table(result, run_sql(REFERENCE_QUERIES[name], data_dir))
    return dict(zip(job_names, results))


def test_company_lookups_above_broadcast_threshold(spark, small_data, limits):
    limits(broadcast_bytes=200, shard_rows=3)
    assert_jobs_match_sql(spark, small_data, LOOKUP_JOBS)


def test_company_lookups_with_empty_tables(spark, small_data, tmp_path):
    for name in (
        "companies",
        "company_labels",
        "company_updates",
        "logged_predictions",
    ):
        table = pq.read_table(table_path(small_data, name))
        is_lookup_table = name in ("companies", "company_labels")
        pq.write_table(
            table[:0] if is_lookup_table else table, table_path(str(tmp_path), name)
        )
    assert_jobs_match_sql(spark, str(tmp_path), LOOKUP_JOBS)


def test_exact_jobs_with_many_index_cells(spark, small_data, limits):
    limits(cell_bytes=5000, shard_rows=200)
    assert_jobs_match_sql(spark, small_data)


def test_exact_jobs_without_training_rows(spark, small_data, tmp_path):
    for name in SCHEMAS:
        table = pq.read_table(table_path(small_data, name))
        pq.write_table(
            table if name in ("companies", "scoring_requests") else table[:0],
            table_path(tmp_path, name),
        )
    assert (
        assert_jobs_match_sql(spark, str(tmp_path))["specimen_metric_curves"].num_rows
        == 30
    )


def make_rows_with_ties(seed, ids):
    rng = np.random.default_rng(seed)
    return [
        (
            row_id,
            *(rng.integers(12, size=3) * float(row_id % 3 > 0)).tolist(),
            "ab"[row_id % 2],
        )
        for row_id in ids
    ]


def nearest_ids(train_rows, query, k):
    known_axes = [axis for axis in (1, 2, 3) if query[axis] is not None]
    ids = np.array([row[0] for row in train_rows])
    points = [[row[axis] for axis in known_axes] for row in train_rows]
    return ids[
        brute.top_k_indices(
            brute.euclidean([query[axis] for axis in known_axes], points), ids, k
        )
    ].tolist()


def test_single_index_handles_all_missing_feature_patterns(spark, limits):
    limits(cell_bytes=3000)
    train_rows = make_rows_with_ties(0, range(600))
    queries = [
        (
            query_id,
            *[
                value if (query_id % 7 + 1) >> axis & 1 else None
                for axis, value in enumerate(values)
            ],
            None,
        )
        for query_id, *values, _ in make_rows_with_ties(1, range(140))
    ]
    input_dfs = [
        create_small_df(spark, rows, COLUMNS) for rows in (train_rows, queries)
    ]
    neighbors_df = nearest(*input_dfs, ROLES, 4, OverKnownFeatures()).select(
        "id", f"{NEAREST}.id"
    )
    assert dict(neighbors_df.collect()) == {
        query[0]: nearest_ids(train_rows, query, 4) for query in queries
    }


def test_refresh_recomputes_only_affected_queries_and_matches_brute_force(
    spark, tmp_path, monkeypatch
):
    initial_rows = make_rows_with_ties(2, range(600))
    queries = make_rows_with_ties(3, range(300))
    updated_rows = [*initial_rows[:580], *make_rows_with_ties(4, range(590, 610))]
    store = stores.PredictionStore(Table(spark, str(tmp_path)), ROLES, "id", k=3)
    store.write(
        create_small_df(spark, initial_rows, COLUMNS),
        create_small_df(spark, queries, COLUMNS).drop("label"),
    )

    original_answer, query_counts = store._answer, []
    monkeypatch.setattr(
        store,
        "_answer",
        lambda train_df, queries_df: query_counts.append(queries_df.count())
        or original_answer(train_df, queries_df),
    )
    assert (
        0
        < store.refresh(create_small_df(spark, updated_rows, COLUMNS))
        <= query_counts[0]
        < 100
    )
    stored_neighbors = dict(store.read().select("id", "neighbor_ids").collect())
    assert stored_neighbors == {
        query[0]: nearest_ids(updated_rows, query, 3) for query in queries
    }


def test_prototypes_are_refined_with_over_100_classes(spark, monkeypatch):
    df = spark.range(2400).selectExpr(
        "id", "array(sin(id * id), cos(id)) AS point", "id % 120 AS label"
    )

    def compute_centers():
        return {
            tuple(row.center)
            for row in prototypes.compute_class_prototypes(
                df, Roles(*df.columns), 10
            ).collect()
        }

    refined_centers = compute_centers()
    monkeypatch.setattr(prototypes, "SHARPENING_PASSES", 0)
    assert (
        len(refined_centers) == 1200 and len(refined_centers - compute_centers()) > 600
    )
