"""Small synthetic input tables for tests. A third of the rows have duplicate features, and many values are edge cases."""

import math
from datetime import UTC, date, datetime

import numpy as np

from nearvote.sources.catalog import SCHEMAS, VECTOR_DIM, table_path
from nearvote.workspace import create_small_df

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
STATUSES = ["operating", "closed", "", "Closed ", "fermée"]


def write_edge_case_tables(spark, data_dir):
    rng = np.random.default_rng(7)
    companies, labels = zip(*[_make_company(rng, number) for number in range(450)])
    tables = {
        "companies": companies,
        "company_labels": [*labels[10:], (-1, "no such company")],
        "feature_vectors": _make_vectors(rng),
        "logged_predictions": _make_prediction_log(rng, labels),
    }
    for name, rows in tables.items():
        create_small_df(spark, rows, SCHEMAS[name]).coalesce(2).write.parquet(
            table_path(data_dir, name)
        )


def _make_company(rng, number):
    company_id = (number - 100) * 2**33
    class_index = int(rng.integers(3))
    amounts = (
        (rng.lognormal(10 + 2 * class_index, 0.5, 9) * (rng.random(9) < 0.8))
        .round(-4)
        .tolist()
    )
    amounts[1], amounts[8] = float(1 + class_index + rng.integers(2)), 5.0
    if number % 3 == 0:
        amounts = [0.0, 1.0, *[0.0] * 6, 5.0]
        class_index = 0
    if number % 23 == 0:
        amounts[number % 9] = [*NON_FINITE_VALUES, -1000.0][number % 5]
    status = (
        [*STATUSES, None][number % 6] if number % 19 == 1 else STATUSES[class_index]
    )
    return (company_id, None, None, date(2020, 1, 1), *amounts), (company_id, status)


def _make_vectors(rng):
    basis = rng.normal(size=(8, VECTOR_DIM))
    centers = rng.normal(0, 4, (6, 8))
    rows = []
    for vector_id in rng.permutation(720).tolist():
        cluster = 0 if vector_id % 3 == 0 else int(rng.integers(6))
        values = (centers[cluster] + rng.normal(size=8) * (vector_id % 3 > 0)) @ basis
        is_labelled = rng.random() < (0.05 if cluster == 5 else 0.85)
        rows.append((vector_id, values.tolist(), cluster % 4 if is_labelled else None))
    zeros = [0.0] * VECTOR_DIM
    edge_cases = [
        None,
        [],
        zeros[1:],
        [*zeros, 0.0],
        *([value, *zeros[1:]] for value in NON_FINITE_VALUES),
        zeros,
        zeros,
        zeros,
    ]
    return rows + [
        (2**40 + i, values, [1, 9, None][i % 3]) for i, values in enumerate(edge_cases)
    ]


def _make_prediction_log(rng, labels):
    rows = []
    for run_id, run_size in enumerate([300, 60, 25, 12, 3]):
        for company_id, status in labels[:run_size]:
            prediction = (
                status
                if rng.random() < 0.7
                else [*STATUSES, "dormant", None][rng.integers(7)]
            )
            rows.append(
                (
                    run_id,
                    company_id,
                    None,
                    "" if run_id == 2 else prediction,
                    None,
                    datetime(2025, 1, 1, tzinfo=UTC),
                )
            )
    return rows + rows[20:21] * 200
