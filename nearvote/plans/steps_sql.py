"""DuckDB SQL equivalents of the jobs in `steps`."""

from nearvote.plans.inputs_sql import (
    LABELLED_COMPANIES_CTE,
    EXPORT_CTE,
    EXPORT_FIELDS_CTE,
    FOLD_MEANS_CTE,
    FOLD_SPLIT_CTE,
    HOLDOUT_SPLIT_CTE,
    UNPIVOT_METRICS_SQL,
    SCORES_CTE,
    FEATURE_COLUMNS_SQL,
    euclidean,
    all_finite_sql,
    held_out,
    unpivot_features_sql,
    neighbors,
    safe_divide_sql,
    scaled,
    build_query,
    votes,
)
from nearvote.plans.preparation_sql import feature_bounds_sql
from nearvote.sources.catalog import FUNDING_FEATURES

ROW_ORDINALS = """
    SELECT file_name, byte_offset, row_number() OVER (ORDER BY file_name, byte_offset) - 1 AS record_id
    FROM investment_lines"""

CLEAN_AMOUNTS = build_query(
    EXPORT_FIELDS_CTE,
    """SELECT file_name, byte_offset, text AS written, value AS amount
    FROM lines LEFT JOIN (FROM fields WHERE field_no = 5) USING (record_id)""",
)

PROJECT_FEATURES = build_query(
    EXPORT_CTE, f"SELECT record_id, name, {FEATURE_COLUMNS_SQL} FROM examples"
)

PROJECT_LABELS = build_query(EXPORT_CTE, "SELECT record_id, status FROM examples")

EXTREME_ROWS = build_query(EXPORT_CTE, feature_bounds_sql("record_id"))

_FOLD_SLICES_CTE = """slices AS (
    SELECT fold, record_id, record_id BETWEEN width * fold AND width * (fold + 1) AS is_test
    FROM examples, unnest([0, 1, 2, 3, 4]) folds(fold), (SELECT count(*) // 5 AS width FROM examples))"""

FOLD_SLICES = build_query(EXPORT_CTE, _FOLD_SLICES_CTE, "SELECT * FROM slices")

ROW_COUNTS = build_query(
    EXPORT_CTE,
    _FOLD_SLICES_CTE,
    """SELECT fold, count(*) FILTER (is_test) AS n_tested, count(*) FILTER (NOT is_test) AS n_train
    FROM slices GROUP BY ALL""",
)

ATTACH_LABELS = f"SELECT company_id, name, {FEATURE_COLUMNS_SQL}, status FROM companies JOIN company_labels USING (company_id)"

_TRAINING_IDS = f"(SELECT company_id FROM companies WHERE NOT {held_out('company_id')})"

RESTRICT_LABELS = f"SELECT * FROM company_labels WHERE company_id IN {_TRAINING_IDS}"

HOLDOUT_COMPLEMENT = (
    f"SELECT * FROM company_labels WHERE company_id NOT IN {_TRAINING_IDS}"
)

DISTINCT_CLASSES = (
    f"SELECT DISTINCT status FROM ({HOLDOUT_COMPLEMENT}) WHERE status IS NOT NULL"
)

MINMAX_FIT = build_query(
    LABELLED_COMPANIES_CTE,
    FOLD_SPLIT_CTE,
    f"""SELECT trial AS fold, feature, count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value
    FROM {unpivot_features_sql("training", FUNDING_FEATURES)} GROUP BY ALL""",
)

MINMAX_TRANSFORM = build_query(
    LABELLED_COMPANIES_CTE,
    HOLDOUT_SPLIT_CTE,
    scaled(),
    f"""SELECT company_id, {FEATURE_COLUMNS_SQL}, status, false AS is_test FROM t
    UNION ALL SELECT company_id, {FEATURE_COLUMNS_SQL}, status, true FROM q""",
)

EUCLIDEAN_DISTANCE = f"""
    SELECT DISTINCT update_id, company_id, {euclidean()} AS distance
    FROM (FROM company_updates WHERE NOT is_delete AND {all_finite_sql()}) q
    JOIN (FROM companies WHERE {all_finite_sql()}) t USING (company_id)"""

SAFE_RATIO = f"""
    SELECT market, count(status) AS n_labelled, count(status) FILTER ({all_finite_sql()}) AS n_usable,
        {safe_divide_sql("n_usable", "n_labelled")} AS share
    FROM companies LEFT JOIN company_labels USING (company_id) GROUP BY market"""

_HOLDOUT_CTES = (
    LABELLED_COMPANIES_CTE,
    HOLDOUT_SPLIT_CTE,
    scaled(),
    neighbors(),
    votes(),
    SCORES_CTE,
)

MAJORITY_VOTE = build_query(
    *_HOLDOUT_CTES,
    "SELECT id AS company_id, label AS status, prediction, votes FROM voted",
)

ALIGN_PREDICTIONS = build_query(
    *_HOLDOUT_CTES, "SELECT id AS company_id, prediction, label AS status FROM voted"
)

CONFUSION_COUNTS = build_query(
    *_HOLDOUT_CTES,
    "SELECT label AS status, prediction, count(*) AS n_pairs FROM voted GROUP BY ALL",
)

ACCURACY = build_query(
    *_HOLDOUT_CTES,
    f"""SELECT count(*) AS n_tested, count(*) FILTER (label = prediction) AS n_correct,
        {safe_divide_sql("n_correct", "n_tested")} AS accuracy
    FROM voted""",
)

PRECISION_BY_CLASS = build_query(
    *_HOLDOUT_CTES, "SELECT label AS status, predicted, tp, precision FROM scores"
)

RECALL_BY_CLASS = build_query(
    *_HOLDOUT_CTES, "SELECT label AS status, support, tp, recall FROM scores"
)

F1_BY_CLASS = build_query(
    *_HOLDOUT_CTES, "SELECT label AS status, precision, recall, f1 FROM scores"
)

HOLDOUT_REPORT = build_query(
    *_HOLDOUT_CTES,
    "SELECT label AS status, support, predicted, tp, precision, recall, f1, accuracy FROM scores",
)

RESULT_SINK = build_query(
    *_HOLDOUT_CTES,
    f"SELECT company_id, {FEATURE_COLUMNS_SQL}, status, name, prediction, votes FROM q JOIN voted USING (id)",
)

_CROSS_VALIDATION_CTES = (
    FOLD_SPLIT_CTE,
    scaled(),
    neighbors(),
    votes(),
    SCORES_CTE,
    FOLD_MEANS_CTE,
)

STACK_RESULTS = build_query(
    LABELLED_COMPANIES_CTE,
    *_CROSS_VALIDATION_CTES,
    f"SELECT trial AS fold, label AS status, {UNPIVOT_METRICS_SQL} FROM scores",
)

FOLD_MEAN = build_query(
    LABELLED_COMPANIES_CTE,
    *_CROSS_VALIDATION_CTES,
    f"SELECT label AS status, n_folds, {UNPIVOT_METRICS_SQL} FROM means",
)

CROSS_VALIDATE = build_query(
    EXPORT_CTE,
    *_CROSS_VALIDATION_CTES,
    """SELECT label AS status, n_folds, support, precision, recall, f1,
        (SELECT avg(accuracy) FROM (SELECT DISTINCT trial, accuracy FROM scores)) AS accuracy
    FROM means""",
)

_SWEEP_CTES = (
    LABELLED_COMPANIES_CTE,
    FOLD_SPLIT_CTE,
    scaled(),
    neighbors(10),
    votes(1, 10),
    SCORES_CTE,
    FOLD_MEANS_CTE,
)

SWEEP_K = build_query(
    *_SWEEP_CTES,
    "SELECT k AS neighbors, label AS status, n_folds, support, precision, recall, f1 FROM means",
)

METRIC_CURVES = build_query(
    *_SWEEP_CTES,
    f"SELECT metric, label AS status, k AS neighbors, value FROM (SELECT *, {UNPIVOT_METRICS_SQL} FROM means)",
)
