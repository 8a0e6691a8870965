"""DuckDB reference queries for the jobs in `investments`."""

from nearvote.plans.inputs_sql import (
    EXPORT_CTE,
    EXPORT_FIELDS_CTE,
    HOLDOUT_SPLIT_CTE,
    SCORES_CTE,
    FEATURE_COLUMNS_SQL,
    draw,
    build_full_run_parts,
    neighbors,
    scaled,
    build_query,
    build_split_cte,
    votes,
)

CSV_RECORDS = build_query(
    EXPORT_FIELDS_CTE,
    "lists AS (SELECT record_id, list(text ORDER BY field_no) AS fields FROM fields GROUP BY ALL)",
    """SELECT record_id, file_name, byte_offset, len(fields)::INT AS n_fields, fields
    FROM lines LEFT JOIN lists USING (record_id)""",
)

INVESTMENTS_LOAD = build_query(
    EXPORT_CTE, f"SELECT record_id, name, {FEATURE_COLUMNS_SQL}, status FROM examples"
)

INVESTMENTS_VALIDATION = build_query(
    EXPORT_CTE,
    """SELECT file_name, byte_offset, line_number,
        CASE WHEN open_quote THEN 'open_quote' WHEN n_fields < 34 THEN 'too_few_fields' ELSE 'bad_number' END AS reason,
        CASE WHEN n_fields >= 34 THEN bad_field END AS bad_field, line
    FROM lines LEFT JOIN parsed USING (record_id) ANTI JOIN examples USING (record_id)""",
)

_HOLDOUT_CTES = (EXPORT_CTE, HOLDOUT_SPLIT_CTE, scaled(), neighbors(), votes())

INVESTMENTS_HOLDOUT_PREDICTIONS = build_query(
    *_HOLDOUT_CTES,
    f"SELECT record_id, name, {FEATURE_COLUMNS_SQL}, status, prediction FROM q JOIN voted USING (id)",
)

INVESTMENTS_HOLDOUT_REPORT = build_query(
    *_HOLDOUT_CTES,
    SCORES_CTE,
    "SELECT label AS status, support, predicted, tp, precision, recall, f1, accuracy FROM scores",
)

INVESTMENTS_FULL_RUN = build_query(EXPORT_CTE, *build_full_run_parts("status"))

_SAMPLE_CTE = f"examples AS (FROM records WHERE {draw('sample')} < 0.01 * 4294967296)"

INVESTMENTS_SAMPLED_RUN = build_query(
    f"records AS ({build_query(EXPORT_CTE, 'FROM examples')})",
    f"""SELECT 100 AS percent, * FROM ({build_query("examples AS (FROM records)", *build_full_run_parts("status"))})
    UNION ALL SELECT 1, * FROM ({build_query(_SAMPLE_CTE, *build_full_run_parts("status"))})""",
)

INVESTMENTS_RANGE_FOLD_SWEEP = build_query(
    EXPORT_CTE,
    "width AS (SELECT count(*) // 5 FROM examples)",
    build_split_cte(
        "range(10)",
        "id BETWEEN (FROM width) * (trial % 5) AND (FROM width) * (trial % 5 + 1)",
    ),
    scaled(when="trial < 5"),
    neighbors(10),
    votes(1, 10),
    SCORES_CTE,
    """metrics AS (
        SELECT 'recall' AS metric, k, label, recall AS value FROM scores WHERE trial < 5
        UNION ALL SELECT 'precision', k, label, precision FROM scores WHERE trial >= 5
        UNION ALL SELECT 'f1', k, label, if(tp = 0, 'NaN'::DOUBLE, f1) FROM scores WHERE trial >= 5)""",
    """SELECT metric, k AS neighbors, label AS status, count(*)::INT AS n_folds, avg(value) AS value
    FROM metrics GROUP BY ALL""",
)
