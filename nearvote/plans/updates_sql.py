"""DuckDB reference queries for the jobs in `updates`."""

from nearvote.plans.inputs_sql import (
    REQUESTS_CTE,
    FEATURE_COLUMNS_SQL,
    UNSCALED_CTE,
    UPDATED_COMPANIES_CTE,
    all_finite_sql,
    neighbors,
    build_query,
    votes,
)

TRAINING_SET_MERGE = build_query(UPDATED_COMPANIES_CTE, "SELECT * FROM new_records")

PREDICTION_REFRESH = build_query(
    UPDATED_COMPANIES_CTE,
    REQUESTS_CTE,
    f"""t AS (
        SELECT *, company_id AS id, status AS label
        FROM (SELECT *, 'old' AS trial FROM old_records UNION ALL SELECT *, 'new' FROM new_records)
        WHERE status IS NOT NULL AND {all_finite_sql()})""",
    "q AS (SELECT * REPLACE (unnest(['old', 'new']) AS trial) FROM queries)",
    neighbors(),
    votes(),
    """answers AS (
        SELECT trial, id, prediction, list(neighbor_id ORDER BY rank) AS ids FROM near JOIN voted USING (trial, id)
        GROUP BY ALL)""",
    """SELECT request_id, a.prediction AS old_prediction, b.prediction AS new_prediction,
        a.ids IS DISTINCT FROM b.ids AS neighbors_changed
    FROM queries LEFT JOIN (FROM answers WHERE trial = 'old') a USING (id)
    LEFT JOIN (FROM answers WHERE trial = 'new') b USING (id)""",
)

POINT_IN_TIME_SCORING = build_query(
    UPDATED_COMPANIES_CTE,
    REQUESTS_CTE,
    f"""history AS (
        SELECT company_id, {FEATURE_COLUMNS_SQL}, status, NULL::BIGINT AS update_id, NULL::BIGINT AS since, false AS is_delete
        FROM old_records
        UNION SELECT company_id, {FEATURE_COLUMNS_SQL}, status, update_id, epoch_us(updated_at), is_delete FROM company_updates)""",
    """versions AS (
        SELECT *, lead(since) OVER (PARTITION BY company_id ORDER BY since NULLS FIRST, update_id) AS until
        FROM history)""",
    f"""training AS (
        SELECT *, 0 AS trial, company_id AS id, status AS label FROM versions
        WHERE NOT is_delete AND status IS NOT NULL AND {all_finite_sql()})""",
    UNSCALED_CTE,
    neighbors(
        allowed="coalesce(since <= epoch_us(requested_at) AND epoch_us(requested_at) < until, true)"
    ),
    votes(),
    """SELECT request_id, prediction, neighbor_id AS nearest_id
    FROM queries LEFT JOIN voted USING (id) LEFT JOIN (FROM near WHERE rank = 1) USING (id)""",
)
