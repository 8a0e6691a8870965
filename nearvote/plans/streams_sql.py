"""DuckDB reference queries for the final results of the jobs in `streams`."""

from nearvote.plans.inputs_sql import (
    TRAIN_ON_ALL_CTE,
    LABELLED_COMPANIES_CTE,
    EXPORT_CTE,
    PREDICTION_PAIRS_CTE,
    REQUESTS_CTE,
    FEATURE_COLUMNS_SQL,
    UPDATED_COMPANIES_CTE,
    all_finite_sql,
    neighbors,
    scaled,
    build_query,
    votes,
)
from nearvote.plans.preparation_sql import feature_bounds_sql

STREAM_LINE_INGEST = build_query(
    EXPORT_CTE,
    f"SELECT file_name, byte_offset, name, {FEATURE_COLUMNS_SQL}, status FROM examples JOIN lines USING (record_id)",
)

STREAM_REQUEST_SCORING = build_query(
    LABELLED_COMPANIES_CTE,
    TRAIN_ON_ALL_CTE,
    REQUESTS_CTE,
    scaled(),
    neighbors(),
    votes(),
    """SELECT request_id, requested_at, prediction, distance AS nearest_distance
    FROM queries JOIN voted USING (id) JOIN near USING (id) WHERE rank = 1""",
)

STREAM_SCALER_BOUNDS = build_query(
    UPDATED_COMPANIES_CTE,
    f"examples AS (SELECT *, company_id AS id FROM new_records WHERE status IS NOT NULL AND {all_finite_sql()})",
    f"SELECT feature, n_rows, min_value, max_value FROM ({feature_bounds_sql('id')})",
)

STREAM_DAILY_ACCURACY = build_query(
    PREDICTION_PAIRS_CTE,
    """SELECT run_id, make_timestamp(epoch_us(logged_at))::DATE AS day, count(*) AS n_pairs,
        count(*) FILTER (is_right) AS n_correct, avg(is_right::INT) AS accuracy
    FROM pairs GROUP BY ALL""",
)

STREAM_OUTCOME_MATCH = """
    SELECT DISTINCT run_id, company_id, update_id, guess, status, guess = status AS is_right
    FROM logged_predictions JOIN company_updates USING (company_id)
    WHERE guess IS NOT NULL AND status IS NOT NULL AND NOT is_delete
        AND epoch_us(updated_at) - epoch_us(logged_at) BETWEEN 1 AND 168 * 3600000000"""
