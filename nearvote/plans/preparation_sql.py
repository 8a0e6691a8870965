"""DuckDB reference queries for the jobs in `preparation`."""

from nearvote.plans.inputs_sql import (
    TRAIN_ON_ALL_CTE,
    LABELLED_COMPANIES_CTE,
    REQUESTS_CTE,
    FEATURE_COLUMNS_SQL,
    draw,
    all_finite_sql,
    held_out,
    unpivot_features_sql,
    safe_divide_sql,
    scaled,
    build_query,
)
from nearvote.sources.catalog import ALL_FUNDING_FEATURES, FUNDING_FEATURES

BERNOULLI_SAMPLE = f"""
    SELECT company_id, name, {FEATURE_COLUMNS_SQL}, status FROM companies LEFT JOIN company_labels USING (company_id)
    WHERE {draw("sample", "company_id")} < 0.01 * 4294967296"""

TRAIN_TEST_SPLIT = f"""
    SELECT company_id, if(c.company_id IS NULL OR {held_out("company_id")}, 'test', 'train') AS side,
        c.company_id IS NOT NULL AS has_features, l.company_id IS NOT NULL AS has_label
    FROM companies c FULL JOIN company_labels l USING (company_id)"""

CLASS_DISTRIBUTION = build_query(
    f"""counts AS (
        SELECT status, count(*) AS n_labels, count(c.company_id) AS n_matched, count(*) FILTER ({all_finite_sql()}) AS n_usable
        FROM company_labels LEFT JOIN companies c USING (company_id) WHERE status IS NOT NULL GROUP BY ALL)""",
    f"SELECT *, {safe_divide_sql('n_usable', 'sum(n_usable) OVER ()')} AS share FROM counts",
)


def feature_bounds_sql(id_column: str) -> str:
    """Build the final SELECT for each feature's minimum and maximum in `examples`, with the corresponding ids."""
    return f"""
        SELECT feature, count(id) AS n_rows, min(value) AS min_value, max(value) AS max_value,
            first(id ORDER BY value, id) AS min_{id_column}, first(id ORDER BY value DESC, id) AS max_{id_column}
        FROM unnest({list(FUNDING_FEATURES)}) features(feature)
        LEFT JOIN {unpivot_features_sql("examples", FUNDING_FEATURES)} USING (feature) GROUP BY ALL"""


MINMAX_BOUNDS = build_query(LABELLED_COMPANIES_CTE, feature_bounds_sql("company_id"))

_FINITE_OR_NULL = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in FUNDING_FEATURES
)
_OUT_OF_BOUNDS = " OR ".join(
    f"{name} < min_{name} OR {name} > max_{name}" for name in FUNDING_FEATURES
)
PARTIAL_REQUESTS_CTE = f"""
    queries AS (
        SELECT DISTINCT request_id, name, {_FINITE_OR_NULL}, 0 AS trial, request_id AS id, NULL AS label
        FROM scoring_requests)"""

MINMAX_SCALED_REQUESTS = build_query(
    LABELLED_COMPANIES_CTE,
    TRAIN_ON_ALL_CTE,
    PARTIAL_REQUESTS_CTE,
    scaled(),
    f"flags AS (SELECT id, coalesce({_OUT_OF_BOUNDS}, false) AS out_of_range FROM queries JOIN bounds USING (trial))",
    f"SELECT request_id, name, {FEATURE_COLUMNS_SQL}, out_of_range FROM q JOIN flags USING (id)",
)

CLASS_FEATURE_PROFILE = build_query(
    "labelled AS (FROM companies JOIN company_labels USING (company_id) WHERE status IS NOT NULL)",
    f"cells AS (SELECT *, if(isfinite(value), value, NULL) AS x FROM {unpivot_features_sql('labelled', ALL_FUNDING_FEATURES)})",
    """SELECT status, feature, count(x) AS n_finite, count(*) - count(x) AS n_missing,
        count(*) FILTER (x = 0) AS n_zero,
        min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, median(x) AS median
    FROM cells GROUP BY ALL""",
)

REQUEST_FEATURE_DRIFT = build_query(
    LABELLED_COMPANIES_CTE,
    REQUESTS_CTE,
    f"known AS (SELECT feature, value FROM {unpivot_features_sql('examples', FUNDING_FEATURES)})",
    f"""asked AS (
        SELECT date_trunc('month', make_timestamp(epoch_us(requested_at)))::DATE AS month, feature, value
        FROM {unpivot_features_sql("queries", FUNDING_FEATURES)})""",
    """pooled AS (
        SELECT *, 1 AS is_asked FROM asked
        UNION ALL SELECT month, feature, value, 0 FROM known, (SELECT DISTINCT month FROM asked))""",
    """gaps AS (
        SELECT *, abs(sum(is_asked) OVER upto / sum(is_asked) OVER whole
            - sum(1 - is_asked) OVER upto / sum(1 - is_asked) OVER whole) AS gap
        FROM pooled
        WINDOW whole AS (PARTITION BY month, feature), upto AS (PARTITION BY month, feature ORDER BY value))""",
    """SELECT month, feature, count(*) FILTER (is_asked = 1) AS n_requests,
        count(*) FILTER (is_asked = 1 AND value < low) AS n_below,
        count(*) FILTER (is_asked = 1 AND value > high) AS n_above, max(gap) AS max_gap
    FROM gaps JOIN (SELECT feature, min(value) AS low, max(value) AS high FROM known GROUP BY ALL) USING (feature)
    GROUP BY ALL""",
)
