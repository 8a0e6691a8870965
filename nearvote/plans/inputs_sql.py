"""Shared SQL fragments for the jobs' DuckDB reference queries.

The queries use brute-force search, comparing every query row with every training row. They are written
to be easy to verify on small tables, and share no logic with the Spark code.

Each query defines the `training` and `queries` CTEs, both with `trial`, `id`, `label` and the features.
`neighbors` then adds `near`, `votes` adds `voted`, and `SCORES_CTE` adds `scores`.
"""

from __future__ import annotations

from collections.abc import Sequence

from nearvote.sources.catalog import FUNDING_FEATURES

FEATURE_COLUMNS_SQL = ", ".join(FUNDING_FEATURES)
UNPIVOT_METRICS_SQL = "unnest(['precision', 'recall', 'f1']) AS metric, unnest([precision, recall, f1]) AS value"
NUMBER_PATTERN = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def build_query(*parts: str) -> str:
    """Build a WITH query from a sequence of CTEs followed by the final SELECT."""
    return (
        "WITH\n"
        + ",\n".join(part.strip() for part in parts[:-1])
        + "\n"
        + parts[-1].strip()
    )


def all_finite_sql(features: Sequence[str] = FUNDING_FEATURES) -> str:
    return f"coalesce({' AND '.join(f'isfinite({name})' for name in features)}, false)"


def draw(salt: str, id_column: str = "id", seed: str = "42") -> str:
    return f"('0x' || md5('{salt}:' || {seed} || ':' || {id_column})[:8])::BIGINT"


def held_out(id_column: str = "id", seed: str = "42") -> str:
    return f"({draw('split', id_column, seed)} >= 2147483648)"


def safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def strip_whitespace_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def number(expr: str) -> str:
    cast_expr = f"try_cast({strip_whitespace_sql(expr)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def euclidean(features: Sequence[str] = FUNDING_FEATURES) -> str:
    return f"sqrt({' + '.join(f'(q.{name} - t.{name}) * (q.{name} - t.{name})' for name in features)})"


def unpivot_features_sql(table: str, features: Sequence[str]) -> str:
    """Build a subquery that unpivots `features` into `feature` and `value`, keeping all columns of `table`."""
    selects = [
        f"SELECT *, '{name}' AS feature, {name} AS value FROM {table}"
        for name in features
    ]
    return f"({' UNION ALL '.join(selects)})"


def scaled(features: Sequence[str] = FUNDING_FEATURES, when: str = "true") -> str:
    """Build the `t` (training) and `q` (query) CTEs, min-max scaled by each trial's training bounds if `when` is true."""
    bound_exprs = ", ".join(
        f"min({name}) AS min_{name}, max({name}) AS max_{name}" for name in features
    )
    scaled_exprs = ", ".join(
        f"CASE WHEN NOT ({when}) THEN {name} WHEN {name} IS NULL THEN NULL WHEN min_{name} = max_{name} THEN 0 "
        f"ELSE ({name} - min_{name}) / (max_{name} - min_{name}) END AS {name}"
        for name in features
    )
    return f"""
        bounds AS (SELECT trial, {bound_exprs} FROM training GROUP BY trial),
        t AS (SELECT training.* REPLACE ({scaled_exprs}) FROM training JOIN bounds USING (trial)),
        q AS (SELECT queries.* REPLACE ({scaled_exprs}) FROM queries JOIN bounds USING (trial))"""


UNSCALED_CTE = "t AS (FROM training), q AS (FROM queries)"


def neighbors(k: int = 5, distance: str = euclidean(), allowed: str = "true") -> str:
    return f"""
        near AS (
            SELECT *, row_number() OVER (PARTITION BY trial, id ORDER BY distance, neighbor_id)::INT AS rank
            FROM (
                SELECT q.trial, q.id, q.label, t.id AS neighbor_id, t.label AS neighbor_label, {distance} AS distance
                FROM q JOIN t ON q.trial = t.trial WHERE {allowed})
            QUALIFY rank <= {k})"""


def votes(min_k: int = 5, max_k: int = 5) -> str:
    return f"""
        tallies AS (
            SELECT trial, id, label, k::INT AS k, neighbor_label AS prediction,
                count(*)::INT AS votes, min(rank) AS best_rank
            FROM near JOIN generate_series({min_k}, {max_k}) counts(k) ON rank <= k GROUP BY ALL),
        voted AS (
            FROM tallies QUALIFY row_number() OVER (PARTITION BY trial, id, k ORDER BY votes DESC, best_rank) = 1)"""


SCORES_CTE = f"""
    scores AS (
        SELECT *, {safe_divide_sql("tp", "predicted")} AS precision, tp / support AS recall,
            {safe_divide_sql("2 * precision * recall", "precision + recall")} AS f1
        FROM (
            SELECT trial, k, c.label, count(*) FILTER (v.label = c.label) AS support,
                count(*) FILTER (prediction = c.label) AS predicted,
                count(*) FILTER (prediction = c.label AND v.label = c.label) AS tp,
                count(*) FILTER (prediction = v.label) / count(*) AS accuracy
            FROM (SELECT DISTINCT trial, k, label FROM voted) c JOIN voted v USING (trial, k) GROUP BY ALL))"""

FOLD_MEANS_CTE = """
    means AS (
        SELECT k, label, count(*)::INT AS n_folds, sum(support)::BIGINT AS support,
            avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1
        FROM scores GROUP BY ALL)"""


def build_split_cte(
    trial_values: str, is_test: str, is_training: str | None = None
) -> str:
    """Build CTEs that split `examples` into `training` and `queries` for each trial in the SQL list `trial_values`."""
    return f"""
        copies AS (SELECT *, unnest({trial_values}) AS trial FROM examples),
        training AS (FROM copies WHERE {is_training or f"NOT ({is_test})"}),
        queries AS (FROM copies WHERE {is_test})"""


HOLDOUT_SPLIT_CTE = build_split_cte("[0]", held_out())
FOLD_SPLIT_CTE = build_split_cte("[0, 1, 2, 3, 4]", f"{draw('fold')} % 5 = trial")


def build_full_run_parts(
    label_col: str,
    features: Sequence[str] = FUNDING_FEATURES,
    distance: str = euclidean(),
) -> list[str]:
    """Return the CTEs and final SELECT that compute hold-out metrics and the five-fold sweep from `examples`."""
    return [
        build_split_cte(
            "[-1, 0, 1, 2, 3, 4]",
            f"CASE trial WHEN -1 THEN {held_out()} ELSE {draw('fold')} % 5 = trial END",
        ),
        scaled(features),
        neighbors(10, distance),
        votes(1, 10),
        SCORES_CTE,
        "staged AS (SELECT *, if(trial = -1, 'holdout', 'sweep') AS stage FROM scores WHERE trial >= 0 OR k = 5)",
        """overall AS (
            SELECT stage, k, avg(accuracy) AS accuracy FROM (SELECT DISTINCT stage, k, trial, accuracy FROM staged)
            GROUP BY ALL)""",
        f"""SELECT stage, k AS neighbors, label AS {label_col}, count(*)::INT AS n_sets, avg(precision) AS precision,
            avg(recall) AS recall, avg(f1) AS f1, max(overall.accuracy) AS accuracy
        FROM staged JOIN overall USING (stage, k) GROUP BY ALL""",
    ]


def build_labelled_companies_cte(
    features: Sequence[str] = FUNDING_FEATURES, also: str = "true"
) -> str:
    return f"""
        examples AS (
            SELECT *, company_id AS id, status AS label FROM companies JOIN company_labels USING (company_id)
            WHERE status IS NOT NULL AND {all_finite_sql(features)} AND {also})"""


LABELLED_COMPANIES_CTE = build_labelled_companies_cte()
TRAIN_ON_ALL_CTE = "training AS (SELECT *, 0 AS trial FROM examples)"
REQUESTS_CTE = f"""
    queries AS (
        SELECT DISTINCT *, 0 AS trial, request_id AS id, NULL AS label FROM scoring_requests WHERE {all_finite_sql()})"""

# A comma is a field delimiter only if it is preceded by an even number of quotes.
EXPORT_FIELDS_CTE = f"""
    lines AS (
        SELECT *, row_number() OVER (ORDER BY file_name, byte_offset) - 1 AS record_id,
            row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS line_number,
            len(string_split(line, '"')) % 2 = 0 AS open_quote
        FROM investment_lines),
    pieces AS (
        SELECT *, coalesce(sum(len(string_split(piece, '"')) - 1) OVER (
            PARTITION BY record_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS quotes_before
        FROM (
            SELECT record_id, unnest(string_split(line, ',')) AS piece,
                generate_subscripts(string_split(line, ','), 1) AS place
            FROM lines WHERE NOT open_quote)),
    written_fields AS (
        SELECT record_id, field_no, string_agg(piece, ',' ORDER BY place) AS written
        FROM (
            SELECT *,
                count(*) FILTER (quotes_before % 2 = 0) OVER (PARTITION BY record_id ORDER BY place) - 1 AS field_no
            FROM pieces)
        GROUP BY ALL),
    fields AS (
        SELECT *, CASE WHEN field_no != 5 THEN {number("text")}
            WHEN {strip_whitespace_sql("bare")} = '-' THEN 0 ELSE {number("bare")} END AS value
        FROM (
            SELECT *, CASE WHEN written LIKE '"%"' THEN replace(written[2:-2], '""', '"') ELSE written END AS text,
                trim({strip_whitespace_sql("replace(text, ',', '')")}, '"') AS bare
            FROM written_fields))"""

EXPORT_CTE = f"""{EXPORT_FIELDS_CTE},
    parsed AS (
        SELECT record_id, count(*) AS n_fields, max(text) FILTER (field_no = 1) AS name,
            max(value) FILTER (field_no = 5) AS total_funding, max(value) FILTER (field_no = 11) AS rounds,
            max(value) FILTER (field_no = 18) AS seed_funding, max(value) FILTER (field_no = 19) AS venture,
            max(value) FILTER (field_no = 32) AS round_a, max(value) FILTER (field_no = 33) AS round_b,
            max(text) FILTER (field_no = 6) AS status,
            min(field_no) FILTER (value IS NULL AND field_no IN (5, 11, 18, 19, 32, 33))::INT AS bad_field
        FROM fields GROUP BY record_id),
    examples AS (
        SELECT record_id, name, {FEATURE_COLUMNS_SQL}, status, record_id AS id, status AS label
        FROM parsed WHERE n_fields >= 34 AND bad_field IS NULL)"""

UPDATED_COMPANIES_CTE = f"""
    old_records AS (
        SELECT company_id, name, {FEATURE_COLUMNS_SQL}, status, NULL::BIGINT AS update_id
        FROM companies LEFT JOIN company_labels USING (company_id)),
    last_updates AS (
        FROM company_updates
        QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY updated_at DESC, update_id DESC) = 1),
    new_records AS (
        FROM old_records WHERE company_id NOT IN (SELECT company_id FROM company_updates)
        UNION ALL SELECT company_id, name, {FEATURE_COLUMNS_SQL}, status, update_id FROM last_updates WHERE NOT is_delete)"""

PREDICTION_PAIRS_CTE = """
    pairs AS (
        SELECT DISTINCT *, guess = status AS is_right FROM logged_predictions JOIN company_labels USING (company_id)
        WHERE guess IS NOT NULL AND status IS NOT NULL)"""
