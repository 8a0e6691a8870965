"""DuckDB SQL equivalents of the jobs in `runs`."""

from nearvote.plans.inputs_sql import (
    PREDICTION_PAIRS_CTE,
    SCORES_CTE,
    safe_divide_sql,
    build_query,
)

_PREDICTIONS_BY_RUN_CTE = "voted AS (SELECT run_id AS trial, 0 AS k, status AS label, guess AS prediction FROM pairs)"

PREDICTION_ALIGNMENT = """
    SELECT run_id, company_id, guess, status,
        CASE WHEN status IS NULL THEN 'no_truth' WHEN guess IS NULL THEN 'no_guess'
            WHEN guess = status THEN 'right' ELSE 'wrong' END AS outcome
    FROM (SELECT DISTINCT * FROM logged_predictions) FULL JOIN company_labels USING (company_id)"""

CONFUSION_MATRIX = build_query(
    PREDICTION_PAIRS_CTE,
    """SELECT run_id, status, guess, count(*) AS n_pairs,
        count(*) / sum(count(*)) OVER (PARTITION BY run_id, status) AS share
    FROM pairs GROUP BY run_id, status, guess""",
)

RUN_CLASS_REPORT = build_query(
    PREDICTION_PAIRS_CTE,
    _PREDICTIONS_BY_RUN_CTE,
    SCORES_CTE,
    "SELECT trial AS run_id, label AS status, support, predicted, tp, precision, recall, f1 FROM scores",
)

RUN_LEADERBOARD = build_query(
    PREDICTION_PAIRS_CTE,
    _PREDICTIONS_BY_RUN_CTE,
    SCORES_CTE,
    f"""totals AS (
        SELECT run_id, coalesce(sum(support), 0)::BIGINT AS n_pairs, coalesce(sum(tp), 0)::BIGINT AS n_correct,
            coalesce(max(accuracy), 0) AS accuracy, {safe_divide_sql("max(support)", "sum(support)")} AS majority_share,
            coalesce(avg(f1), 0) AS macro_f1
        FROM (SELECT DISTINCT run_id FROM logged_predictions) LEFT JOIN scores ON trial = run_id GROUP BY run_id)""",
    "SELECT *, rank() OVER (ORDER BY accuracy DESC) AS rank FROM totals",
)

RUN_FOLD_MEANS = build_query(
    PREDICTION_PAIRS_CTE,
    """voted AS (
        SELECT run_id AS trial, fold AS k, status AS label, guess AS prediction FROM pairs WHERE fold IS NOT NULL)""",
    SCORES_CTE,
    """metrics AS (
        SELECT trial, label, unnest(['precision', 'recall', 'f1']) AS metric, unnest([precision, recall, f1]) AS value
        FROM scores)""",
    """SELECT trial AS run_id, label AS status, metric, count(*)::INT AS n_folds,
        avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
    FROM metrics GROUP BY ALL""",
)

RUN_COMPARISON = build_query(
    PREDICTION_PAIRS_CTE,
    "largest AS (SELECT run_id FROM pairs GROUP BY ALL ORDER BY count(*) DESC, run_id LIMIT 1)",
    """counts AS (
        SELECT p.run_id, b.run_id AS baseline_run, count(*) AS n_shared,
            count(*) FILTER (p.is_right > b.is_right) AS wins, count(*) FILTER (p.is_right < b.is_right) AS losses
        FROM pairs p JOIN pairs b USING (company_id) WHERE b.run_id = (FROM largest) AND p.run_id != b.run_id
        GROUP BY ALL)""",
    f"SELECT *, {safe_divide_sql('(wins - losses) ** 2', 'wins + losses')} AS statistic FROM counts",
)

MARKET_SLICE_ACCURACY = build_query(
    PREDICTION_PAIRS_CTE,
    "placed AS (SELECT run_id, market, is_right FROM pairs LEFT JOIN companies USING (company_id))",
    """levels AS (
        SELECT 'run_market' AS level, * FROM placed UNION ALL SELECT 'run', run_id, NULL, is_right FROM placed
        UNION ALL SELECT 'market', NULL, market, is_right FROM placed
        UNION ALL SELECT 'all', NULL, NULL, is_right FROM placed)""",
    """SELECT level, run_id, market, count(*) AS n_pairs, count(*) FILTER (is_right) AS n_correct,
        avg(is_right::INT) AS accuracy
    FROM levels GROUP BY ALL""",
)

PRECISION_RECALL_CURVES = build_query(
    PREDICTION_PAIRS_CTE,
    "used AS (FROM pairs WHERE confidence BETWEEN 0 AND 1)",
    """curve AS (
        SELECT DISTINCT run_id, guess AS status, confidence AS threshold,
            count(*) OVER upto AS predicted, count(*) FILTER (is_right) OVER upto AS tp
        FROM used WINDOW upto AS (PARTITION BY run_id, guess ORDER BY confidence DESC))""",
    """SELECT curve.*, tp / predicted AS precision, tp / support AS recall
    FROM curve JOIN (SELECT run_id, status, count(*) AS support FROM used GROUP BY ALL) USING (run_id, status)""",
)

ENSEMBLE_VOTE = build_query(
    """tallies AS (
        SELECT company_id, guess, count(DISTINCT run_id) AS n, min(run_id) AS first_run
        FROM logged_predictions WHERE guess IS NOT NULL GROUP BY ALL)""",
    """SELECT company_id, first(guess ORDER BY n DESC, first_run) AS prediction,
        max(n) AS votes, sum(n)::BIGINT AS n_votes
    FROM tallies GROUP BY ALL""",
)
