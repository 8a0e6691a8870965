"""DuckDB reference queries for the jobs in `evaluation`."""

from nearvote.plans.inputs_sql import (
    TRAIN_ON_ALL_CTE,
    LABELLED_COMPANIES_CTE,
    FOLD_MEANS_CTE,
    FOLD_SPLIT_CTE,
    HOLDOUT_SPLIT_CTE,
    SCORES_CTE,
    draw,
    euclidean,
    held_out,
    build_labelled_companies_cte,
    neighbors,
    safe_divide_sql,
    scaled,
    build_query,
    build_split_cte,
    votes,
)
from nearvote.sources.catalog import FUNDING_FEATURES

_CLASSIFY_CTES = (scaled(), neighbors(), votes())
_SWEEP_CTES = (scaled(), neighbors(10), votes(1, 10))


def _accuracies_cte(trial_values: str, k_values: str = "[5]") -> str:
    """Build the `accuracies` CTE with one row per trial and k, including combinations with no data."""
    return f"""accuracies AS (
        SELECT *, {safe_divide_sql("n_correct", "n_tested")} AS accuracy FROM (
            SELECT s.trial, c.k::INT AS k, (SELECT count(*) FROM queries WHERE queries.trial = s.trial) AS n_tested,
                (SELECT count(*) FROM training WHERE training.trial = s.trial) AS n_train,
                (SELECT count(*) FROM voted v WHERE v.trial = s.trial AND v.k = c.k AND prediction = label) AS n_correct
            FROM (SELECT unnest({trial_values}) AS trial) s, unnest({k_values}) c(k)))"""


CROSS_VALIDATION_REPORT = build_query(
    LABELLED_COMPANIES_CTE,
    FOLD_SPLIT_CTE,
    *_CLASSIFY_CTES,
    SCORES_CTE,
    FOLD_MEANS_CTE,
    "SELECT label AS status, n_folds, support, precision, recall, f1 FROM means",
)

OUT_OF_FOLD_PREDICTIONS = build_query(
    LABELLED_COMPANIES_CTE,
    FOLD_SPLIT_CTE,
    *_CLASSIFY_CTES,
    """SELECT company_id, queries.trial AS fold, status, prediction, neighbor_id AS nearest_id
    FROM queries LEFT JOIN voted USING (id) LEFT JOIN (FROM near WHERE rank = 1) USING (id)""",
)

BEST_K_HOLDOUT = build_query(
    LABELLED_COMPANIES_CTE,
    build_split_cte(
        "[-1, 0, 1, 2, 3, 4]",
        is_test=f"trial = if({held_out()}, -1, {draw('fold')} % 5)",
        is_training=f"NOT {held_out()} AND {draw('fold')} % 5 != trial",
    ),
    *_SWEEP_CTES,
    _accuracies_cte("[-1, 0, 1, 2, 3, 4]", "range(1, 11)"),
    f"""pooled AS (
        SELECT k, {safe_divide_sql("sum(n_correct)", "sum(n_tested)")} AS cv_accuracy
        FROM accuracies WHERE trial >= 0 GROUP BY k)""",
    """SELECT k AS neighbors, cv_accuracy, row_number() OVER (ORDER BY cv_accuracy DESC, k) = 1 AS is_best,
        if(is_best, accuracy, NULL) AS test_accuracy
    FROM pooled JOIN accuracies USING (k) WHERE trial = -1""",
)

LEAVE_ONE_OUT_SWEEP = build_query(
    LABELLED_COMPANIES_CTE,
    TRAIN_ON_ALL_CTE,
    "queries AS (FROM training)",
    scaled(),
    neighbors(10, allowed="q.id != t.id"),
    votes(1, 10),
    SCORES_CTE,
    "SELECT k AS neighbors, label AS status, support, predicted, tp, f1 FROM scores",
)

REPEATED_HOLDOUT = build_query(
    LABELLED_COMPANIES_CTE,
    build_split_cte("[1, 2, 3, 4, 5]", held_out(seed="trial")),
    *_CLASSIFY_CTES,
    SCORES_CTE,
    """SELECT label AS status, count(*)::INT AS n_repeats, avg(f1) AS mean_f1, min(f1) AS min_f1, max(f1) AS max_f1
    FROM scores GROUP BY ALL""",
)

LEARNING_CURVE = build_query(
    LABELLED_COMPANIES_CTE,
    build_split_cte(
        "[1, 10, 50, 100]",
        held_out(),
        f"NOT {held_out()} AND {draw('sample')} < trial / 100 * 4294967296",
    ),
    *_CLASSIFY_CTES,
    _accuracies_cte("[1, 10, 50, 100]"),
    "SELECT trial AS percent, n_train, n_tested, n_correct, accuracy FROM accuracies",
)

_ABS_DIFFERENCES = [f"abs(q.{name} - t.{name})" for name in FUNDING_FEATURES]

SCALING_DISTANCE_GRID = build_query(
    LABELLED_COMPANIES_CTE,
    build_split_cte("range(6)", held_out()),
    scaled(when="trial >= 3"),
    neighbors(
        10,
        f"[{euclidean()}, {' + '.join(_ABS_DIFFERENCES)}, greatest({', '.join(_ABS_DIFFERENCES)})][q.trial % 3 + 1]",
    ),
    votes(1, 10),
    _accuracies_cte("range(6)", "range(1, 11)"),
    """SELECT if(trial >= 3, 'minmax', 'none') AS scaling,
        ['euclidean', 'manhattan', 'chebyshev'][trial % 3 + 1] AS distance_name,
        k AS neighbors, n_tested, n_correct, accuracy
    FROM accuracies""",
)

_DROPPED_FEATURES = str(["none", *FUNDING_FEATURES])
_ABLATED_SQUARED_DISTANCE = " + ".join(
    f"if(q.trial = '{n}', 0, (q.{n} - t.{n}) * (q.{n} - t.{n}))"
    for n in FUNDING_FEATURES
)

FEATURE_ABLATION = build_query(
    LABELLED_COMPANIES_CTE,
    build_split_cte(_DROPPED_FEATURES, held_out()),
    scaled(),
    neighbors(distance=f"sqrt({_ABLATED_SQUARED_DISTANCE})"),
    votes(),
    _accuracies_cte(_DROPPED_FEATURES),
    """SELECT trial AS dropped, n_tested, n_correct, accuracy,
        (SELECT n_correct FROM accuracies WHERE trial = 'none') - n_correct AS lost
    FROM accuracies""",
)

_YEARS_SUBQUERY = "(SELECT list(DISTINCT year(first_funded)) FROM examples)"

YEARLY_BACKTEST = build_query(
    build_labelled_companies_cte(also="first_funded IS NOT NULL"),
    build_split_cte(
        _YEARS_SUBQUERY, "year(first_funded) = trial", "year(first_funded) < trial"
    ),
    *_CLASSIFY_CTES,
    _accuracies_cte(_YEARS_SUBQUERY),
    "SELECT trial::INT AS year, n_train, n_tested, n_correct, accuracy FROM accuracies WHERE n_train > 0",
)

HOLDOUT_ROC_AUC = build_query(
    LABELLED_COMPANIES_CTE,
    HOLDOUT_SPLIT_CTE,
    scaled(),
    neighbors(),
    """scored AS (
        SELECT status, id, label = status AS is_positive, count(*) FILTER (neighbor_label = status) AS score
        FROM near, (SELECT DISTINCT status FROM queries) GROUP BY ALL)""",
    """areas AS (
        SELECT status, avg((sign(p.score - n.score) + 1) / 2) AS auc
        FROM (FROM scored WHERE is_positive) p JOIN (FROM scored WHERE NOT is_positive) n USING (status)
        GROUP BY ALL)""",
    """SELECT status, count(*) FILTER (is_positive) AS n_positive, count(*) FILTER (NOT is_positive) AS n_negative, auc
    FROM scored LEFT JOIN areas USING (status) GROUP BY ALL""",
)

TRAINING_ROW_INFLUENCE = build_query(
    LABELLED_COMPANIES_CTE,
    HOLDOUT_SPLIT_CTE,
    scaled(),
    neighbors(6),
    votes(),
    """revotes AS (
        SELECT gone.id, gone.neighbor_id AS company_id, rest.neighbor_label AS guess,
            count(*) AS n, min(rest.rank) AS best
        FROM near gone LEFT JOIN near rest ON rest.id = gone.id AND rest.rank != gone.rank
        WHERE gone.rank <= 5 GROUP BY ALL)""",
    """outcomes AS (
        SELECT company_id, prediction = label AS with_it, guess IS NOT DISTINCT FROM label AS without_it
        FROM revotes JOIN voted USING (id)
        QUALIFY row_number() OVER (PARTITION BY id, company_id ORDER BY n DESC, best) = 1)""",
    """SELECT company_id, status, count(with_it) AS n_votes, count(*) FILTER (with_it > without_it) AS n_helped,
        count(*) FILTER (with_it < without_it) AS n_harmed
    FROM training LEFT JOIN outcomes USING (company_id) GROUP BY ALL""",
)
