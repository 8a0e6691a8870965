"""DuckDB SQL equivalents of the jobs in `scoring`."""

from nearvote.plans.inputs_sql import (
    TRAIN_ON_ALL_CTE,
    LABELLED_COMPANIES_CTE,
    REQUESTS_CTE,
    FEATURE_COLUMNS_SQL,
    UNSCALED_CTE,
    euclidean,
    all_finite_sql,
    held_out,
    build_labelled_companies_cte,
    neighbors,
    scaled,
    build_query,
    votes,
)
from nearvote.plans.preparation_sql import PARTIAL_REQUESTS_CTE
from nearvote.sources.catalog import ALL_FUNDING_FEATURES, FUNDING_FEATURES

_SEARCH_CTES = (
    LABELLED_COMPANIES_CTE,
    TRAIN_ON_ALL_CTE,
    REQUESTS_CTE,
    scaled(),
    neighbors(),
)

REQUEST_BATCH_SCORING = build_query(
    *_SEARCH_CTES,
    votes(),
    "SELECT DISTINCT request_id, name, prediction, votes FROM scoring_requests LEFT JOIN voted ON id = request_id",
)

NEAREST_NEIGHBORS = build_query(
    *_SEARCH_CTES,
    "SELECT id AS request_id, rank, neighbor_id AS company_id, neighbor_label AS status, distance FROM near",
)

VOTE_SHARES = build_query(
    *_SEARCH_CTES,
    votes(),
    """SELECT id AS request_id, a.prediction AS status, a.votes, a.votes / sum(a.votes) OVER (PARTITION BY id) AS share,
        a.best_rank, a.prediction = voted.prediction AS is_winner
    FROM tallies a JOIN voted USING (id)""",
)

DISTANCE_WEIGHTED_VOTE = build_query(
    *_SEARCH_CTES,
    """weighted AS (
        SELECT *, if(min(distance) OVER (PARTITION BY id) = 0, (distance = 0)::DOUBLE, 1 / distance) AS weight
        FROM near)""",
    """sums AS (
        SELECT id, neighbor_label, list_reduce(list(weight ORDER BY rank), lambda a, b: a + b) AS score,
            min(rank) AS best_rank
        FROM weighted GROUP BY id, neighbor_label)""",
    """SELECT id AS request_id, first(neighbor_label ORDER BY score DESC, best_rank) AS prediction,
        max(score) / sum(score) AS share
    FROM sums GROUP BY id""",
)

CLASS_BALANCED_VOTE = build_query(
    *_SEARCH_CTES,
    votes(),
    """SELECT id AS request_id, prediction, votes
    FROM tallies JOIN (SELECT label AS prediction, count(*) AS size FROM examples GROUP BY ALL) USING (prediction)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY votes / size DESC, best_rank) = 1""",
)


def _build_unlabelled_cte(features):
    return f"""queries AS (
        SELECT *, 0 AS trial, company_id AS id, NULL AS label FROM companies LEFT JOIN company_labels USING (company_id)
        WHERE status IS NULL AND {all_finite_sql(features)})"""


CLASSIFY_UNLABELLED_COMPANIES = build_query(
    LABELLED_COMPANIES_CTE,
    TRAIN_ON_ALL_CTE,
    _build_unlabelled_cte(FUNDING_FEATURES),
    UNSCALED_CTE,
    neighbors(),
    votes(),
    f"SELECT company_id, name, {FEATURE_COLUMNS_SQL}, prediction FROM q JOIN voted USING (id)",
)

_MANHATTAN_DISTANCE = " + ".join(
    f"abs(q.{name} - t.{name})" for name in ALL_FUNDING_FEATURES
)

MIXED_DISTANCE_CLASSIFICATION = build_query(
    build_labelled_companies_cte(ALL_FUNDING_FEATURES),
    TRAIN_ON_ALL_CTE,
    _build_unlabelled_cte(ALL_FUNDING_FEATURES),
    scaled(ALL_FUNDING_FEATURES),
    neighbors(
        distance=f"{_MANHATTAN_DISTANCE} + if(q.market = t.market, 0, 0.01::DOUBLE)"
    ),
    votes(),
    """SELECT id AS company_id, prediction, neighbor_id AS nearest_id, distance AS nearest_distance
    FROM voted JOIN near USING (id) WHERE rank = 1""",
)

PER_MARKET_CLASSIFICATION = build_query(
    LABELLED_COMPANIES_CTE,
    "training AS (SELECT *, market AS trial FROM examples)",
    f"""queries AS (
        SELECT DISTINCT *, market AS trial, request_id AS id, NULL AS label FROM scoring_requests WHERE {all_finite_sql()})""",
    scaled(),
    neighbors(),
    votes(),
    """SELECT request_id, market,
        (SELECT count(*) FROM examples e WHERE e.market = queries.market) AS n_train, prediction
    FROM queries LEFT JOIN voted USING (id)""",
)

NEAREST_PER_CLASS = build_query(
    LABELLED_COMPANIES_CTE,
    TRAIN_ON_ALL_CTE,
    REQUESTS_CTE,
    scaled(),
    f"""SELECT request_id, status, company_id, {euclidean()} AS distance FROM q, t
    QUALIFY row_number() OVER (PARTITION BY request_id, status ORDER BY distance, company_id) = 1""",
)

_PARTIAL_SQUARED_DISTANCE = " + ".join(
    f"coalesce((q.{name} - t.{name}) * (q.{name} - t.{name}), 0)"
    for name in FUNDING_FEATURES
)

INCOMPLETE_REQUEST_CLASSIFICATION = build_query(
    LABELLED_COMPANIES_CTE,
    TRAIN_ON_ALL_CTE,
    PARTIAL_REQUESTS_CTE,
    scaled(),
    neighbors(distance=f"sqrt({_PARTIAL_SQUARED_DISTANCE})"),
    votes(),
    f"""SELECT request_id, list_count([{FEATURE_COLUMNS_SQL}])::INT AS n_features, prediction FROM q JOIN voted USING (id)
    WHERE n_features BETWEEN 1 AND 5""",
)

_REGRESSION_FEATURES = FUNDING_FEATURES[1:]

FUNDING_REGRESSION = build_query(
    f"training AS (SELECT *, 0 AS trial, company_id AS id, total_funding AS label FROM companies WHERE {all_finite_sql()})",
    f"""queries AS (
        SELECT DISTINCT *, 0 AS trial, request_id AS id, if(isfinite(total_funding), total_funding, NULL) AS label
        FROM scoring_requests WHERE {all_finite_sql(_REGRESSION_FEATURES)})""",
    scaled(_REGRESSION_FEATURES),
    neighbors(distance=euclidean(_REGRESSION_FEATURES)),
    "SELECT id AS request_id, label AS reported, avg(neighbor_label) AS estimate FROM near GROUP BY ALL",
)

_WATCHLIST_CTES = (
    LABELLED_COMPANIES_CTE,
    TRAIN_ON_ALL_CTE,
    f"queries AS (SELECT *, 0 AS trial FROM watchlist WHERE {all_finite_sql()})",
    scaled(),
    f"pairs AS (SELECT watch_id, company_id, status, {euclidean()} AS distance FROM q, t)",
)

CANDIDATE_PAIRS = build_query(*_WATCHLIST_CTES, "SELECT * FROM pairs")

PAIRS_BY_DISTANCE = build_query(
    *_WATCHLIST_CTES, "SELECT * FROM pairs ORDER BY distance, watch_id, company_id"
)

WATCHLIST_PAIR_RANKING = build_query(
    *_WATCHLIST_CTES,
    "SELECT *, row_number() OVER (ORDER BY distance, watch_id, company_id) AS position FROM pairs",
)

REQUEST_PREDICTION_SETS = build_query(
    LABELLED_COMPANIES_CTE,
    f"training AS (SELECT *, 0 AS trial FROM examples WHERE NOT {held_out()})",
    f"""queries AS (
        SELECT 0 AS trial, id, label, {FEATURE_COLUMNS_SQL} FROM examples WHERE {held_out()}
        UNION SELECT 0, request_id, NULL, {FEATURE_COLUMNS_SQL} FROM scoring_requests WHERE {all_finite_sql()})""",
    scaled(),
    f"closest AS (SELECT q.id, q.label, t.status, min({euclidean()}) AS distance FROM q, t GROUP BY ALL)",
    """scores AS (
        SELECT a.id, a.label, a.status, coalesce(a.distance / nullif(a.distance + min(b.distance), 0), 0.5) AS score
        FROM closest a JOIN closest b ON a.id = b.id AND a.label IS NOT DISTINCT FROM b.label AND a.status != b.status
        GROUP BY a.id, a.label, a.status, a.distance)""",
    """calibration AS (
        SELECT coalesce(score, 1) AS score FROM q LEFT JOIN (FROM scores WHERE label = status) USING (id)
        WHERE q.label IS NOT NULL)""",
    """judged AS (
        SELECT id AS request_id, status,
            (SELECT 1 + count(*) FROM calibration WHERE score >= s.score) / (SELECT 1 + count(*) FROM calibration)
            AS p_value
        FROM scores s WHERE label IS NULL)""",
    "SELECT *, p_value > 0.1 AS in_set FROM judged",
)
