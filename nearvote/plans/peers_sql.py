"""DuckDB reference queries for the jobs in `peers`."""

from nearvote.plans.inputs_sql import all_finite_sql, neighbors, scaled, build_query

_SEARCH_CTES = (
    f"training AS (SELECT *, 0 AS trial, company_id AS id, NULL AS label FROM companies WHERE {all_finite_sql()})",
    "queries AS (FROM training)",
    scaled(),
    neighbors(allowed="q.id != t.id"),
)

NEIGHBOR_GRAPH = build_query(
    *_SEARCH_CTES,
    """SELECT id AS company_id, rank, neighbor_id, distance,
        EXISTS (FROM near back WHERE back.id = near.neighbor_id AND back.neighbor_id = near.id) AS is_mutual
    FROM near""",
)

DISTANCE_OUTLIERS = build_query(
    *_SEARCH_CTES,
    """SELECT company_id, row_number() OVER (ORDER BY distance DESC, company_id)::INT AS rank, name, distance AS score
    FROM near JOIN companies ON id = company_id WHERE near.rank = 5 ORDER BY score DESC, company_id LIMIT 100""",
)
