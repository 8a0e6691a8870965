"""DuckDB reference queries for the jobs in `vectors` that produce exact results."""

from nearvote.plans.inputs_sql import (
    TRAIN_ON_ALL_CTE,
    HOLDOUT_SPLIT_CTE,
    UNSCALED_CTE,
    neighbors,
    build_query,
    votes,
)


def _is_complete_vector_sql(column: str, dim: int) -> str:
    return f"len({column}) = {dim} AND len(list_filter({column}, lambda v: isfinite(v))) = {dim}"


def _sum_terms_sql(term_template: str, dim: int) -> str:
    return f"({' + '.join(term_template.format(i=i) for i in range(1, dim + 1))})"


_SEARCH_CTES = (
    f"""used AS (
        SELECT vector_id AS id, label, features::DOUBLE[] AS x
        FROM feature_vectors WHERE {_is_complete_vector_sql("features", 32)})""",
    "examples AS (FROM used WHERE label IS NOT NULL)",
    TRAIN_ON_ALL_CTE,
    "queries AS (SELECT *, 0 AS trial FROM used WHERE label IS NULL)",
    UNSCALED_CTE,
    neighbors(
        distance="sqrt"
        + _sum_terms_sql("(q.x[{i}] - t.x[{i}]) * (q.x[{i}] - t.x[{i}])", 32)
    ),
)

VECTOR_CLASSIFICATION = build_query(
    *_SEARCH_CTES,
    votes(),
    """SELECT id AS vector_id, prediction, list(neighbor_id ORDER BY rank) AS neighbor_ids,
        max(distance) AS farthest_distance
    FROM voted JOIN near USING (id) GROUP BY ALL""",
)

NEIGHBOR_INDEX_BUILD = build_query(
    *_SEARCH_CTES,
    "SELECT id AS vector_id, rank, neighbor_id, neighbor_label AS label, distance FROM near",
)

EMBEDDING_COSINE_CLASSIFICATION = build_query(
    f"""examples AS (
        SELECT vec_id AS id, label, embedding::DOUBLE[] AS x, sqrt{_sum_terms_sql("x[{i}] * x[{i}]", 64)} AS length
        FROM embeddings WHERE label IS NOT NULL AND {_is_complete_vector_sql("embedding", 64)} AND length > 0)""",
    HOLDOUT_SPLIT_CTE,
    UNSCALED_CTE,
    neighbors(
        distance=f"1 - {_sum_terms_sql('q.x[{i}] * t.x[{i}]', 64)} / (q.length * t.length)"
    ),
    votes(),
    "SELECT id AS vec_id, label, prediction, votes FROM voted",
)
