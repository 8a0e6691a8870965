"""DuckDB SQL equivalents of the jobs in `specimens`."""

from nearvote.plans.inputs_sql import (
    TRAIN_ON_ALL_CTE,
    FOLD_MEANS_CTE,
    FOLD_SPLIT_CTE,
    UNPIVOT_METRICS_SQL,
    SCORES_CTE,
    UNSCALED_CTE,
    euclidean,
    all_finite_sql,
    build_full_run_parts,
    neighbors,
    number,
    safe_divide_sql,
    scaled,
    build_query,
    strip_whitespace_sql,
    votes,
)
from nearvote.sources.catalog import SPECIMEN_FEATURES

_LABELLED_CTE = f"""examples AS (
    SELECT *, specimen_id AS id, species AS label FROM specimens WHERE species IS NOT NULL AND {all_finite_sql(SPECIMEN_FEATURES)})"""
_UNLABELLED_CTE = f"""queries AS (
    SELECT *, 0 AS trial, specimen_id AS id, NULL AS label
    FROM specimens WHERE species IS NULL AND {all_finite_sql(SPECIMEN_FEATURES)})"""


def _build_classification_query(distance: str) -> str:
    return build_query(
        _LABELLED_CTE,
        TRAIN_ON_ALL_CTE,
        _UNLABELLED_CTE,
        UNSCALED_CTE,
        neighbors(distance=distance),
        votes(),
        """SELECT id AS specimen_id, prediction, votes, distance AS nearest_distance
        FROM voted JOIN near USING (id) WHERE rank = 1""",
    )


CLASSIFY_SPECIMENS = _build_classification_query(euclidean(SPECIMEN_FEATURES))

CUSTOM_DISTANCE = _build_classification_query(
    f"{euclidean(SPECIMEN_FEATURES[:2])} + {euclidean(SPECIMEN_FEATURES[2:])}"
)

_CANBERRA_DISTANCE = " + ".join(
    safe_divide_sql(f"abs(q.{name} - t.{name})", f"abs(q.{name}) + abs(t.{name})")
    for name in SPECIMEN_FEATURES
)

CUSTOM_DISTANCE_FULL_RUN = build_query(
    _LABELLED_CTE,
    *build_full_run_parts("species", SPECIMEN_FEATURES, _CANBERRA_DISTANCE),
)

RADIUS_VOTE = build_query(
    _LABELLED_CTE,
    _UNLABELLED_CTE,
    f"""tallies AS (
        SELECT q.id, t.species, count(*) AS n FROM queries q, examples t WHERE {euclidean(SPECIMEN_FEATURES)} <= 0.55::DOUBLE
        GROUP BY ALL)""",
    """SELECT specimen_id, coalesce(sum(n), 0)::BIGINT AS n_neighbors,
        first(tallies.species ORDER BY n DESC, tallies.species) AS prediction, coalesce(max(n), 0) AS votes
    FROM queries LEFT JOIN tallies USING (id) GROUP BY ALL""",
)

_SWEEP_CTES = (
    _LABELLED_CTE,
    FOLD_SPLIT_CTE,
    scaled(SPECIMEN_FEATURES),
    neighbors(10, euclidean(SPECIMEN_FEATURES)),
    votes(1, 10),
    SCORES_CTE,
    FOLD_MEANS_CTE,
)

_SPECIES_PIVOT_COLUMNS = ", ".join(
    f"max(value) FILTER (label = '{name}') AS {name}"
    for name in ("velmora", "tarnissa", "quillosa", "ombrelia")
)

SPECIMEN_METRIC_CURVES = build_query(
    *_SWEEP_CTES,
    "grid AS (SELECT k::INT AS k, unnest(['precision', 'recall', 'f1']) AS metric FROM range(1, 11) counts(k))",
    f"""SELECT metric, k AS neighbors, {_SPECIES_PIVOT_COLUMNS}
    FROM grid LEFT JOIN (SELECT *, {UNPIVOT_METRICS_SQL} FROM means) USING (k, metric) GROUP BY ALL""",
)

CURVE_SCAN = build_query(
    *_SWEEP_CTES,
    """SELECT unnest(['precision.txt', 'recall.txt', 'f1.txt']) AS file_name, k AS neighbors, label AS class_name,
        unnest([precision, recall, f1]) AS value
    FROM means""",
)

CURVE_FILES_LOAD = build_query(
    f"""lines AS (
        SELECT *, list_transform(string_split(line, ','), lambda cell: {strip_whitespace_sql("cell")}) AS cells
        FROM (
            SELECT experiment_id, file_name, unnest(string_split(content, chr(10))) AS line,
                generate_subscripts(string_split(content, chr(10)), 1) AS place
            FROM curve_files)
        WHERE {strip_whitespace_sql("line")} != '')""",
    """body AS (
        SELECT *, first(cells) OVER file AS header, cells[list_position(header, 'neighbors')] AS k FROM lines
        WINDOW file AS (PARTITION BY experiment_id, file_name ORDER BY place) QUALIFY row_number() OVER file > 1)""",
    """kept AS (
        SELECT *, try_cast(k AS INT) AS neighbors
        FROM body WHERE len(cells) = len(header) AND regexp_full_match(k, '[0-9]{1,9}')
        QUALIFY place = max(place) OVER (PARTITION BY experiment_id, file_name, neighbors))""",
    f"""SELECT experiment_id, file_name, neighbors, class_name,
        {number("cells[list_position(header, class_name)]")} AS value
    FROM (SELECT *, unnest(list_distinct(header)) AS class_name FROM kept) WHERE class_name != 'neighbors'""",
)
