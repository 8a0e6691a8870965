"""Schemas and column roles of the input tables. Each table is stored at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearvote.roles import Roles

FUNDING_FEATURES = (
    "total_funding",
    "rounds",
    "seed_funding",
    "venture",
    "round_a",
    "round_b",
)
ALL_FUNDING_FEATURES = (*FUNDING_FEATURES, "crowd_funding", "angel", "private_equity")
SPECIMEN_FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
UPDATE_ORDER_COLUMNS = ("updated_at", "update_id")
VECTOR_DIM = 32
EMBEDDING_DIM = 64

COMPANY_ROLES = Roles("company_id", FUNDING_FEATURES, "status")
WIDE_COMPANY_ROLES = Roles("company_id", ALL_FUNDING_FEATURES, "status")
SPECIMEN_ROLES = Roles("specimen_id", SPECIMEN_FEATURES, "species")
VECTOR_ROLES = Roles("vector_id", "features", "label")
EMBEDDING_ROLES = Roles("vec_id", "embedding", "label")


def _double_columns_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in columns)


SCHEMAS = {
    "investment_lines": "file_name string, byte_offset bigint, line string",
    "companies": f"company_id bigint, name string, market string, first_funded date, {_double_columns_ddl(ALL_FUNDING_FEATURES)}",
    "company_labels": "company_id bigint, status string",
    "scoring_requests": (
        f"request_id bigint, requested_at timestamp, name string, market string, {_double_columns_ddl(FUNDING_FEATURES)}"
    ),
    "company_updates": (
        "update_id bigint, company_id bigint, updated_at timestamp, is_delete boolean, name string, "
        f"{_double_columns_ddl(FUNDING_FEATURES)}, status string"
    ),
    "logged_predictions": (
        "run_id bigint, company_id bigint, fold int, guess string, confidence double, logged_at timestamp"
    ),
    "specimens": f"specimen_id bigint, {_double_columns_ddl(SPECIMEN_FEATURES)}, species string",
    "feature_vectors": "vector_id bigint, features array<float>, label int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "curve_files": "experiment_id bigint, file_name string, content string",
    "watchlist": f"watch_id bigint, name string, {_double_columns_ddl(FUNDING_FEATURES)}",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
