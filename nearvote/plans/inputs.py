"""Shared loaders that read and clean the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.functions.numbers import all_finite
from nearvote.functions.vectors import is_valid_vector
from nearvote.operators.sampling import attach_labels
from nearvote.roles import Roles
from nearvote.sources.catalog import (
    COMPANY_ROLES,
    FUNDING_FEATURES,
    VECTOR_ROLES,
    VECTOR_DIM,
    load,
    table_path,
)
from nearvote.sources.export import Export
from nearvote.workspace import materialize, ensure_parallelism


def export_path(data_dir: str) -> str:
    return table_path(data_dir, "investment_lines")


def read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Export.read(spark, export_path(data_dir)).records()


def load_companies_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all companies with their `status`, which is null for unlabelled companies."""
    return load(spark, data_dir, "companies").join(
        load(spark, data_dir, "company_labels"), "company_id", "left"
    )


def load_training_companies(
    spark: SparkSession, data_dir: str, *extra_cols: str, roles: Roles = COMPANY_ROLES
) -> DataFrame:
    """Load labelled companies with finite features, materialized so that repeated reads do not rerun the join."""
    # Use a sort-merge join: there are as many labels as companies, so neither side is suitable for broadcast.
    labels = load(spark, data_dir, "company_labels").hint("merge")
    return materialize(
        roles.examples(
            attach_labels(load(spark, data_dir, "companies"), labels, roles.id),
            *extra_cols,
        )
    )


def load_distinct_requests(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Load deduplicated scoring requests with their id, `extra_cols` and features."""
    return (
        load(spark, data_dir, "scoring_requests")
        .select("request_id", *extra_cols, *FUNDING_FEATURES)
        .distinct()
    )


def load_scorable_requests(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Load deduplicated scoring requests whose features are all finite."""
    return materialize(
        load_distinct_requests(spark, data_dir, *extra_cols).filter(
            all_finite(FUNDING_FEATURES)
        )
    )


def load_complete_vectors(
    spark: SparkSession,
    data_dir: str,
    table: str = "feature_vectors",
    roles: Roles = VECTOR_ROLES,
    dim: int = VECTOR_DIM,
) -> DataFrame:
    """Load the vectors that have `dim` valid elements, including unlabelled ones."""
    vectors = ensure_parallelism(load(spark, data_dir, table)).filter(
        is_valid_vector(F.col(roles.features), dim)
    )
    return materialize(vectors.withColumn(roles.features, roles.point()))
