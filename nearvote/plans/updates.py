"""Jobs that keep the training set and its predictions in sync with the company change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.classifier import DEFAULT_NEIGHBORS
from nearvote.operators.changes import apply_changes
from nearvote.operators.search import NEAREST
from nearvote.operators.search.temporal import nearest_as_of
from nearvote.operators.voting import PREDICTION, majority_vote
from nearvote.plans.inputs import load_companies_with_status, load_scorable_requests
from nearvote.sources import files
from nearvote.sources.catalog import (
    COMPANY_ROLES,
    UPDATE_ORDER_COLUMNS,
    load,
    table_path,
)
from nearvote.sources.stores import CompanyStore, PredictionStore
from nearvote.sources.tables import Output


def training_set_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Store the companies with their labels, merge the full change feed in batches, and return the merged table."""
    store = CompanyStore(Output(spark, output)["companies"])
    store.start_from(load_companies_with_status(spark, data_dir))
    updates_df = load(spark, data_dir, "company_updates")
    feed_fingerprint = files.fingerprint(spark, table_path(data_dir, "company_updates"))
    batch_id_col = F.pmod(F.xxhash64("update_id"), F.lit(batches))
    for batch_id in range(batches):
        store.merge(
            updates_df.filter(batch_id_col == batch_id),
            f"feed{feed_fingerprint}-{batch_id + 1}of{batches}",
        )
    return store.read()


def prediction_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = DEFAULT_NEIGHBORS,
) -> DataFrame:
    """Store predictions, refresh them after applying the change feed, and report which requests were affected."""
    initial_df = load_companies_with_status(spark, data_dir).select(
        *COMPANY_ROLES.columns
    )
    updated_df = apply_changes(
        initial_df,
        load(spark, data_dir, "company_updates"),
        "company_id",
        UPDATE_ORDER_COLUMNS,
        "is_delete",
    )
    store = PredictionStore(
        Output(spark, output)["predictions"], COMPANY_ROLES, "request_id", k
    )
    old_predictions_df = store.write(
        initial_df, load_scorable_requests(spark, data_dir)
    )
    store.refresh(updated_df)
    return (
        old_predictions_df.selectExpr(
            "request_id", "prediction AS old_prediction", "neighbor_ids AS old_ids"
        )
        .join(store.read(), "request_id")
        .withColumn("neighbors_changed", F.col("old_ids") != F.col("neighbor_ids"))
        .selectExpr(
            "request_id",
            "old_prediction",
            "prediction AS new_prediction",
            "neighbors_changed",
        )
    )


def point_in_time_scoring(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Classify each request against the training set as of the request's timestamp."""
    # Represent a delete as a null status, since both exclude the company from training.
    updates_df = load(spark, data_dir, "company_updates").withColumn(
        "status", F.when(~F.col("is_delete"), F.col("status"))
    )
    neighbors_df = nearest_as_of(
        load_companies_with_status(spark, data_dir),
        updates_df.select(*COMPANY_ROLES.columns, *UPDATE_ORDER_COLUMNS).distinct(),
        load_scorable_requests(spark, data_dir, "requested_at"),
        COMPANY_ROLES,
        k,
        change_order=UPDATE_ORDER_COLUMNS,
        query_id="request_id",
        query_time="requested_at",
    )
    return majority_vote(neighbors_df).select(
        "request_id", PREDICTION, F.get(f"{NEAREST}.id", 0).alias("nearest_id")
    )
