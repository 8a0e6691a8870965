"""Incrementally updated tables of companies and of the predictions derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearvote.operators.joins import LookupTable
from nearvote.operators.search import NEAREST, answered, nearest
from nearvote.operators.voting import PREDICTION, majority_vote
from nearvote.roles import Roles
from nearvote.sources.catalog import FUNDING_FEATURES, UPDATE_ORDER_COLUMNS
from nearvote.sources.tables import KeyedTable, Table
from nearvote.workspace import materialize, materialize_with_metrics

RECORD_COLUMNS = ["company_id", "name", *FUNDING_FEATURES, "status"]
# Companies are hash-bucketed by ID so that a subset can be read without a full scan.
BUCKET, BUCKETS = "bucket", 4096


def company_bucket() -> Column:
    return F.pmod(F.hash("company_id"), F.lit(BUCKETS)).alias(BUCKET)


def is_in_buckets(buckets: list[int]) -> Column:
    return F.expr(f"{BUCKET} IN ({', '.join(map(str, [-1, *buckets]))})")


class CompanyStore:
    """Stores each company's latest record. Deletes are kept as tombstones, so a late, older update cannot undo them."""

    def __init__(self, table: Table):
        self._records = KeyedTable(table, [BUCKET, "company_id"], UPDATE_ORDER_COLUMNS)

    def start_from(self, companies_df: DataFrame) -> None:
        """Initialize the store with companies and their status, unless it already exists."""
        default_exprs = [
            "bigint(NULL) AS update_id",
            "timestamp(NULL) AS updated_at",
            "false AS is_delete",
        ]
        self._records.start_from(
            lambda: companies_df.select(
                *RECORD_COLUMNS, *map(F.expr, default_exprs), company_bucket()
            )
        )

    def merge(self, updates_df: DataFrame, tag: str) -> None:
        changes_df = updates_df.select(
            *RECORD_COLUMNS, "update_id", "updated_at", "is_delete", company_bucket()
        )
        self._records.merge(changes_df, tag)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Return the current company records, optionally filtered to the given `buckets`."""
        bucket_filter = F.lit(True) if buckets is None else is_in_buckets(buckets)
        return (
            self._records.read()
            .filter(bucket_filter & ~F.col("is_delete"))
            .select(*RECORD_COLUMNS, "update_id")
        )


class PredictionStore:
    """Stores each query's features, `prediction` and ranked `neighbor_ids`, computed from unscaled features.

    A snapshot of the training examples is stored with the predictions so that a refresh can detect changes.
    """

    def __init__(self, table: Table, roles: Roles, query_id: str, k: int):
        self._table = table
        self._roles = roles
        self._query_id = query_id
        self._k = k
        self._answers = KeyedTable(table, [query_id], ["revision"])
        self._examples = Table(table.spark, f"{table.path}/examples")

    def write(self, records_df: DataFrame, queries_df: DataFrame) -> DataFrame:
        """Overwrite the table with predictions based on the valid training examples in `records_df`."""
        examples_df = self._remember(records_df)
        return self._table.replace(self._answer(examples_df, queries_df), self._tag())

    def refresh(self, records_df: DataFrame) -> int:
        """Rescore the queries that `records_df` may affect, upsert the changed results and return their count."""
        previous_examples_df = self._answered_from()
        examples_df = self._remember(records_df)
        stored_df = self.read()
        result_struct = F.struct(PREDICTION, "neighbor_ids", "radius")
        affected_df = materialize(
            self._affected(stored_df, previous_examples_df, examples_df)
        )
        queries_df = affected_df.select(
            self._query_id, *self._roles.feature_columns, result_struct.alias("_stored")
        )
        changed_df = self._answer(examples_df, queries_df).filter(
            result_struct != F.col("_stored")
        )
        updates_df, metrics = materialize_with_metrics(
            changed_df.select(*stored_df.columns), rows=F.count("*")
        )
        if metrics["rows"]:
            self._answers.merge(updates_df, self._tag())
        return metrics["rows"]

    def read(self) -> DataFrame:
        return self._answers.read()

    def _tag(self) -> str:
        return f"revision{len(self._table.commits())}"

    def _remember(self, records_df: DataFrame) -> DataFrame:
        """Snapshot the training examples before their predictions are committed under the same tag."""
        return self._examples.replace(self._roles.examples(records_df), self._tag())

    def _answered_from(self) -> DataFrame:
        """Return the examples used for the last stored predictions, even after an interrupted or no-op refresh."""
        tags = {commit.tag for commit in self._table.commits()}
        return self._examples.read(
            [commit for commit in self._examples.commits() if commit.tag in tags][-1:]
        )

    def _affected(
        self,
        stored_df: DataFrame,
        previous_examples_df: DataFrame,
        examples_df: DataFrame,
    ) -> DataFrame:
        """Return the stored queries that lost a neighbor, or whose k-th neighbor is outranked by a new example."""
        roles, query_id = self._roles, self._query_id
        removed_lookup = LookupTable.of(
            previous_examples_df.join(examples_df, roles.columns, "left_anti").select(
                F.col(roles.id).alias("_neighbor")
            )
        )
        lost_neighbor_df = removed_lookup.join(
            stored_df.select(query_id, F.explode("neighbor_ids").alias("_neighbor")),
            ["_neighbor"],
        )
        added_df = examples_df.join(previous_examples_df, roles.columns, "left_anti")
        nearest_added_df = answered(
            nearest(added_df, stored_df, roles, 1, query_id=query_id)
        )
        candidate_sort_key = F.struct(
            F.get(f"{NEAREST}.distance", 0), F.get(f"{NEAREST}.id", 0)
        )
        gained_neighbor_df = nearest_added_df.filter(
            candidate_sort_key <= F.struct("radius", F.get("neighbor_ids", self._k - 1))
        )
        return stored_df.join(
            lost_neighbor_df.select(query_id).union(
                gained_neighbor_df.select(query_id)
            ),
            query_id,
            "left_semi",
        )

    def _answer(self, examples_df: DataFrame, queries_df: DataFrame) -> DataFrame:
        neighbors_df = nearest(
            examples_df, queries_df, self._roles, self._k, query_id=self._query_id
        )
        return majority_vote(neighbors_df).select(
            *queries_df.columns,
            PREDICTION,
            F.col(f"{NEAREST}.id").alias("neighbor_ids"),
            F.coalesce(
                F.get(f"{NEAREST}.distance", self._k - 1), F.lit(float("inf"))
            ).alias("radius"),
            F.lit(len(self._table.commits())).alias("revision"),
        )
