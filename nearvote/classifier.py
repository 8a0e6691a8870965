"""The k-nearest-neighbour classifier: fit it once and predict many times, or classify in one call."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nearvote.operators.scaling import MinMaxScaler
from nearvote.operators.search import (
    EUCLIDEAN,
    Distance,
    NeighborIndex,
    WithCategory,
    answered,
    nearest,
)
from nearvote.operators.search.index import validate_neighbor_count
from nearvote.operators.voting import majority_vote
from nearvote.roles import Roles
from nearvote.sources.indexes import StoredIndex

DEFAULT_NEIGHBORS = 5


def classify(
    training: DataFrame,
    queries: DataFrame,
    roles: Roles,
    k: int = DEFAULT_NEIGHBORS,
    distance: Distance | WithCategory = EUCLIDEAN,
    query_id: str | None = None,
) -> DataFrame:
    """Return the queries with added `nearest`, `prediction` and `votes` columns.

    Features are not scaled and must be finite. An empty training set produces an empty result.
    """
    return majority_vote(
        answered(nearest(training, queries, roles, k, distance, query_id=query_id))
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted k-NN model, consisting of a scaler and an index of the scaled training rows."""

    scaler: MinMaxScaler
    index: NeighborIndex

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        roles: Roles,
        k: int = DEFAULT_NEIGHBORS,
        distance: Distance = EUCLIDEAN,
        scale: bool = True,
    ) -> Classifier:
        """Fit on the valid rows of `training`. Features stored in a single array column are never scaled."""
        validate_neighbor_count(k)
        examples = roles.examples(training)
        scale = scale and not roles.is_vector
        scaler = (
            MinMaxScaler.fit(examples, roles.features, allow_empty=True)
            if scale
            else MinMaxScaler({})
        )
        return cls(
            scaler, NeighborIndex.build(scaler.transform(examples), roles, k, distance)
        )

    def neighbors(self, queries: DataFrame, query_id: str | None = None) -> DataFrame:
        """Return the queries with their features replaced by the `nearest` training rows. Features must be finite."""
        passthrough_columns = [
            name
            for name in queries.columns
            if name not in self.index.roles.feature_columns
        ]
        return self.index.search(
            self.scaler.transform(queries), query_id, passthrough_columns
        )

    def predict(self, queries: DataFrame, query_id: str | None = None) -> DataFrame:
        """Add `prediction` and `votes` to the output of `neighbors`. Both are null if the training set was empty."""
        return majority_vote(self.neighbors(queries, query_id))

    def save(self, path: str) -> None:
        """Save the scaler bounds, the training rows and the neighbour count."""
        StoredIndex.save(self.index, path, bounds=self.scaler.bounds)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, distance: Distance | None = None
    ) -> Classifier:
        """Load a saved classifier. If it was fitted with a custom distance, that distance must be passed again."""
        stored_index = StoredIndex.open(spark, path, distance)
        return cls(MinMaxScaler(stored_index.notes["bounds"]), stored_index.index)
