"""Min-max scaling: (x - min) / (max - min) using training bounds. Values are not clipped; constant features map to 0."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearvote.functions.columns import quoted
from nearvote.operators.joins import LookupTable


def feature_bounds(
    training: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows` and each feature's `min_<name>` and `max_<name>` per group in a single pass."""
    agg_exprs = [
        F.expr(f"{agg}({quoted(name)})").alias(f"{agg}_{name}")
        for name in features
        for agg in ("min", "max")
    ]
    return training.groupBy(*by).agg(F.count("*").alias("n_rows"), *agg_exprs)


def bounds_by_feature(
    training: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `feature_bounds` unpivoted to one row per feature: `feature`, `n_rows`, `min_value`, `max_value`."""
    return _unpivot_bounds(feature_bounds(training, features, by), features, by)


def merge_bounds(bounds: DataFrame, features: Sequence[str]) -> DataFrame:
    """Merge partial `feature_bounds` results into the `bounds_by_feature` of the whole table."""
    agg_specs = [(agg, f"{agg}_{name}") for name in features for agg in ("min", "max")]
    agg_exprs = [
        F.call_function(agg, F.col(column)).alias(column) for agg, column in agg_specs
    ]
    return _unpivot_bounds(
        bounds.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"), *agg_exprs),
        features,
        (),
    )


def _unpivot_bounds(
    bounds: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            "n_rows",
            F.col(f"min_{name}").alias("min_value"),
            F.col(f"max_{name}").alias("max_value"),
        )
        for name in features
    ]
    return bounds.select(*by, F.inline(F.array(*feature_structs)))


def bounds_with_ids(
    training: DataFrame, features: Sequence[str], id_column: str
) -> DataFrame:
    """Return `bounds_by_feature` plus the lowest row id at each bound, as `min_<id>` and `max_<id>`."""

    def min_with_id(value):
        return F.min(F.struct(value.alias("value"), F.col(id_column).alias("id")))

    feature_structs = []
    for name in features:
        low = min_with_id(F.col(name))
        high = min_with_id(-F.col(name))
        feature_structs.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.count("*").alias("n_rows"),
                low["value"].alias("min_value"),
                (-high["value"]).alias("max_value"),
                low["id"].alias(f"min_{id_column}"),
                high["id"].alias(f"max_{id_column}"),
            )
        )
    return training.agg(F.array(*feature_structs).alias("features")).select(
        F.inline("features")
    )


@dataclass(frozen=True)
class MinMaxScaler:
    """Scales each feature using its fitted (min, max) bounds."""

    bounds: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls, training: DataFrame, features: Sequence[str], allow_empty: bool = False
    ) -> MinMaxScaler:
        """Fit bounds on rows with finite features. With `allow_empty`, empty input makes every feature constant."""
        (row,) = feature_bounds(training, features).collect()
        if not row.n_rows and not allow_empty:
            raise ValueError("cannot fit a scaler without training rows")
        return cls(
            {
                name: (float(row[f"min_{name}"] or 0), float(row[f"max_{name}"] or 0))
                for name in features
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: _min_max_scale(name, f"({low!r}D)", f"({high!r}D)")
                for name, (low, high) in self.bounds.items()
            }
        )

    def is_outside(self) -> Column:
        """Return a boolean column that is true if any non-null, unscaled feature is out of bounds."""
        checks = [
            f"{quoted(name)} NOT BETWEEN {low!r}D AND {high!r}D"
            for name, (low, high) in self.bounds.items()
        ]
        return F.expr(f"({' OR '.join(checks)}) IS TRUE")


@dataclass(frozen=True)
class GroupScaler:
    """Scales features per group, such as a fold or a market, using bounds stored in a lookup table."""

    bounds: LookupTable
    features: Sequence[str]
    by: Sequence[str]

    @classmethod
    def fit(
        cls, training: DataFrame, features: Sequence[str], by: Sequence[str]
    ) -> GroupScaler:
        return cls(LookupTable.of(feature_bounds(training, features, by)), features, by)

    def transform(self, df: DataFrame, count_as: str | None = None) -> DataFrame:
        """Rows of a group without training rows stay as they are. `count_as` adds the group's training rows."""
        scaled_cols = {
            name: F.coalesce(
                _min_max_scale(name, quoted(f"min_{name}"), quoted(f"max_{name}")), name
            )
            for name in self.features
        }
        count_cols = (
            [F.coalesce("n_rows", F.lit(0)).alias(count_as)] if count_as else []
        )
        return (
            self.bounds.join(df, self.by, "left")
            .withColumns(scaled_cols)
            .select(*df.columns, *count_cols)
        )


def fit_scaler(
    training: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> MinMaxScaler | GroupScaler:
    """Fit a per-group scaler if `by` is set, otherwise a global one. An empty training set is allowed."""
    return (
        GroupScaler.fit(training, features, by)
        if by
        else MinMaxScaler.fit(training, features, allow_empty=True)
    )


def _min_max_scale(name: str, low: str, high: str) -> Column:
    value = quoted(name)
    return F.expr(
        f"if({high} = {low} AND {value} IS NOT NULL, 0D, try_divide({value} - {low}, {high} - {low}))"
    )
