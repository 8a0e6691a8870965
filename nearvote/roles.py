"""Column roles: the ID, feature and label columns of a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearvote.functions.numbers import all_finite


@dataclass(frozen=True)
class Roles:
    """Names of a table's ID, feature and label columns.

    `features` is a list of numeric columns, or the name of one array column.
    IDs must be unique; distance ties are broken by the lower ID.
    """

    id: str
    features: Sequence[str] | str
    label: str | None = None

    @property
    def is_vector(self) -> bool:
        return isinstance(self.features, str)

    @property
    def feature_columns(self) -> list[str]:
        return [self.features] if self.is_vector else list(self.features)

    @property
    def columns(self) -> list[str]:
        return [self.id, *self.feature_columns, *([self.label] if self.label else [])]

    def point(self) -> Column:
        """Return the features as a single `array<double>` column."""
        return (
            F.col(self.features) if self.is_vector else F.array(*self.features)
        ).cast("array<double>")

    def usable(self) -> Column:
        """Return a predicate for valid training rows: finite scalar features and, if configured, a non-null label."""
        is_finite = F.lit(True) if self.is_vector else all_finite(self.features)
        return is_finite & F.col(self.label).isNotNull() if self.label else is_finite

    def examples(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Filter `df` to valid training rows and select the ID, feature and label columns plus `extra_columns`."""
        return df.filter(self.usable()).select(*self.columns, *extra_columns)
