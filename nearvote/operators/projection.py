"""Principal component analysis (PCA) of high-dimensional vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearvote.functions.vectors import to_matrix
from nearvote.operators.matrices import sum_over_batches
from nearvote.operators.search import RotatedEuclidean
from nearvote.roles import Roles


@dataclass(frozen=True)
class PrincipalAxes:
    """Orthonormal principal components, one per row of `directions`, in descending order of variance."""

    directions: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, roles: Roles, width: int) -> PrincipalAxes:
        """Compute the principal components of the mean-centered rows in one pass."""
        points = rows.select(roles.point().alias("point"))
        # Shifting the origin to one of the rows keeps the sums small, and gives identical rows exactly zero variance.
        first_row = points.first()
        origin = np.array(first_row.point if first_row else [0.0] * width)[:, None]

        def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
            augmented = np.vstack(
                [np.ones(len(batch)), to_matrix(batch["point"]) - origin]
            )
            return augmented @ augmented.T

        gram_matrix = sum_over_batches(
            points, compute_gram_matrix, (width + 1, width + 1)
        )
        moments = gram_matrix / max(gram_matrix[0, 0], 1)
        variances, directions = np.linalg.eigh(
            moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        )
        return cls(directions.T[::-1], variances[::-1].clip(min=0))

    def kept_variance(self, n_components: int) -> float | None:
        """Return the explained variance ratio of the top `n_components`, or None if the total variance is zero."""
        total = self.variances.sum()
        return float(self.variances[:n_components].sum() / total) if total else None

    def euclidean(
        self, variance_ratio: float = 0.95, n_clipped: int = 8
    ) -> RotatedEuclidean:
        """Return an exact Euclidean metric that searches along the fewest components explaining `variance_ratio`.

        The top `n_clipped` variances are clipped to the same value, so that one outlier's direction cannot dominate.
        """
        variances = self.variances.clip(max=self.variances[:n_clipped][-1] or np.inf)
        n_components = (
            variances.cumsum().searchsorted(variance_ratio * variances.sum()) + 1
        )
        return RotatedEuclidean(
            tuple(map(tuple, self.directions[:n_components].tolist()))
        )
