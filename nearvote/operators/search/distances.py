"""Distance metrics for nearest-neighbour search.

A metric defines the distance between two records (`between`) and the search radius around a query
that covers all records within a given distance (`reach`). The latter lets the search prune most of
the training set while remaining exact.

Arrays hold one record per column, so `points[i]` is coordinate `i` of every record.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from nearvote.functions import vectors

# Search radii are padded by these tolerances so that rounding or underflow never prunes a true neighbour.
RELATIVE_TOLERANCE = 1e-10
ABSOLUTE_TOLERANCE = 1e-150


def norm(differences, order: float) -> np.ndarray:
    """Compute the L1, L2 or L-infinity norm, accumulating in coordinate order so that ties are reproducible."""
    terms = map(np.square if order == 2 else np.abs, differences)
    total = next(terms)
    for term in terms:
        (np.maximum if order == math.inf else np.add)(total, term, out=total)
    return np.sqrt(total) if order == 2 else total


def add_tolerance(radius):
    return radius * (1 + RELATIVE_TOLERANCE) + ABSOLUTE_TOLERANCE


class Distance:
    """Base class for custom distances.

    Overriding `between` is enough for correct results, but every query then scans every cell.
    Override `reach` as well to enable pruning.
    """

    order: float = 2
    """The norm (1, 2 or infinity) in which `reach` is measured."""

    def encode(self, features: Column) -> Column:
        """Return the coordinates to store for a record. The first `axes` of them are its position in the index."""
        return features

    def axes(self, width: int) -> int:
        """Return how many of the `width` stored coordinates make up the position."""
        return width

    def between(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute distances between paired records. NaN excludes a point as a neighbour of that query."""
        raise NotImplementedError

    def reach(self, radius: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the position-space distance from a query to any point within `radius`."""
        return np.full_like(radius, np.inf)


@dataclass(frozen=True)
class Minkowski(Distance):
    """The norm of the feature differences, plus a constant `offset`."""

    order: float = 2
    offset: float = 0.0

    def __post_init__(self):
        if self.order not in (1, 2, math.inf):
            raise ValueError(f"order must be 1, 2 or infinity, got {self.order}")

    def between(self, queries, points):
        return norm((q - p for q, p in zip(queries, points)), self.order) + self.offset

    def reach(self, radius, queries):
        return add_tolerance(radius) - self.offset


@dataclass(frozen=True)
class OverKnownFeatures(Minkowski):
    """`Minkowski` distance that ignores features that are null in the query. One index supports all null patterns."""


@dataclass(frozen=True)
class Cosine(Distance):
    """One minus the cosine similarity of two vectors. A zero vector has no neighbours.

    Vectors are indexed on the unit sphere, where cosine distance d corresponds to a chord length of sqrt(2d).
    """

    def encode(self, features):
        return F.concat(vectors.unit(features), features)

    def axes(self, width):
        return width // 2

    def between(self, queries, points):
        queries, points = queries[len(queries) // 2 :], points[len(points) // 2 :]
        dot = sum(q * p for q, p in zip(queries, points))
        return 1 - dot / (norm(queries, 2) * norm(points, 2))

    def reach(self, radius, queries):
        return np.sqrt(2 * (radius + RELATIVE_TOLERANCE))


@dataclass(frozen=True)
class RotatedEuclidean(Distance):
    """Euclidean distance, with positions projected onto orthonormal `directions`.

    Projection never increases a distance, so the neighbours match those of `EUCLIDEAN`. For high-dimensional
    vectors, cells are much tighter along the principal components than along the raw coordinates.
    """

    directions: tuple[tuple[float, ...], ...]

    def encode(self, features):
        return F.concat(vectors.project(features, self.directions), features)

    def axes(self, width):
        return len(self.directions)

    def between(self, queries, points):
        start = len(self.directions)
        return EUCLIDEAN.between(queries[start:], points[start:])

    def reach(self, radius, queries):
        # A projection's rounding error grows with the vector's norm, not with the radius.
        return add_tolerance(radius) + RELATIVE_TOLERANCE * norm(
            queries[len(self.directions) :], 2
        )


@dataclass(frozen=True)
class WithCategory:
    """A numeric distance, plus `penalty` unless both records have the same non-null value in `column`."""

    numeric: Minkowski
    column: str
    penalty: float

    def __post_init__(self):
        if self.penalty < 0:
            raise ValueError(f"penalty must not be negative, got {self.penalty}")


EUCLIDEAN = Minkowski(2)
MANHATTAN = Minkowski(1)
CHEBYSHEV = Minkowski(math.inf)
COSINE = Cosine()
