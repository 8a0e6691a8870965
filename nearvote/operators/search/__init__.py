"""Nearest-neighbour search. See `index` for the algorithm; `exact.nearest` is the main entry point."""

from nearvote.operators.search.distances import (
    CHEBYSHEV,
    COSINE,
    EUCLIDEAN,
    MANHATTAN,
    Distance,
    OverKnownFeatures,
    RotatedEuclidean,
    WithCategory,
)
from nearvote.operators.search.exact import (
    answered,
    nearest,
    nearest_others,
    ranked_neighbors,
)
from nearvote.operators.search.index import NEAREST, NeighborIndex

__all__ = [
    "CHEBYSHEV",
    "COSINE",
    "EUCLIDEAN",
    "MANHATTAN",
    "NEAREST",
    "Distance",
    "NeighborIndex",
    "OverKnownFeatures",
    "RotatedEuclidean",
    "WithCategory",
    "answered",
    "nearest",
    "nearest_others",
    "ranked_neighbors",
]
