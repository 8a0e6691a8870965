"""Column expressions over numeric arrays, and conversions between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a new matrix with one vector per column, copying the values only once."""
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    blocks = [
        chunk.flatten().to_numpy(zero_copy_only=False).reshape(len(chunk), -1).T
        for chunk in chunks
        if len(chunk)
    ]
    return np.concatenate(blocks, axis=1, out=np.empty((len(blocks[0]), len(vectors))))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per column. This is the inverse of `to_matrix`."""
    dimension, num_vectors = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_vectors + 1, dtype=np.int32) * dimension, matrix.T.ravel()
    )


def is_valid_vector(vector: Column, dimension: int) -> Column:
    """Check that `vector` has exactly `dimension` elements, all of them finite."""
    # Spark orders NaN above all other values, and `array_contains` returns null instead of false if an element is null.
    all_finite = (F.array_max(vector) < np.inf) & ~F.array_contains(
        vector, F.lit(-np.inf).cast("float")
    )
    return F.coalesce((F.size(vector) == dimension) & all_finite, F.lit(False))


def is_zero(vector: Column) -> Column:
    return (F.array_min(vector) == 0) & (F.array_max(vector) == 0)


def unit(vector: Column) -> Column:
    """L2-normalize `vector`. A zero vector is returned unchanged."""

    def normalize(matrix):
        norms = np.linalg.norm(matrix, axis=0)
        return matrix / np.where(norms > 0, norms, 1)

    return _apply_batch_udf(normalize, vector)


def project(vector: Column, directions: Sequence[Sequence[float]]) -> Column:
    """Compute the dot product of `vector` with each of `directions`."""
    weights = np.array(directions).T

    def multiply(matrix):
        # Sum in element order so that identical vectors give identical results regardless of batching.
        return sum(
            np.outer(weight, values)
            for weight, values in zip(weights, matrix, strict=True)
        )

    return _apply_batch_udf(multiply, vector)


def _apply_batch_udf(
    function: Callable[[np.ndarray], np.ndarray], vector: Column
) -> Column:
    @F.arrow_udf("array<double>")
    def apply(vectors: pa.Array) -> pa.Array:
        return to_list_array(function(to_matrix(vectors)))

    return apply(vector)
