"""Expressions over fixed-length vectors, and conversion between Arrow and NumPy inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, sqrt, zip_with


def is_valid_vector(vector: str, dim: int) -> Column:
    """Check that a float array has exactly `dim` values, all non-null and finite. Never null."""
    # array_contains gives null for an array that contains a null, and array_max ranks NaN highest.
    return expr(
        f"coalesce(size({vector}) = {dim} AND NOT array_contains({vector}, float('-inf'))"
        f" AND array_max({vector}) < float('inf'), false)"
    )


def distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Euclidean distance between two equal-length arrays in double precision."""
    diffs = zip_with(left, right, lambda a, b: a.cast("double") - b.cast("double"))
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))


def mean_vector(vector: str, dim: int) -> Column:
    """Aggregate valid vectors into their element-wise mean."""
    # All elements share one count. With `avg`, each would store and shuffle a separate count.
    means = [f"sum({vector}[{i}]) / count({vector})" for i in range(dim)]
    return expr(f"array({', '.join(means)})")


def widened(vector: str, dim: int) -> list[Column]:
    """Expand a vector into one column per element, named 0, 1, and so on."""
    return [expr(f"{vector}[{i}] AS `{i}`") for i in range(dim)]


def pack_vector(dim: int) -> Column:
    """Combine the columns produced by `widened` back into a single array."""
    return expr(f"array({', '.join(f'`{i}`' for i in range(dim))})")


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow list column to a float64 matrix with one row per non-null vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(-1, dim)


def extract_valid_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `is_valid_vector` mask of an Arrow list column and a matrix of the valid rows."""
    is_valid = pc.list_value_length(vectors).fill_null(-1).to_numpy() == dim
    matrix = to_matrix(vectors.filter(is_valid), dim)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows, trading precision for speed."""
    squared = left @ (-2 * right.T)
    squared += np.einsum("ij,ij->i", right, right)
    squared += np.einsum("ij,ij->i", left, left)[:, None]
    return np.maximum(squared, 0, out=squared)
