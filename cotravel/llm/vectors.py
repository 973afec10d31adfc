"""Helpers for validating embeddings and computing cosine similarity in double precision."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column | str) -> Column:
    """Return false if the vector is null, empty or zero, or has a null or non-finite component."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists(vector, lambda component: component != 0)
    return F.coalesce(is_finite & is_nonzero, F.lit(False))


def to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors of equal dimension as a float64 matrix, along with the L2 norm of each row.

    Each row is scaled by a power of two, which preserves cosine similarity and avoids overflow and
    underflow when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    np.ldexp(matrix, -exponents, out=matrix)
    return matrix, np.sqrt(rowwise_dot(matrix, matrix))


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Unlike matmul, identical rows give identical results."""
    return np.einsum("...i,...i->...", left, right)
