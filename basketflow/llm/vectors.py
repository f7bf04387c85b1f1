"""Shared helpers for the embedding operators: vector validation and cosine similarity."""

from __future__ import annotations

import math
import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exists,
    forall,
    isnan,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from basketflow.llm.arrays import to_matrix

# Maximum number of similarity scores held in memory at once.
_MAX_MATRIX_CELLS = 1 << 22


def is_valid_vector(vector_col: str) -> Column:
    """Return false for a vector that is null, empty or all zeros, or that has a null or non-finite component."""
    all_finite = forall(
        vector_col,
        lambda value: value.isNotNull() & ~isnan(value) & (F.abs(value) < math.inf),
    )
    return coalesce(
        all_finite & exists(vector_col, lambda value: value != 0), lit(False)
    )


def cosine_to_unit(vector_col: str, unit_vector_col: str) -> Column:
    """Return the cosine similarity to a unit vector, or null if the squared norm would overflow or underflow."""

    def sum_array(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), operator.add)

    norm = sqrt(sum_array(transform(vector_col, lambda value: F.pow(value, 2))))
    return when(
        norm.between(1e-100, 1e100),
        sum_array(zip_with(vector_col, unit_vector_col, operator.mul)) / norm,
    )


def to_scaled_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to float64 vectors, each scaled by a power of two so its squared norm cannot overflow or underflow."""
    vectors = to_matrix(column).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors to unit length. Zero vectors are left unchanged."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def paired_cosines(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return each row pair's cosine similarity. Unlike in a matrix product, rounding is independent of other rows."""
    dot_products = np.empty(len(left_rows))
    batch_size = max(1, _MAX_MATRIX_CELLS // 8 // left.shape[1])
    for start in range(0, len(dot_products), batch_size):
        batch = slice(start, start + batch_size)
        dot_products[batch] = (left[left_rows[batch]] * right[right_rows[batch]]).sum(
            axis=1
        )
    return dot_products / (
        np.linalg.norm(left, axis=1)[left_rows]
        * np.linalg.norm(right, axis=1)[right_rows]
    )


def nearest_points(vectors: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """For each vector, return the indices of the top `k` points by inner product, in descending order."""
    k = min(k, len(points))
    nearest = np.empty((len(vectors), k), np.int64)
    batch_size = max(1, _MAX_MATRIX_CELLS // len(points))
    for start in range(0, len(vectors), batch_size):
        negated_scores = (
            -vectors[start : start + batch_size].astype(points.dtype) @ points.T
        )
        top_k = np.argpartition(negated_scores, k - 1, axis=1)[:, :k]
        order = np.argsort(np.take_along_axis(negated_scores, top_k, axis=1), axis=1)
        nearest[start : start + batch_size] = np.take_along_axis(top_k, order, axis=1)
    return nearest
