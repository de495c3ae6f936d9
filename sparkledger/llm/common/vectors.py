"""Helpers for integer-valued vectors, stored as integers or as doubles of any finite magnitude."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles of at least this magnitude are integers, and smaller integers are exact as doubles.
MAX_EXACT_DOUBLE_INT = 2.0**53


def quantise(vector: Column, scale: int) -> Column:
    """Compute `floor(scale * x)` for each component, as a double to avoid integer overflow."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < MAX_EXACT_DOUBLE_INT, F.floor(scaled)).otherwise(
            scaled
        )

    return F.transform(vector, quantise_component)


def is_finite(vector: Column) -> Column:
    """Check that all components are finite. Null vectors and null components yield false."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(
        True
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors into a matrix of the same dtype, right-padding shorter rows with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def to_overflow_safe_integers(matrix: np.ndarray) -> np.ndarray:
    """Cast to int64, or to Python integers if a product or squared distance could overflow."""
    if np.abs(matrix.astype(np.float64)).max(initial=0) < math.sqrt(
        2**60 / matrix.shape[1]
    ):
        return matrix.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(matrix)
