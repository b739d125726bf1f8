"""Validation, quantization and normalization of embeddings."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from airloom.llm.arrays import to_padded_matrix


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has only finite components. Never returns null."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < math.inf), F.lit(False))


def quantize(vector: Column | str, scale: float) -> Column:
    """Compute ``floor(scale * x)`` for each component, in double precision.

    The result is null unless the vector is finite and its norm is small enough for inner products
    with other quantized vectors to fit in 64 bits.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    fits_int64 = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    return F.when(fits_int64, F.transform(scaled, lambda x: F.floor(x)))


def l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Normalize finite, non-zero vectors to unit length, returned as rows of a float64 matrix."""
    matrix = to_padded_matrix(vectors).astype(np.float64)
    # Scale first so that squaring extreme components does not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
