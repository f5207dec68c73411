"""Vectors as whole numbers, so that results are exact and repeatable."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = (1 << 63) - 1
# Up to here, sums of whole numbers are exact in double precision.
EXACT = 1 << 53


def is_finite(column: str) -> Column:
    """Whether a vector and all its components are there and finite."""
    return F.col(column).isNotNull() & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_numbers(column: str, scale: int) -> Column:
    """floor(``scale`` x) of every component; beyond 64 bits the nearest long."""
    return F.transform(F.col(column), lambda x: F.floor(x.cast("double") * scale).cast("long"))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows (vector x component)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def as_longs(numbers: np.ndarray) -> np.ndarray:
    """Python integers as longs; what exceeds them becomes the nearest."""
    return np.clip(numbers, -LARGEST, LARGEST).astype(np.int64)
