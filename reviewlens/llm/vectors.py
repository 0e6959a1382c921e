"""Vector columns: which can be compared, at one common length, and as arrays of unit vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is present and holds neither null nor non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def longest(vectors: DataFrame, vector: str = "embedding") -> int:
    """The length of the longest vector, 0 where there is none."""
    return vectors.agg(F.max(F.size(vector))).first()[0] or 0


def padded(vector: str, length: int) -> Column:
    """A vector with zeros at its end up to a length; vectors of floats stay as short as they are."""
    return F.concat(vector, F.array_repeat(F.lit(0.0).cast("float"), F.lit(length) - F.size(vector)))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest component is taken out first, so that no square overflows."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
