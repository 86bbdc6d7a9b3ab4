"""Columns of vectors, in Spark and in NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def sound_vector(column: str) -> Column:
    """The vector as array<double>, or null if it is zero or holds null or non-finite components."""
    # Adding zero turns minus zero into zero, so equal vectors are equal keys.
    vector = F.transform(F.col(column).cast("array<double>"), lambda x: x + F.lit(0.0))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & F.exists(vector, lambda x: x != 0), vector)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def by_length(column: pa.ChunkedArray | pa.Array) -> dict[int, np.ndarray]:
    """The rows of each length of list, in order."""
    lengths = pc.list_value_length(column).to_numpy()
    return {int(x): np.flatnonzero(lengths == x) for x in np.unique(lengths)}


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one, in double precision."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("nd,nd->n", vectors, vectors))[:, None]
