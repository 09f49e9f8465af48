"""Embedding columns as NumPy matrices, inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a list column, one (row numbers, matrix) for each number of dimensions.

    Null and empty vectors and those with a null or non-finite component are left out.
    """
    column = column.cast(pa.large_list(pa.float64()))
    sizes = pa.compute.fill_null(pa.compute.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        found = values[starts[rows][:, None] + np.arange(size)]
        good = np.isfinite(found).all(axis=1)
        if good.any():
            yield rows[good], found[good]


def vector_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a list column."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(ends, np.ascontiguousarray(matrix).ravel())


def inner_product(left: str, right: str) -> Column:
    """The inner product of two vector columns whose rows have equal lengths."""
    def product(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in columns:
            both = a.flatten().to_numpy() * b.flatten().to_numpy()
            starts = a.offsets.to_numpy()[:-1] - a.offsets[0].as_py() if len(a) else []
            yield pa.array(np.add.reduceat(both, starts) if len(a) else [], pa.float64())

    return F.arrow_udf(product, "double")(left, right)
