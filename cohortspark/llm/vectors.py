"""Shared steps of the embedding operators: valid rows of a vector table, and Arrow lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has entries, all of them finite, and the commonest number of them (of equally common ones the largest)."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.where(F.coalesce(finite & (F.size(vector) > 0), F.lit(False)))
    common = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size(vector) == (common.n if common else 0))


def scaled(vector: Column | str, factor: int) -> Column:
    """Each entry times a factor, rounded down to a whole number; those beyond 2**50 become that bound."""
    most = F.lit(2.0**50)
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * factor, most), -most)))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The lists of a column, all of one length, as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], np.int32), np.ascontiguousarray(rows).ravel())
