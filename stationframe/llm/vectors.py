"""Embedding columns as numpy arrays, and which of them can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(table: DataFrame, *more: str) -> DataFrame:
    """``vec_id``, ``embedding`` (array<double>) and further columns of the rows whose vector can be compared.

    Left out are vectors that are null, empty or zero, or hold null or non-finite components.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), *more)
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(odd, F.lit(True)))
            .where(F.exists("embedding", lambda x: x != 0)))


def matrix(column: pa.Array) -> np.ndarray:
    """All vectors of a column as rows. They must be of one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(column), -1)
