"""Vectors of numbers as table columns: which of them can be used, and as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def usual_length(vectors: DataFrame, values: str) -> tuple[int, int]:
    """The length that most vectors have (of several the shortest) and how many have it."""
    lengths = vectors.where(F.size(values) > 0).groupBy(F.size(values).alias("length")).count()
    row = lengths.orderBy(F.desc("count"), "length").first()
    return (row["length"], row["count"]) if row else (0, 0)


def finite(vectors: DataFrame, values: str, length: int) -> DataFrame:
    """Rows whose vector has this length and only finite numbers."""
    return vectors.where((F.size(values) == length) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows in double precision."""
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
