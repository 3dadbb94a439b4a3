"""Sum fixed-size tables of counters over a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICES = 64
_SCHEMA = "slice int, counts binary"


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, blob in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = np.frombuffer(blob.as_buffer(), np.int64)
            sums[part] = sums[part] + counts if part in sums else counts
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary())],
        ["slice", "counts"])


def summed_counters(rows: DataFrame, seen: Callable[[pa.RecordBatch], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """How often ``seen`` names each counter below ``size`` over all batches.

    Every task fills one table, tables are added slice by slice on the
    executors, and only the sum, ``8 * size`` bytes for any corpus, comes back.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for found in seen(batch):
                counts += np.bincount(found, minlength=size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLICES), pa.int32()),
             pa.array([c.tobytes() for c in np.split(counts, SLICES)], pa.binary())], ["slice", "counts"])

    total = np.zeros((SLICES, size // SLICES), np.int64)
    for row in rows.mapInArrow(count, _SCHEMA).repartition(SLICES, "slice").mapInArrow(_add, _SCHEMA).collect():
        total[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return total.ravel()
