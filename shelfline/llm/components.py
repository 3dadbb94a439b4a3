"""Connected components of graphs of any size, named by their smallest member."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import shared_dir


def local_labels(n: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """Smallest member of each vertex's component, for links a[i] - b[i] among
    n vertices; ``labels`` continues from earlier links."""
    labels = np.arange(n) if labels is None else labels
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low < high
        if not apart.any():
            return labels
        low, high, a, b = low[apart], high[apart], a[apart], b[apart]
        order = np.lexsort((low, high))
        first = np.concatenate([[True], high[order][1:] != high[order][:-1]])
        labels[high[order][first]] = low[order][first]
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a batch by one from each vertex to the smallest
    vertex that the batch joins it to."""
    for batch in batches:
        ends = np.concatenate([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        names, places = np.unique(ends, return_inverse=True)
        labels = local_labels(len(names), places[:batch.num_rows], places[batch.num_rows:])
        moved = np.flatnonzero(labels != np.arange(len(names)))
        yield pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[labels[moved]])], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every vertex of ``links`` (two long columns).

    Alternates two steps until nothing changes: every vertex links its larger
    neighbours to its smallest one, then its smaller neighbours likewise. Each
    step is a join on a minimum, which is pre-aggregated, so a vertex with very
    many links needs no task of its own, and is written to the checkpoint
    folder. The number of steps grows with the logarithm of the longest path.
    """
    shared_dir(links.sparkSession)
    first, second = links.columns[:2]
    links = (links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
             .where("a > b").mapInArrow(_shorten, "a long, b long").distinct().checkpoint())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct())
        links = small.checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
