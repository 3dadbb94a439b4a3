"""Nearest neighbours by inner product through a forest of random projections.

Each tree halves a bounded sample of the vectors again and again, by planes
between two random members. All vectors are then sorted into the leaves. A
query ranks the leaves of all trees in one priority queue, by how likely a near
vector lies on their side of every plane above them, and is compared exactly
with the vectors of the first ones. How many these must be is measured: a few
queries are compared with all vectors beforehand.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .repeats import partitions_for
from .vectors import finite, matrix, usual_length

TREES = 2
LEAF_ROWS = 8192
SAMPLE_ROWS = 1 << 16
SAMPLED_A_LEAF = 16
PROBES = 256
PRODUCTS_AT_ONCE = 1 << 22

_HITS = "array<struct<cost: double, id: bigint>>"


class Forest:
    """Trees of equal depth; tree t has the leaves from t * 2**depth on."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.depth, self.inner = depth, (1 << depth) - 1
        self.planes = np.zeros((trees, self.inner, sample.shape[1]))
        self.cuts = np.zeros((trees, self.inner))
        for planes, cuts in zip(self.planes, self.cuts):
            members = [np.arange(len(sample))]
            # A node's children follow from its number: those of n are 2n + 1 and 2n + 2.
            for node in range(self.inner):
                own = members[node]
                one, other = sample[rng.choice(own, 2)] if len(own) else sample[:2]
                across = one - other if (one != other).any() else rng.normal(size=sample.shape[1])
                along = sample[own] @ across
                scale = along.std() if len(own) and along.std() > 0 else np.linalg.norm(across)
                planes[node], cuts[node] = across / scale, np.median(along) / scale if len(own) else 0
                right = along > np.median(along) if len(own) else np.zeros(0, bool)
                members += [own[~right], own[right]]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's leaf in every tree."""
        found = []
        for tree, (planes, cuts) in enumerate(zip(self.planes, self.cuts)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, planes[node]) > cuts[node])
            found.append(node - self.inner + (tree << self.depth))
        return np.stack(found, axis=1)

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Leaves of all trees, the most promising first."""
        queue = [(0.0, tree, 0) for tree in range(len(self.planes))]
        while queue:
            doubt, tree, node = heapq.heappop(queue)
            if node >= self.inner:
                yield node - self.inner + (tree << self.depth)
                continue
            margin = float(self.planes[tree, node] @ query - self.cuts[tree, node])
            for child, side in ((2 * node + 1, margin), (2 * node + 2, -margin)):
                # Minus the logarithm of a logistic curve, which stands for the share of near vectors.
                more = side if side > 30 else math.log1p(math.exp(side))
                heapq.heappush(queue, (doubt + more, tree, child))


def nearest(queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Up to ``count`` rows with the largest inner product for each query, ties
    to the smaller id: (query, row, score), by query and then nearness."""
    step = max(1, PRODUCTS_AT_ONCE // len(rows))
    for at in range(0, len(queries), step):
        some = queries[at:at + step]
        products = some @ rows.T
        kth = max(len(rows) - count, 0)
        least = np.partition(products, kth, axis=1)[:, kth]
        # The order of the sums behind a product depends on its place; the scores below do not.
        query, row = np.nonzero(products >= (least - 1e-12 * np.abs(products).max(axis=1))[:, None])
        score = np.add.reduce(np.ascontiguousarray(some[query].T) * rows[row].T, axis=0)
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        yield query[rank < count] + at, row[rank < count], score[rank < count]


def _leaves_needed(forest: Forest, asked: DataFrame, rows: DataFrame, count: int, recall: float) -> int:
    """How many leaves a query must visit to find the share ``recall`` of its
    neighbours, measured on ``PROBES`` queries against all rows."""
    probes = asked.orderBy(F.xxhash64("query"), "query").limit(PROBES).collect()
    queries = np.array([p["v"] for p in probes], np.float64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, values = batch.column("id").to_numpy(), matrix(batch.column("v"))
                leaves = forest.leaves(values)
                for query, row, score in nearest(queries, ids, values, count + 1):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query), pa.array(ids[row]), pa.array(-score), pa.array(list(leaves[row]), pa.list_(pa.int64()))],
                        ["probe", "id", "cost", "leaves"])

    first = Window.partitionBy("probe").orderBy("cost", "id")
    near = (rows.mapInArrow(compare, "probe long, id long, cost double, leaves array<long>")
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count + 1).collect())
    wanted: list[list[set[int]]] = [[] for _ in probes]
    for row in near:
        if row["id"] != probes[row["probe"]]["query"]:
            wanted[row["probe"]].append(set(row["leaves"]))
    visits = []
    for query, left in zip(queries, wanted):
        for visited, leaf in enumerate(forest.search(query), 1):
            visits += [visited] * sum(leaf in leaves for leaves in left)
            left = [leaves for leaves in left if leaf not in leaves]
            if not left:
                break
    return int(np.quantile(visits, recall, method="higher")) if visits else 1


def nearest_vectors(vectors: DataFrame, queries: Column, count: int = 20, recall: float = 0.96,
                    key: str = "vec_id", values: str = "embedding") -> DataFrame:
    """The ``count`` nearest other rows, by inner product in double precision,
    of each row for which ``queries`` holds.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's ``key`` and the
    ``score``, ties to the smaller key, and fewer rows where there are fewer
    candidates. Of the true neighbours about the share ``recall`` is found;
    those returned are exact. Keys are unique integers. Rows whose key is NULL
    take no part, nor do vectors that are NULL, all zero, hold a NULL or
    non-finite number, or are not as long as most.

    The forest is fitted on at most ``SAMPLE_ROWS`` vectors and holds every row.
    Of equal vectors only the first ``count + 1`` by key can be in a result, and
    equal queries are searched once, so that copies fill no leaf.
    """
    spark, parts = vectors.sparkSession, partitions_for(vectors)
    found = vectors.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(values).alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    length, total = usual_length(found, "v")
    found = finite(found, "v", length).where(F.exists("v", lambda x: x != 0))
    copies = Window.partitionBy("v").orderBy("id")
    rows = found.select("id", "v").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1).drop("copy")
    asked = found.where("asks").groupBy("v").agg(F.min("id").alias("query"))

    depth = max(0, math.ceil(math.log2(max(total, 1) / LEAF_ROWS)))
    depth = min(depth, int(math.log2(SAMPLE_ROWS / SAMPLED_A_LEAF)))
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    sample = found.select("v").sample(share, seed=1).limit(SAMPLE_ROWS).toArrow().column("v").combine_chunks() if depth else None
    trees = TREES if depth and len(sample) else 1
    forest = Forest(matrix(sample) if trees > 1 else np.zeros((2, length)), trees, depth if trees > 1 else 0)
    visits = _leaves_needed(forest, asked, found, count, recall) if trees > 1 else 1
    # Leaves that outgrow the deepest forest are cut into equal parts.
    cuts = max(1, math.ceil(total / (LEAF_ROWS << forest.depth)))
    shared = spark.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = shared.value.leaves(matrix(batch.column("v")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(leaves))], ["id", "v", "leaves"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [[leaf for leaf, _ in zip(shared.value.search(q), range(visits))] for q in matrix(batch.column("v"))] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], ["id", "v", "leaves"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a leaf come before the queries that visit it."""
        here, ids, held = None, np.zeros(0, np.int64), np.zeros((0, 0))
        for batch in batches:
            group = np.stack([batch.column(c).to_numpy() for c in ("leaf", "part", "asks")])
            edges = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1
            for a, b in zip([0, *edges], [*edges, batch.num_rows]):
                if a == b:
                    continue
                some, values = batch.column("id").slice(a, b - a).to_numpy(), matrix(batch.column("v").slice(a, b - a))
                if here != tuple(group[:2, a]):
                    here, ids, held = tuple(group[:2, a]), some[:0], values[:0]
                if not group[2, a]:
                    ids, held = np.concatenate([ids, some]), np.concatenate([held, values])
                elif len(ids):
                    for query, row, score in nearest(values, ids, held, count + 1):
                        new = np.flatnonzero(np.diff(query, prepend=-1))
                        hits = pa.StructArray.from_arrays([pa.array(-score), pa.array(ids[row])], ["cost", "id"])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(some[query[new]]), pa.ListArray.from_arrays(pa.array([*new, len(query)], pa.int32()), hits)],
                            ["query", "hits"])

    shape = f"id long, v {found.schema['v'].dataType.simpleString()}, leaves array<long>"
    part = F.pmod(F.xxhash64("id"), F.lit(cuts)).cast("long")
    placed = rows.mapInArrow(place, shape).select("id", "v", F.explode("leaves").alias("leaf"), part.alias("part"), F.lit(0).cast("long").alias("asks"))
    routed = (asked.select(F.col("query").alias("id"), "v").mapInArrow(route, shape)
              .select("id", "v", F.explode("leaves").alias("leaf"), F.lit(1).cast("long").alias("asks"))
              .select("id", "v", "leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cuts - 1).cast("long"))).alias("part"), "asks"))
    hits = (placed.union(routed).repartition(parts, "leaf", "part").sortWithinPartitions("leaf", "part", "asks")
            .mapInArrow(compare, f"query long, hits {_HITS}"))
    best = hits.groupBy("query").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))), 1, count + 1).alias("hits"))

    # Back to every query: its own row is no neighbour of itself.
    askers = found.where("asks").select("id", "v").join(asked, "v").select("id", "query")
    others = F.slice(F.filter("hits", lambda h: h["id"] != F.col("id")), 1, count)
    return (askers.join(best, "query").select(F.col("id").alias("query_id"), F.posexplode(others).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias(key), (0 - F.col("hit.cost")).alias("score")))
