"""Link near-equal embeddings by int8 products with proven error bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import shared_dir
from .components import components, local_labels

TILE = 4096
PAIRS_AT_ONCE = 1 << 19


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as whole numbers up to 127, a scale for each and the exact
    length of what the rounding left out."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale)
    return whole.astype(np.int8), scale, np.linalg.norm(unit - whole * scale, axis=1)


def linked_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of x, row of y) of unit vectors with cosine >= threshold.

    With x = q + e, a product differs from that of the quantised vectors by at
    most |e_x| + |q_x| |e_y|, and |q_x| <= 1 + |e_x|. Pairs above the threshold
    by more than this are links, pairs below it are none, and only those in
    between are multiplied in double precision.
    """
    (qx, sx, ex), (qy, sy, ey) = quantised(x), quantised(y)
    # Sums of int8 products stay exact in single precision up to 2**24.
    kind = np.float32 if 127 * 127 * x.shape[1] < 1 << 24 else np.float64
    right = np.ascontiguousarray(qy.astype(kind).T)
    step = max(1, PAIRS_AT_ONCE // max(1, len(y)))
    for at in range(0, len(x), step):
        rows = slice(at, at + step)
        near = (qx[rows].astype(kind) @ right) * (sx[rows] * sy.T)
        slack = ex[rows, None] + (1 + ex[rows, None]) * ey + 1e-6
        a, b = np.nonzero(near + slack >= threshold)
        sure = near[a, b] - slack[a, b] >= threshold
        unsure = np.flatnonzero(~sure)
        sure[unsure] = np.einsum("ij,ij->i", x[a[unsure] + at], y[b[unsure]]) >= threshold
        yield a[sure] + at, b[sure]


def _units(values: bytes, count: int, kind: str) -> np.ndarray:
    found = np.frombuffer(values, kind).reshape(count, -1).astype(np.float64)
    # Scaled first, so that squares of very small or large numbers stay in range.
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def link_vectors(vectors: DataFrame, key: str = "vec_id", values: str = "embedding",
                 threshold: float = 0.95) -> DataFrame:
    """Near-duplicate groups of vectors by cosine in double precision.

    Returns for every row the ``key``, ``n_links`` (other vectors with cosine >=
    threshold), ``component_id`` (smallest key reachable by links) and ``kept``
    (whether it is that key). Vectors that are NULL, all zero or hold a NULL or
    non-finite number link with nothing, nor do vectors of unequal length. Keys
    are unique integers; a row without one has no links and a NULL component.

    Every pair is compared, in tiles of some thousand vectors each way. A tile
    returns one row for each vector that has links, never the pairs.
    """
    shared_dir(vectors.sparkSession)
    single = dict(vectors.dtypes)[values] == "array<float>"
    item, kind = ("float", "<f4") if single else ("double", "<f8")
    found = vectors.select(F.col(key).cast("long").alias("id"), F.col(values).cast(f"array<{item}>").alias("v"))
    usable = found.where(
        F.col("id").isNotNull() & F.col("v").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0))
    blocks = max(1, -(-usable.count() // TILE))

    def pack(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        flat = table.column("v").combine_chunks().flatten().to_numpy()
        return pa.table({"size": [group[0].as_py()], "block": [group[1].as_py()],
                         "ids": [table.column("id").to_numpy().tobytes()], "v": [flat.astype(kind).tobytes()]})

    def compare(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sides = [np.frombuffer(i.as_py(), np.int64) for i in table.column("ids")]
        units = [_units(v.as_py(), len(i), kind) for v, i in zip(table.column("v"), sides)]
        same = len(sides) == 1
        if same and group[1] != group[2]:
            return pa.table({c: pa.array([], pa.int64()) for c in ("id", "links", "least")})
        ids, shift = np.concatenate(sides), 0 if same else len(sides[0])
        order = np.argsort(ids)
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in linked_pairs(units[0], units[-1], threshold):
            a, b = (a[a != b], b[a != b]) if same else (a, b + shift)
            links += np.bincount(a, minlength=len(ids))
            if not same:
                links += np.bincount(b, minlength=len(ids))
            labels = local_labels(len(ids), rank[a], rank[b], labels)
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "links": links[linked], "least": ids[order[labels[rank[linked]]]]})

    packed = (usable.select("*", F.size("v").cast("long").alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
              .groupBy("size", "block").applyInArrow(pack, "size long, block long, ids binary, v binary").checkpoint())
    tile = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    linked = (packed.select("*", tile)
              .groupBy("size", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
              .applyInArrow(compare, "id long, links long, least long").checkpoint())
    counts = linked.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = components(linked.select("id", "least"))
    number = F.col(key).cast("long")
    return (vectors.select(F.col(key), number.alias("id")).join(counts, "id", "left").join(groups, "id", "left")
            .select(key, F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept")))
