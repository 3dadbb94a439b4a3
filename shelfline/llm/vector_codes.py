"""Compress vectors to one small code for each of their parts.

Every part position has a codebook, improved over some rounds: parts go to the
nearest entry and entries to the mean of their parts. Few parts change their
entry after the first rounds, and bounds tell which cannot. The distances to
the nearest and to the second nearest entry are kept with the round in which
they were measured. All codebooks since are kept, too, so the bounds are moved
by the norm of an entry's whole way from then to now. That is shorter than the
sum of its steps, and only parts whose bounds meet are compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from ..session import shared_dir
from .vectors import finite, matrix, usual_length

SCALE = 4096
#: Squares of larger components could overflow.
LARGEST = 1 << 14
#: What is known of a part: its entry, the round in which both distances were
#: measured, that to its entry and that to the nearest other one.
KNOWN = np.dtype([("code", "u1"), ("since", "u1"), ("own", "<f4"), ("other", "<f4")])
#: Room for rounding in the stored distances.
SLACK = 1e-6


def compare(parts: np.ndarray, book: np.ndarray, now: int) -> np.ndarray:
    """What a comparison with all entries tells of parts of one position."""
    squares = ((parts[:, None] - book) ** 2).sum(axis=2)
    found = np.zeros(len(parts), KNOWN)
    found["since"], found["code"] = now, squares.argmin(axis=1)
    own = np.arange(len(parts)), found["code"]
    found["own"] = np.sqrt(squares[own])
    squares[own] = np.iinfo(np.int64).max
    found["other"] = np.sqrt(squares.min(axis=1)) if book.shape[0] > 1 else np.inf
    return found


def ways(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """By round, position and entry: how far the entry is now from where it was
    then, and the farthest such way of all other entries."""
    own = np.linalg.norm((np.stack(history) - history[-1]).astype(np.float64), axis=3)
    entries = np.arange(own.shape[2])
    others = np.where(entries[:, None] == entries, 0, own[:, :, None, :]).max(axis=3)
    return own, others


def assign(parts: np.ndarray, known: np.ndarray, history: list[np.ndarray], moved: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Bring up to date what is known of (vector, position) parts; returns
    which of them had to be compared again."""
    position = np.arange(parts.shape[1])
    own, others = (way[known["since"], position, known["code"]] for way in moved)
    unsure = (known["own"] + own) * (1 + SLACK) >= known["other"] * (1 - SLACK) - others
    for p in position:
        rows = np.flatnonzero(unsure[:, p])
        known[rows, p] = compare(parts[rows, p], history[-1][p], len(history) - 1)
    return unsure


def compress_vectors(vectors: DataFrame, key: str = "vec_id", values: str = "embedding", parts: int = 8,
                     entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as (position, entry, component).

    Components are taken in whole 4096ths, rounded down, and vectors cut into
    ``parts`` equal parts. Codebooks start from the ``entries`` vectors with the
    smallest keys (fewer if there are fewer). After all ``rounds`` parts are
    assigned once more. Of equally near entries the first wins; an entry that
    no part has stays as it is.

    Returns the input's columns but the vector, then ``codes`` (one byte a
    part) and ``error`` (squared distances summed over the parts). Input
    columns named so give way. Vectors that are NULL, hold a NULL or non-finite
    number, or are not as long as most are left out. Rows may be repeated; a
    NULL key counts as the largest. Components beyond 16,384 raise an error.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    others = [c for c in vectors.columns if c not in (values, "codes", "error")]
    source = vectors.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("row"), F.col(f"`{values}`").alias("v"))
    length, _ = usual_length(source, "v")
    if length % parts:
        raise ValueError(f"vectors of {length} numbers have no {parts} equal parts")
    source = finite(source, "v", length)

    def whole(column: np.ndarray) -> np.ndarray:
        if np.abs(column).max(initial=0) > LARGEST:
            raise ValueError(f"a component exceeds {LARGEST}")
        return np.floor(column * SCALE).astype(np.int64).reshape(len(column), parts, length // parts)

    first = source.orderBy(F.col(f"row.`{key}`").asc_nulls_last(), "v").limit(entries).select("v").collect()
    history = [whole(np.array([r["v"] for r in first], np.float64).reshape(len(first), length)).transpose(1, 0, 2)]
    shape = T.StructType([source.schema["row"], T.StructField("parts", T.BinaryType()), T.StructField("known", T.BinaryType())])

    def binary(values: np.ndarray) -> pa.Array:
        return pa.array([v.tobytes() for v in values], pa.binary())

    def unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        cut, known = (b"".join(batch.column(c).to_pylist()) for c in ("parts", "known"))
        return (np.frombuffer(cut, "<i4").astype(np.int64).reshape(batch.num_rows, parts, -1),
                np.frombuffer(known, KNOWN).reshape(batch.num_rows, parts).copy())

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cut = whole(matrix(batch.column("v")))
                known = np.stack([compare(cut[:, p], history[0][p], 0) for p in range(parts)], axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("row"), binary(cut.astype("<i4")), binary(known)], shape.names)

    def next_round(books: list[np.ndarray]):
        moved = ways(books)

        def bring_up_to_date(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    cut, known = unpacked(batch)
                    assign(cut, known, books, moved)
                    yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("parts"), binary(known)], shape.names)
        return bring_up_to_date

    count, width = len(first), length // parts

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of the parts of each entry and, last, their number."""
        sums = np.zeros((parts, count, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                cut, known = unpacked(batch)
                for p in range(parts):
                    member = (known["code"][:, p] == np.arange(count)[:, None]).astype(np.int64)
                    sums[p, :, :width] += member @ cut[:, p]
                    sums[p, :, width] += member.sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    # Each round is a narrow step from the one before: what a lost executor held is worked out again from the source.
    held = source.mapInArrow(begin, shape).persist()
    for _ in range(rounds if count else 0):
        sums = np.zeros(parts * count * (width + 1), np.int64)
        for row in held.mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
            sums[row["place"]] = row["total"]
        sums = sums.reshape(parts, count, width + 1)
        size = sums[:, :, width:]
        history.append(np.where(size > 0, sums[:, :, :width] // np.maximum(size, 1), history[-1]))
        before, held = held, held.mapInArrow(next_round(list(history)), shape).persist()
        held.count()
        before.unpersist()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cut, known = unpacked(batch)
                error = ((cut - history[-1][np.arange(parts), known["code"]]) ** 2).sum(axis=(1, 2))
                yield pa.RecordBatch.from_arrays([batch.column("row"), binary(known["code"]), pa.array(error)], ["row", "codes", "error"])

    done = T.StructType([source.schema["row"], T.StructField("codes", T.BinaryType()), T.StructField("error", T.LongType())])
    coded = held.mapInArrow(finish, done).checkpoint()
    held.unpersist()
    return coded.select(*[F.col(f"row.`{c}`").alias(c) for c in others], "codes", "error"), history[-1]


def code_report(vectors: DataFrame, key: str = "vec_id", label: str = "label", values: str = "embedding") -> DataFrame:
    """Each vector's codes in hexadecimal digits with its error, the error of
    all vectors of its label (NULL is one, too) and a digest of the codebooks."""
    coded, books = compress_vectors(vectors.select(key, label, values), key, values)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col(label).alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col(label).eqNullSafe(F.col("of"))).select(
        key, F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
