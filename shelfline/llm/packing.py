"""Pack tokenised documents into training sequences with minimum bin slack.

What decides how well documents pack is only how many there are of each length,
at most one count for each length up to the sequence size. For one sequence at
a time, a subset-sum table kept as a bit set finds the fullest combination of
the lengths left. That combination is used as often as the counts allow and
taken out. The documents then find their places by length and rank, in
parallel, however many there are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from ..session import shared_dir
from .bpe import coder, text_groups

SEQUENCE = 4096
END_OF_TEXT = 1


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to
    ``room`` without passing it; longer lengths are tried first."""
    reached, steps = 1, []
    within = (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= reached << length * take & within
            left -= take
            take *= 2
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    chosen: dict[int, int] = {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def combinations(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, dict[int, int]]]:
    """Sequences as (times used, number of pieces of each length). The longest
    piece left always opens the next sequence."""
    left = {n: c for n, c in counts.items() if c > 0}
    found = []
    while left:
        longest = max(left)
        rest = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        chosen = fullest(rest, size - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // c for n, c in chosen.items())
        found.append((times, chosen))
        for n, c in chosen.items():
            left[n] -= times * c
            if not left[n]:
                del left[n]
    return found


def _places(found: list[tuple[int, dict[int, int]]]) -> dict[str, np.ndarray]:
    """For each length and run of ranks, the sequences and offsets it fills."""
    rows, used, sequence = [], {}, 0
    for times, chosen in found:
        offset = 0
        for length, count in chosen.items():
            rows.append((length, used.get(length, 0), sequence, offset, count))
            used[length] = used.get(length, 0) + times * count
            offset += length * count
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "sequence", "offset", "count"), table))


def pack_documents(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE) -> DataFrame:
    """Place every document, tokenised and closed by token 1, in a sequence.

    Documents over ``size`` tokens are cut into pieces of that size and a rest;
    no other is cut. Returns for each piece the ``key`` column, ``piece`` (from
    0), ``start`` in its document, ``length``, the ``ids_crc32`` of its ids as
    little-endian 32-bit numbers, ``sequence_id`` and its ``offset`` there. A
    NULL or empty text is the closing token alone. Keys may repeat or be NULL.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    source = documents.select(F.col(key).alias("key"), F.col(f"`{text}`").alias("text"))
    fields = ("key", "piece", "start", "length", "ids_crc32", "task", "rank")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for row, texts in text_groups(batch, "text"):
                owner, rows = [], []
                for i, ids in enumerate(coder(path).encode(texts)):
                    ids += END_OF_TEXT.to_bytes(4, "little")
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[at:at + 4 * size]
                        length = len(part) // 4
                        owner.append(row + i)
                        rows.append((piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                        seen[length] += 1
                columns = [pa.array(np.array(c, np.int64)) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), *columns], list(fields))

    kind = source.schema["key"].dataType.simpleString()
    pieces = source.mapInArrow(cut, f"key {kind}, " + ", ".join(f"{f} long" for f in fields[1:])).checkpoint()
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("times")).checkpoint()
    counts = {r["length"]: r["times"] for r in by_task.groupBy("length").agg(F.sum("times").alias("times")).collect()}
    places = spark.sparkContext.broadcast(_places(combinations(counts, size)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        starts = table["length"] << 48 | table["rank"]
        for batch in batches:
            columns = {n: batch.column(n) for n in batch.schema.names}
            length, rank = (columns.pop(n).to_numpy() for n in ("length", "place"))
            at = np.searchsorted(starts, length << 48 | rank, side="right") - 1
            inside = rank - table["rank"][at]
            columns |= {"length": pa.array(length), "sequence_id": pa.array(table["sequence"][at] + inside // table["count"][at]),
                        "offset": pa.array(table["offset"][at] + inside % table["count"][at] * length)}
            names = ["key", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    # Ranks count on over the tasks, so that no window needs all pieces of a length.
    tasks = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("times").over(tasks), F.lit(0))
    ranked = (pieces.join(by_task.select("task", "length", earlier.alias("earlier")), ["task", "length"])
              .select("key", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("rank")).alias("place")))
    out = ", ".join(f"{f} long" for f in ("piece", "start", "length", "ids_crc32", "sequence_id", "offset"))
    return (ranked.mapInArrow(place, f"key {kind}, {out}").withColumnRenamed("key", key)
            .withColumn("piece", F.col("piece").cast("int")))

