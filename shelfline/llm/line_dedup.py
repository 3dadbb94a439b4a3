"""Remove runs of three or more lines that stood earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .rows import REST, ROW, TEXT, keyed, restored, shape, tells_apart
from .text_bytes import Hashed, hash_bytes, owners, text_slices, word_bounds

WINDOW = 3


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the lines that hold a word, and the first one's
    index for each text, with their number last."""
    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    ends = np.concatenate([starts[1:], [len(data)]])
    ends = ends - (data[ends - 1] == 10) if len(starts) else starts
    words, _, _ = word_bounds(data, offsets)
    worded = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    starts, ends = starts[worded], ends[worded]
    return starts, ends, np.searchsorted(starts, offsets)


def remove_repeated_lines(documents: DataFrame, order: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the lines of three-line windows seen earlier.

    A window is three consecutive lines that hold a word, compared exactly;
    lines without one are skipped over and always stay. Of equal windows the
    first, by the ``order`` column (NULL last) and then by place, keeps its
    lines; those of all others go, in copies of a row as well. The result has the input's columns and
    ``n_lines`` and ``n_removed``. Texts under three lines stay as they are; a
    NULL text becomes empty.
    """
    by_key = tells_apart(documents)
    numbered = keyed(documents, text, by_key=by_key)
    if not by_key:
        # Equal rows are looked at twice at most: the first of them, and another one that stands for the rest.
        copies = F.when(F.col("times") > 1, F.array(F.lit(1).cast("long"), F.col("times") - 1)).otherwise(F.array(F.lit(1).cast("long")))
        numbered = (numbered.groupBy(ROW).agg(F.first(TEXT).alias(TEXT), F.first(REST).alias(REST), F.count("*").alias("times"))
                    .select(ROW, TEXT, REST, F.posexplode(copies).alias("copy", "times"))
                    .select(F.xxhash64(ROW, "copy").alias(ROW), TEXT, F.col(REST).withField("_", F.struct("copy", "times")).alias(REST)))
    rank = (F.coalesce(F.col(f"{REST}.`{order}`").cast("long"), F.lit((1 << 63) - 1))
            if order in documents.columns else F.lit(0).cast("long"))
    copy = F.lit(0) if by_key else F.col(f"{REST}._.copy")
    ranked = numbered.select(ROW, TEXT, REST, rank.alias("rank"), copy.alias("copy"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ranks, copies = (batch.column(c).to_numpy() for c in (ROW, "rank", "copy"))
            for row, end, data, offsets in text_slices(batch, TEXT):
                starts, ends, first = _lines(data, offsets)
                owner = owners(first)
                at = np.flatnonzero(np.arange(len(owner)) + WINDOW <= first[1:][owner])
                hashes = Hashed(hash_bytes(data).stretch(starts, ends)).stretch(at, at + WINDOW)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(ranks[row:end][owner[at]]), pa.array(copies[row:end][owner[at]]),
                     pa.array(keys[row:end][owner[at]]), pa.array((at - first[owner[at]]).astype(np.int32))],
                    ["window", "rank", "copy", ROW, "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("places")
            for row, end, data, offsets in text_slices(batch, TEXT):
                starts, _, first = _lines(data, offsets)
                texts, removed = [], []
                for i in range(end - row):
                    lines = data[offsets[i]:offsets[i + 1]].tobytes()
                    at = found[row + i].values
                    gone: set[int] = set()
                    if at is not None:
                        places = np.unique(at.to_numpy()[:, None] + np.arange(WINDOW)) + first[i]
                        gone = set((starts[places] - offsets[i]).tolist())
                        kept, place = [], 0
                        for line in lines.split(b"\n"):
                            if place not in gone:
                                kept.append(line)
                            place += len(line) + 1
                        lines = b"\n".join(kept)
                    texts.append(lines)
                    removed.append(len(gone))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts, pa.binary()).cast(pa.string()), batch.column(REST).slice(row, end - row),
                     pa.array(np.diff(first).astype(np.int64)), pa.array(removed, pa.int64())],
                    [TEXT, REST, "n_lines", "n_removed"])

    seen = ranked.select(ROW, TEXT, "rank", "copy").mapInArrow(windows, f"window long, rank long, copy int, {ROW} long, place int")
    place = F.struct("rank", "copy", ROW, "place")
    first = (seen.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("times"))
             .where("times > 1").drop("times"))
    later = (seen.join(first, "window").where(place > F.col("first"))
             .groupBy(ROW).agg(F.collect_set("place").alias("places")))
    cleaned = (ranked.join(later, ROW, "left").select(TEXT, REST, "places")
               .mapInArrow(cut, shape(**{TEXT: "string", REST: ranked.schema[REST].dataType}, n_lines="long", n_removed="long")))
    if not by_key:
        cleaned = cleaned.withColumn("again", F.explode(F.sequence(F.lit(1).cast("long"), F.col(f"{REST}._.times"))))
    return restored(cleaned, documents.columns, text, ("n_lines", "n_removed"))
