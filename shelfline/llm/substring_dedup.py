"""Remove word passages that occur more than once, found by aligned anchors.

Word positions modulo 21 that lie in a difference cover carry an anchor, the
hash of the 15 words that start there. For any two places in any two texts the
cover has an offset below 21 at which both are anchored, so a shared passage of
35 words always holds an anchor that starts at the same word of the passage in
both places. Only anchors seen twice are then extended to whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .repeats import partitions_for, repeated_entries
from .rows import REST, ROW, TEXT, keyed, restored, shape
from .text_bytes import Hashed, hash_bytes, owners, runs_covered, text_slices, word_bounds

PERIOD = 21
#: Every remainder modulo 21 is a difference of two of these.
COVER = (3, 6, 7, 12, 14)


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Hashed, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, first = word_bounds(data, offsets)
    return Hashed(hash_bytes(data).stretch(starts, ends)), starts, ends, first


def remove_repeated_passages(documents: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """Documents without the words of any passage that also starts elsewhere.

    A passage is ``window`` consecutive words of one text; words are separated
    by spaces, tabs and line ends. All of its occurrences go, the first too, in
    the same text as well as in others, judged on the texts as given. The
    result has the input's columns, with the remaining words joined by one
    space, and ``n_words`` and ``n_removed``. Texts that are NULL, empty or
    shorter than a window lose nothing; a NULL text becomes empty. Equal rows
    are copies of each other like any other rows.
    """
    anchor = window - PERIOD + 1
    if anchor < 1:
        raise ValueError(f"window must be at least {PERIOD} words")
    in_cover = np.isin(np.arange(PERIOD), COVER)
    parts = partitions_for(documents)
    scanned = keyed(documents, text)
    # Both joins below read these columns, so that one shuffle of the texts serves them.
    rows = scanned.repartition(parts, ROW)

    def anchors(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
        keys = batch.column(0).to_numpy()
        for row, end, data, offsets in text_slices(batch, TEXT):
            words, _, _, first = _hashed_words(data, offsets)
            owner = owners(first)
            place = np.arange(len(owner)) - first[owner]
            at = np.flatnonzero(in_cover[place % PERIOD] & (place + anchor <= np.diff(first)[owner]))
            yield {"key": words.stretch(at, at + anchor), ROW: keys[row:end][owner[at]], "place": place[at]}

    def windows(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
        keys, found = batch.column(0).to_numpy(), batch.column(2)
        for row, end, data, offsets in text_slices(batch, TEXT):
            words, _, _, first = _hashed_words(data, offsets)
            owner = owners(first)
            places = found.slice(row, end - row)
            at = places.flatten().to_numpy() + np.repeat(first[:-1], places.value_lengths().to_numpy())
            reach = window - anchor
            near = runs_covered(np.maximum(at - reach, 0), reach + 1, len(owner))
            place = np.arange(len(owner)) - first[owner]
            at = np.flatnonzero(near & (place + window <= np.diff(first)[owner]))
            yield {"key": words.stretch(at, at + window), ROW: keys[row:end][owner[at]], "place": place[at]}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("places")
            for row, end, data, offsets in text_slices(batch, TEXT):
                starts, ends, first = word_bounds(data, offsets)
                raw, texts, removed = data.tobytes(), [], []
                for i in range(end - row):
                    a, b = int(first[i]), int(first[i + 1])
                    at = found[row + i].values
                    gone = runs_covered(at.to_numpy(), window, b - a) if at is not None else np.zeros(b - a, bool)
                    kept = np.flatnonzero(~gone) + a
                    texts.append(b" ".join([raw[s:e] for s, e in zip(starts[kept].tolist(), ends[kept].tolist())]))
                    removed.append(int(gone.sum()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts, pa.binary()).cast(pa.string()), batch.column(REST).slice(row, end - row),
                     pa.array(np.diff(first)), pa.array(removed, pa.int64())], [TEXT, REST, "n_words", "n_removed"])

    def by_row(found: DataFrame) -> DataFrame:
        return found.groupBy(ROW).agg(F.collect_set("place").alias("places"))

    fields = {ROW: "int64", "place": "int32"}
    likely = by_row(repeated_entries(scanned.select(ROW, TEXT), anchors, fields, parts, key_bytes=5))
    found = by_row(repeated_entries(rows.join(likely, ROW).select(ROW, TEXT, "places", REST), windows, fields, parts))
    cleaned = (rows.join(found, ROW, "left").select(TEXT, REST, "places")
               .mapInArrow(cut, shape(**{TEXT: "string", REST: rows.schema[REST].dataType}, n_words="long", n_removed="long")))
    return restored(cleaned, documents.columns, text, ("n_words", "n_removed"))
