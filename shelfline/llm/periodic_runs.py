"""Find stretches of words that repeat with a period, and keep one period each.

Inside a stretch of period q, runs of k >= q words recur after q words and not
before. So for each scale k, between the scale below it and k, lie the periods
whose runs it finds: the smallest of every few k-word hashes in a row are its
minimizers, they fall on the same places of each period, and the next equal
minimizer is one period away. Such pairs are extended in both directions as far
as words one period apart are equal. Periods up to ``SHORT`` words have no room
for minimizers; there, words are compared directly at each distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from .rows import REST, ROW, TEXT, keyed, restored
from .text_bytes import Hashed, hash_bytes, mix, owners, text_slices, word_bounds

SHORT = 8
RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


def _sliding(choose: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over each ``width`` values in a row."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = choose(values[:-step], values[step:])
        have += step
    return values


def minimizer_pairs(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of window minima, each with the next one that has the same hash."""
    if len(hashes) < width:
        return (np.zeros(0, np.int64),) * 2
    least = _sliding(np.minimum, hashes, width)
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(hashes == _sliding(np.maximum, np.concatenate([edge, least, edge]), width))
    at = at[np.argsort(hashes[at], kind="stable")]
    same = hashes[at[1:]] == hashes[at[:-1]]
    return at[:-1][same], at[1:][same]


def _reach(matches: Callable[[np.ndarray, np.ndarray], np.ndarray], most: np.ndarray) -> np.ndarray:
    """For each pair, the greatest length up to ``most`` that still matches."""
    low, high = np.zeros_like(most), most.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_] + 1) // 2
        good = matches(open_, middle)
        low[open_[good]] = middle[good]
        high[open_[~good]] = middle[~good] - 1
    return low


def _scales(longest: int) -> Iterator[tuple[int, int]]:
    """(scale below, scale) until periods of a third of ``longest`` are covered."""
    below, scale = SHORT, SHORT * 3 // 2
    while 3 * (below + 1) <= longest:
        yield below, scale
        below, scale = scale, (scale * 4 // 3 if scale % 3 == 0 else scale * 3 // 2)


def periodic_runs(words: np.ndarray, first: np.ndarray, shortest: int = 24, times: int = 3) -> np.ndarray:
    """Maximal runs of each text: rows of (text, start, length, period).

    ``words`` has a number for each word and ``first`` each text's first word,
    with the number of words last. A run is at least ``shortest`` words and
    ``times`` (3 or more) of its smallest periods long, and no neighbouring
    word of its text continues it.
    """
    owner, sizes = owners(first), np.diff(first)
    begin, end = first[owner], first[owner + 1]
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(SHORT, sizes.max(initial=0) // times) + 1):
        equal = np.flatnonzero((words[period:] == words[:-period]) & (owner[period:] == owner[:-period]))
        if not len(equal):
            continue
        gaps = np.diff(equal) > 1
        a, b = equal[np.concatenate([[True], gaps])], equal[np.concatenate([gaps, [True]])]
        found.append(np.stack([a, b + 1 + period, np.full(len(a), period)], axis=1))

    hashed = Hashed(mix(words.astype(np.uint64) + np.uint64(1)))
    for below, scale in _scales(sizes.max(initial=0)):
        at = np.flatnonzero((sizes[owner] >= times * (below + 1)) & (np.arange(len(owner)) + scale <= end))
        # Two such windows, one period apart, fit in any run of three periods.
        a, b = minimizer_pairs(hashed.stretch(at, at + scale), 2 * (below + 1) - scale + 1)
        a, b = at[a], at[b]
        near = (b - a > below) & (b - a <= scale) & (owner[a] == owner[b])
        a, b = a[near], b[near]
        ahead = _reach(lambda i, n: hashed.stretch(a[i], a[i] + n) == hashed.stretch(b[i], b[i] + n), end[b] - b)
        back = _reach(lambda i, n: hashed.stretch(a[i] - n, a[i]) == hashed.stretch(b[i] - n, b[i]), a - begin[a])
        found.append(np.unique(np.stack([a - back, b + ahead, b - a], axis=1), axis=0))

    start, stop, period = np.concatenate(found).T
    long_enough = stop - start >= np.maximum(shortest, times * period)
    start, stop, period = start[long_enough], stop[long_enough], period[long_enough]
    # A run found with a multiple of its period has the same ends.
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    new = np.ones(len(order), bool)
    new[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    start, stop, period = start[new], stop[new], period[new]
    order = np.lexsort((period, start))
    start, stop, period = start[order], stop[order], period[order]
    return np.stack([owner[start], start - begin[start], stop - start, period], axis=1)


def numbered_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word that equal words, and only they, share."""
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    sizes = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[inside])])
    return words.dictionary_encode().indices.to_numpy()


def collapse_periodic_runs(documents: DataFrame, text: str = "text", shortest: int = 24, times: int = 3) -> DataFrame:
    """Documents that keep only the first period of each periodic run of words.

    A run is a stretch of words in which words one period apart are equal, as
    long as no neighbour continues it, of at least ``shortest`` words and
    ``times`` periods. Every word that lies in any run beyond its first period
    goes. Words are what stands between spaces, tabs and line ends.

    The result has the input's columns, with the remaining words joined by one
    space, then ``n_words`` and ``runs``: each run's ``start`` (word number from
    0), ``length`` and ``period``, by start and then period. Input columns named
    so give way. Texts that are NULL or without words become empty and have no
    runs. Every row stands for itself, so repeated rows and keys do not matter.
    """
    if times < 3:
        raise ValueError("runs must have at least three periods")
    rows = keyed(documents, text, by_key=False).select(TEXT, REST)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch, TEXT):
                starts, ends, first = word_bounds(data, offsets)
                found = periodic_runs(numbered_words(data, starts, ends), first, shortest, times)
                owner, start, length, period = found.T
                change = np.bincount(first[owner] + start + period, minlength=len(starts) + 1)
                change = change - np.bincount(first[owner] + start + length, minlength=len(starts) + 1)
                kept = np.cumsum(change)[:-1] == 0
                raw, texts = data.tobytes(), []
                for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                    here = np.flatnonzero(kept[a:b]) + a
                    texts.append(b" ".join([raw[s:e] for s, e in zip(starts[here].tolist(), ends[here].tolist())]))
                runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], RUN.names)
                places = pa.array(np.searchsorted(owner, np.arange(end - row + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts, pa.binary()).cast(pa.string()), batch.column(REST).slice(row, end - row),
                     pa.array(np.diff(first)), pa.ListArray.from_arrays(places, runs)], [TEXT, REST, "n_words", "runs"])

    shape = T.StructType([rows.schema[TEXT], rows.schema[REST], T.StructField("n_words", T.LongType()),
                          T.StructField("runs", T.ArrayType(RUN))])
    return restored(rows.mapInArrow(collapse, shape), documents.columns, text, ("n_words", "runs"))


def run_digests(collapsed: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's number of runs, its most repeated run (of several the
    first, then that of the smallest period) and digests of all runs and of the
    remaining text."""
    # Quotients of word counts below 2**26 differ in double precision if they differ at all.
    top = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("ratio"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))))
    return (collapsed.select(key, text, "runs", top.alias("top"))
            .select(key, F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"),
                    F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
                    F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2(text, 256).alias("collapsed_sha256")))
