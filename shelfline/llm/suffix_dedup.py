"""Remove byte strings that occur more than once, by merging sorted suffixes.

Every 400-byte window holds an anchor, its smallest hash of 32 bytes, and equal
windows hold the same one at the same place. Windows in a row with a common
anchor form a run. Only runs whose anchor occurs again can repeat; equal runs
are taken once, with their number, and brought together by anchor.

There the runs form shards. Each shard sorts its suffixes and keeps only its
Burrows-Wheeler transform, over symbols of a quarter window. The transforms are
then merged by refining their interleaving: a pass over the preceding symbols
turns an order by h symbols into one by h + 1. The pass in which neighbours
part gives their common prefix, and those still together after four passes
share a whole window. No suffix is compared or sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import shared_dir
from .repeats import partitions_for, repeated_entries
from .rows import REST, ROW, TEXT, keyed, restored, shape
from .text_bytes import hash_bytes, owners, text_slices

ANCHOR = 32
PASSES = 4
SHARD_BYTES = 1 << 17
MERGED_BYTES = 1 << 19
#: An anchor with more distinct runs than this has its windows counted one by one.
RUNS_A_MERGE = 2_000

_PLACE = np.uint64((1 << 28) - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` values in a row, from block-wise running minima."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, ~np.uint64(0))
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    forth = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], forth[width - 1:width - 1 + n])


def window_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first start, number of starts, hash of
    the anchor and hash of all bytes that the run covers."""
    if len(data) < window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hashed = hash_bytes(data)
    grams = hashed.windows(ANCHOR)
    places = np.arange(len(grams), dtype=np.uint64)
    anchor = (_sliding_min(grams & ~_PLACE | places, window - ANCHOR + 1) & _PLACE).astype(np.int64)
    left = np.repeat(offsets[1:], np.diff(offsets))[:len(anchor)] - np.arange(len(anchor))
    valid = left >= window
    edge = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1]), [True]]))
    first, ends = edge[:-1], edge[1:]
    first, ends = first[valid[first]], ends[valid[first]]
    return first, ends - first, grams[anchor[first]], hashed.stretch(first, ends + window - 1)


def _shard(symbols: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and preceding symbols of a shard's strings, which stand in
    columns of ``steps`` symbols padded with 0, the end mark, at least once."""
    rows, count = symbols.shape
    deeper = np.concatenate([symbols, np.zeros((steps, count), symbols.dtype)])
    keys = [deeper[h:h + rows].ravel() for h in range(steps)]
    before = np.concatenate([np.zeros((1, count), symbols.dtype), symbols[:-1]]).ravel()
    used = np.concatenate([np.ones((1, count), bool), symbols[:-1] > 0]).ravel()
    entries = np.flatnonzero(used)
    order = entries[np.lexsort([k[entries] for k in keys[::-1]])]
    return order, before[order]


def merge_shards(transforms: list[np.ndarray], passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave shards by the first ``passes`` symbols of their suffixes.

    Returns, in merged order, each suffix's number in the concatenated shards
    and an interval number that suffixes with a common prefix share.
    """
    symbols = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(transforms)), [len(t) for t in transforms])
    interval = np.zeros(len(symbols), np.int64)
    # A shard's suffixes keep their own order, so its n-th entry is its n-th suffix.
    suffix = np.arange(len(symbols))
    for _ in range(passes):
        before = symbols[suffix]
        moved = np.argsort(before, kind="stable")
        before, interval, shard = before[moved], interval[moved], shard[moved]
        parted = (before[1:] != before[:-1]) | (interval[1:] != interval[:-1])
        interval = np.concatenate([[0], np.cumsum(parted)])
        suffix = np.empty(len(symbols), np.int64)
        suffix[np.argsort(shard, kind="stable")] = np.arange(len(symbols))
    return suffix, interval


def repeated_starts(runs: list[bytes], copies: np.ndarray, window: int) -> list[np.ndarray]:
    """For each run of bytes, which of its windows occur more than once among
    all runs, each counted as often as it has copies."""
    stride = window // PASSES
    data = np.frombuffer(b"".join(runs), np.uint8)
    sizes = np.fromiter(map(len, runs), np.int64, len(runs))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    starts = sizes - window + 1
    # A string for each remainder modulo the stride: symbols a stride apart.
    strings = np.minimum(starts, stride)
    run = owners(np.concatenate([[0], np.cumsum(strings)]))
    begin = np.arange(len(run)) - np.repeat(np.cumsum(strings) - strings, strings)
    depth = int((sizes // stride).max()) + 1
    at = begin + np.arange(depth)[:, None] * stride
    inside = at + stride <= sizes[run]
    place = np.where(inside, offsets[run] + at, 0)
    hashes = hash_bytes(data).stretch(place.ravel(), np.minimum(place.ravel() + stride, len(data)))
    symbols = np.zeros(place.shape, np.int64)
    symbols[inside] = np.unique(hashes.reshape(place.shape)[inside], return_inverse=True)[1] + 1

    shards, members, transforms = np.searchsorted(np.cumsum(sizes), np.arange(0, len(data), SHARD_BYTES)), [], []
    cuts = np.unique(np.concatenate([np.searchsorted(run, shards), [len(run)]]))
    for a, b in zip(cuts[:-1], cuts[1:]):
        order, before = _shard(symbols[:, a:b], PASSES)
        members.append(np.stack([order // (b - a), order % (b - a) + a]))
        transforms.append(before)
    step, string = np.concatenate(members, axis=1)
    suffix, interval = merge_shards(transforms, PASSES)
    step, string = step[suffix], string[suffix]
    again = np.bincount(interval, copies[run[string]])[interval] > 1
    start = begin[string] + step * stride
    again &= start < starts[run[string]]
    bounds = np.concatenate([[0], np.cumsum(starts)])
    found = np.zeros(bounds[-1], bool)
    found[bounds[run[string[again]]] + start[again]] = True
    return np.split(found, bounds[1:-1])


def _spans(marks: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.view(np.int8), [0]])))
    return [{"a": a, "b": b} for a, b in edges.reshape(-1, 2).tolist()]


def remove_repeated_strings(documents: DataFrame, window: int = 400, text: str = "text",
                            as_bytes: bool = False) -> DataFrame:
    """Documents without any byte that a repeated string of ``window`` covers.

    Texts are UTF-8 bytes. A string repeats if it also starts anywhere else, in
    the same text or another, overlaps included, judged on the texts as given;
    all its occurrences go. The result has the input's columns and ``n_bytes``,
    ``n_removed`` and ``n_spans`` (removed stretches). With ``as_bytes`` the
    text column is what remains as binary; otherwise it is a string without the
    characters that a cut goes through. Texts that are NULL, empty or shorter
    than a window lose nothing; NULL becomes empty. Equal rows are copies of
    each other like any other rows.
    """
    if window % PASSES or window < 4 * ANCHOR:
        raise ValueError(f"window must be a multiple of {PASSES} and at least {4 * ANCHOR}")
    shared_dir(documents.sparkSession)
    parts = partitions_for(documents)
    scanned = keyed(documents, text)
    # All joins below read these columns, so that one shuffle of the texts serves them.
    rows = scanned.repartition(parts, ROW)

    def runs(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
        keys = batch.column(ROW).to_numpy()
        for row, end, data, offsets in text_slices(batch, TEXT):
            first, count, anchor, whole = window_runs(data, offsets, window)
            owner = np.searchsorted(offsets, first, side="right") - 1
            yield {"key": anchor, "whole": whole.view(np.int64),
                   ROW: keys[row:end][owner], "start": first - offsets[owner], "count": count}

    fields = {"whole": "int64", ROW: "int64", "start": "int32", "count": "int32"}
    seen = repeated_entries(scanned.select(ROW, TEXT), runs, fields, parts, key_bytes=6)
    seen = seen.withColumnRenamed("key", "anchor").checkpoint()
    distinct = (seen.groupBy("anchor", "whole")
                .agg(F.min(F.struct(ROW, "start", "count")).alias("one"), F.count("*").alias("copies")))
    crowded = distinct.groupBy("anchor").agg((F.count("*") > RUNS_A_MERGE).alias("crowded"))
    wanted = (distinct.join(crowded, "anchor")
              .select(f"one.{ROW}", F.struct("anchor", "whole", "copies", "crowded", "one.start", "one.count").alias("run"))
              .groupBy(ROW).agg(F.collect_list("run").alias("runs")))
    run_type = "anchor long, whole long, copies long, crowded boolean, data binary"

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "whole", "copies", "crowded"]
        for batch in batches:
            for row in range(batch.num_rows):
                data = batch.column(TEXT)[row].as_py().encode()
                found = batch.column("runs")[row].values
                starts, counts = (found.field(n).to_pylist() for n in ("start", "count"))
                cut = pa.array([data[a:a + n + window - 1] for a, n in zip(starts, counts)], pa.binary())
                yield pa.RecordBatch.from_arrays([*[found.field(n) for n in names], cut], [*names, "data"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settled(held: list[tuple]) -> pa.RecordBatch:
            anchors, wholes, copies, data = zip(*held)
            marks = repeated_starts(list(data), np.array(copies), window)
            return pa.RecordBatch.from_arrays(
                [pa.array(anchors, pa.int64()), pa.array(wholes, pa.int64()),
                 pa.array([_spans(m) for m in marks], pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))],
                ["anchor", "whole", "spans"])

        held, size = [], 0
        for batch in batches:
            for run in zip(*(batch.column(n).to_pylist() for n in ("anchor", "whole", "copies", "data"))):
                if size >= MERGED_BYTES and run[0] != held[-1][0]:
                    yield settled(held)
                    held, size = [], 0
                held.append(run)
                size += len(run[3])
        if held:
            yield settled(held)

    def single(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
        for anchor, whole, data in zip(*(batch.column(n).to_pylist() for n in ("anchor", "whole", "data"))):
            array = np.frombuffer(data, np.uint8)
            at = np.arange(len(data) - window + 1)
            yield {"key": hash_bytes(array).stretch(at, at + window), "anchor": np.full(len(at), anchor),
                   "whole": np.full(len(at), whole), "a": at}

    fetched = rows.join(wanted, ROW).select(TEXT, "runs", REST).mapInArrow(fetch, run_type)
    merged = (fetched.where("not crowded").repartition(parts, "anchor").sortWithinPartitions("anchor")
              .mapInArrow(merge, "anchor long, whole long, spans array<struct<a: int, b: int>>")
              .select("anchor", "whole", F.explode("spans").alias("s")).select("anchor", "whole", "s.a", "s.b"))
    counted = (repeated_entries(fetched.where("crowded"), single, {"anchor": "int64", "whole": "int64", "a": "int32"}, parts)
               .select("anchor", "whole", "a", (F.col("a") + 1).alias("b")))
    # All windows of a run that has copies repeat.
    copied = fetched.where("crowded and copies > 1").select(
        "anchor", "whole", F.lit(0).alias("a"), (F.length("data") - window + 1).alias("b"))
    gone = (seen.join(merged.union(counted).union(copied), ["anchor", "whole"])
            .groupBy(ROW).agg(F.collect_list(F.struct((F.col("start") + F.col("a")).alias("a"),
                                                      (F.col("start") + F.col("b")).alias("b"))).alias("gone")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch, TEXT):
                texts, removed, spans = [], [], []
                for i in range(end - row):
                    raw = data[offsets[i]:offsets[i + 1]]
                    found = batch.column("gone")[row + i].values
                    if found is not None:
                        first, last = found.field("a").to_numpy(), found.field("b").to_numpy() + window - 1
                        n = len(raw) + 1
                        inside = np.cumsum(np.bincount(first, minlength=n) - np.bincount(last, minlength=n))[:-1] > 0
                        removed.append(int(inside.sum()))
                        spans.append(int(inside[0]) + int((inside[1:] & ~inside[:-1]).sum()))
                        raw = raw[~inside]
                    else:
                        removed.append(0)
                        spans.append(0)
                    texts.append(raw.tobytes() if as_bytes else raw.tobytes().decode("utf-8", "ignore"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts, pa.binary() if as_bytes else pa.string()), batch.column(REST).slice(row, end - row),
                     pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                    [TEXT, REST, "n_bytes", "n_removed", "n_spans"])

    found = {TEXT: "binary" if as_bytes else "string", REST: rows.schema[REST].dataType}
    cleaned = (rows.join(gone, ROW, "left").select(TEXT, REST, "gone")
               .mapInArrow(cut, shape(**found, n_bytes="long", n_removed="long", n_spans="long")))
    return restored(cleaned, documents.columns, text, ("n_bytes", "n_removed", "n_spans"))
