"""Find which of very many 64-bit keys occur more than once.

Entries (a key and a few integers that say where it was seen) travel in packed
blocks: one binary value per bucket of keys instead of one row per entry, so a
shuffle of billions of entries costs little more than their bytes. A key that
is frequent within a block is settled there: one entry goes to the key's
bucket on behalf of all, and the others are spread evenly as already known to
repeat. No key, however hot, can therefore fill a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ENTRIES_A_BLOCK = 1 << 19

_BLOCK_SCHEMA = "bucket int, size int, entries binary"


def packed(column: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each value, all first bytes first: the upper
    bytes of small numbers then compress to nothing."""
    return column.view(np.uint8).reshape(len(column), -1)[:, :width].T.tobytes()


def unpacked(blob: bytes, at: int, size: int, width: int, kind: str) -> np.ndarray:
    """Undo ``packed`` for ``size`` values that begin at byte ``at``."""
    wide = np.zeros((size, np.dtype(kind).itemsize), np.uint8)
    wide[:, :width] = np.frombuffer(blob, np.uint8, size * width, at).reshape(width, size).T
    return wide.view(kind).ravel()


def _block_rows(entries: dict[str, np.ndarray], widths: list[int], buckets: int) -> pa.RecordBatch:
    """Pack entries by bucket. A last column tells what is known of each key:
    0 seen once here, 1 repeated, 2 repeated and sent only to be reported."""
    keys = entries["key"]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    known = np.zeros(len(keys), np.uint8)
    known[order[:-1][same]] = 1
    known[order[1:][same]] = 2
    target = (keys % np.uint64(buckets)).astype(np.int32)
    spread = order[1:][same]
    target[spread] = (np.arange(len(spread)) + target[0]) % buckets
    order = np.argsort(target, kind="stable")
    target = target[order]
    cuts = np.concatenate([[0], np.flatnonzero(target[1:] != target[:-1]) + 1, [len(target)]])
    columns = [np.ascontiguousarray(c[order]) for c in (keys // np.uint64(buckets), *list(entries.values())[1:], known)]
    blobs = [b"".join(packed(c[a:b], w) for c, w in zip(columns, widths)) for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(target[cuts[:-1]], pa.int32()), pa.array(np.diff(cuts), pa.int32()),
         pa.array(blobs, pa.binary())], ["bucket", "size", "entries"])


def repeated_entries(rows: DataFrame, produce: Callable[[pa.RecordBatch], Iterator[dict[str, np.ndarray]]],
                     fields: dict[str, str], partitions: int, key_bytes: int = 8) -> DataFrame:
    """Entries whose key occurs more than once among all that ``produce`` gives.

    ``produce`` turns a batch of ``rows`` into dicts of equally long arrays:
    ``key`` (uint64) and the given ``fields`` (name: numpy type, int32 or
    int64). The result has the fields and ``key``, a number that equal keys
    share though not the key itself. With fewer ``key_bytes`` the
    key is cut to so many bytes beside its bucket; a few entries may then be
    returned wrongly, never missed. A bucket
    is handled in memory: let ``partitions`` grow with the input.
    """
    buckets = partitions
    types = {"key": "<u8", **{k: np.dtype(v).str for k, v in fields.items()}, "known": "|u1"}
    widths = [key_bytes, *[np.dtype(v).itemsize for v in fields.values()], 1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []
        count = 0

        def joined() -> dict[str, np.ndarray]:
            return {k: np.concatenate([h[k].astype(types[k], copy=False) for h in held]) for k in ("key", *fields)}

        for batch in batches:
            for entries in produce(batch):
                if not len(entries["key"]):
                    continue
                held.append(entries)
                count += len(entries["key"])
                if count >= ENTRIES_A_BLOCK:
                    yield _block_rows(joined(), widths, buckets)
                    held, count = [], 0
        if count:
            yield _block_rows(joined(), widths, buckets)

    def settle(blocks: list[tuple[int, bytes]]) -> pa.RecordBatch | None:
        parts: dict[str, list[np.ndarray]] = {k: [] for k in types}
        for size, blob in blocks:
            at = 0
            for (name, kind), width in zip(types.items(), widths):
                parts[name].append(unpacked(blob, at, size, width, kind))
                at += size * width
        columns = {k: np.concatenate(v) for k, v in parts.items()}
        repeated = columns["known"] > 0
        asked = np.flatnonzero(columns["known"] < 2)
        keys = columns["key"][asked]
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        repeated[asked[order[1:][same]]] = True
        repeated[asked[order[:-1][same]]] = True
        if not repeated.any():
            return None
        return pa.RecordBatch.from_arrays([pa.array(columns["key"][repeated].view(np.int64)), *[pa.array(columns[k][repeated]) for k in fields]],
            ["key", *fields])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in batches:
            for b, size, blob in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if b != bucket and held:
                    if (out := settle(held)) is not None:
                        yield out
                    held = []
                bucket = b
                held.append((size, blob))
        if held and (out := settle(held)) is not None:
            yield out

    names = {"<i4": "int", "<i8": "long"}
    schema = "key long, " + ", ".join(f"{k} {names[types[k]]}" for k in fields)
    return (rows.mapInArrow(pack, _BLOCK_SCHEMA)
            .repartition(partitions, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(unpack, schema))


def partitions_for(df: DataFrame) -> int:
    """Shuffle partitions as the session sets them for its data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
