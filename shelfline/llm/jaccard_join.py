"""Near-duplicate texts by the Jaccard similarity of their word shingles.

Shingles are ordered from rare to frequent by a counter table of fixed size.
Two texts with n shingles or more and a similarity of t share o >= t * n of them,
and then the first n - o + m of each in that order have m in common. For the
smaller text even o >= 2t / (1 + t) * n holds, so of the longer prefix only an
early part can be met by larger texts. A passage that many texts share stays out
of it unless it makes up so much of them that they are similar indeed. A text
raises its m as long as the pairs it saves from verification outweigh the longer
prefix, both estimated from the counters. Pairs are verified on their full sets.

Where many texts share a shingle, they are first compared with one of them, their
hub, and then looked up among each other by what they do not share with it.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import run_dir, shared_dir
from .components import components
from .counters import summed_counters
from .repeats import packed, partitions_for, repeated_entries, unpacked
from .rows import REST, ROW, TEXT, keyed, restored, tells_apart
from .text_bytes import Hashed, hash_bytes, mix, owners, text_slices, word_bounds

SHINGLE = 5
COUNTERS = 1 << 20
#: Texts of a shingle beyond which they meet at a hub.
CROWD = 8
#: Differences from its hub that a text must share with another, if so many are sure.
MATCHES = 3
#: Bytes of each shingle's hash in the full sets.
SET_BYTES = 6
#: Tasks that the partners of one text may be spread over.
SITES = 1024
#: Cost of verifying a candidate, in entries of a longer prefix.
VERIFYING = 50.0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and where each text's
    begin, with their number last. A text of fewer words is one shingle."""
    starts, ends, first = word_bounds(data, offsets)
    words = Hashed(hash_bytes(_LOWER[data]).stretch(starts, ends))
    owner, sizes = owners(first), np.diff(first)
    at = np.arange(len(owner))
    length = np.minimum(sizes, SHINGLE)[owner]
    at = np.flatnonzero((at + length <= first[1:][owner]))
    hashes, owner = words.stretch(at, at + length[at]), owner[at]
    order = np.argsort(hashes)
    # Few texts fit in a slice, and 16-bit numbers sort in linear time.
    few = len(offsets) <= 1 << 16
    order = order[np.argsort(owner[order].astype(np.uint16) if few else owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def _counted(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_slices(batch, TEXT):
        yield (shingle_sets(data, offsets)[0] % np.uint64(COUNTERS)).astype(np.int64)


def prefix(hashes: np.ndarray, counters: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int, int]:
    """The shingles that a text is looked up by, how many it must share and how
    many of the first ones larger texts can meet."""
    n = len(hashes)
    seen = counters[(hashes % np.uint64(COUNTERS)).astype(np.int64)]
    # Counters within the usual load do not tell shingles apart; their hash does.
    level = np.log2(np.maximum(seen / usual, 1)).astype(np.int64)
    ranked = np.argsort(mix(hashes) >> np.uint64(6) | level.astype(np.uint64) << np.uint64(58))
    shortest = n - -(-percent * n // 100)
    partners = np.cumsum(np.maximum(seen[ranked] - usual, 0) + 1)
    shared = np.arange(1, n - shortest + 1)
    found = partners[shortest:]
    # At most found / m texts can share m of the prefix's shingles with this one.
    m = int(np.argmin(found + shortest + shared + VERIFYING * found / shared)) + 1
    early = n - -(-2 * percent * n // (100 + percent)) + m
    return hashes[ranked[:shortest + m]], m, min(early, shortest + m)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch, TEXT):
            hashes, first = shingle_sets(data, offsets)
            hashes >>= np.uint64(64 - 8 * SET_BYTES)
            blobs = [packed(hashes[a:b], SET_BYTES) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(ROW).slice(row, end - row), pa.array(blobs, pa.binary())],
                                             [ROW, "shingles"])


def _beside(pairs: DataFrame, sets: DataFrame,
            compared: Callable[[np.ndarray, np.ndarray], tuple], columns: str) -> DataFrame:
    """The pairs (a, b) with what ``compared`` finds for b's set and a's, as the
    given ``columns`` (names and types).

    Sets meet at sites: b's goes once to each site at which it has partners, and
    the partners of one b are spread over ``SITES`` of them.
    """
    schema = T.StructType.fromDDL(f"a long, b long, {columns}")
    arrow = to_arrow_schema(schema)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        middle = np.zeros(0, np.uint64)
        for batch in batches:
            kept, found = [], []
            for a, b, blob in zip(batch.column(ROW).to_pylist(), batch.column("b").to_pylist(), batch.column("shingles")):
                blob = blob.as_buffer()
                one = unpacked(blob, 0, len(blob) // SET_BYTES, SET_BYTES, "<u8")
                kept.append(a != b)
                if a == b:
                    middle = one
                    continue
                found.append(compared(middle, one))
            pairs = pa.RecordBatch.from_arrays([batch.column(ROW), batch.column("b")], ["a", "b"]).filter(pa.array(kept, pa.bool_()))
            added = [pa.array([f[i] for f in found], field.type) for i, field in enumerate(list(arrow)[2:])]
            yield pa.RecordBatch.from_arrays([*pairs.columns, *added], arrow.names)

    pairs = pairs.select(F.col("a").alias(ROW), "b", F.pmod(F.xxhash64("a"), F.lit(SITES)).alias("site"))
    middles = pairs.select(F.col("b").alias(ROW), "b", "site").distinct()
    return (pairs.union(middles).join(sets, ROW)
            .repartition(partitions_for(pairs), "b", "site")
            .sortWithinPartitions("b", "site", F.col(ROW) != F.col("b"))
            .select(ROW, "b", "shingles").mapInArrow(meet, schema))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""
    def similar(one: np.ndarray, other: np.ndarray) -> tuple[bool]:
        both = np.sort(np.concatenate([one, other]), kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        return (100 * common >= percent * (len(both) - common),)

    return _beside(pairs, sets, similar, "linked boolean").where("linked").select("a", "b")


def difference_prefix(hub: np.ndarray, one: np.ndarray, percent: int) -> tuple[bool, int, np.ndarray]:
    """Whether a set is linked to its hub, how many shingles it must share with
    another set of that hub, and those that it is looked up by.

    Let d(x) be the shingles that only one of x and the hub h has. Two sets x and
    y are linked if they differ in at most c * (|x| + |y|) shingles, with
    c = (1 - t) / (1 + t), so d(x) and d(y) share half of
    |d(x)| - c|x| + |d(y)| - c|y| or more. |d(y)| - c|y| is never below -c|h|, and
    above c|h| if y is not linked to the hub. Unless both are linked to it, d(x)
    and d(y) thus share a shingle or more, also among their first ones in a common order.
    """
    both = np.sort(np.concatenate([hub, one]), kind="stable")
    same = both[1:] == both[:-1]
    common = int(same.sum())
    linked = 100 * common >= percent * (len(both) - common)
    alone = np.ones(len(both), bool)
    alone[1:] &= ~same
    alone[:-1] &= ~same
    differing = both[alone]
    size = len(one) - len(hub) if linked else len(one) + len(hub)
    shared = max(1, -(-((100 + percent) * len(differing) - (100 - percent) * size) // (2 * (100 + percent))))
    # What copies add is rarer than what they leave out.
    left_out = np.isin(differing, hub)
    ranked = np.concatenate([differing[~left_out], differing[left_out]])
    least = min(shared, MATCHES)
    return linked, least, ranked[:max(len(differing) - shared + least, 0)].view(np.int64)


def _spokes(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Texts a with their hubs b and the prefix of their differences. ``far`` is
    (100 + percent) * (|d(a)| - c|a|), in the terms of ``difference_prefix``, and
    no text of the hub has less than ``-reach``."""
    def spoke(hub: np.ndarray, one: np.ndarray) -> tuple[bool, int, np.ndarray, int, int, int]:
        differing = len(np.setxor1d(hub, one, assume_unique=True))
        far = (100 + percent) * differing - (100 - percent) * len(one)
        return *difference_prefix(hub, one, percent), differing, far, (100 - percent) * len(hub)

    return _beside(pairs, sets, spoke, "linked boolean, least int, keys array<long>, differing int, far long, reach long")


def _fit(one: Column, other: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(one, other) >= percent * F.greatest(one, other)


def _with_partners(live: DataFrame, percent: int) -> DataFrame:
    """Keys of texts that share enough of their prefix with texts of fitting size.

    Sizes fall into classes so wide that partners are at most one class apart.
    Of two partners the smaller one has the shingle early.
    """
    width = max(math.log(100 / percent), 0.1) * (1 + 1e-9)
    live = live.withColumn("class", F.floor(F.log("n_shingles") / width))
    classes = (live.groupBy("key", "class").agg(F.min("least").alias("claim"), F.count("*").alias("times"), F.max("early").alias("early"))
               .groupBy("key").agg(F.collect_list(F.struct("class", "claim", "times", "early")).alias("classes")))
    near = F.filter("classes", lambda c: ((c["class"] == F.col("class") - 1) & c["early"])
                    | ((c["class"] == F.col("class") + 1) & F.col("early"))
                    | ((c["class"] == F.col("class")) & (c["times"] > 1) & c["early"]))
    # A partner that needs fewer shared shingles than a text itself may still claim it.
    claim = F.array_min(F.transform("near", lambda c: c["claim"]))
    return (live.join(classes, "key").select(ROW, "least", near.alias("near")).where(F.size("near") > 0)
            .groupBy(ROW).agg(F.count("*").alias("found"), F.min(F.least("least", claim)).alias("claim"))
            .where("found >= claim").select(ROW))


def _crowded(live: DataFrame) -> DataFrame:
    """Rows of the shingles that many texts have."""
    keys = live.groupBy("key").agg(F.count("*").alias("texts")).where(F.col("texts") > CROWD).select("key")
    return live.join(keys, "key", "left_semi")


def _hub_pairs(live: DataFrame, percent: int) -> DataFrame:
    """At most one pair (a, b) for each text a: with the hub of fitting size that
    most of its shingles name. A shingle's hub is the most usual of its texts,
    from which copies of a text differ least, and each in its own way. Texts whose
    hub has one itself go to that one, so that a large group meets at one text."""
    hub = F.struct((-F.col("usual")).alias("order"), F.col(ROW).alias("b"), F.col("n_shingles").alias("n"),
                   F.col("least").alias("claim"))
    hubs = live.groupBy("key").agg(F.min(hub).alias("hub"))
    pairs = (live.join(hubs, "key").where(F.col("hub.b") != F.col(ROW)).where(_fit(F.col("n_shingles"), F.col("hub.n"), percent))
             .groupBy(F.col(ROW).alias("a"), "hub.b")
             .agg(F.count("*").alias("shared"), F.min(F.least("least", "hub.claim")).alias("least"))
             .where("shared >= least")
             .groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b"))).checkpoint()
    above = pairs.select(F.col("a").alias("b"), F.col("b").alias("above"))
    return pairs.join(above, "b", "left").select("a", F.coalesce("above", "b").alias("b"))


def _pairs_at_hubs(spokes: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts with the same hub, not both linked to it, that share
    enough of the shingles in which they differ from it.

    The farther two texts are from their hub, the more differences they must
    share. A shared one counts only if so many can follow it in both.
    """
    scale = 2 * (100 + percent)
    entries = (spokes.select("a", "b", "linked", "least", "differing", "far", "reach", F.posexplode("keys").alias("at", "key"))
               .withColumn("left", F.col("differing") - F.col("at")))
    # One text of each pair is not linked to the hub, so it is farther than the reach.
    others = (entries.where(scale * (F.col("left") + F.col("least") - 1) > F.col("far") + F.col("reach"))
              .select(F.col("a").alias("other"), "b", F.col("linked").alias("other_linked"), F.col("least").alias("claim"),
                      F.col("far").alias("other_far"), F.col("left").alias("other_left"), "key"))
    follow = F.least("left", "other_left") + F.least("least", "claim") - 1
    return (entries.where("not linked").join(others, ["b", "key"]).where("other_linked or a < other")
            .where(scale * follow >= F.col("far") + F.col("other_far"))
            .groupBy("a", F.col("other").alias("b"))
            .agg(F.count("*").alias("shared"), F.min(F.least("least", "claim")).alias("least"))
            .where("shared >= least").select("a", "b"))


def _pairs_between(live: DataFrame, percent: int) -> DataFrame:
    """All pairs of texts in different groups that share enough of their
    prefixes. Shingles known to one group only are passed over, and texts of
    a shingle's largest group only meet those outside it."""
    groups = live.groupBy("key", "part").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.count("*").alias("parts"), F.max_by("part", F.struct("n", "part")).alias("largest"))
    live = (live.join(groups.where("parts > 1").select("key", "largest"), "key")
            .select("key", "early", ROW, "part", "least", "n_shingles", (F.col("part") != F.col("largest")).alias("outside"))
            .checkpoint())
    a, b = (live.select("key", "early", "outside", *[F.col(c).alias(f"{c}_{side}") for c in (ROW, "part", "least", "n_shingles")])
            for side in "ab")
    a = a.where("early")
    smaller = F.struct("n_shingles_a", f"{ROW}_a") < F.struct("n_shingles_b", f"{ROW}_b")

    def met(a: DataFrame, b: DataFrame) -> DataFrame:
        return (a.drop("early", "outside").join(b.drop("early", "outside"), "key").where("part_a != part_b").where(smaller)
                .where(_fit(F.col("n_shingles_a"), F.col("n_shingles_b"), percent)))

    return (met(a.where("outside"), b).union(met(a.where("not outside"), b.where("outside")))
            .groupBy(F.col(f"{ROW}_a").alias("a"), F.col(f"{ROW}_b").alias("b"))
            .agg(F.count("*").alias("shared"), F.min(F.least("least_a", "least_b")).alias("least"))
            .where("shared >= least").select("a", "b"))


def _grouped(rows: DataFrame, percent: int) -> DataFrame:
    """(row_key, n_shingles, component_id) for keyed rows.

    Texts with equal sets are taken once. Each is first compared with the text
    that most of its shingles point to, which joins large groups by one link a
    member; then all pairs between different groups that share enough.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    parts = partitions_for(rows)
    texts = rows.select(ROW, TEXT)
    counters = summed_counters(texts, _counted, COUNTERS)
    seen, usual = spark.sparkContext.broadcast(counters), max(1.0, float(counters.mean()))

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch, TEXT):
                hashes, begin = shingle_sets(data, offsets)
                whole, sizes = Hashed(hashes).stretch(begin[:-1], begin[1:]), np.diff(begin)
                sums = np.concatenate([[0], np.cumsum(seen.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)])])
                known = (sums[begin[1:]] - sums[begin[:-1]]) / np.maximum(sizes, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(ROW).slice(row, end - row), pa.array(sizes), pa.array(whole.view(np.int64)), pa.array(known)],
                    [ROW, "n_shingles", "whole", "usual"])

    sets = texts.mapInArrow(summaries, f"{ROW} long, n_shingles long, whole long, usual double").checkpoint()
    first = sets.where("n_shingles > 0").groupBy("whole", "n_shingles").agg(
        F.min(ROW).alias("first"), F.max("usual").alias("usual")).checkpoint()

    def prefixes(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
        keys = batch.column(ROW).to_numpy()
        for row, end, data, offsets in text_slices(batch, TEXT):
            hashes, begin = shingle_sets(data, offsets)
            found = [prefix(hashes[a:b], seen.value, usual, percent) for a, b in zip(begin[:-1], begin[1:]) if b > a]
            owner = keys[row:end][np.diff(begin) > 0]
            if found:
                sizes = [len(h) for h, _, _ in found]
                early = np.concatenate([np.arange(len(h)) < e for h, _, e in found])
                yield {"key": np.concatenate([h for h, _, _ in found]), ROW: np.repeat(owner, sizes),
                       "least": np.repeat([m for _, m, _ in found], sizes) * 2 + early}

    live = (repeated_entries(texts, prefixes, {ROW: "int64", "least": "int32"}, parts, key_bytes=6)
            .withColumns({"early": F.col("least") % 2 == 1, "least": F.floor(F.col("least") / 2).cast("int")})
            .join(first.select(F.col("first").alias(ROW), "n_shingles"), ROW)).checkpoint()
    enough = _with_partners(live, percent).checkpoint()
    # A text is the more usual, the more often its shingles occur.
    live = live.join(enough.join(first.select(F.col("first").alias(ROW), "usual"), ROW), ROW).checkpoint()
    # Bucketed by text, the sets stay in place each time that pairs are verified.
    table = f"shingle_sets_{uuid.uuid4().hex}"
    (texts.join(enough, ROW).mapInArrow(_sets, f"{ROW} long, shingles binary").repartition(parts, ROW)
     .write.bucketBy(parts, ROW).option("path", run_dir(spark, "shingles")).saveAsTable(table))
    whole = spark.table(table)

    # Texts of a crowd meet their hub, and each other by how they differ from it.
    spokes = _spokes(_hub_pairs(_crowded(live), percent), whole, percent).checkpoint()
    part = (spokes.select(F.col("a").alias(ROW), F.col("b").alias("part"))
            .union(spokes.select("b", "b").distinct()).groupBy(ROW).agg(
                F.coalesce(F.max(F.when(F.col("part") == F.col(ROW), F.col(ROW))), F.max("part")).alias("part")))
    grouped = live.join(part, ROW, "left").withColumn("part", F.coalesce("part", ROW))
    pairs = _pairs_at_hubs(spokes, percent).union(_pairs_between(grouped, percent)).distinct()
    links = spokes.where("linked").select("a", "b").union(_verified(pairs, whole, percent))
    groups = components(links)
    spark.sql(f"DROP TABLE {table}")

    # Sets, then texts with that set, then the smallest key of each group.
    of_set = first.join(groups, F.col("id") == F.col("first"), "left").select(
        "whole", "n_shingles", F.coalesce("component_id", "first").alias("component_id"))
    return (sets.join(of_set, ["whole", "n_shingles"], "left")
            .select(ROW, "n_shingles", F.coalesce("component_id", ROW).alias("component_id")).distinct())


def linked_texts(documents: DataFrame, percent: int = 75, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Groups of texts linked by Jaccard similarity of at least ``percent``.

    A text's set holds its distinct runs of five words, lower-cased from A to
    Z; a shorter text is one run and a text without words, or NULL, has none
    and links with nothing. Returns for each row all columns of the input but
    the text, ``n_shingles`` and ``component_id``, the smallest key that links
    lead to, itself included. Rows that repeat a key stay texts of their own;
    a group in which every key is NULL has a NULL ``component_id``.
    """
    by_key = tells_apart(documents, key)
    rows = keyed(documents, text, key, by_key)
    others = [F.col(f"{REST}.`{c}`").alias(c) for c in documents.columns
              if c not in (text, "n_shingles", "component_id")]
    grouped = rows.select(ROW, REST).join(_grouped(rows, percent), ROW)
    if not by_key and key in documents.columns:
        grouped = grouped.withColumnRenamed("component_id", "group")
        own = F.col(f"{REST}.`{key}`")
        own = own.cast("long") if dict(documents.dtypes)[key] in ("tinyint", "smallint", "int") else own
        grouped = grouped.join(grouped.groupBy("group").agg(F.min(own).alias("component_id")), "group")
    return grouped.select(*others, "n_shingles", "component_id")


def one_of_each(documents: DataFrame, percent: int = 75, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents without all but the first, by key, of each linked group.
    NULL keys come last. Of rows equal in all columns one stays. NULL texts
    become empty."""
    by_key = tells_apart(documents, key)
    rows = keyed(documents, text, key, by_key)
    groups = _grouped(rows, percent)
    if by_key or key not in documents.columns:
        first = groups.where(F.col("component_id") == F.col(ROW)).select(ROW)
    else:
        own = F.col(f"{REST}.`{key}`")
        first = (rows.select(ROW, own.alias("own")).join(groups, ROW).groupBy("component_id")
                 .agg(F.min(F.struct(F.col("own").isNull().alias("last"), "own", ROW)).alias("first")).select(f"first.{ROW}"))
    return restored(rows.join(first, ROW).dropDuplicates([ROW]), documents.columns, text)
