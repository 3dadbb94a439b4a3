"""Quality rules whose cutoffs keep a proven limit on wrongly rejected text.

Each rule compares one share (symbols, capitals, stuttered words, ...) with a
cutoff. Labelled documents choose the cutoffs, for every stratum by itself: a
cutoff may be used only if an exact binomial test shows that it rejects at most
``max_false_rejection`` of the good documents. The tests of a rule run from the
loosest cutoff to the strictest and stop at the first that fails, so they need
no correction among themselves; the error level is divided by the number of
rules and strata. Strata with too few good documents for any such proof are
pooled, and the limit of their shared cutoffs holds for the pool as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, functions as F

from .rows import shape
from .text_bytes import Hashed, hash_bytes, mix, owners, runs_covered, text_slices, word_bounds

CUTOFFS = (0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_stutters", "n_exclamations")
#: Rule name: the counts whose quotient it compares with its cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "exclamations": ("n_exclamations", "word_chars"),
    "stutters": ("n_stutters", "n_words"),
    "dup_lines": ("n_dup_lines", "n_lines"),
    "repeat_words": ("n_repeat_words", "n_words"),
}

#: Stands for every stratum without cutoffs of its own.
POOLED = None

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))


def _count_slice(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    n = len(offsets) - 1

    def per_text(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    starts, ends, first = word_bounds(data, offsets)
    hashed = hash_bytes(data)
    words = hashed.stretch(starts, ends)
    owner = owners(first)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    in_words = np.bincount(owner, chars[ends] - chars[starts], n).astype(np.int64)

    windows = np.flatnonzero(np.arange(len(owner)) + 5 <= first[1:][owner])
    keys = mix(Hashed(words).stretch(windows, windows + 5) + owner[windows].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    repeats = np.bincount(owner[runs_covered(windows[twice], 5, len(owner))], minlength=n)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.concatenate([line_starts[1:], [len(data)]]), len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_ends) else line_ends
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_owner = np.searchsorted(offsets, line_starts, side="right") - 1
    lines = np.bincount(line_owner, minlength=n)
    distinct = np.unique(mix(hashed.stretch(line_starts, line_ends) + line_owner.astype(np.uint64)),
                         return_index=True)[1]
    stutter = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))
    return [np.diff(first), in_words, per_text(_SYMBOL[data]), lines - np.bincount(line_owner[distinct], minlength=n),
            repeats, lines, per_text(_CAPITAL[data]), np.bincount(owner[stutter], minlength=n),
            per_text(data == ord("!"))]


def with_counts(documents: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add a struct column ``counts`` with what the rules look at.

    Words are runs of characters other than spaces, tabs and line ends; a NULL
    text has none. Repeated words lie in a window of five words that the text
    holds at least twice. Lines count if they hold a word.
    """
    columns = [c for c in documents.columns if c != "counts" and (keep_text or c != text)]
    source = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                              F.col(f"`{text}`").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch):
                counted = pa.StructArray.from_arrays(
                    [pa.array(np.asarray(c, np.int64)) for c in _count_slice(data, offsets)], list(COUNTS))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), counted], ["row", "counts"])

    return (source.mapInArrow(count, shape(row=source.schema["row"].dataType, counts=shape(**dict.fromkeys(COUNTS, "long"))))
            .select(*[F.col(f"row.`{c}`").alias(c) for c in columns], "counts"))


def _share(rule: str) -> F.Column:
    part, whole = RULES[rule]
    return F.col(f"counts.{part}") / F.greatest(F.col(f"counts.{whole}"), F.lit(1))


def at_most(lost: int, good: int, limit: float, level: float) -> bool:
    """Whether losing ``lost`` of ``good`` documents proves, at the error level,
    that the true rate is below ``limit`` (exact one-sided binomial test)."""
    if good <= 0 or lost / good >= limit:
        return False
    logs = [math.lgamma(good + 1) - math.lgamma(i + 1) - math.lgamma(good - i + 1)
            + i * math.log(limit) + (good - i) * math.log1p(-limit) for i in range(lost + 1)]
    top = max(logs)
    return top + math.log(sum(math.exp(x - top) for x in logs)) <= math.log(level)


def choose_cutoffs(counted: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id",
                   max_false_rejection: float = 0.02, level: float = 0.05) -> dict[str | None, dict[str, float]]:
    """Certified cutoffs by stratum and rule, from every labelled document.

    ``labels`` has the key and ``quality`` (1 good, 0 bad; others are ignored).
    Of the cutoffs that pass, a rule takes the loosest that still rejects as
    many bad documents as the strictest; one that rejects no bad document is
    left out. Strata are few by nature (languages, say): only their counts
    reach the driver.

    Strata with too few good documents to prove anything share the cutoffs
    under ``POOLED``; the next smallest join them until the pool has enough.
    If none is that small, these cutoffs come from all strata together and
    serve those without labels.
    """
    marked = counted.select(F.col(key).alias("k"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("s"),
                            *[_share(r).alias(r) for r in RULES])
    judged = (labels.where(F.col("quality").isin(0, 1) & F.col(key).isNotNull())
              .groupBy(F.col(key).alias("k")).agg(F.min("quality").alias("quality")))
    over = [F.count_if((F.col("quality") == q) & (F.col(r) > c)).alias(f"{r}_{i}_{q}")
            for r in RULES for i, c in enumerate(CUTOFFS) for q in (0, 1)]
    found = marked.join(judged, "k").groupBy("s").agg(F.count_if(F.col("quality") == 1).alias("good"), *over).collect()
    found.sort(key=lambda row: (row["good"], row["s"]))
    level /= len(RULES) * (len(found) + 1)

    def provable(rows: list[Row]) -> bool:
        return at_most(0, sum(row["good"] for row in rows), max_false_rejection, level)

    def certified(rows: list[Row]) -> dict[str, float]:
        cutoffs, good = {}, sum(row["good"] for row in rows)
        for rule in RULES:
            passed = []
            for i, cutoff in enumerate(CUTOFFS):
                if not at_most(sum(row[f"{rule}_{i}_1"] for row in rows), good, max_false_rejection, level):
                    break
                passed.append((sum(row[f"{rule}_{i}_0"] for row in rows), cutoff))
            most = max((caught for caught, _ in passed), default=0)
            if most:
                cutoffs[rule] = next(cutoff for caught, cutoff in passed if caught == most)
        return cutoffs

    pool: list[Row] = []
    while found and (not provable(found[:1]) or (pool and not provable(pool))):
        pool.append(found.pop(0))
    return {row["s"]: certified([row]) for row in found} | {POOLED: certified(pool or found)}


def judge(counted: DataFrame, cutoffs: dict[str | None, dict[str, float]], stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` (under ten words, or over a fifth of them repeated)
    and ``kept``. A stratum without cutoffs of its own takes the pooled ones."""
    words, repeats = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    rejected, own = F.lit(False), F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    for name, rules in cutoffs.items():
        here = ~own.isin([n for n in cutoffs if n is not POOLED]) if name is POOLED else own == name
        for rule, cutoff in rules.items():
            rejected = rejected | (here & (_share(rule) > cutoff))
    failed = (words < 10) | (100 * repeats > 20 * words)
    return counted.withColumns({"base_failed": failed, "kept": ~failed & ~rejected})


def judged_documents(documents: DataFrame, labels: DataFrame, keep_text: bool = False) -> DataFrame:
    """Documents with their counts and verdict, cutoffs chosen from the labels."""
    slim = documents.select("doc_id", "lang", "text")
    cutoffs = choose_cutoffs(with_counts(slim, keep_text=False), labels)
    return judge(with_counts(documents, keep_text=keep_text), cutoffs)
