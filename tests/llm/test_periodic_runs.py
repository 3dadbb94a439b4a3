"""Periodic runs against a plain search for every period."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.llm.periodic_runs import collapse_periodic_runs, periodic_runs, run_digests


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i + period - start
                if i > start and length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_words(rng):
    """Made-up words: few or many different ones, with periodic stretches."""
    words = []
    for _ in range(rng.randint(1, 6)):
        letters = "ab" if rng.random() < 0.5 else "abcdefghijklmnop"
        unit = [rng.choice(letters) for _ in range(rng.randint(1, rng.choice([4, 12, 90])))]
        words += (unit * rng.randint(1, 9))[:rng.randint(1, 400)]
    return words


def test_runs_of_many_texts_at_once():
    rng = random.Random(3)
    texts = [made_words(rng) for _ in range(400)] + [[], ["a"] * 23, ["a"] * 24, list("abcdefghij") * 3, list("abcdefghij") * 2 + list("abcdefghi")]
    numbers = np.array([ord(w) for t in texts for w in t], np.int64)
    first = np.cumsum([0, *map(len, texts)])
    got = [[] for _ in texts]
    for text, *run in periodic_runs(numbers, first).tolist():
        got[text].append(tuple(run))
    assert got == [plain_runs(t) for t in texts] and sum(map(len, got)) > 300


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [" ".join(made_words(rng)) for _ in range(60)]
    return list(enumerate([None, "", " \n\t", "one", "é  ü\n" * 40, "x" * 90_000 + " y" * 50, *texts, texts[0]]))


def test_collapsed_texts(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"runs": F.lit("x"), "a b": F.lit(1)})
    found = collapse_periodic_runs(table)
    assert found.columns == ["doc_id", "text", "a b", "n_words", "runs"]
    got = {r["doc_id"]: r for r in found.collect()}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        gone = {w for s, n, p in runs for w in range(s + p, s + n)}
        assert [tuple(r) for r in got[i]["runs"]] == runs and got[i]["n_words"] == len(words)
        assert got[i]["text"] == " ".join(w for at, w in enumerate(words) if at not in gone)


def test_most_repeated_run(spark, rows):
    found = {r["doc_id"]: r for r in run_digests(collapse_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert tuple(found[0])[:6] == (0, 0, None, None, None, None)
    assert tuple(found[4])[:6] == (4, 1, 0, 80, 2, 40000)
    for i, text in rows:
        if runs := plain_runs((text or "").split()):
            start, length, period = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]))
            assert tuple(found[i])[1:6] == (len(runs), start, length, period, 1000 * length // period)


def test_empty_table(spark):
    assert run_digests(collapse_periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_texts_that_come_alone():
    rng = random.Random(7)
    texts = [[], ["a"], list("abcdefghijklmnopqrstuvwxyz"), *([rng.choice("abcdefghijklmnop") for _ in range(rng.randint(1, 40))] for _ in range(200)), *(made_words(rng) for _ in range(200))]
    for text in texts:
        found = periodic_runs(np.array([ord(w) for w in text], np.int64), np.array([0, len(text)]))
        assert [tuple(run) for _, *run in found.tolist()] == plain_runs(text)


def test_batches_of_one_row(spark, rows):
    table = spark.createDataFrame([*rows, (len(rows), "no word comes again")], "doc_id long, text string")
    together = run_digests(collapse_periodic_runs(table)).orderBy("doc_id").collect()
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        assert run_digests(collapse_periodic_runs(table)).orderBy("doc_id").collect() == together
    finally:
        spark.conf.set(setting, before)
