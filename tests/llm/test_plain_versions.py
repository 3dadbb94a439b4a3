"""Text and vector operators against plain versions on made-up rows with copies,
NULLs and columns of any name."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.llm.bpe import decode_ids, encode_texts, word_file
from shelfline.llm.html_text import default_model, extract_text, main_text
from shelfline.llm.jaccard_join import linked_texts
from shelfline.llm.line_dedup import remove_repeated_lines
from shelfline.llm.quality_rules import with_counts
from shelfline.llm.substring_dedup import remove_repeated_passages
from shelfline.llm.suffix_dedup import remove_repeated_strings
from shelfline.llm.vector_dedup import link_vectors

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)

    def words(n, letters="abcdefgh"):
        return ["".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(n)]

    shared, texts = words(60), [None, "", " \n ", "a B c", "A b C", "x " * 4000]
    for _ in range(50):
        text = words(rng.randint(1, 90))
        texts.append(" ".join(text))
        for _ in range(rng.randint(0, 3)):  # near copies around the limit
            text = text[:]
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = "Zz#!"
            texts.append(" ".join(text))
    texts += [" ".join(shared + words(rng.randint(1, 25))) for _ in range(40)]  # alike only in a common passage
    texts += ["\n".join(rng.choices(["one two", "", "three", " ", "four|five", "six"], k=rng.randint(1, 12))) for _ in range(60)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"a b": F.lit(1), "x-y": F.lit(None).cast("string")})


def test_near_copies(docs, rows):
    sets = {}
    for i, text in rows:
        w = re.findall(WORD, (text or "").lower())
        sets[i] = {tuple(w[a:a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in linked_texts(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets} and len(set(group.values())) < len(rows) - 30


def without_repeated_lines(texts):
    """Later windows of three worded lines go, in the order of the texts."""
    seen = set()
    for text in texts:
        lines = (text or "").split("\n")
        worded = [i for i, line in enumerate(lines) if re.search(WORD, line)]
        gone = set()
        for window in zip(worded, worded[1:], worded[2:]):
            key = tuple(lines[i] for i in window)
            gone |= set(window) if key in seen else set()
            seen.add(key)
        yield "\n".join(line for i, line in enumerate(lines) if i not in gone)


def test_repeated_lines(docs, rows):
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs).collect()}
    assert got == {i: text for (i, _), text in zip(rows, without_repeated_lines([t for _, t in rows]))}


def test_repeated_lines_in_copies_of_a_row(spark):
    table = spark.createDataFrame([(1, "a\nb\nc\nd")] * 3 + [(2, "x\nb\nc\nd")], "doc_id long, text string")
    assert Counter(tuple(r) for r in remove_repeated_lines(table).select("doc_id", "text").collect()) == {
        (1, "a\nb\nc\nd"): 1, (1, ""): 2, (2, "x"): 1}


def test_quality_counts(docs, rows):
    got = {r["doc_id"]: r["counts"] for r in with_counts(docs).collect()}
    for i, text in rows:
        text = text or ""
        w = re.findall(WORD, text)
        windows = Counter(tuple(w[a:a + 5]) for a in range(len(w) - 4))
        again = {a + k for a in range(len(w) - 4) if windows[tuple(w[a:a + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert tuple(got[i])[:5] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_linked_vectors(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(30, 12))
    values = centres[rng.integers(0, 30, 400)] + rng.normal(size=(400, 12)) * rng.choice([0, 0.1, 0.3], (400, 1))
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(400, dtype=bool)
    group = np.arange(400)
    while True:
        least = np.minimum(group, np.where(near, group, 400).min(axis=1))
        if (least == group).all():
            break
        group = least
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link_vectors(table).collect()}
    assert got == {i: (int(n), int(g)) for i, (n, g) in enumerate(zip(near.sum(axis=1), group))}


def test_columns_of_any_name(docs):
    for operator in (remove_repeated_passages, remove_repeated_strings, lambda d: decode_ids(encode_texts(d, word_file()), word_file()),
                     lambda d: extract_text(d.withColumnRenamed("text", "html"))):
        assert {"a b", "x-y"} <= set(operator(docs.where("doc_id < 9")).columns)


@pytest.mark.parametrize("link", ["<a name=x>", "<a href='/x'>", "<a href='/x'>y</a>"])
def test_open_links_keep_the_text(link):
    parts = "".join(f"<p>{link if n % 2 else ''}This is paragraph {n} of an article that goes on for some time.</p>" for n in range(4))
    page = f"<html><body><nav><a href='/'>Home</a></nav><article><h1>Heading</h1>{parts}</article></body></html>"
    assert len(main_text(page, default_model()).split("\n")) == 5
