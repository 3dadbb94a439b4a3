"""The text operators against brute force on small rows with odd cases."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.llm import suffix_dedup
from shelfline.llm.bpe import WordCoder, decode_ids, encode_texts, word_file
from shelfline.llm.html_text import default_model, main_text, parse
from shelfline.llm.jaccard_join import linked_texts, one_of_each
from shelfline.llm.labelled_pages import labelled_pages
from shelfline.llm.language_id import identify, train
from shelfline.llm.line_dedup import remove_repeated_lines
from shelfline.llm.packing import combinations, pack_documents
from shelfline.llm.quality_rules import at_most, judged_documents
from shelfline.llm.substring_dedup import remove_repeated_passages
from shelfline.llm.suffix_dedup import remove_repeated_strings
from shelfline.llm.vector_dedup import link_vectors

WORD = r"[^\x20\x09-\x0D]+"


def made_text(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeé"), rng.integers(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: NULL, empty, short, periodic, copies and shared passages."""
    shared = made_text(1, 90)
    texts = [None, "", "  \n ", "one two", "la " * 700, made_text(2, 300), made_text(2, 300), shared,
             f"{made_text(3, 50)} {shared} {made_text(4, 60)}", f"{shared}\n{made_text(5, 20)}",
             f"{made_text(6, 40)}\nx y\nz\nq w\n{made_text(7, 9)}", f"{made_text(8, 30)}\nx y\nz\n\nq w\nend", made_text(2, 290)]
    return [(i, t, "en") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns named like results must not disturb them.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("n_removed", F.lit("x"))


def covered(units, window):
    seen = Counter(tuple(u[i:i + window]) for u in units for i in range(len(u) - window + 1))
    for u in units:
        gone = [False] * len(u)
        for i in range(len(u) - window + 1):
            if seen[tuple(u[i:i + window])] > 1:
                gone[i:i + window] = [True] * window
        yield gone


def test_repeated_passages(docs, rows):
    units = [re.findall(WORD, t or "") for _, t, _ in rows]
    want = {i: (" ".join(w for w, g in zip(u, gone) if not g), sum(gone))
            for (i, _, _), u, gone in zip(rows, units, covered(units, 35))}
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_repeated_passages(docs).collect()}
    assert got == want and sum(n for _, n in want.values()) > 0


@pytest.mark.parametrize("runs_a_merge", [2000, 0])
def test_repeated_strings(docs, rows, monkeypatch, runs_a_merge):
    monkeypatch.setattr(suffix_dedup, "RUNS_A_MERGE", runs_a_merge)
    units = [(t or "").encode() for _, t, _ in rows]
    want = {i: bytes(b for b, g in zip(u, gone) if not g) for (i, _, _), u, gone in zip(rows, units, covered(units, 400))}
    got = {r["doc_id"]: bytes(r["text"]) for r in remove_repeated_strings(docs, as_bytes=True).collect()}
    assert got == want


def test_repeated_lines(docs):
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs).collect()}
    assert "x y\nz\nq w" in got[10]
    assert got[11].endswith("\n\nend") and "x y" not in got[11]
    assert got[0] == "" and got[2] == "  \n "


def test_near_copies(docs, rows):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in linked_texts(docs).collect()}
    assert got[0] == (0, 0) and got[1] == (0, 1) and got[3] == (1, 3)
    assert got[5][1] == got[6][1] == got[12][1] == 5
    assert got[7][1] == 7 and got[8][1] == 8
    assert {r["doc_id"] for r in one_of_each(docs).collect()} == {i for i, (_, c) in got.items() if i == c}


def test_near_copies_with_doubtful_keys(spark):
    """Made-up texts under a repeated key and NULL keys."""
    one, two, three = (made_text(seed, 200) for seed in (1, 2, 3))
    table = spark.createDataFrame(
        [(7, one), (3, one + " end"), (None, one + " stop"), (5, two), (5, two + " end"), (4, "alone"), (4, three),
         (None, "no key"), (9, three + " end")], "doc_id int, text string")
    got = Counter((r["doc_id"], r["component_id"]) for r in linked_texts(table).collect())
    assert got == Counter([(7, 3), (3, 3), (None, 3), (5, 5), (5, 5), (4, 4), (4, 4), (None, None), (9, 4)])
    kept = Counter(r["doc_id"] for r in one_of_each(table).collect())
    assert kept == Counter([3, 5, 4, 4, None])


def test_empty_tables(docs):
    none = docs.where("false")
    for operator in (remove_repeated_passages, remove_repeated_strings, remove_repeated_lines, linked_texts):
        assert operator(none).count() == 0
    assert pack_documents(none, word_file()).count() == 0


def test_coding_matches_the_library():
    from tokenizers import Tokenizer
    library, own = Tokenizer.from_file(word_file()), WordCoder(word_file())
    texts = ["", " \n", "Hello  WÖRLD's 12", "a<|endoftext|>b <|x", "ΑΣ. İx ﬁ é", "x\x1cy\x85z", "ab" * 200, "漢字 😀"]
    for text, ids in zip(texts, own.encode(texts)):
        ids = np.frombuffer(ids, "<u4")
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_coding_on_tables(docs):
    got = {r["doc_id"]: r for r in decode_ids(encode_texts(docs, word_file()), word_file()).collect()}
    assert got[0]["ids"] == [] and got[0]["text"] == "" and got[3]["text"] == "one</w> two</w>"


def test_packing(docs):
    found = pack_documents(docs, word_file(), size=64).collect()
    filled = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64
    # A dozen rests cannot always fill their sequences, but they need no more than one extra.
    assert len(filled) <= -(-sum(filled.values()) // 64) + 1
    assert combinations({7: 2, 3: 2, 5: 4}, 10) == [(2, {3: 1, 7: 1}), (2, {5: 2})]


def test_quality_rules(spark):
    assert at_most(0, 500, 0.02, 0.05) and not at_most(0, 100, 0.02, 0.05) and not at_most(20, 500, 0.02, 0.05)
    good = [(i, made_text(i, 60), "en", 1) for i in range(600)]
    bad = [(i, " ".join(w + "###" for w in made_text(i, 60).split()), "en", 0) for i in range(600, 700)]
    table = spark.createDataFrame(good + bad + [(700, None, None, None)], "doc_id long, text string, lang string, quality int")
    kept = {r["doc_id"]: r["kept"] for r in judged_documents(table.drop("quality"), table.select("doc_id", "quality")).collect()}
    assert all(kept[i] for i in range(600)) and not any(kept[i] for i in range(600, 701))


@pytest.mark.parametrize("good", [{"a": 100, "b": 120, "c": 110, None: 90}, {"a": 700, "b": 3}, {"a": 700}])
def test_quality_rules_of_rare_languages(spark, good):
    """Made-up documents: bad ones go in languages with few good labels, or none, too."""
    table = [(made_text(i, 60), lang, 1) for lang, n in good.items() for i in range(n)]
    table += [(" ".join(w + "###" for w in made_text(i, 60).split()), lang, 0) for lang in good for i in range(20)]
    table += [(made_text(1, 60) + " end", "new", None), ("### ".join(made_text(2, 60).split()), "new", None)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(table)], "doc_id long, text string, lang string, quality int")
    kept = [r["kept"] for r in judged_documents(table.drop("quality"), table.select("doc_id", "quality")).orderBy("doc_id").collect()]
    assert kept == [True] * sum(good.values()) + [False] * 20 * len(good) + [True, False]


def test_vectors(spark):
    table = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]),
         (7, [1.0]), (8, [1.0, 0.6])], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in link_vectors(table).collect()}
    alone = {i: (0, i, True) for i in (3, 4, 5, 6, 7)}
    assert got == alone | {1: (1, 1, True), 2: (1, 1, False), 8: (0, 8, True)}


def test_page_text():
    page = ('<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1>'
            "<p>First  <b>part</b>\nhere.<p>Second.<script>x()</script></article><footer>&copy; me</footer>")
    assert main_text(page, default_model()) == "A & B\nFirst part here.\nSecond."
    assert main_text("", default_model()) == ""
    assert len(labelled_pages(3)) == 3


@pytest.mark.parametrize("opening", ["<head><title>T</title><meta charset=utf-8>", "<head><title>T</title></head><body>",
                                     *[f"<body><{tag}>hidden" for tag in ("noscript", "button", "select", "svg", "object", "iframe", "template")],
                                     "<body><div><button>hidden</div>", "<body><noscript><div>hidden</div></noscript>",
                                     "<body><object>hidden<object><p>hidden</p></object><p>hidden</p></object>",
                                     "<script>'<svg>'</script><body><svg><title>hidden</title></svg>"])
def test_page_text_after_hidden_elements(opening):
    page = f"<html>{opening}<article><h1>Title</h1><p>First <button>Go</button>part.</p><p>Second part.</p></article></html>"
    assert [text for _, text in parse(page)[1]] == ["Title", "First part.", "Second part."]


@pytest.mark.parametrize("attributes", ["title=Bob's", "title=5\"", "it's", "a='>' b = \">'\" c", "title='\"' x=\"'\"", "=' a", "a=b='c", "a="])
def test_page_text_after_quotes_in_tags(attributes):
    page = f"<p {attributes}>First.</p><p>She doesn't \"know\".</p><button {attributes}>Go</button><p>It's.</p>"
    assert [text for _, text in parse(page)[1]] == ["First.", "She doesn't \"know\".", "It's."]


def test_languages(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    model = train(table.where("doc_id % 2 = 0"))
    found = identify(table.where("doc_id % 2 = 1"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) > 0.97 * len(found)
    assert model.predict("12 !") == ("und", 0.0) and all(0 <= r["score"] <= 1 for r in found)
