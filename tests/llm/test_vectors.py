"""Vector compression and nearest neighbours against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.llm import nearest_vectors as search
from shelfline.llm.vector_codes import assign, code_report, compare, compress_vectors, ways

SCHEMA = "vec_id long, embedding array<double>, label int"


def plain_codes(whole, start, rounds):
    """Codes, errors and codebooks by comparing everything in each round."""
    books = start.copy()
    for turn in range(rounds + 1):
        squares = ((whole[:, :, None] - books) ** 2).sum(axis=3)
        codes = squares.argmin(axis=2)
        if turn < rounds:
            for p in range(whole.shape[1]):
                for e in set(codes[:, p].tolist()):
                    own = whole[codes[:, p] == e, p]
                    books[p, e] = own.sum(axis=0) // len(own)
    return codes, squares.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("spread", [3, 40, 4000])
def test_bounds_change_nothing(spread):
    """Few different numbers give many ties."""
    rng = np.random.default_rng(spread)
    whole = rng.integers(-spread, spread, (3000, 2, 3)) + 10 * spread * rng.integers(0, 6, (3000, 1, 1))
    history, saved = [whole[:16].transpose(1, 0, 2)], 0
    known = np.stack([compare(whole[:, p], history[0][p], 0) for p in range(2)], axis=1)
    for rounds in range(1, 9):
        codes, _, books = plain_codes(whole, history[0], rounds)
        history.append(books)
        saved += (~assign(whole, known, history, ways(history))).sum()
        assert (known["code"] == codes).all()
    assert saved > 10_000 or spread == 3


def test_codes_of_a_table(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=16).round(2).tolist(), int(i % 3) if i % 7 else None) for i in range(300)]
    odd = [(300, None, 1), (301, [None] * 16, 1), (302, [float("nan")] * 16, 1), (303, [float("inf")] * 16, None), (304, [1.0] * 8, 2), (305, [0.0] * 16, 2)]
    table = spark.createDataFrame((rows + odd)[::-1], SCHEMA).withColumns({"error": F.lit("x"), "a b": F.lit(1)})
    kept = rows + odd[-1:]
    whole = np.floor(np.array([v for _, v, _ in kept]) * 4096).astype(np.int64).reshape(-1, 8, 2)
    codes, errors, books = plain_codes(whole, whole[:16].transpose(1, 0, 2), 6)
    coded, found = compress_vectors(table)
    assert coded.columns == ["vec_id", "label", "a b", "codes", "error"] and (found == books).all()
    got = {r["vec_id"]: (list(r["codes"]), r["error"]) for r in coded.collect()}
    assert got == {i: (c, e) for (i, _, _), c, e in zip(kept, codes.tolist(), errors.tolist())}
    of_label = {x: sum(e for (_, _, label), e in zip(kept, errors.tolist()) if label == x) for x in (0, 1, 2, None)}
    report = {r["vec_id"]: r for r in code_report(table).collect()}
    assert all(report[i]["label_error"] == of_label[label] and report[i]["code"] == bytes(got[i][0]).hex() for i, _, label in kept)


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [1.0] * 8, None), (1, [1.0] * 8, None), (None, [2.0] * 8, 5)]])
def test_codes_of_few_rows(spark, rows):
    found = code_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len([r for r in rows if r[1]]) and all(r["error"] == 0 for r in found)


def plain_nearest(rows, count):
    usable = sorted((i, np.array(v)) for i, v, _ in rows if i is not None and v and None not in v and len(v) == 8 and np.isfinite(v).all() and any(v))
    ids, values = np.array([i for i, _ in usable]), np.stack([v for _, v in usable])
    for i, v in usable:
        if i % 20 == 0:
            scores = np.where(ids == i, -np.inf, values @ v)
            order = np.lexsort((ids, -scores.round(9)))[:min(count, len(ids) - 1)]
            yield i, ids[order].tolist(), scores[order]


@pytest.mark.parametrize("leaf_rows, least", [(8192, 1.0), (100, 0.9)])
def test_nearest(spark, monkeypatch, leaf_rows, least):
    """With copies of one vector, whole numbers that tie, and vectors without use."""
    monkeypatch.setattr(search, "LEAF_ROWS", leaf_rows)
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-9, 10, 8).astype(float).tolist() if i % 3 else [1.0, 2.0] * 4, None) for i in range(1500)]
    rows += [(1500, None, 1), (1520, [0.0] * 8, 1), (1540, [float("nan")] * 8, 1), (1560, [1.0], 1), (None, [3.0] * 8, 1), (1580, [None] * 8, 1)]
    found = search.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    want = {i: (near, scores) for i, near, scores in plain_nearest(rows, 20)}
    assert got.keys() == want.keys() and all([r for r, _, _ in hits] == list(range(1, 21)) for hits in got.values())
    right = sum(len({v for _, v, _ in hits} & set(want[i][0])) for i, hits in got.items())
    assert right >= least * 20 * len(want)
    if least == 1:
        assert all([v for _, v, _ in got[i]] == near and np.allclose([s for _, _, s in got[i]], scores) for i, (near, scores) in want.items())


@pytest.mark.parametrize("rows, size", [([], 0), ([(20, [1.0, 2.0], 0)], 0), ([(20, [1.0, 2.0], 0), (3, [1.0, 2.0], 0), (0, [-1.0, 0.5], 0)], 4)])
def test_nearest_of_few_rows(spark, rows, size):
    assert search.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).count() == size
