"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["daily_ops", "sheet_uploads", "model_scores", "questions", "embeddings"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str, columns_only: bool = False):
    rel = con.sql(sql)
    expected_cols = rel.columns
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    if columns_only:
        return
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    assert not bad, bad[:5]
