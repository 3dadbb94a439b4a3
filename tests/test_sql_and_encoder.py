"""Store-scoped SQL and a caller-supplied text encoder."""

import datetime as dt

import numpy as np
import pytest
from shelfline.operators.sql_access import query_master


def test_scoped_sql_sees_only_its_store(spark):
    rows = [(dt.date(2024, 1, d), s, "P1", 10.0 * d) for d in (1, 2) for s in ("S1", "S2")]
    master = spark.createDataFrame(rows, "record_date date, store_id string, product_id string, revenue double")
    sql = "SELECT store_id, SUM(revenue) AS revenue FROM {master} GROUP BY store_id"
    scoped = query_master(spark, master, sql, store_id="S1").collect()
    assert [(r.store_id, r.revenue) for r in scoped] == [("S1", 30.0)]
    assert len(query_master(spark, master, sql).collect()) == 2


def _letter_counts(texts):
    """A made-up encoder: counts of each lower-case letter."""
    out = np.zeros((len(texts), 26))
    for i, t in enumerate(texts):
        for ch in t.lower():
            if "a" <= ch <= "z":
                out[i, ord(ch) - 97] += 1
    return out
