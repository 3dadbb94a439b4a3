"""Streaming jobs give the batch result whatever the batch split, and resume
from their checkpoint after a stop. Rows are small made-up landed records."""

import datetime as dt
import os
import tempfile

import pytest

from shelfline.operators.cleaning import clean_daily_ops
from shelfline.operators.current import current_records
from shelfline.schema import LANDED_SCHEMA
from shelfline.streaming import landed as S


def _row(date, store, product, inv, demand, at, promo=0):
    return (date, store, product, "Toys", "North", inv, min(inv, demand), 0, demand, 2.5, 10,
            2.4, "Sunny", "Winter", promo, 0, at)


def _day(d, h=0):
    return dt.datetime(2024, 1, d, h)


BATCHES = [
    [_row("2024-01-02", "S1", "P1", 10, 5, _day(3)), _row("2024-01-02", "S1", "P2", 4, 6, _day(3)),
     _row("2024-01-02", "S1", "P1", 10, 5, _day(3)),            # exact copy
     (None,) * 16 + (_day(3),)],                                  # blank line
    [_row("03/01/2024", "S1", "P1", 8, 5, _day(4)), _row("2024-01-02", "S1", "P1", 10, 5, _day(9)),  # re-sent
     _row("2024-01-02", "S1", "P2", 1, 6, _day(10)),             # correction
     _row("2024-02-05", "S1", "P1", 1, 1, _day(5))],              # after the cutoff
    [_row("2024-01-01", "S2", "P1", 3, 9, _day(20)),             # lands weeks late
     _row("N/A", "S2", "P1", 3, 9, _day(20)), _row("02.01.2024", "S1", "P1", 10, 5, _day(21))],
]


@pytest.fixture()
def landing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(root, "landing")

    def land(i):
        spark.createDataFrame(BATCHES[i], LANDED_SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}"))

    return root, folder, land


def _all_landed(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], LANDED_SCHEMA)


def _same(a, b):
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_clean_stream_resumes_without_loss_or_repeats(spark, landing):
    root, folder, land = landing
    land(0)
    land(1)
    sink, ck = f"{root}/sink", f"{root}/ck"
    S.stream_clean_daily_ops(spark, folder + "/*", sink, ck, files_per_batch=1)
    land(2)
    out = S.stream_clean_daily_ops(spark, folder + "/*", sink, ck, files_per_batch=1)
    _same(out, clean_daily_ops(_all_landed(spark)))


def test_upsert_matches_batch_for_any_split(spark, landing):
    root, folder, land = landing
    for i in range(3):
        land(i)
    one = S.upsert_daily_records(spark, folder + "/*", f"{root}/t1", f"{root}/c1")
    many = S.upsert_daily_records(spark, folder + "/*", f"{root}/t2", f"{root}/c2",
                                  files_per_batch=1)
    expected = current_records(_all_landed(spark))
    _same(one, expected)
    _same(many, expected)
    latest = {(r.store_id, r.product_id, r.record_date): r.inventory_level for r in many.collect()}
    assert latest[("S1", "P2", dt.date(2024, 1, 2))] == 1     # correction wins


def test_upsert_after_restart(spark, landing):
    root, folder, land = landing
    land(0)
    S.upsert_daily_records(spark, folder + "/*", f"{root}/t", f"{root}/c")
    land(1)
    land(2)
    out = S.upsert_daily_records(spark, folder + "/*", f"{root}/t", f"{root}/c")
    _same(out, current_records(_all_landed(spark)))


def test_revenue_stream_counts_late_rows_once(spark, landing):
    root, folder, land = landing
    land(0)
    S.stream_store_daily_revenue(spark, folder + "/*", f"{root}/r", f"{root}/rc", files_per_batch=1)
    land(1)
    land(2)
    out = S.stream_store_daily_revenue(spark, folder + "/*", f"{root}/r", f"{root}/rc",
                                       files_per_batch=1)
    clean = clean_daily_ops(_all_landed(spark)).collect()
    expected = {}
    for r in clean:
        k = (r.store_id, r.record_date)
        rev, n = expected.get(k, (0.0, 0))
        expected[k] = (rev + r.units_sold * r.price * (1 - r.discount / 100), n + 1)
    got = {(r.store_id, r.record_date): (r.revenue, r.records) for r in out.collect()}
    assert set(got) == set(expected)
    for k, (rev, n) in expected.items():
        assert got[k][0] == pytest.approx(rev) and got[k][1] == n
