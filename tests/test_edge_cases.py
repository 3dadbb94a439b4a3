"""Cases with hand-written results: odd CSV lines, long decimals, empty stream
batches, reports over the whole chain and moves of exactly ten percent."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfline.functions.metrics import with_metrics
from shelfline.functions.text import double_text
from shelfline.operators import  reports
from shelfline.operators.current import latest_per_key
from shelfline.schema import CURRENT_SCHEMA, LANDED_SCHEMA
from shelfline.streaming import landed


def record(day="2023-05-01", store="S1", product="P1", price=10.0, demand=5, sold=4, **other):
    row = dict(record_date=day, store_id=store, product_id=product, category="Toys", region="North", inventory_level=9,
               units_sold=sold, units_ordered=1, demand=demand, price=price, discount=0, competitor_pricing=9.5,
               weather_condition="Sunny", seasonality="Spring", promotion=0, epidemic=0,
               ingested_at=dt.datetime(2023, 5, 2))
    return tuple((row | other).values())


def current(spark, rows):
    rows = [(dt.date.fromisoformat(r[0]), *r[1:]) for r in rows]
    return spark.createDataFrame(rows, CURRENT_SCHEMA)


@pytest.mark.parametrize("value, text", [
    (1.2345678901234567e-4, "0.00012345678901234567"), (1e-19, "0.0000000000000000001"), (1.5e21, "1500000000000000000000.0"),
    (1e7, "10000000.0"), (-1.25e-5, "-0.0000125"), (12345678.9, "12345678.9"), (0.5, "0.5"), (10203040.0, "10203040.0")])
def test_decimals_keep_their_digits(spark, value, text):
    assert spark.createDataFrame([(value,)], "x double").select(double_text("x")).first()[0] == text


def land(spark, folder, *rows):
    spark.createDataFrame(list(rows), LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("job, count", [(landed.stream_clean_daily_ops, 1), (landed.stream_store_daily_revenue, 1),
                                        (landed.upsert_daily_records, 1)])
def test_streams_survive_batches_without_rows(spark, tmp_path, job, count):
    source, sink, progress = (str(tmp_path / n) for n in ("in", "out", "progress"))
    land(spark, source, record(day="junk"))
    assert job(spark, source, sink, progress).count() == 0
    land(spark, source, record())
    assert job(spark, source, sink, progress).count() == count
    land(spark, source, record())
    again = job(spark, source, sink, progress)
    assert again.count() == count
    if "revenue" in again.columns:
        assert again.first()["revenue"] == 40.0


def test_lift_needs_revenue_on_both_sides(spark):
    rows = [record(promotion=1, sold=0), record(product="P2")]
    assert reports.executive_summary(with_metrics(current(spark, rows))).select(F.col("promo_lift")).first()[0] is None


def test_rows_landed_at_once_have_a_fixed_winner(spark):
    """Made-up versions of one key; the order in which they are read changes nothing."""
    rows = [record(demand=d, region=r, price=p) for d, r, p in ((5, "North", 2.0), (9, None, 1.0), (None, "South", 3.0), (9, "East", None))]
    found = [latest_per_key(current(spark, some).repartition(n)).collect() for some in (rows, rows[::-1]) for n in (1, 4)]
    assert found.count(found[0]) == 4 and len(found[0]) == 1
    assert (found[0][0]["region"], found[0][0]["demand"]) == ("South", None)
