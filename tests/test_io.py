"""Readers and writers: exact round trips, a missing forecast table, header
aliases, trailing windows and display labels. Rows are small made-up records."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfline.functions.text import with_labels
from shelfline.operators import cleaning
from shelfline.sources import tables, writers


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _same(a, b):
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_forecast_round_trip_and_missing_table(spark, scratch):
    rows = [(dt.date(2024, 1, 5), " S1", "P1", 7, 1.25, 0.0, 0.56), (dt.date(2024, 1, 6), "S1", "P2", None, None, 2.0, None)]
    df = spark.createDataFrame(rows, tables.FORECASTS_SCHEMA)
    writers.write_forecasts(df, f"{scratch}/fc")
    _same(tables.read_forecasts(spark, f"{scratch}/fc"), df)
    assert tables.read_forecasts(spark, f"{scratch}/nothing-here").count() == 0


def test_read_sales_csv_resolves_aliases(spark, scratch):
    # Made-up export with aliased, padded headers and a whole number written as 17.0.
    path = os.path.join(scratch, "sales.csv")
    with open(path, "w") as f:
        f.write(" Order Date ,STORE,Product ID,Units Sold,Price,Notes\n")
        f.write("2024-01-05,S1,P1,17.0,2.5,\"a, b\"\n")
    df = tables.read_sales(spark, path)
    row = df.first()
    assert (row.store_id, row.product_id, row.demand, row.units_sold, row.price) == ("S1", "P1", 17, 17, 2.5)
    assert df.columns[:3] == ["record_date", "store_id", "product_id"]


def test_trailing_days_keep_both_ends(spark):
    rows = [("S1", dt.date(2024, 1, d)) for d in range(1, 21)] + [("S2", dt.date(2024, 1, d)) for d in range(1, 6)]
    df = spark.createDataFrame(rows, "store_id string, record_date date")
    chain = cleaning.trailing_days(df, 7)
    assert chain.select("record_date").distinct().count() == 8
    per_store = {r.store_id: r.n for r in cleaning.trailing_days(df, 7, by=("store_id",))
                 .groupBy("store_id").agg(F.count("*").alias("n")).collect()}
    assert per_store == {"S1": 8, "S2": 5}
    assert cleaning.trailing_days(df, None).count() == df.count()


def test_fill_missing_keeps_text(spark):
    df = spark.createDataFrame([(None, None, None)], "a long, b boolean, c string")
    row = cleaning.fill_missing(df).first()
    assert (row.a, row.b, row.c) == (0, False, None)


def test_with_labels(spark):
    df = spark.createDataFrame([(2_500_000.0, 12.34, 1500)], "revenue double, rate double, units long")
    row = with_labels(df, {"revenue": "money", "rate": "rate", "units": "count"}).first()
    assert (row.revenue_label, row.rate_label, row.units_label) == ("$2.50M", "12.3%", "1.5K")


def test_period_keys(spark):
    from shelfline.functions.dates import period_key
    df = spark.createDataFrame([(dt.date(2024, 2, 9),)], "d date")
    row = df.select(period_key(F.col("d"), "month").alias("m"), period_key(F.col("d"), "day").alias("x")).first()
    assert (row.m, row.x) == ("2024-02", "2024-02-09")
    with pytest.raises(ValueError):
        period_key(F.col("d"), "week")


def test_written_features_are_compressed(spark, tmp_path):
    table = spark.range(2000).select("id", F.lit("Store: S1. Product: P1. " * 9).alias("feature_text"))
    writers.write_features(table, table.where("id < 1600"), table.where("id >= 1600"), str(tmp_path))
    for part, rows in (("features", 2000), ("train", 1600), ("test", 400)):
        stored = spark.read.option("header", True).csv(str(tmp_path / part))
        assert stored.columns == table.columns and stored.count() == rows
        assert sum(f.stat().st_size for f in (tmp_path / part).glob("part-*")) < rows * 40
