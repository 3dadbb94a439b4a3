"""Hand-sized cases for thresholds, NULLs, ties and edge rules.

Rows are small made-up records in the landed form (dates as raw text)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfline.functions.metrics import with_metrics
from shelfline.operators import alerts, cleaning, reports, warehouse
from shelfline.operators.current import current_records
from shelfline.schema import LANDED_SCHEMA

T0 = dt.datetime(2024, 2, 1, 12, 0, 0)

# (date text, store, product, category, region, inventory, sold, ordered, demand,
#  price, discount, competitor price, weather, season, promotion, epidemic)
DIRTY = [
    ("2024-01-29", "S001", "P001", "Toys", "North", 100, 40, 0, 40, 10.0, 0, 11.0, "Sunny", "Winter", 0, 0),
    ("30-01-2024", "S001", "P001", "Toys", "North", 60, 30, 20, 30, 10.0, 10, 9.5, "Rainy", "Winter", 1, 0),
    ("31/01/2024", "S001", "P001", "Toys", "North", 30, 25, 80, 50, 12.0, 25, 12.0, "Rainy", "Winter", 1, 1),
    ("2024-01-30", "S001", "P002", "Groceries", "North", 0, 0, 60, 20, 4.0, 0, None, "Rainy", "Winter", 0, 0),
    ("2024-01-30", "S002", "P001", "Clothing", "South", 121, 0, 0, 0, 20.0, 5, 18.0, "Snowy", "Winter", 0, 0),
    ("01/31/2024", "S002", "P001", "Clothing", "South", 50, 50, 10, 50, 20.0, 20, 21.0, "Sunny", "Winter", 1, 1),
    ("01-02-2024", "S002", "P001", "Clothing", "South", 40, 10, 0, 10, 20.0, 0, 21.0, "Sunny", "Winter", 0, 0),
    ("2024-01-29", "S001", "P001", "Toys", "North", 100, 40, 0, 40, 10.0, 0, 11.0, "Sunny", "Winter", 0, 0),
    (None,) * 16,
]


@pytest.fixture(scope="module")
def landed(spark):
    return spark.createDataFrame([r + (T0,) for r in DIRTY], LANDED_SCHEMA)


@pytest.fixture(scope="module")
def clean(landed):
    return cleaning.clean_daily_ops(landed).cache()


def test_cleaning_keeps_six_rows(clean):
    dates = sorted((r.record_date, r.store_id, r.product_id) for r in clean.collect())
    assert len(dates) == 6
    assert dt.date(2024, 2, 1) not in {d for d, _, _ in dates}
    assert (dt.date(2024, 1, 31), "S002", "P001") in dates  # month-first reading


def test_row_metrics(clean):
    m = {(r.record_date.day, r.store_id, r.product_id): r for r in with_metrics(clean).collect()}
    r3 = m[(31, "S001", "P001")]
    assert r3.revenue == pytest.approx(225.0)
    assert r3.lost_demand == 25 and r3.stock_shortfall == 20
    assert r3.is_stockout and not r3.is_overstock
    assert r3.sell_through_rate == pytest.approx(25 / 30)
    r4 = m[(30, "S001", "P002")]
    assert r4.price_gap is None and r4.is_stockout and r4.coverage_days == 0
    r5 = m[(30, "S002", "P001")]
    assert r5.coverage_days == 121 and r5.is_overstock
    r1 = m[(29, "S001", "P001")]
    assert r1.gross_profit == pytest.approx(240.0) and r1.is_overstock
    r2 = m[(30, "S001", "P001")]
    assert not r2.is_overstock  # stock exactly 2 x demand


def test_revenue_and_lifts(clean):
    m = with_metrics(clean)
    by_region = {r.value: r.revenue for r in reports.revenue_by_dimension(m, ("region",)).collect()}
    assert by_region == pytest.approx({"North": 895.0, "South": 800.0})
    summary = reports.executive_summary(m).first()
    assert summary.promo_lift == pytest.approx(223.75)
    lifts = {r.store_id: r for r in reports.promo_lift(m).collect()}
    assert lifts["S001"].promo_lift_floored == pytest.approx(23.75)
    assert lifts["S002"].promo_lift_floored == pytest.approx(79900.0)
    assert lifts["S002"].promo_lift is None


def test_lost_revenue_two_ways(clean):
    m = with_metrics(clean)
    lost = {r.store_id: r for r in reports.lost_revenue(m).collect()}
    assert lost["S001"].lost_revenue == pytest.approx(380.0)
    kpis = {(r.store_id, r.period): r for r in reports.store_kpis(m).collect()}
    assert kpis[("S001", "all")].lost_sales == pytest.approx(405.0)


def test_latest_day_and_current_stock(clean):
    latest = warehouse.latest_day(clean).collect()
    assert sorted((r.store_id, r.product_id) for r in latest) == [("S001", "P001"), ("S002", "P001")]
    stock = warehouse.current_stock(warehouse.daily_fact(clean)).collect()
    assert sorted((r.store_id, r.product_id, r.inventory_level) for r in stock) == [
        ("S001", "P001", 30), ("S001", "P002", 0), ("S002", "P001", 50)]


def test_calendar_of_new_year_2023(spark):
    from shelfline.functions.dates import calendar_columns
    df = spark.createDataFrame([(dt.date(2023, 1, 1),)], "d date")
    r = df.select(*calendar_columns(F.col("d"))).first()
    assert (r.year, r.weekday, r.iso_week, r.is_weekend) == (2023, 6, 52, 1)


def test_reorder_risk_tiers(spark):
    rows = [(dt.date(2024, 1, 1), "S", p, inv, 100, 5, True)
            for p, inv in (("P1", 29), ("P2", 30), ("P3", 70))]
    df = spark.createDataFrame(rows, "record_date date, store_id string, product_id string, "
                                     "inventory_level long, demand long, units_ordered long, is_stockout boolean")
    tiers = {r.product_id: r.risk for r in alerts.reorder_alerts(df).collect()}
    assert tiers == {"P1": "High", "P2": "Medium", "P3": "Low"}


def test_constraint_violations_catch_each_rule(spark, landed):
    extra = spark.createDataFrame(
        [("2024-01-15", "S001", "P001", "Toys", "south", 1, 1, 0, 1, 1.0, 0, 1.0, "Sunny", "Winter", 2, 0, T0)],
        LANDED_SCHEMA)
    c = cleaning.clean_daily_ops(landed.unionByName(extra))
    stores, products, fact = warehouse.stores_dim(c), warehouse.store_products_dim(c), warehouse.daily_fact(c)
    fact = fact.unionByName(spark.createDataFrame(
        [(dt.date(2024, 1, 1), "S001", "P999", 1, 1, 0, 1, 1.0, 0, 1.0, "Sunny", "Winter", 0, 0)], fact.schema))
    v = {(r.table_name, r.rule): r.violations
         for r in warehouse.constraint_violations(stores, products, fact).collect()}
    assert len(v) == 13
    assert v[("stores", "primary_key")] == 1
    assert v[("daily_fact", "check_promotion")] == 1
    assert v[("daily_fact", "foreign_key_store_product")] == 1
    assert v[("daily_fact", "not_null_price")] == 0


def test_current_records_keep_latest_landing(spark):
    rows = [("2024-01-05", "S1", "P1", "Toys", "North", 5, 1, 0, 2, 1.0, 0, 1.0, "Sunny", "Winter", 0, 0,
             dt.datetime(2024, 1, 6)),
            ("05-01-2024", "S1", "P1", "Toys", "North", 9, 1, 0, 2, 1.0, 0, 1.0, "Sunny", "Winter", 0, 0,
             dt.datetime(2024, 1, 20)),
            ("2024-01-05", "S1", None, "Toys", "North", 7, 1, 0, 2, 1.0, 0, 1.0, "Sunny", "Winter", 0, 0,
             dt.datetime(2024, 1, 30))]
    cur = current_records(spark.createDataFrame(rows, LANDED_SCHEMA)).collect()
    assert len(cur) == 1 and cur[0].inventory_level == 9


def test_quarantine_reasons_in_order(spark, landed):
    reasons = sorted(r.reason for r in cleaning.quarantine_daily_ops(landed).collect())
    assert reasons == ["after_cutoff", "blank", "repeat"]


def test_aging_always_five_buckets(spark):
    df = spark.createDataFrame([(5.0,), (45.0,), (None,)], "coverage_days double")
    out = reports.inventory_aging(df).collect()
    assert [r.bucket for r in out] == ["0–30d", "31–60d", "61–90d", "91–120d", "120d+"]
    assert sum(r.pct for r in out) == pytest.approx(100.0)
