"""The warehouse build: which region and category win, what is set aside and
why, and that readers see a whole new release or the one before. Rows are
small made-up records."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfline.operators import warehouse
from shelfline.plans.warehouse_jobs import WarehouseValidationError, build_warehouse_tables
from shelfline.sources.releases import read_published

from .test_edge_cases import current, record


def rows_of(*changes):
    return [record(day=str(dt.date(2023, 5, 1) + dt.timedelta(i)), **change) for i, change in enumerate(changes)]


ROWS = rows_of(
    {"region": "North"}, {"region": "north "}, {"region": "North"}, {"region": None},  # S1 lies in North
    {"store": "S2", "region": "b"}, {"store": "S2", "region": "B"},  # a tie goes to the smaller text
    {"store": "S1", "product": "P2", "category": None}, {"store": "S3", "region": None, "category": "Toys"},
    {"category": "Garden"}, {"promotion": 2}, {"epidemic": -1}, {"price": None, "promotion": 5}, {"promotion": None, "epidemic": None})


def test_settled_tables(spark, tmp_path):
    master = build_warehouse_tables(current(spark, ROWS), str(tmp_path))
    found = {(r["store_id"], r["record_date"].day): (r["region"], r["location_type"], r["category"]) for r in master.collect()}
    own = ("North", "Retail_Branch", "Toys")
    assert found == {("S1", n): own for n in (1, 2, 3, 4, 9, 13)} | {("S2", n): ("B", "Retail_Branch", "Toys") for n in (5, 6)}
    aside = read_published(spark, str(tmp_path), "quarantine").collect()
    assert {(r["record_date"].day, r["reason"]) for r in aside} == {
        (7, "no_category"), (8, "no_region"), (10, "bad_flag"), (11, "bad_flag"), (12, "null_required")}
    assert {r["reason"] for r in aside} == set(warehouse.SET_ASIDE)
    assert {tuple(r) for r in read_published(spark, str(tmp_path), "store_products").collect()} == {("S1", "P1", "Toys"), ("S2", "P1", "Toys")}


def test_a_failed_build_changes_nothing(spark, tmp_path, monkeypatch):
    first = sorted(map(str, build_warehouse_tables(current(spark, ROWS), str(tmp_path)).collect()))
    monkeypatch.setattr(warehouse, "usual_value", lambda rows, keys, value: rows.select(*keys, value).distinct())
    with pytest.raises(WarehouseValidationError) as err:
        build_warehouse_tables(current(spark, ROWS), str(tmp_path))
    assert ("stores", "primary_key") in {(v["table_name"], v["rule"]) for v in err.value.violations}
    monkeypatch.undo()
    assert sorted(map(str, read_published(spark, str(tmp_path), "master").drop("record_month").collect())) == first
    assert sorted(map(str, build_warehouse_tables(current(spark, ROWS), str(tmp_path)).collect())) == first
    build_warehouse_tables(current(spark, ROWS[:1]), str(tmp_path))
    assert read_published(spark, str(tmp_path), "master").count() == 1


def test_partitions_get_few_files(spark, tmp_path):
    days = current(spark, [record(day=str(dt.date(2023, 1, 1) + dt.timedelta(n))) for n in range(120)]).repartition(20)
    build_warehouse_tables(days, str(tmp_path))
    files = read_published(spark, str(tmp_path), "master").select(F.input_file_name()).distinct().count()
    assert files == 4


def test_without_records(spark, tmp_path):
    assert build_warehouse_tables(current(spark, ROWS).where("false"), str(tmp_path)).isEmpty()
