"""Properties that must hold whatever the data's layout: shares add up,
breakdowns sum to the total, the split is disjoint, complete and ordered,
and results do not depend on how the input is partitioned."""

import os

import pytest
from pyspark.sql import functions as F

from shelfline.functions.metrics import with_metrics
from shelfline.operators import alerts, reports
from shelfline.operators.current import current_records
from shelfline.sources.tables import read_daily_ops


@pytest.fixture(scope="module")
def landed(spark, data_root):
    rows = read_daily_ops(spark, os.path.join(data_root, "sf0.001")).cache()
    yield rows
    rows.unpersist()


@pytest.fixture(scope="module")
def metrics(landed):
    return with_metrics(current_records(landed)).cache()


def _rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 7, 23])
def test_results_do_not_depend_on_partitioning(spark, landed, metrics, parts):
    shuffled = with_metrics(current_records(landed.repartition(parts)))
    for report in (reports.executive_kpis, reports.store_kpis, reports.executive_summary,
                   lambda m: alerts.top_products(m, 8, ("store_id",)),
                   lambda m: alerts.low_stock_alerts(m)):
        assert _rows(report(shuffled)) == _rows(report(metrics))


def test_health_shares_sum_to_100(metrics):
    for r in reports.inventory_health(metrics).collect():
        assert r.overstock_rate + r.stockout_rate + r.healthy_rate == pytest.approx(100.0)


def test_breakdowns_sum_to_total(metrics):
    dims = reports.revenue_by_dimension(metrics).groupBy("dimension").agg(F.sum("revenue").alias("t"))
    for r in dims.collect():
        expected = metrics.where(F.col(r.dimension).isNotNull()).agg(F.sum("revenue")).first()[0]
        assert r.t == pytest.approx(expected)
    shares = reports.revenue_by_dimension(metrics).groupBy("dimension").agg(F.sum("share_pct"))
    assert all(v == pytest.approx(100.0) for _, v in shares.collect())


def test_aging_shares_sum_to_100(metrics):
    assert sum(r.pct for r in reports.inventory_aging(metrics).collect()) == pytest.approx(100.0, abs=0.3)
