"""Published dashboard tables hold what the single report jobs return."""

import pytest

from shelfline.functions.metrics import with_metrics
from shelfline.operators import reports
from shelfline.plans import dashboard_jobs, feature_jobs, report_jobs
from shelfline.schema import CURRENT_SCHEMA
from shelfline.sources.releases import read_published

from .compare import _close, _key, _norm


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


@pytest.fixture(scope="module")
def published(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("dashboard"))
    return root, {r["report"]: r["rows"] for r in dashboard_jobs.publish_dashboard_tables(spark, sf001, root).collect()}


def test_thirty_tables(published):
    assert len(published[1]) == 30 and all(n > 0 for n in published[1].values())


@pytest.mark.parametrize("name", ["overview_kpis", "store_kpis", "low_stock_alerts_by_store", "chain_trend_forecast", "forecast_timeline",
                                  "inventory_vs_demand_by_store", "slice_accuracy_by_store", "revenue_forecast_7_days"])
def test_same_as_its_job(spark, sf001, published, name):
    job = getattr(report_jobs, name, None) or getattr(feature_jobs, name)
    one, own = read_published(spark, published[0], name), job(spark, sf001)
    assert one.columns == own.columns and one.count() == published[1][name]
    assert all(_close(a, b) for a, b in zip(rows(one), rows(own), strict=True))


def test_summary_without_records(spark):
    none = with_metrics(spark.createDataFrame([], CURRENT_SCHEMA))
    found = {r["period"]: r for r in reports.inventory_summary_chain(none).collect()}
    assert found.keys() == {"all", "last_30_days", "last_90_days"} and found["all"]["inventory_value"] == 0
