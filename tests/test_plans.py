"""Plan shape: report plans stay in the JVM, prune columns and push filters
into the Parquet scan, and feature windows share one shuffle."""

import os

from shelfline.functions.metrics import with_metrics
from shelfline.operators import reports
from shelfline.plans import feature_jobs, inputs, report_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _scanned(df):
    """Columns that the plan's file scans read."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return {name for i in range(leaves.size()) for name in leaves.apply(i).requiredSchema().fieldNames()}


def test_reports_use_no_python_udf(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    for job in (report_jobs.executive_kpis, report_jobs.store_kpis,
                report_jobs.revenue_by_dimension, report_jobs.low_stock_alerts_by_store,
                feature_jobs.rolling_demand_stats):
        plan = _plan(job(spark, path))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
        assert "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_root, tmp_path):
    inputs.current(spark, os.path.join(data_root, "sf0.001")).write.parquet(f"{tmp_path}/current")
    stored = with_metrics(spark.read.parquet(f"{tmp_path}/current"))
    read = _scanned(reports.weather_totals(stored))
    assert "weather_condition" in read and "competitor_pricing" not in read and "category" not in read
    assert "weather_condition" not in _scanned(reports.monthly_trend(stored))


def test_store_filter_reaches_the_scan(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    df = inputs.landed(spark, path).where("store_id = 'S0000001'")
    assert "PushedFilters: [IsNotNull(store_id), EqualTo(store_id,S0000001)]" in _plan(df)
