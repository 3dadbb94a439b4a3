"""Refresh all dashboard reports from one state of the records."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.metrics import with_metrics
from ..operators import alerts, forecast, reports
from ..session import run_dir
from ..sources.releases import Release
from ..sources.tables import read_model_scores
from ..sources.writers import write_parquet
from .inputs import current

BY_STORE = ("store_id",)

#: Reports over the current records with their row metrics, by table name.
RECORD_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "overview_kpis": reports.overview_kpis,
    "executive_kpis": reports.executive_kpis,
    "executive_summary": reports.executive_summary,
    "revenue_by_dimension": reports.revenue_by_dimension,
    "epidemic_trend": reports.epidemic_trend,
    "weather_impact": reports.weather_impact,
    "weather_totals": reports.weather_totals,
    "chain_trend_forecast": forecast.chain_trend_forecast,
    "warehouse_kpis": reports.warehouse_kpis,
    "stock_status_by_category": reports.stock_status_by_category,
    "overstock_by_category": reports.overstock_by_category,
    "inventory_aging": reports.inventory_aging,
    "inventory_summary_chain": reports.inventory_summary_chain,
    "promo_by_category": reports.promo_by_category,
    "reorder_alerts": lambda m: alerts.reorder_alerts(m, n=10),
    "frequent_stockouts": lambda m: alerts.frequent_stockouts(m, n=6),
    "top_products_chain": lambda m: alerts.top_products(m, n=5),
    "slow_movers": lambda m: alerts.slow_movers(m, n=5),
    "store_kpis": reports.store_kpis,
    "daily_trend_by_store": lambda m: reports.daily_trend(m, by=BY_STORE),
    "monthly_trend_by_store": lambda m: reports.monthly_trend(m, by=BY_STORE),
    "revenue_forecast_7_days": forecast.revenue_daily_forecast,
    "demand_trend_forecast": lambda m: forecast.demand_trend_forecast(m, horizon=7),
    "inventory_vs_demand_by_store": lambda m: reports.inventory_vs_demand(m, n=14, by=BY_STORE),
    "inventory_health_by_store": lambda m: reports.inventory_health(m, by=BY_STORE),
    "inventory_summary_by_store": lambda m: reports.inventory_summary(m, by=BY_STORE),
    "top_products_by_store": lambda m: alerts.top_products(m, n=8, by=BY_STORE),
    "low_stock_alerts_by_store": lambda m: alerts.low_stock_alerts(m, n=8, by=BY_STORE),
}

#: Reports over the blended model scores.
SCORE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "forecast_timeline": lambda s: forecast.forecast_timeline(s, by=BY_STORE),
    "slice_accuracy_by_store": lambda s: forecast.slice_accuracy(s, by=BY_STORE),
}

AT_ONCE = 4


def publish_reports(records: DataFrame, scores: DataFrame, out_dir: str) -> DataFrame:
    """Write every report as a table below ``out_dir`` and publish all of them
    together; returns the number of rows of each.

    Current records are derived and written once. Reports then read only their
    own columns, some at a time, since most are too small to fill a cluster."""
    spark, release = records.sparkSession, Release(records.sparkSession, out_dir)
    staging = run_dir(spark, "dashboard")
    write_parquet(records, f"{staging}/records")
    write_parquet(forecast.blend_forecasts(scores), f"{staging}/scores")
    stored, blended = with_metrics(spark.read.parquet(f"{staging}/records")), spark.read.parquet(f"{staging}/scores")
    tables = {name: (make, stored) for name, make in RECORD_REPORTS.items()} | {name: (make, blended) for name, make in SCORE_REPORTS.items()}

    def write(name: str) -> None:
        make, rows = tables[name]
        release.write(make(rows), name)

    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(inheritable_thread_target(spark)(write), tables))
    release.publish()
    counts = [release.read(name).agg(F.count("*").alias("rows")).select(F.lit(name).alias("report"), "rows") for name in tables]
    return reduce(DataFrame.unionByName, counts)


def publish_dashboard_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All dashboard report tables from one state of the current records."""
    return publish_reports(current(spark, data_dir), read_model_scores(spark, data_dir), out_dir or run_dir(spark, "dashboard_tables"))
