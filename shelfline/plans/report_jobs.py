"""Report jobs: KPIs, trends, breakdowns and alerts over current records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import alerts, reports
from .inputs import current_with_metrics


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-page KPIs: all-time revenue and units, newest-day stock value and rates."""
    return reports.overview_kpis(current_with_metrics(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain KPIs for all time and the last 30 and 90 days."""
    return reports.executive_kpis(current_with_metrics(spark, data_dir))


def warehouse_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock value, stockout and overstock rows, coverage and turnover by period."""
    return reports.warehouse_kpis(current_with_metrics(spark, data_dir))


def store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch KPIs of every store for all time and its own last 7 and 30 days."""
    return reports.store_kpis(current_with_metrics(spark, data_dir))


def promo_lift_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, mean revenue with and without promotion and the lift."""
    return reports.promo_lift(current_with_metrics(spark, data_dir), by=("store_id",))


def monthly_trend_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, lost demand, units, demand and stock value per store."""
    return reports.monthly_trend(current_with_metrics(spark, data_dir), by=("store_id",))


def daily_trend_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and demand per store."""
    return reports.daily_trend(current_with_metrics(spark, data_dir), by=("store_id",))


def revenue_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by category, region, season and store with share and rank."""
    return reports.revenue_by_dimension(current_with_metrics(spark, data_dir))


def promo_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue per category with and without promotion."""
    return reports.promo_by_category(current_with_metrics(spark, data_dir))


def epidemic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue in epidemic periods and normal trading."""
    return reports.epidemic_trend(current_with_metrics(spark, data_dir))


def inventory_health_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, overstocked, stocked-out and healthy shares of record days."""
    return reports.inventory_health(current_with_metrics(spark, data_dir), by=("store_id",))


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue per weather condition against the overall mean."""
    return reports.weather_impact(current_with_metrics(spark, data_dir))


def weather_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units sold per weather condition."""
    return reports.weather_totals(current_with_metrics(spark, data_dir))


def stock_status_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overstocked, stocked-out and optimal record days per category."""
    return reports.stock_status_by_category(current_with_metrics(spark, data_dir))


def overstock_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far mean stock exceeds mean demand per category, with a band."""
    return reports.overstock_by_category(current_with_metrics(spark, data_dir))


def inventory_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of record days in five stock-coverage buckets."""
    return reports.inventory_aging(current_with_metrics(spark, data_dir))


def inventory_vs_demand_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, the newest 14 days of stock value against valued demand."""
    return reports.inventory_vs_demand(current_with_metrics(spark, data_dir, reuse=True), n=14,
                                       by=("store_id",))


def lost_revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, unsold demand and its value row by row and by mean price."""
    return reports.lost_revenue(current_with_metrics(spark, data_dir), by=("store_id",))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row chain summary: revenue, best and worst region, top category, rates."""
    return reports.executive_summary(current_with_metrics(spark, data_dir))


def inventory_summary_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store stock value, stockout rate, worst product, top category, losses."""
    return reports.inventory_summary(current_with_metrics(spark, data_dir, reuse=True),
                                     by=("store_id",))


def inventory_summary_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory summary of the whole chain for all time and the last 30 and 90 days."""
    return reports.inventory_summary_chain(current_with_metrics(spark, data_dir))


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stockout rate and count by store, product, category, region and month."""
    return reports.stockout_risk(current_with_metrics(spark, data_dir))


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of the executive KPIs."""
    return reports.kpi_labels(reports.executive_kpis(current_with_metrics(spark, data_dir)))


def top_products_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight best-selling products of every store."""
    return alerts.top_products(current_with_metrics(spark, data_dir), n=8, by=("store_id",))


def top_products_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling products of the chain."""
    return alerts.top_products(current_with_metrics(spark, data_dir), n=5)


def slow_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products with the fewest units sold."""
    return alerts.slow_movers(current_with_metrics(spark, data_dir), n=5)


def frequent_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six products with the most stocked-out record days."""
    return alerts.frequent_stockouts(current_with_metrics(spark, data_dir), n=6)


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten reorder alerts with stock, projected demand, order and risk tier."""
    return alerts.reorder_alerts(current_with_metrics(spark, data_dir), n=10)


def low_stock_alerts_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's first eight stocked-out record days with urgency."""
    return alerts.low_stock_alerts(current_with_metrics(spark, data_dir), n=8,
                                   by=("store_id",))


def branch_report_all_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per store: all-time KPIs, best seller, stockout and
    critical alert counts, and the next 7 days of trend-forecast demand."""
    from pyspark.sql import functions as F

    from ..operators import forecast

    m = current_with_metrics(spark, data_dir, reuse=True)
    kpis = reports.store_kpis(m, days=()).drop("period", "demand")
    best = (alerts.top_products(m, n=1, by=("store_id",))
            .select("store_id", F.col("product_id").alias("top_product")))
    counts = alerts.critical_alert_count(m, by=("store_id",))
    trend = (forecast.demand_trend_forecast(m, horizon=7).groupBy("store_id")
             .agg(F.sum("forecast").alias("demand_next_7_days")))
    return (kpis.join(best, "store_id", "left").join(counts, "store_id", "left")
            .join(trend, "store_id", "left")
            .select("store_id", "revenue", "units_sold", "inventory_value", "promo_lift_floored",
                    "lost_sales", "top_product", "stockout_rows", "critical_alerts",
                    "demand_next_7_days"))


def scoped_master_sql(spark: SparkSession, data_dir: str, sql: str | None = None,
                      store_id: str | None = None) -> DataFrame:
    """A caller's SQL over the master table of the clean panel, optionally
    limited to one store; by default the region performance question."""
    from ..operators import sql_access
    from .warehouse_jobs import master_table

    return sql_access.query_master(spark, master_table(spark, data_dir),
                                   sql or sql_access.REGION_PERFORMANCE_SQL, store_id)


def competitor_gap_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and month, gap to the competitor's price."""
    return reports.competitor_gap_by_category(current_with_metrics(spark, data_dir))


def store_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, days with records and days missing between first and last."""
    return reports.store_day_completeness(current_with_metrics(spark, data_dir))
