"""Jobs over the clean panel and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.dates import calendar_columns
from ..functions.metrics import record_metric_columns
from ..operators import cleaning, warehouse
from ..schema import FACT_COLUMNS, MASTER_COLUMNS, SOURCE_COLUMNS
from ..session import run_dir
from ..sources.releases import Release
from ..sources.writers import write_parquet
from .inputs import clean, current, landed


class WarehouseValidationError(RuntimeError):
    """The derived tables break a warehouse rule; they were not published."""

    def __init__(self, violations: list):
        self.violations = violations
        shown = ", ".join(f"{v['table_name']}.{v['rule']}={v['violations']}" for v in violations)
        super().__init__(f"warehouse rules broken: {shown}")


def build_warehouse_tables(records: DataFrame, out_dir: str) -> DataFrame:
    """Publish the stores, store_products, daily_fact, master and quarantine
    tables of current records below ``out_dir``; returns the master table.

    Records are settled once (see ``warehouse.settled_warehouse``) and all
    tables come from that. The written tables are then checked by the
    warehouse's rules: on any violation the job raises, and readers keep the
    tables they had. ``releases.read_published`` reads the newest ones."""
    spark = records.sparkSession
    staging, release = run_dir(spark, "warehouse_staging"), Release(spark, out_dir)
    stores, products, settled = warehouse.settled_warehouse(records)
    write_parquet(settled, staging)
    settled = spark.read.parquet(staging)
    facts, aside = settled.where("reason is null"), settled.where("reason is not null")
    month = F.date_format("record_date", "yyyy-MM").alias("record_month")
    by_month = dict(partition_by=["record_month"], sort_by=["store_id", "product_id", "record_date"])
    release.write(stores, "stores", sort_by=["store_id"])
    release.write(products, "store_products", sort_by=["store_id", "product_id"])
    release.write(facts.select(*FACT_COLUMNS, month), "daily_fact", **by_month)
    release.write(warehouse.settled_master(facts).select("*", month), "master", **by_month)
    release.write(aside.drop("region", "category").withColumnsRenamed({"filed_region": "region", "filed_category": "category"})
                  .select(*SOURCE_COLUMNS, "ingested_at", "reason"), "quarantine", partition_by=["reason"])
    broken = [r.asDict() for r in warehouse.constraint_violations(*map(release.read, ("stores", "store_products", "daily_fact")))
              .where("violations > 0").collect()]
    if broken:
        raise WarehouseValidationError(broken)
    release.publish()
    return release.read("master").select(*MASTER_COLUMNS)


def build_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the warehouse from the current records."""
    return build_warehouse_tables(current(spark, data_dir, reuse=True), out_dir or run_dir(spark, "warehouse"))


def quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rejected landed rows with their reasons to a quarantine table."""
    path = f"{out_dir or run_dir(spark, 'quarantine')}/quarantine"
    write_parquet(cleaning.quarantine_daily_ops(landed(spark, data_dir)), path,
                  partition_by=["reason"])
    stored = spark.read.parquet(path)
    return stored.select(*[c for c in stored.columns if c != "reason"], "reason")


def clean_daily_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned daily records."""
    return clean(spark, data_dir)


def parse_record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw date text with the day it denotes."""
    return cleaning.parse_record_dates(landed(spark, data_dir))


def quarantine_daily_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landed rows with the first reason that applies, written to a
    quarantine table."""
    return quarantine(spark, data_dir)


def record_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that keep several versions after cleaning."""
    return cleaning.record_key_conflicts(clean(spark, data_dir))


def store_region_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores filed under more than one region text."""
    return cleaning.store_region_conflicts(clean(spark, data_dir))


def category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-product pairs filed under more than one category text."""
    return cleaning.category_conflicts(clean(spark, data_dir))


def stores_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store dimension of the clean panel."""
    return warehouse.stores_dim(clean(spark, data_dir))


def store_products_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store-product dimension of the clean panel."""
    return warehouse.store_products_dim(clean(spark, data_dir))


def daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily fact table of the clean panel."""
    return warehouse.daily_fact(clean(spark, data_dir))


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide master table: fact rows, row metrics and both dimensions."""
    c = clean(spark, data_dir, reuse=True)
    return warehouse.master_table(warehouse.daily_fact(c), warehouse.stores_dim(c),
                                  warehouse.store_products_dim(c))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches of the warehouse's key, not-null, check and foreign-key rules."""
    c = clean(spark, data_dir, reuse=True)
    return warehouse.constraint_violations(warehouse.stores_dim(c),
                                           warehouse.store_products_dim(c),
                                           warehouse.daily_fact(c))


def current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock of each series on its own newest date."""
    return warehouse.current_stock(warehouse.daily_fact(clean(spark, data_dir, reuse=True)))


def latest_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows on the newest date of the whole panel."""
    return warehouse.latest_day(clean(spark, data_dir, reuse=True))


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, date range and distinct stores, products and series."""
    c = clean(spark, data_dir)
    series = F.when(F.col("store_id").isNotNull() & F.col("product_id").isNotNull(),
                    F.struct("store_id", "product_id"))
    return c.agg(F.count(F.lit(1)).alias("rows"),
                 F.min("record_date").alias("first_date"),
                 F.max("record_date").alias("last_date"),
                 F.countDistinct("store_id").alias("stores"),
                 F.countDistinct("product_id").alias("products"),
                 F.countDistinct(series).alias("series"))


def list_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stores of the clean panel with their row counts."""
    return (clean(spark, data_dir).where(F.col("store_id").isNotNull())
            .groupBy("store_id").agg(F.count(F.lit(1)).alias("rows")))


def record_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row metrics of every cleaned record."""
    return clean(spark, data_dir).select("record_date", "store_id", "product_id",
                                         *record_metric_columns())


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of each distinct record date."""
    dates = clean(spark, data_dir).select("record_date").distinct()
    return dates.select("record_date", *calendar_columns(F.col("record_date")))
