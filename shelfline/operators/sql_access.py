"""Caller-written SQL over the master table, scoped to one store or all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def scope_to_store(master: DataFrame, store_id: str | None = None) -> DataFrame:
    """Rows of one store, or all rows when ``store_id`` is None."""
    return master if store_id is None else master.where(F.col("store_id") == store_id)


def query_master(spark: SparkSession, master: DataFrame, sql: str,
                 store_id: str | None = None) -> DataFrame:
    """Run ``sql`` with ``{master}`` bound to the (scoped) master table.

    The scope is applied before the SQL sees the data, so the statement can
    only read that store's rows; it is a view restriction, not a defence
    against hostile SQL. Catalyst plans the statement like any other query,
    pushing its filters into the master table's scan."""
    return spark.sql(sql, master=scope_to_store(master, store_id))


# A sample question: revenue and stockout rate by region, weakest first.
REGION_PERFORMANCE_SQL = """SELECT region, SUM(revenue) AS revenue,
  100 * AVG(is_stockout) AS stockout_rate, COUNT(*) AS records
FROM {master} GROUP BY region ORDER BY revenue ASC"""
