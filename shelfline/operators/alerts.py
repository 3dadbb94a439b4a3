"""Top-k product lists and stock alerts.

Ungrouped lists end in ``orderBy().limit()`` (a bounded top-k). Grouped lists
rank with ``row_number`` over the group, which Spark prunes per partition
before the shuffle. Ties are broken by ascending key, so results are stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.text import rint_round
from .reports import METRICS_CTE_SQL, count_if, sum0


def _ranked(df: DataFrame, order: list[Column], n: int, by: tuple[str, ...]) -> DataFrame:
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return (df.withColumn("rank", F.row_number().over(w))
                .where(F.col("rank") <= n))
    top = df.orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one partition is free.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def product_units(m: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return (m.where(F.col("product_id").isNotNull())
            .groupBy(*by, "product_id").agg(sum0("units_sold").alias("units_sold")))


def top_products(m: DataFrame, n: int = 5, by: tuple[str, ...] = ()) -> DataFrame:
    """Products with the most units sold (per group with ``by``)."""
    ranked = _ranked(product_units(m, by),
                     [F.col("units_sold").desc(), F.col("product_id")], n, by)
    return ranked.select(*by, F.col("rank").cast("int"), "product_id", "units_sold")


def slow_movers(m: DataFrame, n: int = 5, by: tuple[str, ...] = ()) -> DataFrame:
    """Products with the fewest units sold."""
    ranked = _ranked(product_units(m, by),
                     [F.col("units_sold").asc(), F.col("product_id")], n, by)
    return ranked.select(*by, F.col("rank").cast("int"), "product_id", "units_sold")


def frequent_stockouts(m: DataFrame, n: int = 6, by: tuple[str, ...] = ()) -> DataFrame:
    """Products with the most stocked-out record days."""
    counts = (m.where(F.col("is_stockout") & F.col("product_id").isNotNull())
              .groupBy(*by, "product_id").agg(F.count(F.lit(1)).alias("stockout_rows")))
    ranked = _ranked(counts, [F.col("stockout_rows").desc(), F.col("product_id")], n, by)
    return ranked.select(*by, F.col("rank").cast("int"), "product_id", "stockout_rows")


def risk_tier(stock: Column, demand: Column) -> Column:
    """High below 30% of demand, Medium below 70%, else Low."""
    return (F.when(stock < demand * 0.3, "High")
            .when(stock < demand * 0.7, "Medium").otherwise("Low"))


def reorder_alerts(m: DataFrame, n: int = 10, by: tuple[str, ...] = ()) -> DataFrame:
    """Products whose stockout days show the highest mean demand: rank on the
    unrounded mean, then round the means to whole units, then tier."""
    means = (m.where(F.col("is_stockout") & F.col("product_id").isNotNull())
             .groupBy(*by, "product_id")
             .agg(F.avg("inventory_level").alias("_stock"), F.avg("demand").alias("_demand"),
                  F.avg("units_ordered").alias("_ordered")))
    ranked = _ranked(means, [F.col("_demand").desc_nulls_last(), F.col("product_id")], n, by)
    return ranked.select(
        *by, F.col("rank").cast("int"), "product_id",
        rint_round("_stock").alias("current_stock"),
        rint_round("_demand").alias("projected_demand"),
        rint_round("_ordered").alias("suggested_order"),
        risk_tier(rint_round("_stock"), rint_round("_demand")).alias("risk"))


def urgency(days_left: Column) -> Column:
    return (F.when(days_left < 2, "Critical").when(days_left < 5, "Warning")
            .otherwise("OK"))


def low_stock_alerts(m: DataFrame, n: int = 8, by: tuple[str, ...] = ("store_id",),
                     stockouts_only: bool = True, order: str = "date") -> DataFrame:
    """The first n stocked-out record days per group, with days of stock left
    (coverage to one place) and an urgency status. ``order="days_left"`` ranks
    the most urgent first instead of the oldest."""
    rows = m.where(F.col("is_stockout")) if stockouts_only else m
    days_left = rint_round("coverage_days", 1)
    rows = rows.withColumn("days_left", days_left)
    if order == "days_left":
        keys = [F.col("days_left").asc_nulls_last(), F.col("record_date"), F.col("product_id")]
    else:
        keys = [F.col("record_date"), F.col("product_id")]
    ranked = _ranked(rows, keys, n, by)
    return ranked.select(*by, F.col("rank").cast("int"), "record_date", "product_id",
                         F.col("inventory_level").alias("stock"),
                         F.col("demand").alias("min_level"), "days_left",
                         urgency(F.col("days_left")).alias("status"))


def critical_alert_count(m: DataFrame, by: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """Stockout rows and those with under 2 days of stock left, per group."""
    return (m.groupBy(*by)
            .agg(count_if(F.col("is_stockout")).alias("stockout_rows"),
                 count_if(F.col("is_stockout")
                          & (rint_round("coverage_days", 1) < 2)).alias("critical_alerts")))


# Reference SQL (DuckDB) for the lists and alerts.

TOP_PRODUCTS_BY_STORE_SQL = f"""WITH {METRICS_CTE_SQL}
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY coalesce(sum(units_sold), 0) DESC, product_id)::INT AS rank,
  product_id, coalesce(sum(units_sold), 0)::BIGINT AS units_sold
FROM m WHERE product_id IS NOT NULL GROUP BY store_id, product_id QUALIFY rank <= 8"""

TOP_PRODUCTS_CHAIN_SQL = f"""WITH {METRICS_CTE_SQL}
SELECT row_number() OVER (ORDER BY coalesce(sum(units_sold), 0) DESC, product_id)::INT AS rank,
  product_id, coalesce(sum(units_sold), 0)::BIGINT AS units_sold
FROM m WHERE product_id IS NOT NULL GROUP BY product_id QUALIFY rank <= 5"""

SLOW_MOVERS_SQL = f"""WITH {METRICS_CTE_SQL}
SELECT row_number() OVER (ORDER BY coalesce(sum(units_sold), 0) ASC, product_id)::INT AS rank,
  product_id, coalesce(sum(units_sold), 0)::BIGINT AS units_sold
FROM m WHERE product_id IS NOT NULL GROUP BY product_id QUALIFY rank <= 5"""

FREQUENT_STOCKOUTS_SQL = f"""WITH {METRICS_CTE_SQL}
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS rank,
  product_id, count(*)::BIGINT AS stockout_rows
FROM m WHERE is_stockout AND product_id IS NOT NULL GROUP BY product_id QUALIFY rank <= 6"""

REORDER_ALERTS_SQL = f"""WITH {METRICS_CTE_SQL},
a AS (SELECT product_id, avg(inventory_level) AS s, avg(demand) AS d, avg(units_ordered) AS o
      FROM m WHERE is_stockout AND product_id IS NOT NULL GROUP BY product_id),
t AS (SELECT row_number() OVER (ORDER BY d DESC NULLS LAST, product_id)::INT AS rank, product_id,
        round_even(s, 0) AS current_stock, round_even(d, 0) AS projected_demand,
        round_even(o, 0) AS suggested_order FROM a QUALIFY rank <= 10)
SELECT *, CASE WHEN current_stock < projected_demand * 0.3 THEN 'High'
               WHEN current_stock < projected_demand * 0.7 THEN 'Medium' ELSE 'Low' END AS risk FROM t"""

LOW_STOCK_ALERTS_BY_STORE_SQL = f"""WITH {METRICS_CTE_SQL},
t AS (SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY record_date, product_id)::INT AS rank,
        record_date, product_id, inventory_level AS stock, demand AS min_level,
        round_even(coverage_days * 10, 0) / 10 AS days_left
      FROM m WHERE is_stockout QUALIFY rank <= 8)
SELECT *, CASE WHEN days_left < 2 THEN 'Critical' WHEN days_left < 5 THEN 'Warning' ELSE 'OK' END AS status FROM t"""
