"""Star-schema warehouse: dimensions, fact, master table and validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ..functions import metrics as M
from ..schema import FACT_COLUMNS, MASTER_COLUMNS, SERIES
from .cleaning import CLEAN_CTE_SQL
from .current import CURRENT_CTE_SQL

RETAIL_BRANCH = "Retail_Branch"
LOCATION_TYPES = ("Retail_Branch", "Warehouse")  # allowed store location types


def stores_dim(clean: DataFrame) -> DataFrame:
    """Distinct (store_id, region) pairs, each a retail branch."""
    return (clean.select("store_id", "region").distinct()
            .withColumn("location_type", F.lit(RETAIL_BRANCH)))


def store_products_dim(clean: DataFrame) -> DataFrame:
    """Distinct (store_id, product_id, category) triples."""
    return clean.select("store_id", "product_id", "category").distinct()


def daily_fact(clean: DataFrame) -> DataFrame:
    """Cleaned records without the dimension attributes category and region."""
    return clean.select(*FACT_COLUMNS)


def _fact_metrics() -> list[Column]:
    """The master table's columns that follow from the fact row alone."""
    return ["record_date", "store_id", "product_id", "inventory_level", "units_sold",
            "demand", "price", "discount", "promotion",
            M.revenue().alias("revenue"),
            M.is_stockout().cast("int").alias("is_stockout"),
            M.inventory_value().alias("inventory_value"),
            M.lost_demand().alias("lost_demand"),
            M.is_overstock().cast("int").alias("overstock"),
            M.sell_through_rate().alias("sell_through_rate"),
            M.coverage_days().alias("coverage_days"),
            M.price_gap().alias("price_gap")]


def master_table(fact: DataFrame, stores: DataFrame, store_products: DataFrame) -> DataFrame:
    """Fact rows with row metrics, the store's region and type, and the
    store-specific category. Left joins: a repeated dimension key multiplies the
    fact row and a missing one gives NULLs. Dimension sides are small per key;
    adaptive execution turns the joins into broadcasts when their measured size
    allows and keeps shuffled joins otherwise.
    """
    return (fact.select(*_fact_metrics())
            .join(stores.select("store_id", "region", "location_type"), "store_id", "left")
            .join(store_products.select("store_id", "product_id", "category"),
                  SERIES, "left")
            .select(*MASTER_COLUMNS))


def usual_value(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key, the most frequent value that is not NULL; of several the
    smallest by code point. Keys without any value are left out."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*keys).agg(F.min_by(value, F.struct(-F.col("_n"), value)).alias(value))


SET_ASIDE = ["null_required", "bad_flag", "no_region", "no_category"]


def settled_warehouse(current: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stores and store-products that hold every key once, and all records with
    the region and category these give them.

    A store is filed under the region, and a pair under the category, that most
    of its records name. ``reason`` (see ``SET_ASIDE``) is the first rule that
    keeps a record out of the fact table, or NULL."""
    stores = usual_value(current, ["store_id"], "region").withColumn("location_type", F.lit(RETAIL_BRANCH))
    products = usual_value(current, SERIES, "category").join(stores, "store_id", "left_semi")
    bad_flag = F.lit(False)
    for flag in ("promotion", "epidemic"):
        bad_flag = bad_flag | F.coalesce(~F.col(flag).isin(0, 1), F.lit(False))
    reason = (F.when(F.col("inventory_level").isNull() | F.col("demand").isNull() | F.col("price").isNull(), "null_required")
              .when(bad_flag, "bad_flag").when(F.col("region").isNull(), "no_region").when(F.col("category").isNull(), "no_category"))
    records = (current.withColumnsRenamed({"region": "filed_region", "category": "filed_category"})
               .join(stores, "store_id", "left").join(products, SERIES, "left").withColumn("reason", reason))
    return stores, products, records


def settled_master(records: DataFrame) -> DataFrame:
    """The master table of records that carry their region and category."""
    return records.select(*_fact_metrics(), "region", "location_type", "category").select(*MASTER_COLUMNS)


def current_stock(fact: DataFrame) -> DataFrame:
    """Inventory of each series on that series' own newest date.

    The newest date per series is an aggregate joined back on the key, which a
    skewed series cannot pin to one sort; repeated keys give several rows.
    """
    keyed = fact.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    newest = keyed.groupBy(*SERIES).agg(F.max("record_date").alias("record_date"))
    return (keyed.select("store_id", "product_id", "record_date", "inventory_level")
            .join(newest, SERIES + ["record_date"], "left_semi")
            .select("store_id", "product_id", "inventory_level"))


def latest_day(df: DataFrame, col: str = "record_date") -> DataFrame:
    """Rows on the newest date of the whole table (one global date)."""
    newest = df.select(F.max(col)).scalar()
    return df.where(F.col(col) == newest)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _primary_key_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct keys held by several rows plus rows with a NULL key part."""
    null_part = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
               .select(F.when(null_part, F.col("n"))
                       .when(F.col("n") > 1, F.lit(1)).otherwise(F.lit(0)).alias("v")))
    return per_key.agg(F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("violations"))


def _rule(table: str, rule: str, counted: DataFrame) -> DataFrame:
    return counted.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                          F.col("violations").cast("long"))


def _missing_refs(child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    keyed = child.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    return (keyed.join(parent.select(*keys).dropDuplicates(keys), keys, "left_anti")
            .agg(F.count(F.lit(1)).alias("violations")))


def constraint_violations(stores: DataFrame, store_products: DataFrame,
                          fact: DataFrame) -> DataFrame:
    """Breaches of the warehouse's key, not-null, check and foreign-key rules.

    Thirteen (table_name, rule, violations) rows. Not-null and check rules of
    one table share one aggregate pass.
    """
    def flag_bad(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.col(c).isin(0, 1)

    store_checks = stores.agg(
        _count_if(F.col("region").isNull()).alias("not_null_region"),
        _count_if(F.col("location_type").isNull()
                  | ~F.col("location_type").isin(*LOCATION_TYPES)).alias("location_type"))
    product_checks = store_products.agg(
        _count_if(F.col("category").isNull()).alias("not_null_category"))
    fact_checks = fact.agg(
        _count_if(F.col("inventory_level").isNull()).alias("not_null_inventory_level"),
        _count_if(F.col("demand").isNull()).alias("not_null_demand"),
        _count_if(F.col("price").isNull()).alias("not_null_price"),
        _count_if(flag_bad("promotion")).alias("check_promotion"),
        _count_if(flag_bad("epidemic")).alias("check_epidemic"))

    def unpivot(table: str, checks: DataFrame, names: list[str]) -> DataFrame:
        return checks.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("rule"),
                     F.col(n).cast("long").alias("violations")) for n in names])).alias("r")
        ).select("r.*")

    parts = [
        _rule("stores", "primary_key", _primary_key_count(stores, ["store_id"])),
        unpivot("stores", store_checks, ["not_null_region", "location_type"]),
        _rule("store_products", "primary_key",
              _primary_key_count(store_products, ["store_id", "product_id"])),
        unpivot("store_products", product_checks, ["not_null_category"]),
        _rule("store_products", "foreign_key_store",
              _missing_refs(store_products, stores, ["store_id"])),
        _rule("daily_fact", "primary_key",
              _primary_key_count(fact, ["record_date", "store_id", "product_id"])),
        unpivot("daily_fact", fact_checks,
                ["not_null_inventory_level", "not_null_demand", "not_null_price",
                 "check_promotion", "check_epidemic"]),
        _rule("daily_fact", "foreign_key_store_product",
              _missing_refs(fact, store_products, ["store_id", "product_id"])),
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) for the warehouse tables, over the clean CTE.

STORES_DIM_SQL = f"""WITH {CLEAN_CTE_SQL}
SELECT DISTINCT store_id, region, 'Retail_Branch' AS location_type FROM clean"""

STORE_PRODUCTS_DIM_SQL = f"""WITH {CLEAN_CTE_SQL}
SELECT DISTINCT store_id, product_id, category FROM clean"""

DAILY_FACT_SQL = f"""WITH {CLEAN_CTE_SQL}
SELECT {', '.join(FACT_COLUMNS)} FROM clean"""

MASTER_METRICS_SQL = """f.record_date, f.store_id, f.product_id, f.inventory_level, f.units_sold,
  f.demand, f.price, f.discount, f.promotion,
  f.units_sold * f.price * (1 - f.discount / 100) AS revenue,
  CASE WHEN f.inventory_level < f.demand THEN 1 ELSE 0 END AS is_stockout,
  f.inventory_level * f.price AS inventory_value,
  CASE WHEN f.demand - f.units_sold < 0 THEN 0 ELSE f.demand - f.units_sold END AS lost_demand,
  CASE WHEN f.inventory_level > 2 * f.demand THEN 1 ELSE 0 END AS overstock,
  f.units_sold / CASE WHEN f.inventory_level < 1 THEN 1 ELSE f.inventory_level END AS sell_through_rate,
  f.inventory_level / CASE WHEN f.demand < 1 THEN 1 ELSE f.demand END AS coverage_days,
  f.price - f.competitor_pricing AS price_gap"""

MASTER_TABLE_SQL = f"""WITH {CLEAN_CTE_SQL},
stores AS (SELECT DISTINCT store_id, region, 'Retail_Branch' AS location_type FROM clean),
sp AS (SELECT DISTINCT store_id, product_id, category FROM clean)
SELECT {MASTER_METRICS_SQL}, s.region, s.location_type, p.category
FROM clean f LEFT JOIN stores s ON f.store_id = s.store_id
LEFT JOIN sp p ON f.store_id = p.store_id AND f.product_id = p.product_id"""

SETTLED_MASTER_SQL = f"""WITH {CURRENT_CTE_SQL},
regions AS (SELECT store_id, region FROM cur WHERE region IS NOT NULL GROUP BY store_id, region
  QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, region) = 1),
categories AS (SELECT store_id, product_id, category FROM cur WHERE category IS NOT NULL
  GROUP BY store_id, product_id, category
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY count(*) DESC, category) = 1)
SELECT {MASTER_METRICS_SQL}, s.region, 'Retail_Branch' AS location_type, p.category
FROM cur f JOIN regions s ON f.store_id = s.store_id
JOIN categories p ON f.store_id = p.store_id AND f.product_id = p.product_id
WHERE f.inventory_level IS NOT NULL AND f.demand IS NOT NULL AND f.price IS NOT NULL
  AND coalesce(f.promotion, 0) IN (0, 1) AND coalesce(f.epidemic, 0) IN (0, 1)"""

CONSTRAINT_VIOLATIONS_SQL = f"""WITH {CLEAN_CTE_SQL},
stores AS (SELECT DISTINCT store_id, region, 'Retail_Branch' AS location_type FROM clean),
sp AS (SELECT DISTINCT store_id, product_id, category FROM clean),
fact AS (SELECT * FROM clean)
SELECT 'stores' AS table_name, 'primary_key' AS rule,
  ((SELECT count(*) FROM (SELECT store_id FROM stores WHERE store_id IS NOT NULL
     GROUP BY store_id HAVING count(*) > 1))
   + (SELECT count(*) FROM stores WHERE store_id IS NULL))::BIGINT AS violations
UNION ALL SELECT 'stores', 'not_null_region', (SELECT count(*) FROM stores WHERE region IS NULL)
UNION ALL SELECT 'stores', 'location_type', (SELECT count(*) FROM stores
  WHERE location_type IS NULL OR location_type NOT IN ('Retail_Branch', 'Warehouse'))
UNION ALL SELECT 'store_products', 'primary_key',
  (SELECT count(*) FROM (SELECT 1 FROM sp WHERE store_id IS NOT NULL AND product_id IS NOT NULL
     GROUP BY store_id, product_id HAVING count(*) > 1))
  + (SELECT count(*) FROM sp WHERE store_id IS NULL OR product_id IS NULL)
UNION ALL SELECT 'store_products', 'not_null_category', (SELECT count(*) FROM sp WHERE category IS NULL)
UNION ALL SELECT 'store_products', 'foreign_key_store', (SELECT count(*) FROM sp
  WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL))
UNION ALL SELECT 'daily_fact', 'primary_key',
  (SELECT count(*) FROM (SELECT 1 FROM fact
     WHERE record_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
     GROUP BY record_date, store_id, product_id HAVING count(*) > 1))
  + (SELECT count(*) FROM fact WHERE record_date IS NULL OR store_id IS NULL OR product_id IS NULL)
UNION ALL SELECT 'daily_fact', 'not_null_inventory_level', (SELECT count(*) FROM fact WHERE inventory_level IS NULL)
UNION ALL SELECT 'daily_fact', 'not_null_demand', (SELECT count(*) FROM fact WHERE demand IS NULL)
UNION ALL SELECT 'daily_fact', 'not_null_price', (SELECT count(*) FROM fact WHERE price IS NULL)
UNION ALL SELECT 'daily_fact', 'check_promotion', (SELECT count(*) FROM fact WHERE promotion NOT IN (0, 1))
UNION ALL SELECT 'daily_fact', 'check_epidemic', (SELECT count(*) FROM fact WHERE epidemic NOT IN (0, 1))
UNION ALL SELECT 'daily_fact', 'foreign_key_store_product', (SELECT count(*) FROM fact f
  WHERE f.store_id IS NOT NULL AND f.product_id IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM sp WHERE sp.store_id = f.store_id AND sp.product_id = f.product_id))"""

CURRENT_STOCK_SQL = f"""WITH {CLEAN_CTE_SQL}
SELECT store_id, product_id, inventory_level FROM clean c
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  AND record_date = (SELECT max(record_date) FROM clean m
                     WHERE m.store_id = c.store_id AND m.product_id = c.product_id)"""

LATEST_DAY_ROWS_SQL = f"""WITH {CLEAN_CTE_SQL}
SELECT * FROM clean WHERE record_date = (SELECT max(record_date) FROM clean)"""

PANEL_PROFILE_SQL = f"""WITH {CLEAN_CTE_SQL}
SELECT count(*)::BIGINT AS rows, min(record_date) AS first_date, max(record_date) AS last_date,
  count(DISTINCT store_id)::BIGINT AS stores, count(DISTINCT product_id)::BIGINT AS products,
  count(DISTINCT CASE WHEN store_id IS NOT NULL AND product_id IS NOT NULL
        THEN store_id || chr(1) || product_id END)::BIGINT AS series
FROM clean"""

LIST_STORES_SQL = f"""WITH {CLEAN_CTE_SQL}
SELECT store_id, count(*)::BIGINT AS rows FROM clean WHERE store_id IS NOT NULL GROUP BY store_id"""

RECORD_METRICS_SQL = f"""WITH {CLEAN_CTE_SQL}
SELECT record_date, store_id, product_id,
  units_sold * price * (1 - discount / 100) AS revenue,
  units_sold * price * (1 - discount / 100) - units_sold * price * 0.4 AS gross_profit,
  inventory_level * price AS inventory_value,
  CASE WHEN demand - units_sold < 0 THEN 0 ELSE demand - units_sold END AS lost_demand,
  CASE WHEN demand - inventory_level < 0 THEN 0 ELSE demand - inventory_level END AS stock_shortfall,
  units_sold / CASE WHEN inventory_level < 1 THEN 1 ELSE inventory_level END AS sell_through_rate,
  inventory_level / CASE WHEN demand < 1 THEN 1 ELSE demand END AS coverage_days,
  price - competitor_pricing AS price_gap,
  coalesce(inventory_level < demand, false) AS is_stockout,
  coalesce(inventory_level > 2 * demand, false) AS is_overstock
FROM clean"""

CALENDAR_FEATURES_SQL = f"""WITH {CLEAN_CTE_SQL}
SELECT DISTINCT record_date, year(record_date)::INT AS year, month(record_date)::INT AS month,
  day(record_date)::INT AS day, (isodow(record_date) - 1)::INT AS weekday,
  weekofyear(record_date)::INT AS iso_week, quarter(record_date)::INT AS quarter,
  CASE WHEN isodow(record_date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM clean"""
