"""Cleaning of landed daily records, with quarantine and conflict reports.

Cleaning drops rows whose 16 source columns are all NULL, keeps one row of each
group of rows equal in those columns (raw date text compared before parsing),
parses the mixed date forms and keeps days up to the cutoff.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.dates import parse_record_date
from ..schema import SOURCE_COLUMNS

CUTOFF = dt.date(2024, 1, 31)  # last day the warehouse keeps


def _all_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])


def drop_blank_rows(df: DataFrame, cols: list[str] = SOURCE_COLUMNS) -> DataFrame:
    """Drop rows where every source column is NULL."""
    return df.dropna(how="all", subset=cols)


def drop_repeated_rows(df: DataFrame, cols: list[str] = SOURCE_COLUMNS) -> DataFrame:
    """Keep one row per group equal in ``cols`` (NULL equals NULL).

    Rows are dealt out by their values first, so a task compares one share of
    them and never keeps all different rows of a large input file in memory.
    """
    return df.select(*cols).repartition(*cols).dropDuplicates(cols)


def parse_dates(df: DataFrame, col: str = "record_date") -> DataFrame:
    """Replace raw date text with the date it denotes (NULL if none)."""
    return df.withColumn(col, parse_record_date(col))


def until(df: DataFrame, cutoff: dt.date = CUTOFF, col: str = "record_date") -> DataFrame:
    """Keep rows dated on or before the cutoff; NULL dates drop out."""
    return df.where(F.col(col) <= F.lit(cutoff))


def clean_daily_ops(landed: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Blank and repeated rows out, dates parsed, days up to the cutoff kept."""
    return (landed.transform(drop_blank_rows)
            .transform(drop_repeated_rows)
            .transform(parse_dates)
            .transform(lambda d: until(d, cutoff))
            .select(*SOURCE_COLUMNS))


def fill_missing(df: DataFrame) -> DataFrame:
    """Missing numbers become 0 and missing flags false; text stays NULL."""
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("long", "integer", "double", "float", "short")]
    flags = [f.name for f in df.schema.fields if f.dataType.typeName() == "boolean"]
    out = df.fillna(0, subset=numeric) if numeric else df
    return out.fillna(False, subset=flags) if flags else out


def for_store(df: DataFrame, store_id: str | None = None) -> DataFrame:
    """Rows of one store, or every row when ``store_id`` is None."""
    return df if store_id is None else df.where(F.col("store_id") == store_id)


def trailing_days(df: DataFrame, days: int | None = None, by: tuple[str, ...] = (),
                  col: str = "record_date") -> DataFrame:
    """Rows dated on or after the newest date minus ``days`` (both ends kept),
    the newest date taken per ``by`` group; ``None`` keeps all time.

    The per-group newest date is a small aggregate joined back on the group
    keys (a one-value subquery without groups), never a window over rows."""
    if days is None:
        return df
    if not by:
        newest = df.select(F.max(col)).scalar()
        return df.where(F.col(col) >= F.date_sub(newest, days))
    newest = df.groupBy(*by).agg(F.max(col).alias("_newest"))
    return (df.join(newest, list(by), "inner")
            .where(F.col(col) >= F.date_sub(F.col("_newest"), days)).drop("_newest"))


def parse_record_dates(landed: DataFrame) -> DataFrame:
    """Each distinct raw date text, the day it denotes and how many rows hold it."""
    return (landed.where(F.col("record_date").isNotNull())
            .groupBy(F.col("record_date").alias("raw_text"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_text", parse_record_date("raw_text").alias("parsed_date"), "rows"))


REASONS = ["blank", "repeat", "bad_date", "after_cutoff", "null_key",
           "null_required", "bad_flag"]


def quarantine_daily_ops(landed: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Landed rows that cleaning or the fact rules reject, with the first reason.

    Among rows equal in the 16 source columns, the one landed first is kept and
    the others are repeats. Exact copies (equal in all 17 columns) cannot be
    told apart, so they are counted per distinct row (a map-side combined
    aggregate) and replayed with ``array_repeat``: a hot group of copies never
    gathers its rows in one task. One pass yields every reason.
    """
    cols = SOURCE_COLUMNS
    copies = (landed.groupBy(*cols, "ingested_at")
              .agg(F.count(F.lit(1)).alias("copies")))
    # The first landing per group is found among the collapsed rows, one per
    # distinct landing time, so copies never reach this window one by one.
    group = Window.partitionBy(*cols)
    ranked = copies.withColumn("first_at", F.min("ingested_at").over(group))
    is_first = F.coalesce(F.col("ingested_at") == F.col("first_at"), F.lit(False))
    parsed = parse_record_date("record_date")
    rule = (F.when(parsed.isNull(), "bad_date")
            .when(parsed > F.lit(cutoff), "after_cutoff")
            .when(F.col("store_id").isNull() | F.col("product_id").isNull(), "null_key")
            .when(F.col("inventory_level").isNull() | F.col("demand").isNull()
                  | F.col("price").isNull(), "null_required")
            .when((F.col("promotion").isNotNull() & ~F.col("promotion").isin(0, 1))
                  | (F.col("epidemic").isNotNull() & ~F.col("epidemic").isin(0, 1)),
                  "bad_flag"))
    # Blank rows are all rejected as blank. Otherwise each group keeps one copy
    # of its first landing, which is rejected only if a rule applies; every
    # other copy is a repeat.
    n_repeats = F.when(is_first, F.col("copies") - 1).otherwise(F.col("copies")).cast("int")
    reasons = (F.when(_all_null(cols), F.array_repeat(F.lit("blank"), F.col("copies").cast("int")))
               .otherwise(F.concat(
                   F.array_repeat(F.lit("repeat"), n_repeats),
                   F.when(is_first & rule.isNotNull(), F.array(rule))
                   .otherwise(F.array().cast("array<string>")))))
    return ranked.select(*cols, "ingested_at", F.explode(reasons).alias("reason"))


def record_key_conflicts(clean: DataFrame) -> DataFrame:
    """Keys that still hold several versions after cleaning, with value ranges."""
    return (clean.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("record_date", "store_id", "product_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("demand").alias("min_demand"), F.max("demand").alias("max_demand"),
                 F.min("inventory_level").alias("min_inventory"),
                 F.max("inventory_level").alias("max_inventory"))
            .where(F.col("versions") > 1))


def _value_conflicts(clean: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    # Distinct (key, value) first, so the per-key list holds distinct texts only.
    keyed = clean.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    rows = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    values = (keyed.select(*keys, value).distinct()
              .groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("_distinct"),
                   F.array_sort(F.collect_list(value)).alias(out),
                   F.max(F.col(value).isNull()).alias("has_null"))
              .where(F.col("_distinct") > 1))
    return values.join(rows, keys, "inner").select(*keys, out, "has_null", "rows")


def store_region_conflicts(clean: DataFrame) -> DataFrame:
    """Stores filed under more than one region text (NULL counts as a value)."""
    return _value_conflicts(clean, ["store_id"], "region", "regions")


def category_conflicts(clean: DataFrame) -> DataFrame:
    """Store-product pairs filed under more than one category text."""
    return _value_conflicts(clean, ["store_id", "product_id"], "category", "categories")


# Reference SQL (DuckDB) stating the cleaning rules independently of the Spark
# code. Views carry the table names; later statements build on these CTEs.
PARSED_DATE_SQL = r"""CASE
  WHEN regexp_matches(trim(record_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$')
    THEN try_strptime(substr(trim(record_date), 1, 10), '%Y-%m-%d')::DATE
  WHEN regexp_matches(trim(record_date), '^[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}$')
    THEN coalesce(
      try_strptime(regexp_replace(trim(record_date),
        '^([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{4})$', '\3-\2-\1'), '%Y-%m-%d')::DATE,
      try_strptime(regexp_replace(trim(record_date),
        '^([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{4})$', '\3-\1-\2'), '%Y-%m-%d')::DATE)
END"""

SOURCE_LIST_SQL = ", ".join(SOURCE_COLUMNS)
NOT_BLANK_SQL = "NOT (" + " AND ".join(f"{c} IS NULL" for c in SOURCE_COLUMNS) + ")"

CLEAN_CTE_SQL = f"""clean AS (
  SELECT {PARSED_DATE_SQL.replace('record_date', 'd.record_date')} AS record_date,
         {', '.join('d.' + c for c in SOURCE_COLUMNS[1:])}
  FROM (SELECT DISTINCT {SOURCE_LIST_SQL} FROM daily_ops WHERE {NOT_BLANK_SQL}) d
  WHERE ({PARSED_DATE_SQL.replace('record_date', 'd.record_date')}) <= DATE '2024-01-31'
)"""

CLEAN_DAILY_OPS_SQL = f"WITH {CLEAN_CTE_SQL} SELECT * FROM clean"

PARSE_RECORD_DATES_SQL = f"""SELECT record_date AS raw_text, {PARSED_DATE_SQL} AS parsed_date,
       count(*)::BIGINT AS rows
FROM daily_ops WHERE record_date IS NOT NULL GROUP BY record_date"""

RECORD_KEY_CONFLICTS_SQL = f"""WITH {CLEAN_CTE_SQL}
SELECT record_date, store_id, product_id, count(*)::BIGINT AS versions,
       min(demand) AS min_demand, max(demand) AS max_demand,
       min(inventory_level) AS min_inventory, max(inventory_level) AS max_inventory
FROM clean WHERE store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY record_date, store_id, product_id HAVING count(*) > 1"""

STORE_REGION_CONFLICTS_SQL = f"""WITH {CLEAN_CTE_SQL}
SELECT store_id, list_sort(list_distinct(list(region))) AS regions,
       bool_or(region IS NULL) AS has_null, count(*)::BIGINT AS rows
FROM clean WHERE store_id IS NOT NULL GROUP BY store_id
HAVING count(DISTINCT region) + max(CASE WHEN region IS NULL THEN 1 ELSE 0 END) > 1"""

CATEGORY_CONFLICTS_SQL = f"""WITH {CLEAN_CTE_SQL}
SELECT store_id, product_id, list_sort(list_distinct(list(category))) AS categories,
       bool_or(category IS NULL) AS has_null, count(*)::BIGINT AS rows
FROM clean WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY store_id, product_id
HAVING count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) > 1"""

QUARANTINE_DAILY_OPS_SQL = f"""WITH nb AS (
  SELECT *, row_number() OVER (PARTITION BY {SOURCE_LIST_SQL} ORDER BY ingested_at) AS rn
  FROM daily_ops WHERE {NOT_BLANK_SQL}),
k AS (SELECT *, {PARSED_DATE_SQL} AS pd FROM nb WHERE rn = 1)
SELECT * EXCLUDE (rn, pd) FROM (
  SELECT *, NULL AS rn, NULL AS pd, 'blank' AS reason FROM daily_ops WHERE NOT ({NOT_BLANK_SQL})
  UNION ALL SELECT *, NULL AS pd, 'repeat' FROM nb WHERE rn > 1
  UNION ALL SELECT *, CASE
      WHEN pd IS NULL THEN 'bad_date'
      WHEN pd > DATE '2024-01-31' THEN 'after_cutoff'
      WHEN store_id IS NULL OR product_id IS NULL THEN 'null_key'
      WHEN inventory_level IS NULL OR demand IS NULL OR price IS NULL THEN 'null_required'
      WHEN (promotion IS NOT NULL AND promotion NOT IN (0, 1))
        OR (epidemic IS NOT NULL AND epidemic NOT IN (0, 1)) THEN 'bad_flag'
    END FROM k) x
WHERE reason IS NOT NULL"""
