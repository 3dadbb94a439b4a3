"""Current records: one row per daily key, the latest landed version winning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ..functions.dates import parse_record_date
from ..schema import KEY, SERIES, SOURCE_COLUMNS
from .cleaning import CUTOFF, PARSED_DATE_SQL

VALUE_COLUMNS = [c for c in SOURCE_COLUMNS if c not in KEY]


def mergeable_rows(landed: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Landed rows that may enter the current table: a real date on or before
    the cutoff and non-NULL store and product (blank rows fail the date rule)."""
    return (landed.withColumn("record_date", parse_record_date("record_date"))
            .where((F.col("record_date") <= F.lit(cutoff))
                   & F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
            .select(*SOURCE_COLUMNS, "ingested_at"))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Keep, per (record_date, store_id, product_id), the row landed last.

    The winner is a maximum over whole rows. Rows are dealt out by series first:
    a task sorts one share of them instead of a whole input file, and steps over
    series that follow find their rows together. Of versions that landed at the
    same time the one with the greatest values wins (column by column, NULL
    lowest): the order of the rows changes nothing.
    """
    latest = F.max(F.struct("ingested_at", *VALUE_COLUMNS)).alias("latest")
    return rows.repartition(*SERIES).groupBy(*KEY).agg(latest).select(*KEY, *[f"latest.{c}" for c in VALUE_COLUMNS], "latest.ingested_at")


def current_records(landed: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """The table of current daily records derived from all landed rows."""
    return latest_per_key(mergeable_rows(landed, cutoff))


# Reference SQL (DuckDB) for the current records: mergeable rows, latest
# landing per key. Ties on ingested_at are broken by the value columns.
CURRENT_CTE_SQL = f"""merged AS (
  SELECT {PARSED_DATE_SQL} AS pdate, * EXCLUDE (record_date) FROM daily_ops
),
cur AS (
  SELECT pdate AS record_date, {', '.join(['store_id', 'product_id'] + VALUE_COLUMNS)}, ingested_at
  FROM merged
  WHERE pdate <= DATE '2024-01-31' AND store_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pdate, store_id, product_id
      ORDER BY ingested_at DESC, {', '.join(c + ' DESC NULLS LAST' for c in VALUE_COLUMNS)}) = 1
)"""

CURRENT_RECORDS_SQL = f"WITH {CURRENT_CTE_SQL} SELECT * FROM cur"
