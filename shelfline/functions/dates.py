"""Date parsing and calendar attributes as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accepted text forms of a record date, tried in this order after trimming:
# ISO year-month-day (optionally with a midnight time), then day first with
# '-', '/' or '.' separators, then month first when the day-first reading is
# not a real calendar date.
ISO_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( 00:00:00)?$"
DMY_PATTERN = r"^([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{4})$"


def parse_record_date(raw: Column | str) -> Column:
    """Parse mixed-format date text; NULL when no reading is a real date.

    One structural match picks the form, then a single strict parse reads it
    (strict parsing turns 2023-02-30 into NULL instead of rolling it over).
    Day-first text is read with one separator after mapping '/' and '.' to '-'.
    """
    text = F.trim(F.col(raw) if isinstance(raw, str) else raw)
    dashed = F.translate(text, "/.", "--")
    return (F.when(text.rlike(ISO_PATTERN), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
            .when(text.rlike(DMY_PATTERN),
                  F.coalesce(F.try_to_date(dashed, "d-M-yyyy"),
                             F.try_to_date(dashed, "M-d-yyyy"))))


def weekday_monday0(d: Column) -> Column:
    """Weekday with Monday 0 and Sunday 6 (not Spark's Sunday-1 dayofweek)."""
    return F.weekday(d)


def calendar_columns(d: Column) -> list[Column]:
    """Year, month, day, weekday, ISO week, quarter and weekend flag of a date."""
    wd = weekday_monday0(d)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        wd.alias("weekday"),
        F.weekofyear(d).alias("iso_week"),
        F.quarter(d).alias("quarter"),
        F.when(wd >= 5, 1).otherwise(0).alias("is_weekend"),
    ]


def month_key(d: Column) -> Column:
    """Sortable month bucket text, 'yyyy-MM'."""
    return F.date_format(d, "yyyy-MM")


def day_key(d: Column) -> Column:
    """Sortable day text, 'yyyy-MM-dd'."""
    return F.date_format(d, "yyyy-MM-dd")


def period_key(d: Column, grain: str = "month") -> Column:
    """Sortable period text of a date: 'yyyy-MM' for months, 'yyyy-MM-dd' for days."""
    if grain == "month":
        return month_key(d)
    if grain == "day":
        return day_key(d)
    raise ValueError(f"unknown grain: {grain}")
