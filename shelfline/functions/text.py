"""Text rendering of numbers and records as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(x: Column | str) -> Column:
    """Shortest decimal that reads back as the same double, never in exponent form.

    Spark prints doubles outside [1e-3, 1e7) as ``1.0E7``; there the decimal
    point is moved within the text, so no digit is lost, and at least one
    fractional digit stays (``10000000.0``, ``0.00012``).
    """
    x = _col(x)
    plain = x.cast("string")
    form = r"^(-?)(\d)\.(\d+?)0*E(-?\d+)$"
    sign, digits = F.regexp_extract(plain, form, 1), F.concat(
        F.regexp_extract(plain, form, 2), F.regexp_replace(F.regexp_extract(plain, form, 3), "^0$", ""))
    power = F.regexp_extract(plain, form, 4).try_cast("int")
    whole = F.rpad(digits, power + 1, F.lit("0"))
    rest = F.substring(digits, power + 2, F.length(digits))
    expanded = F.concat(sign, F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits))
                        .otherwise(F.concat(whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))))
    return (F.when(x.isNull(), F.lit(None))
            .when(F.isnan(x), F.lit("nan"))
            .when(plain == "Infinity", F.lit("inf"))
            .when(plain == "-Infinity", F.lit("-inf"))
            .when(plain.contains("E") & expanded.isNotNull(), expanded)
            .otherwise(plain))


def round_half_even(x: Column | str, places: int) -> Column:
    """Round the exact binary value of a double half to even, as a double.

    Formatting rounds the binary value itself, so 2.675 (stored just below
    2.675) becomes 2.67.
    """
    return F.regexp_replace(F.format_number(_col(x), places), ",", "").cast("double")


def rint_round(x: Column | str, places: int = 0) -> Column:
    """Round by scaling, rounding half to even to an integer and scaling back."""
    scale = 10 ** places
    return F.rint(_col(x) * scale) / scale if places else F.rint(_col(x))


def or_nan(text: Column) -> Column:
    """Missing values print as 'nan'."""
    return F.coalesce(text, F.lit("nan"))


def whole_text(x: Column | str) -> Column:
    return or_nan(_col(x).cast("string"))


def fixed(x: Column | str, places: int) -> Column:
    """Fixed-point text without thousands separators, half to even on the binary value."""
    return F.regexp_replace(F.format_number(_col(x), places), ",", "")


def number_label(x: Column | str, money: bool = False) -> Column:
    """Abbreviate a number for display: 1.23M, 4.5K or a whole number.

    Negatives are never abbreviated. Money gets a '$' before any minus sign.
    """
    x = _col(x)
    body = (F.when(x >= 1_000_000, F.concat(fixed(x / 1e6, 2), F.lit("M")))
            .when(x >= 1_000, F.concat(fixed(x / 1e3, 1), F.lit("K")))
            .otherwise(fixed(x, 0)))
    if money:
        body = F.concat(F.lit("$"), body)
    return F.when(x.isNull(), F.lit(None)).otherwise(body)


def rate_label(x: Column | str) -> Column:
    x = _col(x)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.concat(fixed(x, 1), F.lit("%")))


def with_labels(df: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Add ``<col>_label`` display columns: kind 'money' ($ and K/M),
    'count' (K/M) or 'rate' (one decimal and %)."""
    labels = []
    for col, kind in kinds.items():
        value = F.col(col).cast("double")
        if kind == "rate":
            label = rate_label(value)
        elif kind in ("money", "count"):
            label = number_label(value, money=(kind == "money"))
        else:
            raise ValueError(f"unknown label kind: {kind}")
        labels.append(label.alias(f"{col}_label"))
    return df.select("*", *labels)
