"""Per-record inventory and sales metrics as Column expressions.

A NULL input makes a numeric metric NULL and a flag false. ``greatest`` and
``least`` skip NULLs, so floors are written with ``when``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

COST_RATIO = 0.4  # cost of goods as a share of the list price


def _c(name: str) -> Column:
    return F.col(name)


def _floor_at(x: Column, low) -> Column:
    return F.when(x < low, F.lit(low)).otherwise(x)


def revenue() -> Column:
    """units_sold x price x (1 - discount / 100)."""
    return _c("units_sold") * _c("price") * (F.lit(1) - _c("discount") / 100)


def gross_profit(cost_ratio: float = COST_RATIO) -> Column:
    """Revenue less units_sold x price x cost_ratio (cost on the list price)."""
    return revenue() - _c("units_sold") * _c("price") * F.lit(cost_ratio)


def inventory_value() -> Column:
    return _c("inventory_level") * _c("price")


def lost_demand() -> Column:
    """Demand not sold: demand - units_sold, floored at 0."""
    return _floor_at(_c("demand") - _c("units_sold"), 0)


def stock_shortfall() -> Column:
    """Demand not covered by stock: demand - inventory_level, floored at 0."""
    return _floor_at(_c("demand") - _c("inventory_level"), 0)


def sell_through_rate() -> Column:
    return _c("units_sold") / _floor_at(_c("inventory_level"), 1)


inventory_turnover = sell_through_rate


def coverage_days() -> Column:
    return _c("inventory_level") / _floor_at(_c("demand"), 1)


def price_gap() -> Column:
    return _c("price") - _c("competitor_pricing")


def is_stockout() -> Column:
    return F.coalesce(_c("inventory_level") < _c("demand"), F.lit(False))


def is_overstock() -> Column:
    return F.coalesce(_c("inventory_level") > _c("demand") * 2, F.lit(False))


def record_metric_columns() -> list[Column]:
    """Every row metric, named as in the metric tables."""
    return [
        revenue().alias("revenue"),
        gross_profit().alias("gross_profit"),
        inventory_value().alias("inventory_value"),
        lost_demand().alias("lost_demand"),
        stock_shortfall().alias("stock_shortfall"),
        sell_through_rate().alias("sell_through_rate"),
        coverage_days().alias("coverage_days"),
        price_gap().alias("price_gap"),
        is_stockout().alias("is_stockout"),
        is_overstock().alias("is_overstock"),
    ]


def with_metrics(df: DataFrame) -> DataFrame:
    """Add all row metrics plus ``inventory_turnover`` in one projection."""
    return df.select("*", *record_metric_columns(),
                     sell_through_rate().alias("inventory_turnover"))
