"""KPI reports, trends and breakdowns over current records with row metrics.

Inputs carry the columns of ``functions.metrics.with_metrics``. Sums skip NULL
and are 0 when nothing is left, means skip NULL, and a rate is 100 x the share
of rows whose flag is true. Every report is a hash aggregate with a map-side
partial step; ``by`` columns turn a chain report into one report per group in
the same job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.dates import month_key
from ..functions.text import number_label, rate_label, rint_round
from .current import CURRENT_CTE_SQL


def sum0(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0))


def rate(flag: Column | str) -> Column:
    flag = F.col(flag) if isinstance(flag, str) else flag
    return F.avg(flag.cast("int")) * 100


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def lift(promoted: Column, unpromoted: Column) -> Column:
    """100 x (promoted / unpromoted - 1); NULL when a side is missing or 0."""
    return F.when(unpromoted != 0, (promoted / unpromoted - 1) * 100)


def floored_lift(promoted: Column, unpromoted: Column) -> Column:
    """As ``lift`` with the unpromoted mean floored at 1."""
    floor = F.when(unpromoted < 1, F.lit(1.0)).otherwise(unpromoted)
    return (promoted / floor - 1) * 100


def _masked(c: Column | str, mask: Column | None) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c if mask is None else F.when(mask, c)


def _promo_means(mask: Column | None = None) -> tuple[Column, Column]:
    promo = F.col("promotion")
    base = F.lit(True) if mask is None else mask
    return (F.avg(F.when(base & (promo == 1), F.col("revenue"))),
            F.avg(F.when(base & (promo == 0), F.col("revenue"))))


def _period_rows(agg: DataFrame, keys: list[str], periods: list[str],
                 fields: list[str]) -> DataFrame:
    """Turn one struct column per period into one row per period."""
    rows = F.array(*[F.struct(F.lit(p).alias("period"),
                              *[F.col(f"{p}.{f}").alias(f) for f in fields])
                     for p in periods])
    return agg.select(*keys, F.inline(rows))


# ---------------------------------------------------------------- chain KPIs
#
# Period KPIs pre-aggregate the records once per (group, day) into sums and
# counts; anchors such as the newest date come from a window over that small
# table, and every period is a masked sum over it. The records are read once
# and the shuffle carries one row per group and day.

def _partial_sums(m: DataFrame, by: list[str]) -> DataFrame:
    """Per (by, record_date): sums and non-NULL counts of every KPI input."""
    def sc(name, col):
        return [F.sum(col).alias(f"s_{name}"), F.count(col).alias(f"n_{name}")]

    promo = F.col("promotion")
    return m.groupBy(*by, "record_date").agg(
        *sc("revenue", F.col("revenue")), *sc("units_sold", F.col("units_sold")),
        *sc("demand", F.col("demand")), *sc("inventory_value", F.col("inventory_value")),
        *sc("gross_profit", F.col("gross_profit")), *sc("lost_demand", F.col("lost_demand")),
        *sc("turnover", F.col("inventory_turnover")), *sc("coverage", F.col("coverage_days")),
        *sc("sell_through", F.col("sell_through_rate")), *sc("price", F.col("price")),
        *sc("promoted", F.when(promo == 1, F.col("revenue"))),
        *sc("unpromoted", F.when(promo == 0, F.col("revenue"))),
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("is_stockout")).alias("stockout_rows"),
        count_if(F.col("is_overstock")).alias("overstock_rows"))


def _m(name: str, mask: Column | None) -> Column:
    return _masked(name, mask)


def _total(name: str, mask: Column | None) -> Column:
    """Sum of a partial sum column, 0 when nothing is left."""
    return sum0(_m(f"s_{name}", mask))


def _mean(name: str, mask: Column | None) -> Column:
    n = F.sum(_m(f"n_{name}", mask))
    return F.when(n > 0, F.sum(_m(f"s_{name}", mask)) / n)


def _rate(count: str, mask: Column | None) -> Column:
    rows = F.sum(_m("rows", mask))
    return F.when(rows > 0, F.sum(_m(count, mask)) * 100.0 / rows)


def _with_newest(partials: DataFrame, by: list[str]) -> DataFrame:
    """Attach each group's newest date, from a window over per-day rows."""
    return partials.withColumn("_newest",
                               F.max("record_date").over(Window.partitionBy(*by)))


def _trailing(days: list[int]) -> dict[str, Column]:
    return {f"last_{n}_days": F.col("record_date") >= F.date_sub(F.col("_newest"), n)
            for n in days}


def overview_kpis(m: DataFrame) -> DataFrame:
    """All-time revenue and units; inventory value, stockout and overstock
    rates on the table's newest date."""
    daily = _with_newest(_partial_sums(m, []), [])
    on_latest = F.col("record_date") == F.col("_newest")
    return daily.agg(
        _total("revenue", None).alias("revenue"),
        _total("units_sold", None).alias("units_sold"),
        F.max("record_date").alias("latest_date"),
        _total("inventory_value", on_latest).alias("latest_inventory_value"),
        _rate("stockout_rows", on_latest).alias("latest_stockout_rate"),
        _rate("overstock_rows", on_latest).alias("latest_overstock_rate"))


EXECUTIVE_FIELDS = ["revenue", "units_sold", "demand", "inventory_value", "gross_profit",
                    "lost_demand", "mean_turnover", "mean_coverage_days", "stockout_rate",
                    "overstock_rate", "sell_through_rate", "promo_lift"]


def _executive_struct(mask: Column | None) -> Column:
    return F.struct(
        _total("revenue", mask).alias("revenue"),
        _total("units_sold", mask).alias("units_sold"),
        _total("demand", mask).alias("demand"),
        _total("inventory_value", mask).alias("inventory_value"),
        _total("gross_profit", mask).alias("gross_profit"),
        _total("lost_demand", mask).alias("lost_demand"),
        _mean("turnover", mask).alias("mean_turnover"),
        _mean("coverage", mask).alias("mean_coverage_days"),
        _rate("stockout_rows", mask).alias("stockout_rate"),
        _rate("overstock_rows", mask).alias("overstock_rate"),
        (_mean("sell_through", mask) * 100).alias("sell_through_rate"),
        lift(_mean("promoted", mask), _mean("unpromoted", mask)).alias("promo_lift"))


def _period_report(m: DataFrame, by: list[str], days: list[int], struct_fn,
                   fields: list[str]) -> DataFrame:
    daily = _with_newest(_partial_sums(m, by), by)
    masks = {"all": None, **_trailing(days)}
    agg = (daily.groupBy(*by) if by else daily).agg(
        *[struct_fn(mask).alias(p) for p, mask in masks.items()])
    return _period_rows(agg, by, list(masks), fields)


def executive_kpis(m: DataFrame, days: tuple[int, ...] = (30, 90)) -> DataFrame:
    """Chain KPIs for all time and the trailing windows ending on the newest
    date (both ends included)."""
    return _period_report(m, [], list(days), _executive_struct, EXECUTIVE_FIELDS)


WAREHOUSE_FIELDS = ["inventory_value", "stockout_rows", "overstock_rows",
                    "mean_coverage_days", "mean_turnover"]


def _warehouse_struct(mask: Column | None) -> Column:
    return F.struct(
        _total("inventory_value", mask).alias("inventory_value"),
        sum0(_m("stockout_rows", mask)).alias("stockout_rows"),
        sum0(_m("overstock_rows", mask)).alias("overstock_rows"),
        _mean("coverage", mask).alias("mean_coverage_days"),
        _mean("turnover", mask).alias("mean_turnover"))


def warehouse_kpis(m: DataFrame, days: tuple[int, ...] = (30, 90)) -> DataFrame:
    """Inventory value, stockout and overstock row counts, mean coverage and
    turnover, for all time and the trailing windows."""
    return _period_report(m, [], list(days), _warehouse_struct, WAREHOUSE_FIELDS)


# ---------------------------------------------------------------- per store

STORE_FIELDS = ["revenue", "units_sold", "inventory_value", "promo_lift_floored",
                "demand", "lost_sales"]


def _store_struct(mask: Column | None) -> Column:
    return F.struct(
        _total("revenue", mask).alias("revenue"),
        _total("units_sold", mask).alias("units_sold"),
        _total("inventory_value", mask).alias("inventory_value"),
        floored_lift(_mean("promoted", mask), _mean("unpromoted", mask))
        .alias("promo_lift_floored"),
        _total("demand", mask).alias("demand"),
        (_total("lost_demand", mask) * _mean("price", mask)).alias("lost_sales"))


def store_kpis(m: DataFrame, days: tuple[int, ...] = (7, 30),
               by: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """Branch KPIs per store for all time and the store's own trailing
    windows (anchored on that store's newest date)."""
    return _period_report(m, list(by), list(days), _store_struct, STORE_FIELDS)


def promo_lift(m: DataFrame, by: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """Mean revenue with and without promotion and the lift, plain and floored."""
    promoted, unpromoted = _promo_means()
    return (m.groupBy(*by)
            .agg(promoted.alias("promoted_mean_revenue"),
                 unpromoted.alias("unpromoted_mean_revenue"))
            .select(*by, "promoted_mean_revenue", "unpromoted_mean_revenue",
                    lift(F.col("promoted_mean_revenue"), F.col("unpromoted_mean_revenue"))
                    .alias("promo_lift"),
                    floored_lift(F.col("promoted_mean_revenue"),
                                 F.col("unpromoted_mean_revenue")).alias("promo_lift_floored")))


def monthly_trend(m: DataFrame, by: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """Monthly sums of revenue, lost demand, units, demand and inventory value."""
    return (m.groupBy(*by, month_key(F.col("record_date")).alias("month"))
            .agg(sum0("revenue").alias("revenue"), sum0("lost_demand").alias("lost_demand"),
                 sum0("units_sold").alias("units_sold"), sum0("demand").alias("demand"),
                 sum0("inventory_value").alias("inventory_value")))


def daily_trend(m: DataFrame, by: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """Daily revenue and demand totals."""
    return (m.groupBy(*by, "record_date")
            .agg(sum0("revenue").alias("revenue"), sum0("demand").alias("demand")))


def inventory_health(m: DataFrame, by: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """Overstock, stockout and healthy (the rest) shares of record days."""
    return (m.groupBy(*by)
            .agg(rate("is_overstock").alias("overstock_rate"),
                 rate("is_stockout").alias("stockout_rate"))
            .withColumn("healthy_rate",
                        F.lit(100.0) - F.col("overstock_rate") - F.col("stockout_rate")))


def lost_revenue(m: DataFrame, by: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """Lost units and their value row by row and by the mean-price shortcut."""
    return (m.groupBy(*by)
            .agg(sum0("lost_demand").alias("lost_units"),
                 sum0(F.col("lost_demand") * F.col("price")).alias("lost_revenue"),
                 F.avg("price").alias("_mean_price"))
            .select(*by, "lost_units", "lost_revenue",
                    (F.col("lost_units") * F.col("_mean_price"))
                    .alias("lost_revenue_by_mean_price")))


def inventory_vs_demand(m: DataFrame, n: int = 14,
                        by: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """The n newest observed days per group: mean inventory value and demand,
    the demand valued at the group's mean price over all its rows."""
    daily = (m.groupBy(*by, "record_date")
             .agg(F.avg("inventory_value").alias("mean_inventory_value"),
                  sum0("demand").alias("demand")))
    w = Window.partitionBy(*by).orderBy(F.col("record_date").desc())
    recent = daily.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    prices = m.groupBy(*by).agg(F.avg("price").alias("_mean_price"))
    return (_matched(recent, prices, list(by))
            .select(*by, "record_date", "mean_inventory_value", "demand",
                    (F.col("demand") * F.col("_mean_price")).alias("demand_value")))


def _matched(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on the group keys; without any, ``right`` is the one row of the whole."""
    return left.join(right, keys, how) if keys else left.crossJoin(right)


def _top_by(df: DataFrame, by: list[str], name: str, score: str,
            highest: bool = True) -> DataFrame:
    """Per group, the name with the highest (or lowest) score; ties to the
    smallest name; NULL scores never win."""
    ordered = F.struct((-F.col(score)) if highest else F.col(score), F.col(name))
    return (df.where(F.col(score).isNotNull())
            .groupBy(*by).agg(F.min_by(name, ordered).alias(name)))


def inventory_summary(m: DataFrame, by: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """Inventory value, stockout rate, most stocked-out product, category with
    the highest mean stock, mean coverage, lost units and lost revenue."""
    keys = list(by)
    base = m.groupBy(*keys).agg(
        sum0("inventory_value").alias("inventory_value"),
        rate("is_stockout").alias("stockout_rate"),
        F.avg("coverage_days").alias("mean_coverage_days"),
        sum0("lost_demand").alias("lost_units"),
        sum0(F.col("lost_demand") * F.col("price")).alias("lost_revenue"))
    stockouts = (m.where(F.col("is_stockout") & F.col("product_id").isNotNull())
                 .groupBy(*keys, "product_id").agg(F.count(F.lit(1)).alias("n")))
    top_product = _top_by(stockouts, keys, "product_id", "n").withColumnRenamed(
        "product_id", "top_stockout_product")
    stock = (m.where(F.col("category").isNotNull())
             .groupBy(*keys, "category").agg(F.avg("inventory_level").alias("mean_stock")))
    top_category = _top_by(stock, keys, "category", "mean_stock").withColumnRenamed(
        "category", "top_inventory_category")
    return (_matched(_matched(base, top_product, keys, "left"), top_category, keys, "left")
            .select(*keys, "inventory_value", "stockout_rate", "top_stockout_product",
                    "top_inventory_category", "mean_coverage_days", "lost_units",
                    "lost_revenue"))


def inventory_summary_chain(m: DataFrame) -> DataFrame:
    """The inventory summary of all stores for all time and for records up to
    30 and 90 days older than the newest."""
    newest = m.agg(F.max("record_date").alias("_newest"))
    periods = F.array(F.lit("all"), *[F.when(F.col("record_date") >= F.date_sub("_newest", n), F.lit(f"last_{n}_days"))
                                      for n in (30, 90)])
    found = inventory_summary(m.crossJoin(newest).withColumn("period", F.explode(F.array_compact(periods))), by=("period",))
    # Each period has its row, even without any record.
    every = m.sparkSession.createDataFrame([(p,) for p in ("all", "last_30_days", "last_90_days")], "period string")
    return every.join(found, "period", "left").fillna(0, subset=["inventory_value", "lost_units", "lost_revenue"])


# ---------------------------------------------------------------- breakdowns

def _dimension_rows(m: DataFrame, dims: dict[str, Column], measures: list[Column]) -> DataFrame:
    """One (dimension, value) row per record and dimension, from a single scan.

    The partial aggregate that follows collapses these rows map-side, so the
    shuffle carries one row per task and group rather than one per record.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), v.cast("string").alias("value"))
                      for d, v in dims.items()])
    return (m.select(F.inline(pairs), *measures)
            .where(F.col("value").isNotNull()))


def revenue_by_dimension(m: DataFrame,
                         dims: tuple[str, ...] = ("category", "region", "seasonality",
                                                  "store_id")) -> DataFrame:
    """Revenue per value of each dimension with its share of the dimension's
    total and its rank (highest first, ties by value)."""
    rows = _dimension_rows(m, {d: F.col(d) for d in dims}, [F.col("revenue")])
    totals = rows.groupBy("dimension", "value").agg(sum0("revenue").alias("revenue"))
    whole = Window.partitionBy("dimension")
    ranked = Window.partitionBy("dimension").orderBy(F.col("revenue").desc(), F.col("value"))
    return totals.select(
        "dimension", "value", "revenue",
        (F.try_divide(F.col("revenue"), F.sum("revenue").over(whole)) * 100).alias("share_pct"),
        F.row_number().over(ranked).alias("rank"))


def stockout_risk(m: DataFrame) -> DataFrame:
    """Stockout rate and count by store, product, category, region and month."""
    dims = {"store_id": F.col("store_id"), "product_id": F.col("product_id"),
            "category": F.col("category"), "region": F.col("region"),
            "month": month_key(F.col("record_date"))}
    rows = _dimension_rows(m, dims, [F.col("is_stockout")])
    return (rows.groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("rows"),
                 count_if(F.col("is_stockout")).alias("stockout_rows"))
            .withColumn("stockout_rate", F.col("stockout_rows") * 100.0 / F.col("rows")))


def promo_by_category(m: DataFrame) -> DataFrame:
    """Mean revenue per category with and without promotion."""
    return (m.where(F.col("category").isNotNull() & F.col("promotion").isin(0, 1))
            .groupBy("category", "promotion")
            .agg(F.avg("revenue").alias("mean_revenue"))
            .select("category", "promotion",
                    F.when(F.col("promotion") == 1, "With Promotion")
                    .otherwise("No Promotion").alias("label"),
                    "mean_revenue"))


def epidemic_trend(m: DataFrame) -> DataFrame:
    """Monthly revenue split by epidemic period and normal trading."""
    return (m.where(F.col("epidemic").isNotNull())
            .groupBy(month_key(F.col("record_date")).alias("month"), "epidemic")
            .agg(sum0("revenue").alias("revenue"))
            .select("month", "epidemic",
                    F.when(F.col("epidemic") == 0, "Normal")
                    .when(F.col("epidemic") == 1, "Epidemic Period").alias("status"),
                    "revenue"))


def weather_impact(m: DataFrame) -> DataFrame:
    """Mean revenue per weather condition against the mean over all records.

    One pass: revenue sums and counts per condition (NULL included), then the
    overall mean from a window over those few rows; not a mean of means."""
    groups = (m.groupBy("weather_condition")
              .agg(F.sum("revenue").alias("_s"), F.count("revenue").alias("_n")))
    everything = Window.partitionBy()
    overall = F.sum("_s").over(everything) / F.sum("_n").over(everything)
    return (groups.withColumn("_overall", overall)
            .where(F.col("weather_condition").isNotNull())
            .select("weather_condition",
                    F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("mean_revenue"),
                    "_overall")
            .select("weather_condition", "mean_revenue",
                    F.when(F.col("_overall") != 0,
                           (F.col("mean_revenue") / F.col("_overall") - 1) * 100)
                    .alias("impact_pct")))


def weather_totals(m: DataFrame) -> DataFrame:
    """Revenue and units sold per weather condition."""
    return (m.where(F.col("weather_condition").isNotNull())
            .groupBy("weather_condition")
            .agg(sum0("revenue").alias("revenue"), sum0("units_sold").alias("units_sold")))


def stock_status_by_category(m: DataFrame) -> DataFrame:
    """Overstocked, stocked-out and optimal record days per category."""
    return (m.where(F.col("category").isNotNull()).groupBy("category")
            .agg(count_if(F.col("is_overstock")).alias("overstock"),
                 count_if(F.col("is_stockout")).alias("stockout"),
                 F.count("inventory_level").alias("total"))
            .withColumn("optimal", F.col("total") - F.col("overstock") - F.col("stockout")))


def overstock_by_category(m: DataFrame) -> DataFrame:
    """How far mean stock exceeds mean demand per category, with a band."""
    pct = F.col("overstock_pct")
    return (m.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.avg("inventory_level").alias("mean_inventory"),
                 F.avg("demand").alias("mean_demand"))
            .withColumn("overstock_pct",
                        F.when(F.col("mean_demand") != 0,
                               (F.col("mean_inventory") / F.col("mean_demand") - 1) * 100))
            .withColumn("band", F.when(pct > 100, "over_100").when(pct > 50, "over_50")
                        .otherwise("other")))


# Coverage buckets of the aging report: label and upper bound in days.
AGING_BUCKETS = [("0–30d", 30), ("31–60d", 60), ("61–90d", 90), ("91–120d", 120),
                 ("120d+", None)]


def inventory_aging(m: DataFrame) -> DataFrame:
    """Share of record days per stock-coverage bucket; always five rows."""
    cov = F.col("coverage_days")
    conds, low = [], None
    for _, high in AGING_BUCKETS:
        c = cov.isNotNull()
        if low is not None:
            c = c & (cov > low)
        if high is not None:
            c = c & (cov <= high)
        conds.append(c)
        low = high
    counts = m.agg(*[count_if(c).alias(f"b{i}") for i, c in enumerate(conds)])
    rows = F.array(*[F.struct(F.lit(label).alias("bucket"), F.col(f"b{i}").alias("rows"))
                     for i, (label, _) in enumerate(AGING_BUCKETS)])
    total = reduce(lambda a, b: a + b, [F.col(f"b{i}") for i in range(len(AGING_BUCKETS))])
    return (counts.select(total.alias("_total"), F.inline(rows))
            .select("bucket", "rows",
                    F.when(F.col("_total") > 0,
                           rint_round(F.col("rows") * 100.0 / F.col("_total"), 1))
                    .alias("pct")))


def executive_summary(m: DataFrame) -> DataFrame:
    """One row: revenue, best and worst region, top category, promotion lift,
    stockout and overstock rates and mean turnover.

    One pass over the records into partial sums per (region, category,
    promotion); region and category totals come from windows over that small
    table, and one aggregate picks the winners (ties to the smallest name)."""
    promo = F.col("promotion")
    parts = m.groupBy("region", "category", "promotion").agg(
        F.sum("revenue").alias("s_rev"), F.count("revenue").alias("n_rev"),
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("is_stockout")).alias("stockouts"),
        count_if(F.col("is_overstock")).alias("overstocks"),
        F.sum("inventory_turnover").alias("s_turn"), F.count("inventory_turnover").alias("n_turn"))
    by_region = F.coalesce(F.sum("s_rev").over(Window.partitionBy("region")), F.lit(0.0))
    by_category = F.coalesce(F.sum("s_rev").over(Window.partitionBy("category")), F.lit(0.0))
    ranked = parts.withColumn("_region_total", by_region).withColumn("_category_total", by_category)

    def pick(name: str, total: str, highest: bool) -> Column:
        key = -F.col(total) if highest else F.col(total)
        return F.min_by(name, F.when(F.col(name).isNotNull(), F.struct(key, F.col(name))))

    def mean_of(value: int) -> Column:
        n = F.sum(F.when(promo == value, F.col("n_rev")))
        return F.when(n > 0, F.sum(F.when(promo == value, F.col("s_rev"))) / n)

    n_turn = F.sum("n_turn")
    return ranked.agg(
        sum0("s_rev").alias("revenue"),
        pick("region", "_region_total", True).alias("best_region"),
        pick("region", "_region_total", False).alias("worst_region"),
        pick("category", "_category_total", True).alias("top_category"),
        F.when(mean_of(1) != 0, lift(mean_of(1), mean_of(0))).alias("promo_lift"),
        (F.sum("stockouts") * 100.0 / F.sum("rows")).alias("stockout_rate"),
        (F.sum("overstocks") * 100.0 / F.sum("rows")).alias("overstock_rate"),
        F.when(n_turn > 0, F.sum("s_turn") / n_turn).alias("mean_turnover"))


def competitor_gap_by_category(m: DataFrame) -> DataFrame:
    """Per category and month: mean gap to the competitor's price and the
    share of record days priced above it (rows with both prices)."""
    both = F.col("price").isNotNull() & F.col("competitor_pricing").isNotNull()
    return (m.where(F.col("category").isNotNull())
            .groupBy("category", month_key(F.col("record_date")).alias("month"))
            .agg(F.count(F.when(both, F.lit(1))).alias("priced_rows"),
                 F.avg(F.col("price") - F.col("competitor_pricing")).alias("mean_price_gap"),
                 (F.avg(F.when(both, (F.col("price") > F.col("competitor_pricing")).cast("int")))
                  * 100).alias("above_competitor_pct")))


def store_day_completeness(m: DataFrame, by: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """Per store: first and last record date, days with records and calendar
    days in between without any record, to tell missing feeds from slow days."""
    return (m.groupBy(*by)
            .agg(F.min("record_date").alias("first_date"), F.max("record_date").alias("last_date"),
                 F.countDistinct("record_date").alias("days_with_records"))
            .withColumn("missing_days",
                        (F.datediff("last_date", "first_date") + 1 - F.col("days_with_records"))
                        .cast("long")))


# Executive KPIs shown with a label: name and kind (money, count or rate).
LABELLED_KPIS = [("revenue", "money"), ("units_sold", "count"), ("demand", "count"),
                 ("inventory_value", "money"), ("gross_profit", "money"),
                 ("lost_demand", "count"), ("stockout_rate", "rate"),
                 ("overstock_rate", "rate"), ("sell_through_rate", "rate")]


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """Display labels for executive KPIs: K/M abbreviations, '$' for money,
    one decimal and '%' for rates."""
    def label(name, kind):
        v = F.col(name).cast("double")
        if kind == "rate":
            return rate_label(v)
        return number_label(v, money=(kind == "money"))

    rows = F.array(*[F.struct(F.lit(n).alias("kpi"), F.col(n).cast("double").alias("value"),
                              label(n, k).alias("label")) for n, k in LABELLED_KPIS])
    return kpis.select("period", F.inline(rows))


# Reference SQL (DuckDB) for the reports, over current records with metrics.

METRICS_CTE_SQL = f"""{CURRENT_CTE_SQL},
m AS (SELECT *,
  units_sold * price * (1 - discount / 100) AS revenue,
  units_sold * price * (1 - discount / 100) - units_sold * price * 0.4 AS gross_profit,
  inventory_level * price AS inventory_value,
  CASE WHEN demand - units_sold < 0 THEN 0 ELSE demand - units_sold END AS lost_demand,
  units_sold / CASE WHEN inventory_level < 1 THEN 1 ELSE inventory_level END AS sell_through_rate,
  units_sold / CASE WHEN inventory_level < 1 THEN 1 ELSE inventory_level END AS inventory_turnover,
  inventory_level / CASE WHEN demand < 1 THEN 1 ELSE demand END AS coverage_days,
  coalesce(inventory_level < demand, false) AS is_stockout,
  coalesce(inventory_level > 2 * demand, false) AS is_overstock
FROM cur)"""

OVERVIEW_KPIS_SQL = f"""WITH {METRICS_CTE_SQL}, mx AS (SELECT max(record_date) AS d FROM m)
SELECT coalesce(sum(revenue), 0) AS revenue, coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
  max(record_date) AS latest_date,
  coalesce(sum(inventory_value) FILTER (WHERE record_date = (SELECT d FROM mx)), 0) AS latest_inventory_value,
  100 * avg(is_stockout::INT) FILTER (WHERE record_date = (SELECT d FROM mx)) AS latest_stockout_rate,
  100 * avg(is_overstock::INT) FILTER (WHERE record_date = (SELECT d FROM mx)) AS latest_overstock_rate
FROM m"""

_EXEC_SELECT_SQL = """coalesce(sum(revenue), 0) AS revenue, coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
  coalesce(sum(demand), 0)::BIGINT AS demand, coalesce(sum(inventory_value), 0) AS inventory_value,
  coalesce(sum(gross_profit), 0) AS gross_profit, coalesce(sum(lost_demand), 0)::BIGINT AS lost_demand,
  avg(inventory_turnover) AS mean_turnover, avg(coverage_days) AS mean_coverage_days,
  100 * avg(is_stockout::INT) AS stockout_rate, 100 * avg(is_overstock::INT) AS overstock_rate,
  100 * avg(sell_through_rate) AS sell_through_rate,
  CASE WHEN avg(revenue) FILTER (WHERE promotion = 0) <> 0 THEN
    100 * (avg(revenue) FILTER (WHERE promotion = 1) / avg(revenue) FILTER (WHERE promotion = 0) - 1)
  END AS promo_lift"""

_PERIODS_CTE_SQL = """p AS (
  SELECT 'all' AS period, m.* FROM m
  UNION ALL SELECT 'last_30_days', m.* FROM m WHERE record_date >= (SELECT max(record_date) FROM m) - 30
  UNION ALL SELECT 'last_90_days', m.* FROM m WHERE record_date >= (SELECT max(record_date) FROM m) - 90)"""

EXECUTIVE_KPIS_SQL = f"""WITH {METRICS_CTE_SQL}, {_PERIODS_CTE_SQL}
SELECT period, {_EXEC_SELECT_SQL} FROM p GROUP BY period"""

WAREHOUSE_KPIS_SQL = f"""WITH {METRICS_CTE_SQL}, {_PERIODS_CTE_SQL}
SELECT period, coalesce(sum(inventory_value), 0) AS inventory_value,
  count(*) FILTER (WHERE is_stockout)::BIGINT AS stockout_rows,
  count(*) FILTER (WHERE is_overstock)::BIGINT AS overstock_rows,
  avg(coverage_days) AS mean_coverage_days, avg(inventory_turnover) AS mean_turnover
FROM p GROUP BY period"""

_FLOORED_LIFT_SQL = """100 * (avg(revenue) FILTER (WHERE promotion = 1)
    / CASE WHEN avg(revenue) FILTER (WHERE promotion = 0) < 1 THEN 1
           ELSE avg(revenue) FILTER (WHERE promotion = 0) END - 1)"""

STORE_KPIS_SQL = f"""WITH {METRICS_CTE_SQL},
sm AS (SELECT store_id, max(record_date) AS d FROM m GROUP BY store_id),
p AS (SELECT 'all' AS period, m.* FROM m
  UNION ALL SELECT 'last_7_days', m.* FROM m JOIN sm USING (store_id) WHERE record_date >= sm.d - 7
  UNION ALL SELECT 'last_30_days', m.* FROM m JOIN sm USING (store_id) WHERE record_date >= sm.d - 30)
SELECT store_id, period, coalesce(sum(revenue), 0) AS revenue,
  coalesce(sum(units_sold), 0)::BIGINT AS units_sold, coalesce(sum(inventory_value), 0) AS inventory_value,
  {_FLOORED_LIFT_SQL} AS promo_lift_floored,
  coalesce(sum(demand), 0)::BIGINT AS demand,
  coalesce(sum(lost_demand), 0) * avg(price) AS lost_sales
FROM p GROUP BY store_id, period"""

PROMO_LIFT_BY_STORE_SQL = f"""WITH {METRICS_CTE_SQL}
SELECT store_id, avg(revenue) FILTER (WHERE promotion = 1) AS promoted_mean_revenue,
  avg(revenue) FILTER (WHERE promotion = 0) AS unpromoted_mean_revenue,
  CASE WHEN avg(revenue) FILTER (WHERE promotion = 0) <> 0 THEN
    100 * (avg(revenue) FILTER (WHERE promotion = 1) / avg(revenue) FILTER (WHERE promotion = 0) - 1)
  END AS promo_lift,
  {_FLOORED_LIFT_SQL} AS promo_lift_floored
FROM m GROUP BY store_id"""

MONTHLY_TREND_BY_STORE_SQL = f"""WITH {METRICS_CTE_SQL}
SELECT store_id, strftime(record_date, '%Y-%m') AS month, coalesce(sum(revenue), 0) AS revenue,
  coalesce(sum(lost_demand), 0)::BIGINT AS lost_demand, coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
  coalesce(sum(demand), 0)::BIGINT AS demand, coalesce(sum(inventory_value), 0) AS inventory_value
FROM m GROUP BY store_id, month"""

DAILY_TREND_BY_STORE_SQL = f"""WITH {METRICS_CTE_SQL}
SELECT store_id, record_date, coalesce(sum(revenue), 0) AS revenue,
  coalesce(sum(demand), 0)::BIGINT AS demand
FROM m GROUP BY store_id, record_date"""

REVENUE_BY_DIMENSION_SQL = f"""WITH {METRICS_CTE_SQL},
d AS (SELECT 'category' AS dimension, category AS value, revenue FROM m
  UNION ALL SELECT 'region', region, revenue FROM m
  UNION ALL SELECT 'seasonality', seasonality, revenue FROM m
  UNION ALL SELECT 'store_id', store_id, revenue FROM m),
t AS (SELECT dimension, value, coalesce(sum(revenue), 0) AS revenue FROM d
      WHERE value IS NOT NULL GROUP BY dimension, value)
SELECT dimension, value, revenue,
  100 * revenue / sum(revenue) OVER (PARTITION BY dimension) AS share_pct,
  row_number() OVER (PARTITION BY dimension ORDER BY revenue DESC, value)::INT AS rank
FROM t"""

PROMO_BY_CATEGORY_SQL = f"""WITH {METRICS_CTE_SQL}
SELECT category, promotion, CASE WHEN promotion = 1 THEN 'With Promotion' ELSE 'No Promotion' END AS label,
  avg(revenue) AS mean_revenue
FROM m WHERE category IS NOT NULL AND promotion IN (0, 1) GROUP BY category, promotion"""

EPIDEMIC_TREND_SQL = f"""WITH {METRICS_CTE_SQL}
SELECT strftime(record_date, '%Y-%m') AS month, epidemic,
  CASE WHEN epidemic = 0 THEN 'Normal' WHEN epidemic = 1 THEN 'Epidemic Period' END AS status,
  coalesce(sum(revenue), 0) AS revenue
FROM m WHERE epidemic IS NOT NULL GROUP BY month, epidemic"""

INVENTORY_HEALTH_BY_STORE_SQL = f"""WITH {METRICS_CTE_SQL}
SELECT store_id, 100 * avg(is_overstock::INT) AS overstock_rate, 100 * avg(is_stockout::INT) AS stockout_rate,
  100 - 100 * avg(is_overstock::INT) - 100 * avg(is_stockout::INT) AS healthy_rate
FROM m GROUP BY store_id"""

WEATHER_IMPACT_SQL = f"""WITH {METRICS_CTE_SQL}, o AS (SELECT avg(revenue) AS a FROM m)
SELECT weather_condition, avg(revenue) AS mean_revenue,
  CASE WHEN (SELECT a FROM o) <> 0 THEN 100 * (avg(revenue) / (SELECT a FROM o) - 1) END AS impact_pct
FROM m WHERE weather_condition IS NOT NULL GROUP BY weather_condition"""

WEATHER_TOTALS_SQL = f"""WITH {METRICS_CTE_SQL}
SELECT weather_condition, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(units_sold), 0)::BIGINT AS units_sold
FROM m WHERE weather_condition IS NOT NULL GROUP BY weather_condition"""

STOCK_STATUS_BY_CATEGORY_SQL = f"""WITH {METRICS_CTE_SQL}
SELECT category, count(*) FILTER (WHERE is_overstock)::BIGINT AS overstock,
  count(*) FILTER (WHERE is_stockout)::BIGINT AS stockout, count(inventory_level)::BIGINT AS total,
  (count(inventory_level) - count(*) FILTER (WHERE is_overstock) - count(*) FILTER (WHERE is_stockout))::BIGINT AS optimal
FROM m WHERE category IS NOT NULL GROUP BY category"""

OVERSTOCK_BY_CATEGORY_SQL = f"""WITH {METRICS_CTE_SQL},
a AS (SELECT category, avg(inventory_level) AS mean_inventory, avg(demand) AS mean_demand
      FROM m WHERE category IS NOT NULL GROUP BY category),
b AS (SELECT *, CASE WHEN mean_demand <> 0 THEN 100 * (mean_inventory / mean_demand - 1) END AS overstock_pct FROM a)
SELECT *, CASE WHEN overstock_pct > 100 THEN 'over_100' WHEN overstock_pct > 50 THEN 'over_50' ELSE 'other' END AS band FROM b"""

INVENTORY_AGING_SQL = f"""WITH {METRICS_CTE_SQL},
b AS (SELECT '0–30d' AS bucket, count(*) FILTER (WHERE coverage_days <= 30) AS rows FROM m
  UNION ALL SELECT '31–60d', count(*) FILTER (WHERE coverage_days > 30 AND coverage_days <= 60) FROM m
  UNION ALL SELECT '61–90d', count(*) FILTER (WHERE coverage_days > 60 AND coverage_days <= 90) FROM m
  UNION ALL SELECT '91–120d', count(*) FILTER (WHERE coverage_days > 90 AND coverage_days <= 120) FROM m
  UNION ALL SELECT '120d+', count(*) FILTER (WHERE coverage_days > 120) FROM m)
SELECT bucket, rows::BIGINT AS rows,
  CASE WHEN sum(rows) OVER () > 0 THEN round_even(rows * 100.0 / sum(rows) OVER () * 10, 0) / 10 END AS pct
FROM b"""

INVENTORY_VS_DEMAND_BY_STORE_SQL = f"""WITH {METRICS_CTE_SQL},
d AS (SELECT store_id, record_date, avg(inventory_value) AS mean_inventory_value,
        coalesce(sum(demand), 0)::BIGINT AS demand FROM m GROUP BY store_id, record_date
      QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY record_date DESC) <= 14),
p AS (SELECT store_id, avg(price) AS mp FROM m GROUP BY store_id)
SELECT d.store_id, record_date, mean_inventory_value, demand, demand * mp AS demand_value
FROM d JOIN p USING (store_id)"""

LOST_REVENUE_BY_STORE_SQL = f"""WITH {METRICS_CTE_SQL}
SELECT store_id, coalesce(sum(lost_demand), 0)::BIGINT AS lost_units,
  coalesce(sum(lost_demand * price), 0) AS lost_revenue,
  coalesce(sum(lost_demand), 0) * avg(price) AS lost_revenue_by_mean_price
FROM m GROUP BY store_id"""

EXECUTIVE_SUMMARY_SQL = f"""WITH {METRICS_CTE_SQL},
r AS (SELECT region, coalesce(sum(revenue), 0) AS t FROM m WHERE region IS NOT NULL GROUP BY region),
c AS (SELECT category, coalesce(sum(revenue), 0) AS t FROM m WHERE category IS NOT NULL GROUP BY category)
SELECT coalesce(sum(revenue), 0) AS revenue,
  (SELECT region FROM r ORDER BY t DESC, region LIMIT 1) AS best_region,
  (SELECT region FROM r ORDER BY t ASC, region LIMIT 1) AS worst_region,
  (SELECT category FROM c ORDER BY t DESC, category LIMIT 1) AS top_category,
  CASE WHEN avg(revenue) FILTER (WHERE promotion = 0) <> 0 AND avg(revenue) FILTER (WHERE promotion = 1) <> 0 THEN
    100 * (avg(revenue) FILTER (WHERE promotion = 1) / avg(revenue) FILTER (WHERE promotion = 0) - 1)
  END AS promo_lift,
  100 * avg(is_stockout::INT) AS stockout_rate, 100 * avg(is_overstock::INT) AS overstock_rate,
  avg(inventory_turnover) AS mean_turnover
FROM m"""

INVENTORY_SUMMARY_BY_STORE_SQL = f"""WITH {METRICS_CTE_SQL},
b AS (SELECT store_id, coalesce(sum(inventory_value), 0) AS inventory_value,
        100 * avg(is_stockout::INT) AS stockout_rate, avg(coverage_days) AS mean_coverage_days,
        coalesce(sum(lost_demand), 0)::BIGINT AS lost_units,
        coalesce(sum(lost_demand * price), 0) AS lost_revenue FROM m GROUP BY store_id),
sp AS (SELECT store_id, product_id FROM m WHERE is_stockout AND product_id IS NOT NULL
       GROUP BY store_id, product_id
       QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, product_id) = 1),
sc AS (SELECT store_id, category FROM m WHERE category IS NOT NULL GROUP BY store_id, category
       HAVING avg(inventory_level) IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY avg(inventory_level) DESC, category) = 1)
SELECT b.store_id, inventory_value, stockout_rate, sp.product_id AS top_stockout_product,
  sc.category AS top_inventory_category, mean_coverage_days, lost_units, lost_revenue
FROM b LEFT JOIN sp USING (store_id) LEFT JOIN sc USING (store_id)"""

STOCKOUT_RISK_SQL = f"""WITH {METRICS_CTE_SQL},
d AS (SELECT 'store_id' AS dimension, store_id AS value, is_stockout FROM m
  UNION ALL SELECT 'product_id', product_id, is_stockout FROM m
  UNION ALL SELECT 'category', category, is_stockout FROM m
  UNION ALL SELECT 'region', region, is_stockout FROM m
  UNION ALL SELECT 'month', strftime(record_date, '%Y-%m'), is_stockout FROM m)
SELECT dimension, value, count(*)::BIGINT AS rows, count(*) FILTER (WHERE is_stockout)::BIGINT AS stockout_rows,
  100.0 * count(*) FILTER (WHERE is_stockout) / count(*) AS stockout_rate
FROM d WHERE value IS NOT NULL GROUP BY dimension, value"""

_LABEL_NUM_SQL = """CASE WHEN v IS NULL THEN NULL
  WHEN v >= 1000000 THEN printf('%.2f', v / 1e6) || 'M'
  WHEN v >= 1000 THEN printf('%.1f', v / 1e3) || 'K'
  ELSE printf('%.0f', v) END"""

KPI_LABELS_SQL = f"""WITH {METRICS_CTE_SQL}, {_PERIODS_CTE_SQL},
k AS (SELECT period, {_EXEC_SELECT_SQL} FROM p GROUP BY period),
u AS (SELECT period, 'revenue' AS kpi, revenue::DOUBLE AS v, 'money' AS kind FROM k
  UNION ALL SELECT period, 'units_sold', units_sold::DOUBLE, 'count' FROM k
  UNION ALL SELECT period, 'demand', demand::DOUBLE, 'count' FROM k
  UNION ALL SELECT period, 'inventory_value', inventory_value, 'money' FROM k
  UNION ALL SELECT period, 'gross_profit', gross_profit, 'money' FROM k
  UNION ALL SELECT period, 'lost_demand', lost_demand::DOUBLE, 'count' FROM k
  UNION ALL SELECT period, 'stockout_rate', stockout_rate, 'rate' FROM k
  UNION ALL SELECT period, 'overstock_rate', overstock_rate, 'rate' FROM k
  UNION ALL SELECT period, 'sell_through_rate', sell_through_rate, 'rate' FROM k)
SELECT period, kpi, v AS value,
  CASE WHEN kind = 'rate' THEN CASE WHEN v IS NULL THEN NULL ELSE printf('%.1f', v) || '%' END
       WHEN kind = 'money' THEN '$' || {_LABEL_NUM_SQL}
       ELSE {_LABEL_NUM_SQL} END AS label
FROM u"""

COMPETITOR_GAP_BY_CATEGORY_SQL = f"""WITH {METRICS_CTE_SQL}
SELECT category, strftime(record_date, '%Y-%m') AS month,
  count(*) FILTER (WHERE price IS NOT NULL AND competitor_pricing IS NOT NULL)::BIGINT AS priced_rows,
  avg(price - competitor_pricing) AS mean_price_gap,
  100 * avg(CASE WHEN price IS NOT NULL AND competitor_pricing IS NOT NULL
                 THEN (price > competitor_pricing)::INT END) AS above_competitor_pct
FROM m WHERE category IS NOT NULL GROUP BY category, month"""

STORE_DAY_COMPLETENESS_SQL = f"""WITH {METRICS_CTE_SQL}
SELECT store_id, min(record_date) AS first_date, max(record_date) AS last_date,
  count(DISTINCT record_date)::BIGINT AS days_with_records,
  (max(record_date) - min(record_date) + 1 - count(DISTINCT record_date))::BIGINT AS missing_days
FROM m GROUP BY store_id"""
