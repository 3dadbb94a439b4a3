"""Column names and Spark schemas shared by every job."""

from pyspark.sql import types as T

KEY = ["record_date", "store_id", "product_id"]
SERIES = ["store_id", "product_id"]

# The 16 source columns of a daily record, in their landed order and types
# (record_date is still raw text when landed).
SOURCE_FIELDS = [
    ("record_date", T.StringType()),
    ("store_id", T.StringType()),
    ("product_id", T.StringType()),
    ("category", T.StringType()),
    ("region", T.StringType()),
    ("inventory_level", T.LongType()),
    ("units_sold", T.LongType()),
    ("units_ordered", T.LongType()),
    ("demand", T.LongType()),
    ("price", T.DoubleType()),
    ("discount", T.LongType()),
    ("competitor_pricing", T.DoubleType()),
    ("weather_condition", T.StringType()),
    ("seasonality", T.StringType()),
    ("promotion", T.IntegerType()),
    ("epidemic", T.IntegerType()),
]
SOURCE_COLUMNS = [name for name, _ in SOURCE_FIELDS]

LANDED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in SOURCE_FIELDS]
    + [T.StructField("ingested_at", T.TimestampType(), True)]
)

# Cleaned records: the same columns with record_date parsed to a date.
CLEAN_SCHEMA = T.StructType(
    [T.StructField("record_date", T.DateType(), True)]
    + [T.StructField(n, t, True) for n, t in SOURCE_FIELDS[1:]]
)
CLEAN_COLUMNS = SOURCE_COLUMNS

CURRENT_SCHEMA = T.StructType(
    list(CLEAN_SCHEMA.fields) + [T.StructField("ingested_at", T.TimestampType(), True)]
)

FACT_COLUMNS = [c for c in CLEAN_COLUMNS if c not in ("category", "region")]

MASTER_COLUMNS = [
    "record_date", "store_id", "product_id", "inventory_level", "units_sold",
    "demand", "price", "discount", "promotion", "revenue", "is_stockout",
    "inventory_value", "lost_demand", "overstock", "sell_through_rate",
    "coverage_days", "price_gap", "region", "location_type", "category",
]

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("record_date", T.DateType(), True),
    T.StructField("store_id", T.StringType(), True),
    T.StructField("product_id", T.StringType(), True),
    T.StructField("demand", T.LongType(), True),
    T.StructField("forecast_forest", T.DoubleType(), True),
    T.StructField("forecast_boosted", T.DoubleType(), True),
])

QUESTIONS_SCHEMA = T.StructType([
    T.StructField("question_id", T.LongType(), True),
    T.StructField("asked_at", T.TimestampType(), True),
    T.StructField("store_id", T.StringType(), True),
    T.StructField("question", T.StringType(), True),
])

SHEET_UPLOADS_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("uploaded_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])

FORECASTS_SCHEMA = T.StructType([
    T.StructField("record_date", T.DateType(), True),
    T.StructField("store_id", T.StringType(), True),
    T.StructField("product_id", T.StringType(), True),
    T.StructField("demand", T.LongType(), True),
    T.StructField("forecast_forest", T.DoubleType(), True),
    T.StructField("forecast_boosted", T.DoubleType(), True),
    T.StructField("forecast_ensemble", T.DoubleType(), True),
])

_DOUBLES = ["demand_lag_1", "demand_lag_7", "demand_lag_30", "price_lag_1", "demand_mean_7",
            "demand_mean_30", "demand_std_7", "demand_std_30", "demand_max_7", "revenue",
            "inventory_value"]
FEATURES_SCHEMA = T.StructType(
    list(CLEAN_SCHEMA.fields)
    + [T.StructField(n, T.DoubleType(), True) for n in _DOUBLES]
    + [T.StructField("lost_demand", T.LongType(), True),
       T.StructField("is_stockout", T.BooleanType(), True),
       T.StructField("is_overstock", T.BooleanType(), True)]
    + [T.StructField(n, T.DoubleType(), True) for n in
       ["sell_through_rate", "inventory_turnover", "coverage_days", "price_gap", "gross_profit"]]
    + [T.StructField("feature_text", T.StringType(), True)]
)
