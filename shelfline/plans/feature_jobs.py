"""Feature, split and forecasting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from ..operators import features as FE
from ..operators import forecast as FC
from ..operators import models as MD
from ..schema import KEY
from ..session import run_dir
from ..sources.tables import read_forecasts, read_model_scores
from ..sources.writers import write_features, write_forecasts, write_parquet
from .inputs import current, current_with_metrics, reused


def demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand 1, 7 and 30 rows back and price 1 row back for every current record."""
    return FE.demand_lags(current(spark, data_dir))


def rolling_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7- and 30-row demand mean and sample deviation, 7-row maximum."""
    return FE.rolling_demand_stats(current(spark, data_dir))


def feature_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current record as one labelled line of its raw fields."""
    return current(spark, data_dir).select(*KEY, FE.feature_text().alias("feature_text"))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every current record in date order and its train or test part."""
    return FE.chronological_split(current(spark, data_dir, reuse=True))


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and product codes: rank among training ids, -1 for ids seen only in test."""
    return FE.encode_ids(reused(FE.chronological_split(current(spark, data_dir, reuse=True))))


def feature_matrix(cur: DataFrame) -> DataFrame:
    """The model feature matrix of a current-records table."""
    part = FE.split_part(cur).alias("part")
    codes = FE.encode_ids(cur.select("store_id", "product_id", part))
    return FE.model_feature_matrix(FE.build_feature_table(cur).select("*", part), codes)


def model_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part, demand target and the numeric model features of every current record."""
    return feature_matrix(current(spark, data_dir, reuse=True))


def build_feature_table(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Build the feature table and write it whole and as train and test parts
    (CSV with a header row and ISO dates). Returns the table as written."""
    out_dir = out_dir or run_dir(spark, "features")
    table = FE.build_feature_table(current(spark, data_dir))
    write_parquet(table, f"{out_dir}/features_parquet", sort_by=["store_id", "product_id",
                                                                   "record_date"])
    stored = spark.read.parquet(f"{out_dir}/features_parquet")
    part = FE.split_part(stored)
    write_features(stored, stored.where(part == "train"), stored.where(part == "test"), out_dir)
    return stored.select(*FE.FEATURE_COLUMNS)


def demand_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, a straight-line trend of daily demand seven days ahead with a band."""
    return FC.demand_trend_forecast(current_with_metrics(spark, data_dir), horizon=7)


def revenue_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, a straight-line trend of monthly revenue three months ahead with a band."""
    return FC.revenue_trend_forecast(current_with_metrics(spark, data_dir), horizon=3)


def revenue_forecast_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, a straight-line trend of daily revenue seven days ahead with a band."""
    return FC.revenue_daily_forecast(current_with_metrics(spark, data_dir))


def chain_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain's monthly revenue, demand, units and inventory value three months ahead."""
    return FC.chain_trend_forecast(current_with_metrics(spark, data_dir))


def _materialized_matrix(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the feature matrix once so both models read a short lineage."""
    write_parquet(feature_matrix(current(spark, data_dir, reuse=True)), f"{out_dir}/matrix")
    return spark.read.parquet(f"{out_dir}/matrix")


def fit_forest_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     **overrides) -> DataFrame:
    """Fit the global forest on training rows, save it, score the test rows."""
    out_dir = out_dir or run_dir(spark, "forest")
    matrix = _materialized_matrix(spark, data_dir, out_dir)
    fitted = MD.fit_forest(matrix, save_to=f"{out_dir}/model", **overrides)
    return MD.score_test(fitted, matrix)


def fit_boosted_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      **overrides) -> DataFrame:
    """Fit the boosted trees on training rows, save them, score the test rows."""
    out_dir = out_dir or run_dir(spark, "boosted")
    matrix = _materialized_matrix(spark, data_dir, out_dir)
    fitted = MD.fit_boosted(matrix, save_to=f"{out_dir}/model", **overrides)
    return MD.score_test(fitted, matrix)


def forecast_demand(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    forest_params: dict | None = None,
                    boosted_params: dict | None = None) -> DataFrame:
    """Train both models on the first 80% of records, score the rest, blend,
    and write the forecast table (CSV, ISO dates, string ids)."""
    out_dir = out_dir or run_dir(spark, "forecast")
    matrix = _materialized_matrix(spark, data_dir, out_dir)
    forest = MD.fit_forest(matrix, save_to=f"{out_dir}/forest_model", **(forest_params or {}))
    boosted = MD.fit_boosted(matrix, save_to=f"{out_dir}/boosted_model",
                             **(boosted_params or {}))
    actual = current(spark, data_dir).select(*KEY, "demand")
    scores = (MD.score_test(forest, matrix).withColumnRenamed("prediction", "forecast_forest")
              .join(MD.score_test(boosted, matrix)
                    .withColumnRenamed("prediction", "forecast_boosted"), KEY, "inner")
              .join(actual, KEY, "inner"))
    blended = FC.blend_forecasts(scores)
    write_forecasts(blended, f"{out_dir}/forecasts")
    return read_forecasts(spark, f"{out_dir}/forecasts")


def blended_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model predictions clipped, rounded and blended."""
    return FC.blend_forecasts(read_model_scores(spark, data_dir))


def blend_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model predictions in the forecast table's form."""
    return blended_scores(spark, data_dir)


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out MAE, RMSE and R-squared of each stored forecast."""
    return FC.forecast_metrics(blended_scores(spark, data_dir))


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day, actual demand beside the summed predictions."""
    return FC.forecast_timeline(blended_scores(spark, data_dir), by=("store_id",))


def slice_accuracy_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store with more than ten complete rows, MAE and R-squared of both models."""
    return FC.slice_accuracy(blended_scores(spark, data_dir), by=("store_id",))


def attach_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts beside every current record, NULL where it was not scored."""
    return FC.attach_forecasts(current(spark, data_dir), blended_scores(spark, data_dir))



def forecast_bias_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, mean signed error of each stored forecast."""
    return FC.forecast_bias(blended_scores(spark, data_dir), by=("store_id",))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record days whose price moved at least 10% from the series' previous day."""
    return FE.price_change_events(current(spark, data_dir))


def stockout_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive stocked-out record days per series with lost demand."""
    return FE.stockout_streaks(current(spark, data_dir))
