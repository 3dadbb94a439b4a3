"""Readers for the landed tables, each with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import (FEATURES_SCHEMA, FORECASTS_SCHEMA, LANDED_SCHEMA, MODEL_SCORES_SCHEMA,
                      QUESTIONS_SCHEMA, SHEET_UPLOADS_SCHEMA)
from ..session import path_exists


def table_path(data_dir: str, name: str) -> str:
    """Location of one Parquet table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_daily_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed daily records: 16 source columns with raw date text, plus ingested_at."""
    return spark.read.schema(LANDED_SCHEMA).parquet(table_path(data_dir, "daily_ops"))


def read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw predictions of a scoring run; a missing table reads as empty."""
    path = table_path(data_dir, "model_scores")
    if not path_exists(spark, path):
        return spark.createDataFrame([], MODEL_SCORES_SCHEMA)
    return spark.read.schema(MODEL_SCORES_SCHEMA).parquet(path)


def read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(QUESTIONS_SCHEMA).parquet(table_path(data_dir, "questions"))


def read_sheet_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SHEET_UPLOADS_SCHEMA).parquet(table_path(data_dir, "sheet_uploads"))


def read_sales(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Raw sales records in the landed form, from exported CSV files (headers
    resolved by alias) or from Parquet written with the landed schema."""
    if fmt == "csv":
        from .sheets import read_sales_csv
        return read_sales_csv(spark, path)
    return spark.read.schema(LANDED_SCHEMA).format(fmt).load(path)


def read_features(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Reload a written feature table with its types (ISO dates)."""
    reader = spark.read.schema(FEATURES_SCHEMA)
    if fmt == "csv":
        reader = (reader.option("header", True).option("dateFormat", "yyyy-MM-dd")
                  .option("multiLine", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
    return reader.format(fmt).load(path)


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Reload a written forecast table; a missing table reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], FORECASTS_SCHEMA)
    return (spark.read.schema(FORECASTS_SCHEMA).option("header", True)
            .option("dateFormat", "yyyy-MM-dd").option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))
