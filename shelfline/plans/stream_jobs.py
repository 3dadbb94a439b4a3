"""Streaming jobs run to completion over a data folder's landed table.

Each call starts from a fresh sink and checkpoint under the session's shared
checkpoint folder; a production deployment passes fixed folders instead so
that restarts resume where they stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir
from ..sources.tables import table_path
from ..streaming import landed as S


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = run_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_clean_daily_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean landed records as a stream, each distinct record once."""
    sink, checkpoint = _folders(spark, "stream_clean")
    return S.stream_clean_daily_ops(spark, table_path(data_dir, "daily_ops"), sink, checkpoint)


def stream_store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store daily revenue, units and demand kept as records stream in."""
    sink, checkpoint = _folders(spark, "stream_revenue")
    return S.stream_store_daily_revenue(spark, table_path(data_dir, "daily_ops"), sink,
                                        checkpoint)


def upsert_daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-records table kept up to date from streamed batches."""
    table, checkpoint = _folders(spark, "current_records")
    return S.upsert_daily_records(spark, table_path(data_dir, "daily_ops"), table, checkpoint)
