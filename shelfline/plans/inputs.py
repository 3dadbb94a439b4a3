"""Shared first steps of the jobs: landed rows, clean panel, current records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.metrics import with_metrics
from ..operators.cleaning import clean_daily_ops
from ..operators.current import current_records
from ..session import shared_dir
from ..sources.tables import read_daily_ops


def reused(df: DataFrame) -> DataFrame:
    """Write a table that a job reads several times to the shared checkpoint
    folder and read it from there, so later steps neither recompute it nor
    depend on a long lineage if an executor is lost."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed daily records as they arrived."""
    return read_daily_ops(spark, data_dir)


def clean(spark: SparkSession, data_dir: str, reuse: bool = False) -> DataFrame:
    """The clean panel; ``reuse`` checkpoints it for jobs that read it several times."""
    df = clean_daily_ops(read_daily_ops(spark, data_dir))
    return reused(df) if reuse else df


def current(spark: SparkSession, data_dir: str, reuse: bool = False) -> DataFrame:
    """Current records, latest landed version per key; ``reuse`` checkpoints them."""
    df = current_records(read_daily_ops(spark, data_dir))
    return reused(df) if reuse else df


def current_with_metrics(spark: SparkSession, data_dir: str, reuse: bool = False) -> DataFrame:
    """Current records with every row metric."""
    return with_metrics(current(spark, data_dir, reuse))
