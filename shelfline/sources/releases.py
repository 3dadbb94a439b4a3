"""Publish several tables together: readers see all of a release or none.

A release is written to a folder of its own. Only when every table is there
does one appended file name it as the newest, so a job that fails halfway
leaves readers with the tables they had. Earlier releases stay on disk until
whoever owns the folder clears them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..session import path_exists
from .writers import write_parquet

_LOG = "number long, folder string, table string, columns string"


class Release:
    """Tables below ``root`` that are to replace the newest ones together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.folder = f"release-{uuid.uuid4().hex}"
        self.schemas: dict[str, T.StructType] = {}

    def write(self, df: DataFrame, table: str, **layout: list[str]) -> None:
        """Write a table of this release; ``layout`` is that of ``write_parquet``."""
        write_parquet(df, f"{self.root}/{self.folder}/{table}", **layout)
        self.schemas[table] = df.schema

    def read(self, table: str) -> DataFrame:
        # The schema is given, since a partitioned table without rows has no file to tell it.
        return self.spark.read.schema(self.schemas[table]).parquet(f"{self.root}/{self.folder}/{table}")

    def publish(self) -> None:
        """Make this the newest release."""
        log, number = f"{self.root}/published", 0
        if path_exists(self.spark, log):
            number = (self.spark.read.schema(_LOG).parquet(log).agg(F.max("number")).first()[0] or 0) + 1
        rows = [(number, self.folder, table, schema.json()) for table, schema in self.schemas.items()]
        self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(log)


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the newest release below ``root``."""
    log = spark.read.schema(_LOG).parquet(f"{root.rstrip('/')}/published")
    newest = log.where(F.col("table") == table).orderBy(F.desc("number")).first()
    schema = T.StructType.fromJson(json.loads(newest["columns"]))
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{newest['folder']}/{table}")
