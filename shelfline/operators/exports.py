"""Load store-sent sales files into the landed records, each file once.

Files are known by their ``upload_id``. A load first writes the records of new
files, and the files that cannot be used, to a folder of its own; then one
appended file lists them as loaded. A load that fails before that is as if it
had never run, and loading a file again adds nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..schema import CURRENT_SCHEMA, KEY, SHEET_UPLOADS_SCHEMA, SOURCE_COLUMNS
from ..session import path_exists
from ..sources.sheets import accepted, parse_sheet_uploads, resolve_headers
from .cleaning import CUTOFF
from .current import latest_per_key

_FILES = T.StructType().add("upload_id", "long").add("usable", "boolean").add("load", "string")
_RECORDS = T.StructType([T.StructField("upload_id", T.LongType()), T.StructField("line_number", T.IntegerType()), *CURRENT_SCHEMA])


def _loaded(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """What finished loads wrote to a table. Folders of failed ones are passed over."""
    path = f"{root}/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType(schema.fields + [T.StructField("load", T.StringType())])).parquet(path)
    return rows.join(loaded_files(spark, root).select("load").distinct(), "load", "left_semi").select(*schema.names)


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file loaded so far and whether it could be used."""
    path = f"{root}/files"
    return spark.read.schema(_FILES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _FILES)


def exported_records(spark: SparkSession, root: str) -> DataFrame:
    """The landed records of all loaded files, by ``upload_id`` and ``line_number``."""
    return _loaded(spark, root, "records", _RECORDS)


def unusable_files(spark: SparkSession, root: str) -> DataFrame:
    """Loaded files that lack a required column, as they came."""
    return _loaded(spark, root, "unusable", SHEET_UPLOADS_SCHEMA)


def load_files(uploads: DataFrame, root: str) -> None:
    """Add the files that were not loaded before. A record lands when its file arrived."""
    spark, load = uploads.sparkSession, uuid.uuid4().hex
    new = uploads.join(loaded_files(spark, root), "upload_id", "left_anti").select(*SHEET_UPLOADS_SCHEMA.names)
    if new.isEmpty():
        return
    arrived = new.select("upload_id", F.col("uploaded_at").alias("ingested_at"))
    parse_sheet_uploads(new).join(arrived, "upload_id").select(*_RECORDS.names).write.parquet(f"{root}/records/load={load}")
    usable = resolve_headers(new).select("upload_id", accepted().alias("usable"))
    new.join(usable.where("not usable"), "upload_id", "left_semi").write.parquet(f"{root}/unusable/load={load}")
    usable.withColumn("load", F.lit(load)).write.mode("append").parquet(f"{root}/files")


def with_exports(current: DataFrame, exported: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Current records brought up to date with loaded files, the latest landed
    version of each key winning whichever way it came."""
    valid = exported.where((F.col("record_date") <= F.lit(cutoff)) & F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    return latest_per_key(current.select(*SOURCE_COLUMNS, "ingested_at").unionByName(valid.select(*SOURCE_COLUMNS, "ingested_at")))


def export_statuses(exported: DataFrame, current: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """What became of every loaded record: 'bad_date', 'after_cutoff', 'null_key',
    'superseded' by a version that landed later, or 'current'."""
    newest = current.select(*KEY, F.col("ingested_at").alias("newest"))
    status = (F.when(F.col("record_date").isNull(), "bad_date").when(F.col("record_date") > F.lit(cutoff), "after_cutoff")
              .when(F.col("store_id").isNull() | F.col("product_id").isNull(), "null_key")
              .when(F.col("newest") > F.col("ingested_at"), "superseded").otherwise("current"))
    return exported.join(newest, KEY, "left").select(*_RECORDS.names, status.alias("status"))
