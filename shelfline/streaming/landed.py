"""Streaming ingestion: distinct clean records, per-store daily totals and the
table of current records, all resumable from a checkpoint."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..functions.dates import month_key, parse_record_date
from ..functions.metrics import revenue
from ..operators.cleaning import CLEAN_CTE_SQL, CUTOFF, drop_blank_rows
from ..operators.current import latest_per_key, mergeable_rows
from ..schema import CLEAN_SCHEMA, CURRENT_SCHEMA, LANDED_SCHEMA, SOURCE_COLUMNS
from ..session import path_exists


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def landed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The landed table as a stream of new Parquet files under ``path``.

    ``path`` is a folder that receives files, or one file; a single file is
    turned into a one-file glob, since a file stream watches a folder."""
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------- distinct clean rows

PARTIALS_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("record_date", T.DateType()),
    T.StructField("revenue", T.DoubleType()), T.StructField("units_sold", T.LongType()),
    T.StructField("demand", T.LongType()), T.StructField("records", T.LongType())])

ROW_HASH = "row_hash"
RAW_DATE = "raw_record_date"


def _candidate_rows(batch: DataFrame, cutoff: dt.date) -> DataFrame:
    """A batch's non-blank rows, once each, with raw and parsed dates."""
    rows = drop_blank_rows(batch).select(*SOURCE_COLUMNS).dropDuplicates(SOURCE_COLUMNS)
    parsed = parse_record_date(F.col("record_date"))
    return (rows.select(F.col("record_date").alias(RAW_DATE), *SOURCE_COLUMNS[1:],
                        parsed.alias("record_date"))
            .where(F.col("record_date") <= F.lit(cutoff))
            .withColumn(ROW_HASH, F.xxhash64(RAW_DATE, *SOURCE_COLUMNS[1:]))
            .withColumn("record_month", month_key(F.col("record_date"))))


def _same_row(left: str, right: str):
    cols = [RAW_DATE] + SOURCE_COLUMNS[1:]
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def _read_sink(spark: SparkSession, path: str, schema: T.StructType, partitions: str = "") -> DataFrame:
    """What batches have written below ``path``, which may be nothing: a batch
    without rows leaves a folder without files, so the schema is given."""
    for name, kind in (p.split() for p in partitions.split(",") if p):
        schema = T.StructType(list(schema.fields)).add(name, kind)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def new_distinct_rows(spark: SparkSession, batch: DataFrame, batch_id: int, sink: str,
                      cutoff: dt.date = CUTOFF) -> DataFrame:
    """Rows of this batch not already emitted by an earlier batch.

    The anti-join reads only earlier batches of the months this batch touches:
    the sink is partitioned by month, and the hash narrows the join to exact
    row matches before the null-safe comparison of every column."""
    fresh = _candidate_rows(batch, cutoff)
    if not path_exists(spark, sink):
        return fresh
    months = [r[0] for r in fresh.select("record_month").distinct().collect()]
    earlier = (_read_sink(spark, sink, fresh.schema, "batch_id long")
               .where((F.col("batch_id") < batch_id) & F.col("record_month").isin(months)))
    cond = (F.col("n.row_hash") == F.col("o.row_hash")) & _same_row("n", "o")
    return fresh.alias("n").join(earlier.alias("o"), cond, "left_anti")


def _write_batch(df: DataFrame, folder: str, batch_id: int, partition_by=None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/batch_id={batch_id}")


def stream_clean_daily_ops(spark: SparkSession, landed_path: str, sink: str,
                           checkpoint: str, files_per_batch: int | None = None,
                           cutoff: dt.date = CUTOFF) -> DataFrame:
    """Emit each distinct valid landed record once, whenever it lands; resumes
    from the checkpoint. Returns the clean records emitted so far."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = new_distinct_rows(spark, batch, batch_id, sink, cutoff)
        _write_batch(rows, sink, batch_id, ["record_month"])

    _run(landed_stream(spark, landed_path, files_per_batch), handle, checkpoint,
         "clean_daily_ops")
    return emitted_clean_rows(spark, sink)


def emitted_clean_rows(spark: SparkSession, sink: str) -> DataFrame:
    return _read_sink(spark, sink, CLEAN_SCHEMA).select(*SOURCE_COLUMNS)


# ------------------------------------------------------ store daily revenue

def stream_store_daily_revenue(spark: SparkSession, landed_path: str, sink: str,
                               checkpoint: str, files_per_batch: int | None = None,
                               cutoff: dt.date = CUTOFF) -> DataFrame:
    """Keep revenue, units and demand per (store, day) as records stream in.

    Each batch first drops rows already counted, then adds one partial
    aggregate per (store, day) it touches; the totals are the sums of the
    partials, so late records simply add to their own day."""
    rows_sink, totals_sink = f"{sink}/rows", f"{sink}/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = new_distinct_rows(spark, batch, batch_id, rows_sink, cutoff)
        _write_batch(rows, rows_sink, batch_id, ["record_month"])
        stored = _read_sink(spark, f"{rows_sink}/batch_id={batch_id}", rows.schema)
        partial = (stored.groupBy("store_id", "record_date")
                   .agg(F.sum(revenue()).alias("revenue"), F.sum("units_sold").alias("units_sold"),
                        F.sum("demand").alias("demand"), F.count(F.lit(1)).alias("records")))
        _write_batch(partial, totals_sink, batch_id)

    _run(landed_stream(spark, landed_path, files_per_batch), handle, checkpoint,
         "store_daily_revenue")
    return store_daily_totals(spark, totals_sink)


def store_daily_totals(spark: SparkSession, partials: str) -> DataFrame:
    return (_read_sink(spark, partials, PARTIALS_SCHEMA).groupBy("store_id", "record_date")
            .agg(F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units_sold"),
                 F.sum("demand").alias("demand"), F.sum("records").cast("long").alias("records")))


# ---------------------------------------------------------- current records

def upsert_daily_records(spark: SparkSession, landed_path: str, table: str,
                         checkpoint: str, files_per_batch: int | None = None,
                         cutoff: dt.date = CUTOFF) -> DataFrame:
    """Merge landed batches into the current-records table by key, the latest
    landed version winning.

    Each batch appends its own latest version per key to a change log
    partitioned by batch and record month. After the stream catches up, only
    the months that batches since the last compaction touched are rebuilt,
    each as the latest version per key over that month's log, and written
    over that month's partition of ``{table}/current``. Taking a maximum is
    order-free, so any split into batches, replays and restarts give the same
    table, and late records only rewrite their own month."""
    changes, current = f"{table}/changes", f"{table}/current"
    marker = f"{table}/compacted_through"

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(mergeable_rows(batch, cutoff))
        _write_batch(latest.withColumn("record_month", month_key(F.col("record_date"))),
                     changes, batch_id, ["record_month"])

    _run(landed_stream(spark, landed_path, files_per_batch), handle, checkpoint,
         "upsert_daily_records")
    done = (spark.read.parquet(marker).first()[0] if path_exists(spark, marker) else -1)
    log = _read_sink(spark, changes, CURRENT_SCHEMA, "batch_id long,record_month string")
    newest = log.select(F.max("batch_id")).first()[0]
    if newest is not None and newest > done:
        months = [r[0] for r in log.where(F.col("batch_id") > done)
                  .select("record_month").distinct().collect()]
        rebuilt = latest_per_key(log.where(F.col("record_month").isin(months))
                                 .drop("batch_id", "record_month"))
        (rebuilt.withColumn("record_month", month_key(F.col("record_date")))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("record_month").parquet(current))
        spark.createDataFrame([(int(newest),)], "batch_id long").write.mode(
            "overwrite").parquet(marker)
    return _read_sink(spark, current, CURRENT_SCHEMA).select(*CURRENT_SCHEMA.names)


# Reference SQL (DuckDB): the final store-day totals equal a batch aggregate
# over the clean panel.

STREAM_STORE_DAILY_REVENUE_SQL = f"""WITH {CLEAN_CTE_SQL}
SELECT store_id, record_date, sum(units_sold * price * (1 - discount / 100)) AS revenue,
  sum(units_sold)::BIGINT AS units_sold, sum(demand)::BIGINT AS demand, count(*)::BIGINT AS records
FROM clean GROUP BY store_id, record_date"""
