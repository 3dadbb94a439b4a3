"""Writers for job outputs. Every writer replaces earlier output at its path."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  sort_by: list[str] | None = None) -> None:
    """Replace a Parquet table; optional partition columns and in-file order
    (sorted files compress better and keep min/max statistics tight).

    Rows are first brought together by partition, in tasks of even size, so a
    partition gets as many files as its data need and not one from every task."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Replace a CSV table with a header row and ISO dates. Text is written
    as stored: Spark would otherwise trim leading and trailing spaces."""
    (df.write.mode("overwrite").option("header", True).option("compression", compression).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
     .csv(path))


def write_features(full: DataFrame, train: DataFrame, test: DataFrame, root: str) -> None:
    """The feature table and its train and test parts as CSV with headers,
    compressed, since every record is written twice with its text."""
    write_csv(full, f"{root}/features", "gzip")
    write_csv(train, f"{root}/train", "gzip")
    write_csv(test, f"{root}/test", "gzip")


def write_forecasts(df: DataFrame, path: str) -> None:
    """The forecast table as CSV with ISO dates and text ids."""
    write_csv(df, path)
