"""Carry whole rows through operators that look at one text column."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

ROW, TEXT, REST = "row_key", "row_text", "row_rest"


def shape(**columns: T.DataType | str) -> T.StructType:
    """A schema of these columns, whose structs may hold names of any form."""
    found = T.StructType()
    for name, kind in columns.items():
        found = found.add(name, kind)
    return found


def tells_apart(documents: DataFrame, key: str = "doc_id") -> bool:
    """Whether ``key`` is an integer column without NULLs or repeats."""
    if dict(documents.dtypes).get(key) not in ("tinyint", "smallint", "int", "bigint"):
        return False
    return documents.groupBy(F.col(f"`{key}`").alias("k")).count().where("k is null or count > 1").isEmpty()


def keyed(documents: DataFrame, text: str = "text", key: str = "doc_id", by_key: bool | None = None) -> DataFrame:
    """Rows as (row_key, row_text, row_rest): a number that names the row, its
    text (NULL as empty) and all other columns as one struct.

    An integer ``key`` column without NULLs or repeats is that number, as small
    numbers pack well. Otherwise it is a hash of the whole row: a task that
    runs again gives the same, and rows equal in all columns share one.
    ``by_key`` is what ``tells_apart`` found, if the caller has asked it.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c != text]
    number = F.xxhash64(F.col(f"`{text}`"), *[c.cast("string") for c in others])
    if tells_apart(documents, key) if by_key is None else by_key:
        number = F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(0))
    return documents.select(number.alias(ROW), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(TEXT),
                            F.struct(F.lit(0).alias("_"), *others).alias(REST))


def restored(df: DataFrame, columns: list[str], text: str = "text", added: tuple[str, ...] = ()) -> DataFrame:
    """Undo ``keyed``: the original columns in their order with the new text,
    then the ``added`` columns. An input column with the name of an added one
    gives way to it."""
    kept = [F.col(TEXT).alias(text) if c == text else F.col(f"{REST}.`{c}`").alias(c)
            for c in columns if c not in added]
    return df.select(*kept, *added)
