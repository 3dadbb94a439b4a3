"""Turn raw documents into packed training sequences, stage by stage.

Every stage reads what the one before it kept, written as Parquet in between,
so a lost executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfline.llm.bpe import word_file
from shelfline.llm.jaccard_join import one_of_each
from shelfline.llm.line_dedup import remove_repeated_lines
from shelfline.llm.packing import pack_documents
from shelfline.llm.quality_rules import judged_documents
from shelfline.llm.suffix_dedup import remove_repeated_strings
from shelfline.session import run_dir


def _like(result: DataFrame, documents: DataFrame) -> DataFrame:
    """The result in the documents' columns, with ``n_chars`` brought up to date."""
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        result = result.withColumn("n_chars", F.length("text").cast(kind))
    return result.select(*[F.col(f"`{c}`") for c in documents.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    # Packed away, no column can be mistaken for one of the verdict's.
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    kept = judged_documents(docs.select("doc_id", "lang", "text", others), labels, keep_text=True).where("kept")
    return kept.select(*[F.col("text" if c == "text" else f"others.`{c}`").alias(c) for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines that an earlier one holds."""
    return _like(remove_repeated_lines(docs), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return _like(one_of_each(docs), docs)


#: Passages of fifty words can be this short; the strings looked for must fit in them.
PASSAGE_BYTES = 200


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long strings that stand in several places."""
    return _like(remove_repeated_strings(docs, PASSAGE_BYTES), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' places in training sequences."""
    return pack_documents(docs, word_file())


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("repeated_strings", drop_repeated_strings),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
