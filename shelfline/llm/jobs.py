"""Jobs over the text tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .bpe import decode_ids, encode_texts, word_file
from .html_text import extract_text
from .jaccard_join import linked_texts
from .language_id import identify, train
from .line_dedup import remove_repeated_lines
from .nearest_vectors import nearest_vectors
from .packing import pack_documents
from .quality_rules import judged_documents
from .substring_dedup import remove_repeated_passages
from .suffix_dedup import remove_repeated_strings
from .vector_codes import code_report
from .vector_dedup import link_vectors


def documents_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its words, those removed as part of a repeated 35-word
    passage, and a digest of the rest."""
    documents = documents_of(spark, data_dir).select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without runs of lines that stood in an earlier document."""
    return remove_repeated_lines(documents_of(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_removed", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its text statistics and whether the quality rules keep it."""
    documents = documents_of(spark, data_dir).select("doc_id", "lang", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged_documents(documents, labels).select(
        "doc_id", *[f"counts.{c}" for c in counts], "base_failed", "kept")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of tokens and digests of its ids and of the
    text that they decode to."""
    path = word_file()
    documents = documents_of(spark, data_dir).select("doc_id", "text")
    return decode_ids(encode_texts(documents, path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(documents_of(spark, data_dir), word_file())


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding, its near-duplicates by cosine and their group."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its bytes, those removed as part of a repeated string of
    400 bytes, and a digest of the rest."""
    documents = documents_of(spark, data_dir).select("doc_id", "text")
    return remove_repeated_strings(documents, as_bytes=True).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the size of its set of five-word shingles and the group
    that near-copies link it to."""
    return linked_texts(documents_of(spark, data_dir).select("doc_id", "text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its language as learned from two thirds of the documents;
    ``held_out`` marks the third that nothing was learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = documents_of(spark, data_dir).select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = train(documents.where(~F.col("held_out")))
    return identify(documents.drop("lang"), model)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages.select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding, its eight-part code and what it loses by it."""
    return code_report(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one by inner product."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
