"""The corpus operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm import (
    bpe,
    decontaminate,
    html_text,
    language_id,
    license_scan,
    line_dedup,
    ngram_join,
    quality_rules,
    suffix_dedup,
    whitening,
    word_merges,
)


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, token measures and the verdict of the quality rules for every document."""
    documents = read(spark, source_dir, "documents")
    return quality_rules.measure(documents, quality_rules.read_ranks())


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    held_out marks the quarter kept for measuring accuracy.
    """
    documents = read(spark, source_dir, "documents")
    labeller = language_id.train(documents, ~held_out())
    return language_id.predict(documents, labeller).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def held_out() -> Column:
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    return F.coalesce(fold == 2, F.lit(False))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document under the English vocabulary."""
    return bpe.encoding_digests(read(spark, source_dir, "documents"), bpe.read_vocabulary())


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences and notices found in every document."""
    return license_scan.summarise(license_scan.scan(read(spark, source_dir, "documents")))


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without boilerplate lines, and how many were removed."""
    documents = read(spark, source_dir, "documents").select("doc_id", "text", "source")
    cleaned = line_dedup.remove_boilerplate(documents, removed_column="n_removed")
    return cleaned.select("doc_id", "n_removed", "text")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontaminate.find_items(
        read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark")
    )


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and its number of links."""
    return ngram_join.near_duplicates(read(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.main_text(read(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document loses to passages of earlier ones, and a digest of the rest."""
    return suffix_dedup.remove_repeats(read(spark, source_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_word_merges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded word by word from ranks."""
    return word_merges.encoding_digests(
        read(spark, source_dir, "documents"), word_merges.read_ranks()
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leading whitened components of every usable embedding."""
    return whitening.whiten(read(spark, source_dir, "embeddings"))
