"""Corpus operators as stages that each take and return the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm import bpe, decontaminate, line_dedup, ngram_join, quality_rules


def keep_good(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_fitting(documents, quality_rules.read_ranks())


def drop_boilerplate(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that many sites share; n_chars follows the text."""
    cleaned = line_dedup.remove_boilerplate(documents)
    if "n_chars" not in documents.columns:
        return cleaned
    kind = documents.schema["n_chars"].dataType
    return cleaned.withColumn("n_chars", F.length("text").cast(kind))


def keep_one_of_each_group(
    spark: SparkSession, documents: DataFrame, source_dir: str
) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.keep_first_of_each_class(documents)


def drop_contaminated(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return decontaminate.drop_contaminated(documents, benchmark)


def encode(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """The tokens of each document."""
    return bpe.encode_documents(documents, bpe.read_vocabulary())
