"""The corpus pipeline: from raw documents to tokens, stage by stage.

Each stage reads what the one before it kept, as a stored table, so a lost executor or a
stopped run costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shopmart.llm import stages
from shopmart.session import checkpoint_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality rules", stages.keep_good),
    ("line dedup", stages.drop_boilerplate),
    ("near duplicates", stages.keep_one_of_each_group),
    ("benchmark decontamination", stages.drop_contaminated),
    ("tokens", stages.encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the last's result."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid4().hex}"
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, documents, source_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
