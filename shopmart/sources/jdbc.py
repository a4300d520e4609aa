"""Relational tables over JDBC: parallel range reads and full replacement.

Reads split the table into ``partitions`` ranges of an integer key between its minimum
and maximum, so each executor reads one range; the bounds are taken with one
aggregate query pushed to the database. Writes replace the table (drop and refill) and
batch inserts per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple:
    """(min, max) of ``key``, computed in the database."""
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .options(**properties)
        .load()
        .first()
    )
    return bounds[0], bounds[1]


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read every row and column of ``table`` in ``partitions`` parallel key ranges."""
    props = dict(properties or {})
    lo, hi = key_bounds(spark, url, table, key, props)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if lo is None:
        return reader.load()
    return (
        reader.option("partitionColumn", key)
        .option("lowerBound", str(lo))
        .option("upperBound", str(int(hi) + 1))
        .option("numPartitions", str(max(1, partitions)))
        .load()
    )


def replace_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = 10_000,
) -> None:
    """Drop ``table`` and refill it with ``df``."""
    (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
        .save()
    )
