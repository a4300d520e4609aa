"""Row-count reconciliation of sources against their landed copies.

Counts are taken in one aggregation over the union of the tables projected to a tag,
so every table is scanned once and only per-partition partial counts are shuffled.
Landing removes exact repeats, so a removed repeat reads as a mismatch: reconciliation
compares the source as read with the table as stored.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def count_pairs(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``(table_name, source_count, staging_count)`` for each (source, landed) pair."""
    spark = next(iter(pairs.values()))[0].sparkSession
    tagged = []
    for name, (source, landed) in pairs.items():
        tagged.append(source.select(F.lit(name).alias("table_name"), F.lit(1).alias("side")))
        tagged.append(landed.select(F.lit(name).alias("table_name"), F.lit(2).alias("side")))
    counts = reduce(DataFrame.unionByName, tagged).groupBy("table_name").agg(
        F.count_if(F.col("side") == 1).alias("source_count"),
        F.count_if(F.col("side") == 2).alias("staging_count"),
    )
    names = spark.createDataFrame([(n,) for n in pairs], "table_name string")
    return names.join(F.broadcast(counts), "table_name", "left").select(
        "table_name",
        F.coalesce("source_count", F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce("staging_count", F.lit(0)).cast("bigint").alias("staging_count"),
    )


def _status() -> F.Column:
    return F.when(F.col("source_count") == F.col("staging_count"), F.lit("OK")).otherwise(
        F.lit("MISMATCH")
    )


def reconcile(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``(table_name, source_count, staging_count, status)``; status is OK or MISMATCH."""
    return count_pairs(pairs).withColumn("status", _status())


def reconcile_with_removed(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """As :func:`reconcile`, with ``removed`` = rows that landing did not keep."""
    return count_pairs(pairs).select(
        "table_name",
        "source_count",
        "staging_count",
        (F.col("source_count") - F.col("staging_count")).alias("removed"),
        _status().alias("status"),
    )


class ReconciliationFailed(RuntimeError):
    """Some landed table does not hold as many rows as its source."""

    def __init__(self, rows: list):
        bad = ", ".join(
            f"{r['table_name']} ({r['source_count']} != {r['staging_count']})"
            for r in rows
            if r["status"] != "OK"
        )
        super().__init__(f"row counts differ: {bad}")
        self.rows = rows


def enforce(results: DataFrame) -> list:
    """Report every reconciliation row, then raise if any is a mismatch."""
    rows = results.collect()
    for r in rows:
        log.warning(
            "reconcile %s: source=%s staging=%s %s",
            r["table_name"],
            r["source_count"],
            r["staging_count"],
            r["status"],
        )
    if any(r["status"] != "OK" for r in rows):
        raise ReconciliationFailed(rows)
    return rows
