"""How orders changed over time, from the versions that the export sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmart.functions.text import trim_spaces


def order_status_history(raw_orders: DataFrame) -> DataFrame:
    """One row per order and unbroken run of one status, with the time it held.

    At each landing time the rows of the greatest export file decide; where they disagree
    in status, that landing says nothing. NULL and the empty string are statuses too.
    """
    status = F.struct(trim_spaces("status").alias("status"))
    landings = (
        raw_orders.where(F.col("order_id").isNotNull() & F.col("landed_at").isNotNull())
        .groupBy("order_id", "landed_at", "source_file")
        .agg(F.min(status).alias("low"), F.max(status).alias("high"))
        .groupBy("order_id", "landed_at")
        .agg(F.max(F.struct("source_file", "low", "high")).alias("last"))
        .where(F.col("last.low").eqNullSafe(F.col("last.high")))
        .select("order_id", "landed_at", F.col("last.low").alias("state"))
    )
    in_time = Window.partitionBy("order_id").orderBy("landed_at")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(in_time))
    starts = landings.withColumn("changed", changed).where("changed")
    return starts.select(
        "order_id",
        F.col("state.status").alias("status"),
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_time).alias("valid_to"),
    )


def order_amount_check(order_totals: DataFrame, current_lines: DataFrame) -> DataFrame:
    """The amount billed for each order against the sum of its current lines."""
    line = F.col("quantity") * F.col("unit_price")
    lines = (
        current_lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.when(F.count(line) == F.count("*"), F.sum(line))
            .cast("decimal(38,2)")
            .alias("lines_amount"),
        )
    )
    headers = order_totals.where(F.col("order_id").isNotNull()).select(
        "order_id", F.col("total_amount").alias("header_amount"), F.lit(True).alias("billed")
    )
    difference = F.col("header_amount") - F.col("lines_amount")
    n_lines = F.coalesce("n_lines", F.lit(0))
    outcome = (
        F.when(F.col("billed").isNull(), "no_header")
        .when(n_lines == 0, "no_lines")
        .when(difference.isNull(), "unknown")
        .when(difference == 0, "match")
        .otherwise("mismatch")
    )
    return headers.join(lines, "order_id", "full").select(
        "order_id",
        "header_amount",
        n_lines.cast("bigint").alias("n_lines"),
        "lines_amount",
        difference.cast("decimal(38,2)").alias("difference"),
        outcome.alias("outcome"),
    )
