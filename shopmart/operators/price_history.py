"""The price last charged for a product before each of its sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_prices(sold_lines: DataFrame) -> DataFrame:
    """Each dated line with the last price charged for its product on an earlier day.

    Lines are reduced to the last price of each product and day first, in every task, so the
    product with most lines has no more rows to put in order than there are days. Each line
    then finds the row of its own product and day.
    """
    lines = sold_lines.where(F.col("order_date").isNotNull())
    priced = F.when(F.col("unit_price").isNotNull(), F.struct("item_id", "unit_price"))
    days = lines.groupBy("product_id", "order_date").agg(F.max(priced).alias("last"))
    earlier = (
        Window.partitionBy("product_id")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sale = F.when(
        F.col("last").isNotNull(), F.struct("order_date", F.col("last.unit_price").alias("price"))
    )
    before = days.select(
        "product_id", "order_date", F.last(sale, ignorenulls=True).over(earlier).alias("sale")
    )
    return lines.join(before, ["product_id", "order_date"]).select(
        "item_id",
        "product_id",
        "order_date",
        "unit_price",
        F.col("sale.order_date").alias("previous_date"),
        F.col("sale.price").alias("previous_price"),
    )
