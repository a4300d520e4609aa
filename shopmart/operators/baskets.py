"""Products that are sold in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.session import checkpoint_dir


def bought_together(sold_lines: DataFrame) -> DataFrame:
    """Every pair of products found in one order, with its orders and its lift.

    The distinct (order, product) rows are stored once: pairs, orders per product and the
    number of orders are all counted from them. Pairs are made within an order, so their
    number follows from the sizes of the orders, not from how often a product is sold.
    """
    checkpoint_dir(sold_lines.sparkSession)
    baskets = sold_lines.select("order_id", "product_id").dropDuplicates().checkpoint()
    n_orders = baskets.select("order_id").distinct().count()
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    left = baskets.withColumnRenamed("product_id", "product_a")
    right = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (
        left.join(right, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
        .join(orders.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together").cast("double") * F.lit(n_orders) / chance).alias("lift"),
        )
    )
