"""Typed models over the landed tables.

Each model drops rows without its own key, casts ids to 64-bit integers, trims text
of surrounding Unicode space separators (tabs and case are kept) and casts money to
decimal(10,2). Models are narrow projections, so column pruning reaches the scan.
A row landed in two versions stays twice: typing never deduplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.functions.parsing import parse_iso_date, strict_int
from shopmart.functions.text import trim_spaces

ORDER_STATUSES = ("delivered", "shipped", "pending", "cancelled")


def stg_orders(landed_orders: DataFrame, extras: tuple[str, ...] = ()) -> DataFrame:
    """Typed order headers: ids, ISO date, trimmed status, amount as money.

    ``extras`` names landed columns to keep unchanged after the standard ones (such as
    ``store_id`` for store reporting).
    """
    return landed_orders.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        parse_iso_date("order_date", "order_date").alias("order_date"),
        trim_spaces("status").alias("status"),
        F.col("total_amount").cast("decimal(10,2)").alias("total_amount"),
        *[F.col(c) for c in extras],
    )


def stg_order_items(landed_items: DataFrame, extras: tuple[str, ...] = ()) -> DataFrame:
    """Typed order lines with ``line_total`` = quantity x charged unit price, exact.

    ``extras`` names landed columns to keep unchanged after the standard ones.
    """
    quantity = strict_int("quantity", "quantity")
    price = F.col("unit_price").cast("decimal(10,2)")
    return landed_items.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("bigint").alias("item_id"),
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        quantity.alias("quantity"),
        price.alias("unit_price"),
        (quantity * price).alias("line_total"),
        *[F.col(c) for c in extras],
    )


def stg_customers(landed_customers: DataFrame, extras: tuple[str, ...] = ()) -> DataFrame:
    """Typed customers: trimmed names and country, trimmed lower-case e-mail.

    ``extras`` names landed columns to keep unchanged after the standard ones.
    """
    return landed_customers.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"),
        F.lower(trim_spaces("email")).alias("email"),
        trim_spaces("country").alias("country"),
        *[F.col(c) for c in extras],
    )


def stg_products(landed_products: DataFrame, extras: tuple[str, ...] = ()) -> DataFrame:
    """Typed products: trimmed name (as product_name) and category, price and stock.

    ``extras`` names landed columns to keep unchanged after the standard ones.
    """
    return landed_products.where(F.col("product_id").isNotNull()).select(
        F.col("product_id").cast("bigint").alias("product_id"),
        trim_spaces("name").alias("product_name"),
        trim_spaces("category").alias("category"),
        F.col("unit_price").cast("decimal(10,2)").alias("unit_price"),
        F.col("stock").cast("int").alias("stock"),
        *[F.col(c) for c in extras],
    )
