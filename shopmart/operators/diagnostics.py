"""Diagnostics: rows that the marts lose, break a key, or should not be used.

Each diagnostic joins the typed or landed tables against de-duplicated key sets (one
row per key), so joins never multiply rows, and goes through :func:`join_keyed` where
the big side may be skewed on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.functions.parsing import parse_iso_date
from shopmart.functions.text import trim_spaces
from shopmart.operators.joins import join_keyed
from shopmart.operators.landing import ORDER_COLUMNS, typed_orders_export


def orphan_lines(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    raw: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Typed lines that the fact drops, with the first reason that applies:
    'no_order', 'no_customer' or 'no_product'.

    ``raw`` may give the raw tables the models were typed from, which are cheaper to count
    when choosing how to join.
    """
    raw = raw or {}
    buyers = customers.select("customer_id").distinct().withColumn("__has_buyer", F.lit(True))
    goods = products.select("product_id").distinct().withColumn("__has_product", F.lit(True))
    heads = orders.where(F.col("order_id").isNotNull()).select("order_id", "customer_id")
    # One row per order: whether any of its versions has a known customer.
    known = (
        join_keyed(
            heads, buyers, "customer_id", "left",
            hot_source=raw.get("shop_orders"), bound_source=raw.get("customers"),
        )
        .groupBy("order_id")
        .agg(F.max(F.coalesce("__has_buyer", F.lit(False))).alias("__has_buyer"))
    )
    flagged = items.select("item_id", "order_id", "product_id")
    for keyed, key, table in ((known, "order_id", "shop_orders"), (goods, "product_id", "products")):
        flagged = join_keyed(
            flagged, keyed, key, "left",
            hot_source=raw.get("order_items"), bound_source=raw.get(table),
        )
    reason = (
        F.when(F.col("__has_buyer").isNull(), F.lit("no_order"))
        .when(~F.col("__has_buyer"), F.lit("no_customer"))
        .when(F.col("__has_product").isNull(), F.lit("no_product"))
    )
    return flagged.select("item_id", "order_id", "product_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def orders_without_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct typed order ids with no typed line, and how many versions each has."""
    versions = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_versions"))
    with_lines = items.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return versions.join(with_lines, "order_id", "left_anti")


def key_conflicts(landed_orders: DataFrame, landed_items: DataFrame) -> DataFrame:
    """Order and line ids landed in two or more differing versions."""

    def conflicts(df: DataFrame, key: str, table: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_versions") > 1)
            .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "n_versions")
        )

    return conflicts(landed_orders, "order_id", "orders").unionByName(
        conflicts(landed_items, "item_id", "order_items")
    )


def negative_price_lines(items: DataFrame) -> DataFrame:
    return items.where(F.col("unit_price") < 0).select(
        "item_id", "order_id", "product_id", "quantity", "unit_price", "line_total"
    )


def email_case_collisions(landed_customers: DataFrame) -> DataFrame:
    """Normalised e-mails (trimmed, lower-cased) shared by two or more typed customers."""
    rows = landed_customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.col("email").alias("raw_email"),
        F.lower(trim_spaces("email")).alias("email"),
    )
    return (
        rows.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.countDistinct("raw_email").alias("n_raw_values"),
            F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        )
        .where(F.col("n_customers") >= 2)
    )


QUARANTINE_REASONS = (
    "null_key",
    "null_quantity",
    "null_price",
    "bad_quantity",
    "bad_price",
    "duplicate_item",
)


def split_quarantine(landed_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable, quarantined) landed lines; quarantined lines carry the first reason."""
    # Only ids held by two or more lines matter; they are normally few, so the counted
    # broadcast of join_keyed applies and the lines themselves are never shuffled.
    shared = (
        landed_items.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("__holders"))
        .where(F.col("__holders") > 1)
    )
    tagged = join_keyed(landed_items, shared, "item_id", "left", hot_source=landed_items)
    reason = (
        F.when(
            F.col("item_id").isNull() | F.col("order_id").isNull() | F.col("product_id").isNull(),
            F.lit("null_key"),
        )
        .when(F.col("quantity").isNull(), F.lit("null_quantity"))
        .when(F.col("unit_price").isNull(), F.lit("null_price"))
        .when(F.col("quantity") <= 0, F.lit("bad_quantity"))
        .when(F.col("unit_price") < 0, F.lit("bad_price"))
        .when(F.col("__holders") > 1, F.lit("duplicate_item"))
    )
    cols = ["item_id", "order_id", "product_id", "quantity", "unit_price"]
    tagged = tagged.select(*cols, reason.alias("reason"))
    usable = tagged.where(F.col("reason").isNull()).select(*cols)
    quarantined = tagged.where(F.col("reason").isNotNull())
    return usable, quarantined


def late_arrivals_by_day(raw_orders: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per order day: distinct order rows, how many landed late, and the longest delay.

    A row is late when its first landing falls on or after order day + ``late_after_days``.
    """
    first_landing = (
        typed_orders_export(raw_orders)
        .groupBy(*ORDER_COLUMNS)
        .agg(F.min("landed_at").alias("first_landed"))
        .where(F.col("order_date").isNotNull())
        .select(
            parse_iso_date("order_date", "order_date").alias("order_date"),
            F.to_date("first_landed").alias("landing_day"),
        )
    )
    delay = F.datediff("landing_day", "order_date")
    return first_landing.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay >= late_after_days).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
