"""Monthly revenue as known when each month closed, against what is known now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.operators import staging
from shopmart.operators.current_state import version_spans
from shopmart.operators.fact import sold
from shopmart.operators.joins import join_keyed
from shopmart.operators.landing import LINE_COLUMNS, ORDER_COLUMNS

SPAN = ("valid_from", "valid_to")


def _held_at(time: Column) -> Column:
    """Whether a version was the latest among the rows landed before ``time``."""
    return (F.col("valid_from") < time) & (F.col("valid_to").isNull() | (F.col("valid_to") >= time))


def monthly_restatement(
    order_versions: DataFrame,
    line_versions: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    row_bounds: dict[str, DataFrame],
) -> DataFrame:
    """Sold revenue and orders per month at its close and now.

    Each version of an order or a line carries the span in which it was the latest. An order
    version names one month, so it is held against one close only, and a single join of
    versions gives both states of all months. ``customers`` and ``products`` are the typed
    models; ``row_bounds`` holds the raw tables, as for the order-line fact.
    """
    month = F.trunc("order_date", "month")
    heads = sold(
        staging.stg_orders(version_spans(order_versions, "order_id", ORDER_COLUMNS), SPAN)
    ).where(F.col("order_date").isNotNull())
    heads = heads.select(
        "order_id",
        "customer_id",
        month.alias("order_month"),
        F.add_months(month, 1).cast("timestamp_ntz").alias("close"),
        *SPAN,
    )
    heads = heads.select(
        "order_id", "customer_id", "order_month", "close",
        _held_at(F.col("close")).alias("order_at_close"),
        F.col("valid_to").isNull().alias("order_now"),
    ).where("order_at_close OR order_now")
    lines = staging.stg_order_items(version_spans(line_versions, "item_id", LINE_COLUMNS), SPAN)
    pairs = (
        lines.select("order_id", "product_id", "line_total", *SPAN)
        .join(heads, "order_id")
        .withColumn("at_close", F.col("order_at_close") & _held_at(F.col("close")))
        .withColumn("now", F.col("order_now") & F.col("valid_to").isNull())
        .where("at_close OR now")
        .select("order_month", "order_id", "customer_id", "product_id", "line_total", "at_close", "now")
    )
    pairs = join_keyed(
        pairs, customers.select("customer_id"), "customer_id",
        hot_source=row_bounds["shop_orders"], bound_source=row_bounds["customers"],
    )
    pairs = join_keyed(
        pairs, products.select("product_id"), "product_id",
        hot_source=row_bounds["order_items"], bound_source=row_bounds["products"],
    )
    orders = pairs.groupBy("order_month", "order_id").agg(
        F.sum(F.when(F.col("at_close"), F.col("line_total"))).alias("at_close"),
        F.sum(F.when(F.col("now"), F.col("line_total"))).alias("now"),
        F.max(F.col("at_close").cast("int")).alias("in_close"),
        F.max(F.col("now").cast("int")).alias("in_now"),
    )

    def revenue(state: str) -> Column:
        return F.coalesce(F.sum(state), F.lit(0)).cast("decimal(31,2)")

    return orders.groupBy("order_month").agg(
        revenue("at_close").alias("revenue_at_close"),
        revenue("now").alias("revenue_now"),
        (revenue("now") - revenue("at_close")).cast("decimal(32,2)").alias("change"),
        F.sum("in_close").alias("orders_at_close"),
        F.sum("in_now").alias("orders_now"),
    )
