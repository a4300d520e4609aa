"""Revenue marts and the figures computed from them.

Distinct order counts are exact (``count(DISTINCT order_id)``): Spark plans them as a
partial aggregation on (group, order_id) and then on the group, so a customer or a
category holding a large share of lines is spread over the first shuffle. Sums of
decimal(21,2) line totals are decimal(31,2) and skip NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.operators.fact import sold


def _refresh(refreshed_at: Column | None) -> Column:
    # current_timestamp() is fixed once per query, so every row gets the same value.
    return (refreshed_at if refreshed_at is not None else F.current_timestamp()).alias(
        "refreshed_at"
    )


def revenue_by_customer(fact: DataFrame, refreshed_at: Column | None = None) -> DataFrame:
    """Per customer, over sold lines: distinct orders, revenue, and mean value per line.

    ``avg_order_value`` averages line totals, not orders, as the published mart always
    has: revenue divided by the number of non-NULL line totals.
    """
    lt = F.col("line_total")
    return (
        sold(fact)
        .groupBy("customer_id", "customer_name", "country")
        .agg(
            F.countDistinct("order_id").alias("total_orders"),
            F.sum(lt).alias("total_revenue"),
            F.try_divide(F.sum(lt).cast("double"), F.count(lt)).alias("avg_order_value"),
        )
        .select(
            "customer_id",
            "customer_name",
            "country",
            "total_orders",
            "total_revenue",
            "avg_order_value",
            _refresh(refreshed_at),
        )
    )


def revenue_by_category(fact: DataFrame, refreshed_at: Column | None = None) -> DataFrame:
    """Per category, over sold lines: distinct orders, units and revenue."""
    return (
        sold(fact)
        .groupBy("category")
        .agg(
            F.countDistinct("order_id").alias("total_orders"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.sum("line_total").alias("total_revenue"),
        )
        .select("category", "total_orders", "units_sold", "total_revenue", _refresh(refreshed_at))
    )


def orders_summary(fact: DataFrame, refreshed_at: Column | None = None) -> DataFrame:
    """Per status, over all lines including cancelled ones: distinct orders and revenue."""
    return (
        fact.groupBy("status")
        .agg(
            F.countDistinct("order_id").alias("nb_orders"),
            F.sum("line_total").alias("revenue"),
        )
        .select("status", "nb_orders", "revenue", _refresh(refreshed_at))
    )


def headline_kpis(by_customer: DataFrame, by_status: DataFrame) -> DataFrame:
    """One row: sold revenue, orders of every status, and customers with sales.

    Both marts are reduced in one aggregation over their union, so no join of the
    two one-row results is needed.
    """
    money = "decimal(38,2)"
    parts = by_customer.select(
        F.col("total_revenue").cast(money).alias("revenue"),
        F.lit(None).cast("bigint").alias("orders"),
        F.lit(1).cast("bigint").alias("customer"),
    ).unionByName(
        by_status.select(
            F.lit(None).cast(money).alias("revenue"),
            F.col("nb_orders").cast("bigint").alias("orders"),
            F.lit(0).cast("bigint").alias("customer"),
        )
    )
    return parts.agg(
        F.coalesce(F.sum("revenue"), F.lit(0).cast(money)).cast(money).alias("total_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("customer"), F.lit(0)).cast("bigint").alias("total_customers"),
    )


def consistency(by_customer: DataFrame, by_category: DataFrame, by_status: DataFrame) -> DataFrame:
    """One row: sold revenue as each mart reports it, and whether the three agree."""
    money = "decimal(38,2)"
    zero = F.lit(0).cast(money)
    none = F.lit(None).cast(money)
    sold_status = F.col("status").isNotNull() & (F.col("status") != F.lit("cancelled"))
    parts = (
        by_customer.select(
            F.col("total_revenue").cast(money).alias("c"), none.alias("g"), none.alias("s")
        )
        .unionByName(
            by_category.select(
                none.alias("c"), F.col("total_revenue").cast(money).alias("g"), none.alias("s")
            )
        )
        .unionByName(
            by_status.where(sold_status).select(
                none.alias("c"), none.alias("g"), F.col("revenue").cast(money).alias("s")
            )
        )
    )
    totals = parts.agg(
        F.coalesce(F.sum("c"), zero).cast(money).alias("by_customer"),
        F.coalesce(F.sum("g"), zero).cast(money).alias("by_category"),
        F.coalesce(F.sum("s"), zero).cast(money).alias("by_status"),
    )
    return totals.withColumn(
        "consistent",
        (F.col("by_customer") == F.col("by_category")) & (F.col("by_category") == F.col("by_status")),
    )
