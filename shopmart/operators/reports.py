"""Dashboard panels: the marts ranked for display, and the post-landing preview.

Positions are 1..n with no gaps or repeats; ties in the measure are broken by the
mart's key so that the order is total and repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.operators.ordering import asc_nulls_last, desc_nulls_last, with_position


def status_panel(by_status: DataFrame) -> DataFrame:
    """Orders and revenue per status, most orders first."""
    ranked = with_position(
        by_status.select("status", "nb_orders", "revenue"),
        [desc_nulls_last("nb_orders"), asc_nulls_last("status")],
    )
    return ranked.select("position", "status", "nb_orders", "revenue")


def category_panel(by_category: DataFrame) -> DataFrame:
    """Units and revenue per category, highest revenue first."""
    ranked = with_position(
        by_category.select("category", "units_sold", "total_revenue"),
        [desc_nulls_last("total_revenue"), asc_nulls_last("category")],
    )
    return ranked.select("position", "category", "units_sold", "total_revenue")


def top_customers(by_customer: DataFrame, n: int | None = None) -> DataFrame:
    """Customers by revenue, all of them, or the first ``n`` when a limit is given."""
    cols = ["customer_id", "customer_name", "country", "total_orders", "total_revenue"]
    order = [desc_nulls_last("total_revenue"), F.col("customer_id").asc_nulls_last()]
    if n is not None:
        # A bounded top-n: each task keeps its own n best rows, then one merge.
        head = by_customer.select(*cols).orderBy(*order).limit(n)
        return with_position(head, order).select("position", *cols)
    return with_position(by_customer.select(*cols), order).select("position", *cols)


def preview(table: DataFrame, rows: int = 5, order_by: str | None = None) -> DataFrame:
    """A few rows of a table, by key when one is given so that the sample repeats."""
    return (table.orderBy(F.col(order_by).asc_nulls_last()) if order_by else table).limit(rows)
