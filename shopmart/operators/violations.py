"""Model tests that return the offending rows or values instead of a count.

An empty result means the test passes. Each test reads its model once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.operators.quality import value_frequencies
from shopmart.operators.staging import ORDER_STATUSES

ORDER_NOT_NULL = ("customer_id", "status", "total_amount")

# (model, column) pairs tested for uniqueness.
UNIQUE_TESTED = (
    ("stg_orders", "order_id"),
    ("stg_order_items", "item_id"),
    ("stg_customers", "customer_id"),
    ("stg_customers", "email"),
    ("stg_products", "product_id"),
)


def not_null_violations(stg_orders: DataFrame, columns=ORDER_NOT_NULL) -> DataFrame:
    """One row per (tested column, order row) where the column is NULL."""
    tag = F.explode(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return (
        stg_orders.select(
            tag.alias("column_name"),
            "order_id",
            "customer_id",
            "order_date",
            "status",
            "total_amount",
        )
        .where(F.col("column_name").isNotNull())
    )


def unique_violations(models: dict[str, DataFrame], tested=UNIQUE_TESTED) -> DataFrame:
    """``(model_name, column_name, value, n_rows)`` for each non-NULL value held twice or more."""
    by_model: dict[str, list[str]] = {}
    for model, column in tested:
        by_model.setdefault(model, []).append(column)
    parts = []
    for model, columns in by_model.items():
        freq = value_frequencies(models[model], [(c,) for c in columns])
        names = F.array(*[F.lit(c) for c in columns])
        parts.append(
            freq.where(F.col("n") > 1).select(
                F.lit(model).alias("model_name"),
                F.element_at(names, F.col("set_idx") + 1).alias("column_name"),
                F.col("value"),
                F.col("n").cast("bigint").alias("n_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def accepted_values_violations(stg_orders: DataFrame, allowed=ORDER_STATUSES) -> DataFrame:
    """``(status, n_rows)`` for each non-NULL status outside the allowed values."""
    status = F.col("status")
    return (
        stg_orders.where(status.isNotNull() & ~status.isin(list(allowed)))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
