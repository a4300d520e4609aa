"""Stock handed out to pending orders, the oldest first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Orders numbered within one run of this length are summed up together.
ORDERS_TOGETHER = 1 << 16


def total_before(
    rows: DataFrame, levels: list[list[str]], order: list[Column], value: str, name: str
) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same ``levels[0]``.

    Each further level is a list of columns that cut the groups of the one before into runs,
    in the order of the columns, NULLs last. Sums of whole runs are carried forward level by
    level, so a key with very many rows is spread over as many groups as it has runs. Rows
    within the last level follow ``order``, which must be total.
    """
    keys: list[str] = []
    sums = []
    for level, columns in enumerate(levels[:-1]):
        keys = keys + columns
        runs = keys + levels[level + 1]
        upto = (
            Window.partitionBy(*keys)
            .orderBy(*[F.col(c).asc_nulls_last() for c in levels[level + 1]])
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals = rows.groupBy(*runs).agg(F.sum(value).alias("total"))
        sums.append((runs, totals.select(*runs, F.sum("total").over(upto).alias("before"))))
    whole = keys + levels[-1]
    within = Window.partitionBy(*whole).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = rows.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
    for runs, before in sums:
        right = before.toDF(*[f"__{c}" for c in runs], "__before")
        same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in runs]
        out = out.join(right, same).select(
            *rows.columns, (F.col(name) + F.coalesce("__before", F.lit(0))).alias(name)
        )
    return out


def allocate_stock(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units of stock that each pending line gets, and how many are short.

    ``fact`` needs status and the line's columns; ``products`` are the typed products. Lines
    are served by order date (those without one last), order and line. A NULL or negative
    stock counts as none.
    """
    stock = F.greatest(F.coalesce("stock", F.lit(0)), F.lit(0)).cast("long")
    lines = fact.where((F.col("status") == "pending") & (F.col("quantity") > 0)).select(
        "item_id", "order_id", "product_id", "order_date", "quantity",
        F.floor(F.col("order_id") / ORDERS_TOGETHER).alias("orders"),
    )
    lines = total_before(
        lines, [["product_id"], ["order_date"], ["orders"]],
        [F.col("order_id"), F.col("item_id")], "quantity", "before",
    )
    left = F.greatest(F.col("stock") - F.col("before"), F.lit(0))
    allocated = F.least(F.col("quantity").cast("long"), left)
    return lines.join(products.select("product_id", stock.alias("stock")), "product_id").select(
        "item_id",
        "order_id",
        "product_id",
        "quantity",
        allocated.alias("allocated"),
        (F.col("quantity") - allocated).alias("short"),
    )
