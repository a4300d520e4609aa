"""The order-line fact: each typed line with its order, customer and product.

Inner joins throughout: a line whose order, customer or product is missing (or whose
key is NULL) is dropped, and an order without lines gives nothing. An order landed
in two versions pairs each of its lines with both. Quantity and price come from the
line, never the product's list price.

Join order follows size: lines (largest) to orders (second largest) on ``order_id``,
then to customers and to products.

- Lines to orders is a plain equi-join. Orders grow with lines (about one header per
  three lines), so proving them small would cost a full extra pass; Spark broadcasts
  them only when its own size estimate allows, and otherwise sort-merges, with adaptive
  execution splitting any skewed partition.
- Customers and products go through :func:`join_keyed`, which counts the keyed side
  and broadcasts it only under a row bound, and above it salts the hot keys (the
  reseller account, the best-selling product) on the line side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.functions.text import full_name
from shopmart.operators.joins import join_keyed

FACT_COLUMNS = (
    "order_id",
    "order_date",
    "status",
    "customer_id",
    "customer_name",
    "country",
    "item_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "line_total",
)


def orders_enriched(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    row_bounds: dict[str, DataFrame] | None = None,
    order_extras: tuple[str, ...] = (),
    customer_extras: tuple[str, ...] = (),
    product_extras: tuple[str, ...] = (),
    **join_options,
) -> DataFrame:
    """Build the fact from the four typed models (``stg_*``).

    ``row_bounds`` may give the raw tables the models were typed from, which are cheaper
    to count: ``customers`` and ``products`` when proving a side small enough to
    broadcast, ``shop_orders`` and ``order_items`` when looking for hot keys. The extras
    name further columns of ``orders``, ``customers`` and ``products`` to carry after the
    standard ones; those of an order come from the version each line is paired with.
    """
    bounds = row_bounds or {}
    lines = items.select(
        "item_id", "order_id", "product_id", "quantity", "unit_price", "line_total"
    )
    heads = orders.select("order_id", "order_date", "status", "customer_id", *order_extras)
    buyers = customers.select(
        "customer_id", full_name("first_name", "last_name").alias("customer_name"), "country",
        *customer_extras,
    )
    goods = products.select("product_id", "product_name", "category", *product_extras)

    fact = lines.join(heads, "order_id")
    # Hot keys are counted on one column of the raw exports where these are given.
    fact = join_keyed(
        fact, buyers, "customer_id", hot_source=bounds.get("shop_orders", heads),
        bound_source=bounds.get("customers"), **join_options,
    )
    fact = join_keyed(
        fact, goods, "product_id", hot_source=bounds.get("order_items", lines),
        bound_source=bounds.get("products"), **join_options,
    )
    return fact.select(*FACT_COLUMNS, *order_extras, *customer_extras, *product_extras)


def sold(fact: DataFrame) -> DataFrame:
    """Fact rows that count as sales: status present and not exactly 'cancelled'."""
    return fact.where(F.col("status").isNotNull() & (F.col("status") != F.lit("cancelled")))
