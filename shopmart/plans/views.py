"""The typed models and the order-line fact as catalog views over the landed tables.

The views follow the landed tables: after the next load they show its rows, in every
session of the catalog. They compute what ``operators.staging`` and ``operators.fact``
compute, written as SQL because a stored view is kept as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopmart.sources.warehouse import LANDING, Warehouse

_EDGE_SPACES = r"r'\A\p{Zs}+|\p{Zs}+\z'"


def _trim(column: str) -> str:
    return f"regexp_replace({column}, {_EDGE_SPACES}, '')"


def _strict(column: str, parsed: str, message: str) -> str:
    """``parsed``, stopping the query where a present value cannot be read."""
    return (
        f"CASE WHEN {column} IS NULL OR {parsed} IS NOT NULL THEN {parsed} "
        f"ELSE raise_error(concat('{message}: ', {column})) END"
    )


_QUANTITY = _strict("quantity", "try_cast(quantity AS INT)", "out of int range in quantity")

#: Each view's query, in dependency order; {landed} and {models} are schema names.
MODEL_VIEWS = {
    "stg_orders": f"""
SELECT order_id, customer_id,
       {_strict("order_date", "try_to_date(order_date, 'yyyy-MM-dd')", "not an ISO date in order_date")}
         AS order_date,
       {_trim("status")} AS status, total_amount
FROM {{landed}}.orders WHERE order_id IS NOT NULL""",
    "stg_order_items": f"""
SELECT item_id, order_id, product_id, quantity, unit_price, quantity * unit_price AS line_total
FROM (SELECT item_id, order_id, product_id, {_QUANTITY} AS quantity, unit_price
      FROM {{landed}}.order_items WHERE item_id IS NOT NULL)""",
    "stg_customers": f"""
SELECT customer_id, {_trim("first_name")} AS first_name, {_trim("last_name")} AS last_name,
       lower({_trim("email")}) AS email, {_trim("country")} AS country
FROM {{landed}}.customers WHERE customer_id IS NOT NULL""",
    "stg_products": f"""
SELECT product_id, {_trim("name")} AS product_name, {_trim("category")} AS category,
       unit_price, stock
FROM {{landed}}.products WHERE product_id IS NOT NULL""",
    "orders_enriched": """
SELECT o.order_id, o.order_date, o.status, o.customer_id,
       concat(c.first_name, ' ', c.last_name) AS customer_name, c.country,
       i.item_id, i.product_id, p.product_name, p.category,
       i.quantity, i.unit_price, i.line_total
FROM {models}.stg_order_items i
JOIN {models}.stg_orders o ON o.order_id = i.order_id
JOIN {models}.stg_customers c ON c.customer_id = o.customer_id
JOIN {models}.stg_products p ON p.product_id = i.product_id""",
}


def publish_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish the five views over the landed tables; return them by name."""
    names = {"landed": warehouse.schema(LANDING), "models": warehouse.schema("models")}
    return {
        name: warehouse.publish_view("models", name, query.replace("{landed}", names["landed"])
                                     .replace("{models}", names["models"]))
        for name, query in MODEL_VIEWS.items()
    }
