"""The quality suites that gate each stage of the reporting job.

Each suite is a list of checks over named tables; :func:`evaluate` returns one row per
check ``(table_name, check_name, value, outcome)``.

- sources: 13 checks on the database extracts before ingestion (e-mail as typed).
- staging: 19 checks on the four landed tables (status untrimmed).
- models: 36 not-null, unique and accepted-values tests on landed tables, typed
  models and marts.
- analytics: 14 checks on the three stored marts.
- post_load: a non-empty check on each landed table, run on demand.
- raw: three checks on the listing of source tables, run on demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopmart.operators.quality import (
    Check,
    accepted_values_test,
    duplicates,
    invalid,
    minimum,
    missing,
    not_null_test,
    row_count,
    run_checks,
    unique_test,
)
from shopmart.operators.staging import ORDER_STATUSES


def _key(table: str, column: str) -> list[Check]:
    return [missing(table, column), duplicates(table, column)]


def _key_test(table: str, column: str) -> list[Check]:
    return [not_null_test(table, column), unique_test(table, column)]


SOURCES = [
    row_count("customers"),
    *_key("customers", "customer_id"),
    *_key("customers", "email"),
    missing("customers", "first_name"),
    missing("customers", "country"),
    row_count("products"),
    *_key("products", "product_id"),
    missing("products", "name"),
    minimum("products", "unit_price", ">", 0),
    minimum("products", "stock", ">=", 0),
]

STAGING = [
    row_count("orders"),
    *_key("orders", "order_id"),
    missing("orders", "customer_id"),
    missing("orders", "status"),
    invalid("orders", "status", ORDER_STATUSES),
    missing("orders", "total_amount"),
    row_count("order_items"),
    *_key("order_items", "item_id"),
    missing("order_items", "order_id"),
    missing("order_items", "quantity"),
    row_count("customers"),
    *_key("customers", "customer_id"),
    missing("customers", "email"),
    row_count("products"),
    *_key("products", "product_id"),
]

MODELS = [
    *_key_test("orders", "order_id"),
    *_key_test("order_items", "item_id"),
    *_key_test("customers", "customer_id"),
    *_key_test("products", "product_id"),
    *_key_test("stg_orders", "order_id"),
    not_null_test("stg_orders", "customer_id"),
    not_null_test("stg_orders", "status"),
    not_null_test("stg_orders", "total_amount"),
    accepted_values_test("stg_orders", "status", ORDER_STATUSES),
    *_key_test("stg_order_items", "item_id"),
    not_null_test("stg_order_items", "order_id"),
    not_null_test("stg_order_items", "product_id"),
    not_null_test("stg_order_items", "quantity"),
    *_key_test("stg_customers", "customer_id"),
    *_key_test("stg_customers", "email"),
    *_key_test("stg_products", "product_id"),
    not_null_test("stg_products", "product_name"),
    *_key_test("mart_revenue_by_customer", "customer_id"),
    not_null_test("mart_revenue_by_customer", "customer_name"),
    not_null_test("mart_revenue_by_customer", "total_revenue"),
    *_key_test("mart_revenue_by_category", "category"),
    not_null_test("mart_revenue_by_category", "total_revenue"),
    *_key_test("mart_orders_summary", "status"),
    not_null_test("mart_orders_summary", "nb_orders"),
]

ANALYTICS = [
    row_count("mart_revenue_by_customer"),
    *_key("mart_revenue_by_customer", "customer_id"),
    minimum("mart_revenue_by_customer", "total_revenue", ">", 0),
    missing("mart_revenue_by_customer", "customer_name"),
    row_count("mart_revenue_by_category"),
    *_key("mart_revenue_by_category", "category"),
    minimum("mart_revenue_by_category", "total_revenue", ">", 0),
    minimum("mart_revenue_by_category", "units_sold", ">", 0),
    row_count("mart_orders_summary"),
    *_key("mart_orders_summary", "status"),
    minimum("mart_orders_summary", "nb_orders", ">", 0),
]

POST_LOAD = [row_count(t) for t in ("orders", "order_items", "customers", "products")]

RAW = [
    row_count("pg_sample"),
    missing("pg_sample", "table_name"),
    duplicates("pg_sample", "table_name", "table_schema"),
]

SUITES = {
    "sources": SOURCES,
    "staging": STAGING,
    "models": MODELS,
    "analytics": ANALYTICS,
    "post_load": POST_LOAD,
    "raw": RAW,
}


def evaluate(checks: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """Run a suite's checks over its tables: ``(table_name, check_name, value, outcome)``."""
    return run_checks(tables, checks).select("table_name", "check_name", "value", "outcome")
