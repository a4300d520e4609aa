"""Runnable plans for landing, typing, the fact, the marts, KPIs and reports.

Each function takes a session and the folder holding the raw tables and returns a
DataFrame. Plans that the reporting job stores (the marts) write them to the session's
warehouse, replacing the previous version, and return the stored table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopmart.operators import landing, marts, reports, staging
from shopmart.operators.fact import orders_enriched as build_fact
from shopmart.sources.tables import read_source
from shopmart.sources.warehouse import ANALYTICS, LANDING, Warehouse


@dataclass(frozen=True)
class Typed:
    """The four typed models, and optionally the raw tables they come from."""

    orders: DataFrame
    items: DataFrame
    customers: DataFrame
    products: DataFrame
    raw: dict[str, DataFrame] | None = None


def landed_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four landed tables as DataFrames, computed from the raw sources."""
    return {
        "orders": landing.land_orders(read_source(spark, source_dir, "shop_orders")),
        "order_items": landing.land_order_items(read_source(spark, source_dir, "order_items")),
        "customers": landing.land_customers(read_source(spark, source_dir, "customers")),
        "products": landing.land_products(read_source(spark, source_dir, "products")),
    }


def typed_models(landed: dict[str, DataFrame], raw: dict[str, DataFrame] | None = None) -> Typed:
    return Typed(
        orders=staging.stg_orders(landed["orders"]),
        items=staging.stg_order_items(landed["order_items"]),
        customers=staging.stg_customers(landed["customers"]),
        products=staging.stg_products(landed["products"]),
        raw=raw,
    )


def typed_from_sources(spark: SparkSession, source_dir: str) -> Typed:
    names = ("customers", "products", "shop_orders", "order_items")
    raw = {n: read_source(spark, source_dir, n) for n in names}
    return typed_models(landed_frames(spark, source_dir), raw)


def fact_from_typed(t: Typed) -> DataFrame:
    return build_fact(t.orders, t.items, t.customers, t.products, row_bounds=t.raw)


def fact_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_from_typed(typed_from_sources(spark, source_dir))


# Landing -------------------------------------------------------------------------


def _land(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return Warehouse(spark).save(landed_frames(spark, source_dir)[name], LANDING, name)


def land_all(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All four landed tables, stored."""
    return {name: _land(spark, source_dir, name) for name in landed_frames(spark, source_dir)}


def land_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers landed as staging.orders: amounts parsed, exact repeats removed."""
    return _land(spark, source_dir, "orders")


def land_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines landed as staging.order_items: prices parsed, exact repeats removed."""
    return _land(spark, source_dir, "order_items")


def land_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers landed as staging.customers: the extract without exact repeats."""
    return _land(spark, source_dir, "customers")


def land_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products landed as staging.products: the extract without exact repeats."""
    return _land(spark, source_dir, "products")


# Typed models and fact -----------------------------------------------------------


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_from_sources(spark, source_dir).orders


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_from_sources(spark, source_dir).items


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_from_sources(spark, source_dir).customers


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_from_sources(spark, source_dir).products


def orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line fact built from the raw sources."""
    return fact_from_sources(spark, source_dir)


# Marts ---------------------------------------------------------------------------

MART_CUSTOMER = "mart_revenue_by_customer"
MART_CATEGORY = "mart_revenue_by_category"
MART_STATUS = "mart_orders_summary"
MARTS = (MART_CUSTOMER, MART_CATEGORY, MART_STATUS)

MART_BUILDERS = {
    MART_CUSTOMER: marts.revenue_by_customer,
    MART_CATEGORY: marts.revenue_by_category,
    MART_STATUS: marts.orders_summary,
}


def build_marts(warehouse: Warehouse, fact: DataFrame, names=MARTS) -> dict[str, DataFrame]:
    """Store the named marts built from ``fact`` in the analytics schema."""
    return {n: warehouse.save(MART_BUILDERS[n](fact), ANALYTICS, n) for n in names}


def _stored_mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    fact = fact_from_sources(spark, source_dir)
    return build_marts(Warehouse(spark), fact, (name,))[name]


def mart_revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer over sold lines, stored as analytics.mart_revenue_by_customer."""
    return _stored_mart(spark, source_dir, MART_CUSTOMER)


def mart_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category over sold lines, stored as analytics.mart_revenue_by_category."""
    return _stored_mart(spark, source_dir, MART_CATEGORY)


def mart_orders_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per status, stored as analytics.mart_orders_summary."""
    return _stored_mart(spark, source_dir, MART_STATUS)


def store_marts(warehouse: Warehouse, fact: DataFrame, names=MARTS) -> dict[str, DataFrame]:
    """Build and store the named marts, then read them back through the readiness guard."""
    shared = len(names) > 1
    if shared:
        fact = fact.persist()
    try:
        build_marts(warehouse, fact, names)
    finally:
        if shared:
            fact.unpersist()
    warehouse.require(ANALYTICS, names)
    return {n: warehouse.table(ANALYTICS, n) for n in names}


def stored_marts(spark: SparkSession, source_dir: str, names=MARTS) -> dict[str, DataFrame]:
    """The named marts, built from the raw sources and stored."""
    return store_marts(Warehouse(spark), fact_from_sources(spark, source_dir), names)


# Figures and panels read from the stored marts -------------------------------------


def headline_from_warehouse(warehouse: Warehouse) -> DataFrame:
    """The headline figures from the stored marts; stops with a message if they are missing."""
    warehouse.require(ANALYTICS, (MART_CUSTOMER, MART_STATUS))
    return marts.headline_kpis(
        warehouse.table(ANALYTICS, MART_CUSTOMER), warehouse.table(ANALYTICS, MART_STATUS)
    )


def kpi_headline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold revenue, orders of every status and customers with sales, from the marts."""
    stored_marts(spark, source_dir, (MART_CUSTOMER, MART_STATUS))
    return headline_from_warehouse(Warehouse(spark))


def mart_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the three marts agree on the revenue of sold orders."""
    m = stored_marts(spark, source_dir)
    return marts.consistency(m[MART_CUSTOMER], m[MART_CATEGORY], m[MART_STATUS])


def report_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """The status panel: statuses by order count."""
    return reports.status_panel(stored_marts(spark, source_dir, (MART_STATUS,))[MART_STATUS])


def report_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category panel: categories by revenue."""
    return reports.category_panel(
        stored_marts(spark, source_dir, (MART_CATEGORY,))[MART_CATEGORY]
    )


def report_top_customers(spark: SparkSession, source_dir: str, n: int | None = None) -> DataFrame:
    """The customer panel: every customer by revenue, or the first ``n``."""
    return reports.top_customers(
        stored_marts(spark, source_dir, (MART_CUSTOMER,))[MART_CUSTOMER], n
    )


# Reference SQL (DuckDB dialect) over the raw tables, used to test the plans above.
# The shared common-table expressions land, type and join the sources exactly as
# the DataFrame code does; each query constant then states one result.

TRIM_ZS = r"regexp_replace({0}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')"

LANDED_SQL = """
land_orders AS (
  SELECT DISTINCT order_id, customer_id, store_id, order_date, status,
         CAST(total_amount AS DECIMAL(10,2)) AS total_amount
  FROM shop_orders),
land_order_items AS (
  SELECT DISTINCT item_id, order_id, product_id, quantity,
         CAST(unit_price AS DECIMAL(10,2)) AS unit_price
  FROM order_items),
land_customers AS (SELECT DISTINCT * FROM customers),
land_products AS (SELECT DISTINCT * FROM products)"""

TYPED_SQL = LANDED_SQL + f""",
stg_orders AS (
  SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date,
         {TRIM_ZS.format('status')} AS status, total_amount
  FROM land_orders WHERE order_id IS NOT NULL),
stg_order_items AS (
  SELECT item_id, order_id, product_id, CAST(quantity AS INTEGER) AS quantity, unit_price,
         CAST(quantity AS INTEGER) * unit_price AS line_total
  FROM land_order_items WHERE item_id IS NOT NULL),
stg_customers AS (
  SELECT customer_id, {TRIM_ZS.format('first_name')} AS first_name,
         {TRIM_ZS.format('last_name')} AS last_name,
         lower({TRIM_ZS.format('email')}) AS email, {TRIM_ZS.format('country')} AS country
  FROM land_customers WHERE customer_id IS NOT NULL),
stg_products AS (
  SELECT product_id, {TRIM_ZS.format('name')} AS product_name,
         {TRIM_ZS.format('category')} AS category, unit_price, stock
  FROM land_products WHERE product_id IS NOT NULL)"""

FACT_SQL = TYPED_SQL + """,
orders_enriched AS (
  SELECT o.order_id, o.order_date, o.status, o.customer_id,
         c.first_name || ' ' || c.last_name AS customer_name, c.country,
         i.item_id, i.product_id, p.product_name, p.category,
         i.quantity, i.unit_price, i.line_total
  FROM stg_order_items i
  JOIN stg_orders o ON o.order_id = i.order_id
  JOIN stg_customers c ON c.customer_id = o.customer_id
  JOIN stg_products p ON p.product_id = i.product_id),
sold AS (SELECT * FROM orders_enriched WHERE status <> 'cancelled')"""

MARTS_SQL = FACT_SQL + """,
mart_revenue_by_customer AS (
  SELECT customer_id, customer_name, country, COUNT(DISTINCT order_id) AS total_orders,
         SUM(line_total) AS total_revenue,
         CAST(SUM(line_total) AS DOUBLE) / COUNT(line_total) AS avg_order_value
  FROM sold GROUP BY customer_id, customer_name, country),
mart_revenue_by_category AS (
  SELECT category, COUNT(DISTINCT order_id) AS total_orders,
         SUM(quantity) AS units_sold, SUM(line_total) AS total_revenue
  FROM sold GROUP BY category),
mart_orders_summary AS (
  SELECT status, COUNT(DISTINCT order_id) AS nb_orders, SUM(line_total) AS revenue
  FROM orders_enriched GROUP BY status)"""

LAND_ORDERS_SQL = f"WITH {LANDED_SQL} SELECT * FROM land_orders"
LAND_ORDER_ITEMS_SQL = f"WITH {LANDED_SQL} SELECT * FROM land_order_items"
LAND_CUSTOMERS_SQL = f"WITH {LANDED_SQL} SELECT * FROM land_customers"
LAND_PRODUCTS_SQL = f"WITH {LANDED_SQL} SELECT * FROM land_products"
STG_ORDERS_SQL = f"WITH {TYPED_SQL} SELECT * FROM stg_orders"
STG_ORDER_ITEMS_SQL = f"WITH {TYPED_SQL} SELECT * FROM stg_order_items"
STG_CUSTOMERS_SQL = f"WITH {TYPED_SQL} SELECT * FROM stg_customers"
STG_PRODUCTS_SQL = f"WITH {TYPED_SQL} SELECT * FROM stg_products"
ORDERS_ENRICHED_SQL = f"WITH {FACT_SQL} SELECT * FROM orders_enriched"
MART_REVENUE_BY_CUSTOMER_SQL = (
    f"WITH {MARTS_SQL} SELECT *, CURRENT_TIMESTAMP AS refreshed_at FROM mart_revenue_by_customer"
)
MART_REVENUE_BY_CATEGORY_SQL = (
    f"WITH {MARTS_SQL} SELECT *, CURRENT_TIMESTAMP AS refreshed_at FROM mart_revenue_by_category"
)
MART_ORDERS_SUMMARY_SQL = (
    f"WITH {MARTS_SQL} SELECT *, CURRENT_TIMESTAMP AS refreshed_at FROM mart_orders_summary"
)
KPI_HEADLINE_SQL = f"""WITH {MARTS_SQL}
SELECT CAST(COALESCE((SELECT SUM(total_revenue) FROM mart_revenue_by_customer), 0)
            AS DECIMAL(38,2)) AS total_revenue,
       CAST(COALESCE((SELECT SUM(nb_orders) FROM mart_orders_summary), 0) AS BIGINT)
            AS total_orders,
       (SELECT COUNT(*) FROM mart_revenue_by_customer) AS total_customers"""
MART_CONSISTENCY_CHECK_SQL = f"""WITH {MARTS_SQL}, t AS (
  SELECT CAST(COALESCE((SELECT SUM(total_revenue) FROM mart_revenue_by_customer), 0)
              AS DECIMAL(38,2)) AS by_customer,
         CAST(COALESCE((SELECT SUM(total_revenue) FROM mart_revenue_by_category), 0)
              AS DECIMAL(38,2)) AS by_category,
         CAST(COALESCE((SELECT SUM(revenue) FROM mart_orders_summary
                        WHERE status <> 'cancelled'), 0) AS DECIMAL(38,2)) AS by_status)
SELECT *, by_customer = by_category AND by_category = by_status AS consistent FROM t"""
REPORT_STATUS_SQL = f"""WITH {MARTS_SQL}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY nb_orders DESC, status ASC NULLS LAST) AS INTEGER)
         AS position, status, nb_orders, revenue
FROM mart_orders_summary"""
REPORT_CATEGORY_SQL = f"""WITH {MARTS_SQL}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST,
                                        category ASC NULLS LAST) AS INTEGER)
         AS position, category, units_sold, total_revenue
FROM mart_revenue_by_category"""
REPORT_TOP_CUSTOMERS_SQL = f"""WITH {MARTS_SQL}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_id)
            AS INTEGER) AS position,
       customer_id, customer_name, country, total_orders, total_revenue
FROM mart_revenue_by_customer"""
