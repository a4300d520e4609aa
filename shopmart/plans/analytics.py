"""Runnable plans for analyses over the fact and for diagnostics of lost or bad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmart.operators import (
    analytics,
    baskets,
    diagnostics,
    drilldown,
    marts,
    sequences,
    staging,
)
from shopmart.operators.fact import orders_enriched as orders_enriched_fact
from shopmart.operators.fact import sold
from shopmart.plans.models import (
    FACT_SQL,
    LANDED_SQL,
    MARTS_SQL,
    TRIM_ZS,
    TYPED_SQL,
    fact_from_typed,
    landed_frames,
    typed_from_sources,
    typed_models,
)
from shopmart.session import checkpoint_dir
from shopmart.sources.tables import read_source
from shopmart.sources.warehouse import LANDING, QUARANTINE, Warehouse


def _typed(spark: SparkSession, source_dir: str):
    return typed_from_sources(spark, source_dir)


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_from_typed(_typed(spark, source_dir))


def _fact_with(
    spark: SparkSession,
    source_dir: str,
    order: tuple[str, ...] = (),
    customer: tuple[str, ...] = (),
    product: tuple[str, ...] = (),
) -> DataFrame:
    """The fact with further landed columns of each line's order, customer and product."""
    landed = landed_frames(spark, source_dir)
    t = _typed(spark, source_dir)
    return orders_enriched_fact(
        staging.stg_orders(landed["orders"], order),
        t.items,
        staging.stg_customers(landed["customers"], customer),
        staging.stg_products(landed["products"], product),
        row_bounds=t.raw,
        order_extras=order,
        customer_extras=customer,
        product_extras=product,
    )


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, distinct orders and distinct customers per customer country."""
    return analytics.revenue_by_country(_fact(spark, source_dir))


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders and units per order month."""
    return analytics.revenue_by_month(_fact(spark, source_dir))


def customer_order_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last sold order day per customer, orders, and repeat buying."""
    return analytics.customer_order_span(_fact(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k best-selling products by revenue within each category."""
    return analytics.top_products_per_category(_fact(spark, source_dir), k)


def category_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of sold revenue."""
    return analytics.category_revenue_share(marts.revenue_by_category(_fact(spark, source_dir)))


def running_revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sold revenue with its running total."""
    return analytics.running_revenue_by_day(_fact(spark, source_dir))


def basket_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by number of fact lines, cancelled included."""
    return analytics.basket_size_histogram(_fact(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products sold in the same orders, and how much more often than by chance."""
    return baskets.bought_together(sold(_fact(spark, source_dir)))


def purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories that at least a fifth of all customers buy one after another."""
    return sequences.purchase_sequences(sold(_fact(spark, source_dir)))


def stock_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold against units in stock, per product."""
    t = _typed(spark, source_dir)
    return analytics.stock_cover(t.products, fact_from_typed(t))


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers per month, by month of first sold order."""
    return analytics.monthly_cohort_retention(_fact(spark, source_dir))


def price_deviation_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold lines below, at or above list price, per category."""
    t = _typed(spark, source_dir)
    priced = t.products.withColumn("list_price", t.products["unit_price"])
    fact = orders_enriched_fact(
        t.orders, t.items, t.customers, priced, row_bounds=t.raw, product_extras=("list_price",)
    )
    return analytics.price_deviation_by_category(fact)


def approx_customers_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per category."""
    return analytics.approx_customers_by_category(_fact(spark, source_dir))


def approx_orders_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct orders per status."""
    return analytics.approx_orders_by_status(_fact(spark, source_dir))


def approx_line_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of sold line value per category."""
    return analytics.approx_line_value_quantiles(_fact(spark, source_dir))


def margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost of goods and margin per category over sold lines."""
    return analytics.margin_by_category(_fact_with(spark, source_dir, product=("cost",)))


def revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers and revenue per customer segment over sold lines."""
    return analytics.revenue_by_segment(_fact_with(spark, source_dir, customer=("segment",)))


def revenue_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers and revenue per selling store over sold lines."""
    return analytics.revenue_by_store(_fact_with(spark, source_dir, order=("store_id",)))


def purchase_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order days per customer and the gaps between consecutive ones."""
    return analytics.purchase_intervals(_fact(spark, source_dir))


# Diagnostics ---------------------------------------------------------------------


def orphan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed lines that the fact drops, with the reason."""
    t = _typed(spark, source_dir)
    return diagnostics.orphan_lines(t.items, t.orders, t.customers, t.products, t.raw)


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed orders without any typed line."""
    t = typed_models(landed_frames(spark, source_dir))
    return diagnostics.orders_without_lines(t.orders, t.items)


def key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order and line ids landed in more than one version."""
    landed = landed_frames(spark, source_dir)
    return diagnostics.key_conflicts(landed["orders"], landed["order_items"])


def negative_price_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed lines charged at a negative price."""
    return diagnostics.negative_price_lines(typed_models(landed_frames(spark, source_dir)).items)


def email_case_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose e-mails coincide only after trimming and lower-casing."""
    return diagnostics.email_case_collisions(landed_frames(spark, source_dir)["customers"])


def quarantine_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split landed lines into usable and quarantined; store both, return the quarantine."""
    wh = Warehouse(spark)
    checkpoint_dir(spark)
    landed = landed_frames(spark, source_dir)["order_items"].checkpoint()
    usable, quarantined = diagnostics.split_quarantine(landed)
    wh.save(usable, LANDING, "order_items")
    return wh.save(quarantined, QUARANTINE, "order_items")


def late_arrivals_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order day, how many order rows landed late and the longest delay."""
    return diagnostics.late_arrivals_by_day(read_source(spark, source_dir, "shop_orders"))


def sales_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact orders, customers and revenue per day, month, year and in total, by category."""
    return drilldown.sales_drilldown(sold(_fact(spark, source_dir)))


# Reference SQL (DuckDB dialect) -------------------------------------------------

REVENUE_BY_COUNTRY_SQL = f"""WITH {FACT_SQL}
SELECT country, COUNT(DISTINCT order_id) AS total_orders,
       COUNT(DISTINCT customer_id) AS total_customers, SUM(line_total) AS total_revenue
FROM sold GROUP BY country"""

REVENUE_BY_MONTH_SQL = f"""WITH {FACT_SQL}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       COUNT(DISTINCT order_id) AS total_orders, SUM(quantity) AS units_sold,
       SUM(line_total) AS total_revenue
FROM sold GROUP BY 1"""

CUSTOMER_ORDER_SPAN_SQL = f"""WITH {FACT_SQL}, s AS (
  SELECT customer_id, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
         COUNT(DISTINCT order_id) AS total_orders
  FROM sold GROUP BY customer_id)
SELECT customer_id, first_order_date, last_order_date,
       CAST(last_order_date - first_order_date AS INTEGER) AS days_between,
       total_orders, total_orders >= 2 AS repeat_buyer
FROM s"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {FACT_SQL}, p AS (
  SELECT category, product_id, product_name, SUM(quantity) AS units,
         SUM(line_total) AS revenue
  FROM sold GROUP BY category, product_id, product_name),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY category
                               ORDER BY revenue DESC NULLS LAST, product_id) AS rk
  FROM p)
SELECT category, CAST(rk AS INTEGER) AS rank, product_id, product_name, units, revenue
FROM r WHERE rk <= 5"""

CATEGORY_REVENUE_SHARE_SQL = f"""WITH {MARTS_SQL},
t AS (SELECT SUM(total_revenue) AS total FROM mart_revenue_by_category)
SELECT category, total_revenue,
       CASE WHEN total = 0 THEN NULL
            ELSE CAST(total_revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM mart_revenue_by_category, t"""

RUNNING_REVENUE_BY_DAY_SQL = f"""WITH {FACT_SQL}, d AS (
  SELECT order_date, COALESCE(SUM(line_total), 0) AS day_revenue
  FROM sold WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT order_date, day_revenue,
       SUM(day_revenue) OVER (ORDER BY order_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_revenue
FROM d"""

BASKET_SIZE_HISTOGRAM_SQL = f"""WITH {FACT_SQL}, b AS (
  SELECT order_id, COUNT(*) AS n_lines, SUM(line_total) AS revenue
  FROM orders_enriched GROUP BY order_id)
SELECT n_lines, COUNT(*) AS n_orders, SUM(revenue) AS revenue FROM b GROUP BY n_lines"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {FACT_SQL},
b AS (SELECT DISTINCT order_id, product_id FROM sold),
n AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY product_id),
t AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, na.orders AS orders_a, nb.orders AS orders_b,
       CAST(orders_together * (SELECT COUNT(DISTINCT order_id) FROM b) AS DOUBLE)
         / (na.orders * nb.orders) AS lift
FROM t JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b"""

STOCK_COVER_SQL = f"""WITH {FACT_SQL}, u AS (
  SELECT product_id, SUM(quantity) AS units FROM sold GROUP BY product_id)
SELECT p.product_id, p.product_name, p.stock, COALESCE(u.units, 0) AS units_sold,
       CASE WHEN COALESCE(u.units, 0) = 0 THEN NULL
            ELSE CAST(p.stock AS DOUBLE) / CAST(u.units AS DOUBLE) END AS cover
FROM stg_products p LEFT JOIN u ON u.product_id = p.product_id"""

MONTHLY_COHORT_RETENTION_SQL = f"""WITH {FACT_SQL},
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
      FROM sold WHERE order_date IS NOT NULL),
c AS (SELECT customer_id, MIN(order_month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, a.order_month,
       CAST(date_diff('month', c.cohort_month, a.order_month) AS INTEGER) AS months_since,
       COUNT(*) AS active_customers, s.cohort_size
FROM a JOIN c ON c.customer_id = a.customer_id JOIN s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, a.order_month, s.cohort_size"""

PRICE_DEVIATION_BY_CATEGORY_SQL = f"""WITH {FACT_SQL}
SELECT f.category, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE f.unit_price < p.unit_price) AS below,
       COUNT(*) FILTER (WHERE f.unit_price = p.unit_price) AS equal,
       COUNT(*) FILTER (WHERE f.unit_price > p.unit_price) AS above,
       COUNT(*) FILTER (WHERE f.unit_price IS NULL OR p.unit_price IS NULL) AS n_unknown
FROM sold f JOIN stg_products p ON p.product_id = f.product_id
GROUP BY f.category"""

ORPHAN_LINES_SQL = f"""WITH {TYPED_SQL},
ok AS (SELECT DISTINCT order_id FROM stg_orders),
ob AS (SELECT DISTINCT o.order_id FROM stg_orders o
       JOIN stg_customers c ON c.customer_id = o.customer_id),
pk AS (SELECT DISTINCT product_id FROM stg_products),
t AS (
  SELECT i.item_id, i.order_id, i.product_id,
         CASE WHEN ok.order_id IS NULL THEN 'no_order'
              WHEN ob.order_id IS NULL THEN 'no_customer'
              WHEN pk.product_id IS NULL THEN 'no_product' END AS reason
  FROM stg_order_items i
  LEFT JOIN ok ON ok.order_id = i.order_id
  LEFT JOIN ob ON ob.order_id = i.order_id
  LEFT JOIN pk ON pk.product_id = i.product_id)
SELECT * FROM t WHERE reason IS NOT NULL"""

ORDERS_WITHOUT_LINES_SQL = f"""WITH {TYPED_SQL}
SELECT order_id, COUNT(*) AS n_versions FROM stg_orders o
WHERE NOT EXISTS (SELECT 1 FROM stg_order_items i WHERE i.order_id = o.order_id)
GROUP BY order_id"""

KEY_CONFLICTS_SQL = f"""WITH {LANDED_SQL}
SELECT 'orders' AS table_name, order_id AS key_value, COUNT(*) AS n_versions
FROM land_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_items', item_id, COUNT(*)
FROM land_order_items WHERE item_id IS NOT NULL GROUP BY item_id HAVING COUNT(*) > 1"""

NEGATIVE_PRICE_LINES_SQL = f"""WITH {TYPED_SQL}
SELECT item_id, order_id, product_id, quantity, unit_price, line_total
FROM stg_order_items WHERE unit_price < 0"""

EMAIL_CASE_COLLISIONS_SQL = f"""WITH {LANDED_SQL}, r AS (
  SELECT customer_id, email AS raw_email, lower({TRIM_ZS.format('email')}) AS email
  FROM land_customers WHERE customer_id IS NOT NULL)
SELECT email, COUNT(*) AS n_customers, COUNT(DISTINCT raw_email) AS n_raw_values,
       list_sort(list(customer_id)) AS customer_ids
FROM r WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) >= 2"""

QUARANTINE_LINES_SQL = f"""WITH {LANDED_SQL},
h AS (SELECT item_id, COUNT(*) AS holders FROM land_order_items
      WHERE item_id IS NOT NULL GROUP BY item_id),
t AS (
  SELECT l.item_id, l.order_id, l.product_id, l.quantity, l.unit_price,
         CASE WHEN l.item_id IS NULL OR l.order_id IS NULL OR l.product_id IS NULL
                THEN 'null_key'
              WHEN l.quantity IS NULL THEN 'null_quantity'
              WHEN l.unit_price IS NULL THEN 'null_price'
              WHEN l.quantity <= 0 THEN 'bad_quantity'
              WHEN l.unit_price < 0 THEN 'bad_price'
              WHEN h.holders > 1 THEN 'duplicate_item' END AS reason
  FROM land_order_items l LEFT JOIN h ON h.item_id = l.item_id)
SELECT * FROM t WHERE reason IS NOT NULL"""

LATE_ARRIVALS_BY_DAY_SQL = """WITH f AS (
  SELECT order_id, customer_id, store_id, order_date, status,
         CAST(total_amount AS DECIMAL(10,2)) AS total_amount, MIN(landed_at) AS first_landed
  FROM shop_orders
  GROUP BY order_id, customer_id, store_id, order_date, status,
           CAST(total_amount AS DECIMAL(10,2))),
d AS (
  SELECT CAST(order_date AS DATE) AS order_date, CAST(first_landed AS DATE) AS landing_day
  FROM f WHERE order_date IS NOT NULL)
SELECT order_date, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE landing_day >= order_date + 3) AS late_rows,
       CAST(MAX(landing_day - order_date) AS INTEGER) AS max_delay_days
FROM d GROUP BY order_date"""

MARGIN_BY_CATEGORY_SQL = f"""WITH {FACT_SQL}, r AS (
  SELECT s.category, s.quantity, s.line_total, p.cost,
         s.quantity IS NOT NULL AND s.line_total IS NOT NULL AND p.cost IS NOT NULL AS known
  FROM sold s JOIN land_products p ON p.product_id = s.product_id)
SELECT category, COUNT(*) AS n_lines, SUM(line_total) AS revenue,
       SUM(CASE WHEN known THEN quantity * cost END) AS cost_of_goods,
       SUM(CASE WHEN known THEN line_total - quantity * cost END) AS margin,
       COUNT(*) FILTER (WHERE NOT known) AS lines_without_cost
FROM r GROUP BY category"""

REVENUE_BY_SEGMENT_SQL = f"""WITH {FACT_SQL}
SELECT {TRIM_ZS.format('c.segment')} AS segment, COUNT(DISTINCT s.order_id) AS total_orders,
       COUNT(DISTINCT s.customer_id) AS total_customers, SUM(s.line_total) AS total_revenue
FROM sold s JOIN land_customers c ON c.customer_id = s.customer_id
GROUP BY 1"""

PURCHASE_INTERVALS_SQL = f"""WITH {FACT_SQL},
d AS (SELECT DISTINCT customer_id, order_date FROM sold WHERE order_date IS NOT NULL),
g AS (SELECT customer_id,
             order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
               AS gap
      FROM d)
SELECT customer_id, COUNT(*) AS order_days, AVG(gap) AS mean_gap_days,
       CAST(MAX(gap) AS INTEGER) AS longest_gap_days
FROM g GROUP BY customer_id"""

REVENUE_BY_STORE_SQL = f"""WITH {TYPED_SQL},
o AS (SELECT order_id, customer_id, {TRIM_ZS.format('status')} AS status, store_id
      FROM land_orders WHERE order_id IS NOT NULL)
SELECT o.store_id, COUNT(DISTINCT o.order_id) AS total_orders,
       COUNT(DISTINCT o.customer_id) AS total_customers, SUM(i.line_total) AS total_revenue
FROM stg_order_items i
JOIN o ON o.order_id = i.order_id
JOIN stg_customers c ON c.customer_id = o.customer_id
JOIN stg_products p ON p.product_id = i.product_id
WHERE o.status <> 'cancelled'
GROUP BY o.store_id"""

SALES_DRILLDOWN_SQL = " UNION ALL ".join(
    [f"WITH {FACT_SQL} " + f"""SELECT 'all' AS period_type, CAST(NULL AS DATE) AS period_start,
       GROUPING(category) = 1 AS all_categories, category, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT customer_id) AS customers, SUM(line_total) AS revenue
FROM sold GROUP BY GROUPING SETS ((category), ())
HAVING COUNT(*) > 0"""]
    + [
        f"""SELECT '{period}', CAST(date_trunc('{period}', order_date) AS DATE) AS start,
       GROUPING(category) = 1, category, COUNT(DISTINCT order_id), COUNT(DISTINCT customer_id),
       SUM(line_total)
FROM sold WHERE order_date IS NOT NULL GROUP BY GROUPING SETS ((start, category), (start))"""
        for period in ("day", "month", "year")
    ]
)
