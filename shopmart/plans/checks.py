"""Runnable plans for data-quality checks, model tests, suites and reconciliation.

Check plans return their results and do not stop: stopping is the gated job's work
(:mod:`shopmart.plans.jobs`). Reconciliation of the database tables is the exception:
it reports every row and then raises on a mismatch, as its gate does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators import quality, reconcile, suites, violations
from shopmart.operators.profiling import profile_tables
from shopmart.operators.staging import ORDER_STATUSES
from shopmart.plans.models import (
    LANDED_SQL,
    MARTS_SQL,
    TYPED_SQL,
    fact_from_typed,
    land_all,
    landed_frames,
    store_marts,
    stored_marts,
    typed_models,
)
from shopmart.sources.tables import RAW_TABLES, read_source, read_sources
from shopmart.sources.warehouse import Warehouse

PROFILED_TABLES = ("customers", "products", "shop_orders", "order_items")


def _per_column(tables: dict[str, DataFrame], make) -> list[quality.Check]:
    return [make(name, c) for name, df in tables.items() for c in df.columns]


def _raw_checks(spark: SparkSession, source_dir: str, make) -> DataFrame:
    tables = read_sources(spark, source_dir, RAW_TABLES)
    return quality.run_checks(tables, _per_column(tables, make))


def check_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-empty check on each raw table: ``(table_name, row_count, outcome)``."""
    tables = read_sources(spark, source_dir, RAW_TABLES)
    res = quality.run_checks(tables, [quality.row_count(t) for t in tables])
    return res.select("table_name", F.col("value").cast("bigint").alias("row_count"), "outcome")


def check_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count for every column of each raw table."""
    res = _raw_checks(spark, source_dir, quality.missing)
    return res.select(
        "table_name", "column_name", F.col("value").cast("bigint").alias("missing_count"), "outcome"
    )


def check_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count of repeated non-NULL values for every column of each raw table."""
    res = _raw_checks(spark, source_dir, quality.duplicates)
    return res.select(
        "table_name",
        "column_name",
        F.col("value").cast("bigint").alias("duplicate_count"),
        "outcome",
    )


COMPOSITE_KEYS = (
    ("pg_sample", ("table_name", "table_schema")),
    ("order_items", ("order_id", "item_id")),
    ("shop_orders", ("order_id", "source_file")),
)


def check_duplicates_composite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count of repeated column tuples (rows with a NULL part ignored)."""
    tables = read_sources(spark, source_dir, [t for t, _ in COMPOSITE_KEYS])
    checks = [quality.duplicates(t, *cols) for t, cols in COMPOSITE_KEYS]
    res = quality.run_checks(tables, checks)
    return res.select(
        "table_name",
        F.col("column_name").alias("columns"),
        F.col("value").cast("bigint").alias("duplicate_count"),
        "outcome",
    )


def check_invalid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed order rows whose untrimmed status is not one of the four allowed values."""
    orders = landed_frames(spark, source_dir)["orders"]
    res = quality.measure(orders, [quality.invalid("orders", "status", ORDER_STATUSES)])
    return res.select(
        "table_name", "column_name", F.col("value").cast("bigint").alias("invalid_count"), "outcome"
    )


def check_min(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimum bounds on list prices, stock and charged line prices."""
    products = read_source(spark, source_dir, "products")
    items = typed_models(landed_frames(spark, source_dir)).items
    res = quality.run_checks(
        {"products": products, "stg_order_items": items},
        [
            quality.minimum("products", "unit_price", ">", 0),
            quality.minimum("products", "stock", ">=", 0),
            quality.minimum("stg_order_items", "unit_price", ">", 0),
        ],
    )
    return res.select("table_name", "check_name", F.col("value").alias("min_value"), "outcome")


# Model tests returning rows ------------------------------------------------------


def _typed(spark: SparkSession, source_dir: str):
    return typed_models(landed_frames(spark, source_dir))


def violations_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order rows with a NULL customer_id, status or total_amount, per column."""
    return violations.not_null_violations(_typed(spark, source_dir).orders)


def violations_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated key values in the typed models, with how often each occurs."""
    t = _typed(spark, source_dir)
    return violations.unique_violations(
        {
            "stg_orders": t.orders,
            "stg_order_items": t.items,
            "stg_customers": t.customers,
            "stg_products": t.products,
        }
    )


def violations_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disallowed trimmed statuses with their row counts."""
    return violations.accepted_values_violations(_typed(spark, source_dir).orders)


# Suites --------------------------------------------------------------------------


def source_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir, ("customers", "products"))


def model_tables(landed: dict[str, DataFrame], marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    t = typed_models(landed)
    return {
        **landed,
        "stg_orders": t.orders,
        "stg_order_items": t.items,
        "stg_customers": t.customers,
        "stg_products": t.products,
        **marts,
    }


def suite_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source gate results: 13 checks on the database extracts."""
    return suites.evaluate(suites.SOURCES, source_tables(spark, source_dir))


def suite_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing gate results: 19 checks on the landed tables."""
    return suites.evaluate(suites.STAGING, landed_frames(spark, source_dir))


def suite_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model test results: 36 tests on landed tables, typed models and stored marts."""
    landed = land_all(spark, source_dir)
    marts = store_marts(Warehouse(spark), fact_from_typed(typed_models(landed)))
    return suites.evaluate(suites.MODELS, model_tables(landed, marts))


def suite_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart gate results: 14 checks on the stored marts."""
    return suites.evaluate(suites.ANALYTICS, stored_marts(spark, source_dir))


def suite_post_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-empty check on each landed table."""
    return suites.evaluate(suites.POST_LOAD, landed_frames(spark, source_dir))


def suite_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three checks on the listing of source tables."""
    return suites.evaluate(suites.RAW, {"pg_sample": read_source(spark, source_dir, "pg_sample")})


# Reconciliation and profiles -----------------------------------------------------


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and products: source rows against landed rows; raises on a mismatch."""
    landed = landed_frames(spark, source_dir)
    raw = source_tables(spark, source_dir)
    results = reconcile.reconcile(
        {name: (raw[name], landed[name]) for name in ("customers", "products")}
    )
    reconcile.enforce(results)
    return results


def reconcile_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """All four sources against their landed copies, with the rows landing removed."""
    landed = landed_frames(spark, source_dir)
    pairs = {
        "orders": (read_source(spark, source_dir, "shop_orders"), landed["orders"]),
        "order_items": (read_source(spark, source_dir, "order_items"), landed["order_items"]),
        "customers": (read_source(spark, source_dir, "customers"), landed["customers"]),
        "products": (read_source(spark, source_dir, "products"), landed["products"]),
    }
    return reconcile.reconcile_with_removed(pairs)


def profile_raw_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, blank texts and distinct values of every column of the raw tables."""
    prof = profile_tables(read_sources(spark, source_dir, PROFILED_TABLES))
    return prof.drop("duplicate_count")


# Reference SQL (DuckDB dialect) -------------------------------------------------

# Column lists of the raw tables, in table order.
RAW_COLUMNS = {
    "customers": (
        "customer_id", "first_name", "last_name", "email", "country", "segment", "created_at",
    ),
    "products": ("product_id", "name", "category", "unit_price", "stock", "cost"),
    "shop_orders": (
        "order_id", "customer_id", "store_id", "order_date", "status", "total_amount",
        "source_file", "landed_at",
    ),
    "order_items": (
        "item_id", "order_id", "product_id", "quantity", "unit_price", "source_file", "landed_at",
    ),
    "pg_sample": ("table_name", "table_schema"),
}

_ALLOWED_SQL = ", ".join(f"'{s}'" for s in ORDER_STATUSES)


def _dup_sql(relation: str, cols) -> str:
    names = ", ".join(f'"{c}"' for c in cols)
    not_null = " AND ".join(f'"{c}" IS NOT NULL' for c in cols)
    return (
        f"(SELECT COUNT(*) FROM (SELECT {names} FROM {relation} WHERE {not_null} "
        f"GROUP BY {names} HAVING COUNT(*) > 1))"
    )


def _metric_sql(check: quality.Check, relation: str) -> str:
    if check.metric == quality.ROWS:
        return f"(SELECT COUNT(*) FROM {relation})"
    if check.metric == quality.DUPLICATES:
        return _dup_sql(relation, check.columns)
    c = f'"{check.columns[0]}"'
    allowed = ", ".join(f"'{v}'" for v in check.allowed)
    body = {
        quality.NULLS: f"COUNT(*) FILTER (WHERE {c} IS NULL)",
        quality.INVALID_ROWS: f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({allowed}))",
        quality.INVALID_VALUES: (
            f"COUNT(DISTINCT CASE WHEN {c} IS NOT NULL AND {c} NOT IN ({allowed}) THEN {c} END)"
        ),
        quality.MINIMUM: f"MIN({c})",
    }[check.metric]
    return f"(SELECT {body} FROM {relation})"


def suite_sql(checks, relations: dict[str, str], ctes: str = "") -> str:
    """One SELECT per check, ``(table_name, check_name, value, outcome)``."""
    selects = []
    for ch in checks:
        value = f"CAST({_metric_sql(ch, relations.get(ch.table, ch.table))} AS DOUBLE)"
        selects.append(
            f"SELECT '{ch.table}' AS table_name, '{ch.check_name}' AS check_name, "
            f"{value} AS value, CASE WHEN {value} {ch.op} {float(ch.threshold)} "
            f"THEN 'pass' ELSE 'fail' END AS outcome"
        )
    body = "\nUNION ALL ".join(selects)
    return f"WITH {ctes}\n{body}" if ctes else body


LANDED_RELATIONS = {
    "orders": "land_orders",
    "order_items": "land_order_items",
    "customers": "land_customers",
    "products": "land_products",
}

SUITE_SOURCES_SQL = suite_sql(suites.SOURCES, {})
SUITE_STAGING_SQL = suite_sql(suites.STAGING, LANDED_RELATIONS, LANDED_SQL)
SUITE_MODELS_SQL = suite_sql(suites.MODELS, LANDED_RELATIONS, MARTS_SQL)
SUITE_ANALYTICS_SQL = suite_sql(suites.ANALYTICS, {}, MARTS_SQL)
SUITE_POST_LOAD_SQL = suite_sql(suites.POST_LOAD, LANDED_RELATIONS, LANDED_SQL)
SUITE_RAW_SQL = suite_sql(suites.RAW, {})


def _outcome_wrap(inner: str, count_col: str) -> str:
    return (
        f"SELECT *, CASE WHEN {count_col} = 0 THEN 'pass' ELSE 'fail' END AS outcome "
        f"FROM ({inner})"
    )


CHECK_ROW_COUNT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, "
    f"CASE WHEN COUNT(*) > 0 THEN 'pass' ELSE 'fail' END AS outcome FROM {t}"
    for t in RAW_TABLES
)
CHECK_MISSING_SQL = _outcome_wrap(
    "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f'COUNT(*) FILTER (WHERE "{c}" IS NULL) AS missing_count FROM {t}'
        for t, cols in RAW_COLUMNS.items()
        for c in cols
    ),
    "missing_count",
)
CHECK_DUPLICATES_SQL = _outcome_wrap(
    "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_dup_sql(t, (c,))} AS duplicate_count"
        for t, cols in RAW_COLUMNS.items()
        for c in cols
    ),
    "duplicate_count",
)
CHECK_DUPLICATES_COMPOSITE_SQL = _outcome_wrap(
    "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{', '.join(cols)}' AS columns, "
        f"{_dup_sql(t, cols)} AS duplicate_count"
        for t, cols in COMPOSITE_KEYS
    ),
    "duplicate_count",
)
CHECK_INVALID_SQL = _outcome_wrap(
    f"WITH {LANDED_SQL} SELECT 'orders' AS table_name, 'status' AS column_name, "
    f"COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ({_ALLOWED_SQL})) "
    f"AS invalid_count FROM land_orders",
    "invalid_count",
)
CHECK_MIN_SQL = f"""WITH {TYPED_SQL}, m AS (
  SELECT 'products' AS table_name, 'min(unit_price) > 0' AS check_name,
         CAST((SELECT MIN(unit_price) FROM products) AS DOUBLE) AS min_value, 0 AS bound, 1 AS strict
  UNION ALL
  SELECT 'products', 'min(stock) >= 0', CAST((SELECT MIN(stock) FROM products) AS DOUBLE), 0, 0
  UNION ALL
  SELECT 'stg_order_items', 'min(unit_price) > 0',
         CAST((SELECT MIN(unit_price) FROM stg_order_items) AS DOUBLE), 0, 1)
SELECT table_name, check_name, min_value,
       CASE WHEN (strict = 1 AND min_value > bound) OR (strict = 0 AND min_value >= bound)
            THEN 'pass' ELSE 'fail' END AS outcome
FROM m"""
VIOLATIONS_NOT_NULL_SQL = f"""WITH {TYPED_SQL}
SELECT 'customer_id' AS column_name, order_id, customer_id, order_date, status, total_amount
FROM stg_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'status', order_id, customer_id, order_date, status, total_amount
FROM stg_orders WHERE status IS NULL
UNION ALL
SELECT 'total_amount', order_id, customer_id, order_date, status, total_amount
FROM stg_orders WHERE total_amount IS NULL"""
VIOLATIONS_UNIQUE_SQL = f"""WITH {TYPED_SQL}, v AS (
  SELECT 'stg_orders' AS model_name, 'order_id' AS column_name,
         CAST(order_id AS VARCHAR) AS value FROM stg_orders
  UNION ALL SELECT 'stg_order_items', 'item_id', CAST(item_id AS VARCHAR) FROM stg_order_items
  UNION ALL SELECT 'stg_customers', 'customer_id', CAST(customer_id AS VARCHAR)
            FROM stg_customers
  UNION ALL SELECT 'stg_customers', 'email', email FROM stg_customers
  UNION ALL SELECT 'stg_products', 'product_id', CAST(product_id AS VARCHAR) FROM stg_products)
SELECT model_name, column_name, value, COUNT(*) AS n_rows
FROM v WHERE value IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1"""
VIOLATIONS_ACCEPTED_VALUES_SQL = f"""WITH {TYPED_SQL}
SELECT status, COUNT(*) AS n_rows FROM stg_orders
WHERE status IS NOT NULL AND status NOT IN ({_ALLOWED_SQL}) GROUP BY status"""
RECONCILE_COUNTS_SQL = f"""WITH {LANDED_SQL}, c AS (
  SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customers) AS source_count,
         (SELECT COUNT(*) FROM land_customers) AS staging_count
  UNION ALL
  SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM land_products))
SELECT *, CASE WHEN source_count = staging_count THEN 'OK' ELSE 'MISMATCH' END AS status FROM c"""
RECONCILE_ALL_TABLES_SQL = f"""WITH {LANDED_SQL}, c AS (
  SELECT 'orders' AS table_name, (SELECT COUNT(*) FROM shop_orders) AS source_count,
         (SELECT COUNT(*) FROM land_orders) AS staging_count
  UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM order_items),
                   (SELECT COUNT(*) FROM land_order_items)
  UNION ALL SELECT 'customers', (SELECT COUNT(*) FROM customers),
                   (SELECT COUNT(*) FROM land_customers)
  UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products),
                   (SELECT COUNT(*) FROM land_products))
SELECT table_name, source_count, staging_count, source_count - staging_count AS removed,
       CASE WHEN source_count = staging_count THEN 'OK' ELSE 'MISMATCH' END AS status FROM c"""


def _profile_select(t: str, c: str, text: bool) -> str:
    blank = (
        f"COUNT(*) FILTER (WHERE regexp_full_match(\"{c}\", '[ \\t\u00a0]*'))"
        if text
        else "CAST(NULL AS BIGINT)"
    )
    return (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS row_count, "
        f'COUNT(*) FILTER (WHERE "{c}" IS NULL) AS null_count, {blank} AS blank_count, '
        f'COUNT(DISTINCT "{c}") AS distinct_count FROM {t}'
    )


# Text columns of the profiled tables.
_TEXT_COLUMNS = {
    "first_name", "last_name", "email", "country", "segment", "name", "category",
    "order_date", "status", "total_amount", "source_file", "unit_price",
}

PROFILE_RAW_COLUMNS_SQL = "\nUNION ALL ".join(
    _profile_select(t, c, c in _TEXT_COLUMNS and not (t == "products" and c == "unit_price"))
    for t in PROFILED_TABLES
    for c in RAW_COLUMNS[t]
)
