"""Runnable plans over the versions and bills of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators import current_state, history
from shopmart.operators.file_audit import file_audit
from shopmart.operators.landing import LINE_COLUMNS, ORDER_COLUMNS
from shopmart.operators.restatement import monthly_restatement
from shopmart.plans.models import typed_from_sources
from shopmart.sources.tables import read_source


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every status an order had, with the time from and until which it held."""
    return history.order_status_history(read_source(spark, source_dir, "shop_orders"))


def order_amount_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order's bill reconciled with its current lines."""
    versions = current_state.line_versions(read_source(spark, source_dir, "order_items"))
    candidates = current_state.latest_candidates(versions, "item_id", LINE_COLUMNS)
    lines = current_state.current_lines(candidates)
    return history.order_amount_check(read_source(spark, source_dir, "order_totals"), lines)


def export_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every export file brought, so that a failed check leads to its file."""
    orders = current_state.order_versions(read_source(spark, source_dir, "shop_orders"))
    lines = current_state.line_versions(read_source(spark, source_dir, "order_items"))
    named = [
        file_audit(versions, columns[0], columns).select(F.lit(name).alias("table_name"), "*")
        for name, versions, columns in (
            ("orders", orders, ORDER_COLUMNS),
            ("order_items", lines, LINE_COLUMNS),
        )
    ]
    return named[0].unionByName(named[1])


def monthly_revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's sold revenue when the month closed and now."""
    typed = typed_from_sources(spark, source_dir)
    return monthly_restatement(
        current_state.order_versions(typed.raw["shop_orders"]),
        current_state.line_versions(typed.raw["order_items"]),
        typed.customers,
        typed.products,
        typed.raw,
    )


# Reference SQL (DuckDB dialect) -------------------------------------------------


def _file_audit_sql(name: str, source: str, key: str, columns: str, typed: str) -> str:
    return f"""
SELECT '{name}' AS table_name, f.source_file, f.n_rows, COALESCE(b.new_rows, 0) AS new_rows,
       f.n_rows - COALESCE(b.new_rows, 0) AS repeated_rows,
       COALESCE(b.changed_rows, 0) AS changed_rows, COALESCE(b.null_keys, 0) AS null_keys
FROM (SELECT source_file, COUNT(*) AS n_rows FROM {source} GROUP BY 1) f
LEFT JOIN (
  SELECT source_file, COUNT(*) AS new_rows, COUNT(*) FILTER ({key} IS NULL) AS null_keys,
         COUNT(*) FILTER ({key} IS NOT NULL AND place > 1) AS changed_rows
  FROM (SELECT *, RANK() OVER (PARTITION BY {key} ORDER BY landed_at, source_file) AS place
        FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {columns} ORDER BY landed_at, source_file)
                     AS copy
              FROM (SELECT {typed}, landed_at, source_file FROM {source}))
        WHERE copy = 1)
  GROUP BY source_file) b ON b.source_file = f.source_file"""


_ORDERS = "order_id, customer_id, store_id, order_date, status, total_amount"
_LINES = "item_id, order_id, product_id, quantity, unit_price"

EXPORT_FILE_AUDIT_SQL = " UNION ALL ".join(
    (
        _file_audit_sql(
            "orders", "shop_orders", "order_id", _ORDERS,
            _ORDERS.replace("total_amount", "CAST(total_amount AS DECIMAL(10,2)) AS total_amount"),
        ),
        _file_audit_sql(
            "order_items", "order_items", "item_id", _LINES,
            _LINES.replace("unit_price", "CAST(unit_price AS DECIMAL(10,2)) AS unit_price"),
        ),
    )
)
