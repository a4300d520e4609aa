"""The raw source tables as delivered: one Parquet table per source under a folder.

- ``shop_orders``: the order-header export, one row per exported row, with the export
  file (``source_file``) and its landing time (``landed_at``).
- ``order_items``: the order-line export, same layout.
- ``customers`` and ``products``: extracts of the operational database.
- ``pg_sample``: a listing of the operational database's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("customers", "products", "shop_orders", "order_items", "pg_sample")

# Which raw table feeds which landed table.
LANDED_FROM = {
    "orders": "shop_orders",
    "order_items": "order_items",
    "customers": "customers",
    "products": "products",
}


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_sources(spark: SparkSession, source_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """Read several raw tables into a name -> DataFrame mapping."""
    return {name: read_source(spark, source_dir, name) for name in names}
