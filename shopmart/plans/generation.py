"""Runnable plans that generate shop tables sized like the given ones, and plant an anomaly.

The generated tables take their sizes from the source tables under ``source_dir``, so
a test at scale is as large as the data it stands in for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmart.operators import generate
from shopmart.plans.models import landed_frames
from shopmart.sources.tables import read_source

DEFAULT_SEED = 42


def _rows(spark: SparkSession, source_dir: str, name: str) -> int:
    return read_source(spark, source_dir, name).count()


def generate_customers(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many seeded customers as the customers table holds."""
    return generate.customers(spark, _rows(spark, source_dir, "customers"), seed)


def generate_products(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many seeded products as the products table holds."""
    return generate.products(spark, _rows(spark, source_dir, "products"), seed)


def generate_orders(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many seeded order headers as the order export holds, over as many customers."""
    return generate.orders(
        spark,
        _rows(spark, source_dir, "shop_orders"),
        _rows(spark, source_dir, "customers"),
        seed,
    )


def generate_order_items(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many seeded order lines as the line export holds, over as many orders and products."""
    return generate.order_items(
        spark,
        _rows(spark, source_dir, "order_items"),
        _rows(spark, source_dir, "shop_orders"),
        _rows(spark, source_dir, "products"),
        seed,
    )


def inject_anomaly(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The landed order lines with one line's price set to -99.99."""
    return generate.inject_anomaly(landed_frames(spark, source_dir)["order_items"], seed)
